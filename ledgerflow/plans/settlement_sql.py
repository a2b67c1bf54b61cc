"""DuckDB reference queries that define the expected output of the settlement jobs."""

from ledgerflow.audits.sql import (
    QUARANTINE_INTERFACE_LINES,
    RECONCILE_LINES_DISTRIBUTIONS,
    UNKNOWN_REVENUE_ACCOUNTS,
)
from ledgerflow.sources.sql import (
    ATTRIBUTE_LIST,
    LINE_KEY_LIST,
    DEFAULT_CUSTOMER_FILTER,
    SEGMENT_LIST,
    BASE_CTES,
)

_SALE = (
    "interface_line_attribute2, inventory_item_id, quantity, trx_date, purchase_order"
)

RELEASE_COMPLETE_INVOICES = f"""{BASE_CTES},
invoices AS (
    SELECT trx_number, count(*) AS line_count, coalesce(sum(amount), 0) AS amount,
           count(DISTINCT coalesce(interface_line_attribute1, '')) > 1 AS mixed, bool_or(status <> 'ok') AS unbalanced
    FROM posted JOIN (SELECT [{ATTRIBUTE_LIST}] AS key, status FROM ({RECONCILE_LINES_DISTRIBUTIONS}))
        ON key IS NOT DISTINCT FROM [{ATTRIBUTE_LIST}]
    WHERE trx_number IS NOT NULL GROUP BY 1
),
entries AS (
    SELECT trx_number, count(*) AS entry_count, bool_or(unlisted IS NOT NULL) AS unknown_account
    FROM (SELECT DISTINCT trx_number, {LINE_KEY_LIST} FROM posted) JOIN distributions USING ({LINE_KEY_LIST})
    LEFT JOIN (SELECT 'REV' AS class, [{SEGMENT_LIST}] AS unlisted FROM ({UNKNOWN_REVENUE_ACCOUNTS}))
        ON class = account_class AND unlisted IS NOT DISTINCT FROM [{SEGMENT_LIST}]
    GROUP BY 1
)
SELECT trx_number, if(reasons IS NULL, 'released', 'held') AS status, reasons, line_count,
       coalesce(entry_count, 0) AS distribution_count, amount
FROM (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN mixed THEN 'mixed' END,
        CASE WHEN trx_number IN (
            SELECT trx_number FROM ({QUARANTINE_INTERFACE_LINES}) WHERE interface_line_context = 'E1 TRANSACTIONS'
        ) THEN 'bad_line' END,
        CASE WHEN unbalanced THEN 'unbalanced' END,
        CASE WHEN unknown_account THEN 'unknown_account' END), '') AS reasons
    FROM invoices LEFT JOIN entries USING (trx_number)
)"""

_OLD_LINE = """interface_line_attribute2 AS document_number, inventory_item_id, trx_number AS old_trx_number,
       line_number AS old_line_number, status"""

# Credits are numbered in the order of the lines that they reverse.
REVERSE_DOUBLE_BILLING = f"""{BASE_CTES},
excess AS (
    FROM posted
    WHERE interface_line_attribute2 IS NOT NULL AND inventory_item_id IS NOT NULL AND trx_number IS NOT NULL
      AND creation_date IS NOT NULL
    WINDOW sale AS (PARTITION BY {_SALE})
    QUALIFY count(DISTINCT trx_number) OVER sale > 1 AND creation_date > min(creation_date) OVER sale
),
planned AS (
    SELECT *, [1122, 1014, 1013, 1218, 1150, 1145, 1143, 1146]
              [list_position([1150, 1145, 1143, 1146, 1122, 1014, 1013, 1218], cust_trx_type_id)]::BIGINT AS opposite,
           CASE WHEN opposite IS NULL THEN 'no_type' WHEN has_account THEN 'reversed' ELSE 'no_account' END AS status
    FROM excess LEFT JOIN (
        SELECT *, true AS has_account FROM (SELECT DISTINCT {LINE_KEY_LIST}, {SEGMENT_LIST} FROM revenue)
        QUALIFY count(*) OVER (PARTITION BY {LINE_KEY_LIST}) = 1
    ) USING ({LINE_KEY_LIST})
),
credits AS (
    SELECT *, (SELECT max(trx_number) FROM lines) + dense_rank() OVER (ORDER BY trx_number, opposite) AS new_number
    FROM planned WHERE status = 'reversed'
)
SELECT {_OLD_LINE}, new_number AS trx_number,
       row_number() OVER (PARTITION BY new_number ORDER BY credits.line_number NULLS FIRST, interface_line_attribute2,
           inventory_item_id, credits.quantity NULLS FIRST, credits.amount NULLS FIRST,
           interface_line_attribute1, interface_line_attribute3) AS line_number,
       new_number || '-' || opposite AS group_key, opposite AS cust_trx_type_id, NULL::BIGINT AS term_id,
       -quantity AS quantity, -amount AS amount, -credits.amount AS distribution_amount, {SEGMENT_LIST}
FROM credits
UNION ALL BY NAME SELECT {_OLD_LINE} FROM planned WHERE status <> 'reversed'"""

BACK_OUT_POSTING_RUNS = f"""{BASE_CTES},
done AS (
    SELECT sequence_no, row(invoice_cm_number, inventory_item_id, quantity, invoice_cm_date, cust_po_number) AS sale,
           row_number() OVER (PARTITION BY sale ORDER BY loaded_at, sequence_no) AS place
    FROM feed JOIN sole_items USING (item_key)
    WHERE process_flag = 'Y' AND {DEFAULT_CUSTOMER_FILTER} AND quantity IS DISTINCT FROM 0 AND invoice_cm_number IS NOT NULL
),
placed AS (
    SELECT *, coalesce(creation_date >= '2023-07-01', false) AS withdrawn, row({_SALE}) AS sale,
           row_number() OVER (PARTITION BY sale ORDER BY creation_date NULLS FIRST, line_number NULLS FIRST,
               trx_number NULLS FIRST, interface_line_attribute1 NULLS FIRST, interface_line_attribute3 NULLS FIRST,
               amount NULLS FIRST) AS place,
           bool_and(withdrawn) OVER (PARTITION BY {ATTRIBUTE_LIST}) AS orphaned
    FROM posted
)
SELECT {ATTRIBUTE_LIST}, trx_number, line_number, creation_date, amount, sequence_no,
       CASE WHEN sequence_no IS NOT NULL THEN 'I' END AS process_flag,
       if(orphaned, coalesce(entries, 0), 0) AS distribution_count
FROM placed
LEFT JOIN (SELECT {LINE_KEY_LIST}, count(*) AS entries FROM distributions GROUP BY ALL) USING ({LINE_KEY_LIST})
LEFT JOIN done ON done.sale IS NOT DISTINCT FROM placed.sale AND done.place = placed.place
WHERE withdrawn"""
