"""DuckDB reference queries that define the expected results of a posting run and its variants."""

from __future__ import annotations

from ledgerflow.sources.sql import (
    DOCUMENT_LIST,
    DEFAULT_CUSTOMER_FILTER,
    SEGMENT_LIST,
    BASE_CTES,
)

_ASSEMBLED_SEGMENTS = ", ".join(
    f"CASE WHEN route_error IS NULL THEN {'r' if n in (1, 2, 9) else 'cost'}.segment{n} END AS segment{n}"
    for n in range(1, 11)
)

WITH_BILL_TO = f"""{BASE_CTES},
bill_to AS (
    SELECT account_number, cust_account_id, cust_acct_site_id, primary_salesrep_id, term_id
    FROM (SELECT *, unnest(profile_terms) AS standard_term FROM accounts WHERE party_id IS NOT NULL)
    JOIN cust_site_uses USING (cust_account_id)
    LEFT JOIN payment_terms ON term_id = standard_term
    WHERE site_use_code = 'BILL_TO'
    QUALIFY row_number() OVER (PARTITION BY account_number
        ORDER BY cust_account_id, cust_acct_site_id, primary_salesrep_id NULLS LAST, term_id NULLS LAST) = 1
)"""


def build_validation_ctes(
    taken: str = f"process_flag = 'I' AND {DEFAULT_CUSTOMER_FILTER}",
    selected: str = "true",
    account: str = "'97130'",
    visible_items: str = "true",
    overridden: str = "false",
    price_order_type: str = "''",
) -> str:
    """Build the CTEs up to ``judged``, one row per line of a valid document. Each argument overrides one rule."""
    return f"""{WITH_BILL_TO},
taken AS (SELECT * FROM feed WHERE {taken}),
open_rows AS (
    SELECT * FROM taken
    WHERE quantity IS DISTINCT FROM 0 AND invoice_cm_number IS NOT NULL
      AND invoice_cm_type_description IS NOT NULL AND {selected}
),
documents AS (
    SELECT d.*, m.datamart_order_type AS order_type, t.cust_trx_type_id AS header_type_id, t.type_class,
           nullif(concat(
               CASE WHEN m.feed_type IS NULL THEN '-Unmapped Trx Type' END,
               CASE WHEN t.cust_trx_type_id IS NULL THEN '-Invalid AR Trx Type' END,
               CASE WHEN b.account_number IS NULL THEN '-Error in Getting Customer Details' END), '') AS header_error
    FROM (
        SELECT *, {account} AS usual_account
        FROM (SELECT {DOCUMENT_LIST}, count(*) AS line_count FROM open_rows GROUP BY ALL)
    ) d
    LEFT JOIN (SELECT * FROM mapping QUALIFY count(*) OVER (PARTITION BY feed_type) = 1) m
        ON m.feed_type = invoice_cm_type_description
    LEFT JOIN (SELECT * FROM type_rows QUALIFY count(*) OVER (PARTITION BY upper(type_name)) = 1) t
        ON upper(t.type_name) = upper(m.datamart_transaction_type)
    LEFT JOIN bill_to b ON b.account_number = usual_account
),
valid_rows AS (
    SELECT * EXCLUDE (process_flag, error_msg) FROM open_rows JOIN documents USING ({DOCUMENT_LIST})
    WHERE header_error IS NULL
),
matched AS (
    SELECT v.*, i.inventory_item_id, i.item_code, i.description, c AS cost,
           c.inventory_item_id IS NOT NULL AS has_cost, coalesce({overridden}, false) AS overridden
    FROM valid_rows v
    LEFT JOIN (SELECT * FROM keyed_catalog WHERE {visible_items} QUALIFY count(*) OVER (PARTITION BY item_key) = 1) i
        ON i.item_key = v.item_key
    LEFT JOIN sole_costs c ON c.inventory_item_id = i.inventory_item_id
    LEFT JOIN sole_rights w ON w.inventory_item_id = i.inventory_item_id
),
typed AS (
    SELECT *, CASE WHEN shared THEN '95463' ELSE usual_account END AS account_number,
           CASE WHEN NOT has_cost THEN header_type_id
                WHEN shared THEN if(type_class = 'INV', 1146, 1218)
                WHEN type_class = 'INV' THEN CASE cost.segment10 WHEN '21' THEN 1150 WHEN '30' THEN 1145 ELSE 1143 END
                ELSE CASE cost.segment10 WHEN '21' THEN 1122 WHEN '30' THEN 1014 ELSE 1013 END
           END AS cust_trx_type_id
    FROM (SELECT *, overridden AND EXISTS (FROM bill_to WHERE account_number = '95463') AS shared FROM matched)
),
routed AS (
    SELECT t.* EXCLUDE (cost),
           CASE WHEN r.cust_trx_type_id IS NULL THEN 'Error in validating Trx Type'
                WHEN inventory_item_id IS NULL THEN 'Invalid Item'
                WHEN NOT has_cost THEN 'Error in getting Accounting Segments From Item' END AS route_error,
           {_ASSEMBLED_SEGMENTS}
    FROM typed t LEFT JOIN sole_revenue r ON r.cust_trx_type_id = t.cust_trx_type_id
),
judged AS MATERIALIZED (
    SELECT l.*, b.cust_account_id, b.cust_acct_site_id, b.primary_salesrep_id,
           if(type_class = 'CM', NULL, b.term_id) AS term_id,
           CASE WHEN route_error IS NOT NULL THEN route_error
                WHEN overridden AND NOT shared THEN '-Error in Getting Customer Details'
                WHEN p.price IS NULL THEN '-Price Not set'
                ELSE nullif(concat(
                    CASE WHEN length(cust_po_number) > 100 OR length(description) > 1000
                         THEN '-Error in Line Insert' END,
                    CASE WHEN list_max([length(segment) FOR segment IN [{SEGMENT_LIST}]]) > 100
                         THEN '-Error in Distribution Insert' END), '')
           END AS error_msg,
           if(error_msg IS NULL, 'Y', 'E') AS process_flag,
           if(error_msg IS NULL, p.price, NULL) AS price,
           if(error_msg IS NULL, quantity::DECIMAL(28,4) * p.price, NULL)::DECIMAL(37,10) AS amount
    FROM routed l
    JOIN bill_to b ON b.account_number = l.account_number
    LEFT JOIN (SELECT * FROM prices QUALIFY count(*) OVER (PARTITION BY account_number, item_code, order_type) = 1) p
        ON p.account_number = l.account_number AND p.item_code = l.item_code
       AND coalesce(p.order_type, '') = {price_order_type}
),
counter_0 AS (SELECT coalesce(max(trx_number), 0) AS last_number FROM lines),
groups_0 AS (SELECT NULL::BIGINT AS sequence_no, trx_number, interface_line_attribute1 AS group_key FROM posted)"""


def build_numbering_ctes(run: int = 1, rows: str = "true") -> str:
    """Build the CTEs that number and split invoices for lines matching ``rows``, resuming from run ``run - 1``."""
    return f""",
numbered_{run} AS MATERIALIZED (
    SELECT *, (FROM counter_{run - 1}) + dense_rank() OVER (ORDER BY {DOCUMENT_LIST}) AS first_number,
           row_number() OVER (PARTITION BY {DOCUMENT_LIST} ORDER BY sequence_no) AS line_number
    FROM judged WHERE {rows}
),
unsplit_{run} AS MATERIALIZED (
    FROM groups_{run - 1} UNION ALL
    SELECT sequence_no, first_number, first_number || '-' || cust_trx_type_id
    FROM numbered_{run} WHERE error_msg IS NULL
),
issued_{run} AS MATERIALIZED (SELECT coalesce(max(first_number), (FROM counter_{run - 1})) FROM numbered_{run}),
splits_{run} AS MATERIALIZED (
    SELECT group_key, min(trx_number) AS mixed_number,
           (FROM issued_{run}) + row_number() OVER (ORDER BY min(trx_number), group_key) AS split_number
    FROM unsplit_{run}
    WHERE group_key IS NOT NULL AND trx_number IN (
        SELECT trx_number FROM unsplit_{run} GROUP BY 1 HAVING count(DISTINCT coalesce(group_key, '')) > 1)
    GROUP BY group_key
),
counter_{run} AS MATERIALIZED (SELECT coalesce(max(split_number), (FROM issued_{run})) FROM splits_{run}),
groups_{run} AS MATERIALIZED (
    SELECT sequence_no, coalesce(split_number, trx_number) AS trx_number, group_key
    FROM unsplit_{run} LEFT JOIN splits_{run} USING (group_key)
)"""


def build_run_ctes(**overrides: str) -> str:
    """Build the CTEs for a full run: ``outcomes`` per line, ``accepted`` lines, and ``published`` per feed row."""
    return f"""{build_validation_ctes(**overrides)}{build_numbering_ctes()},
outcomes AS (FROM numbered_1 LEFT JOIN groups_1 USING (sequence_no)),
accepted AS (FROM outcomes WHERE error_msg IS NULL),
statuses AS (
    SELECT sequence_no, process_flag, error_msg FROM judged UNION ALL
    SELECT sequence_no, 'Y', error_msg FROM taken WHERE quantity = 0 UNION ALL
    SELECT sequence_no, 'E', header_error FROM open_rows JOIN documents USING ({DOCUMENT_LIST})
    WHERE header_error IS NOT NULL
),
published AS (
    SELECT s.*, a.* EXCLUDE (sequence_no, process_flag, error_msg)
    FROM (
        FROM statuses UNION ALL
        SELECT sequence_no, if(sequence_no IN (SELECT sequence_no FROM taken), 'I', process_flag), error_msg
        FROM feed ANTI JOIN statuses USING (sequence_no)
    ) s LEFT JOIN accepted a ON a.sequence_no = s.sequence_no
)"""


def _null_unless_accepted(*columns: str) -> str:
    return ", ".join(
        f"if(error_msg IS NULL, {name}, NULL) AS {name}" for name in columns
    )


_LINE_KEY = """'E1 TRANSACTIONS' AS interface_line_context, group_key AS interface_line_attribute1,
       invoice_cm_number AS interface_line_attribute2, line_number::VARCHAR AS interface_line_attribute3"""

POST_INVOICES = f"""{build_run_ctes()}
SELECT sequence_no, process_flag, error_msg, trx_number, line_number, group_key, cust_trx_type_id, amount
FROM published"""

POST_INVOICE_LINES = f"""{build_run_ctes()}
SELECT 'E1 Transactions' AS batch_source_name, {_LINE_KEY},
       NULL::VARCHAR AS sales_order, NULL::VARCHAR AS sales_order_line, NULL::TIMESTAMP AS sales_order_date,
       cust_account_id AS orig_system_sold_customer_id, cust_account_id AS orig_system_bill_customer_id,
       cust_acct_site_id AS orig_system_bill_address_id, cust_account_id AS orig_system_ship_customer_id,
       cust_acct_site_id AS orig_system_ship_address_id, amount, cust_trx_type_id, term_id, trx_number, line_number,
       'LINE' AS line_type, inventory_item_id, description, 'EA' AS uom_code, invoice_cm_date AS trx_date,
       invoice_cm_date AS gl_date, cust_po_number AS purchase_order, quantity, NULL::DECIMAL(18,4) AS quantity_ordered,
       price AS unit_standard_price, price AS unit_selling_price, primary_salesrep_id, NULL::VARCHAR AS comments,
       2021::BIGINT AS set_of_books_id, 84::BIGINT AS org_id, NULL::VARCHAR AS tax_code, 'USD' AS currency_code,
       3::BIGINT AS created_by, TIMESTAMP '2024-01-01' AS creation_date, 3::BIGINT AS last_updated_by,
       TIMESTAMP '2024-01-01' AS last_update_date, 'User' AS conversion_type, 1::DECIMAL(18,6) AS conversion_rate,
       'PRI' AS printing_option
FROM accepted"""

POST_REVENUE_DISTRIBUTIONS = f"""{build_run_ctes()}
SELECT {_LINE_KEY}, 'REV' AS account_class, amount, 100::BIGINT AS dist_percent, {SEGMENT_LIST}, 84::BIGINT AS org_id
FROM accepted"""

RETRY_REJECTED_LINES = f"""{build_run_ctes(taken=f"process_flag = 'E' AND {DEFAULT_CUSTOMER_FILTER}")}
SELECT sequence_no, t.error_msg AS old_error_msg, p.process_flag, p.error_msg, trx_number, line_number, amount
FROM taken t JOIN published p USING (sequence_no)"""

# Unrolled into twelve sequential runs, so this is only valid for feeds with at most twelve load months.
_RUNS = range(1, 13)
_MONTHLY_RUNS = "".join(
    build_numbering_ctes(
        run,
        f"date_trunc('month', loaded_at) = (SELECT run_month FROM months WHERE run = {run})",
    )
    for run in _RUNS
)
BACKFILL_MONTHLY_RUNS = f"""{build_validation_ctes()},
months AS MATERIALIZED (
    SELECT DISTINCT date_trunc('month', loaded_at) AS run_month, dense_rank() OVER (ORDER BY run_month) AS run FROM feed
){_MONTHLY_RUNS}
SELECT sequence_no, date_trunc('month', loaded_at)::DATE AS run_month, trx_number, line_number, group_key, amount
FROM ({" UNION ALL ".join(f"FROM numbered_{run}" for run in _RUNS)}) JOIN groups_12 USING (sequence_no)"""

RESTART_POSTING_RUN = f"""{build_run_ctes()}
SELECT stage,
       if(done, 0, (SELECT count(*) FROM open_rows)) AS open_rows,
       if(done, (SELECT count(*) FROM published WHERE process_flag = 'E'),
                (SELECT count(*) FROM feed WHERE process_flag = 'E')) AS error_rows,
       (SELECT count(*) FROM lines) + new_rows AS line_rows,
       (SELECT count(*) FROM distributions) + new_rows AS distribution_rows,
       (SELECT coalesce(sum(amount), 0) FROM lines) + new_amount AS line_amount,
       (SELECT coalesce(sum(amount), 0) FROM distributions) + new_amount AS distribution_amount,
       if(done, (SELECT count(DISTINCT trx_number) FROM groups_1),
                (SELECT count(DISTINCT trx_number) FROM posted)) AS invoice_count,
       if(done, (FROM counter_1), (FROM counter_0)) + 1 AS next_number
FROM (
    SELECT *, if(done, (SELECT count(*) FROM accepted), 0) AS new_rows,
           if(done, (SELECT coalesce(sum(amount), 0) FROM accepted), 0) AS new_amount
    FROM (VALUES ('stopped', false), ('restarted', true), ('rerun', true)) AS stages(stage, done)
)"""

POST_RIGHTS_OVERRIDE = f"""{build_run_ctes(overridden="c.segment5 = '1210' AND w.worldwide_rights = '550'")}
SELECT sequence_no, overridden, error_msg,
       {_null_unless_accepted("cust_account_id", "cust_acct_site_id", "term_id", "cust_trx_type_id")}, amount, trx_number
FROM outcomes"""

POST_ACTIVE_ITEMS_ONLY = f"""
SELECT sequence_no, process_flag, error_msg, {_null_unless_accepted("inventory_item_id")}, amount, trx_number,
       error_msg IS DISTINCT FROM usual_error AS changed
FROM ({build_run_ctes(visible_items="inventory_item_status_code = 'Active'")} FROM outcomes)
JOIN ({build_validation_ctes()} SELECT sequence_no, error_msg AS usual_error FROM judged) USING (sequence_no)"""

_INVOICED_BEFORE = "coalesce(invoice_cm_number IN (SELECT interface_line_attribute2 FROM posted), false)"
POST_SELECTED_DOCUMENTS = f"""{build_run_ctes(selected=_INVOICED_BEFORE)}
SELECT sequence_no, selected, process_flag, error_msg, trx_number, line_number, amount
FROM (SELECT sequence_no, {_INVOICED_BEFORE} AS selected FROM taken) JOIN published USING (sequence_no)"""

POST_BY_ORDER_TYPE = f"""{build_run_ctes(price_order_type="l.order_type")}
SELECT sequence_no, order_type, process_flag, error_msg, price, amount, trx_number FROM outcomes"""

_OWN_ACCOUNT = """(
    SELECT if(count(*) = 1, min(account_number), NULL) FROM accounts WHERE orig_system_reference = customer
)"""
POST_ALL_CUSTOMERS = f"""{build_run_ctes(taken="process_flag = 'I' AND customer IS NOT NULL", account=_OWN_ACCOUNT)}
SELECT sequence_no, t.customer, p.process_flag, p.error_msg, cust_account_id, cust_acct_site_id, trx_number,
       line_number, amount
FROM taken t JOIN published p USING (sequence_no)"""
