"""DuckDB reference queries defining the expected results of the maintenance jobs."""

from ledgerflow.plans.step_sql import ALLOCATE_SPLIT_NUMBERS
from ledgerflow.sources.sql import (
    ATTRIBUTE_LIST,
    DOCUMENT_LIST,
    LINE_KEY_LIST,
    DEFAULT_CUSTOMER_FILTER,
    BASE_CTES,
)

CLOSE_ZERO_QUANTITY = f"""{BASE_CTES}
SELECT sequence_no, if(closed, 'Y', process_flag) AS process_flag, error_msg, closed
FROM (SELECT *, coalesce(process_flag = 'I' AND {DEFAULT_CUSTOMER_FILTER} AND quantity = 0, false) AS closed FROM feed)"""

SPLIT_MIXED_INVOICES = f"""
SELECT {LINE_KEY_LIST}, line_number, amount, trx_number AS old_trx_number,
       if(interface_line_context = 'E1 TRANSACTIONS', coalesce(split_number, trx_number), trx_number) AS trx_number
FROM ({BASE_CTES} FROM lines) LEFT JOIN ({ALLOCATE_SPLIT_NUMBERS}) ON group_key = interface_line_attribute1"""

_REBUILT_SEGMENTS = ", ".join(
    f"if(status = 'repaired', {'r' if n in (1, 2, 9) else 'c'}.segment{n}, NULL) AS segment{n}"
    for n in range(1, 11)
)
REPAIR_MISSING_DISTRIBUTIONS = f"""{BASE_CTES},
unbooked AS (
    SELECT *, count(*) OVER (PARTITION BY {ATTRIBUTE_LIST}) AS copies
    FROM posted ANTI JOIN revenue USING ({LINE_KEY_LIST})
    WHERE interface_line_attribute1 || interface_line_attribute2 || interface_line_attribute3 IS NOT NULL
)
SELECT DISTINCT {ATTRIBUTE_LIST},
       CASE WHEN copies > 1 THEN 'ambiguous'
            WHEN r.cust_trx_type_id IS NULL OR c.inventory_item_id IS NULL THEN 'no_account'
            ELSE 'repaired' END AS status,
       if(status = 'repaired', amount, NULL) AS amount, {_REBUILT_SEGMENTS}
FROM unbooked u
LEFT JOIN sole_revenue r ON r.cust_trx_type_id = u.cust_trx_type_id
LEFT JOIN sole_costs c ON c.inventory_item_id = u.inventory_item_id"""

REPRICE_POSTED_LINES = f"""{BASE_CTES}
SELECT {ATTRIBUTE_LIST}, trx_number, unit_selling_price AS old_price, price AS new_price, amount AS old_amount,
       (quantity::DECIMAL(28,4) * price)::DECIMAL(37,10) AS new_amount
FROM posted
JOIN (FROM keyed_catalog QUALIFY count(*) OVER (PARTITION BY inventory_item_id) = 1) USING (inventory_item_id)
JOIN sole_prices USING (item_code)
WHERE price IS NOT NULL AND unit_selling_price IS DISTINCT FROM price"""

ARCHIVE_SETTLED_DOCUMENTS = f"""{BASE_CTES}
SELECT sequence_no, if(settled, 'archive', 'staging') AS location, if(settled, last_month, NULL) AS archive_month
FROM (
    SELECT sequence_no, date_trunc('month', max(loaded_at) OVER document)::DATE AS last_month,
           customer || invoice_cm_number || invoice_cm_type_description IS NOT NULL
           AND bool_and(coalesce(process_flag = 'Y', false) AND loaded_at < '2023-07-01') OVER document AS settled
    FROM feed WINDOW document AS (PARTITION BY {DOCUMENT_LIST})
)"""
