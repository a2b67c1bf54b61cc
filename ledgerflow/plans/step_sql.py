"""DuckDB reference queries that define the expected output of each posting step."""

from ledgerflow.plans.posting_sql import (
    WITH_BILL_TO,
    build_numbering_ctes,
    build_validation_ctes,
    build_run_ctes,
)
from ledgerflow.sources.sql import (
    DOCUMENT_LIST,
    DEFAULT_CUSTOMER_FILTER,
    SEGMENT_LIST,
    BASE_CTES,
)

_WITH_RUN = build_run_ctes()

SCAN_PENDING = f"""{_WITH_RUN}
SELECT * EXCLUDE (customer, code, item_key) FROM taken"""

VALIDATE_HEADERS = f"""{_WITH_RUN}
SELECT invoice_cm_number, invoice_cm_type_description, line_count, order_type, header_type_id, type_class,
       header_error AS error_msg
FROM documents"""

RESOLVE_BILL_TO = f"""{WITH_BILL_TO}
SELECT account_number, cust_account_id IS NOT NULL AS resolved, cust_account_id, cust_acct_site_id,
       primary_salesrep_id, term_id
FROM (SELECT DISTINCT account_number FROM accounts WHERE account_number IS NOT NULL)
LEFT JOIN bill_to USING (account_number)"""

WRITE_HEADER_STATUS = f"""{_WITH_RUN}
SELECT sequence_no, if(header_error IS NULL, process_flag, 'E') AS process_flag,
       coalesce(header_error, error_msg) AS error_msg
FROM taken
LEFT JOIN (SELECT sequence_no, header_error FROM open_rows JOIN documents USING ({DOCUMENT_LIST}))
    USING (sequence_no)"""

ATTACH_LINES = f"""{_WITH_RUN}
SELECT sequence_no, type_class, cust_account_id, cust_acct_site_id, primary_salesrep_id, term_id FROM judged"""

NUMBER_INVOICES = f"""{_WITH_RUN}
SELECT DISTINCT invoice_cm_number, invoice_cm_type_description, first_number FROM outcomes"""

NUMBER_INVOICE_LINES = f"""{_WITH_RUN}
SELECT sequence_no, first_number, line_number FROM outcomes"""

NORMALIZE_CATALOG_ITEMS = f"""{BASE_CTES}
SELECT inventory_item_id, item_code, item_key FROM keyed_catalog"""

MATCH_ITEMS = f"""{BASE_CTES}
SELECT sequence_no, item_key, coalesce(n, 0) AS match_count, inventory_item_id, item_code, description
FROM feed LEFT JOIN key_counts USING (item_key) LEFT JOIN sole_items USING (item_key)"""

ITEM_COST_SEGMENTS = f"""{BASE_CTES}
SELECT * EXCLUDE (code_combination_id, segment1, segment2, segment9) FROM sole_costs"""

ITEM_RIGHTS_DEFAULT = f"""{BASE_CTES}
SELECT sequence_no, i.inventory_item_id, if(r.inventory_item_id IS NULL, '1', worldwide_rights) AS rights,
       r.inventory_item_id IS NULL AS defaulted
FROM feed JOIN sole_items i USING (item_key) LEFT JOIN sole_rights r ON r.inventory_item_id = i.inventory_item_id"""

ROUTE_LINES = f"""{_WITH_RUN}
SELECT sequence_no, cust_trx_type_id, route_error AS error_msg, {SEGMENT_LIST} FROM routed"""

PRICE_LINES = f"""{_WITH_RUN}
SELECT sequence_no, process_flag, error_msg, price, amount FROM judged"""

QUARANTINE_UNWRITABLE = f"""{_WITH_RUN}
SELECT sequence_no, error_msg, cust_po_number, inventory_item_id FROM judged WHERE error_msg LIKE '%Insert'"""

BUILD_LINE_KEYS = f"""{_WITH_RUN}
SELECT sequence_no, group_key AS interface_line_attribute1, invoice_cm_number AS interface_line_attribute2,
       line_number::VARCHAR AS interface_line_attribute3
FROM accepted"""

ITEM_AUDIT_REPORT = f"""{_WITH_RUN}
SELECT concat(item_code, '-', r.segment9) AS report_line
FROM typed LEFT JOIN sole_revenue r USING (cust_trx_type_id) WHERE has_cost"""

RUN_CONTROL_TOTALS = f"""{_WITH_RUN},
fates AS (
    SELECT invoice_cm_number, invoice_cm_type_description, quantity, amount,
           CASE WHEN NOT coalesce(f.process_flag = 'I' AND {DEFAULT_CUSTOMER_FILTER}, false) THEN 'untouched'
                WHEN quantity = 0 THEN 'closed_zero'
                WHEN invoice_cm_number IS NULL OR invoice_cm_type_description IS NULL THEN 'no_key'
                WHEN j.process_flag IS NULL THEN 'header_error'
                WHEN j.process_flag = 'E' THEN 'line_error'
                ELSE 'posted' END AS outcome,
           CASE outcome WHEN 'header_error' THEN header_error WHEN 'line_error' THEN j.error_msg
                ELSE 'none' END AS reason
    FROM feed f
    LEFT JOIN documents USING ({DOCUMENT_LIST})
    LEFT JOIN (SELECT sequence_no, process_flag, error_msg, amount FROM judged) j USING (sequence_no)
)
SELECT outcome, reason, count(*) AS row_count,
       count(DISTINCT (invoice_cm_number, invoice_cm_type_description))
           FILTER (invoice_cm_number IS NOT NULL AND invoice_cm_type_description IS NOT NULL) AS document_count,
       coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity, coalesce(sum(amount), 0) AS amount
FROM fates GROUP BY 1, 2"""

SCAN_POSTED = f"""{BASE_CTES}
SELECT * FROM posted"""

DISTINCT_INVOICE_GROUPS = f"""{BASE_CTES}
SELECT DISTINCT trx_number, interface_line_attribute1 AS group_key FROM posted WHERE trx_number IS NOT NULL"""

FIND_MIXED_INVOICES = f"""
SELECT trx_number, count(*) AS group_count FROM ({DISTINCT_INVOICE_GROUPS}) GROUP BY 1 HAVING group_count > 1"""

ALLOCATE_SPLIT_NUMBERS = f"""{build_validation_ctes()}{build_numbering_ctes(rows="false")}
SELECT group_key, mixed_number, split_number FROM splits_1"""
