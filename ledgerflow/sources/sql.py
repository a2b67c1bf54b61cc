"""Shared DuckDB CTEs over the input tables, used by each package's reference SQL.

Tests compare the Spark jobs' output against the reference SQL. It assumes the default settings,
shares no code with the jobs, and favours readability over scalability.
"""

from __future__ import annotations

from ledgerflow.sources.schemas import SCHEMAS, TEXT


def _blanks_to_null_sql(table: str) -> str:
    string_columns = [
        column.name for column in SCHEMAS[table] if column.dataType == TEXT
    ]
    replacements = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def item_key_sql(column: str) -> str:
    suffix = "'(LIT|WMU|BST|CC1|KM1|KM3|KM4|KM5|HQC|SM1|BJS|HPR)$'"
    return f"""nullif(CASE
        WHEN regexp_matches(trim({column}, ' '), {suffix}) THEN regexp_replace(trim({column}, ' '), {suffix}, '')
        ELSE regexp_replace(trim({column}, ' '), '^MD', 'D') END, '')"""


SEGMENT_LIST = ", ".join(f"segment{n}" for n in range(1, 11))
ACCOUNT_CODE = " || '-' || ".join(f"coalesce(segment{n}, '')" for n in range(1, 11))
ATTRIBUTE_LIST = (
    "interface_line_attribute1, interface_line_attribute2, interface_line_attribute3"
)
LINE_KEY_LIST = f"interface_line_context, {ATTRIBUTE_LIST}"
DOCUMENT_LIST = "customer, invoice_cm_number, invoice_cm_type_description"
DEFAULT_CUSTOMER_FILTER = "customer = '000000000000222995.'"

BASE_CTES = f"""
WITH feed_rows AS ({_blanks_to_null_sql("sales_feed")}),
mapping AS ({_blanks_to_null_sql("type_map")}),
types AS ({_blanks_to_null_sql("trx_types")}),
chart AS ({_blanks_to_null_sql("ledger_accounts")}),
accounts AS ({_blanks_to_null_sql("cust_accounts")}),
catalog AS ({_blanks_to_null_sql("catalog_items")} WHERE organization_id = 85),
rights_rows AS ({_blanks_to_null_sql("item_rights")}),
prices AS ({_blanks_to_null_sql("price_list")}),
lines AS ({_blanks_to_null_sql("interface_lines")}),
distributions AS ({_blanks_to_null_sql("interface_distributions")}),
feed AS (
    SELECT *, nullif(trim(customer_number, ' '), '') AS customer, nullif(trim(item_number, ' '), '') AS code,
           {item_key_sql("item_number")} AS item_key
    FROM feed_rows
),
posted AS (SELECT * FROM lines WHERE interface_line_context = 'E1 TRANSACTIONS'),
revenue AS (SELECT * FROM distributions WHERE account_class = 'REV'),
keyed_catalog AS (SELECT *, segment1 AS item_code, nullif(replace(segment1, '-', ''), '') AS item_key FROM catalog),
key_counts AS (SELECT item_key, count(*) AS n FROM keyed_catalog GROUP BY 1),
sole_items AS (
    SELECT item_key, inventory_item_id, item_code, description FROM keyed_catalog
    QUALIFY count(*) OVER (PARTITION BY item_key) = 1
),
type_rows AS (SELECT * FROM types JOIN chart ON gl_id_rev = code_combination_id),
sole_revenue AS (SELECT * FROM type_rows QUALIFY count(*) OVER (PARTITION BY cust_trx_type_id) = 1),
cost_rows AS (SELECT inventory_item_id, chart.* FROM catalog JOIN chart ON cost_of_sales_account = code_combination_id),
sole_costs AS (SELECT * FROM cost_rows QUALIFY count(*) OVER (PARTITION BY inventory_item_id) = 1),
sole_rights AS (SELECT * FROM rights_rows QUALIFY count(*) OVER (PARTITION BY inventory_item_id) = 1),
general_prices AS (SELECT item_code, price FROM prices WHERE account_number = '97130' AND order_type IS NULL),
sole_prices AS (SELECT * FROM general_prices QUALIFY count(*) OVER (PARTITION BY item_code) = 1)"""
