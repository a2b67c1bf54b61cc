"""Build interface lines, revenue distributions and the audit report from validated lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import InterfaceDefaults
from ledgerflow.functions.accounts import REVENUE_STREAM
from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.sources.schemas import (
    ATTRIBUTES,
    CONTEXT,
    DISTRIBUTIONS,
    LINES,
    SCHEMAS,
)

# Maps interface columns to their source columns in the validated lines.
_LINE_COLUMN_MAPPING = {
    "orig_system_sold_customer_id": "cust_account_id",
    "orig_system_bill_customer_id": "cust_account_id",
    "orig_system_bill_address_id": "cust_acct_site_id",
    "orig_system_ship_customer_id": "cust_account_id",
    "orig_system_ship_address_id": "cust_acct_site_id",
    "trx_date": "invoice_cm_date",
    "gl_date": "invoice_cm_date",
    "purchase_order": "cust_po_number",
    "unit_standard_price": "price",
    "unit_selling_price": "price",
}


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("error_msg IS NULL")


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("error_msg IS NOT NULL")


def build_line_keys(lines: DataFrame, context: str) -> DataFrame:
    """Add ``trx_number`` and the join key between a line and its distribution: the context and three attributes.

    The first attribute, the group key, keeps the original invoice number even after the invoice is split.
    """
    attribute_exprs = (
        "concat(first_number, '-', cust_trx_type_id)",
        "invoice_cm_number",
        "string(line_number)",
    )
    keys = {name: F.expr(expr) for name, expr in zip(ATTRIBUTES, attribute_exprs)}
    return lines.withColumns(
        {CONTEXT: F.lit(context), **keys, "trx_number": F.col("first_number")}
    )


def build_invoice_lines(
    keyed_lines: DataFrame, defaults: InterfaceDefaults, run_time: datetime
) -> DataFrame:
    """Build one ``interface_lines`` row per accepted line from ``build_line_keys``."""
    user_id = F.lit(defaults.user_id)
    run_timestamp = timestamp_ntz_literal(run_time)
    constants = {
        "batch_source_name": F.lit(defaults.batch_source_name),
        "line_type": F.lit(defaults.line_type),
        "uom_code": F.lit(defaults.uom_code),
        "set_of_books_id": F.lit(defaults.set_of_books_id),
        "org_id": F.lit(defaults.org_id),
        "currency_code": F.lit(defaults.currency_code),
        "created_by": user_id,
        "creation_date": run_timestamp,
        "last_updated_by": user_id,
        "last_update_date": run_timestamp,
        "conversion_type": F.lit(defaults.conversion_type),
        "conversion_rate": F.lit(defaults.conversion_rate),
        "printing_option": F.lit(defaults.printing_option),
    }
    overrides = (
        {"unit_standard_price": "coalesce(list_price, price)"}
        if "list_price" in keyed_lines.columns
        else {}
    )
    return _conform_to_schema(
        keyed_lines, LINES, constants, _LINE_COLUMN_MAPPING | overrides
    )


def build_revenue_distributions(
    keyed_lines: DataFrame, defaults: InterfaceDefaults
) -> DataFrame:
    """Build one ``interface_distributions`` row per line, posting its full amount to its ten-segment account."""
    constants = {
        "account_class": F.lit(defaults.account_class),
        "dist_percent": F.lit(defaults.dist_percent),
        "org_id": F.lit(defaults.org_id),
    }
    return _conform_to_schema(keyed_lines, DISTRIBUTIONS, constants, {})


def build_item_audit_report(lines: DataFrame) -> DataFrame:
    """Report the item code and revenue stream of every line with a cost account, whether accepted or rejected."""
    report_expr = (
        f"concat(item_code, '-', coalesce({REVENUE_STREAM}, '')) AS report_line"
    )
    return lines.filter("has_cost_account").selectExpr(report_expr)


def _conform_to_schema(
    df: DataFrame,
    table: str,
    constants: Mapping[str, Column],
    source_exprs: Mapping[str, str],
) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with null."""
    df = df.withColumns(dict(constants))
    source_exprs = {**{name: name for name in df.columns}, **source_exprs}
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[table]
        )
    )
