"""Route lines to transaction types and build their revenue accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import INVOICE_CLASS, RevenueShareRule, Settings
from ledgerflow.functions.accounts import (
    ITEM_FORMAT,
    ITEM_SEGMENTS,
    SEGMENTS,
    TYPE_SEGMENTS,
    routed_trx_type,
    trx_type_for_route,
)
from ledgerflow.functions.text import is_true
from ledgerflow.operators.customers import BILL_TO
from ledgerflow.operators.lookup import join_lookup, join_skewed, build_unique_lookup


def join_type_accounts(trx_types: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Join transaction types to their revenue accounts, keeping duplicates from both sides."""
    accounts = ledger_accounts.selectExpr(
        "code_combination_id AS gl_id_rev", *TYPE_SEGMENTS
    )
    return trx_types.join(accounts, "gl_id_rev")


def join_item_accounts(catalog: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Join catalogue rows to their cost accounts. ``copies`` is the account's row count in the chart of accounts."""
    chart_of_accounts = ledger_accounts.selectExpr(
        "code_combination_id AS cost_of_sales_account", *ITEM_SEGMENTS
    )
    accounts = build_unique_lookup(
        chart_of_accounts, ["cost_of_sales_account"], count_as="copies"
    )
    return join_lookup(catalog, accounts, ["cost_of_sales_account"], "inner")


def revenue_accounts(type_accounts: DataFrame) -> DataFrame:
    """Return the account segments of types with exactly one row in the ``join_type_accounts`` output."""
    type_lookup = build_unique_lookup(
        type_accounts.select("cust_trx_type_id", *TYPE_SEGMENTS),
        ["cust_trx_type_id"],
        "_rows",
    )
    return type_lookup.filter("_rows = 1").selectExpr(
        "cust_trx_type_id", "true AS has_revenue_account", *TYPE_SEGMENTS
    )


def resolve_cost_accounts(catalog: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Return the account segments of items with exactly one cost account."""
    joined = join_item_accounts(catalog, ledger_accounts).select(
        "inventory_item_id", "copies", *ITEM_SEGMENTS
    )
    item_lookup = build_unique_lookup(joined, ["inventory_item_id"]).filter(
        "copies = 1"
    )
    return item_lookup.selectExpr(
        "inventory_item_id", "true AS has_cost_account", *ITEM_SEGMENTS
    )


def item_cost_segments(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``has_cost_account`` and the item's seven segments from the ``resolve_cost_accounts`` output."""
    joined = join_lookup(rows, costs, ["inventory_item_id"])
    return joined.withColumn("has_cost_account", F.isnotnull("has_cost_account"))


def route_trx_type(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add ``cust_trx_type_id`` by business line. A line without a cost account keeps its header's type."""
    routed_type = routed_trx_type(F.col("type_class") == INVOICE_CLASS, settings)
    resolved_type = F.when(F.col("has_cost_account"), routed_type).otherwise(
        F.col("header_type_id")
    )
    return lines.withColumn("cust_trx_type_id", resolved_type)


def with_expected_type(
    posted_lines: DataFrame, costs: DataFrame, settings: Settings
) -> DataFrame:
    """Return posted lines with a routed type and a cost account, adding ``expected_type_id`` under current rules."""
    routes = [*settings.routes.values(), settings.default_route]
    posted_type = F.col("cust_trx_type_id")
    is_invoice = posted_type.isin([route.invoice_type for route in routes])
    routed_lines = posted_lines.filter(
        is_invoice | posted_type.isin([route.credit_type for route in routes])
    )
    with_cost_accounts = join_skewed(
        routed_lines, costs, ["inventory_item_id"], "inner"
    )
    return with_cost_accounts.withColumn(
        "expected_type_id", routed_trx_type(is_invoice, settings)
    )


def is_revenue_share(rule: RevenueShareRule) -> Column:
    """Return whether the row's item format and ``rights`` match the rule. Never null."""
    return is_true(
        (F.col(ITEM_FORMAT) == rule.item_format) & (F.col("rights") == rule.rights)
    )


def apply_rights_override(
    lines: DataFrame, bill_to: DataFrame, rule: RevenueShareRule
) -> DataFrame:
    """Reassign ``overridden`` lines to the partner's account and transaction types.

    If that account has no bill-to details, the lines are not reassigned and ``lacks_partner`` is true.
    """
    is_overridden = is_revenue_share(rule)
    billing_columns = ("account_number", *BILL_TO)
    partners = bill_to.select(
        F.col("account_number").alias("_partner_number"),
        F.struct(*billing_columns).alias("_partner"),
    )
    revenue_share_type = trx_type_for_route(
        rule.route, F.col("type_class") == INVOICE_CLASS
    )
    updates = {
        **{
            name: F.expr(
                f"CASE WHEN _partner IS NULL THEN {name} ELSE _partner.{name} END"
            )
            for name in billing_columns
        },
        "cust_trx_type_id": F.when(
            F.isnull("_partner"), F.col("cust_trx_type_id")
        ).otherwise(revenue_share_type),
        "lacks_partner": F.expr("overridden AND _partner IS NULL"),
    }
    flagged = lines.withColumns(
        {
            "overridden": is_overridden,
            "_partner_number": F.when(is_overridden, rule.account_number),
        }
    )
    joined = join_lookup(flagged, partners, ["_partner_number"])
    return joined.withColumns(updates).drop("_partner_number", "_partner")


def revalidate_trx_type(lines: DataFrame, revenue: DataFrame) -> DataFrame:
    """Add ``has_revenue_account`` and the transaction type's three segments from the ``revenue_accounts`` output."""
    joined = join_lookup(lines, revenue, ["cust_trx_type_id"])
    return joined.withColumn("has_revenue_account", F.isnotnull("has_revenue_account"))


def compose_revenue_account(lines: DataFrame) -> DataFrame:
    """Set all ten segments to null unless the line has both a revenue account and a cost account.

    Accepted lines always have both, so posting itself does not need this step.
    """
    has_both_accounts = "has_revenue_account AND has_cost_account"
    return lines.withColumns(
        {
            name: F.expr(f"CASE WHEN {has_both_accounts} THEN {name} END")
            for name in SEGMENTS
        }
    )
