"""Reconciliation checks between pairs of tables.

Both sides are unioned and aggregated once instead of joined. This avoids fan-out from duplicate keys,
groups null keys together, and lets partial aggregation reduce hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import total
from ledgerflow.sources.schemas import ATTRIBUTES, DOCUMENT_NUMBER


def reconcile_lines_with_distributions(
    lines: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Check that each line key has exactly one line and one revenue distribution of the same amount."""
    unioned = lines.selectExpr(*ATTRIBUTES, "true AS is_line", "amount").unionByName(
        revenue.selectExpr(*ATTRIBUTES, "false AS is_line", "amount")
    )
    totals = unioned.groupBy(*ATTRIBUTES).agg(
        F.expr("count_if(is_line) AS line_count"),
        F.expr("count_if(NOT is_line) AS distribution_count"),
        F.expr("sum(amount) FILTER (WHERE is_line) AS line_amount"),
        F.expr("sum(amount) FILTER (WHERE NOT is_line) AS distribution_amount"),
    )
    status_expr = """CASE
        WHEN distribution_count = 0 THEN 'no_distribution'
        WHEN line_count = 0 THEN 'no_line'
        WHEN line_count > 1 OR distribution_count > 1 THEN 'repeated'
        WHEN line_amount IS DISTINCT FROM distribution_amount THEN 'amount_differs'
        ELSE 'ok'
    END"""
    return totals.withColumn("status", F.expr(status_expr))


def reconcile_feed_with_lines(billed_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare row counts and quantities between billed feed rows and invoice lines for each document number."""
    unioned = billed_rows.selectExpr(
        "invoice_cm_number AS document_number", "true AS in_feed", "quantity"
    ).unionByName(
        lines.selectExpr(
            f"{DOCUMENT_NUMBER} AS document_number", "false AS in_feed", "quantity"
        )
    )
    totals = unioned.groupBy("document_number").agg(
        F.expr("count_if(in_feed) AS feed_rows"),
        F.expr("count_if(NOT in_feed) AS line_rows"),
        total("quantity", where="in_feed").alias("feed_quantity"),
        total("quantity", where="NOT in_feed").alias("line_quantity"),
    )
    status_expr = """CASE
        WHEN line_rows = 0 THEN 'not_invoiced'
        WHEN feed_rows = 0 THEN 'not_in_feed'
        WHEN feed_rows <> line_rows THEN 'count_differs'
        WHEN feed_quantity <> line_quantity THEN 'quantity_differs'
        ELSE 'ok'
    END"""
    return totals.withColumn("status", F.expr(status_expr))
