"""Settlement jobs as queries: each updates the tables in ``source`` and reads back the result.

Output is published at ``target``, by default a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.functions.amounts import total
from ledgerflow.operators.lookup import join_lookup, join_skewed
from ledgerflow.plans import settlement
from ledgerflow.sources.books import open_books
from ledgerflow.sources.scans import scan_posted
from ledgerflow.sources.schemas import (
    ATTRIBUTES,
    DISTRIBUTIONS,
    DOCUMENT_NUMBER,
    FEED,
    GROUP_KEY,
    LINE_KEY,
    LINES,
    RELEASED_DISTRIBUTIONS,
    RELEASED_LINES,
)

DEFAULT_BACK_OUT_SINCE = datetime(2023, 7, 1)


def release_complete_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Release valid invoices to receivables and return each invoice's status, totals and any hold reasons."""
    books = settlement.release_invoices(open_books(spark, source, target), settings)
    released = _compute_invoice_totals(
        books.read_last_added(RELEASED_LINES),
        books.read_last_added(RELEASED_DISTRIBUTIONS),
    )
    held = _compute_invoice_totals(
        scan_posted(books, settings), books.scan(DISTRIBUTIONS)
    )
    invoices = released.withColumn("status", F.lit("released")).union(
        held.withColumn("status", F.lit("held"))
    )
    return invoices.join(
        books.read(settlement.HELD_INVOICES), "trx_number", "left"
    ).select(
        "trx_number", "status", "reasons", "line_count", "distribution_count", "amount"
    )


def reverse_double_billing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reverse duplicate billing lines and return each one's credit line and distribution, or why it was skipped."""
    books = settlement.reverse_excess_lines(open_books(spark, source, target), settings)
    detail_columns = (
        f"{GROUP_KEY} AS group_key",
        "cust_trx_type_id",
        "term_id",
        "quantity",
        "amount",
    )
    lines = books.read_last_added(LINES).selectExpr(
        *LINE_KEY, "trx_number", "line_number", *detail_columns
    )
    distributions = books.read_last_added(DISTRIBUTIONS).selectExpr(
        *LINE_KEY, "amount AS distribution_amount", *SEGMENTS
    )
    sale_columns = (
        f"original.{DOCUMENT_NUMBER} AS document_number",
        "original.inventory_item_id",
    )
    original_columns = (*sale_columns, "old_trx_number", "old_line_number")
    reversals = books.read_last_added(settlement.REVERSALS).selectExpr(
        *LINE_KEY, *original_columns, "'reversed' AS status"
    )
    credits = (
        reversals.join(lines, list(LINE_KEY))
        .join(distributions, list(LINE_KEY))
        .drop(*LINE_KEY)
    )
    unreversed_lines = books.read(settlement.UNREVERSED_LINES).selectExpr(
        *original_columns, "status"
    )
    return credits.unionByName(unreversed_lines, allowMissingColumns=True)


def back_out_posting_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime = DEFAULT_BACK_OUT_SINCE,
) -> DataFrame:
    """Back out runs from ``since`` onward and return each withdrawn line's feed status and distribution count."""
    books = settlement.back_out_runs(open_books(spark, source, target), settings, since)
    detail_columns = (
        "trx_number",
        "line_number",
        "creation_date",
        "amount",
        "sequence_no",
    )
    lines = books.read_last_added(settlement.WITHDRAWN_LINES).select(
        *LINE_KEY, *detail_columns
    )
    with_counts = join_skewed(
        lines,
        _count_distributions(books.read_last_added(settlement.WITHDRAWN_DISTRIBUTIONS)),
        LINE_KEY,
    )
    with_status = join_skewed(
        with_counts,
        books.scan(FEED).select("sequence_no", "process_flag"),
        ["sequence_no"],
    )
    return with_status.selectExpr(
        *ATTRIBUTES,
        *detail_columns,
        "process_flag",
        "coalesce(entries, 0) AS distribution_count",
    )


def _count_distributions(distributions: DataFrame) -> DataFrame:
    return distributions.groupBy(*LINE_KEY).agg(F.count("*").alias("entries"))


def _compute_invoice_totals(lines: DataFrame, distributions: DataFrame) -> DataFrame:
    numbered = lines.filter("trx_number IS NOT NULL")
    line_totals = numbered.groupBy("trx_number", *LINE_KEY).agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    sum_columns = {
        "line_count": "lines",
        "distribution_count": "entries",
        "amount": "amount",
    }
    with_counts = join_lookup(
        line_totals, _count_distributions(distributions), LINE_KEY
    )
    return with_counts.groupBy("trx_number").agg(
        *(total(column).alias(name) for name, column in sum_columns.items())
    )
