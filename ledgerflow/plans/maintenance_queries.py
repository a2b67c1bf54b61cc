"""Query wrappers for the maintenance jobs: each runs a job on the tables in ``source`` and returns its results.

Output is published at ``target``, by default a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.status import is_billable
from ledgerflow.functions.text import is_true
from ledgerflow.operators.lookup import join_skewed
from ledgerflow.plans import maintenance
from ledgerflow.plans.posting import next_number
from ledgerflow.sources.books import open_books
from ledgerflow.sources.scans import scan_pending
from ledgerflow.sources.schemas import ARCHIVE, CONTEXT, FEED, LINE_KEY, LINES

DEFAULT_ARCHIVE_CUTOFF = datetime(2023, 7, 1)


def close_zero_quantity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Close pending zero-quantity rows without billing; return every row's status and whether it was closed."""
    initial_books = open_books(spark, source, target)
    statuses_df = maintenance.close_zero_rows(initial_books, settings).scan(FEED)
    closed_df = (
        scan_pending(initial_books, settings)
        .filter(~is_billable())
        .selectExpr("sequence_no", "true AS closed")
    )
    flagged_df = statuses_df.join(closed_df, "sequence_no", "left")
    return flagged_df.selectExpr(
        "sequence_no", "process_flag", "error_msg", "closed IS NOT NULL AS closed"
    )


def split_mixed_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign a new number to each group of a mixed invoice; return every line's old and new invoice number."""
    initial_books = open_books(spark, source, target)
    books = maintenance.split_invoices(initial_books, settings)
    join_keys = (*LINE_KEY, "line_number", "amount")
    lines_df = books.scan(LINES).select(*join_keys, "trx_number")
    is_renumbered = is_true(F.col("trx_number") >= next_number(initial_books))
    old_numbers_df = books.read(maintenance.RENUMBERED_LINES).drop("trx_number")
    renumbered_df = join_skewed(
        old_numbers_df,
        lines_df.filter(is_renumbered).distinct(),
        join_keys,
        nulls_match=True,
    )
    return renumbered_df.union(
        lines_df.filter(~is_renumbered).select(*join_keys, "trx_number", "trx_number")
    )


def repair_missing_distributions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert missing revenue distributions; return each repair or the reason it could not be made."""
    books = maintenance.repair_distributions(
        open_books(spark, source, target), settings
    )
    return books.read(maintenance.REPAIRS).drop(CONTEXT)


def reprice_posted_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reprice interface lines and their distributions from the price list; return the changed lines."""
    books = maintenance.reprice_lines(open_books(spark, source, target), settings)
    return books.read(maintenance.PRICE_CHANGES).drop(CONTEXT)


def archive_settled_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move old, fully processed documents to the monthly archive; return every row's current location."""
    books = maintenance.archive_documents(open_books(spark, source, target), cutoff)
    archived_df = books.read(ARCHIVE).selectExpr(
        "sequence_no", "'archive' AS location", "archive_month"
    )
    staged_df = books.scan(FEED).selectExpr("sequence_no", "'staging' AS location")
    return archived_df.unionByName(staged_df, allowMissingColumns=True)
