"""Control totals for a run's expected outcomes and for the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import PENDING, REJECTED, Settings
from ledgerflow.functions.amounts import total
from ledgerflow.functions.status import has_document, has_status, is_billable
from ledgerflow.plans.posting import next_number
from ledgerflow.sources.books import Books
from ledgerflow.sources.schemas import CONTEXT, DISTRIBUTIONS, FEED, LINES

_DOCUMENT_KEY = ("invoice_cm_number", "invoice_cm_type_description")


def compute_outcome_totals(
    feed_df: DataFrame,
    failed_headers_df: DataFrame,
    lines_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate rows, documents, quantity and amount by outcome and reason, counting each feed row exactly once."""
    skipped_outcome = (
        F.when(~has_status(PENDING, settings), "untouched")
        .when(~is_billable(), "closed_zero")
        .when(~has_document(), "no_key")
    )
    common_columns = (*_DOCUMENT_KEY, "quantity")
    line_outcome = (
        "CASE WHEN error_msg IS NULL THEN 'posted' ELSE 'line_error' END AS outcome"
    )
    outcomes_df = (
        lines_df.selectExpr(*common_columns, line_outcome, "error_msg", "amount")
        .unionByName(
            failed_headers_df.selectExpr(
                *common_columns, "'header_error' AS outcome", "error_msg"
            ),
            True,
        )
        .unionByName(
            feed_df.select(*common_columns, skipped_outcome.alias("outcome")).filter(
                "outcome IS NOT NULL"
            ),
            True,
        )
    )
    return outcomes_df.groupBy(
        "outcome", F.expr("coalesce(error_msg, 'none') AS reason")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*_DOCUMENT_KEY).alias("document_count"),
        total("quantity").alias("quantity"),
        total("amount").alias("amount"),
    )


def compute_published_totals(books: Books, settings: Settings) -> DataFrame:
    """Return one row of counts and sums over the published feed and both interface tables."""
    is_open = has_status(PENDING, settings) & is_billable() & has_document()
    invoice_number = F.when(
        F.col(CONTEXT) == settings.interface.context, F.col("trx_number")
    )
    combined_df = (
        books.scan(FEED)
        .select(
            is_open.alias("is_open"),
            (F.col("process_flag") == REJECTED).alias("is_error"),
        )
        .unionByName(
            books.scan(LINES).select(
                F.lit(True).alias("is_line"), "amount", invoice_number.alias("invoice")
            ),
            True,
        )
        .unionByName(
            books.scan(DISTRIBUTIONS).selectExpr("true AS is_distribution", "amount"),
            True,
        )
    )
    return combined_df.agg(
        F.count_if("is_open").alias("open_rows"),
        F.count_if("is_error").alias("error_rows"),
        F.count_if("is_line").alias("line_rows"),
        F.count_if("is_distribution").alias("distribution_rows"),
        total("amount", where="is_line").alias("line_amount"),
        total("amount", where="is_distribution").alias("distribution_amount"),
        F.count_distinct("invoice").alias("invoice_count"),
        F.lit(next_number(books)).cast("long").alias("next_number"),
    )
