"""Manage the feed as a work queue: select rows to process and write back their statuses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DONE, PENDING, Settings
from ledgerflow.functions.dates import month_start, timestamp_ntz_literal
from ledgerflow.functions.status import has_status, is_billable
from ledgerflow.functions.text import all_not_null, trim_to_null
from ledgerflow.operators.lookup import join_on_sequential_key, join_skewed
from ledgerflow.operators.sieve import join_sparse

# Feed rows with the same key belong to one invoice or credit memo.
DOCUMENT_KEY = ("customer", "invoice_cm_number", "invoice_cm_type_description")
# Feed rows that match on these columns after ``normalize_content_columns`` have duplicate content.
CONTENT_COLUMNS = (
    *DOCUMENT_KEY,
    "invoice_cm_date",
    "item_number",
    "quantity",
    "cust_po_number",
)


class FeedIdentityError(ValueError):
    """A ``sequence_no`` is null or duplicated, so statuses cannot be written back safely."""


def has_unique_sequence_numbers(feed: DataFrame) -> bool:
    """Return whether every ``sequence_no`` is unique and non-null.

    Each block of 64 numbers is aggregated into one bitmask before the shuffle. A block with more rows
    than set bits contains a duplicate or a null.
    """
    blocks = feed.groupBy(F.shiftright("sequence_no", 6)).agg(
        F.expr(
            "count(*) - coalesce(bit_count(bit_or(shiftleft(1L, int(sequence_no & 63)))), 0) AS surplus"
        )
    )
    return not blocks.agg(F.sum("surplus")).first()[0]


def check_sequence_numbers(feed: DataFrame) -> None:
    """Raise ``FeedIdentityError`` with an example if any ``sequence_no`` is null or duplicated."""
    if not has_unique_sequence_numbers(feed):
        violation = (
            feed.groupBy("sequence_no")
            .count()
            .filter("sequence_no IS NULL OR `count` > 1")
            .first()
        )
        raise FeedIdentityError(
            f"{violation['count']} feed row(s) have sequence_no {violation['sequence_no']}."
        )


def with_customer(feed: DataFrame) -> DataFrame:
    return feed.withColumn("customer", trim_to_null("customer_number"))


def normalize_content_columns(feed: DataFrame) -> DataFrame:
    """Trim customer and item numbers, since a resent line may have different padding."""
    return feed.withColumns(
        {
            "customer": trim_to_null("customer_number"),
            "item_number": trim_to_null("item_number"),
        }
    )


def filter_document_rows(feed: DataFrame) -> DataFrame:
    """Add ``customer`` and keep rows with no nulls in their document key."""
    return with_customer(feed).filter(all_not_null(*DOCUMENT_KEY))


def close_zero_quantity(feed: DataFrame, settings: Settings) -> DataFrame:
    """Mark pending zero-quantity rows as done, leaving their error message unchanged."""
    updated_flag = F.when(
        has_status(PENDING, settings) & ~is_billable(), DONE
    ).otherwise(F.col("process_flag"))
    return feed.withColumn("process_flag", updated_flag)


def open_rows(pending_rows: DataFrame) -> DataFrame:
    """Return pending rows that can be posted. Rows without a document number or type stay pending."""
    return filter_document_rows(pending_rows.filter(is_billable()))


def select_documents(feed: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep the rows whose document number is in the first column of ``selection``."""
    return join_skewed(
        feed, get_selected_document_numbers(selection), ["invoice_cm_number"], "semi"
    )


def get_selected_document_numbers(selection: DataFrame) -> DataFrame:
    return selection.select(
        selection[0].cast("string").alias("invoice_cm_number")
    ).distinct()


def requeue(feed: DataFrame, selection: DataFrame | None) -> DataFrame:
    """Reset the selected documents' rows to pending, or all rows if ``selection`` is None."""
    if selection is None:
        return feed.withColumn("process_flag", F.lit(PENDING))
    flagged = join_skewed(
        feed,
        get_selected_document_numbers(selection).withColumn("_flag", F.lit(PENDING)),
        ["invoice_cm_number"],
    )
    return flagged.withColumn("process_flag", F.coalesce("_flag", "process_flag")).drop(
        "_flag"
    )


def merge_statuses(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update the flag and error message of each row with an outcome. Success clears any previous message."""
    statuses = outcomes.selectExpr(
        "sequence_no", "process_flag AS _flag", "error_msg AS _message"
    )
    merged = join_on_sequential_key(feed, statuses, "sequence_no").withColumns(
        {
            "process_flag": F.coalesce("_flag", "process_flag"),
            "error_msg": F.expr(
                "CASE WHEN _flag IS NULL THEN error_msg ELSE _message END"
            ),
        }
    )
    return merged.drop("_flag", "_message")


def find_settled_documents(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return documents whose rows are all done and loaded before ``cutoff``, with their latest load month."""
    is_settled = F.col("process_flag").eqNullSafe(DONE) & (
        F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    )
    documents = (
        filter_document_rows(feed)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.bool_and(is_settled).alias("settled"),
            F.max(month_start("loaded_at")).alias("archive_month"),
        )
    )
    return documents.filter("settled").drop("settled")


def with_archive_month(feed: DataFrame, settled_documents: DataFrame) -> DataFrame:
    """Add ``archive_month`` for rows whose document is in the ``find_settled_documents`` output."""
    return join_sparse(with_customer(feed), settled_documents, DOCUMENT_KEY).drop(
        "customer"
    )
