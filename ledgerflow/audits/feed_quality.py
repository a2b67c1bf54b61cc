"""Feed data quality checks for issues that posting does not detect: skipped, duplicate, late and outlier rows."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DONE, PENDING, REJECTED, Settings
from ledgerflow.functions.amounts import total
from ledgerflow.functions.dates import age_in_days, as_date
from ledgerflow.functions.status import is_billable
from ledgerflow.functions.text import is_true, trim_to_null
from ledgerflow.operators.feed import (
    CONTENT_COLUMNS,
    DOCUMENT_KEY,
    filter_document_rows,
    normalize_content_columns,
    with_customer,
)
from ledgerflow.operators.items import normalize_feed_items
from ledgerflow.operators.lookup import (
    join_lookup,
    join_skewed,
    find_duplicate_candidates,
)
from ledgerflow.operators.ordering import with_running_totals
from ledgerflow.sources.scratch import materialize


def find_stuck_rows(feed: DataFrame, settings: Settings, as_of: date) -> DataFrame:
    """Return rows that appear pending and in scope but are skipped by every run, with the reason and their age."""
    account_digits = re.sub("[^0-9]", "", settings.feed_customer).lstrip("0")
    flag = trim_to_null("process_flag")
    customer = F.col("customer")
    appears_pending = flag.isNull() | flag.isin(PENDING, PENDING.lower())
    digits = F.expr("trim(LEADING '0' FROM regexp_replace(customer, '[^0-9]', ''))")
    reason = (
        F.when(~F.col("process_flag").eqNullSafe(PENDING), "bad_flag")
        .when(~customer.eqNullSafe(settings.feed_customer), "bad_customer")
        .when(is_billable() & F.isnull("invoice_cm_number"), "no_document_number")
        .when(
            is_billable() & F.isnull("invoice_cm_type_description"), "no_document_type"
        )
    )
    stuck_rows = with_customer(feed).filter(
        appears_pending
        & reason.isNotNull()
        & (customer.isNull() | (digits == account_digits))
    )
    return stuck_rows.select(
        "sequence_no",
        reason.alias("reason"),
        age_in_days("loaded_at", as_of).alias("age_days"),
    )


def find_resent_lines(feed: DataFrame) -> DataFrame:
    """Return rows that duplicate the content of an earlier row.

    ``billing_risk`` flags pending duplicates whose original is done or pending.
    """
    load_columns = ("loaded_at", "sequence_no", "process_flag")
    normalized = normalize_content_columns(feed).filter("invoice_cm_number IS NOT NULL")
    candidates = find_duplicate_candidates(
        normalized.select(*CONTENT_COLUMNS, *load_columns), CONTENT_COLUMNS
    )
    originals = candidates.groupBy(*CONTENT_COLUMNS).agg(
        F.count("*").alias("copies"), F.min(F.struct(*load_columns)).alias("original")
    )
    duplicates = join_skewed(
        candidates,
        originals.filter("copies > 1"),
        CONTENT_COLUMNS,
        "inner",
        nulls_match=True,
    )
    is_billing_risk = (F.col("process_flag") == PENDING) & F.col(
        "original.process_flag"
    ).isin(DONE, PENDING)
    return duplicates.filter("sequence_no <> original.sequence_no").select(
        "sequence_no",
        F.expr("original.sequence_no AS original_sequence_no"),
        F.expr(
            "(loaded_at - original.loaded_at) DIV INTERVAL 1 SECOND AS delay_seconds"
        ),
        is_true(is_billing_risk).alias("billing_risk"),
    )


def find_late_lines(feed: DataFrame) -> DataFrame:
    """Return rows loaded after their document's first load date, with the delay and the rank of their load date."""
    document_rows = filter_document_rows(feed).withColumn("day", as_date("loaded_at"))
    # Deduplicate to one row per document and day so that window size does not depend on line count.
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("day")
    load_dates = (
        document_rows.select(*DOCUMENT_KEY, "day")
        .distinct()
        .withColumns(
            {
                "arrival_number": F.row_number().over(document_window),
                "first_day": F.first("day").over(document_window),
                "previous_day": F.lag("day").over(document_window),
            }
        )
    )
    return join_skewed(
        document_rows,
        load_dates.filter("arrival_number > 1"),
        [*DOCUMENT_KEY, "day"],
        "inner",
    ).selectExpr(
        "sequence_no",
        "datediff(day, first_day) AS days_late",
        "arrival_number",
        "datediff(day, previous_day) AS days_since_previous",
        "trunc(day, 'month') > trunc(first_day, 'month') AS crosses_month",
    )


def find_partially_posted_documents(feed: DataFrame) -> DataFrame:
    """Return documents with both billed and unbilled (rejected or pending) rows, and their most frequent error."""
    billable_rows = filter_document_rows(
        feed.filter(is_billable() & F.col("process_flag").isin(DONE, REJECTED, PENDING))
    )
    by_status = billable_rows.groupBy(*DOCUMENT_KEY, "process_flag", "error_msg").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        F.min("loaded_at").alias("since"),
    )
    is_unbilled = f"process_flag <> '{DONE}'"
    is_rejected = f"process_flag = '{REJECTED}'"
    error_sort_key = f"CASE WHEN {is_rejected} AND error_msg IS NOT NULL THEN struct(-row_count, error_msg) END"
    documents = by_status.groupBy(*DOCUMENT_KEY).agg(
        total("row_count", where=f"process_flag = '{DONE}'").alias("done_rows"),
        total("row_count", where=is_rejected).alias("rejected_rows"),
        total("row_count", where=f"process_flag = '{PENDING}'").alias("pending_rows"),
        total("quantity", where=is_unbilled)
        .cast("decimal(28,4)")
        .alias("unbilled_quantity"),
        F.expr(f"min(CASE WHEN {is_unbilled} THEN since END) AS waiting_since"),
        F.expr(f"min({error_sort_key}).error_msg AS top_error"),
    )
    return documents.filter("done_rows > 0 AND rejected_rows + pending_rows > 0")


def summarize_rejection_backlog(rejected_rows: DataFrame, as_of: date) -> DataFrame:
    """Count rejected rows per customer and reason in 90-day aging buckets."""
    with_age = with_customer(rejected_rows).withColumn(
        "age", age_in_days("loaded_at", as_of)
    )
    return with_age.groupBy("customer", "error_msg").agg(
        F.expr("count_if(age <= 90) AS rows_to_90"),
        F.expr("count_if(age BETWEEN 91 AND 180) AS rows_to_180"),
        F.expr("count_if(age BETWEEN 181 AND 270) AS rows_to_270"),
        F.expr("count_if(age > 270) AS rows_older"),
        F.max("age").alias("oldest_days"),
        F.count_distinct("invoice_cm_number", "invoice_cm_type_description").alias(
            "document_count"
        ),
    )


def find_quantity_outliers(
    feed: DataFrame, settings: Settings, min_rows: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Return rows whose absolute quantity is more than ``mad_threshold`` MADs above their item's median.

    The median absolute deviation (MAD) has a lower bound of 1. Both medians are exact and are computed
    from a histogram of each item's quantities rather than from individual rows.
    """
    quantities = (
        normalize_feed_items(feed.filter("quantity <> 0"), settings)
        .filter("item_key IS NOT NULL")
        .selectExpr("sequence_no", "item_key", "abs(quantity) AS units")
    )
    counts = quantities.groupBy("item_key", "units").agg(F.count("*").alias("weight"))
    item_stats = counts.groupBy("item_key").agg(
        F.sum("weight").alias("item_rows"), F.expr("max(units) - min(units) AS span")
    )
    # Prune items whose quantity range is too narrow to contain an outlier, regardless of the median.
    candidates = item_stats.filter(
        (F.col("item_rows") >= min_rows) & (F.col("span") > mad_threshold)
    ).drop("span")
    histogram = materialize(join_lookup(counts, candidates, ["item_key"], "inner"))

    with_median = join_skewed(
        histogram, _lower_median(histogram, "units", "median_units"), ["item_key"]
    )
    with_median = materialize(
        with_median.withColumn(
            "distance", F.expr("CAST(abs(units - median_units) AS DECIMAL(18,4))")
        )
    )
    with_mad = join_skewed(
        with_median, _lower_median(with_median, "distance", "deviation"), ["item_key"]
    )
    outliers = with_mad.filter(
        F.expr("units - median_units")
        > F.expr("greatest(deviation, 1)") * mad_threshold
    )
    outlier_stats = materialize(
        outliers.select("item_key", "units", "median_units", "deviation")
    )
    return join_skewed(quantities, outlier_stats, ["item_key", "units"], "inner")


def _lower_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
    cumulative = with_running_totals(
        histogram, group=["item_key"], order=[value_col], sums={"reached": "weight"}
    )
    return (
        cumulative.filter("2 * reached >= item_rows")
        .groupBy("item_key")
        .agg(F.min(value_col).alias(output_col))
    )
