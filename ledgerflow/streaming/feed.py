"""Streaming jobs that monitor the sales feed. Each job maintains one published table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.amounts import negative_total, positive_total, total
from ledgerflow.functions.dates import as_date, timestamp_ntz_literal
from ledgerflow.operators.feed import (
    CONTENT_COLUMNS,
    DOCUMENT_KEY,
    filter_document_rows,
    normalize_content_columns,
)
from ledgerflow.operators.items import (
    build_item_lookup,
    match_items,
    normalize_feed_items,
)
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.scans import scan_catalog
from ledgerflow.sources.scratch import materialize
from ledgerflow.streaming.batches import add_stored_totals, publish_batches, upsert

DAILY_TOTALS = "daily_feed_totals"
DISTINCT_LINES = "distinct_feed_lines"
DELIVERIES = "document_deliveries"
INVALID_ITEM_RATE = "invalid_item_rate"


def total_by_day(
    arrivals: DataFrame,
    books: Books,
    interval: str | None = None,
    days_allowed: int = 3,
) -> StreamingQuery:
    """Maintain control totals by business date and document type. Late rows update their original date."""
    dated_df = arrivals.withColumn("business_date", as_date("invoice_cm_date"))
    keys = ("business_date", "invoice_cm_type_description")
    totals = dated_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(quantity = 0) AS zero_rows"),
        positive_total("quantity").alias("sold"),
        negative_total("quantity").alias("returned"),
        F.count_if(
            F.datediff(as_date("loaded_at"), "business_date") > days_allowed
        ).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        upsert(draft, DAILY_TOTALS, updates_df, keys)

    return publish_batches(totals, books, DAILY_TOTALS, write_batch, interval, "update")


def drop_resent_lines(
    arrivals: DataFrame, books: Books, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate lines by content and append each one once, no matter how late a duplicate arrives.

    Uses an aggregation because, unlike streaming deduplication, it combines duplicates before the shuffle.
    The state holds one row per distinct line, which counts as new until it appears in a second micro-batch.
    """
    grouped = (
        normalize_content_columns(arrivals)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*CONTENT_COLUMNS)
    )
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    distinct_lines = grouped.agg(F.min("sequence_no").alias("sequence_no"), is_new)

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        draft.append(DISTINCT_LINES, updates_df.filter("is_new").drop("is_new"))

    return publish_batches(
        distinct_lines, books, DISTINCT_LINES, write_batch, interval, "update"
    )


def gather_deliveries(
    arrivals: DataFrame,
    books: Books,
    interval: str | None = None,
    quiet_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each document's lines into deliveries, splitting on gaps longer than ``quiet_minutes``.

    A late line can extend a stored session or merge two. Only sessions within the gap duration of the
    batch's time range are read back and merged again.
    """
    session_gap = timedelta(minutes=quiet_minutes)

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        spans = _aggregate_time_slots(batch_df, quiet_minutes)
        if draft.base.has(DELIVERIES):
            spans = materialize(spans)
            batch_start, batch_end = spans.selectExpr(
                "min(first_loaded_at)", "max(last_loaded_at)"
            ).first()
            if batch_start is None:
                return
            in_range = (
                F.col("last_loaded_at")
                >= timestamp_ntz_literal(batch_start - session_gap)
            ) & (
                F.col("first_loaded_at")
                <= timestamp_ntz_literal(batch_end + session_gap)
            )
            spans = spans.unionByName(draft.base.read(DELIVERIES).filter(in_range))
            draft.rewrite(
                DELIVERIES,
                lambda df: df.filter(in_range),
                lambda df: df.filter(~in_range),
            )
        draft.append(DELIVERIES, _merge_sessions(spans, quiet_minutes))

    document_lines = filter_document_rows(arrivals).select(
        *DOCUMENT_KEY, "loaded_at", "quantity"
    )
    return publish_batches(document_lines, books, DELIVERIES, write_batch, interval)


def watch_invalid_items(
    arrivals: DataFrame,
    books: Books,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
    window_days: int = 7,
    alert_percent: int = 10,
) -> StreamingQuery:
    """Track the rate of rows with an unknown or ambiguous item over sliding windows that start every midnight."""
    item_lookup = materialize(
        build_item_lookup(scan_catalog(books, settings)).select(
            "item_key", "match_count"
        )
    )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        item_counts = batch_df.groupBy("day", "item_key").agg(
            F.count("*").alias("arrived")
        )
        matched_df = match_items(item_counts, item_lookup)
        daily_counts = matched_df.groupBy("day").agg(
            total("arrived").alias("row_count"),
            total("arrived", where="match_count = 0").alias("unknown_rows"),
            total("arrived", where="match_count > 1").alias("ambiguous_rows"),
        )
        exploded_df = daily_counts.withColumn(
            "days_back", F.expr(f"explode(sequence(0, {window_days - 1}))")
        )
        window_counts = exploded_df.groupBy(
            F.expr("CAST(day - days_back AS TIMESTAMP_NTZ) AS window_start")
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "unknown_rows", "ambiguous_rows")
            )
        )
        rates = add_stored_totals(
            draft.base, INVALID_ITEM_RATE, window_counts, ["window_start"]
        ).selectExpr(
            "*",
            "(unknown_rows + ambiguous_rows) / row_count AS invalid_rate",
            f"100 * (unknown_rows + ambiguous_rows) > {alert_percent} * row_count AS alert",
        )
        draft.replace(INVALID_ITEM_RATE, rates)

    feed_items = normalize_feed_items(arrivals, settings).select(
        as_date("loaded_at").alias("day"), "item_key"
    )
    return publish_batches(feed_items, books, INVALID_ITEM_RATE, write_batch, interval)


def _aggregate_time_slots(df: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate lines into one time span per document and slot. Lines in a slot always share a session."""
    slot_expr = f"(loaded_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL {gap_minutes} MINUTES AS slot"
    spans = df.groupBy(*DOCUMENT_KEY, F.expr(slot_expr)).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
    )
    return spans.drop("slot")


def _merge_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a document's spans that are at most ``gap_minutes`` apart. Its slot count bounds the partition size."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_loaded_at")
    prev_end = F.max("last_loaded_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "follows_gap",
        F.expr(f"first_loaded_at - INTERVAL {gap_minutes} MINUTES") > prev_end,
    )
    sessions = (
        flagged_df.withColumn("delivery", F.count_if("follows_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "delivery")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
        )
    )
    return sessions.drop("delivery")
