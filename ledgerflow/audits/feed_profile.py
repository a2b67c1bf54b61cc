"""Exact and approximate monthly feed statistics for detecting upstream data drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.amounts import total
from ledgerflow.functions.dates import month_start
from ledgerflow.functions.text import trim_to_null
from ledgerflow.operators.items import normalize_feed_items

PROFILED_COLUMNS = (
    "customer_number",
    "process_flag",
    "invoice_cm_number",
    "invoice_cm_type_description",
    "item_number",
    "cust_po_number",
)

# 2**15 registers take at most 32 KB per sketch and give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
SKETCH_COLUMNS = ("document_numbers", "item_numbers", "purchase_orders")
# Two-stage aggregation: partition sketches are merged into this many buckets per month, then across buckets.
MERGE_BUCKETS = 256


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile text columns by month: nulls, padding, unusual characters, distinct count and most frequent value."""
    unpivoted = feed.select(
        month_start("loaded_at").alias("load_month"), *PROFILED_COLUMNS
    ).unpivot("load_month", list(PROFILED_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("load_month", "column_name", "value").agg(
        F.count("*").alias("frequency")
    )
    profile = value_counts.groupBy("load_month", "column_name").agg(
        total("frequency").alias("row_count"),
        total("frequency", where="value IS NULL").alias("null_count"),
        total("frequency", where="value <> trim(value)").alias("padded_count"),
        total("frequency", where="value RLIKE '[^ -~]'").alias("unusual_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        F.expr(
            "min(CASE WHEN value IS NOT NULL THEN struct(-frequency AS rarity, value) END) AS top"
        ),
    )
    return profile.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "-top.rarity AS top_count"
    )


def build_monthly_sketches(feed: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of documents, item codes and orders per load month."""
    columns = (
        F.col("invoice_cm_number"),
        trim_to_null("item_number"),
        F.col("cust_po_number"),
    )
    sketches = [
        F.hll_sketch_agg(col, HLL_LG_CONFIG_K).alias(name)
        for name, col in zip(SKETCH_COLUMNS, columns)
    ]
    partial_sketches = _group_by_month_and_bucket(feed).agg(
        F.count("*").alias("row_count"), *sketches
    )
    return partial_sketches.groupBy(
        F.date_format("load_month", "yyyy-MM").alias("period")
    ).agg(*_sketch_merge_exprs())


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month from ``build_monthly_sketches``, and overall by merging the sketches."""
    overall = sketches.agg(F.lit("all").alias("period"), *_sketch_merge_exprs())
    return sketches.unionByName(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def find_frequent_items(
    feed: DataFrame, settings: Settings, min_share: float = 0.002
) -> DataFrame:
    """Find item keys with at least ``min_share`` of a month's rows in one pass, using bounded top-k sketches.

    The frequency error is under a quarter of ``min_share``, so there are no false negatives and no key
    below half of ``min_share`` is reported.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    item_rows = normalize_feed_items(feed, settings).filter("item_key IS NOT NULL")
    partial_sketches = _group_by_month_and_bucket(item_rows).agg(
        F.count("*").alias("row_count"),
        F.expr(f"approx_top_k_accumulate(item_key, {max_items_tracked}) AS sketch"),
    )
    monthly_top_k = partial_sketches.groupBy("load_month").agg(
        F.sum("row_count").alias("month_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    item_counts = monthly_top_k.selectExpr(
        "load_month", "month_rows", "inline(top) AS (item_key, estimated_rows)"
    )
    frequent_items = item_counts.filter(
        F.col("estimated_rows") >= F.col("month_rows") * (0.75 * min_share)
    )
    return frequent_items.select(
        "load_month", "item_key", "month_rows", "estimated_rows"
    )


def _group_by_month_and_bucket(feed: DataFrame) -> GroupedData:
    group_keys = {
        "load_month": month_start("loaded_at"),
        "share": F.spark_partition_id() % MERGE_BUCKETS,
    }
    return feed.withColumns(group_keys).groupBy(*group_keys)


def _sketch_merge_exprs() -> list[Column]:
    return [
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
    ]
