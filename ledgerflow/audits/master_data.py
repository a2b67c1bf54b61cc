"""Detect and prioritize master data issues that cause posting to reject lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Messages, Settings
from ledgerflow.functions.amounts import absolute_total
from ledgerflow.functions.items import item_key
from ledgerflow.functions.text import is_true
from ledgerflow.operators.accounting import item_cost_segments
from ledgerflow.operators.feed import DOCUMENT_KEY
from ledgerflow.operators.items import (
    build_item_lookup,
    match_items,
    normalize_catalog_items,
)
from ledgerflow.operators.lookup import lookup_exactly_one
from ledgerflow.operators.ordering import nulls_last, with_running_totals
from ledgerflow.sources.scratch import materialize


def find_ambiguous_keys(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each named lookup table.

    The first column of each table is its key. An optional ``copies`` column holds pre-aggregated row counts.
    """

    def find_duplicate_keys(name: str, df: DataFrame) -> DataFrame:
        row_weight = F.col("copies") if "copies" in df.columns else F.lit(1)
        key_counts = df.groupBy(df[0].alias("key")).agg(
            F.sum(row_weight).alias("row_count")
        )
        duplicates = key_counts.filter("key IS NOT NULL AND row_count > 1")
        return duplicates.select(
            F.lit(name).alias("lookup"),
            F.expr("string(key) AS lookup_key"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName,
        (find_duplicate_keys(name, df) for name, df in lookups.items()),
    )


def check_item_readiness(
    catalog: DataFrame, cost_accounts: DataFrame, prices: DataFrame, settings: Settings
) -> DataFrame:
    """Check each item and code against the posting requirements: unique code, reachable code, cost account and price.

    A code is not ``reachable`` if normalization during posting would strip part of it as a prefix or suffix.
    """
    codes = normalize_catalog_items(
        catalog.select("inventory_item_id", "item_code").distinct()
    )
    enriched = match_items(
        codes, build_item_lookup(catalog).select("item_key", "match_count")
    )
    enriched = lookup_exactly_one(
        item_cost_segments(enriched, cost_accounts), prices, ["item_code"]
    )
    checks = enriched.select(
        "inventory_item_id",
        "item_code",
        F.expr("match_count = 1 AS unique_code"),
        is_true(item_key("item_key", settings.item_codes) == F.col("item_key")).alias(
            "reachable"
        ),
        "has_cost_account",
        F.expr("price IS NOT NULL AS has_price"),
    )
    return checks.withColumn(
        "ready", F.expr("unique_code AND reachable AND has_cost_account AND has_price")
    )


def rank_fixes(validated_lines: DataFrame, messages: Messages) -> DataFrame:
    """Rank item issues by the number of pending lines they block, with the cumulative share of blocked lines."""
    blocked_lines = validated_lines.filter(
        F.col("error_msg").isin(
            messages.invalid_item, messages.no_cost_account, messages.no_price
        )
    )
    issues = materialize(
        blocked_lines.groupBy("error_msg", "item_key").agg(
            F.count("*").alias("blocked_lines"),
            F.count_distinct(*DOCUMENT_KEY).alias("blocked_documents"),
            absolute_total("quantity").alias("blocked_units"),
            F.min("loaded_at").alias("waiting_since"),
        )
    )
    sort_keys = ["-blocked_lines", "error_msg", *nulls_last("item_key")]
    ranked = with_running_totals(
        issues, order=sort_keys, rank_as="fix_rank", sums={"cleared": "blocked_lines"}
    )
    total_blocked = issues.agg(F.sum("blocked_lines")).scalar()
    return ranked.withColumn("cumulative_share", F.col("cleared") / total_blocked).drop(
        "cleared"
    )
