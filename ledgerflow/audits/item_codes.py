"""Diagnostics for feed codes with no catalog match: likely typos and unconfigured packaging suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.amounts import safe_divide, total
from ledgerflow.functions.items import alphanumeric_code
from ledgerflow.functions.text import trim_to_null
from ledgerflow.operators.items import (
    build_item_lookup,
    match_items,
    normalize_catalog_items,
    normalize_feed_items,
)
from ledgerflow.operators.lookup import find_unmatched_rows, join_lookup
from ledgerflow.sources.scratch import materialize

# Two codes are within edit distance 1 if and only if they share a (text, place) deletion signature.
# A positive place is the position of a substitution; these sentinels distinguish the remaining cases.
_FULL_CATALOG_CODE_POSITION = 0
_SHORTENED_CATALOG_CODE_POSITION = -1


def find_closest_items(
    feed: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Fuzzy match unknown feed codes to catalog items within edit distance 1, ignoring case and punctuation.

    The catalog is pre-aggregated by signature before the join, and codes one edit apart share exactly one
    signature. This gives exact candidate counts without generating code pairs.
    """
    key_counts = (
        normalize_feed_items(feed, settings)
        .groupBy("item_key")
        .agg(F.count("*").alias("feed_rows"))
    )
    unmatched = _filter_not_in_catalog(
        key_counts.filter("item_key IS NOT NULL"), catalog
    )
    unmatched = materialize(
        unmatched.withColumn("loose", alphanumeric_code("item_key"))
    )
    items = (
        catalog.select("item_code", "inventory_item_id")
        .distinct()
        .withColumn("loose", alphanumeric_code("item_code"))
    )

    catalog_signatures = _build_deletion_signatures(
        _filter_similar_length(items, unmatched),
        _FULL_CATALOG_CODE_POSITION,
        _SHORTENED_CATALOG_CODE_POSITION,
    )
    feed_signatures = _build_deletion_signatures(
        _filter_similar_length(unmatched, items),
        _SHORTENED_CATALOG_CODE_POSITION,
        _FULL_CATALOG_CODE_POSITION,
    )
    signature_index = catalog_signatures.groupBy("text", "place").agg(
        F.count("*").alias("items"),
        F.min(F.struct("item_code", "inventory_item_id")).alias("lowest"),
    )
    probes = feed_signatures.selectExpr(
        "item_key", "text", "place", "1 AS distance"
    ).unionByName(
        unmatched.selectExpr(
            "item_key",
            "loose AS text",
            f"{_FULL_CATALOG_CODE_POSITION} AS place",
            "0 AS distance",
        )
    )
    by_distance = (
        join_lookup(probes, signature_index, ["text", "place"], "inner")
        .groupBy("item_key", "distance")
        .agg(F.sum("items").alias("items"), F.min("lowest").alias("lowest"))
    )
    best_matches = by_distance.groupBy("item_key").agg(
        F.min(F.struct("distance", "items", "lowest")).alias("best")
    )
    return unmatched.join(best_matches, "item_key", "left").selectExpr(
        "item_key",
        "feed_rows",
        "best.distance",
        "coalesce(best.items, 0) AS candidate_count",
        "best.lowest.*",
    )


def find_unlisted_suffixes(
    feed: DataFrame, catalog: DataFrame, settings: Settings, suffix_length: int = 3
) -> DataFrame:
    """Find suffixes of ``suffix_length`` characters whose removal makes unknown feed codes match exactly one item."""
    codes = feed.groupBy(trim_to_null("item_number").alias("item_number")).agg(
        F.count("*").alias("row_count"), F.min("loaded_at").alias("first_seen")
    )
    unmatched = _filter_not_in_catalog(
        normalize_feed_items(
            codes.filter(F.length("item_number") > suffix_length), settings
        ),
        catalog,
    )
    stripped_codes = unmatched.withColumns(
        {
            "suffix": F.substring("item_number", -suffix_length, suffix_length),
            "item_key": F.left("item_number", F.length("item_number") - suffix_length),
        }
    )
    suffix_stats = (
        match_items(stripped_codes, build_item_lookup(catalog))
        .groupBy("suffix")
        .agg(
            total("row_count").alias("unmatched_rows"),
            total("row_count", where="match_count = 1").alias("recoverable_rows"),
            F.count_distinct("inventory_item_id").alias("item_count"),
            F.expr("min(CASE WHEN match_count = 1 THEN first_seen END) AS first_seen"),
        )
    )
    candidate_suffixes = suffix_stats.filter("recoverable_rows > 0")
    return candidate_suffixes.withColumn(
        "recovery_rate", safe_divide("recoverable_rows", "unmatched_rows")
    )


def _filter_not_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return find_unmatched_rows(df, normalize_catalog_items(catalog), ["item_key"])


def _filter_similar_length(codes: DataFrame, other_codes: DataFrame) -> DataFrame:
    """Keep codes whose length is within 1 of some code in ``other_codes``.

    This avoids generating signatures for long malformed values.
    """
    lengths = other_codes.selectExpr(
        "explode(sequence(length(loose) - 1, length(loose) + 1)) AS size"
    ).distinct()
    return join_lookup(
        codes.withColumn("size", F.length("loose")), lengths, ["size"], "semi"
    )


def _build_deletion_signatures(
    codes: DataFrame, full_position: int, shortened_position: int
) -> DataFrame:
    """Generate signatures for the full code, each single-character deletion and each distinct shortened form.

    Deleting any character in a run of identical characters gives the same form, so only the first in
    the run emits a ``shortened_position`` signature.
    """
    positions_expr = f"""CASE
        WHEN cut = 0 THEN array({full_position})
        WHEN cut > 1 AND substr(loose, cut, 1) = substr(loose, cut - 1, 1) THEN array(cut)
        ELSE array(cut, {shortened_position})
    END"""
    deletions = codes.withColumn("cut", F.expr("explode(sequence(0, length(loose)))"))
    variants = deletions.withColumn(
        "text", F.expr("concat(left(loose, cut - 1), substr(loose, cut + 1))")
    )
    return variants.withColumn("place", F.explode(F.expr(positions_expr)))
