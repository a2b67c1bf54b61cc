"""Match feed item codes to catalogue items and look up item attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.items import strip_hyphens, item_key
from ledgerflow.operators.lookup import (
    HotKeys,
    join_lookup,
    lookup_exactly_one,
    build_unique_lookup,
)


def normalize_feed_items(feed: DataFrame, settings: Settings) -> DataFrame:
    """Add the normalized item number as ``item_key``."""
    return feed.withColumn("item_key", item_key("item_number", settings.item_codes))


def normalize_catalog_items(catalog: DataFrame) -> DataFrame:
    """Add ``item_key``, the join key that matches catalogue rows to the feed."""
    return catalog.withColumn("item_key", strip_hyphens("item_code"))


def active_items_only(catalog: DataFrame, settings: Settings) -> DataFrame:
    return catalog.filter(F.col("inventory_item_status_code") == settings.active_status)


def build_item_lookup(catalog: DataFrame) -> DataFrame:
    """Return one row per ``item_key`` with its ``match_count``, and the item details if the match is unique."""
    keyed_items = normalize_catalog_items(catalog).select(
        "item_key", "inventory_item_id", "item_code", "description"
    )
    return build_unique_lookup(keyed_items, ["item_key"], count_as="match_count")


def match_items(
    df: DataFrame, item_lookup: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the ``build_item_lookup`` output on ``item_key``. Unmatched keys get a ``match_count`` of 0."""
    joined = join_lookup(df, item_lookup, ["item_key"], hot=hot)
    return joined.withColumn("match_count", F.zeroifnull("match_count"))


def with_item_rights(
    df: DataFrame, item_rights: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``rights``, using the default and setting ``defaulted`` unless exactly one row matches. Stored nulls are kept."""
    joined = lookup_exactly_one(
        df, item_rights, ["inventory_item_id"], count_as="_rights_rows"
    )
    use_default = F.expr("_rights_rows <> 1")
    rights = F.when(use_default, settings.default_rights).otherwise(
        F.col("worldwide_rights")
    )
    return joined.withColumns({"rights": rights, "defaulted": use_default}).drop(
        "_rights_rows", "worldwide_rights"
    )
