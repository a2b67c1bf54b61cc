"""Lookup joins that never drop or duplicate a row and that handle heavily skewed keys.

A full lookup table is never forced into a broadcast. Spark broadcasts those under the session's size threshold,
in which case skew does not matter. Larger ones use a shuffle join with two skew mitigations: the most frequent
keys are salted, and the join is structured so that adaptive query execution (AQE) can split the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import all_not_null
from ledgerflow.sources.scratch import materialize

# Sampling fraction, and the sampled row count at which a key is hot (about 50,000 rows in the full data).
SAMPLE_SHARE = 0.001
HOT_SAMPLE_ROWS = 50
# Limits the keys collected to the driver. Any further key accounts for under 1/256 of the rows.
MAX_HOT_KEYS = 256
# The most frequent key determines the number of salts. The maximum limits replication of lookup rows.
ROWS_PER_SALT = 10_000
MIN_SALTS = 32
MAX_SALTS = 16_384
# Target number of rows from each side per task in a many-to-many join.
ROWS_PER_CELL = 2_000
# Sequential keys that differ only in this many low-order bits go to the same shuffle partition.
RUN_BITS = 5


@dataclass(frozen=True)
class HotKeys:
    """An SQL predicate matching the hot keys, and the number of salts per key. Never affects results."""

    is_hot: str
    salts: int

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], *lookups: DataFrame
    ) -> HotKeys | None:
        """Sample the rows for hot keys, unless ``lookups`` are given and all will be broadcast anyway."""
        if lookups and all(map(_will_be_broadcast, lookups)):
            return None
        sample_counts = (
            rows.sample(SAMPLE_SHARE, seed=0)
            .groupBy(F.xxhash64(*columns).alias("key"))
            .count()
        )
        top_keys = (
            sample_counts.filter(F.col("count") >= HOT_SAMPLE_ROWS)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        if not top_keys:
            return None
        # Equal values only have the same hash if they have the same type on both sides of the join.
        key_expr = ", ".join(
            f"CAST(`{name}` AS {dtype})" for name, dtype in rows.select(*columns).dtypes
        )
        hashes = ", ".join(f"{row.key}L" for row in top_keys)
        num_salts = int(top_keys[0]["count"] / SAMPLE_SHARE / ROWS_PER_SALT)
        return cls(
            f"xxhash64({key_expr}) IN ({hashes})",
            min(max(num_salts, MIN_SALTS), MAX_SALTS),
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` derived from the row ID, or else the input partition. Both are stable across task retries."""
        partition_expr = (
            "_origin" if "_origin" in rows.columns else "spark_partition_id()"
        )
        salt_source = (
            "hash(sequence_no)" if "sequence_no" in rows.columns else partition_expr
        )
        return rows.withColumn(
            "_salt", F.expr(f"if({self.is_hot}, pmod({salt_source}, {self.salts}), 0)")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys once per ``_salt`` value."""
        return lookup.withColumn(
            "_salt",
            F.expr(f"explode(sequence(0, if({self.is_hot}, {self.salts - 1}, 0)))"),
        )


def with_source_partition(rows: DataFrame) -> DataFrame:
    """Record each row's input partition ID, so that chained salted joins distribute rows as evenly as the first."""
    return rows.withColumn("_origin", F.spark_partition_id())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, salting the ``hot`` keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain equi-join next to an aggregate on the same keys
    meets neither condition. Null-safe equality is planned on derived keys, so it gets its own shuffles.
    """
    if not nulls_match:
        lookup = lookup.filter(all_not_null(*keys))
        if how in ("inner", "semi"):
            rows = rows.filter(all_not_null(*keys))
    if hot:
        rows, lookup, keys = hot.spread(rows), hot.replicate(lookup), [*keys, "_salt"]
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run ``join_lookup`` with hot keys sampled from ``rows``, which should be unaggregated and cheap to scan."""
    return join_lookup(
        rows,
        lookup,
        keys,
        how,
        nulls_match=nulls_match,
        hot=HotKeys.find(rows, keys, lookup),
    )


def join_without_broadcast(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_skewed`` but force a sort-merge join, for inputs whose size Spark greatly underestimates.

    Spark estimates size from the source files, ignoring compression and row growth from explodes.
    """
    return join_lookup(
        rows, lookup.hint("merge"), keys, how, hot=HotKeys.find(rows, keys)
    )


def join_broadcast_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like ``join_skewed``, but broadcast the lookup rows of hot keys and shuffle only the other rows."""
    hot = HotKeys.find(rows, keys, lookup)
    if not hot:
        return join_lookup(rows, lookup, keys)
    is_hot = F.expr(hot.is_hot)
    hot_joined = join_lookup(
        rows.filter(is_hot), F.broadcast(lookup.filter(is_hot)), keys
    )
    return hot_joined.unionByName(join_lookup(rows.filter(~is_hot), lookup, keys))


def join_on_sequential_key(
    rows: DataFrame, others: DataFrame, number: str, how: str = "left"
) -> DataFrame:
    """Inner or left join two large tables on the sequential key ``number``, co-locating adjacent keys.

    Rows with nearby keys tend to be similar. Partitioning by blocks of keys rather than by individual key
    improves compression, both in the shuffle and in the output files.
    """
    left_key = F.col(number)
    right_key = F.col("_number")
    same_block = F.shiftright(left_key, RUN_BITS) == F.shiftright(right_key, RUN_BITS)
    # Use BETWEEN because an equality predicate would become part of the shuffle key.
    same_key = left_key.between(right_key, right_key)
    renamed = others.withColumnRenamed(number, "_number").hint("merge")
    return rows.join(renamed, same_block & same_key, how).drop("_number")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables that may both contain duplicate join keys.

    AQE sees only a partition's input size, not the size of its join output. The rows of each hot key are therefore
    bucketed on both sides, and every pair of left and right buckets is joined as a separate cell.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_left) / {ROWS_PER_CELL}) AS _left_parts"),
        F.expr(f"ceil(count_if(NOT is_left) / {ROWS_PER_CELL}) AS _right_parts"),
    )
    hot_keys = materialize(bucket_counts.filter("_left_parts * _right_parts > 1"))
    num_cells = hot_keys.selectExpr("sum(_left_parts * _right_parts)").first()[0]
    if not num_cells:
        return left.join(right, list(keys))

    def salt_rows(rows: DataFrame, side: str, other: str) -> DataFrame:
        # Salt by row position in the files, which also separates identical rows and is stable across task retries.
        hot_rows = join_skewed(
            rows.withColumn(side, F.hash(F.monotonically_increasing_id())),
            hot_keys,
            keys,
            "inner",
        )
        salted = hot_rows.selectExpr(
            *rows.columns,
            f"pmod({side}, {side}_parts) AS {side}",
            f"explode(sequence(0L, {other}_parts - 1)) AS {other}",
        )
        return salted.repartition(min(num_cells, MAX_SALTS), *keys, "_left", "_right")

    hot_joined = salt_rows(left, "_left", "_right").join(
        salt_rows(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    cold_left, cold_right = (
        join_skewed(rows, hot_keys, keys, "anti") for rows in (left, right)
    )
    return cold_left.join(cold_right, list(keys)).union(
        hot_joined.drop("_left", "_right")
    )


def build_unique_lookup(
    master: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return one row per key, with null non-key columns unless exactly one master row has that key.

    Exact duplicates count as multiple rows: picking one would hide a master data error, and a plain
    join would bill the sale once per duplicate. ``count_as`` names an optional row count column.
    """
    value_aggs = [
        F.expr(f"CASE WHEN count(*) = 1 THEN any_value(`{name}`) END AS `{name}`")
        for name in master.columns
        if name not in keys
    ]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return master.groupBy(*keys).agg(*count_aggs, *value_aggs)


def lookup_exactly_one(
    rows: DataFrame, master: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Add the columns of the matching master row, or nulls if there is not exactly one match."""
    joined = join_lookup(rows, build_unique_lookup(master, keys, count_as), keys)
    return (
        joined.withColumn(count_as, F.expr(f"coalesce(`{count_as}`, 0)"))
        if count_as
        else joined
    )


def find_unmatched_rows(
    aggregated: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose key is null or has no match in ``others``.

    Avoids an anti-join because Spark may push it below the aggregate, where the keys are still skewed.
    """
    existing_keys = others.select(*keys).distinct().withColumn("_present", F.lit(True))
    return (
        aggregated.join(existing_keys, list(keys), "left")
        .filter("_present IS NULL")
        .drop("_present")
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys`` (null-safe), plus rare false positives from hash collisions.

    Only key hashes are counted, so exact comparisons of wide keys can be limited to these candidates.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("`count` > 1").select("_hash")
    )
    return materialize(
        join_skewed(hashed, materialize(duplicate_hashes), ["_hash"], "semi").drop(
            "_hash"
        )
    )


def filter_to_key_range(history: DataFrame, arrivals: DataFrame, key: str) -> DataFrame:
    """Filter ``history`` to rows whose ``key`` could match one in ``arrivals``, so that the scan skips older files."""
    min_key, max_key, has_null = arrivals.agg(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ).first()
    in_range = F.col(key).between(F.lit(min_key), F.lit(max_key))
    return history.filter(in_range | F.isnull(key) if has_null else in_range)


def _will_be_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the auto-broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
