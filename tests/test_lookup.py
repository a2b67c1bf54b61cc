from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import lookup
from ledgerflow.operators.lookup import (
    HotKeys,
    join_many_to_many,
    join_skewed,
    lookup_exactly_one,
)
from tests.support import get_final_plan, collect_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, a third with key 0 and another third with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(300_000, numPartitions=24).selectExpr("id", key_expr)


def test_lookup_requires_exactly_one_matching_master_row(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('one'), ('one'), ('same'), ('differ'), ('absent'), (NULL) AS t(key)"
    )
    master_values = (
        "('one', 1), ('same', 2), ('same', 2), ('differ', 3), ('differ', 4), (NULL, 5)"
    )
    master_df = spark.sql(f"SELECT * FROM VALUES {master_values} AS t(key, x)")
    assert collect_sorted_tuples(
        lookup_exactly_one(df, master_df, ["key"], count_as="matches")
    ) == [
        (None, 0, None),
        ("absent", 0, None),
        ("differ", 2, None),
        ("one", 1, 1),
        ("one", 1, 1),
        ("same", 2, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, configure, skewed, how, nulls_match):
    configure(NO_BROADCAST_CONF)
    lookup_df = spark.range(-1, 1000).selectExpr(
        "nullif(id, -1) AS key", "id + 5 AS value"
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if nulls_match
        else skewed.key == lookup_df.key
    )

    def compute_checksum(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()

    salted_df = join_skewed(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert tuple(compute_checksum(salted_df)) == tuple(
        compute_checksum(
            skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
        )
    )


def test_salting_spreads_hot_key_across_partitions(spark, configure, skewed):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = join_skewed(
        skewed, spark.range(1000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 40_000


def test_hot_key_sampling_is_skipped_for_broadcast_lookup(spark):
    fail_on_read_df = spark.range(100_000).selectExpr("raise_error('sampled') AS key")
    assert HotKeys.find(fail_on_read_df, ["key"], spark.range(10)) is None


def test_aqe_splits_skewed_partitions_in_unsalted_lookup(spark, configure, skewed):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        }
    )
    joined_df = lookup_exactly_one(
        skewed, spark.range(1000).selectExpr("id % 900 AS key", "id AS value"), ["key"]
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key", "value").agg(F.max("id")).agg(F.count("max(id)"))
    )


def test_many_to_many_join_returns_all_pairs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_CELL", 50)
    left_df, right_df = (
        spark.range(400).selectExpr("if(id < 300, 0, id) AS key", f"id % 7 AS {name}")
        for name in "ab"
    )
    pairs = collect_sorted_tuples(
        join_many_to_many(left_df, right_df, ["key"]),
        "key",
        "a",
        "b",
        F.spark_partition_id(),
    )
    assert [pair[:3] for pair in pairs] == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 5
