"""Tests that jobs minimize shuffles and writes, and return the same rows on large-table code paths."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, RevenueShareRule
from ledgerflow.operators import (
    corrections,
    feed,
    lookup,
    numbering,
    pricing,
    sieve,
    splitting,
)
from ledgerflow.plans import backfill, intake, posting_queries
from ledgerflow.plans.posting import PostingJob
from ledgerflow.plans.preview import PostingPreview
from ledgerflow.plans.rules import LineRules
from ledgerflow.sources.books import open_books
from ledgerflow.sources.schemas import CONTEXT, FEED, GROUP_KEY
from ledgerflow.sources.scratch import materialize
from tests.shop import feed_row, make_price
from tests.support import get_final_plan, create_dataframe, collect_sorted_tuples


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)


def materialize_single_file(df):
    return materialize(df.coalesce(1))


def get_partition_sizes(df):
    return Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ).values()


def count_unshuffled_rows(df):
    """Count the rows from ``materialize_single_file`` that still share a partition, taken to be the largest one."""
    return max(get_partition_sizes(df))


def count_nonempty_partitions(df):
    return len(get_partition_sizes(df))


def get_compression_codecs(df):
    footers = [pq.read_metadata(file) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(-500, 500).selectExpr("int(nullif(id % 300, 7)) AS key", "id")
    lookup_df = spark.range(-98, 100, 7).selectExpr(
        "nullif(id, 7) AS key", "id AS value"
    )
    assert collect_sorted_tuples(
        sieve.join_sparse(df, lookup_df, ["key"])
    ) == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_repricing_does_not_shuffle_lines_at_current_price(spark, as_if_large):
    price_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 4 ELSE 5 END AS unit_selling_price"
    )
    lines_df = materialize_single_file(
        spark.range(1000).selectExpr(
            "id % 10 AS inventory_item_id", price_expr, f"'ours' AS {CONTEXT}"
        )
    )
    lines_df = lines_df.withColumns(
        dict.fromkeys(["unit_standard_price", "quantity", "amount"], F.lit(2))
    )
    prices_df = spark.range(10).selectExpr("id AS inventory_item_id", "5 AS new_price")
    repriced_df = (
        corrections.Repricing(prices_df, None, "ours")
        .for_lines(lines_df)
        .apply(lines_df)
    )
    assert (
        collect_sorted_tuples(repriced_df, "unit_selling_price", "amount")
        == [(5, 2)] * 998 + [(5, 10)] * 2
    )
    assert count_unshuffled_rows(repriced_df) == 998


def test_merge_runs_full_check_only_on_potential_conflicts(
    spark, shop_books, as_if_large, monkeypatch
):
    checked_counts = []
    original_check = intake._check_identity
    monkeypatch.setattr(
        intake,
        "_check_identity",
        lambda *args: checked_counts.append(args[0].count()) or original_check(*args),
    )
    books = shop_books(sales_feed=[feed_row(n, process_flag="Y") for n in range(640)])
    extra_rows = [
        feed_row(5, quantity=9),
        feed_row(700),
        feed_row(701, "B"),
        feed_row(None),
        feed_row(None),
    ]
    books = intake.merge_delivery(
        books, create_dataframe(spark, FEED, [*map(feed_row, range(1280)), *extra_rows])
    )
    expected = [(n, "Y" if n < 640 else "I") for n in range(1280) if n != 701]
    assert (
        collect_sorted_tuples(books.read(FEED), "sequence_no", "process_flag")
        == expected
    )
    assert collect_sorted_tuples(books.read(intake.FEED_QUARANTINE), "sequence_no") == [
        (None,),
        (5,),
        (701,),
        (701,),
    ]
    assert checked_counts[0] < 300


def test_merge_deduplicates_repeated_delivery_without_full_check(
    spark, as_if_large, monkeypatch
):
    checked_counts = []
    original_check = intake._check_identity
    monkeypatch.setattr(
        intake,
        "_check_identity",
        lambda *args: checked_counts.append(args[0].count()) or original_check(*args),
    )
    rows = [feed_row(n) for n in range(-320, 320)] * 2 + [feed_row(63, "B")]
    books = intake.merge_delivery(
        open_books(spark, None), create_dataframe(spark, FEED, rows)
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no") == [
        (n,) for n in range(-320, 320) if n != 63
    ]
    assert (
        collect_sorted_tuples(
            books.read(intake.FEED_QUARANTINE), "sequence_no", "fault"
        )
        == [(63, "contested_sequence_no")] * 2
    )
    assert checked_counts == [2]


def test_rows_with_hot_sequence_number_are_not_shuffled_to_one_task(
    spark, as_if_large, monkeypatch
):
    input_counts = []
    original_versions = intake._versions
    monkeypatch.setattr(
        intake,
        "_versions",
        lambda *args: input_counts.append(args[0].count()) or original_versions(*args),
    )
    rows = [feed_row(1)] * (intake._CROWDED_ROWS + 1) + [feed_row(1000)] * 2
    books = intake.merge_delivery(
        open_books(spark, None), create_dataframe(spark, FEED, rows)
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no") == [(1,), (1000,)]
    assert input_counts == [2]


def test_optimized_ingestion_matches_full_check(spark, monkeypatch):
    rng = random.Random(3)

    def make_random_variant(sequence_no):
        day, flag = rng.choice([1, 2]), rng.choice("IY")
        return feed_row(
            sequence_no,
            quantity=rng.choice([1, 2]),
            loaded_at=datetime(2023, 3, day),
            process_flag=flag,
        )

    existing_dfs = [
        create_dataframe(spark, FEED, list(map(feed_row, keys)))
        for keys in (range(300), [None, 5, 400, 1100, 1100])
    ]
    base_keys = [
        -(2**63),
        2**63 - 1,
        None,
        *range(-200, 100),
        *range(600, 800),
    ] * 2 + [*range(100, 1100)]
    rows = [
        *map(feed_row, base_keys),
        *map(make_random_variant, [-1, 70, 400, 640, 703] * 2 + [3, 900] * 200),
    ]
    incoming_df = materialize_single_file(
        create_dataframe(spark, FEED, rows).withColumn(
            "note", F.col("sequence_no").cast("string")
        )
    )

    def run_ingestion():
        draft = open_books(spark, None).draft()
        accepted_df = intake.ingest_records(draft, incoming_df, existing_dfs)
        return Counter(accepted_df.collect()), Counter(
            draft.publish().read(intake.FEED_QUARANTINE).collect()
        )

    full_check_result = run_ingestion()
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    monkeypatch.setattr(intake, "_CROWDED_ROWS", 200)
    assert run_ingestion() == full_check_result


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sequential_key_join_matches_plain_join(spark, how):
    left_df = spark.range(-200, 200).selectExpr("nullif(id % 150, 3) AS number", "id")
    right_df = spark.range(-300, 300, 3).selectExpr(
        "id AS value", "nullif(id % 90, 3) AS number"
    )
    assert collect_sorted_tuples(
        lookup.join_on_sequential_key(left_df, right_df, "number", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "number", how))


def test_merge_statuses_colocates_adjacent_rows(spark, as_if_large):
    feed_df, statuses_df = (
        create_dataframe(
            spark, FEED, [feed_row(n, process_flag=flag) for n in range(32)]
        )
        for flag in "IY"
    )
    assert count_nonempty_partitions(feed.merge_statuses(feed_df, statuses_df)) == 1


def test_published_tables_and_input_dataframes_use_zstd(spark, shop_books):
    books = shop_books().with_inputs(
        sales_feed=create_dataframe(spark, FEED, [feed_row(1)])
    )
    assert (
        get_compression_codecs(books.read(FEED))
        == get_compression_codecs(books.draft().replace(FEED, books.read(FEED)))
        == {"ZSTD"}
    )


def test_item_lookup_includes_partner_prices(shop_books):
    books = shop_books(
        sales_feed=[
            feed_row(1),
            feed_row(2, item_number="CD1"),
            feed_row(3, item_number="DV5"),
        ]
    )
    settings = replace(DEFAULTS, revenue_share=RevenueShareRule())
    assert LineRules.load(books, settings).prices is None
    assert collect_sorted_tuples(
        PostingPreview(books, settings).judged, "sequence_no", "price"
    ) == [(1, 25), (2, 10), (3, None)]


def test_item_lookup_includes_prices_only_for_mapped_order_types(shop_books):
    price_rows = [
        make_price("DV-3", price, order_type=order_type)
        for price, order_type in enumerate([None, "SALE", "RETURN", "LOAN"])
    ]
    rules = LineRules.load(
        shop_books(price_list=price_rows), replace(DEFAULTS, price_by_order_type=True)
    )
    assert collect_sorted_tuples(
        rules.items.selectExpr("inline(listed)"), "order_type", "price"
    ) == [("RETURN", 2), ("SALE", 1)]


def test_hot_key_rows_are_joined_without_shuffle(spark, as_if_large):
    skewed_df = materialize_single_file(
        spark.range(120_000).selectExpr(
            "CASE WHEN id >= 1000 THEN 0 ELSE nullif(id, 0) END AS key"
        )
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id + 5 AS value")
    joined_df = lookup.join_broadcast_hot_keys(skewed_df, lookup_df, ["key"])
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert collect_sorted_tuples(
        joined_df.groupBy("key", "value").count()
    ) == collect_sorted_tuples(expected_df.groupBy("key", "value").count())
    assert count_unshuffled_rows(joined_df) == 119_000


def test_price_by_rule_colocates_adjacent_rows(spark, as_if_large):
    lines_df = create_dataframe(spark, FEED, [feed_row(n) for n in range(32)])
    priced_df = pricing.price_by_rule(
        lines_df, lambda df: df.withColumn("price", F.col("sequence_no"))
    )
    assert collect_sorted_tuples(priced_df, "sequence_no", "price") == [
        (n, n) for n in range(32)
    ]
    assert count_nonempty_partitions(priced_df) == 1


def test_baseline_run_comparison_colocates_adjacent_rows(spark, shop_books, configure):
    books = shop_books(sales_feed=[feed_row(n, f"A{n}") for n in range(32)])
    comparison_df = posting_queries.post_active_items_only(spark, books.source)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert count_nonempty_partitions(comparison_df) == 1


def test_backfill_materializes_intermediate_data_with_zstd(shop_books, monkeypatch):
    codecs = set()

    def materialize_spy(*args):
        materialized_df = materialize(*args)
        codecs.update(get_compression_codecs(materialized_df))
        return materialized_df

    monkeypatch.setattr(backfill, "materialize", materialize_spy)
    backfill.backfill(shop_books(sales_feed=[feed_row(1)]), PostingJob())
    assert codecs == {"ZSTD"}


def test_posted_lines_are_not_broadcast_in_feed_join(spark, shop_books):
    books = shop_books(sales_feed=[feed_row(1), feed_row(2)])
    assert "SortMergeJoin" in get_final_plan(
        posting_queries.post_invoices(spark, books.source)
    )


def test_lines_of_unsplit_invoices_are_not_shuffled(spark, as_if_large):
    columns = ("id AS trx_number", f"string(id) AS {GROUP_KEY}", f"'ours' AS {CONTEXT}")
    splits_df = spark.range(50).selectExpr(
        "string(id) AS group_key", "id + 1000 AS split_number"
    )
    lines_df = splitting.apply_split_numbers(
        materialize_single_file(spark.range(1000).selectExpr(*columns)),
        splits_df,
        "ours",
    )
    assert collect_sorted_tuples(lines_df, "trx_number") == [
        (n,) for n in range(50, 1050)
    ]
    assert count_unshuffled_rows(lines_df) > 850


def test_line_numbering_scales_partition_count_with_feed_size(spark):
    num_rows = 2_000_000 * spark.sparkContext.defaultParallelism
    ranges = numbering.compute_line_ranges(
        spark.range(num_rows).selectExpr("id AS sequence_no", "id AS owner"), ["owner"]
    )
    assert num_rows / (len(ranges.bounds) + 1) < 500_000
