from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerflow.config import DEFAULTS
from ledgerflow.plans.maintenance import compact_tables
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import ConcurrentPublishError, open_books, read_books
from ledgerflow.sources.scans import scan_pending
from ledgerflow.sources.schemas import FEED
from ledgerflow.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.shop import feed_row
from tests.support import get_final_plan, create_dataframe, collect_sorted_tuples


def append_and_publish(books, df, **options):
    draft = books.draft()
    draft.append("numbers", df, **options)
    return draft.publish()


def test_scan_reads_empty_strings_as_null_and_pushes_down_filters(shop_books):
    books = shop_books(
        sales_feed=[feed_row(1, error_msg=""), feed_row(2, process_flag="Y")]
    )
    pending_df = scan_pending(books, DEFAULTS).select("sequence_no", "error_msg")
    assert collect_sorted_tuples(pending_df) == [(1, None)]
    assert "EqualTo(process_flag,I)" in get_final_plan(pending_df)
    assert "item_number" not in get_final_plan(pending_df)


def test_writes_are_invisible_until_published_and_old_versions_stay_readable(
    spark, shop_books
):
    books = shop_books(sales_feed=[feed_row(1)])
    draft = books.draft()
    draft.take_over(FEED)
    draft.append(FEED, create_dataframe(spark, FEED, [feed_row(2)]))
    assert books.latest().read(FEED).count() == 1

    draft.record({"counter": 5})
    draft.publish()
    reader = read_books(spark, books.location)
    assert (reader.version, reader.state) == (1, {"counter": 5})
    assert collect_sorted_tuples(reader.read(FEED), "sequence_no") == [(1,), (2,)]
    assert collect_sorted_tuples(reader.read_last_added(FEED), "sequence_no") == [(2,)]
    assert reader.read("type_map").count() == 3
    assert books.read(FEED).count() == 1


def test_input_dataframes_are_conformed_to_declared_schema(spark, shop_books):
    prices_df = spark.sql(
        "SELECT 2 AS PRICE, 'x' AS remark, '' AS order_type, 'CD-1' AS item_code, '1' AS account_number"
    )
    books = shop_books().with_inputs(price_list=prices_df).draft().publish()
    assert books.read("price_list").dtypes == shop_books().read("price_list").dtypes
    assert collect_sorted_tuples(books.read("price_list")) == [("1", "CD-1", None, 2)]


def test_partitioned_input_merges_schemas_across_files(spark, tmp_path):
    path = f"{tmp_path}/{FEED}.parquet"
    create_dataframe(spark, FEED, [feed_row(1)]).selectExpr(
        "*", "7 AS dock"
    ).write.parquet(path, partitionBy="process_flag")
    create_dataframe(spark, FEED, [feed_row(2, process_flag="Y")]).write.parquet(
        path, "append", partitionBy="process_flag"
    )
    feed_df = read_books(spark, str(tmp_path)).read(FEED)
    assert collect_sorted_tuples(feed_df, "sequence_no", "process_flag", "dock") == [
        (1, "I", 7),
        (2, "Y", None),
    ]


def test_rejects_input_value_that_would_lose_precision(spark, shop_books):
    feed_df = create_dataframe(spark, FEED, [feed_row(1)]).selectExpr(
        "* EXCEPT (quantity)", "0.00004 AS quantity"
    )
    with pytest.raises(Exception, match="quantity cannot hold 0.00004"):
        shop_books().with_inputs(sales_feed=feed_df)


def test_rejects_input_file_missing_declared_column(spark, tmp_path):
    create_dataframe(spark, FEED, [feed_row(1)]).drop("quantity").write.parquet(
        f"{tmp_path}/{FEED}.parquet"
    )
    with pytest.raises(ValueError, match="sales_feed has no column quantity"):
        open_books(spark, str(tmp_path)).read(FEED)


def test_rejects_publish_from_stale_version(shop_books):
    books = shop_books()
    first_draft = books.draft()
    second_draft = books.draft()
    first_draft.record({"winner": 1})
    second_draft.record({"winner": 2})
    first_draft.publish()
    with pytest.raises(ConcurrentPublishError):
        second_draft.publish()
    assert books.latest().state == {"winner": 1}


def test_open_books_resolves_latest_version(spark, tmp_path):
    books = open_books(spark, None, str(tmp_path))
    for version in range(1, 21):
        draft = books.draft()
        draft.record({f"step{version}": version})
        books = draft.publish()
        assert open_books(spark, None, str(tmp_path)).version == version
    assert len(books.at_version(13).state) == 13


def test_rewrite_replaces_only_files_with_matching_rows(spark, tmp_path):
    books = open_books(spark, None, str(tmp_path / "runs" / "with space"))
    books = append_and_publish(
        append_and_publish(books, spark.range(0, 4, numPartitions=2)),
        spark.range(4, 6, numPartitions=1),
    )
    draft = books.draft()
    draft.rewrite(
        "numbers",
        lambda df: df.filter("id IN (3, 4)"),
        lambda df: df.selectExpr("-id AS id"),
    )
    rewritten = draft.publish()
    table = rewritten.tables["numbers"]
    assert [folder in table.folders for folder in books.tables["numbers"].folders] == [
        True,
        False,
    ]
    # Deliberately corrupt the superseded file to verify that readers never open it.
    (superseded_file,) = table.superseded
    Path(rewritten.location, table.folders[0], superseded_file).write_text(
        "not Parquet"
    )
    assert collect_sorted_tuples(rewritten.read("numbers")) == [
        (-5,),
        (-4,),
        (-3,),
        (-2,),
        (0,),
        (1,),
    ]


def test_compaction_merges_folders_and_preserves_rows_and_partitions(spark, tmp_path):
    books = open_books(spark, None, str(tmp_path))
    for start in (0, 4):
        books = append_and_publish(
            books,
            spark.range(start, start + 4).selectExpr("id", "id % 2 AS odd"),
            partition_by=["odd"],
        )
    compacted = compact_tables(books)
    (folder,) = compacted.tables["numbers"].folders
    assert (tmp_path / folder / "odd=1").is_dir()
    assert collect_sorted_tuples(compacted.read("numbers")) == collect_sorted_tuples(
        books.read("numbers")
    )


def test_scratch_files_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
