"""Tests that job sequences preserve all rows and columns and never bill a sale twice."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS
from ledgerflow.plans import maintenance, settlement
from ledgerflow.plans.backfill import backfill
from ledgerflow.plans.cycle import run_cycle
from ledgerflow.plans.intake import FEED_QUARANTINE, merge_delivery
from ledgerflow.plans.posting import NEXT_NUMBER, OUTCOMES, PostingJob
from ledgerflow.sources.books import open_books
from ledgerflow.sources.feed_files import read_deliveries
from ledgerflow.sources.schemas import (
    ARCHIVE,
    DISTRIBUTIONS,
    FEED,
    LINES,
    UPDATED_TABLES,
)
from ledgerflow.streaming.batches import read_parquet_stream
from ledgerflow.streaming.posting import post_incrementally
from tests.shop import distribution, feed_row, line, make_price
from tests.support import create_dataframe, collect_sorted_tuples, write_parquet_file
from tests.test_intake import write_feed_file

JOB = PostingJob()
FUTURE_DATE = datetime(2030, 1, 1)


def get_table_files(books, table_name):
    return {
        file
        for (file,) in collect_sorted_tuples(
            books.tables[table_name].load(books.spark, books.location),
            "_metadata.file_name",
        )
    }


def count_rewritten_files(before, after):
    return [
        len(get_table_files(before, name) - get_table_files(after, name))
        for name in UPDATED_TABLES
    ]


def test_jobs_preserve_extra_columns_of_any_name_and_type(spark, shop_books):
    column_names = [
        "customer",
        "leaving",
        "new_price",
        "split_number",
        "_flag",
        "odd.`name`",
        "archive_month",
    ]
    extra_columns = {
        **{name: F.lit(name) for name in column_names},
        "tags": F.create_map(F.lit("k"), F.array(F.lit(1))),
    }
    tables = {
        FEED: [feed_row(1), feed_row(2, "B", quantity=0), feed_row(3, "C", "NOPE")],
        LINES: [line(1, "a", unit_selling_price=1), line(1, "b")],
        DISTRIBUTIONS: [distribution("a", amount=2)],
    }
    input_dfs = {
        name: create_dataframe(spark, name, rows).withColumns(extra_columns)
        for name, rows in tables.items()
    }
    books = maintenance.close_zero_rows(shop_books().with_inputs(**input_dfs), DEFAULTS)
    books = run_cycle(
        maintenance.split_invoices(books, DEFAULTS),
        JOB,
        FUTURE_DATE,
        delivery=input_dfs[FEED],
    )
    books = maintenance.compact_tables(books)

    extra_values = {**{name: name for name in column_names}, "tags": {"k": [1]}}
    archive_values = {
        f"{name}_" if name == "archive_month" else name: value
        for name, value in extra_values.items()
    }
    for name, count in {FEED: 1, ARCHIVE: 2, LINES: 2, DISTRIBUTIONS: 1}.items():
        expected = archive_values if name == ARCHIVE else extra_values
        assert (
            sum(
                expected.items() <= row.asDict().items()
                for row in books.read(name).collect()
            )
            == count
        )


def test_archived_sale_is_not_rebilled_from_file_table_or_stream(
    spark, shop_books, tmp_path
):
    delivery_df = read_deliveries(
        spark, [write_feed_file(tmp_path / "csv", [feed_row(1)])]
    )
    books = maintenance.archive_documents(
        JOB.post(shop_books(), delivery_df), FUTURE_DATE
    )
    books = JOB.post(
        merge_delivery(books, delivery_df), create_dataframe(spark, FEED, [feed_row(1)])
    )
    write_parquet_file(tmp_path / "arrivals" / "1.parquet", FEED, [feed_row(1)])
    post_incrementally(
        read_parquet_stream(spark, str(tmp_path / "arrivals"), FEED), books, JOB
    ).awaitTermination()
    assert [
        books.latest().read(name).count()
        for name in (FEED, ARCHIVE, LINES, FEED_QUARANTINE)
    ] == [0, 1, 1, 0]


def test_books_derived_from_published_books_preserve_archive_and_audit_trail(
    spark, shop_books, tmp_path
):
    source_books = maintenance.archive_documents(
        JOB.post(shop_books(sales_feed=[feed_row(1)])), FUTURE_DATE
    )
    new_books = open_books(spark, source_books.location, str(tmp_path / "new"))
    new_books = maintenance.archive_documents(
        JOB.post(new_books, create_dataframe(spark, FEED, [feed_row(1), feed_row(2)])),
        FUTURE_DATE,
    )
    assert (
        collect_sorted_tuples(new_books.read(ARCHIVE), "sequence_no")
        == collect_sorted_tuples(new_books.read(OUTCOMES), "sequence_no")
        == [(1,), (2,)]
    )
    assert collect_sorted_tuples(new_books.read(LINES), "trx_number") == [(1,), (2,)]


def test_daily_run_ingests_new_source_rows(spark, shop_books):
    first = JOB.post(shop_books(sales_feed=[feed_row(1), feed_row(2, "B", "NOPE")]))
    write_parquet_file(
        f"{first.source}/{FEED}.parquet",
        FEED,
        [feed_row(1), feed_row(2, "B", "NOPE"), feed_row(3)],
    )
    second = JOB.post(open_books(spark, first.source, first.location))
    assert collect_sorted_tuples(second.read(FEED), "sequence_no", "process_flag") == [
        (1, "Y"),
        (2, "E"),
        (3, "Y"),
    ]
    assert collect_sorted_tuples(second.read(LINES), "trx_number", "line_number") == [
        (1, 1),
        (3, 1),
    ]
    third = JOB.post(second)
    assert (third.version, third.state, third.read(LINES).count()) == (
        second.version + 1,
        second.state,
        2,
    )

    with pytest.raises(ValueError, match="merge_delivery"):
        third.with_inputs(sales_feed=create_dataframe(spark, FEED, []))
    write_parquet_file(f"{first.source}/{LINES}.parquet", LINES, [line(50, "50-1143")])
    with pytest.raises(ValueError, match="interface_lines has changed"):
        JOB.post(third)


def test_jobs_rewrite_only_files_with_changed_rows(spark, shop_books, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    rows = [feed_row(n, f"D{n}") for n in range(6)] + [
        feed_row(6, "E", "NOPE"),
        feed_row(7, "F", "DV5"),
    ]
    rows.append(feed_row(8, "G", "CD1", loaded_at=datetime(2023, 1, 1)))
    books = maintenance.compact_tables(JOB.post(shop_books(sales_feed=rows)))
    prices = [make_price("DV-3", "30.5"), make_price("CD-1", 11), make_price("DV-5", 7)]
    write_parquet_file(f"{books.source}/price_list.parquet", "price_list", prices)
    for job, expected in (
        (JOB.retry, [1, 0, 0]),
        (lambda current: maintenance.reprice_lines(current, DEFAULTS), [0, 1, 1]),
        (
            lambda current: maintenance.archive_documents(
                current, datetime(2023, 2, 1)
            ),
            [1, 0, 0],
        ),
    ):
        first_run = job(books)
        assert count_rewritten_files(books, first_run) == expected
        books = job(first_run)
        assert count_rewritten_files(first_run, books) == [0, 0, 0]
    assert [books.read(name).count() for name in (ARCHIVE, *UPDATED_TABLES)] == [
        1,
        8,
        8,
        8,
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_sales_are_billed_and_stored_exactly_once_in_any_job_order(
    spark, shop_books, seed
):
    """Each row's quantity equals its sequence number, so invoice lines can be traced to their source rows."""
    rng = random.Random(seed)
    item_codes = ["CD1", "DV2", "DV3", "NOPE"]
    rows = [
        feed_row(
            n,
            rng.choice("ABCDEFGH"),
            rng.choice(item_codes),
            n,
            loaded_at=datetime(2023, n % 5 + 1, 1),
        )
        for n in range(1, 25)
    ]

    def load_random_batch(books):
        return merge_delivery(
            books, create_dataframe(spark, FEED, rng.choices(rows, k=12))
        )

    jobs = [
        load_random_batch,
        JOB.retry,
        lambda books: backfill(load_random_batch(books), JOB),
        lambda books: maintenance.archive_documents(books, FUTURE_DATE),
        lambda books: settlement.release_invoices(books, DEFAULTS),
        maintenance.compact_tables,
    ]
    books = JOB.post(shop_books(sales_feed=rows[:8]))
    for job in rng.sample(jobs, len(jobs)):
        books = job(books)
    books = JOB.post(books, create_dataframe(spark, FEED, rows))

    stored_keys = [
        row
        for name in (FEED, ARCHIVE)
        for row in collect_sorted_tuples(books.read(name), "sequence_no")
    ]
    assert sorted(stored_keys) == [(n,) for n in range(1, 25)]
    lines = books.with_history().read(LINES).collect()
    assert Counter(row.quantity for row in lines) == Counter(
        r["quantity"] for r in rows if r["item_number"] != "NOPE"
    )
    assert len({(row.trx_number, row.line_number) for row in lines}) == len(lines)
    assert max(row.trx_number for row in lines) < books.state[NEXT_NUMBER]
    distributions_df = books.with_history().read(DISTRIBUTIONS)
    assert collect_sorted_tuples(distributions_df, "amount") == sorted(
        (row.amount,) for row in lines
    )
