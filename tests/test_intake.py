"""Tests for CSV ingestion. All records are synthetic, and some are intentionally malformed."""

import csv
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.intake import FEED_QUARANTINE, merge_delivery
from ledgerflow.plans.posting import PostingJob
from ledgerflow.sources.books import open_books
from ledgerflow.sources.feed_files import read_deliveries
from ledgerflow.sources.schemas import FEED, LINES, SCHEMAS
from tests.shop import feed_row
from tests.support import create_dataframe, collect_sorted_tuples


def write_feed_file(folder, rows, extra_text="", line_end="\n"):
    folder.mkdir(parents=True)
    with open(folder / "feed.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, SCHEMAS[FEED].names, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)
        file.write(extra_text)
    return str(folder)


def test_load_preserves_edge_case_values(spark, tmp_path):
    texts = [" padded ", "\ttab\t", 'a "b", c', '"', "back\\slash\\", '\\"']
    texts += ["a\nb", "a\r\nb", "a\rb", "#1", "ü\U0001f4bf", "NULL"]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 999_999)
    rows = [
        feed_row(
            n,
            item_number=text,
            cust_po_number=text,
            quantity=Decimal("-0.0001"),
            loaded_at=timestamp,
        )
        for n, text in enumerate(texts)
    ]
    books = merge_delivery(
        open_books(spark, None),
        read_deliveries(spark, [write_feed_file(tmp_path / "in", rows)]),
    )
    assert collect_sorted_tuples(books.read(FEED)) == collect_sorted_tuples(
        create_dataframe(spark, FEED, rows)
    )
    assert books.read(FEED_QUARANTINE).isEmpty()


def test_malformed_records_are_quarantined_once_with_raw_text(spark, tmp_path):
    rows = [
        feed_row(1),
        feed_row(2, quantity="1,5"),
        feed_row("x"),
        feed_row(4, loaded_at=None),
    ]
    rows += [feed_row(5), feed_row(5, "B")]
    deliveries = [
        write_feed_file(tmp_path / name, rows, extra_text="7,too,short\n")
        for name in ("first", "again")
    ]
    books = open_books(spark, None)
    for _ in range(2):
        books = merge_delivery(books, read_deliveries(spark, deliveries))
        assert collect_sorted_tuples(books.read(FEED), "sequence_no") == [(1,)]
        assert collect_sorted_tuples(
            books.read(FEED_QUARANTINE),
            "sequence_no",
            "fault",
            "raw.quantity",
            "raw.unsplit_record",
        ) == [
            (None, "unreadable_sequence_no", "1", None),
            (2, "unreadable_quantity", "1,5", None),
            (4, "missing_loaded_at", "1", None),
            *[(5, "contested_sequence_no", None, None)] * 2,
            (7, "wrong_field_count,missing_loaded_at", None, "7,too,short"),
        ]


def test_redelivery_does_not_overwrite_staged_rows(spark, tmp_path, shop_books):
    books = shop_books(
        sales_feed=[feed_row(1, process_flag="Y"), feed_row(2, process_flag="Y")]
    )
    delivery = write_feed_file(
        tmp_path / "in",
        [feed_row(1), feed_row(2, quantity=9), feed_row(3)],
        line_end="\r\n",
    )
    books = merge_delivery(books, read_deliveries(spark, [delivery], lineSep="\r\n"))
    staged = collect_sorted_tuples(
        books.read(FEED), "sequence_no", "process_flag", "quantity"
    )
    assert staged == [(1, "Y", 1), (2, "Y", 1), (3, "I", 1)]
    assert collect_sorted_tuples(
        books.read(FEED_QUARANTINE), "sequence_no", "quantity", "fault"
    ) == [(2, 9, "contested_sequence_no")]


def test_incremental_delivery_is_posted_without_rewriting_existing_feed(
    spark, tmp_path, shop_books
):
    first = PostingJob().post(shop_books(sales_feed=[feed_row(1), feed_row(2, None)]))
    loaded = merge_delivery(
        first,
        read_deliveries(
            spark, [write_feed_file(tmp_path / "in", [feed_row(1), feed_row(3)])]
        ),
    )
    second = PostingJob().post(loaded)
    assert collect_sorted_tuples(second.read(FEED), "sequence_no", "process_flag") == [
        (1, "Y"),
        (2, "I"),
        (3, "Y"),
    ]
    assert collect_sorted_tuples(second.read(LINES), "trx_number", "line_number") == [
        (1, 1),
        (2, 1),
    ]
    assert set(first.tables[FEED].folders) < set(second.tables[FEED].folders)


def test_load_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        ",".join(reversed(SCHEMAS[FEED].names)) + "\n" + "," * 10 + "\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        merge_delivery(open_books(spark, None), read_deliveries(spark, [str(tmp_path)]))


def test_values_that_would_lose_precision_are_quarantined(spark, tmp_path):
    exact_values = ["1.2345", "1.230000", "1e2", "-0.00000", " +15e-4"]
    rows = [
        feed_row(n, quantity=text)
        for n, text in enumerate(
            [*exact_values, "1.23456", "0.00004", "1e-30", "9.99999"]
        )
    ]
    rows += [
        feed_row(20, loaded_at="2023-03-01 00:00:00.0000001"),
        feed_row(21, loaded_at="2023-03-01T00:00:00+02:00"),
    ]
    books = merge_delivery(
        open_books(spark, None),
        read_deliveries(spark, [write_feed_file(tmp_path / "in", rows)]),
    )
    books = merge_delivery(
        books,
        create_dataframe(spark, FEED, [feed_row(30)]).withColumn(
            "quantity", F.lit(0.00004)
        ),
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no", "quantity") == list(
        enumerate(map(Decimal, exact_values))
    )
    assert (
        collect_sorted_tuples(books.read(FEED_QUARANTINE), "fault")
        == [("inexact_loaded_at",)] * 2 + [("inexact_quantity",)] * 5
    )


def test_lf_and_crlf_files_load_together_and_keep_quoted_line_breaks(spark, tmp_path):
    cases = list(enumerate(product(["\n", "\r\n"], ["plain", "a\nb", "a\r\nb"])))
    for n, (line_end, text) in cases:
        write_feed_file(
            tmp_path / f"it's {n}",
            [feed_row(n, cust_po_number=text)],
            line_end=line_end,
        )
    books = merge_delivery(
        open_books(spark, None), read_deliveries(spark, [str(tmp_path)])
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no", "cust_po_number") == [
        (n, text) for n, (_, text) in cases
    ]


def test_large_file_without_multiline_records_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    rows = [feed_row(n, cust_po_number='a "b", c') for n in range(1000)]
    delivery_df = read_deliveries(
        spark, [write_feed_file(tmp_path / "in", rows, line_end="\r\n")]
    )
    row_partitions = collect_sorted_tuples(
        delivery_df, F.col("sequence_no").cast("int"), F.spark_partition_id()
    )
    assert [sequence_no for sequence_no, _ in row_partitions] == list(range(1000))
    assert len({partition_id for _, partition_id in row_partitions}) > 8
