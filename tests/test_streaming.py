"""Tests for streaming jobs across micro-batches, restarts and crashes, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial, partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.plans.intake import FEED_QUARANTINE
from ledgerflow.plans.posting import NEXT_NUMBER, PostingJob
from ledgerflow.sources.books import Draft
from ledgerflow.sources.schemas import DISTRIBUTIONS, FEED, GROUP_KEY, LINES, SCHEMAS
from ledgerflow.streaming import feed, interface
from ledgerflow.streaming.batches import read_parquet_stream
from ledgerflow.streaming.posting import post_incrementally
from tests.shop import MARCH_START, DEFAULT_CUSTOMER, distribution, feed_row, line
from tests.support import create_dataframe, collect_sorted_tuples, write_parquet_file


@pytest.fixture
def replay(spark, tmp_path, shop_books, monkeypatch):
    """Return a helper that runs a streaming job one batch at a time, restarting it for each batch.

    The second batch fails twice, just before and just after publishing, so Spark runs it
    three times. Every test using this fixture therefore also checks exactly-once semantics.
    """
    books = shop_books()
    original_publish = Draft.publish

    def failing_publish(draft, fail_after_publish):
        if fail_after_publish:
            original_publish(draft)
        raise ConnectionError("cluster lost")

    def run_batches(start, *batches):
        def process_available_data():
            streams = [
                read_parquet_stream(spark, str(tmp_path / table), table)
                for table in batches[0]
            ]
            start(*streams, books).awaitTermination()

        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                write_parquet_file(
                    tmp_path / table / f"{batch_index}.parquet", table, rows
                )
            for fail_after_publish in (False, True) if batch_index == 1 else ():
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="cluster lost"
                ):
                    patch.setattr(
                        Draft,
                        "publish",
                        partialmethod(failing_publish, fail_after_publish),
                    )
                    process_available_data()
            process_available_data()
        return books.latest()

    return run_batches


def timestamp_at_minute(minutes, **timedelta_kwargs):
    return MARCH_START + timedelta(minutes=minutes, **timedelta_kwargs)


def test_late_lines_create_new_invoice_and_redelivered_rows_are_ignored(replay):
    first_batch = [
        feed_row(1, "A", "CD1"),
        feed_row(2, "A", "DV2"),
        feed_row(3, "B", "NOPE"),
    ]
    late_batch = [
        feed_row(0, "A", "CD1"),
        feed_row(2, "A", "DV2"),
        feed_row(4, process_flag="N"),
    ] * 2
    books = replay(
        partial(post_incrementally, job=PostingJob()),
        {FEED: first_batch},
        {FEED: late_batch},
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no", "process_flag") == [
        (0, "Y"),
        (1, "Y"),
        (2, "Y"),
        (3, "E"),
        (4, "N"),
    ]
    assert collect_sorted_tuples(
        books.read(LINES), "trx_number", GROUP_KEY, "line_number"
    ) == [
        (3, "1-1145", 2),
        (4, "1-1150", 1),
        (5, "5-1150", 1),
    ]
    assert books.read(DISTRIBUTIONS).count() == 3
    assert books.state[NEXT_NUMBER] == 6


def test_late_rows_update_daily_totals(replay):
    first_batch = [
        feed_row(1, quantity=5),
        feed_row(2, quantity=0, kind=""),
        feed_row(3, invoice_cm_date=None),
    ]
    late_batch = [
        feed_row(4, quantity=-2, loaded_at=datetime(2023, 3, 5)),
        feed_row(5, invoice_cm_date=None, quantity=None),
    ]
    totals_df = replay(feed.total_by_day, {FEED: first_batch}, {FEED: late_batch}).read(
        feed.DAILY_TOTALS
    )
    assert collect_sorted_tuples(totals_df) == [
        (None, "INVOICE", 2, 0, 1, 0, 0, MARCH_START),
        (date(2023, 3, 1), None, 1, 1, 0, 0, 0, MARCH_START),
        (date(2023, 3, 1), "INVOICE", 2, 0, 5, 2, 1, datetime(2023, 3, 5)),
    ]


def test_deduplicates_resent_lines_within_and_across_batches(replay):
    first_batch = [feed_row(1, None), feed_row(2, "A")]
    second_batch = [
        feed_row(3, ""),
        feed_row(4, "A", " DV3", customer_number=f"{DEFAULT_CUSTOMER} "),
        feed_row(5, "a"),
        feed_row(6, "a"),
    ]
    deduplicated_df = replay(
        feed.drop_resent_lines, {FEED: first_batch}, {FEED: second_batch}
    ).read(feed.DISTINCT_LINES)
    actual = collect_sorted_tuples(deduplicated_df, "invoice_cm_number", "sequence_no")
    assert actual in ([(None, 1), ("A", 2), ("a", 5)], [(None, 1), ("A", 2), ("a", 6)])


def test_late_line_merges_delivery_sessions_only_within_session_gap(replay):
    timestamps = [
        timestamp_at_minute(0),
        timestamp_at_minute(60),
        timestamp_at_minute(90, microseconds=1),
        timestamp_at_minute(900),
    ]
    first_batch = [
        feed_row(n, loaded_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    batches = [
        {FEED: first_batch},
        {FEED: [feed_row(8, loaded_at=timestamp_at_minute(30))]},
        {FEED: [feed_row(9, None)]},
    ]
    sessions_df = replay(feed.gather_deliveries, *batches).read(feed.DELIVERIES)
    assert collect_sorted_tuples(
        sessions_df, "first_loaded_at", "last_loaded_at", "line_count", "quantity"
    ) == [
        (timestamps[0], timestamps[1], 3, 3),
        (timestamps[2], timestamps[2], 1, 1),
        (timestamps[3], timestamps[3], 1, 1),
    ]


def test_invalid_item_alert_fires_only_above_ten_percent(replay):
    valid_rows = [feed_row(n) for n in range(9)]
    invalid_rows = [
        feed_row(9, item_number=None, loaded_at=datetime(2023, 3, 7, 23, 59))
    ]
    rates_df = replay(
        feed.watch_invalid_items, {FEED: valid_rows}, {FEED: invalid_rows}
    ).read(feed.INVALID_ITEM_RATE)
    assert collect_sorted_tuples(
        rates_df, "window_start", "row_count", "invalid_rate", "alert"
    ) == [
        *((MARCH_START + timedelta(days), 9, 0, False) for days in range(-6, 0)),
        (MARCH_START, 10, 0.1, False),
        *((MARCH_START + timedelta(days), 1, 1, True) for days in range(1, 7)),
    ]


def test_balances_count_duplicate_rows_but_not_replayed_batches(replay):
    sale = distribution("k", amount="10.0000000001", segment1="01")
    second_batch = [
        sale,
        {**sale, "amount": -3},
        {**sale, "amount": None, "account_class": ""},
    ]
    books = replay(
        interface.keep_balances, {DISTRIBUTIONS: [sale]}, {DISTRIBUTIONS: second_batch}
    )
    assert collect_sorted_tuples(
        books.read(interface.BALANCES),
        "account",
        "account_class",
        "entry_count",
        "debit",
        "balance",
    ) == [
        ("01---------", None, 1, 0, 0),
        ("01---------", "REV", 3, 3, Decimal("17.0000000002")),
    ]


def test_reports_mixed_invoice_when_second_group_arrives(replay):
    first_batch = [
        line(1, "b"),
        line(2, "x"),
        line(2, "y"),
        line(3, "z"),
        line(4, "p"),
        line(4, "q"),
    ]
    second_batch = [
        line(1, ""),
        line(2, "a"),
        line(2, "x"),
        line(3, "z"),
        line(3, "w", context="WEB STORE"),
    ]
    alerts_df = replay(
        interface.watch_mixed_invoices, {LINES: first_batch}, {LINES: second_batch}
    ).read(interface.MIXED_INVOICES)
    assert collect_sorted_tuples(alerts_df) == [
        (1, 2, True, "b", "b"),
        (2, 3, False, "a", "y"),
        (4, 2, False, "p", "q"),
    ]


def test_joins_lines_and_distributions_regardless_of_arrival_order(replay):
    books = replay(
        interface.pair_entries,
        {
            LINES: [line(1, "early"), line(3, "both")],
            DISTRIBUTIONS: [distribution("late"), distribution("both")],
        },
        {
            LINES: [line(2, "late"), line(4, "both"), line(5, None), line(6, "alone")],
            DISTRIBUTIONS: [distribution(key) for key in ("early", "both", None)],
        },
    )
    assert collect_sorted_tuples(books.read(interface.PAIRS), "trx_number") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (4,),
    ]


@pytest.mark.parametrize("cut", [1, 2])
def test_quarantines_sequence_number_conflict_regardless_of_batch_boundary(replay, cut):
    rows = [
        feed_row(1),
        feed_row(1, quantity=7, loaded_at=timestamp_at_minute(5)),
        feed_row(2, process_flag="N"),
    ]
    books = replay(
        partial(post_incrementally, job=PostingJob()),
        {FEED: rows[:cut]},
        {FEED: rows[cut:]},
    )
    assert collect_sorted_tuples(books.read(LINES), "quantity") == [(1,)]
    assert collect_sorted_tuples(books.read(FEED_QUARANTINE), "quantity", "fault") == [
        (7, "contested_sequence_no")
    ]


def test_rejects_stream_when_latest_file_is_missing_column(spark, tmp_path):
    assert read_parquet_stream(spark, str(tmp_path), FEED).isStreaming
    write_parquet_file(tmp_path / "old" / "1.parquet", FEED, [feed_row(1)])
    create_dataframe(spark, FEED, [feed_row(2)]).drop("quantity").write.parquet(
        str(tmp_path / "new")
    )
    with pytest.raises(ValueError, match="no column quantity"):
        read_parquet_stream(spark, str(tmp_path), FEED)


def test_posting_preserves_extra_columns_and_fails_when_later_file_lacks_required_column(
    spark, tmp_path, shop_books
):
    books = shop_books()
    landing_dir = tmp_path / "in coming"
    create_dataframe(spark, FEED, [feed_row(1)]).selectExpr(
        "*", "'north' AS price"
    ).write.parquet(str(landing_dir / "first"))
    stream_df = read_parquet_stream(spark, str(landing_dir), FEED)
    post_incrementally(stream_df, books, PostingJob()).awaitTermination()
    create_dataframe(spark, FEED, [feed_row(2)]).drop("quantity").write.parquet(
        str(landing_dir / "second")
    )
    with pytest.raises(StreamingQueryException, match="no column quantity"):
        post_incrementally(stream_df, books, PostingJob()).awaitTermination()
    assert books.latest().read(FEED).columns == [*SCHEMAS[FEED].names, "price"]
    assert collect_sorted_tuples(
        books.latest().read(FEED), "sequence_no", "process_flag", "price"
    ) == [(1, "Y", "north")]


@pytest.mark.parametrize(
    "start, table, row, column",
    [
        (feed.total_by_day, FEED, feed_row(1), "invoice_cm_date"),
        (feed.drop_resent_lines, FEED, feed_row(1), "cust_po_number"),
        (interface.keep_balances, DISTRIBUTIONS, distribution("k"), "amount"),
        (interface.watch_mixed_invoices, LINES, line(1, "k"), "trx_number"),
    ],
)
def test_job_accepts_all_null_column_but_fails_on_missing_column(
    spark, tmp_path, shop_books, start, table, row, column
):
    books = shop_books()
    landing_dir = tmp_path / "landing"
    write_parquet_file(landing_dir / "nulls.parquet", table, [{**row, column: None}])
    stream_df = read_parquet_stream(spark, str(landing_dir), table)
    start(stream_df, books).awaitTermination()
    create_dataframe(spark, table, [row]).drop(column).write.parquet(
        str(landing_dir / "narrow")
    )
    with pytest.raises(
        StreamingQueryException, match=f"no column {column} in file:.*narrow"
    ):
        start(stream_df, books).awaitTermination()
    assert books.latest().version == 1
