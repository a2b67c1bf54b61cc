from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ledgerflow import cli
from ledgerflow.sources.books import read_books
from ledgerflow.sources.schemas import ARCHIVE, FEED, LINES
from ledgerflow.streaming.feed import INVALID_ITEM_RATE
from tests.shop import feed_row
from tests.support import create_arrow_table, collect_sorted_tuples, write_parquet_file


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_post_then_report_on_the_result(spark, shop_books, tmp_path):
    books = shop_books(sales_feed=[feed_row(1, "A"), feed_row(2, "B")])
    (tmp_path / "settings.toml").write_text('interface.currency_code = "EUR"')
    (tmp_path / "documents.txt").write_text("B\n")
    post_command = f"post --source {books.source} --target {books.location} --run-time 2024-05-06T07:08"
    cli.main(
        f"{post_command} --settings {tmp_path}/settings.toml --documents {tmp_path}/documents.txt".split()
    )
    assert collect_sorted_tuples(
        books.latest().read(LINES),
        "interface_line_attribute2",
        "currency_code",
        "creation_date",
    ) == [("B", "EUR", datetime(2024, 5, 6, 7, 8))]

    report_command = f"report receivables_aging --source {books.location} --output {tmp_path}/aging --set as_of=2023-04-01"
    cli.main(report_command.split())
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/aging"), "cust_account_id", "days_1_30"
    ) == [(1, 30.5)]


def test_period_runs_end_to_end_from_delivery_to_release(spark, shop_books, tmp_path):
    """The source feed has a custom column, and the delivery resends the same sale with a new sequence number."""
    books = shop_books()
    feed_table = create_arrow_table(FEED, [feed_row(1)]).append_column(
        "Warehouse", [["north"]]
    )
    pq.write_table(feed_table, f"{books.source}/{FEED}.parquet")
    write_parquet_file(
        tmp_path / "delivery" / "1.parquet", FEED, [feed_row(1), feed_row(2)]
    )
    for command in (
        "cycle --run-time 2024-01-01 --cutoff 2024-01-01",
        f"merge --deliveries {tmp_path}/delivery",
        "post --run-time 2024-02-01",
        "back-out --since 2024-02-01",
        "post --run-time 2024-03-01",
        "reverse",
        "release",
    ):
        cli.main(f"{command} --source {books.source} --target {books.location}".split())
    assert collect_sorted_tuples(
        books.latest().read(ARCHIVE), "sequence_no", "Warehouse"
    ) == [(1, "north")]
    lines_df = books.latest().with_history().read(LINES)
    assert collect_sorted_tuples(lines_df, "trx_number", "amount") == [
        (1, 30.5),
        (3, 30.5),
        (4, -30.5),
    ]


def test_stream_processes_available_data_and_stops(spark, shop_books, tmp_path):
    books = shop_books()
    write_parquet_file(
        tmp_path / "in" / FEED / "1.parquet", FEED, [feed_row(1, item_number="NOPE")]
    )
    path_args = (
        f"--source {books.source} --arrivals {tmp_path}/in --target {books.location}"
    )
    cli.main(f"stream invalid-items {path_args} --set window_days=2".split())
    assert collect_sorted_tuples(
        read_books(spark, books.location).read(INVALID_ITEM_RATE), "alert"
    ) == [(True,), (True,)]


def test_rejects_unknown_option():
    with pytest.raises(SystemExit, match="no option day"):
        cli.main("report receivables_aging --source anywhere --set day=1".split())
