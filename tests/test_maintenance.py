"""Tests for the output and idempotency of maintenance jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, RevenueShareRule, Settings
from ledgerflow.plans import maintenance
from ledgerflow.plans.posting import NEXT_NUMBER, PostingJob
from ledgerflow.sources.schemas import (
    ARCHIVE,
    CONTEXT,
    DISTRIBUTIONS,
    FEED,
    GROUP_KEY,
    LINES,
)
from tests.shop import distribution, feed_row, line
from tests.support import collect_sorted_tuples


def test_close_zero_rows_updates_only_flags_of_zero_quantity_rows(shop_books):
    rows = [
        feed_row(1, None, quantity=0, error_msg="kept"),
        feed_row(2, quantity=None),
        feed_row(3, quantity=0, process_flag="i"),
    ]
    before = shop_books(sales_feed=rows)
    updated_df = maintenance.close_zero_rows(before, DEFAULTS).read(FEED)
    assert collect_sorted_tuples(updated_df, "sequence_no", "process_flag") == [
        (1, "Y"),
        (2, "I"),
        (3, "i"),
    ]
    assert collect_sorted_tuples(
        updated_df.drop("process_flag")
    ) == collect_sorted_tuples(before.read(FEED).drop("process_flag"))


def test_split_renumbers_all_lines_of_a_group_across_invoices(shop_books):
    lines = [
        line(1, "b"),
        line(1, "a"),
        line(2, "a"),
        line(None, "b"),
        line(3, "c"),
        line(9, "a", context="WEB STORE"),
    ]
    before = shop_books(interface_lines=lines)
    first_run = maintenance.split_invoices(before, DEFAULTS)
    assert collect_sorted_tuples(first_run.read(LINES), "trx_number", GROUP_KEY) == [
        (3, "c"),
        (9, "a"),
        *[(10, "a")] * 2,
        *[(11, "b")] * 2,
    ]
    assert collect_sorted_tuples(
        first_run.read(LINES).drop("trx_number")
    ) == collect_sorted_tuples(before.read(LINES).drop("trx_number"))

    second_run = maintenance.split_invoices(first_run, DEFAULTS)
    assert second_run.tables[LINES] == first_run.tables[LINES]
    assert second_run.state[NEXT_NUMBER] == 12


def test_repair_adds_only_missing_unambiguous_distributions(shop_books):
    lines = [
        line(1, "booked"),
        line(2, "lost"),
        *[line(3, "twin")] * 2,
        line(4, "odd", inventory_item_id=4),
    ]
    distributions = [
        distribution("booked"),
        distribution("lost", amount=5, account_class="FREIGHT"),
    ]
    books = shop_books(interface_lines=lines, interface_distributions=distributions)
    columns = (GROUP_KEY, "account_class", "amount", "segment2", "segment3", "org_id")
    for _ in range(2):
        books = maintenance.repair_distributions(books, DEFAULTS)
        assert collect_sorted_tuples(books.read(DISTRIBUTIONS), *columns) == [
            ("booked", "REV", 61, None, None, None),
            ("lost", "FREIGHT", 5, None, None, None),
            ("lost", "REV", 61, "R1143.2", "C3.3", 84),
        ]
    unrepaired = collect_sorted_tuples(
        books.read(maintenance.REPAIRS), GROUP_KEY, "status"
    )
    assert unrepaired == [("odd", "no_account"), ("twin", "ambiguous")]


def test_repricing_updates_lines_and_uniquely_matched_distributions(shop_books):
    stale = {"unit_standard_price": 1, "unit_selling_price": 1, "amount": 2}
    books = shop_books(
        interface_lines=[
            line(1, "a", **stale),
            line(1, "a", context="WEB STORE", **stale),
            *[line(2, "twin", **stale)] * 2,
            line(3, "unsized", **stale, quantity=None),
        ],
        interface_distributions=[
            *(distribution(key, amount=2) for key in ("a", "twin", "unsized")),
            distribution("a", amount=2, account_class="FREIGHT"),
        ],
    )
    for expected_changes in (4, 0):
        books = maintenance.reprice_lines(books, DEFAULTS)
        assert books.read(maintenance.PRICE_CHANGES).count() == expected_changes
        assert collect_sorted_tuples(
            books.read(LINES),
            GROUP_KEY,
            CONTEXT,
            "unit_standard_price",
            "unit_selling_price",
            "amount",
        ) == [
            ("a", "E1 TRANSACTIONS", 30.5, 30.5, 61),
            ("a", "WEB STORE", 1, 1, 2),
            *[("twin", "E1 TRANSACTIONS", 30.5, 30.5, 61)] * 2,
            ("unsized", "E1 TRANSACTIONS", 30.5, 30.5, None),
        ]
        assert collect_sorted_tuples(
            books.read(DISTRIBUTIONS), GROUP_KEY, "account_class", "amount"
        ) == [
            ("a", "FREIGHT", 2),
            ("a", "REV", 61),
            ("twin", "REV", 2),
            ("unsized", "REV", None),
        ]


def test_archiving_moves_whole_documents_without_data_loss(shop_books):
    def make_processed_row(sequence_no, document, month, flag="Y"):
        return feed_row(
            sequence_no, document, process_flag=flag, loaded_at=datetime(2023, month, 1)
        )

    rows = [
        make_processed_row(1, "A", 1),
        make_processed_row(2, "A", 2),
        make_processed_row(3, "B", 1),
        make_processed_row(4, "B", 1, None),
        make_processed_row(5, "C", 3),
        make_processed_row(6, None, 1),
    ]
    books = before = shop_books(sales_feed=rows)
    for cutoff in (datetime(2023, 3, 1), datetime(2023, 3, 1), datetime(2023, 9, 1)):
        books = maintenance.archive_documents(books, cutoff)
    archive_df = books.read(ARCHIVE)
    february = date(2023, 2, 1)
    march = date(2023, 3, 1)
    assert collect_sorted_tuples(archive_df, "sequence_no", "archive_month") == [
        (1, february),
        (2, february),
        (5, march),
    ]
    assert collect_sorted_tuples(
        archive_df.drop("archive_month").unionByName(books.read(FEED))
    ) == collect_sorted_tuples(before.read(FEED))
    partitions = sorted(
        path.name for path in Path(books.location).glob("runs/*/*/archive_month=*")
    )
    assert partitions == ["archive_month=2023-02-01", "archive_month=2023-03-01"]


@pytest.mark.parametrize(
    "variant",
    [
        {"revenue_share": RevenueShareRule()},
        {"all_customers": True},
        {"price_by_order_type": True},
    ],
)
def test_repricing_rejects_unsupported_settings(shop_books, variant):
    with pytest.raises(ValueError, match=next(iter(variant))):
        maintenance.reprice_lines(shop_books(), Settings(**variant))


@pytest.mark.parametrize(
    "job",
    [
        PostingJob(Settings(revenue_share=RevenueShareRule())),
        PostingJob(pricing=lambda lines_df: lines_df.withColumn("price", F.lit(25))),
    ],
    ids=["partner's price", "own rule"],
)
def test_repricing_skips_lines_with_price_overrides(shop_books, job):
    books = job.post(
        shop_books(
            sales_feed=[feed_row(1)],
            interface_lines=[line(1, "old", unit_selling_price=1)],
        )
    )
    books = maintenance.reprice_lines(books, DEFAULTS)
    assert collect_sorted_tuples(
        books.read(LINES), "trx_number", "unit_selling_price"
    ) == [(1, 30.5), (2, 25)]
