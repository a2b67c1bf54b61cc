"""Tests for the output and idempotency of invoice release, reversal and run back-out."""

from datetime import datetime

import pytest

from ledgerflow.audits.queries import double_billed_lines, reconcile_feed_to_invoices
from ledgerflow.config import DEFAULTS
from ledgerflow.functions.accounts import SEGMENTS, TYPE_SEGMENTS
from ledgerflow.plans import maintenance, settlement
from ledgerflow.plans.posting import NEXT_NUMBER, PostingJob
from ledgerflow.reports.queries import customer_statements
from ledgerflow.sources.schemas import (
    CONTEXT,
    DISTRIBUTIONS,
    FEED,
    GROUP_KEY,
    LINES,
    RELEASED_LINES,
    HISTORY_TABLES,
)
from tests.shop import make_account, distribution, feed_row, line, make_master_tables
from tests.support import create_dataframe, collect_sorted_tuples

APRIL_START = datetime(2023, 4, 1)
ACCOUNT_SEGMENTS = {name: make_account(0, "R1143")[name] for name in SEGMENTS}


def test_releases_only_valid_invoices_and_does_not_reuse_their_numbers(shop_books):
    lines = [line(9, "good"), line(9, "good", context="WEB STORE")]
    lines += [line(2, "short"), line(2, "short", 2), line(None, "x")]
    distributions = [distribution(key, **ACCOUNT_SEGMENTS) for key in ("good", "short")]
    distributions.append(distribution("good", account_class="FREIGHT"))
    books = original_books = shop_books(
        interface_lines=lines, interface_distributions=distributions
    )
    for expected_count in (1, 0):
        books = settlement.release_invoices(books, DEFAULTS)
        assert books.read_last_added(RELEASED_LINES).count() == expected_count
        assert collect_sorted_tuples(books.read(settlement.HELD_INVOICES)) == [
            (2, "unbalanced")
        ]
    assert collect_sorted_tuples(books.read(RELEASED_LINES), GROUP_KEY, CONTEXT) == [
        ("good", "E1 TRANSACTIONS")
    ]
    assert collect_sorted_tuples(books.read(DISTRIBUTIONS), GROUP_KEY) == [("short",)]
    for table in (LINES, DISTRIBUTIONS):
        assert collect_sorted_tuples(
            books.read(table).union(books.read(HISTORY_TABLES[table]))
        ) == collect_sorted_tuples(original_books.read(table))
    assert books.state[NEXT_NUMBER] == 10


def test_double_billed_sale_is_credited_once_even_after_split(shop_books):
    """Invoice 3 is a real return. The reversal credit resembles it but must not be treated as its duplicate."""
    duplicate_overrides = {"creation_date": APRIL_START, "term_id": 30}
    lines = [
        line(1, "first"),
        line(2, "again", **duplicate_overrides),
        line(2, "unbooked", **duplicate_overrides),
        line(3, "back", quantity=-2),
    ]
    books = shop_books(
        interface_lines=lines,
        interface_distributions=[distribution("again", **ACCOUNT_SEGMENTS)],
    )
    for _ in range(2):
        books = maintenance.split_invoices(
            settlement.reverse_excess_lines(books, DEFAULTS), DEFAULTS
        )
        credits_df = books.read(LINES).filter("cust_trx_type_id = 1013")
        credit_rows = collect_sorted_tuples(
            credits_df, "trx_number", GROUP_KEY, "term_id", "quantity", "amount"
        )
        assert credit_rows == [(4, "4-1013", None, -2, -61)]
        assert collect_sorted_tuples(
            books.read(DISTRIBUTIONS), "amount", "segment2"
        ) == [(-61, "R1143.2"), (61, "R1143.2")]
        assert collect_sorted_tuples(
            books.read(settlement.UNREVERSED_LINES), "status"
        ) == [("no_account",)]


def test_backed_out_run_reposts_with_new_invoice_numbers(shop_books):
    rows = [
        feed_row(1, "Z1", quantity=2, process_flag="Y"),
        feed_row(2, "Z1", quantity=2),
        feed_row(3, "B", "NOPE"),
    ]
    books = shop_books(
        sales_feed=rows,
        interface_lines=[line(1, "old")],
        interface_distributions=[distribution("old")],
    )
    books = PostingJob(run_time=APRIL_START).post(books)
    for _ in range(2):
        books = settlement.back_out_runs(books, DEFAULTS, since=APRIL_START)
        assert collect_sorted_tuples(
            books.read(FEED), "sequence_no", "process_flag"
        ) == [(1, "Y"), (2, "I"), (3, "E")]
        assert (
            collect_sorted_tuples(books.read(LINES), GROUP_KEY)
            == collect_sorted_tuples(books.read(DISTRIBUTIONS), GROUP_KEY)
            == [("old",)]
        )
        assert collect_sorted_tuples(
            books.read(settlement.WITHDRAWN_LINES), "trx_number", "sequence_no"
        ) == [(3, 2)]
        assert collect_sorted_tuples(
            books.read(settlement.WITHDRAWN_DISTRIBUTIONS), GROUP_KEY
        ) == [("3-1143",)]
    assert collect_sorted_tuples(
        PostingJob().post(books).read(LINES), "trx_number"
    ) == [(1,), (4,)]


def test_cannot_back_out_run_with_archived_rows(shop_books):
    books = maintenance.archive_documents(
        PostingJob().post(shop_books(sales_feed=[feed_row(1)])), APRIL_START
    )
    with pytest.raises(ValueError, match="row 1 has been archived"):
        settlement.back_out_runs(books, DEFAULTS, since=APRIL_START)
    assert books.latest().version == books.version


def test_audits_reports_and_reversals_include_released_and_archived_rows(
    spark, shop_books
):
    derived_account = {
        **make_account(9, "C3", segment5="1210", segment10="40"),
        **{name: ACCOUNT_SEGMENTS[name] for name in TYPE_SEGMENTS},
    }
    books = shop_books(
        sales_feed=[feed_row(1)],
        ledger_accounts=[*make_master_tables()["ledger_accounts"], derived_account],
    )
    books = settlement.release_invoices(
        PostingJob(run_time=APRIL_START).post(books), DEFAULTS
    )
    books = maintenance.archive_documents(books, APRIL_START)
    assert books.read(LINES).isEmpty() and books.read(FEED).isEmpty()

    books = PostingJob().post(
        books, delivery=create_dataframe(spark, FEED, [feed_row(2)])
    )
    assert collect_sorted_tuples(
        reconcile_feed_to_invoices(spark, books.location), "feed_rows", "status"
    ) == [(2, "ok")]
    assert collect_sorted_tuples(
        double_billed_lines(spark, books.location), "first_trx_number", "excess_rows"
    ) == [(1, 1)]
    settlement.reverse_excess_lines(books, DEFAULTS)
    statement_df = customer_statements(spark, books.location)
    assert collect_sorted_tuples(statement_df, "trx_number", "amount") == [
        (1, 30.5),
        (2, 30.5),
        (3, -30.5),
    ]
