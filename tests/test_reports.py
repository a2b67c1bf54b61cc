"""Boundary tests for reports, with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from ledgerflow.config import DEFAULTS
from ledgerflow.reports import items, receivables, returns
from ledgerflow.sources.schemas import FEED, LINES
from tests.shop import feed_row, line
from tests.support import create_dataframe, collect_sorted_tuples


def make_dated_feed_row(sequence_no, day, quantity, po_number=None, **overrides):
    invoice_date = day and datetime(2023, 3, day)
    return feed_row(
        sequence_no,
        quantity=quantity,
        invoice_cm_date=invoice_date,
        cust_po_number=po_number,
        **overrides,
    )


def create_lines_dataframe(spark, amounts):
    return create_dataframe(
        spark,
        LINES,
        [
            line(n, "k", inventory_item_id=n, amount=amount)
            for n, amount in enumerate(amounts)
        ],
    )


def test_allocates_returns_fifo_and_leaves_excess_unmatched(spark):
    sales = [
        make_dated_feed_row(1, None, 1),
        make_dated_feed_row(2, 9, 2),
        make_dated_feed_row(3, 1, 3),
    ]
    credits = [
        make_dated_feed_row(4, 2, -3),
        make_dated_feed_row(5, 3, "-0.5"),
        make_dated_feed_row(6, 3, -4),
        make_dated_feed_row(7, None, -1),
    ]
    unmatched_credits = [
        make_dated_feed_row(8, 1, -2, item_number="CD1"),
        make_dated_feed_row(9, 1, -2, customer_number=" "),
    ]
    assert collect_sorted_tuples(
        returns.allocate_fifo(
            create_dataframe(spark, FEED, sales + credits + unmatched_credits), DEFAULTS
        )
    ) == [
        (4, 3, 3),
        (5, 2, 0.5),
        (6, None, 1.5),
        (6, 1, 1),
        (6, 2, 1.5),
        (7, None, 1),
        (8, None, 2),
    ]


def test_credit_prefers_same_order_and_never_matches_later_sale(spark):
    sales = [
        make_dated_feed_row(1, 2, 5, "P1"),
        make_dated_feed_row(9, 4, 1, "P2"),
        make_dated_feed_row(8, 4, 7),
        make_dated_feed_row(2, 9, 5, "P3"),
    ]
    credits = [
        make_dated_feed_row(3, 5, -5, "P1"),
        make_dated_feed_row(4, 4, -2, "P3"),
        make_dated_feed_row(5, 1, -1, "P1"),
        make_dated_feed_row(6, None, -1),
    ]
    assert collect_sorted_tuples(
        returns.find_credited_sales(
            create_dataframe(spark, FEED, sales + credits), DEFAULTS
        )
    ) == [
        (3, "same_order", 1, 3, False),
        (4, "latest_sale", 9, 0, True),
        (5, "none", None, None, None),
        (6, "none", None, None, None),
    ]


def test_abc_thresholds_use_full_decimal_precision(spark):
    def get_abc_classes(amounts):
        return "".join(
            row[1]
            for row in collect_sorted_tuples(
                items.assign_abc_classes(create_lines_dataframe(spark, amounts)),
                "item_rank",
                "abc_class",
            )
        )

    assert get_abc_classes([80, 15, 5, None, -50]) == "ABCCC"
    assert get_abc_classes([80, 15, "5.0000000001"]) == "AAB"


def test_samples_invoice_whose_running_total_reaches_sampling_point(spark):
    amounts = ["4999.9999999999", "-0.0000000001", 0, "9999.9999999999", 20_000, None]
    assert collect_sorted_tuples(
        receivables.sample_monetary_units(
            create_lines_dataframe(spark, amounts), 10_000, 5_000
        )
    ) == [
        (1, Decimal("1e-10"), 5_000, 1),
        (4, 20_000, Decimal("34999.9999999999"), 2),
    ]
