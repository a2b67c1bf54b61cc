"""Tests for audit output tables and for edge cases that randomly generated data rarely covers."""

from datetime import datetime
from itertools import product

from ledgerflow.audits import feed_quality, interface, item_codes
from ledgerflow.audits.queries import (
    CLEAN_LINES,
    QUARANTINED_LINES,
    quarantine_interface_lines,
)
from ledgerflow.config import DEFAULTS
from ledgerflow.sources.books import read_books
from ledgerflow.sources.schemas import FEED, LINES
from tests.shop import feed_row, make_item, line
from tests.support import create_dataframe, collect_sorted_tuples


def generate_single_edit_variants(code, alphabet):
    splits = [(code[:i], code[i:]) for i in range(len(code) + 1)]
    return {
        left + char + right[skip:]
        for left, right in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    }


def test_closest_items_match_brute_force_in_dense_code_space(spark):
    all_codes = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("A1", repeat=length)
    ]
    catalog_codes = all_codes[::3]
    catalog_df = create_dataframe(
        spark,
        "catalog_items",
        [make_item(n, code, 1) for n, code in enumerate(catalog_codes)],
    )
    feed_df = create_dataframe(
        spark,
        FEED,
        [
            feed_row(n, item_number=f"{code.lower()}.")
            for n, code in enumerate(all_codes)
        ],
    )

    expected = []
    for code in all_codes:
        candidates = (
            [code]
            if code in catalog_codes
            else sorted(
                generate_single_edit_variants(code, "A1").intersection(catalog_codes)
            )
        )
        distance, best_match = (
            (int(code not in catalog_codes), candidates[0])
            if candidates
            else (None, None)
        )
        expected.append((f"{code.lower()}.", distance, len(candidates), best_match))
    actual_df = item_codes.find_closest_items(
        feed_df, catalog_df.withColumnRenamed("segment1", "item_code"), DEFAULTS
    )
    assert collect_sorted_tuples(
        actual_df, "item_key", "distance", "candidate_count", "item_code"
    ) == sorted(expected)


def test_large_invoice_number_gap_is_one_row_and_ignores_malformed_keys(spark):
    group_keys = [
        "5-1143",
        "005-1150",
        "7-",
        "8",
        "-9-1",
        "1" * 19 + "-1",
        "٦-1",
        "9000000000-1",
    ]
    lines_df = create_dataframe(
        spark,
        LINES,
        [line(1, "0-1"), *(line(9_000_000_000, key) for key in group_keys)],
    )
    assert collect_sorted_tuples(interface.find_invoice_number_gaps(lines_df)) == [
        (2, 8_999_999_999, 8_999_999_998, 2, 8_999_999_996)
    ]


def test_outliers_must_exceed_threshold_and_require_ten_rows_per_item(spark):
    quantities_by_item = {
        "TEN": [1] * 5 + [2] * 3 + [11, "-11.0001"],
        "NINE": [1] * 8 + [1000, 0, None],
    }
    rows = [
        feed_row(0, item_number=code, quantity=units)
        for code, quantities in quantities_by_item.items()
        for units in quantities
    ]
    outliers_df = feed_quality.find_quantity_outliers(
        create_dataframe(spark, FEED, rows), DEFAULTS
    )
    assert collect_sorted_tuples(
        outliers_df.selectExpr("item_key", "string(units)", "median_units", "deviation")
    ) == [("TEN", "11.0001", 1, 0)]


def test_hash_collisions_are_not_reported_as_resent_lines(spark):
    """Spark's hash skips nulls, so shifting a value into an adjacent null column produces the same hash."""
    rows = [
        feed_row(1, "A", kind=None, customer_number="C"),
        feed_row(
            2,
            "C",
            kind="A",
            customer_number=None,
            loaded_at=datetime(2023, 3, 12, 1, 0, 0, 1),
        ),
        feed_row(
            3, "C", kind="A", customer_number=None, loaded_at=datetime(2023, 3, 12, 3)
        ),
    ]
    assert collect_sorted_tuples(
        feed_quality.find_resent_lines(create_dataframe(spark, FEED, rows))
    ) == [(3, 2, 7199, True)]


def test_every_line_is_written_to_either_clean_or_quarantine_table(
    spark, awkward, tmp_path
):
    quarantine_interface_lines(spark, awkward, str(tmp_path))
    books = read_books(spark, str(tmp_path))
    clean_df = books.read(CLEAN_LINES)
    quarantined_df = books.read(QUARANTINED_LINES).drop("reasons")
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    assert collect_sorted_tuples(
        clean_df.union(quarantined_df)
    ) == collect_sorted_tuples(books.read(LINES))
