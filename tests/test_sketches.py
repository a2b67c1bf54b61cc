"""Check that approximate queries stay within their documented error bounds."""

import math

import pytest

from ledgerflow.audits.queries import approx_feed_cardinality, frequent_feed_items
from ledgerflow.reports.queries import approx_amount_quantiles
from ledgerflow.sources.sql import BASE_CTES
from tests.shop import feed_row
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(params=["medium_tables", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(folder, sql):
    return [
        tuple(row.values()) for row in run_sql(folder, f"{BASE_CTES} {sql}").to_pylist()
    ]


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT invoice_cm_number), count(DISTINCT code),
                  count(DISTINCT cust_po_number)
        FROM (SELECT *, strftime(loaded_at, '%Y-%m') AS month FROM feed) GROUP BY ROLLUP (month) ORDER BY 1""",
    )
    for estimated, exact in zip(
        collect_sorted_tuples(approx_feed_cardinality(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_blank_column_has_zero_cardinality(spark, shop_books):
    source = shop_books(
        sales_feed=[feed_row(1, item_number=" ", cust_po_number="")]
    ).source
    assert collect_sorted_tuples(approx_feed_cardinality(spark, source)) == [
        ("2023-03", 1, 1, 0, 0),
        ("all", 1, 1, 0, 0),
    ]


def test_frequent_items_include_all_heavy_hitters_and_exclude_rare_keys(spark, folder):
    frequent_items = {
        (row[0], row[1]): row[2:]
        for row in collect_sorted_tuples(frequent_feed_items(spark, folder))
    }
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT date_trunc('month', loaded_at)::DATE AS month, item_key, count(*),
                  (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM feed WHERE item_key IS NOT NULL GROUP BY 1, 2""",
    )
    assert set(frequent_items) <= {row[:2] for row in exact_rows}
    for month, key, key_count, month_total in exact_rows:
        if (month, key) in frequent_items:
            assert key_count >= 0.001 * month_total
            assert frequent_items[month, key] == (
                month_total,
                pytest.approx(key_count, abs=0.001 * month_total),
            )
        else:
            assert key_count < 0.002 * month_total


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        """SELECT cust_trx_type_id, date_trunc('month', gl_date)::DATE, list(abs(amount) ORDER BY abs(amount))
        FROM lines WHERE amount IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""",
    )
    for row, (type_id, period, abs_amounts) in zip(
        collect_sorted_tuples(approx_amount_quantiles(spark, folder)),
        exact_rows,
        strict=True,
    ):
        count = len(abs_amounts)
        assert row[:4] == (type_id, period, count, abs_amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                float(abs_amounts[min_rank - 1])
                <= estimate
                <= float(abs_amounts[max_rank - 1])
            )
