"""Tests that models outperform naive baselines on held-out data without data leakage."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerflow.models.queries import (
    forecast_item_demand,
    predict_line_rejection,
    score_unusual_invoices,
    suggest_item_route,
)
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.sql import BASE_CTES
from tests.shop import MARCH_START, distribution, make_item, line
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables


def write_modified_tables(folder, destination, table_name, get_overrides):
    """Copy all tables with their rows reversed, applying ``get_overrides`` to each row of ``table_name``."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()[::-1]
        for name in SCHEMAS
    }
    tables[table_name] = [{**row, **get_overrides(row)} for row in tables[table_name]]
    return write_tables(destination, tables)


def test_rejection_risk_separates_rejected_from_accepted_lines(spark, medium_tables):
    scores = (
        predict_line_rejection(spark, medium_tables)
        .where("rejected IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    num_rejected = scores.rejected.sum()
    num_accepted = (~scores.rejected).sum()
    roc_auc = (
        (
            scores.risk.rank()[scores.rejected].sum()
            - num_rejected * (num_rejected + 1) / 2
        )
        / num_rejected
        / num_accepted
    )
    assert roc_auc >= 0.9
    assert scores.risk.mean() == pytest.approx(scores.rejected.mean(), abs=0.05)


def test_rejection_risk_ignores_the_status_of_scored_lines(spark, awkward, tmp_path):
    def reject_recent(row):
        return (
            {"process_flag": "E", "error_msg": "changed"}
            if row["loaded_at"] >= datetime(2023, 6, 1)
            else {}
        )

    risks = collect_sorted_tuples(
        predict_line_rejection(spark, awkward), "sequence_no", "risk"
    )
    modified_tables = write_modified_tables(
        awkward, tmp_path, "sales_feed", reject_recent
    )
    assert (
        collect_sorted_tuples(
            predict_line_rejection(spark, modified_tables), "sequence_no", "risk"
        )
        == risks
    )
    assert all(0 <= risk <= 1 for _, risk in risks)
    scored_rows_sql = "FROM sales_feed WHERE quantity IS DISTINCT FROM 0 AND loaded_at >= '2023-06-01'"
    assert len(risks) == run_sql(awkward, scored_rows_sql).num_rows


def test_suggested_routes_outperform_majority_class_baseline(spark, medium_tables):
    held_out = (
        suggest_item_route(spark, medium_tables)
        .where("known_route IS NOT NULL")
        .collect()
    )
    majority_count = Counter(row.known_route for row in held_out).most_common(1)[0][1]
    correct_count = sum(row.suggested_route == row.known_route for row in held_out)
    assert len(held_out) >= 200
    assert (correct_count - majority_count) / len(held_out) >= 0.15


def test_suggested_routes_ignore_the_accounts_of_held_out_items(
    spark, awkward, tmp_path
):
    def reassign_held_out_account(row):
        return {"cost_of_sales_account": 2} if row["inventory_item_id"] % 5 == 0 else {}

    columns = ("inventory_item_id", "suggested_route", "confidence")
    suggestions = collect_sorted_tuples(suggest_item_route(spark, awkward), *columns)
    modified_tables = write_modified_tables(
        awkward, tmp_path, "catalog_items", reassign_held_out_account
    )
    assert (
        collect_sorted_tuples(suggest_item_route(spark, modified_tables), *columns)
        == suggestions
    )
    assert all(
        route in ("21", "30", "other") and 0 <= confidence <= 1
        for _, route, confidence in suggestions
    )


def test_suggested_routes_use_all_item_descriptions(spark, shop_books):
    labeled_items = [
        make_item(5 * n + 1, f"{n}", 1 + n % 2, description=["opera", "yoga"][n % 2])
        for n in range(41)
    ]
    unlabeled_items = [
        make_item(999, "1", None, description="all new"),
        make_item(999, "2", None, description="yoga"),
    ]
    suggestions_df = suggest_item_route(
        spark, shop_books(catalog_items=labeled_items + unlabeled_items).source
    )
    assert collect_sorted_tuples(
        suggestions_df, "inventory_item_id", "suggested_route"
    ) == [(999, "30")]


def test_forecast_outperforms_previous_month_and_zero_baselines(spark, medium_tables):
    forecast_df = forecast_item_demand(spark, medium_tables)
    errors = forecast_df.selectExpr(
        *(
            f"double(sum(abs({prediction} - actual_units)))"
            for prediction in ("forecast_units", "previous_units", "0")
        )
    ).first()
    assert errors[0] < min(errors[1:])


def test_forecast_ignores_target_month_data(spark, awkward, tmp_path):
    def inflate_december(row):
        return (
            {"quantity": 10_000}
            if (row["invoice_cm_date"] or MARCH_START) >= datetime(2023, 12, 1)
            else {}
        )

    forecast_df = forecast_item_demand(spark, awkward)
    units_sql = f"""{BASE_CTES}
        SELECT inventory_item_id, coalesce(sum(quantity) FILTER (month(invoice_cm_date) = 11), 0) AS previous_units,
               coalesce(sum(quantity) FILTER (month(invoice_cm_date) = 12), 0) AS actual_units
        FROM feed JOIN sole_items USING (item_key) WHERE quantity > 0
        GROUP BY 1 HAVING min(invoice_cm_date) < '2023-12-01'"""
    assert_same_rows(
        forecast_df.drop("forecast_units").toArrow(), run_sql(awkward, units_sql)
    )
    predictions = collect_sorted_tuples(
        forecast_df, "inventory_item_id", "forecast_units"
    )
    modified_tables = write_modified_tables(
        awkward, tmp_path, "sales_feed", inflate_december
    )
    assert (
        collect_sorted_tuples(
            forecast_item_demand(spark, modified_tables),
            "inventory_item_id",
            "forecast_units",
        )
        == predictions
    )
    assert all(
        math.isfinite(prediction) and prediction >= 0 for _, prediction in predictions
    )


def test_injected_anomalies_rank_above_normal_high_volume_invoices(spark, shop_books):
    def make_invoice(number, customer=1, units=2, **overrides):
        quantity = units + number % 3
        defaults = {
            "orig_system_bill_customer_id": customer,
            "quantity": quantity,
            "amount": quantity * 30,
        }
        return line(number, f"{number}-1143", **{**defaults, **overrides})

    lines = [make_invoice(n) for n in range(200)] + [
        make_invoice(n, customer=2, units=5000) for n in range(200, 260)
    ]
    lines += [
        make_invoice(901, units=5000),
        make_invoice(902, unit_selling_price=3000),
        make_invoice(903, trx_date=MARCH_START - timedelta(days=400)),
        make_invoice(904, inventory_item_id=77),
    ]
    distributions = [
        distribution(row["interface_line_attribute1"], amount=row["amount"])
        for row in lines
    ]
    books = shop_books(
        interface_lines=[*lines, make_invoice(905)],
        interface_distributions=distributions,
    )
    ranked_df = score_unusual_invoices(spark, books.source)
    assert collect_sorted_tuples(
        ranked_df.where("review_rank <= 5"), "trx_number", "main_reason"
    ) == [
        (901, "amount"),
        (902, "price"),
        (903, "posting_delay"),
        (904, "item_mix"),
        (905, "unbooked_share"),
    ]


def test_invoices_have_finite_scores_and_unique_ranks(spark, awkward):
    ranked = collect_sorted_tuples(
        score_unusual_invoices(spark, awkward), "review_rank", "score"
    )
    assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
    scores = [score for _, score in ranked]
    assert all(map(math.isfinite, scores))
    assert scores == sorted(scores, reverse=True)
