"""Queries that run the models on ``source``, a directory of input tables or a job's output.

Where ground truth is available, each query returns it alongside the prediction for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.functions.status import is_billable
from ledgerflow.models import demand, item_route, rejection, unusual_invoices
from ledgerflow.plans.rules import load_cost_accounts
from ledgerflow.reports.returns import aggregate_monthly_units
from ledgerflow.sources.books import open_books, read_books
from ledgerflow.sources.scans import scan_catalog, scan_revenue
from ledgerflow.sources.schemas import FEED, LINES
from ledgerflow.sources.scratch import materialize

DEFAULT_SCORING_START = date(2023, 6, 1)
DEFAULT_FORECAST_MONTH = date(2023, 12, 1)


def predict_line_rejection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    score_from: date = DEFAULT_SCORING_START,
) -> DataFrame:
    """Train on lines loaded before ``score_from``, save the model, and score later lines for rejection risk."""
    books = open_books(spark, source, target)
    billable_rows = books.with_history().scan(FEED).filter(is_billable())
    in_scoring_period = F.col("loaded_at") >= timestamp_ntz_literal(score_from)
    fitted_model = rejection.fit(
        rejection.build_line_features(
            billable_rows.filter(~in_scoring_period), settings
        )
    )
    model = rejection.load(rejection.save(fitted_model, books))
    return rejection.score(
        rejection.build_line_features(
            billable_rows.filter(in_scoring_period), settings
        ),
        model,
    )


def suggest_item_route(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict the business line for items without a cost account and for a holdout set of labelled items."""
    books = read_books(spark, source)
    catalog = scan_catalog(books, settings)
    cost_accounts = load_cost_accounts(books, settings)
    items = materialize(
        item_route.build_item_features(catalog, cost_accounts, settings)
    )
    in_scoring_set = F.isnull("known_route") | (
        F.col("inventory_item_id") % hold_out_every == 0
    )
    return item_route.classify_items(
        items.filter(~in_scoring_set),
        items.filter(in_scoring_set),
        item_route.route_labels(settings),
    )


def forecast_item_demand(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    month: date = DEFAULT_FORECAST_MONTH,
) -> DataFrame:
    """Forecast units per item in ``month`` from earlier feed history, for revenue planning."""
    books = read_books(spark, source).with_history()
    return demand.forecast_demand(
        aggregate_monthly_units(
            books.scan(FEED), scan_catalog(books, settings), settings
        ),
        month,
    )


def score_unusual_invoices(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all invoices for review by their deviation from the same customer's other invoices."""
    books = read_books(spark, source)
    return unusual_invoices.rank_invoices(
        unusual_invoices.compute_invoice_measures(
            books.scan(LINES), scan_revenue(books, settings)
        )
    )
