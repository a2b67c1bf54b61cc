"""Report queries on ``source``, a directory of input tables or the output of a job.

Reports include archived feed rows and released invoices.
Those that write tables publish them to ``target``, by default a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.operators.accounting import revenue_accounts
from ledgerflow.plans.rules import load_cost_accounts, load_type_accounts
from ledgerflow.reports import items, receivables, reclassification, returns, revenue
from ledgerflow.sources.books import Books, open_books, read_books
from ledgerflow.sources.scans import (
    scan_catalog,
    scan_posted,
    scan_posted_revenue,
    scan_revenue,
)
from ledgerflow.sources.schemas import FEED, LINES

DEFAULT_AGING_DATE = date(2023, 8, 1)


def invoice_register(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one header per invoice, with totals and a flag for invoices that still contain multiple groups."""
    books = open_books(spark, source, target)
    return books.publish_table(
        "invoice_register",
        receivables.build_invoice_register(books.with_history().scan(LINES)),
    )


def receivables_aging(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AGING_DATE
) -> DataFrame:
    """Return each customer's posted amounts, bucketed by days overdue under the line's payment term."""
    books = _read_books_with_history(spark, source)
    return receivables.build_aging_report(
        books.scan(LINES), books.scan("payment_terms"), as_of
    )


def customer_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's invoices and credits in date order, with a running balance."""
    return receivables.build_statements(
        _read_books_with_history(spark, source).scan(LINES)
    )


def monetary_unit_sample(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    interval: int = 10_000,
    first_point: int = 5_000,
) -> DataFrame:
    """Return a deterministic, value-weighted audit sample that includes every invoice worth at least ``interval``."""
    return receivables.sample_monetary_units(
        scan_posted(_read_books_with_history(spark, source), settings),
        interval,
        first_point,
    )


def ledger_journal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write monthly debits, credits and balances per revenue account, partitioned by month."""
    books = open_books(spark, source, target)
    history = books.with_history()
    journal = revenue.build_journal(
        scan_revenue(history, settings), history.scan(LINES)
    )
    return books.publish_table(
        "ledger_journal", journal.hint("rebalance", "period"), partition_by=["period"]
    )


def reclassify_posted_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly journal that reclassifies posted revenue to the expected accounts, plus its supporting detail."""
    books = open_books(spark, source, target)
    history = books.with_history()
    posted = scan_posted_revenue(history, settings), scan_posted(history, settings)
    accounts = load_cost_accounts(books, settings), revenue_accounts(
        load_type_accounts(books)
    )
    draft = books.draft()
    reclassifications = draft.replace(
        "revenue_moves",
        reclassification.find_revenue_reclassifications(*posted, *accounts, settings),
    )
    draft.replace(
        "reclassification_journal",
        reclassification.build_reclassification_journal(reclassifications),
    )
    return draft.publish().read("reclassification_journal")


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return posted revenue by month, transaction class and type, with subtotals and a grand total."""
    books = _read_books_with_history(spark, source)
    return revenue.rollup(books.scan(LINES), books.scan("trx_types"))


def rights_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quarterly revenue by distribution rights and format, flagging rows covered by the revenue-share rule."""
    books = _read_books_with_history(spark, source)
    lines = scan_posted(books, settings)
    rights = books.scan("item_rights")
    return revenue.aggregate_by_rights(
        lines, rights, load_cost_accounts(books, settings), settings
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate line amount quantiles per transaction type and month, for setting review thresholds."""
    return revenue.estimate_amount_quantiles(
        _read_books_with_history(spark, source).scan(LINES)
    )


def top_items_by_month(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return each month's top items by net posted revenue, with their rank in the previous month."""
    return items.rank_monthly_top_items(
        _read_books_with_history(spark, source).scan(LINES), top
    )


def item_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each sold item as A, B or C by its cumulative share of net posted revenue."""
    return items.assign_abc_classes(_read_books_with_history(spark, source).scan(LINES))


def posted_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the validity period of each price per customer and item, derived from posted lines."""
    return items.build_price_history(
        _read_books_with_history(spark, source).scan(LINES)
    )


def item_return_rates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's monthly units sold and returned, with a trailing three-month return rate."""
    books = _read_books_with_history(spark, source)
    return returns.compute_return_rates(
        returns.aggregate_monthly_units(
            books.scan(FEED), scan_catalog(books, settings), settings
        )
    )


def match_credits_to_sales(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each credit line to the most recent sale of the same item to the same customer."""
    return returns.find_credited_sales(
        _read_books_with_history(spark, source).scan(FEED), settings
    )


def allocate_returns_fifo(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate returned units to each customer's sales in FIFO order, reporting any excess over the units sold."""
    return returns.allocate_fifo(
        _read_books_with_history(spark, source).scan(FEED), settings
    )


def _read_books_with_history(spark: SparkSession, source: str) -> Books:
    return read_books(spark, source).with_history()
