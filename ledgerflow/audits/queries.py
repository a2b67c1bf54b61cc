"""Query entry points for the audits. ``source`` is a directory of input tables or the output of a job.

Queries that write tables publish them to ``target``, by default a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.audits import (
    feed_profile,
    feed_quality,
    interface,
    item_codes,
    linking,
    master_data,
    reconciliation,
)
from ledgerflow.config import (
    DEFAULT_AS_OF,
    DEFAULTS,
    DONE,
    REJECTED,
    OutputChecks,
    Settings,
)
from ledgerflow.functions.items import strip_hyphens
from ledgerflow.functions.status import is_billable, is_in_scope_customer
from ledgerflow.operators.accounting import join_item_accounts
from ledgerflow.plans.preview import PostingPreview
from ledgerflow.plans.rules import load_cost_accounts, load_type_accounts
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import open_books, read_books
from ledgerflow.sources.scans import (
    scan_catalog,
    scan_general_prices,
    scan_posted,
    scan_posted_revenue,
    scan_revenue,
)
from ledgerflow.sources.schemas import FEED, LINE_KEY, LINES

CLEAN_LINES = "clean_interface_lines"
QUARANTINED_LINES = "quarantined_interface_lines"
FEED_SKETCHES = "monthly_feed_sketches"


def stuck_feed_rows(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return feed rows that every run silently skips, leaving them neither billed nor rejected."""
    return feed_quality.find_stuck_rows(
        read_books(spark, source).scan(FEED), settings, as_of
    )


def resent_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return feed lines that duplicate an earlier line under a new sequence number."""
    return feed_quality.find_resent_lines(
        read_books(spark, source).with_history().scan(FEED)
    )


def late_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return lines loaded after their document's first load date. Daily runs bill these as separate invoices."""
    return feed_quality.find_late_lines(
        read_books(spark, source).with_history().scan(FEED)
    )


def partly_posted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return partially billed documents."""
    return feed_quality.find_partially_posted_documents(
        read_books(spark, source).with_history().scan(FEED)
    )


def rejection_backlog_aging(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the age of rejected rows by customer and reason. These rows are never retried automatically."""
    return feed_quality.summarize_rejection_backlog(
        read_books(spark, source).scan(FEED, process_flag=REJECTED), as_of
    )


def quantity_outliers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines with a quantity far above the item's median. Posting does not enforce a quantity limit."""
    return feed_quality.find_quantity_outliers(
        read_books(spark, source).scan(FEED), settings
    )


def profile_feed_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the feed's text columns by month to catch format changes before they cause rejections."""
    return feed_profile.profile_columns(read_books(spark, source).scan(FEED))


def approx_feed_cardinality(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct counts of documents, item codes and orders."""
    books = open_books(spark, source, target)
    sketches = books.publish_table(
        FEED_SKETCHES, feed_profile.build_monthly_sketches(books.scan(FEED))
    )
    return feed_profile.estimate_cardinality(sketches)


def frequent_feed_items(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent item codes in each month's feed, with approximate counts."""
    return feed_profile.find_frequent_items(
        read_books(spark, source).scan(FEED), settings
    )


def document_families(spark: SparkSession, source: str) -> DataFrame:
    """Group invoices, back orders and credits linked by purchase orders so a dispute can be settled as a whole."""
    return linking.group_related_documents(
        read_books(spark, source).with_history().scan(FEED)
    )


def ambiguous_lookup_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate master data keys, which posting treats as missing."""
    books = read_books(spark, source)
    type_accounts = load_type_accounts(books)
    catalog = scan_catalog(books, settings)
    return master_data.find_ambiguous_keys(
        {
            "document_type": books.scan("type_map").select("feed_type"),
            "type_name": type_accounts.select(F.upper("type_name")),
            "type_id": type_accounts.select("cust_trx_type_id"),
            "item_code": catalog.select(strip_hyphens("item_code")),
            "item_cost": join_item_accounts(
                catalog, books.scan("ledger_accounts")
            ).select("inventory_item_id", "copies"),
            "item_rights": books.scan("item_rights").select("inventory_item_id"),
            "price": scan_general_prices(books, settings).select("item_code"),
        }
    )


def item_readiness(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check which catalog items can be matched, assigned an account and priced, before any sales arrive."""
    books = read_books(spark, source)
    catalog = scan_catalog(books, settings)
    prices = scan_general_prices(books, settings)
    return master_data.check_item_readiness(
        catalog, load_cost_accounts(books, settings), prices, settings
    )


def rank_master_data_fixes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank item issues by the number of pending lines they block so that fixes can be prioritized."""
    # Skip output constraints, since they apply only to lines without an item issue.
    preview = PostingPreview(
        read_books(spark, source), replace(settings, checks=OutputChecks((), ()))
    )
    return master_data.rank_fixes(preview.judged, settings.messages)


def suggest_item_matches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the closest catalog item within edit distance 1 for each unmatched feed code."""
    books = read_books(spark, source)
    return item_codes.find_closest_items(
        books.scan(FEED), scan_catalog(books, settings), settings
    )


def discover_item_suffixes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find packaging suffixes missing from the settings and count the unmatched lines each would recover."""
    books = read_books(spark, source)
    return item_codes.find_unlisted_suffixes(
        books.scan(FEED), scan_catalog(books, settings), settings
    )


def duplicate_item_clusters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster catalog items that share a code or description to identify merge candidates."""
    return linking.cluster_items(scan_catalog(read_books(spark, source), settings))


def reconcile_lines_distributions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that every posted line has exactly one revenue distribution of the same amount."""
    books = read_books(spark, source)
    lines = scan_posted(books, settings)
    revenue = scan_posted_revenue(books, settings)
    return reconciliation.reconcile_lines_with_distributions(lines, revenue)


def reconcile_feed_to_invoices(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile feed rows marked done with invoice lines to detect underbilling or overbilling."""
    books = read_books(spark, source).with_history()
    billed_rows = books.scan(FEED, process_flag=DONE).filter(
        is_in_scope_customer(settings) & is_billable()
    )
    return reconciliation.reconcile_feed_with_lines(
        billed_rows, scan_posted(books, settings)
    )


def quarantine_interface_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split lines awaiting import into clean and quarantine tables, and return quarantined lines with reasons."""
    books = open_books(spark, source, target)
    master_tables = (
        books.scan("trx_types"),
        scan_catalog(books, settings),
        books.scan("cust_accounts"),
    )
    validated_lines = interface.with_rule_violations(books.carry(LINES), *master_tables)
    draft = books.draft()
    run_concurrently(
        spark,
        lambda: draft.replace(
            QUARANTINED_LINES, validated_lines.filter("reasons IS NOT NULL")
        ),
        lambda: draft.replace(
            CLEAN_LINES, validated_lines.filter("reasons IS NULL").drop("reasons")
        ),
    )
    return (
        draft.publish()
        .read(QUARANTINED_LINES)
        .select(*LINE_KEY, "trx_number", "amount", "reasons")
    )


def invoice_number_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gaps in the invoice number sequence, with the count in each that is explained by invoice splitting."""
    return interface.find_invoice_number_gaps(
        scan_posted(read_books(spark, source).with_history(), settings)
    )


def double_billed_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales billed by more than one run, with the amount to credit back."""
    return interface.find_double_billed_sales(
        scan_posted(read_books(spark, source).with_history(), settings)
    )


def audit_posted_routing(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find revenue posted under a transaction type that no longer matches the item's business line."""
    books = read_books(spark, source)
    return interface.find_misrouted_revenue(
        scan_posted(books, settings), load_cost_accounts(books, settings), settings
    )


def unknown_revenue_accounts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return derived revenue accounts missing from the chart of accounts. Posting does not check for these."""
    books = read_books(spark, source)
    return interface.find_unknown_accounts(
        scan_revenue(books, settings), books.scan("ledger_accounts")
    )
