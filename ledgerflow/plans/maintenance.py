"""Maintenance jobs for the feed and for lines waiting in the interface. Each job publishes one version.

All jobs are idempotent and can be rerun at any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import PENDING, Settings
from ledgerflow.functions.status import has_status, is_billable
from ledgerflow.operators import accounting, corrections, feed, outputs, splitting
from ledgerflow.operators.sieve import join_sparse
from ledgerflow.plans import rules
from ledgerflow.plans.posting import (
    OFF_LIST,
    OUTCOMES,
    get_keyed_accepted_lines,
    next_number,
    record_splits,
    renumber_earlier_lines,
)
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books
from ledgerflow.sources.scans import (
    scan_catalog,
    scan_general_prices,
    scan_posted,
    scan_posted_revenue,
)
from ledgerflow.sources.schemas import (
    ARCHIVE,
    DISTRIBUTIONS,
    FEED,
    GROUP_KEY,
    LINE_KEY,
    LINES,
)
from ledgerflow.sources.scratch import materialize, scratch_scope

# Audit tables holding the changes from each job's latest run.
RENUMBERED_LINES = "renumbered_lines"
REPAIRS = "distribution_repairs"
PRICE_CHANGES = "price_changes"

_SORT_KEY_BY_TABLE = {FEED: "sequence_no", LINES: GROUP_KEY, DISTRIBUTIONS: GROUP_KEY}


def close_zero_rows(books: Books, settings: Settings) -> Books:
    """Close pending zero-quantity rows without waiting for a posting run."""
    draft = books.draft()
    should_close = has_status(PENDING, settings) & ~is_billable()
    draft.rewrite(
        FEED,
        lambda df: df.filter(should_close),
        lambda df: feed.close_zero_quantity(df, settings),
    )
    return draft.publish()


def split_invoices(books: Books, settings: Settings) -> Books:
    """Split the mixed invoices currently in the interface and record the renumbered lines."""
    draft = books.draft()
    context = settings.interface.context
    posted_df = scan_posted(books, settings)
    with scratch_scope(books.spark):
        splits = splitting.allocate_split_numbers(
            splitting.distinct_invoice_groups(posted_df), next_number(books)
        )
        splits_df = record_splits(draft, splits, settings)
        before_df = posted_df.selectExpr(
            *LINE_KEY,
            "line_number",
            "amount",
            "trx_number AS old_trx_number",
            "trx_number",
        )
        after_df = splitting.apply_split_numbers(before_df, splits_df, context)
        run_concurrently(
            books.spark,
            lambda: renumber_earlier_lines(draft, splits_df, settings),
            lambda: draft.replace(
                RENUMBERED_LINES,
                after_df.filter("trx_number IS DISTINCT FROM old_trx_number"),
            ),
        )
    return draft.publish()


def repair_distributions(books: Books, settings: Settings) -> Books:
    """Insert missing revenue distributions where the account can still be resolved from master data."""
    draft = books.draft()

    def append_missing_distributions() -> None:
        missing_df = corrections.find_lines_missing_revenue(
            scan_posted(books, settings), scan_posted_revenue(books, settings)
        )
        revenue_accounts = accounting.revenue_accounts(rules.load_type_accounts(books))
        rebuilt_df = corrections.rebuild_accounts(
            missing_df, revenue_accounts, rules.load_cost_accounts(books, settings)
        )
        repaired_df = draft.replace(REPAIRS, rebuilt_df).filter("status = 'repaired'")
        draft.append(
            DISTRIBUTIONS,
            outputs.build_revenue_distributions(repaired_df, settings.interface),
        )

    run_concurrently(
        books.spark,
        append_missing_distributions,
        lambda: draft.take_over(DISTRIBUTIONS),
    )
    return draft.publish()


def reprice_lines(books: Books, settings: Settings) -> Books:
    """Reprice interface lines and their revenue distributions from the billed account's general price list.

    Lines priced by a custom rule, by order type or for another account keep their price.
    """
    require_list_pricing(settings)
    draft = books.draft()
    interface = settings.interface
    posted_df = scan_posted(books, settings)
    with scratch_scope(books.spark):
        prices_df = corrections.get_current_prices(
            scan_catalog(books, settings), scan_general_prices(books, settings)
        )
        repricing = corrections.Repricing(
            materialize(prices_df),
            _get_custom_priced_keys(books, settings),
            interface.context,
        )
        repricing = repricing.for_lines(posted_df)

        def update_distributions() -> None:
            changes_df = draft.replace(PRICE_CHANGES, repricing.changes(posted_df))
            updates_df = materialize(
                corrections.get_distribution_updates(
                    changes_df, posted_df, interface.account_class
                )
            )
            flagged_df = updates_df.withColumn("_changed", F.lit(True))
            draft.rewrite(
                DISTRIBUTIONS,
                lambda df: join_sparse(
                    df, flagged_df, corrections.DISTRIBUTION_KEY
                ).filter("_changed"),
                lambda df: corrections.reprice_distributions(df, updates_df),
            )

        run_concurrently(
            books.spark,
            update_distributions,
            lambda: draft.rewrite(LINES, repricing.stale, repricing.apply),
        )
    return draft.publish()


def require_list_pricing(settings: Settings) -> None:
    """Raise ``ValueError`` for settings under which the price cannot be determined from an interface line."""
    unsupported = [
        name
        for name in ("all_customers", "revenue_share", "price_by_order_type")
        if getattr(settings, name)
    ]
    if unsupported:
        raise ValueError(
            f"Repricing uses the billed account's general prices and cannot honour {', '.join(unsupported)}."
        )


def archive_documents(books: Books, cutoff: datetime) -> Books:
    """Move documents that were settled before ``cutoff`` from the feed to the monthly archive."""
    draft = books.draft()
    with scratch_scope(books.spark):
        settled_df = materialize(
            feed.find_settled_documents(books.scan(FEED), cutoff)
        ).withColumn("leaving", F.lit(True))
        archived_df = draft.withdraw(
            FEED, lambda df: feed.with_archive_month(df, settled_df)
        )
        # Rebalance to avoid small files and to spread a skewed month across many tasks.
        draft.append(
            ARCHIVE,
            archived_df.hint("rebalance", "archive_month"),
            partition_by=["archive_month"],
        )
    return draft.publish()


def compact_tables(books: Books) -> Books:
    """Compact each table that spans several folders into one folder of full-size files.

    Tables that jobs update are range-partitioned by key, so later updates still touch few files.
    """
    draft = books.draft()
    for name, table in books.tables.items():
        if len(table.folders) > 1:
            df = books.carry(name)
            sort_key = _SORT_KEY_BY_TABLE.get(name)
            df = (
                df.repartitionByRange(sort_key)
                if sort_key
                else df.hint("rebalance", *table.partition_by)
            )
            draft.replace(name, df, partition_by=table.partition_by)
    return draft.publish()


def _get_custom_priced_keys(books: Books, settings: Settings) -> DataFrame | None:
    if not books.has(OUTCOMES) or OFF_LIST not in books.read(OUTCOMES).columns:
        return None
    return get_keyed_accepted_lines(
        books.read(OUTCOMES).filter(OFF_LIST), settings
    ).select(*LINE_KEY)
