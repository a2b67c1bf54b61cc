"""Settlement jobs that release posted invoices to receivables, credit them, or back them out.

Each job publishes one version, retains the rows it removes from the interface in dedicated tables, and persists
the transaction number counter so that numbers are never reused. The jobs are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.audits import interface
from ledgerflow.config import DEFAULT_RUN_TIME, DONE, PENDING, Settings
from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.functions.status import is_billable, is_in_scope_customer
from ledgerflow.functions.text import is_true
from ledgerflow.operators import items, outputs, reversals
from ledgerflow.operators.lookup import (
    find_unmatched_rows,
    join_skewed,
    filter_to_key_range,
)
from ledgerflow.plans.posting import NEXT_NUMBER, check_feed_once, next_number
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.scans import scan_catalog, scan_posted, scan_posted_revenue
from ledgerflow.sources.schemas import (
    ARCHIVE,
    CONTEXT,
    DISTRIBUTIONS,
    FEED,
    LINE_KEY,
    LINES,
    RELEASED_DISTRIBUTIONS,
    RELEASED_LINES,
    SCHEMAS,
)
from ledgerflow.sources.scratch import materialize, scratch_scope

# Append-only tables that accumulate rows across runs.
WITHDRAWN_LINES = "withdrawn_lines"
WITHDRAWN_DISTRIBUTIONS = "withdrawn_distributions"
REVERSALS = "line_reversals"
# Tables overwritten on each run with the records the job could not process.
HELD_INVOICES = "held_invoices"
UNREVERSED_LINES = "unreversed_lines"


def release_invoices(books: Books, settings: Settings) -> Books:
    """Move valid invoices and their distributions out of the interface. Any error puts the whole invoice on hold.

    Call ``read_last_added`` on ``RELEASED_LINES`` and ``RELEASED_DISTRIBUTIONS`` to get the batch to import.
    """
    draft = books.draft()
    posted = scan_posted(books, settings)
    draft.record({NEXT_NUMBER: next_number(books)})
    with scratch_scope(books.spark):
        master_tables = (
            books.scan("trx_types"),
            scan_catalog(books, settings),
            books.scan("cust_accounts"),
        )
        checked = interface.with_rule_violations(posted, *master_tables)
        validation_results = materialize(
            interface.validate_invoices(
                checked,
                scan_posted_revenue(books, settings),
                books.scan("ledger_accounts"),
            )
        )
        valid_invoices = validation_results.filter("reasons IS NULL").select(
            "trx_number", F.lit(settings.interface.context).alias(CONTEXT)
        )
        lines = _withdraw_by_keys(draft, LINES, valid_invoices)
        line_keys = lines.select(*LINE_KEY)
        run_concurrently(
            books.spark,
            lambda: draft.append(RELEASED_LINES, lines),
            lambda: draft.append(
                RELEASED_DISTRIBUTIONS,
                _withdraw_by_keys(draft, DISTRIBUTIONS, line_keys),
            ),
            lambda: draft.replace(
                HELD_INVOICES, validation_results.filter("reasons IS NOT NULL")
            ),
        )
    return draft.publish()


def reverse_excess_lines(
    books: Books, settings: Settings, run_time: datetime = DEFAULT_RUN_TIME
) -> Books:
    """Credit each duplicate billing line exactly once, using new transaction numbers."""
    draft = books.draft()
    interface_config = settings.interface

    def add_credits() -> None:
        prior_reversals = books.read(REVERSALS) if books.has(REVERSALS) else None
        history = books.with_history()
        excess_lines = materialize(
            reversals.find_lines_to_reverse(
                scan_posted(history, settings), prior_reversals
            )
        )
        planned = materialize(
            reversals.plan_reversals(
                excess_lines, scan_posted_revenue(history, settings), settings
            )
        )
        numbered = reversals.build_credit_lines(
            planned.filter("status = 'reversed'"),
            next_number(books),
            interface_config,
            run_time,
        )
        credits = materialize(numbered.rows)
        original_columns = ("old_trx_number", "old_line_number", "original")
        unreversed_lines = planned.filter("status <> 'reversed'").select(
            *original_columns, "amount", "status"
        )
        draft.record({NEXT_NUMBER: numbered.next_number})
        run_concurrently(
            books.spark,
            lambda: draft.append(LINES, credits.select(SCHEMAS[LINES].names)),
            lambda: draft.append(
                DISTRIBUTIONS,
                outputs.build_revenue_distributions(credits, interface_config),
            ),
            lambda: draft.append(
                REVERSALS, credits.select(*LINE_KEY, "trx_number", *original_columns)
            ),
            lambda: draft.replace(UNREVERSED_LINES, unreversed_lines),
        )

    with scratch_scope(books.spark):
        run_concurrently(
            books.spark,
            add_credits,
            lambda: draft.take_over(LINES),
            lambda: draft.take_over(DISTRIBUTIONS),
        )
    return draft.publish()


def back_out_runs(books: Books, settings: Settings, since: datetime) -> Books:
    """Withdraw lines created at or after ``since``, with their distributions, and reset their feed rows to pending.

    Released lines are not affected. Raises ``ValueError`` if a feed row to be reopened has been archived.
    """
    draft = books.draft()
    draft.record({NEXT_NUMBER: next_number(books)})
    is_recent = is_true(
        (F.col(CONTEXT) == settings.interface.context)
        & (F.col("creation_date") >= timestamp_ntz_literal(since))
    )
    remaining = scan_posted(books, settings).filter(~is_recent)
    if books.has(RELEASED_LINES):
        remaining = remaining.union(
            books.read(RELEASED_LINES).select(remaining.columns)
        )

    def reopen_feed_rows(withdrawn: DataFrame) -> None:
        traced = reversals.trace_to_feed(
            withdrawn, remaining, _get_billed_rows(books, settings)
        )
        _mark_pending(
            draft, draft.append(WITHDRAWN_LINES, traced).select("sequence_no").dropna()
        )

    def withdraw_distributions(withdrawn: DataFrame) -> None:
        orphaned_keys = materialize(
            find_unmatched_rows(
                withdrawn.select(*LINE_KEY).distinct(), remaining, LINE_KEY
            )
        )
        draft.append(
            WITHDRAWN_DISTRIBUTIONS,
            _withdraw_by_keys(draft, DISTRIBUTIONS, orphaned_keys),
        )

    with scratch_scope(books.spark):
        lines = draft.withdraw(LINES, lambda df: df.withColumn("leaving", is_recent))
        run_concurrently(
            books.spark,
            lambda: reopen_feed_rows(lines),
            lambda: withdraw_distributions(lines),
            lambda: check_feed_once(draft),
        )
    return draft.publish()


def _withdraw_by_keys(draft: Draft, table_name: str, keys: DataFrame) -> DataFrame:
    return draft.withdraw(
        table_name,
        lambda df: join_skewed(
            df, keys.withColumn("leaving", F.lit(True)), keys.columns
        ),
    )


def _get_billed_rows(books: Books, settings: Settings) -> DataFrame:
    """Return the billed feed rows of in-scope customers, staged or archived, joined to their catalog items."""
    processed = books.with_history().scan(FEED, process_flag=DONE)
    normalized = items.normalize_feed_items(
        processed.filter(is_in_scope_customer(settings) & is_billable()), settings
    )
    item_lookup = items.build_item_lookup(scan_catalog(books, settings)).select(
        "item_key", "inventory_item_id"
    )
    return join_skewed(normalized, materialize(item_lookup), ["item_key"], "inner")


def _mark_pending(draft: Draft, sequence_numbers: DataFrame) -> None:
    def filter_matching_rows(df: DataFrame) -> DataFrame:
        return filter_to_key_range(df, sequence_numbers, "sequence_no").join(
            sequence_numbers, "sequence_no", "semi"
        )

    def reset_process_flag(df: DataFrame) -> DataFrame:
        flagged = df.join(
            sequence_numbers.withColumn("_flag", F.lit(PENDING)), "sequence_no", "left"
        )
        return flagged.withColumn(
            "process_flag", F.coalesce("_flag", "process_flag")
        ).drop("_flag")

    if draft.base.has(ARCHIVE) and (
        archived := filter_matching_rows(draft.base.read(ARCHIVE)).first()
    ):
        raise ValueError(
            f"Feed row {archived.sequence_no} has been archived and would never be billed again."
        )
    draft.rewrite(FEED, filter_matching_rows, reset_process_flag)
