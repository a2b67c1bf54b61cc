"""Backfill a backlog as if it had been posted in monthly runs, oldest month first.

Separate runs would allocate numbers from the counter in this order::

    January's documents, January's splits, February's documents, February's splits, ...

A line's outcome does not depend on its month; only its numbers do. All months are therefore validated
and numbered contiguously in one pass, and each month's numbers are then offset to their position in
that sequence. The result matches separate runs, but the feed is read and rewritten only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import PENDING, Settings
from ledgerflow.functions.amounts import total
from ledgerflow.functions.dates import month_start
from ledgerflow.functions.status import has_status, is_stuck_pending
from ledgerflow.operators import feed, splitting
from ledgerflow.operators.numbering import NumberingResult
from ledgerflow.plans.intake import merge_source_updates
from ledgerflow.plans.posting import (
    OUTCOMES,
    PostingJob,
    StagedRun,
    PostingInput,
    get_split_candidates,
    get_keyed_accepted_lines,
)
from ledgerflow.sources.books import Books
from ledgerflow.sources.schemas import FEED
from ledgerflow.sources.scratch import COMPACT_CODEC, materialize, scratch_scope

# Published state key for the watermark: the last month a backfill has completed.
BACKFILLED_THROUGH = "backfilled_through"


class _MonthlyNumberCounts(NamedTuple):
    """Counts of the numbers a month requires for its documents and for splitting mixed-type invoices."""

    month: date
    documents: int
    splits: int


class _NumberOffsets(NamedTuple):
    """Offsets to add to contiguous numbers, keyed by month for documents and by the month's first number for splits."""

    document_shifts: Mapping[date, int]
    split_shifts: Mapping[int, int]
    next_number: int


def backfill(
    books: Books, job: PostingJob, months_per_step: int | None = None
) -> Books:
    """Post every load month that has not been backfilled yet or has new pending rows.

    Each batch publishes ``months_per_step`` months (all by default), so an interruption loses at most one batch.
    """
    books = merge_source_updates(books)
    is_new = month_start("loaded_at").cast("string") > books.state.get(
        BACKFILLED_THROUGH, ""
    )
    backlog_df = books.scan(FEED).filter(
        is_new | has_status(PENDING, job.settings) & ~is_stuck_pending()
    )
    months = sorted(backlog_df.agg(F.collect_set(month_start("loaded_at"))).first()[0])
    for month_batch in batched(months, months_per_step or len(months) or 1):
        with scratch_scope(books.spark):
            books = _stage_months(books, job, month_batch).publish()
    return books


def _stage_months(books: Books, job: PostingJob, months: Sequence[date]) -> StagedRun:
    settings, draft = job.settings, books.draft()
    posting_input = PostingInput.of_flagged(
        books, settings, PENDING, month_start("loaded_at") <= months[-1]
    )
    run_month = F.greatest(month_start("loaded_at"), F.lit(months[0]))
    input_df = feed.open_rows(posting_input.taken).withColumn("run_month", run_month)
    numbering_result = job.decide(
        draft, posting_input, input_df, ("run_month", *feed.DOCUMENT_KEY)
    )
    contiguous_df = materialize(numbering_result.rows, COMPACT_CODEC)
    is_later_month = F.col("run_month") > months[0]
    later_month_counts = _count_required_numbers(contiguous_df.filter(is_later_month))

    # The first month's numbers are already final. Its splits also cover mixed-type invoices left by earlier runs.
    first_month_groups_df = get_split_candidates(
        books,
        get_keyed_accepted_lines(contiguous_df.filter(~is_later_month), settings),
        settings,
    )
    first_split_number = numbering_result.next_number - sum(
        counts.documents for counts in later_month_counts
    )
    first_month_splits = splitting.allocate_split_numbers(
        first_month_groups_df, first_split_number
    )

    offsets = _compute_number_offsets(
        later_month_counts, first_split_number, first_month_splits.next_number
    )
    adjusted_number = F.col("first_number") + _lookup_offset(
        "run_month", offsets.document_shifts
    )
    outcomes_df = draft.append(
        OUTCOMES, contiguous_df.withColumn("first_number", adjusted_number)
    )
    draft.record(
        {
            BACKFILLED_THROUGH: max(
                months[-1].isoformat(), books.state.get(BACKFILLED_THROUGH, "")
            )
        }
    )

    def allocate_splits() -> NumberingResult:
        splits_df = first_month_splits.rows
        if any(counts.splits for counts in later_month_counts):
            later_splits_df = _allocate_later_splits(
                outcomes_df.filter(is_later_month), offsets, settings
            )
            splits_df = splitting.get_latest_splits(
                splits_df.unionByName(later_splits_df)
            )
        return NumberingResult(splits_df, offsets.next_number)

    return job.stage_outputs(draft, posting_input, outcomes_df, allocate_splits)


def _count_required_numbers(outcomes_df: DataFrame) -> list[_MonthlyNumberCounts]:
    invoices_df = (
        outcomes_df.filter("first_number IS NOT NULL")
        .groupBy("run_month", "first_number")
        .agg(
            F.expr(
                "count(DISTINCT CASE WHEN error_msg IS NULL THEN cust_trx_type_id END) AS types"
            )
        )
    )
    monthly_counts_df = invoices_df.groupBy("run_month").agg(
        F.count("*"), total("types", where="types > 1")
    )
    return sorted(_MonthlyNumberCounts(*row) for row in monthly_counts_df.collect())


def _compute_number_offsets(
    monthly_counts: Sequence[_MonthlyNumberCounts], contiguous_start: int, counter: int
) -> _NumberOffsets:
    """Compute offsets that number the months starting at ``counter``. Assumes splits are numbered contiguously from zero."""
    document_offsets, split_offsets = {}, {}
    next_document, next_split = contiguous_start, 0
    for counts in monthly_counts:
        document_offsets[counts.month] = counter - next_document
        split_offsets[counter] = counter + counts.documents - next_split
        next_document += counts.documents
        next_split += counts.splits
        counter += counts.documents + counts.splits
    return _NumberOffsets(document_offsets, split_offsets, counter)


def _allocate_later_splits(
    outcomes_df: DataFrame, offsets: _NumberOffsets, settings: Settings
) -> DataFrame:
    groups_df = splitting.distinct_invoice_groups(
        get_keyed_accepted_lines(outcomes_df, settings)
    )
    adjusted_number = F.col("split_number") + _lookup_offset(
        "mixed_number", offsets.split_shifts
    )
    return splitting.allocate_split_numbers(groups_df, 0).rows.withColumn(
        "split_number", adjusted_number
    )


def _lookup_offset(
    name: str, offsets: Mapping[date, int] | Mapping[int, int]
) -> Column:
    """Return the offset for the largest key at or below the value of column ``name``, or zero if there is none."""
    cases = (
        F.when(F.col(name) >= start, offsets[start])
        for start in sorted(offsets, reverse=True)
    )
    return F.coalesce(*cases, F.lit(0))
