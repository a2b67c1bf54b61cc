"""The posting run: transform pending feed rows into invoice lines, distributions and row statuses.

A run validates every open row once and persists the outcomes. All published output is derived from
those persisted rows, so the tables stay consistent with each other even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RUN_TIME, DEFAULTS, PENDING, REJECTED, Settings
from ledgerflow.functions.status import has_status, is_in_scope_customer
from ledgerflow.functions.text import is_true, escape_newlines
from ledgerflow.operators import feed, headers, numbering, outputs, splitting
from ledgerflow.operators.lookup import join_lookup, filter_to_key_range
from ledgerflow.operators.numbering import NumberingResult
from ledgerflow.operators.ordering import KeyRanges
from ledgerflow.operators.pricing import PricingRule, extend_amount
from ledgerflow.plans.intake import merge_delivery, merge_source_updates
from ledgerflow.plans.rules import DocumentRules, LineRules
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.scans import scan_posted
from ledgerflow.sources.schemas import DISTRIBUTIONS, FEED, GROUP_KEY, LINES, SCHEMAS
from ledgerflow.sources.scratch import COMPACT_CODEC, materialize, scratch_scope

# Audit tables that every run appends to: each row's outcome and each allocated split number.
OUTCOMES = "posting_outcomes"
SPLITS = "invoice_splits"
# The text report of the latest run.
REPORT = "item_audit_report"

# Published state keys: the invoice counter, the context known to have no mixed invoices, and whether the
# feed's sequence numbers are known to be unique.
NEXT_NUMBER = "next_number"
UNMIXED_CONTEXT = "unmixed_context"
FEED_CHECKED = "feed_checked"

# Outcome column that flags lines not priced from the billed account's general price list.
OFF_LIST = "off_list"

# Intermediate columns needed for validation but not for publishing, so they are not stored with the outcomes.
_WORKING_COLUMNS = (
    "customer_number",
    "item_number",
    "loaded_at",
    "header_type_id",
    "type_class",
    "account_number",
    "item_key",
    "match_count",
    "has_revenue_account",
)


@dataclass(frozen=True)
class PostingInput:
    """A feed and the rows selected for a run, expressed both as a predicate and as a separate scan."""

    feed: DataFrame
    is_taken: Column
    taken: DataFrame
    # Whether the rows still need to be appended to the published feed.
    is_new: bool = False

    @classmethod
    def of_flagged(
        cls,
        books: Books,
        settings: Settings,
        flag: str,
        condition: Column | None = None,
    ) -> PostingInput:
        """Select in-scope rows with the given process flag, optionally filtered by ``condition``."""
        condition = F.lit(True) if condition is None else is_true(condition)
        selected_df = books.scan(FEED, process_flag=flag).filter(
            is_in_scope_customer(settings) & condition
        )
        return cls(
            books.scan(FEED), has_status(flag, settings) & condition, selected_df
        )

    @classmethod
    def of_arrivals(cls, df: DataFrame, settings: Settings) -> PostingInput:
        """Select the pending rows from ingested records that are not yet in the published feed."""
        is_pending = has_status(PENDING, settings)
        return cls(
            df,
            is_pending,
            df.filter(is_pending).select(SCHEMAS[FEED].names),
            is_new=True,
        )


@dataclass(frozen=True)
class StagedRun:
    """A run with persisted outcomes and a deferred write for each table."""

    draft: Draft
    writes: Mapping[str, Callable[[], object]]

    def publish(self) -> Books:
        run_concurrently(self.draft.base.spark, *self.writes.values())
        return self.draft.publish()


@dataclass(frozen=True)
class PostingJob:
    """Posts a feed. ``post``, ``retry`` and ``run`` each publish one new version of the books and return it.

    ``selection`` limits posting to the document numbers in its first column; pending zero-quantity rows are
    closed and mixed invoices split regardless. ``pricing`` overrides the price list.
    """

    settings: Settings = DEFAULTS
    run_time: datetime = DEFAULT_RUN_TIME
    selection: DataFrame | None = None
    pricing: PricingRule | None = None
    # Set by ``prepared``. Otherwise each run reloads the master tables.
    document_rules: DocumentRules | None = None
    line_rules: LineRules | None = None

    def post(self, books: Books, delivery: DataFrame | None = None) -> Books:
        """Post the pending rows. Idempotent: safe to rerun after a failure, and a rerun after success posts nothing.

        New rows from the source feed and from ``delivery`` are merged into the books first.
        """
        books = merge_source_updates(books)
        if delivery is not None:
            books = merge_delivery(books, delivery)
        return self.run(books, PostingInput.of_flagged(books, self.settings, PENDING))

    def retry(self, books: Books) -> Books:
        """Post previously rejected rows as new invoices. Pending and unselected rows are unchanged."""
        return self.run(books, PostingInput.of_flagged(books, self.settings, REJECTED))

    def run(self, books: Books, posting_input: PostingInput) -> Books:
        """Post the rows selected by ``posting_input``."""
        with scratch_scope(books.spark):
            return self.stage(books.draft(), posting_input).publish()

    def prepared(self, books: Books) -> PostingJob:
        """Return a copy of this job with the current master data preloaded for reuse across runs."""
        rules = run_concurrently(
            books.spark,
            lambda: self._document_rules(books),
            lambda: self._line_rules(books),
        )
        return replace(self, document_rules=rules[0], line_rules=rules[1])

    def stage(self, draft: Draft, posting_input: PostingInput) -> StagedRun:
        """Validate and number the rows without publishing anything."""
        result = self.decide(
            draft, posting_input, feed.open_rows(posting_input.taken), feed.DOCUMENT_KEY
        )
        outcomes_df = draft.append(OUTCOMES, result.rows)

        def allocate_splits() -> NumberingResult:
            groups_df = get_split_candidates(
                draft.base,
                get_keyed_accepted_lines(outcomes_df, self.settings),
                self.settings,
            )
            return splitting.allocate_split_numbers(groups_df, result.next_number)

        return self.stage_outputs(draft, posting_input, outcomes_df, allocate_splits)

    def decide(
        self,
        draft: Draft,
        posting_input: PostingInput,
        df: DataFrame,
        document_key: Sequence[str],
    ) -> NumberingResult:
        """Compute the outcome of each open row. Rows with the same ``document_key`` share an invoice number."""
        books = draft.base
        if self.selection is not None:
            df = feed.select_documents(df, self.selection)

        def materialize_with_ranges() -> tuple[DataFrame, KeyRanges]:
            materialized_df = materialize(
                df.drop("process_flag", "error_msg"), COMPACT_CODEC
            )
            return materialized_df, numbering.compute_line_ranges(
                materialized_df, document_key
            )

        def validate_and_number() -> tuple[DataFrame, DataFrame, NumberingResult]:
            (materialized_df, ranges), document_rules, start = run_concurrently(
                books.spark,
                materialize_with_ranges,
                lambda: self._document_rules(books),
                lambda: next_number(books),
            )
            checked_df = document_rules.check(materialized_df)
            return (
                materialized_df,
                checked_df,
                numbering.number_documents(
                    headers.get_valid_document_lines(checked_df),
                    document_key,
                    start,
                    ranges,
                ),
            )

        (materialized_df, checked_df, numbered), line_rules, _ = run_concurrently(
            books.spark,
            validate_and_number,
            lambda: self._line_rules(books),
            lambda: posting_input.is_new or check_feed_once(draft),
        )
        lines_df = self._mark_off_list(
            line_rules.for_rows(materialized_df).judge(numbered.rows)
        )
        rejected_df = headers.reject_documents(checked_df).select(
            "sequence_no", *document_key, "process_flag", "error_msg"
        )
        outcomes_df = lines_df.unionByName(rejected_df, allowMissingColumns=True)
        return NumberingResult(
            outcomes_df.drop(*_WORKING_COLUMNS), numbered.next_number
        )

    def stage_outputs(
        self,
        draft: Draft,
        posting_input: PostingInput,
        outcomes_df: DataFrame,
        allocate_splits: Callable[[], NumberingResult],
    ) -> StagedRun:
        """Plan the table writes from the persisted outcomes. Only the lines depend on the split numbers."""
        spark = draft.base.spark
        interface = self.settings.interface
        accepted_df = get_keyed_accepted_lines(outcomes_df, self.settings)

        def write_lines() -> None:
            splits_df = record_splits(draft, allocate_splits(), self.settings)
            # Recompute the amount after the join to avoid shuffling it.
            final_df = extend_amount(
                splitting.apply_split_numbers(accepted_df, splits_df, interface.context)
            )
            run_concurrently(
                spark,
                lambda: renumber_earlier_lines(draft, splits_df, self.settings),
                lambda: draft.append(
                    LINES,
                    outputs.build_invoice_lines(final_df, interface, self.run_time),
                ),
            )

        def write_distributions() -> None:
            draft.take_over(DISTRIBUTIONS)
            draft.append(
                DISTRIBUTIONS,
                outputs.build_revenue_distributions(accepted_df, interface),
            )

        writes = {
            LINES: write_lines,
            DISTRIBUTIONS: write_distributions,
            FEED: lambda: self._write_statuses(draft, posting_input, outcomes_df),
            REPORT: lambda: write_report(draft, outcomes_df),
        }
        return StagedRun(draft, writes)

    def _write_statuses(
        self, draft: Draft, posting_input: PostingInput, outcomes_df: DataFrame
    ) -> None:
        """Merge the outcomes into the feed. Rows not selected for the run pass through without a shuffle."""

        def apply_outcomes(df: DataFrame) -> DataFrame:
            pending_df = feed.requeue(df.filter(posting_input.is_taken), self.selection)
            return feed.merge_statuses(
                feed.close_zero_quantity(pending_df, self.settings), outcomes_df
            )

        def get_changed_rows(df: DataFrame) -> DataFrame:
            status = F.struct("process_flag", "error_msg")
            return apply_outcomes(df.withColumn("_before", status)).filter(
                F.col("_before") != status
            )

        def with_statuses(df: DataFrame) -> DataFrame:
            return df.filter(~posting_input.is_taken).unionByName(apply_outcomes(df))

        if posting_input.is_new:
            draft.append(FEED, with_statuses(posting_input.feed))
        else:
            draft.rewrite(FEED, get_changed_rows, with_statuses)

    def _mark_off_list(self, lines_df: DataFrame) -> DataFrame:
        if self.pricing or self.settings.price_by_order_type:
            return lines_df.withColumn(OFF_LIST, F.lit(True))
        if self.settings.all_customers or self.settings.revenue_share:
            return lines_df.withColumn(
                OFF_LIST, F.col("account_number") != self.settings.billed_account
            )
        return lines_df

    def _document_rules(self, books: Books) -> DocumentRules:
        return self.document_rules or DocumentRules.load(books, self.settings)

    def _line_rules(self, books: Books) -> LineRules:
        return self.line_rules or LineRules.load(books, self.settings, self.pricing)


def check_feed_once(draft: Draft) -> None:
    """Fail on a null or duplicate ``sequence_no``. Later rows are validated as they are merged."""
    if not draft.base.state.get(FEED_CHECKED):
        feed.check_sequence_numbers(draft.base.scan(FEED))
        draft.record({FEED_CHECKED: True})


def next_number(books: Books) -> int:
    """Return the next unused invoice number. Numbers of documents whose lines all failed are not reused."""
    if NEXT_NUMBER in books.state:
        return books.state[NEXT_NUMBER]
    if books.upstream:
        return next_number(books.upstream)
    return numbering.get_next_invoice_number(books.scan(LINES))


def get_keyed_accepted_lines(outcomes_df: DataFrame, settings: Settings) -> DataFrame:
    return outputs.build_line_keys(
        outputs.filter_accepted_lines(outcomes_df), settings.interface.context
    )


def get_split_candidates(
    books: Books, new_lines_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the invoice groups that may be mixed: new groups, plus existing ones unless a run has split them."""
    lines_df = new_lines_df.select("trx_number", GROUP_KEY)
    if books.state.get(UNMIXED_CONTEXT) != settings.interface.context:
        lines_df = lines_df.unionByName(
            scan_posted(books, settings).select("trx_number", GROUP_KEY)
        )
    return splitting.distinct_invoice_groups(lines_df)


def write_report(draft: Draft, lines_df: DataFrame) -> DataFrame:
    """Write the audit report as text, one entry per line even if an item code contains a newline."""
    report_df = outputs.build_item_audit_report(lines_df).withColumn(
        "report_line", escape_newlines("report_line")
    )
    return draft.replace(REPORT, report_df, file_format="text")


def record_splits(
    draft: Draft, splits: NumberingResult, settings: Settings
) -> DataFrame:
    """Append split numbers to the audit trail, advance the invoice counter, and return the persisted rows."""
    draft.record(
        {NEXT_NUMBER: splits.next_number, UNMIXED_CONTEXT: settings.interface.context}
    )
    return draft.append(SPLITS, splits.rows)


def renumber_earlier_lines(
    draft: Draft, splits_df: DataFrame, settings: Settings
) -> None:
    """Apply split numbers to the existing interface lines."""
    keys_df = splits_df.select(F.col("group_key").alias(GROUP_KEY))
    draft.rewrite(
        LINES,
        lambda df: join_lookup(
            filter_to_key_range(df, keys_df, GROUP_KEY), keys_df, [GROUP_KEY], "semi"
        ),
        lambda df: splitting.apply_split_numbers(
            df, splits_df, settings.interface.context
        ),
    )


def get_posted_lines(
    books: Books, settings: Settings, *, all_runs: bool = False
) -> DataFrame:
    """Return the rows accepted by the latest run, or by any run, with their ``group_key`` and final ``trx_number``."""
    read_table = books.read if all_runs else books.read_last_added
    splits_df = (
        materialize(splitting.get_latest_splits(read_table(SPLITS)))
        if all_runs
        else read_table(SPLITS)
    )
    final_df = splitting.apply_split_numbers(
        get_keyed_accepted_lines(read_table(OUTCOMES), settings),
        splits_df,
        settings.interface.context,
    )
    return final_df.withColumnRenamed(GROUP_KEY, "group_key")
