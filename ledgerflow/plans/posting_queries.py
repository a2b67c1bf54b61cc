"""Posting runs as queries: each runs a posting job on the tables in ``source`` and reads back the result.

Output is published at ``target``, by default a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.config import PENDING, REJECTED, RevenueShareRule
from ledgerflow.operators import feed, outputs
from ledgerflow.operators.lookup import join_on_sequential_key, join_skewed
from ledgerflow.operators.pricing import last_billed_price
from ledgerflow.plans.backfill import BACKFILLED_THROUGH, backfill
from ledgerflow.plans.control import compute_published_totals
from ledgerflow.plans.intake import merge_source_updates
from ledgerflow.plans.posting import (
    OUTCOMES,
    PostingJob,
    PostingInput,
    get_posted_lines,
)
from ledgerflow.plans.preview import PostingPreview
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books, open_books
from ledgerflow.sources.scans import scan_pending, scan_posted
from ledgerflow.sources.schemas import DISTRIBUTIONS, DOCUMENT_NUMBER, FEED, LINES

STANDARD_JOB = PostingJob()

# Maps each tier's minimum line quantity to its discount rate.
VOLUME_DISCOUNTS = {25: Decimal("0.05"), 100: Decimal("0.10")}

_STATUS = ("sequence_no", "process_flag", "error_msg")
_BACKFILLED = """
    sequence_no bigint, run_month date, trx_number bigint, line_number bigint, group_key string, amount decimal(37,10)
"""


def post_invoices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post the pending feed and return every feed row's status and, if accepted, its invoice and amount."""
    books = job.post(open_books(spark, source, target))
    detail_columns = (
        "trx_number",
        "line_number",
        "group_key",
        "cust_trx_type_id",
        "amount",
    )
    return _with_posted_details(
        books.scan(FEED).select(*_STATUS), books, job, *detail_columns
    )


def post_invoice_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post the pending feed and return the new invoice lines in the receivables import schema."""
    return job.post(open_books(spark, source, target)).read_last_added(LINES)


def post_revenue_distributions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post the pending feed and return the new revenue distributions, one per accepted line."""
    return job.post(open_books(spark, source, target)).read_last_added(DISTRIBUTIONS)


def retry_rejected_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Retry previously rejected rows and return each row's old error message and new status."""
    initial_books = merge_source_updates(open_books(spark, source, target))
    books = job.retry(initial_books)
    retried = PostingInput.of_flagged(initial_books, job.settings, REJECTED).taken
    rows = _with_status(
        retried.selectExpr("sequence_no", "error_msg AS old_error_msg"), books
    )
    return _with_posted_details(rows, books, job, "trx_number", "line_number", "amount")


def backfill_monthly_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post the feed in one run per load month and return the month and invoice of every accepted row."""
    books = backfill(open_books(spark, source, target), job)
    if BACKFILLED_THROUGH not in books.state:
        return spark.createDataFrame([], _BACKFILLED)
    accepted = get_posted_lines(books, job.settings, all_runs=True)
    return accepted.filter("run_month IS NOT NULL").select(
        StructType.fromDDL(_BACKFILLED).names
    )


def restart_posting_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Simulate an interrupted run, a restart and a rerun, and return the control totals after each stage."""
    books = open_books(spark, source, target)
    interrupted_run = job.stage(
        books.draft(), PostingInput.of_flagged(books, job.settings, PENDING)
    )
    interrupted_run.writes[DISTRIBUTIONS]()

    def reopen_books() -> Books:
        return open_books(spark, source, books.location)

    snapshots = {"stopped": reopen_books()}
    for stage in ("restarted", "rerun"):
        job.post(reopen_books())
        snapshots[stage] = reopen_books()
    stage_totals = [
        compute_published_totals(snapshot, job.settings).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, snapshot in snapshots.items()
    ]
    return reduce(DataFrame.unionByName, stage_totals)


def post_rights_override(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post with the revenue-share rule and flag the lines reassigned to the partner's account."""
    job = _override_settings(
        job, revenue_share=job.settings.revenue_share or RevenueShareRule()
    )
    books = job.post(open_books(spark, source, target))
    detail_columns = (
        "cust_account_id",
        "cust_acct_site_id",
        "term_id",
        "cust_trx_type_id",
        "amount",
        "trx_number",
    )
    return _get_line_outcomes(
        books, job, ("sequence_no", "overridden", "error_msg"), detail_columns
    )


def post_active_items_only(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post against active catalog items only and flag the lines whose outcome changes as a result."""
    strict = _override_settings(job, active_items_only=True)
    lenient = _override_settings(job, active_items_only=False)
    initial_books = merge_source_updates(open_books(spark, source, target))
    books, baseline = run_concurrently(
        spark,
        lambda: strict.post(initial_books),
        lambda: PostingPreview(initial_books, lenient.settings).judged,
    )
    lines = _get_line_outcomes(
        books, strict, _STATUS, ("inventory_item_id", "amount", "trx_number")
    )
    baseline_errors = baseline.selectExpr("sequence_no", "error_msg AS usual_error")
    compared = join_on_sequential_key(lines, baseline_errors, "sequence_no", "inner")
    return compared.withColumn(
        "changed", F.expr("error_msg IS DISTINCT FROM usual_error")
    ).drop("usual_error")


def post_selected_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post only the job's selected documents, defaulting to previously invoiced ones."""
    initial_books = merge_source_updates(open_books(spark, source, target))
    if job.selection is None:
        job = replace(
            job,
            selection=scan_posted(initial_books.with_history(), job.settings).select(
                DOCUMENT_NUMBER
            ),
        )
    books = job.post(initial_books)
    selected_documents = feed.get_selected_document_numbers(job.selection).withColumn(
        "selected", F.lit(True)
    )
    flagged = join_skewed(
        scan_pending(initial_books, job.settings),
        selected_documents,
        ["invoice_cm_number"],
    )
    rows = _with_status(
        flagged.selectExpr("sequence_no", "selected IS NOT NULL AS selected"), books
    )
    return _with_posted_details(rows, books, job, "trx_number", "line_number", "amount")


def post_by_order_type(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post using the list prices for each document's order type, such as sale or return."""
    job = _override_settings(job, price_by_order_type=True)
    books = job.post(open_books(spark, source, target))
    base_columns = ("sequence_no", "order_type", "process_flag", "error_msg")
    return _get_line_outcomes(
        books, job, base_columns, ("price", "amount", "trx_number")
    )


def post_all_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
) -> DataFrame:
    """Post every customer's pending rows in one run, each billed and priced under its own account."""
    job = _override_settings(job, all_customers=True)
    initial_books = merge_source_updates(open_books(spark, source, target))
    books = job.post(initial_books)
    pending = feed.with_customer(scan_pending(initial_books, job.settings)).select(
        "sequence_no", "customer"
    )
    detail_columns = (
        "cust_account_id",
        "cust_acct_site_id",
        "trx_number",
        "line_number",
        "amount",
    )
    return _with_posted_details(
        _with_status(pending, books), books, job, *detail_columns
    )


def post_custom_pricing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    job: PostingJob = STANDARD_JOB,
    discounts: Mapping[int, Decimal] = VOLUME_DISCOUNTS,
) -> DataFrame:
    """Post with the job's custom pricing rule, defaulting to the last billed price less volume discounts."""
    initial_books = merge_source_updates(open_books(spark, source, target))
    if job.pricing is None:
        job = replace(
            job,
            pricing=last_billed_price(
                scan_posted(initial_books.with_history(), job.settings), discounts
            ),
        )
    books = job.post(initial_books)
    base_columns = ("sequence_no", "item_code", "quantity", "process_flag", "error_msg")
    return _get_line_outcomes(
        books, job, base_columns, ("price", "amount", "trx_number")
    )


def _override_settings(job: PostingJob, **overrides: object) -> PostingJob:
    return replace(job, settings=replace(job.settings, **overrides))


def _with_status(rows: DataFrame, books: Books) -> DataFrame:
    return join_on_sequential_key(
        rows, books.scan(FEED).select(*_STATUS), "sequence_no", "inner"
    )


def _with_posted_details(
    rows: DataFrame, books: Books, job: PostingJob, *columns: str
) -> DataFrame:
    return join_on_sequential_key(
        rows,
        get_posted_lines(books, job.settings).select("sequence_no", *columns),
        "sequence_no",
    )


def _get_line_outcomes(
    books: Books,
    job: PostingJob,
    base_columns: tuple[str, ...],
    detail_columns: tuple[str, ...],
) -> DataFrame:
    """Return the lines of the latest run's valid documents. ``detail_columns`` are null for rejected lines."""
    accepted = get_posted_lines(books, job.settings).select(
        *base_columns, *detail_columns
    )
    rejected = (
        outputs.filter_rejected_lines(books.read_last_added(OUTCOMES))
        .filter("line_number IS NOT NULL")
        .select(*base_columns)
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
