"""Queries that run each posting step on the tables in ``source``, for debugging a row's outcome.

None of them modifies the feed or the interface tables. They are listed in execution order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.accounts import ITEM_SEGMENTS, SEGMENTS
from ledgerflow.functions.text import unescape_newlines
from ledgerflow.operators import customers, feed, headers, items, splitting
from ledgerflow.operators.headers import DOCUMENT_TYPE
from ledgerflow.operators.lookup import HotKeys
from ledgerflow.plans import rules
from ledgerflow.plans.control import compute_outcome_totals
from ledgerflow.plans.posting import (
    REPORT,
    get_keyed_accepted_lines,
    next_number,
    write_report,
)
from ledgerflow.plans.preview import PostingPreview
from ledgerflow.sources import scans
from ledgerflow.sources.books import Books, open_books, read_books
from ledgerflow.sources.schemas import ATTRIBUTES, FEED

PRICED_LINES = "priced_lines"


def scan_pending(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pending feed rows that the next run will process."""
    return scans.scan_pending(read_books(spark, source), settings)


def validate_headers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pending document with its types and all of its validation errors."""
    preview = _create_preview(spark, source, settings)
    validated = rules.DocumentRules.load(preview.books, settings).check(
        headers.distinct_headers(preview.open_rows)
    )
    detail_cols = (
        "line_count",
        "order_type",
        "header_type_id",
        "type_class",
        "header_error AS error_msg",
    )
    return validated.selectExpr("invoice_cm_number", DOCUMENT_TYPE, *detail_cols)


def resolve_bill_to(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bill-to site, sales rep and payment term that posting would use for each account number."""
    books = read_books(spark, source)
    tables = [
        books.scan(name)
        for name in ("cust_accounts", "cust_site_uses", "payment_terms")
    ]
    return customers.resolve_bill_to(*tables, settings)


def write_header_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status of each pending row after propagating header errors from invalid documents."""
    preview = _create_preview(spark, source, settings)
    pending = scans.scan_pending(preview.books, settings)
    merged = feed.merge_statuses(pending, headers.reject_documents(preview.checked))
    return merged.select("sequence_no", "process_flag", "error_msg")


def attach_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows of valid documents with their transaction class, bill-to details and payment term."""
    lines = customers.clear_credit_terms(_create_preview(spark, source, settings).lines)
    return lines.select("sequence_no", "type_class", *customers.BILL_TO)


def number_invoices(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the invoice number assigned to each valid document, before any split."""
    first_lines = _create_preview(spark, source, settings).numbered.filter(
        "line_number = 1"
    )
    return first_lines.select("invoice_cm_number", DOCUMENT_TYPE, "first_number")


def number_invoice_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pre-split invoice number and the line number for each row of a valid document."""
    return _create_preview(spark, source, settings).numbered.select(
        "sequence_no", "first_number", "line_number"
    )


def normalize_catalog_items(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inventory organisation's catalogue rows with the normalised key that joins them to the feed."""
    catalog = items.normalize_catalog_items(
        scans.scan_catalog(read_books(spark, source), settings)
    )
    return catalog.select("inventory_item_id", "item_code", "item_key")


def match_items(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every feed row with its normalised item code and its unique catalogue match, if any."""
    item_cols = (
        "item_key",
        "match_count",
        "inventory_item_id",
        "item_code",
        "description",
    )
    books = read_books(spark, source)
    matched = _match_feed(
        books, items.build_item_lookup(scans.scan_catalog(books, settings)), settings
    )
    return matched.select("sequence_no", *item_cols)


def item_cost_segments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the seven item-derived revenue account segments for each item with exactly one cost account."""
    return rules.load_cost_accounts(read_books(spark, source), settings).select(
        "inventory_item_id", *ITEM_SEGMENTS
    )


def item_rights_default(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every matched feed row with its item's distribution rights, defaulted if missing or ambiguous."""
    books = read_books(spark, source)
    unique_items = items.build_item_lookup(scans.scan_catalog(books, settings)).filter(
        "match_count = 1"
    )
    with_rights = items.with_item_rights(
        unique_items, books.scan("item_rights"), settings
    )
    matched = _match_feed(books, with_rights, settings).filter(
        "inventory_item_id IS NOT NULL"
    )
    return matched.select("sequence_no", "inventory_item_id", "rights", "defaulted")


def route_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's transaction type and ten-segment revenue account, or its routing error."""
    return _create_preview(spark, source, settings).routed.select(
        "sequence_no", "cust_trx_type_id", "error_msg", *SEGMENTS
    )


def price_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each line's status, price and amount, partitioned by ``process_flag`` to separate rejected lines."""
    books = open_books(spark, source, target)
    priced = PostingPreview(books, settings).judged.select(
        "sequence_no", "process_flag", "error_msg", "price", "amount"
    )
    return books.publish_table(PRICED_LINES, priced, partition_by=["process_flag"])


def quarantine_unwritable(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the priced lines that an interface table would reject, with the purchase order and item to correct."""
    line_error = settings.messages.line_refused
    distribution_error = settings.messages.distribution_refused
    is_unwritable = F.col("error_msg").isin(
        line_error, distribution_error, line_error + distribution_error
    )
    lines = _create_preview(spark, source, settings).judged.filter(is_unwritable)
    return lines.select(
        "sequence_no", "error_msg", "cust_po_number", "inventory_item_id"
    )


def build_line_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three key attributes that identify each accepted row in both interface tables."""
    keyed = get_keyed_accepted_lines(
        _create_preview(spark, source, settings).judged_and_numbered, settings
    )
    return keyed.select("sequence_no", *ATTRIBUTES)


def item_audit_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the text report that the next run would write: item code and revenue stream per line."""
    books = open_books(spark, source, target)
    draft = books.draft()
    write_report(draft, PostingPreview(books, settings).routed)
    return (
        draft.publish()
        .read(REPORT)
        .withColumn("report_line", unescape_newlines("report_line"))
    )


def run_control_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the next run's control totals over all feed rows, grouped by outcome and reason."""
    preview = _create_preview(spark, source, settings)
    lines = preview.judged
    return compute_outcome_totals(
        preview.books.scan(FEED),
        headers.reject_documents(preview.checked),
        lines,
        settings,
    )


def scan_posted(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the invoice lines in the interface table that earlier runs posted."""
    return scans.scan_posted(read_books(spark, source), settings)


def distinct_invoice_groups(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct group keys for each posted invoice number."""
    return splitting.distinct_invoice_groups(scan_posted(spark, source, settings))


def find_mixed_invoices(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the posted invoices that contain multiple groups and must be split."""
    return splitting.find_mixed_invoices(
        distinct_invoice_groups(spark, source, settings)
    )


def allocate_split_numbers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the invoice number that each group of a mixed invoice would be assigned if the split ran now."""
    start_number = next_number(read_books(spark, source))
    return splitting.allocate_split_numbers(
        distinct_invoice_groups(spark, source, settings), start_number
    ).rows


def _create_preview(
    spark: SparkSession, source: str, settings: Settings
) -> PostingPreview:
    return PostingPreview(read_books(spark, source), settings)


def _match_feed(books: Books, item_lookup: DataFrame, settings: Settings) -> DataFrame:
    feed_rows = items.normalize_feed_items(books.scan(FEED), settings)
    return items.match_items(
        feed_rows, item_lookup, HotKeys.find(feed_rows, ["item_key"], item_lookup)
    )
