"""Billing reversals: credit duplicate billing and trace withdrawn lines to their feed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import InterfaceDefaults, RevenueShareRule, Settings
from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.lookup import (
    join_lookup,
    join_skewed,
    find_duplicate_candidates,
    build_unique_lookup,
)
from ledgerflow.operators.numbering import NumberingResult, number_documents
from ledgerflow.operators.ordering import with_running_totals
from ledgerflow.operators.outputs import build_line_keys
from ledgerflow.sources.schemas import ATTRIBUTES, DOCUMENT_NUMBER, GROUP_KEY, LINE_KEY
from ledgerflow.sources.scratch import materialize

# Business key of a sale: invoice lines that match on these columns bill the same sale.
SALE = (DOCUMENT_NUMBER, "inventory_item_id", "quantity", "trx_date", "purchase_order")
# Columns that identify a line and are stable across invoice splits and repricing.
LINE_IDENTITY_COLUMNS = tuple(
    dict.fromkeys(
        [*ATTRIBUTES, *SALE, "line_number", "cust_trx_type_id", "creation_date"]
    )
)


def sales_billed_again(lines: DataFrame) -> DataFrame:
    """Return the lines of sales billed on different invoices by different runs, with the ``first_run`` timestamp."""
    complete_lines = lines.filter(
        all_not_null(
            DOCUMENT_NUMBER, "inventory_item_id", "trx_number", "creation_date"
        )
    )
    candidates = find_duplicate_candidates(complete_lines, SALE)
    sales = candidates.groupBy(*SALE).agg(
        F.min("creation_date").alias("first_run"),
        F.expr(
            "min(creation_date) < max(creation_date) AND min(trx_number) < max(trx_number) AS billed_again"
        ),
    )
    return join_skewed(
        candidates,
        sales.filter("billed_again").drop("billed_again"),
        SALE,
        "inner",
        nulls_match=True,
    )


def find_lines_to_reverse(
    lines: DataFrame, prior_reversals: DataFrame | None
) -> DataFrame:
    """Return the lines that bill an already billed sale, excluding prior credits and the lines they reversed."""
    if prior_reversals is not None:
        lines = join_skewed(
            lines,
            prior_reversals.select("trx_number").distinct(),
            ["trx_number"],
            "anti",
        )
    duplicates = (
        sales_billed_again(lines).filter("creation_date > first_run").drop("first_run")
    )
    if prior_reversals is None:
        return duplicates
    reversed_lines = prior_reversals.select("original.*").distinct()
    return join_skewed(
        duplicates, reversed_lines, LINE_IDENTITY_COLUMNS, "anti", nulls_match=True
    )


def plan_reversals(
    duplicates: DataFrame, distributions: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``opposite_type``, the ten revenue account segments and a ``status`` to the materialized duplicate lines."""
    matched = join_skewed(
        distributions, duplicates.select(*LINE_KEY).distinct(), LINE_KEY, "semi"
    )
    accounts = build_unique_lookup(
        matched.select(*LINE_KEY, *SEGMENTS).distinct(), LINE_KEY, count_as="accounts"
    )
    planned = join_skewed(duplicates, accounts, LINE_KEY).withColumn(
        "opposite_type", _opposite_type(settings)
    )
    return planned.selectExpr(
        "* EXCEPT (accounts, trx_number, line_number)",
        "trx_number AS old_trx_number",
        "line_number AS old_line_number",
        f"struct({', '.join(LINE_IDENTITY_COLUMNS)}) AS original",
        "if(opposite_type IS NULL, 'no_type', if(accounts = 1, 'reversed', 'no_account')) AS status",
    )


def build_credit_lines(
    planned: DataFrame, start: int, defaults: InterfaceDefaults, run_time: datetime
) -> NumberingResult:
    """Negate each materialized line from ``plan_reversals``, creating one invoice per original invoice and type."""
    order = f"old_line_number, {DOCUMENT_NUMBER}, inventory_item_id, quantity, amount, {GROUP_KEY}, {ATTRIBUTES[2]}"
    numbered = number_documents(
        planned, ("old_trx_number", "opposite_type"), start, line_order=order
    )
    updates = {
        "invoice_cm_number": F.col(DOCUMENT_NUMBER),
        "cust_trx_type_id": F.col("opposite_type"),
        "term_id": F.lit(None).cast("bigint"),
        **{name: -F.col(name) for name in ("quantity", "quantity_ordered", "amount")},
        **dict.fromkeys(
            ("creation_date", "last_update_date"), timestamp_ntz_literal(run_time)
        ),
        **dict.fromkeys(
            ("created_by", "last_updated_by"), F.lit(defaults.user_id).cast("bigint")
        ),
    }
    return NumberingResult(
        build_line_keys(numbered.rows.withColumns(updates), defaults.context),
        numbered.next_number,
    )


def trace_to_feed(
    withdrawn: DataFrame, remaining: DataFrame, processed_rows: DataFrame
) -> DataFrame:
    """Add the ``sequence_no`` of the matching feed row, if any, to each materialized withdrawn line.

    Lines have no reference to their feed row, so a sale's nth line is matched to its nth processed row.
    Lines that remain billed rank first.
    """
    sales = materialize(
        withdrawn.filter(all_not_null(*SALE[:2])).select(*SALE).distinct()
    )

    def filter_to_sales(df: DataFrame) -> DataFrame:
        return join_skewed(df, sales, SALE, "semi", nulls_match=True)

    renames = {
        "invoice_cm_number": DOCUMENT_NUMBER,
        "invoice_cm_date": "trx_date",
        "cust_po_number": "purchase_order",
    }
    feed = materialize(
        filter_to_sales(
            processed_rows.withColumnsRenamed(renames).select(
                *SALE, "loaded_at", "sequence_no"
            )
        )
    )
    billed_counts = (
        filter_to_sales(remaining).groupBy(*SALE).agg(F.count("*").alias("taken"))
    )
    feed = materialize(join_skewed(feed, billed_counts, SALE, nulls_match=True))
    ranked_feed = with_running_totals(
        feed, group=SALE, order=["loaded_at", "sequence_no"], rank_as="place"
    ).selectExpr(*SALE, "place - coalesce(taken, 0) AS place", "sequence_no")
    order = ["creation_date", "line_number", "trx_number", *ATTRIBUTES, "amount"]
    ranked_lines = with_running_totals(
        withdrawn, group=SALE, order=order, rank_as="place"
    )
    return join_lookup(
        ranked_lines, ranked_feed, [*SALE, "place"], nulls_match=True
    ).drop("place")


def _opposite_type(settings: Settings) -> Column:
    routes = [
        *settings.routes.values(),
        settings.default_route,
        (settings.revenue_share or RevenueShareRule()).route,
    ]
    type_pairs = [(route.invoice_type, route.credit_type) for route in routes]
    type_mappings = [*type_pairs, *(pair[::-1] for pair in type_pairs)]
    return F.coalesce(
        *(F.when(F.col("cust_trx_type_id") == old, new) for old, new in type_mappings)
    ).cast("bigint")
