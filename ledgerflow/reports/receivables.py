"""Accounts receivable reports: invoice register, aging, customer statements and audit sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import absolute_total, total
from ledgerflow.functions.dates import age_in_days
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.lookup import lookup_exactly_one
from ledgerflow.operators.ordering import nulls_last, with_running_totals
from ledgerflow.sources.schemas import (
    BILLED_CUSTOMER,
    CONTEXT,
    DOCUMENT_NUMBER,
    GROUP_KEY,
)
from ledgerflow.sources.scratch import materialize

AGING_BANDS = {
    "not_due": "overdue <= 0",
    "days_1_30": "overdue BETWEEN 1 AND 30",
    "days_31_60": "overdue BETWEEN 31 AND 60",
    "days_61_90": "overdue BETWEEN 61 AND 90",
    "days_over_90": "overdue > 90",
    "undated": "overdue IS NULL",
    "total": "true",
}


def build_invoice_register(lines: DataFrame) -> DataFrame:
    """Return one header per invoice. Type and customer are each null if the lines have conflicting values."""
    invoices = lines.filter("trx_number IS NOT NULL").groupBy(CONTEXT, "trx_number")
    # A struct is never null, so wrapping the group key makes a null key count as a distinct group.
    group_count = F.count_distinct(F.struct(GROUP_KEY))
    return invoices.agg(
        F.count("*").alias("line_count"),
        group_count.alias("group_count"),
        (group_count > 1).alias("mixed"),
        F.min(DOCUMENT_NUMBER).alias("document_number"),
        F.min("trx_date").alias("trx_date"),
        _single_value_or_null("cust_trx_type_id").alias("cust_trx_type_id"),
        _single_value_or_null(BILLED_CUSTOMER).alias("cust_account_id"),
        total("quantity").alias("quantity"),
        total("amount").alias("amount"),
    )


def build_aging_report(
    lines: DataFrame, payment_terms: DataFrame, as_of: date
) -> DataFrame:
    """Bucket each customer's amounts by days overdue. A line without a usable payment term is due on ``trx_date``."""
    daily_totals = lines.groupBy(
        F.col(BILLED_CUSTOMER).alias("cust_account_id"),
        "term_id",
        age_in_days("trx_date", as_of).alias("age"),
    ).agg(F.sum("amount").alias("amount"))
    with_terms = lookup_exactly_one(
        daily_totals, payment_terms.select("term_id", "due_days"), ["term_id"]
    )
    return (
        with_terms.withColumn("overdue", F.expr("bigint(age) - coalesce(due_days, 0)"))
        .groupBy("cust_account_id")
        .agg(
            *(
                total("amount", where=condition).alias(band)
                for band, condition in AGING_BANDS.items()
            )
        )
    )


def build_statements(lines: DataFrame) -> DataFrame:
    """Return each customer's invoices and credits in date order, with a running ``balance``."""
    entries = (
        lines.filter(all_not_null(BILLED_CUSTOMER, "trx_number"))
        .groupBy(F.col(BILLED_CUSTOMER).alias("cust_account_id"), CONTEXT, "trx_number")
        .agg(F.min("trx_date").alias("trx_date"), total("amount").alias("amount"))
    )
    return with_running_totals(
        materialize(entries),
        group=["cust_account_id"],
        order=[*nulls_last("trx_date"), "trx_number", *nulls_last(CONTEXT)],
        rank_as="entry_number",
        sums={"balance": "amount"},
    )


def sample_monetary_units(
    lines: DataFrame, interval: int, first_point: int
) -> DataFrame:
    """Select invoices by monetary unit sampling, with one sampling point per ``interval`` of cumulative book value."""
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval.")
    numbered = lines.filter("trx_number IS NOT NULL")
    invoices = numbered.groupBy("trx_number").agg(
        absolute_total("amount").alias("book_value")
    )
    cumulative = with_running_totals(
        materialize(invoices),
        order=["trx_number"],
        sums={"cumulative_value": "book_value"},
    )

    def count_points_up_to(value_expr: str) -> str:
        return f"(floor({value_expr}) + {interval - first_point}) DIV {interval}"

    # Reduce the decimal precision by one digit to keep the subtraction exact.
    previous_total = (
        "CAST(cumulative_value AS DECIMAL(37,10)) - CAST(book_value AS DECIMAL(37,10))"
    )
    hits = F.expr(
        f"{count_points_up_to('cumulative_value')} - {count_points_up_to(previous_total)}"
    )
    return cumulative.withColumn("hits", hits).filter("hits > 0")


def _single_value_or_null(col_name: str) -> Column:
    return F.expr(
        f"CASE WHEN min({col_name}) = max({col_name}) THEN min({col_name}) END"
    )
