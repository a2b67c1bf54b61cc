"""Returns reports: item return rates and matching of credits to sales.

The feed can be heavily skewed towards one customer and item, so credits are never joined to their
candidate sales. Instead, both are sorted together and each row is matched against the preceding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.amounts import (
    negative_total,
    positive_total,
    safe_divide,
    total,
)
from ledgerflow.functions.dates import month_index, month_start
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.feed import with_customer
from ledgerflow.operators.items import (
    build_item_lookup,
    match_items,
    normalize_feed_items,
)
from ledgerflow.operators.lookup import join_skewed
from ledgerflow.operators.ordering import nulls_last, with_running_totals
from ledgerflow.sources.schemas import QUANTITY
from ledgerflow.sources.scratch import materialize

_ITEM_CUSTOMER_KEY = ("item_key", "customer")
_UNITS_TYPE = "decimal(28,4)"


def aggregate_monthly_units(
    feed: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Sum the units ``sold`` and ``returned`` per matched item and month of the document date."""
    normalized = normalize_feed_items(
        feed.filter("quantity <> 0 AND invoice_cm_date IS NOT NULL"), settings
    )
    monthly_units = normalized.groupBy(
        "item_key", month_start("invoice_cm_date").alias("period")
    ).agg(
        positive_total("quantity").alias("sold"),
        negative_total("quantity").alias("returned"),
    )
    matched = match_items(monthly_units, build_item_lookup(catalog)).filter(
        "match_count = 1"
    )
    return matched.groupBy("inventory_item_id", "period").agg(
        *(total(name).cast(_UNITS_TYPE).alias(name) for name in ("sold", "returned"))
    )


def compute_return_rates(monthly_units: DataFrame) -> DataFrame:
    """Add trailing three-calendar-month totals and the return rate to the output of ``aggregate_monthly_units``."""
    trailing_window = (
        Window.partitionBy("inventory_item_id")
        .orderBy(month_index("period"))
        .rangeBetween(-2, 0)
    )
    trailing_sums = {
        f"{name}_3m": F.sum(name).over(trailing_window).cast(_UNITS_TYPE)
        for name in ("sold", "returned")
    }
    return monthly_units.withColumns(trailing_sums).withColumn(
        "return_rate", safe_divide("returned_3m", "sold_3m")
    )


def find_credited_sales(feed: DataFrame, settings: Settings) -> DataFrame:
    """Match each credit row to the customer's latest sale of the item, preferring the same purchase order."""
    # Emit each row once with a null scope (any purchase order) and again with its own purchase order, if it has one.
    scopes = F.expr("explode(array_distinct(array(NULL, cust_po_number)))")
    movements = (
        _get_item_movements(feed, settings)
        .withColumn("scope", scopes)
        .drop("cust_po_number")
    )
    credits = movements.filter("quantity < 0")
    # Exclude sales with a null item, customer or date, so credits missing those values stay unmatched.
    sales = movements.filter(
        F.expr("quantity > 0") & all_not_null(*_ITEM_CUSTOMER_KEY, "invoice_cm_date")
    )
    key_cols = [*_ITEM_CUSTOMER_KEY, "scope"]
    last_credit_dates = credits.groupBy(*key_cols).agg(
        F.max("invoice_cm_date").alias("last_credit")
    )
    candidate_sales = join_skewed(
        sales, last_credit_dates, key_cols, "inner", nulls_match=True
    )
    with_latest_sale = with_running_totals(
        materialize(
            credits.union(
                candidate_sales.filter("invoice_cm_date <= last_credit").drop(
                    "last_credit"
                )
            )
        ),
        group=key_cols,
        order=["invoice_cm_date", "quantity < 0", "sequence_no"],
        latest={
            "sale": "CASE WHEN quantity > 0 THEN struct(sequence_no, invoice_cm_date, quantity) END"
        },
    )
    candidate_matches = with_latest_sale.filter("quantity < 0").selectExpr(
        "sequence_no",
        "CASE WHEN sale IS NULL THEN 0 WHEN scope IS NULL THEN 1 ELSE 2 END AS strength",
        "sale.sequence_no AS sale_sequence_no",
        "datediff(CAST(invoice_cm_date AS DATE), CAST(sale.invoice_cm_date AS DATE)) AS days_between",
        "-quantity > sale.quantity AS exceeds_sale",
    )
    return candidate_matches.groupBy("sequence_no").agg(
        F.expr(
            "array('none', 'latest_sale', 'same_order')[max(strength)] AS match_kind"
        ),
        *(
            F.max_by(name, "strength").alias(name)
            for name in ("sale_sequence_no", "days_between", "exceeds_sale")
        ),
    )


def allocate_fifo(feed: DataFrame, settings: Settings) -> DataFrame:
    """Allocate returned units to sales in FIFO order. Excess units have a null ``sale_sequence_no``.

    For each customer and item, sales and returns form two series of consecutive cumulative-unit intervals.
    An allocation is the overlap between a return and a sale. Every overlap begins at the start of an interval,
    and any excess is detected at the end of a return, so a single sweep over those endpoints is sufficient.
    """
    intervals = materialize(
        _cumulative_unit_intervals(_get_item_movements(feed, settings))
    )
    endpoints = intervals.withColumn(
        "at_start", F.expr("explode(if(is_return, array(true, false), array(true)))")
    )
    with_latest_intervals = with_running_totals(
        endpoints,
        group=_ITEM_CUSTOMER_KEY,
        order=["if(at_start, start, stop)", "at_start", "is_return"],
        latest={
            "sale": "CASE WHEN NOT is_return THEN struct(sequence_no, stop) END",
            "credit": "CASE WHEN is_return THEN struct(sequence_no, stop) END",
        },
    )
    overlap = "least(coalesce(sale.stop, 0), credit.stop) - start"
    excess = "stop - greatest(start, sale.stop)"
    allocated = with_latest_intervals.filter("credit IS NOT NULL").selectExpr(
        "credit.sequence_no AS return_sequence_no",
        "CASE WHEN at_start THEN sale.sequence_no END AS sale_sequence_no",
        f"if(at_start, {overlap}, {excess}) AS units",
    )
    return allocated.filter("units > 0").withColumn(
        "units", F.col("units").cast(QUANTITY)
    )


def _cumulative_unit_intervals(movements: DataFrame) -> DataFrame:
    """Compute ``start`` and ``stop`` in cumulative units for each return and each sale that overlaps a return."""
    # Sort returns first, so the running ``returned`` sum on every sale row is the total units returned.
    cumulative = with_running_totals(
        movements,
        group=_ITEM_CUSTOMER_KEY,
        order=["quantity > 0", *nulls_last("invoice_cm_date"), "sequence_no"],
        sums={"sold": "greatest(quantity, 0)", "returned": "greatest(-quantity, 0)"},
    )
    return cumulative.filter(
        all_not_null(*_ITEM_CUSTOMER_KEY)
        & F.expr("quantity < 0 OR sold - quantity < returned")
    ).selectExpr(
        *_ITEM_CUSTOMER_KEY,
        "sequence_no",
        "quantity < 0 AS is_return",
        "if(is_return, returned, sold) AS stop",
        "stop - abs(quantity) AS start",
    )


def _get_item_movements(feed: DataFrame, settings: Settings) -> DataFrame:
    normalized = normalize_feed_items(
        with_customer(feed.filter("quantity <> 0")), settings
    )
    return normalized.select(
        *_ITEM_CUSTOMER_KEY,
        "cust_po_number",
        "invoice_cm_date",
        "sequence_no",
        "quantity",
    )
