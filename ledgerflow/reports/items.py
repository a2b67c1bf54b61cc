"""Item reports: revenue rankings, ABC classification and price history."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import positive_total, total
from ledgerflow.functions.dates import as_date, month_start
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.ordering import with_running_totals
from ledgerflow.sources.schemas import BILLED_CUSTOMER
from ledgerflow.sources.scratch import materialize

# An item qualifies for a class if the cumulative revenue share of higher-ranked items is below its threshold.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def rank_monthly_top_items(lines: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` items by net amount, with their rank among all items in the previous month."""
    monthly_sales = (
        lines.filter(all_not_null("gl_date", "inventory_item_id"))
        .groupBy(month_start("gl_date").alias("period"), "inventory_item_id")
        .agg(total("quantity").alias("quantity"), total("amount").alias("amount"))
    )
    ranked = with_running_totals(
        materialize(monthly_sales),
        group=["period"],
        order=["-amount", "inventory_item_id"],
        rank_as="item_rank",
    )
    item_window = Window.partitionBy("inventory_item_id").orderBy("period")
    sold_last_month = F.lag("period").over(item_window) == F.add_months("period", -1)
    with_previous_rank = ranked.withColumn(
        "previous_rank", F.when(sold_last_month, F.lag("item_rank").over(item_window))
    )
    top_items = with_previous_rank.filter(F.col("item_rank") <= top_n)
    return top_items.select(
        "period",
        "inventory_item_id",
        "item_rank",
        "quantity",
        "amount",
        "previous_rank",
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Return each item's rank by net amount, cumulative share of all positive amounts, and ABC class."""
    item_totals = materialize(
        lines.filter("inventory_item_id IS NOT NULL")
        .groupBy("inventory_item_id")
        .agg(total("amount").alias("amount"))
    )
    total_revenue = item_totals.agg(positive_total("amount")).first()[0]
    ranked = with_running_totals(
        item_totals,
        order=["-amount", "inventory_item_id"],
        rank_as="items_above",
        sums={"amount_above": "amount"},
        include_current=False,
    )
    has_revenue = F.col("amount") > 0
    abc_class = (
        F.when(
            has_revenue
            & (F.col("amount_above") < _share_threshold(total_revenue, CLASS_A_SHARE)),
            "A",
        )
        .when(
            has_revenue
            & (F.col("amount_above") < _share_threshold(total_revenue, CLASS_B_SHARE)),
            "B",
        )
        .otherwise("C")
    )
    cumulative_amount = F.expr(
        "double(CAST(amount_above AS DECIMAL(37,10)) + CAST(amount AS DECIMAL(37,10)))"
    )
    return ranked.select(
        "inventory_item_id",
        "amount",
        F.expr("items_above + 1 AS item_rank"),
        F.when(has_revenue, cumulative_amount / float(total_revenue)).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Return the validity period of each price per customer and item, using the highest price on each day."""
    key_cols = ("cust_account_id", "inventory_item_id")
    daily_prices = (
        lines.filter(
            all_not_null(
                BILLED_CUSTOMER,
                "inventory_item_id",
                "creation_date",
                "unit_selling_price",
            )
        )
        .withColumnRenamed(BILLED_CUSTOMER, "cust_account_id")
        .groupBy(*key_cols, as_date("creation_date").alias("day"))
        .agg(
            F.max("unit_selling_price").alias("price"), F.count("*").alias("line_count")
        )
    )
    # Each window partition has at most one row per day, regardless of the line count for that customer and item.
    daily_window = Window.partitionBy(*key_cols).orderBy("day")
    changes = daily_prices.withColumn(
        "changed", ~F.col("price").eqNullSafe(F.lag("price").over(daily_window))
    )
    periods = (
        changes.withColumn("period", F.count_if("changed").over(daily_window))
        .groupBy(*key_cols, "period", "price")
        .agg(F.min("day").alias("valid_from"), F.sum("line_count").alias("line_count"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*key_cols).orderBy("period")
    )
    return periods.select(
        *key_cols, "valid_from", valid_to.alias("valid_to"), "price", "line_count"
    )


def _share_threshold(amount: Decimal, share: Decimal) -> Column:
    """Return ``amount * share`` rounded up to the decimal scale of amounts, so that ``<`` comparisons stay exact."""
    with localcontext(prec=60):
        return F.lit((amount * share).quantize(Decimal("1e-10"), ROUND_CEILING))
