"""Forecast next month's unit sales per item using exponential smoothing on a square-root scale.

Monthly demand is intermittent: many months have no sales and a few have very large orders. Averaging square
roots dampens those outliers and approximates the median, which keeps the absolute error low.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import deterministic_sum, total
from ledgerflow.sources.scratch import materialize


def forecast_demand(
    monthly_units: DataFrame, month: date, half_life_months: float = 3.0
) -> DataFrame:
    """Forecast ``month`` from earlier months only, and include actual units for that month and the previous one."""
    age_months = F.months_between(F.lit(month.replace(day=1)), "period").cast("int")
    sales = materialize(
        monthly_units.filter("sold > 0").select(
            "inventory_item_id", "sold", age_months.alias("age")
        )
    )
    weighted_sales = sales.withColumn(
        "weight",
        F.when(F.col("age") > 0, F.pow(0.5, (F.col("age") - 1) / half_life_months)),
    )
    # Normalise over all months in which any item sold, so an item with no row for such a month counts as zero sales.
    total_weight = (
        weighted_sales.select("age", "weight")
        .distinct()
        .agg(deterministic_sum("weight"))
        .first()[0]
    )
    forecasts = weighted_sales.groupBy("inventory_item_id").agg(
        total("sold", where="age = 1").cast("decimal(28,4)").alias("previous_units"),
        total("sold", where="age = 0").cast("decimal(28,4)").alias("actual_units"),
        F.pow(
            deterministic_sum("weight * sqrt(sold)") / (total_weight or 1.0), 2
        ).alias("forecast_units"),
        F.max("age").alias("history_months"),
    )
    return forecasts.filter("history_months > 0").drop("history_months")
