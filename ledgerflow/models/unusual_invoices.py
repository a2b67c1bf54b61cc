"""Rank invoices by their deviation from the customer's baseline.

The measures cover size, item mix, prices, posting delay and unbooked revenue. A customer's baseline is
the mean and variance of each measure over its other invoices, smoothed towards the global statistics,
so a customer with few invoices is scored mostly against the global baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import argmax_label, deterministic_sum, total
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.lookup import HotKeys, join_lookup, join_skewed
from ledgerflow.operators.ordering import nulls_last, with_running_totals
from ledgerflow.sources.schemas import BILLED_CUSTOMER, CONTEXT, LINE_KEY
from ledgerflow.sources.scratch import materialize

INVOICE = ("cust_account_id", CONTEXT, "trx_number")

# Minimum standard deviation per measure, so tiny differences among otherwise identical invoices do not
# score as outliers. All measures except the unbooked share are on a logarithmic scale.
MEASURES = {
    "line_count": 0.1,
    "amount": 0.1,
    "item_mix": 0.1,
    "price": 0.05,
    "posting_delay": 0.1,
    "unbooked_share": 0.25,
}
# For all other measures, only high values are anomalous.
TWO_SIDED_MEASURES = ("amount", "posting_delay")

# Pseudo-count of invoices given to the global baseline when smoothing a customer's statistics.
PRIOR_INVOICES = 10


def with_line_baselines(lines: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return invoice lines with their ``booked`` revenue and the customer's purchase statistics for the item."""
    invoice_lines = lines.filter(
        all_not_null(BILLED_CUSTOMER, "trx_number")
    ).selectExpr(
        f"{BILLED_CUSTOMER} AS cust_account_id",
        *LINE_KEY,
        "trx_number",
        "inventory_item_id",
        "amount",
        "log1p(abs(unit_selling_price)) AS log_price",
        "datediff(CAST(creation_date AS DATE), CAST(trx_date AS DATE)) AS delay",
    )
    purchase_stats = invoice_lines.groupBy("cust_account_id", "inventory_item_id").agg(
        F.count("*").alias("purchases"),
        F.try_divide(deterministic_sum("log_price"), F.count("log_price")).alias(
            "usual_log_price"
        ),
    )
    booked_revenue = revenue.groupBy(*LINE_KEY).agg(F.sum("amount").alias("booked"))
    # Lines with a null key column cannot match a distribution, so they bypass the join.
    has_key = all_not_null(*LINE_KEY)
    stats_key = ["inventory_item_id", "cust_account_id"]
    keyed_lines = join_skewed(invoice_lines.filter(has_key), booked_revenue, LINE_KEY)
    with_revenue = keyed_lines.unionByName(
        invoice_lines.filter(~has_key), allowMissingColumns=True
    )
    return join_lookup(
        with_revenue,
        purchase_stats,
        stats_key,
        nulls_match=True,
        hot=HotKeys.find(invoice_lines, stats_key, purchase_stats),
    )


def compute_invoice_measures(lines: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return one row per customer and invoice, with its totals and an ``x_<name>`` column per measure."""
    unbooked_amount = F.expr(
        "sum(CASE WHEN booked = amount THEN 0 ELSE abs(amount) END)"
    )
    return (
        with_line_baselines(lines, revenue)
        .groupBy(*INVOICE)
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("amount"),
            F.expr("ln(count(*)) AS x_line_count"),
            F.expr("log1p(coalesce(sum(abs(amount)), 0)) AS x_amount"),
            (-deterministic_sum("ln(purchases)") / F.count("*")).alias("x_item_mix"),
            F.expr("coalesce(max(abs(log_price - usual_log_price)), 0) AS x_price"),
            F.expr("asinh(avg(delay)) AS x_posting_delay"),
            F.try_divide(unbooked_amount, F.sum(F.abs("amount")))
            .cast("double")
            .alias("x_unbooked_share"),
        )
    )


def rank_invoices(invoices: DataFrame) -> DataFrame:
    """Rank ``compute_invoice_measures`` output, adding ``score`` (in standard deviations), ``main_reason`` and ``review_rank``."""
    invoices = materialize(invoices)
    moments = [
        moment
        for measure in MEASURES
        for moment in (
            F.count(f"x_{measure}").alias(f"n_{measure}"),
            deterministic_sum(f"x_{measure}").alias(f"sum_{measure}"),
            deterministic_sum(f"x_{measure} * x_{measure}").alias(f"squares_{measure}"),
        )
    ]
    global_stats = invoices.agg(*moments).first()
    with_customer_stats = join_skewed(
        invoices, invoices.groupBy("cust_account_id").agg(*moments), ["cust_account_id"]
    )
    z_scores = F.array(*(_z_score(measure, global_stats) for measure in MEASURES))
    scored = with_customer_stats.withColumn("deviations", z_scores).select(
        *INVOICE,
        "line_count",
        "amount",
        F.expr(
            "round(sqrt(aggregate(deviations, 0D, (sum, z) -> sum + z * z)), 6) AS score"
        ),
        argmax_label("deviations", MEASURES).alias("main_reason"),
    )
    sort_keys = ["-score", "cust_account_id", "trx_number", *nulls_last(CONTEXT)]
    return with_running_totals(
        materialize(scored), order=sort_keys, rank_as="review_rank"
    )


def _z_score(measure: str, global_stats: Row) -> Column:
    """Return the measure's non-negative z-score against the customer's other invoices, or 0 if unknown."""
    value = F.col(f"x_{measure}")
    global_count = max(global_stats[f"n_{measure}"], 1)

    def leave_one_out_moment(moment: str, excluded_value: Column) -> Column:
        prior = PRIOR_INVOICES * global_stats[f"{moment}_{measure}"] / global_count
        return (F.col(f"{moment}_{measure}") - excluded_value + prior) / (
            F.col(f"n_{measure}") + (PRIOR_INVOICES - 1)
        )

    mean = leave_one_out_moment("sum", value)
    variance = F.greatest(
        leave_one_out_moment("squares", value * value) - mean * mean,
        F.lit(MEASURES[measure] ** 2),
    )
    z_score = (value - mean) / F.sqrt(variance)
    return F.greatest(
        F.abs(z_score) if measure in TWO_SIDED_MEASURES else z_score, F.lit(0.0)
    )
