"""Posted revenue by ledger account, by transaction type and by distribution rights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import RevenueShareRule, Settings
from ledgerflow.functions.accounts import ITEM_FORMAT, account_code
from ledgerflow.functions.amounts import negative_total, positive_total, total
from ledgerflow.functions.dates import as_date, month_start
from ledgerflow.operators.accounting import is_revenue_share, item_cost_segments
from ledgerflow.operators.items import with_item_rights
from ledgerflow.operators.lookup import join_skewed, lookup_exactly_one
from ledgerflow.sources.schemas import CONTEXT, LINE_KEY


def build_journal(revenue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return debits, credits and the running balance per account and month of the line's GL date."""
    periods = lines.groupBy(*LINE_KEY).agg(
        F.min(month_start("gl_date")).alias("period")
    )
    entries = join_skewed(
        revenue.select(*LINE_KEY, account_code().alias("account"), "amount"),
        periods,
        LINE_KEY,
    )
    monthly_totals = entries.groupBy("account", "period").agg(
        F.count("*").alias("entry_count"),
        negative_total("amount").alias("debit"),
        positive_total("amount").alias("credit"),
        total("amount").alias("movement"),
    )
    # Each window partition has one row per month, regardless of the account's entry count.
    account_window = Window.partitionBy("account").orderBy(F.asc_nulls_last("period"))
    return monthly_totals.withColumn(
        "balance", F.sum("movement").over(account_window)
    ).drop("movement")


def rollup(lines: DataFrame, trx_types: DataFrame) -> DataFrame:
    """Aggregate revenue by month, class and type, with subtotals. ``depth`` is the number of grouping columns."""
    # Pre-aggregate lines to invoices, so only invoice rows are replicated across the four rollup levels.
    invoices = lines.groupBy(
        month_start("gl_date").alias("period"),
        "cust_trx_type_id",
        CONTEXT,
        "trx_number",
    ).agg(
        F.count("*").alias("line_count"),
        positive_total("amount").alias("billed"),
        negative_total("amount").alias("credited"),
        total("amount").alias("net"),
    )
    with_class = lookup_exactly_one(
        invoices,
        trx_types.select("cust_trx_type_id", "type_class"),
        ["cust_trx_type_id"],
    )
    rollup_cols = ("period", "type_class", "cust_trx_type_id")
    # Append a row of nulls so that empty input still produces a grand total. It does not affect any sum.
    padded = with_class.unionByName(
        lines.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
    )
    totals = padded.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        total("line_count").alias("line_count"),
        F.expr(f"count(DISTINCT coalesce({CONTEXT}, ''), trx_number) AS invoice_count"),
        *(total(name).alias(name) for name in ("billed", "credited", "net")),
    )
    report_rows = totals.filter("line_count > 0 OR depth = 0")
    return report_rows.select(
        "depth",
        *rollup_cols,
        "line_count",
        "invoice_count",
        "billed",
        "credited",
        "net",
    )


def aggregate_by_rights(
    lines: DataFrame,
    item_rights: DataFrame,
    cost_accounts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate quarterly revenue by rights code and item format, flagging rows covered by the revenue-share rule."""
    item_totals = lines.groupBy(
        F.trunc(as_date("gl_date"), "quarter").alias("quarter_start"),
        "inventory_item_id",
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )
    enriched = item_cost_segments(
        with_item_rights(item_totals, item_rights, settings), cost_accounts
    )
    revenue_share_flag = is_revenue_share(settings.revenue_share or RevenueShareRule())
    return enriched.groupBy(
        "quarter_start",
        "rights",
        ITEM_FORMAT,
        revenue_share_flag.alias("revenue_share"),
    ).agg(
        total("line_count").alias("line_count"),
        F.count("inventory_item_id").alias("item_count"),
        total("quantity").cast("decimal(28,4)").alias("quantity"),
        total("amount").alias("amount"),
    )


def estimate_amount_quantiles(lines: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of the absolute amount per type and month. Relative rank error is at most 1/``accuracy``."""
    abs_amounts = lines.filter("amount IS NOT NULL").withColumn("size", F.abs("amount"))
    stats = abs_amounts.groupBy(
        "cust_trx_type_id", month_start("gl_date").alias("period")
    ).agg(
        F.count("*").alias("line_count"),
        F.max("size").alias("max_amount"),
        F.percentile_approx(
            F.col("size").cast("double"), [0.5, 0.9, 0.99], accuracy
        ).alias("quantiles"),
    )
    return stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )
