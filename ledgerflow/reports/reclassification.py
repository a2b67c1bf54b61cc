"""Reclassification of posted revenue to the ledger accounts derived from current item and routing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.functions.amounts import total
from ledgerflow.functions.dates import month_start
from ledgerflow.operators.accounting import with_expected_type
from ledgerflow.operators.lookup import join_lookup, join_skewed, build_unique_lookup
from ledgerflow.sources.schemas import ATTRIBUTES
from ledgerflow.sources.scratch import materialize_all


def find_revenue_reclassifications(
    revenue: DataFrame,
    lines: DataFrame,
    cost_accounts: DataFrame,
    revenue_accounts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return distributions whose ``old_account`` differs from the expected ``new_account``, with amount and ``period``.

    A distribution is reclassified only if it matches exactly one line whose item and expected type both have an account.
    """
    line_lookup = build_unique_lookup(
        lines.select(*ATTRIBUTES, "cust_trx_type_id", "inventory_item_id", "gl_date"),
        ATTRIBUTES,
    )
    type_accounts = revenue_accounts.withColumnRenamed(
        "cust_trx_type_id", "expected_type_id"
    )
    materialized = materialize_all(
        lines=line_lookup, costs=cost_accounts, types=type_accounts
    )
    routed = with_expected_type(materialized["lines"], materialized["costs"], settings)
    expected = join_lookup(
        routed, materialized["types"], ["expected_type_id"], "inner"
    ).select(
        *ATTRIBUTES,
        month_start("gl_date").alias("period"),
        F.struct(*SEGMENTS).alias("new_account"),
    )
    posted = revenue.filter("amount IS NOT NULL").select(
        *ATTRIBUTES, "amount", F.struct(*SEGMENTS).alias("old_account")
    )
    return join_skewed(posted, expected, ATTRIBUTES, "inner").filter(
        "old_account IS DISTINCT FROM new_account"
    )


def build_reclassification_journal(reclassifications: DataFrame) -> DataFrame:
    """Sum the amounts reclassified out of and into each account per period. Each period's adjustments net to zero."""
    entries = reclassifications.selectExpr(
        "period",
        "amount",
        "stack(2, old_account, false, new_account, true) AS (account, enters)",
    ).withColumn("signed", F.expr("if(enters, amount, -amount)"))
    journal = entries.select("*", "account.*").groupBy("period", *SEGMENTS)
    return journal.agg(
        F.count("*").alias("move_count"),
        total("amount", where="NOT enters").alias("moved_out"),
        total("amount", where="enters").alias("moved_in"),
        total("signed").alias("adjustment"),
    )
