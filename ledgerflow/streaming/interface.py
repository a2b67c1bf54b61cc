"""Streaming jobs that monitor invoice lines and distributions before the receivables import consumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.config import DEFAULTS, Settings
from ledgerflow.functions.accounts import account_code
from ledgerflow.functions.amounts import negative_total, positive_total, total
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators.lookup import (
    join_many_to_many,
    join_skewed,
    filter_to_key_range,
)
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.schemas import CONTEXT, GROUP_KEY, LINE_KEY
from ledgerflow.sources.scratch import materialize
from ledgerflow.streaming.batches import add_stored_totals, publish_batches, upsert

BALANCES = "account_balances"
MIXED_INVOICES = "mixed_invoice_alerts"
SEEN_GROUPS = "invoice_groups"
PAIRS = "paired_entries"
SEEN_LINES = "pairing_lines"
SEEN_DISTRIBUTIONS = "pairing_distributions"


def keep_balances(
    distributions: DataFrame, books: Books, interval: str | None = None
) -> StreamingQuery:
    """Maintain running debits, credits and balances by ledger account and account class."""
    keys = ("account", "account_class")

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_totals = batch_df.groupBy(*keys).agg(
            F.count("*").alias("entry_count"),
            negative_total("amount").alias("debit"),
            positive_total("amount").alias("credit"),
            total("amount").alias("balance"),
        )
        draft.replace(
            BALANCES, add_stored_totals(draft.base, BALANCES, batch_totals, keys)
        )

    entries = distributions.select(
        account_code().alias("account"), "account_class", "amount"
    )
    return publish_batches(entries, books, BALANCES, write_batch, interval)


def watch_mixed_invoices(
    lines: DataFrame,
    books: Books,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain an alert for each invoice number seen with more than one group key.

    Each (invoice number, group key) pair is stored once, and only invoices with a new group are re-aggregated.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        distinct_df = materialize(batch_df.distinct())
        seen_df = (
            filter_to_key_range(draft.base.read(SEEN_GROUPS), distinct_df, "trx_number")
            if draft.base.has(SEEN_GROUPS)
            else None
        )
        groups = draft.append(
            SEEN_GROUPS,
            distinct_df if seen_df is None else distinct_df.subtract(seen_df),
        )
        if seen_df is not None:
            groups = groups.union(
                join_skewed(
                    seen_df,
                    groups.select("trx_number").distinct(),
                    ["trx_number"],
                    "semi",
                )
            )
        invoices = groups.groupBy("trx_number").agg(
            F.count("*").alias("group_count"),
            F.bool_or(F.isnull(GROUP_KEY)).alias("has_null_group"),
            F.min(GROUP_KEY).alias("first_group"),
            F.max(GROUP_KEY).alias("last_group"),
        )
        upsert(
            draft, MIXED_INVOICES, invoices.filter("group_count > 1"), ["trx_number"]
        )

    posted_lines = lines.filter(
        (F.col(CONTEXT) == settings.interface.context) & F.isnotnull("trx_number")
    )
    return publish_batches(
        posted_lines.select("trx_number", GROUP_KEY),
        books,
        MIXED_INVOICES,
        write_batch,
        interval,
    )


def pair_entries(
    lines: DataFrame,
    distributions: DataFrame,
    books: Books,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Join lines to their revenue distributions, appending each pair once when both sides have arrived.

    A match can arrive arbitrarily late, so both sides are retained indefinitely. They are stored in tables
    instead of stream-stream join state, because tables scale with storage and a batch join can split a hot key.
    """
    left = lines.selectExpr(*LINE_KEY, "trx_number", "gl_date", "amount AS line_amount")
    right = distributions.filter(
        F.col("account_class") == settings.interface.account_class
    ).select(
        *LINE_KEY,
        "dist_percent",
        F.col("amount").alias("distribution_amount"),
        account_code().alias("account"),
    )
    combined_df = left.unionByName(right, allowMissingColumns=True).filter(
        all_not_null(*LINE_KEY)
    )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_lines, new_distributions = run_concurrently(
            books.spark,
            lambda: draft.append(
                SEEN_LINES, batch_df.filter("account IS NULL").select(left.columns)
            ),
            lambda: draft.append(
                SEEN_DISTRIBUTIONS,
                batch_df.filter("account IS NOT NULL").select(right.columns),
            ),
        )
        if draft.base.has(SEEN_LINES):
            old_lines = filter_to_key_range(
                draft.base.read(SEEN_LINES), new_distributions, GROUP_KEY
            )
            old_distributions = filter_to_key_range(
                draft.base.read(SEEN_DISTRIBUTIONS), new_lines, GROUP_KEY
            )
            pairs = join_many_to_many(
                new_lines, new_distributions.union(old_distributions), LINE_KEY
            )
            pairs = pairs.union(
                join_many_to_many(old_lines, new_distributions, LINE_KEY)
            )
        else:
            pairs = join_many_to_many(new_lines, new_distributions, LINE_KEY)
        draft.append(PAIRS, pairs)

    return publish_batches(combined_df, books, PAIRS, write_batch, interval)
