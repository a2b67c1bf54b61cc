"""Split invoices whose lines span multiple transaction types, which the import does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import join_lookup
from ledgerflow.operators.numbering import NumberingResult
from ledgerflow.operators.ordering import with_running_totals
from ledgerflow.operators.sieve import join_sparse
from ledgerflow.session import run_concurrently
from ledgerflow.sources.schemas import CONTEXT, GROUP_KEY
from ledgerflow.sources.scratch import materialize


def distinct_invoice_groups(lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``trx_number`` and ``group_key``. A null key counts as a group."""
    return (
        lines.filter("trx_number IS NOT NULL")
        .selectExpr("trx_number", f"{GROUP_KEY} AS group_key")
        .distinct()
    )


def find_mixed_invoices(groups: DataFrame) -> DataFrame:
    """Return the invoice numbers with a ``group_count`` greater than one."""
    return (
        groups.groupBy("trx_number")
        .agg(F.count("*").alias("group_count"))
        .filter("group_count > 1")
    )


def allocate_split_numbers(groups: DataFrame, start: int) -> NumberingResult:
    """Assign a ``split_number`` to every group key of a mixed invoice; none keeps the original number.

    Numbers are consecutive from ``start``, ordered by the key's lowest ``mixed_number``, then by the key.
    """
    mixed_groups = join_lookup(
        groups, find_mixed_invoices(groups), ["trx_number"], "semi"
    )
    min_numbers = mixed_groups.groupBy("group_key").agg(
        F.min("trx_number").alias("mixed_number")
    )
    # Filter after materializing so that both uses of ``groups`` share one shuffle.
    keys = materialize(min_numbers).filter("group_key IS NOT NULL")
    ranked, key_count = run_concurrently(
        keys.sparkSession,
        lambda: with_running_totals(
            keys, order=["mixed_number", "group_key"], rank_as="rank"
        ),
        keys.count,
    )
    return NumberingResult(
        ranked.selectExpr(*keys.columns, f"rank + {start - 1} AS split_number"),
        start + key_count,
    )


def get_latest_splits(splits: DataFrame) -> DataFrame:
    """Deduplicate splits from multiple runs by group key, keeping the latest run's number."""
    return splits.groupBy("group_key").agg(
        *(F.max(name).alias(name) for name in ("mixed_number", "split_number"))
    )


def apply_split_numbers(lines: DataFrame, splits: DataFrame, context: str) -> DataFrame:
    """Set ``trx_number`` to the group key's split number for lines in ``context``. Other columns are unchanged.

    Numbers increase monotonically, so a split that predates a line's invoice does not affect that line.
    """
    split_numbers = splits.select(
        F.lit(context).alias(CONTEXT),
        F.col("group_key").alias(GROUP_KEY),
        "split_number",
    )
    joined = join_sparse(lines, split_numbers, [GROUP_KEY, CONTEXT])
    return joined.withColumn(
        "trx_number", F.greatest("trx_number", "split_number")
    ).drop("split_number")
