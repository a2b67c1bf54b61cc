"""Exact aggregates and arithmetic helpers. Sums ignore nulls and return zero for empty or all-null input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col_name: str, where: str = "true") -> Column:
    """Sum a column over the rows that match the SQL predicate ``where``."""
    return F.expr(f"coalesce(sum(CASE WHEN {where} THEN `{col_name}` END), 0)")


def positive_total(col_name: str) -> Column:
    return total(col_name, where=f"`{col_name}` > 0")


def negative_total(col_name: str) -> Column:
    """Sum the absolute values of the negative entries."""
    return F.abs(total(col_name, where=f"`{col_name}` < 0"))


def absolute_total(col_name: str) -> Column:
    return F.expr(f"coalesce(sum(abs(`{col_name}`)), 0)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null when the denominator is zero."""
    return F.expr(f"try_divide(double(`{numerator}`), double(`{denominator}`))")


def deterministic_sum(sql_expr: str) -> Column:
    """Sum a floating-point SQL expression as a decimal so that the result is independent of row order."""
    return F.expr(f"double(coalesce(sum(CAST({sql_expr} AS DECIMAL(28,9))), 0))")


def argmax_label(scores_col: str, labels: Iterable[str]) -> Column:
    """Return the label at the index of the array column's maximum. Ties resolve to the first index."""
    return F.element_at(
        F.lit(list(labels)),
        F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
    )
