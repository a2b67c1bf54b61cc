"""Validate each line independently, so that a document can be partially posted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DONE, REJECTED, Settings
from ledgerflow.functions.text import concat_failure_reasons


def validate_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Set ``error_msg`` to the message for the line's first failed lookup, or null if none failed."""
    messages = settings.messages
    error = (
        F.when(F.expr("NOT has_revenue_account"), messages.invalid_routed_type)
        .when(F.isnull("inventory_item_id"), messages.invalid_item)
        .when(F.expr("NOT has_cost_account"), messages.no_cost_account)
    )
    if settings.revenue_share:
        error = error.when(F.col("lacks_partner"), messages.no_bill_to)
    return lines.withColumn("error_msg", error)


def require_price(lines: DataFrame, settings: Settings) -> DataFrame:
    """Reject otherwise valid lines that have no price."""
    return _reject(lines, F.when(F.isnull("price"), settings.messages.no_price))


def quarantine_unwritable(lines: DataFrame, settings: Settings) -> DataFrame:
    """Reject lines that violate either interface table's constraints, so no entry is written to only one of them."""
    failure_reasons = concat_failure_reasons(
        (_violates_any(settings.checks.line), settings.messages.line_refused),
        (
            _violates_any(settings.checks.distribution),
            settings.messages.distribution_refused,
        ),
    )
    return _reject(lines, failure_reasons)


def settle_lines(lines: DataFrame) -> DataFrame:
    """Set each line's final ``process_flag`` and null out the price of rejected lines."""
    is_accepted = F.isnull("error_msg")
    return lines.withColumns(
        {
            "process_flag": F.when(is_accepted, DONE).otherwise(REJECTED),
            "price": F.when(is_accepted, F.col("price")),
        }
    )


def _reject(lines: DataFrame, reason: Column) -> DataFrame:
    # Use a separate column so that code for the reason's common subexpressions is generated only once.
    checked = lines.withColumn("_reason", reason)
    return checked.withColumn("error_msg", F.coalesce("error_msg", "_reason")).drop(
        "_reason"
    )


def _violates_any(conditions: tuple[str, ...]) -> Column:
    return F.expr(
        " OR ".join(f"NOT ({condition})" for condition in conditions) or "false"
    )
