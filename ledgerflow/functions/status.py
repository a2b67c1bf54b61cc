"""Null-safe predicates on feed rows. They never evaluate to null, so they are safe to negate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import PENDING, Settings
from ledgerflow.functions.text import all_not_null, trim_to_null


def is_in_scope_customer(settings: Settings) -> Column:
    """Check whether the row's customer is in scope for the posting job."""
    customer = trim_to_null("customer_number")
    return (
        customer.isNotNull()
        if settings.all_customers
        else customer.eqNullSafe(settings.feed_customer)
    )


def has_status(flag: str, settings: Settings) -> Column:
    """Check whether ``process_flag`` exactly matches ``flag`` and the row's customer is in scope."""
    return F.col("process_flag").eqNullSafe(flag) & is_in_scope_customer(settings)


def is_billable() -> Column:
    """Check whether the quantity is nonzero. Null and negative quantities are billable."""
    return F.expr("quantity IS DISTINCT FROM 0")


def has_document() -> Column:
    return all_not_null("invoice_cm_number", "invoice_cm_type_description")


def is_stuck_pending() -> Column:
    """Check whether the row is pending but can be neither closed nor posted."""
    return F.col("process_flag").eqNullSafe(PENDING) & is_billable() & ~has_document()
