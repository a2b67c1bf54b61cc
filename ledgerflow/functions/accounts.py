"""Expressions for ledger accounts (ten positional string segments) and transaction type routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import Route, Settings

SEGMENTS = tuple(f"segment{n}" for n in range(1, 11))

# Company, natural account and revenue stream come from the transaction type, the rest from the item.
TYPE_SEGMENTS = ("segment1", "segment2", "segment9")
ITEM_SEGMENTS = tuple(segment for segment in SEGMENTS if segment not in TYPE_SEGMENTS)

ITEM_FORMAT = "segment5"
REVENUE_STREAM = "segment9"
BUSINESS_LINE = "segment10"


def account_code() -> Column:
    """Concatenate the ten segments with hyphens, treating null segments as empty strings."""
    return F.concat_ws(
        "-", *(F.expr(f"coalesce({segment}, '')") for segment in SEGMENTS)
    )


def trx_type_for_route(route: Route, is_invoice: Column) -> Column:
    return (
        F.when(is_invoice, route.invoice_type).otherwise(route.credit_type).cast("long")
    )


def routed_trx_type(is_invoice: Column, settings: Settings) -> Column:
    """Return the transaction type ID for the row's business line, falling back to the default route."""
    trx_type = trx_type_for_route(settings.default_route, is_invoice)
    for business_line, route in settings.routes.items():
        trx_type = F.when(
            F.col(BUSINESS_LINE) == business_line, trx_type_for_route(route, is_invoice)
        ).otherwise(trx_type)
    return trx_type
