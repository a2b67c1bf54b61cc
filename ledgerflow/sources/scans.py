"""Filtered reads of the large input tables, with predicates pushed down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.config import PENDING, Settings
from ledgerflow.functions.status import is_in_scope_customer
from ledgerflow.sources.books import Books
from ledgerflow.sources.schemas import DISTRIBUTIONS, FEED, LINES


def scan_pending(books: Books, settings: Settings) -> DataFrame:
    """Return the pending feed rows that the next posting run will process."""
    return books.scan(FEED, process_flag=PENDING).filter(is_in_scope_customer(settings))


def scan_posted(books: Books, settings: Settings) -> DataFrame:
    """Return invoice lines written by posting runs, excluding those from other systems."""
    return books.scan(LINES, interface_line_context=settings.interface.context)


def scan_revenue(books: Books, settings: Settings) -> DataFrame:
    """Return revenue distributions from all source systems."""
    return books.scan(DISTRIBUTIONS, account_class=settings.interface.account_class)


def scan_posted_revenue(books: Books, settings: Settings) -> DataFrame:
    """Return revenue distributions written by posting runs."""
    interface = settings.interface
    return books.scan(
        DISTRIBUTIONS,
        interface_line_context=interface.context,
        account_class=interface.account_class,
    )


def scan_catalog(books: Books, settings: Settings) -> DataFrame:
    """Return the inventory organization's catalog items of any status, with ``segment1`` renamed to ``item_code``."""
    catalog_df = books.scan("catalog_items", organization_id=settings.inventory_org)
    return catalog_df.withColumnRenamed("segment1", "item_code")


def scan_general_prices(books: Books, settings: Settings) -> DataFrame:
    """Return the billed account's prices that apply to all order types, as ``item_code`` and ``price``."""
    prices_df = books.scan("price_list", account_number=settings.billed_account)
    return prices_df.filter("order_type IS NULL").select("item_code", "price")
