"""Document-level and line-level posting rules, backed by master data lookups.

Master tables are first materialized with one row per lookup key. All item-level attributes are
resolved at that point, so feed rows are joined to the catalog only once, and Spark knows each
lookup's actual size when it chooses between a broadcast join and a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.text import is_true
from ledgerflow.operators import (
    accounting,
    customers,
    headers,
    items,
    pricing,
    validation,
)
from ledgerflow.operators.lookup import HotKeys
from ledgerflow.operators.pricing import PricingRule
from ledgerflow.sources.books import Books
from ledgerflow.sources.scans import scan_catalog
from ledgerflow.sources.scratch import COMPACT_CODEC, materialize, materialize_all


@dataclass(frozen=True)
class DocumentRules:
    """Header validation rules that determine whether a document can be posted."""

    settings: Settings
    document_types: DataFrame
    billing: DataFrame

    @classmethod
    def load(cls, books: Books, settings: Settings) -> DocumentRules:
        return cls(
            settings,
            **materialize_all(
                document_types=document_types(books),
                billing=_load_customer_billing(books, settings),
            ),
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Add the document's details and ``header_error`` to headers or to open feed rows."""
        return headers.validate_headers(
            df, self.document_types, self.billing, self.settings.messages
        )


@dataclass(frozen=True)
class LineRules:
    """Rules that resolve the item, transaction type, revenue account and price of each line of a valid document."""

    settings: Settings
    pricing_rule: PricingRule | None
    items: DataFrame
    revenue_accounts: DataFrame
    # Only set when posting for all customers. Prices for the billed and partner accounts are in ``items``.
    prices: DataFrame | None = None
    partner_bill_to: DataFrame | None = None
    hot_items: HotKeys | None = None

    @classmethod
    def load(
        cls, books: Books, settings: Settings, pricing_rule: PricingRule | None = None
    ) -> LineRules:
        """Build and materialize the lookups. If given, ``pricing_rule`` replaces the price list."""
        revenue_share = settings.revenue_share
        item_lookups = {"items": _load_items(books, settings)}
        if pricing_rule is None:
            prices = _load_prices(
                books, settings, account_number=_get_configured_accounts(settings)
            )
            if revenue_share or settings.all_customers or settings.price_by_order_type:
                item_lookups["items"] = pricing.attach_item_prices(
                    item_lookups["items"], prices
                )
            else:
                item_lookups["items"] = pricing.price_lines(
                    item_lookups["items"], prices.drop("account_number")
                )
            if settings.all_customers:
                item_lookups["prices"] = items.normalize_catalog_items(
                    _load_prices(books, settings).filter(
                        ~_is_configured_account(settings)
                    )
                )
        account_lookups = {
            "revenue_accounts": accounting.revenue_accounts(load_type_accounts(books))
        }
        if revenue_share:
            account_lookups["partner_bill_to"] = _load_bill_to(
                books, settings, account_number=revenue_share.account_number
            )
        return cls(
            settings, pricing_rule, **materialize_all(**item_lookups, **account_lookups)
        )

    def for_rows(self, feed_rows: DataFrame) -> LineRules:
        """Return a copy of these rules configured to handle join skew from hot item keys in ``feed_rows``."""
        lookups = [self.items] if self.prices is None else [self.items, self.prices]
        normalized = items.normalize_feed_items(feed_rows, self.settings)
        return replace(self, hot_items=HotKeys.find(normalized, ["item_key"], *lookups))

    def route(self, lines: DataFrame) -> DataFrame:
        """Add the item, routed transaction type, ten account segments and first ``error_msg`` from those steps."""
        settings = self.settings
        lines = items.match_items(
            items.normalize_feed_items(lines, settings), self.items, self.hot_items
        )
        lines = accounting.route_trx_type(
            lines.fillna({"has_cost_account": False}), settings
        )
        if settings.revenue_share:
            lines = accounting.apply_rights_override(
                lines, self.partner_bill_to, settings.revenue_share
            )
        return (
            lines.transform(customers.clear_credit_terms)
            .transform(accounting.revalidate_trx_type, self.revenue_accounts)
            .transform(validation.validate_lines, settings)
        )

    def judge(self, lines: DataFrame) -> DataFrame:
        """Route, price and validate the lines, setting the final process flag, error message and amount."""
        lines = self.route(lines)
        if self.pricing_rule:
            lines = pricing.price_by_rule(
                materialize(lines, COMPACT_CODEC), self.pricing_rule
            )
        elif self.prices is not None:
            is_configured = _is_configured_account(self.settings)
            other_lines = pricing.price_lines(
                lines.filter(~is_configured).drop("listed"), self.prices, self.hot_items
            )
            lines = pricing.select_attached_price(
                lines.filter(is_configured)
            ).unionByName(other_lines)
        elif "listed" in self.items.columns:
            lines = pricing.select_attached_price(lines)
        return (
            lines.transform(validation.require_price, self.settings)
            .transform(validation.quarantine_unwritable, self.settings)
            .transform(validation.settle_lines)
            .transform(pricing.extend_amount)
        )


def load_type_accounts(books: Books) -> DataFrame:
    return accounting.join_type_accounts(
        books.scan("trx_types"), books.scan("ledger_accounts")
    )


def document_types(books: Books) -> DataFrame:
    return headers.resolve_trx_type(
        headers.map_document_type(books.scan("type_map")), load_type_accounts(books)
    )


def load_cost_accounts(books: Books, settings: Settings) -> DataFrame:
    return accounting.resolve_cost_accounts(
        scan_catalog(books, settings), books.scan("ledger_accounts")
    )


def _load_bill_to(books: Books, settings: Settings, **filters: str) -> DataFrame:
    accounts = books.scan("cust_accounts", **filters)
    site_uses = books.scan("cust_site_uses")
    terms = books.scan("payment_terms")
    return customers.select_first_bill_to(
        customers.get_bill_to_candidates(accounts, site_uses, terms, settings)
    )


def _load_customer_billing(books: Books, settings: Settings) -> DataFrame:
    filters = (
        {} if settings.all_customers else {"account_number": settings.billed_account}
    )
    return customers.resolve_customer_billing(
        books.scan("cust_accounts"), _load_bill_to(books, settings, **filters), settings
    )


def _load_items(books: Books, settings: Settings) -> DataFrame:
    catalog = scan_catalog(books, settings)
    if settings.active_items_only:
        catalog = items.active_items_only(catalog, settings)
    item_lookup = accounting.item_cost_segments(
        items.build_item_lookup(catalog), load_cost_accounts(books, settings)
    )
    if settings.revenue_share:
        item_lookup = items.with_item_rights(
            item_lookup, books.scan("item_rights"), settings
        ).drop("defaulted")
    return item_lookup


def _get_configured_accounts(settings: Settings) -> list[str]:
    revenue_share = settings.revenue_share
    return [
        settings.billed_account,
        *([revenue_share.account_number] if revenue_share else []),
    ]


def _is_configured_account(settings: Settings) -> Column:
    return is_true(F.col("account_number").isin(_get_configured_accounts(settings)))


def _load_prices(books: Books, settings: Settings, **filters: list[str]) -> DataFrame:
    price_list = books.scan("price_list", **filters)
    if settings.price_by_order_type:
        # Lines only have order types from the type map, so filtering to those leaves few prices per account and item.
        mapped_order_types = books.scan("type_map").selectExpr(
            "datamart_order_type AS order_type"
        )
        price_list = price_list.join(mapped_order_types, "order_type", "semi")
    return pricing.build_price_lookup(price_list, settings.price_by_order_type)
