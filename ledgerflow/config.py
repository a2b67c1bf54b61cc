"""Configuration for the posting job. Defaults match the production feed."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

# Values of ``sales_feed.process_flag``.
PENDING = "I"
DONE = "Y"
REJECTED = "E"

# Values of ``trx_types.type_class`` that the posting job distinguishes.
INVOICE_CLASS = "INV"
CREDIT_CLASS = "CM"

# Fixed defaults for row timestamps and age calculations, so that queries are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 1, 1)
DEFAULT_AS_OF = date(2024, 1, 1)


@dataclass(frozen=True)
class ItemCodeRule:
    """Rule for normalizing source system item codes to catalog codes."""

    # Packaging suffixes that the source system appends to a code.
    suffixes: tuple[str, ...] = (
        "LIT",
        "WMU",
        "BST",
        "CC1",
        "KM1",
        "KM3",
        "KM4",
        "KM5",
        "HQC",
        "SM1",
        "BJS",
        "HPR",
    )
    # If a code has no suffix and starts with ``prefix``, its first ``prefix_drop`` characters are stripped.
    prefix: str = "MD"
    prefix_drop: int = 1


@dataclass(frozen=True)
class Route:
    """Transaction type IDs for invoice-class documents and for all other documents."""

    invoice_type: int
    credit_type: int


@dataclass(frozen=True)
class RevenueShareRule:
    """Rule for billing items with a given format and rights code to a partner's account."""

    item_format: str = "1210"
    rights: str = "550"
    account_number: str = "95463"
    route: Route = Route(1146, 1218)


@dataclass(frozen=True)
class Messages:
    """Rejection reasons written to ``error_msg``. Messages that start with a hyphen can be concatenated."""

    unmapped_type: str = "-Unmapped Trx Type"
    invalid_trx_type: str = "-Invalid AR Trx Type"
    no_bill_to: str = "-Error in Getting Customer Details"
    invalid_routed_type: str = "Error in validating Trx Type"
    invalid_item: str = "Invalid Item"
    no_cost_account: str = "Error in getting Accounting Segments From Item"
    no_price: str = "-Price Not set"
    line_refused: str = "-Error in Line Insert"
    distribution_refused: str = "-Error in Distribution Insert"


@dataclass(frozen=True)
class InterfaceDefaults:
    """Fixed values that the receivables import expects on every line and distribution."""

    batch_source_name: str = "E1 Transactions"
    context: str = "E1 TRANSACTIONS"
    line_type: str = "LINE"
    uom_code: str = "EA"
    set_of_books_id: int = 2021
    org_id: int = 84
    currency_code: str = "USD"
    user_id: int = 3
    conversion_type: str = "User"
    conversion_rate: int = 1
    printing_option: str = "PRI"
    account_class: str = "REV"
    dist_percent: int = 100


@dataclass(frozen=True)
class OutputChecks:
    """Check constraints for the two interface tables, as SQL predicates on a priced line. A null result passes."""

    line: tuple[str, ...] = (
        "length(cust_po_number) <= 100",
        "length(description) <= 1000",
    )
    distribution: tuple[str, ...] = (
        f"greatest({', '.join(f'length(segment{n})' for n in range(1, 11))}) <= 100",
    )


@dataclass(frozen=True)
class Settings:
    """Settings that control how a posting run processes feed rows."""

    # Source system code of the customer whose rows are posted, and the account they are billed to.
    feed_customer: str = "000000000000222995."
    billed_account: str = "97130"
    bill_to_use: str = "BILL_TO"
    inventory_org: int = 85
    active_status: str = "Active"
    default_rights: str = "1"
    item_codes: ItemCodeRule = ItemCodeRule()

    # Transaction types by business line, which is segment 10 of the item's cost account.
    routes: Mapping[str, Route] = field(
        default_factory=lambda: {"21": Route(1150, 1122), "30": Route(1145, 1014)}
    )
    default_route: Route = Route(1143, 1013)

    interface: InterfaceDefaults = InterfaceDefaults()
    checks: OutputChecks = OutputChecks()
    messages: Messages = Messages()

    # Optional features. All are disabled by default and can be combined.
    all_customers: bool = False
    active_items_only: bool = False
    price_by_order_type: bool = False
    revenue_share: RevenueShareRule | None = None


DEFAULTS = Settings()

_SECTION_TYPES = {
    "item_codes": ItemCodeRule,
    "default_route": Route,
    "route": Route,
    "interface": InterfaceDefaults,
    "checks": OutputChecks,
    "messages": Messages,
    "revenue_share": RevenueShareRule,
}


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Missing keys use their defaults; unknown keys raise an error."""
    with open(path, "rb") as file:
        return _parse_section(Settings, tomllib.load(file))


def _parse_section(section_type: type, section: Mapping[str, Any]) -> Any:
    def parse_value(name: str, value: Any) -> Any:
        if name == "routes":
            return {
                business_line: Route(**route) for business_line, route in value.items()
            }
        if name in _SECTION_TYPES:
            return _parse_section(_SECTION_TYPES[name], value)
        return tuple(value) if isinstance(value, list) else value

    return section_type(
        **{name: parse_value(name, value) for name, value in section.items()}
    )
