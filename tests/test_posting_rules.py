"""Tests for document and line posting rules, using manually calculated expected results."""

from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerflow.config import DEFAULTS, OutputChecks, RevenueShareRule, Route
from ledgerflow.plans.preview import PostingPreview
from tests import shop
from tests.shop import feed_row
from tests.support import collect_sorted_tuples

MESSAGES = DEFAULTS.messages
REVENUE_SHARE_SETTINGS = replace(DEFAULTS, revenue_share=RevenueShareRule())


def collect_validation_results(books, *columns, settings=DEFAULTS):
    return [
        row[1:]
        for row in collect_sorted_tuples(
            PostingPreview(books, settings).judged, "sequence_no", *columns
        )
    ]


def extend_master_table(table_name, *rows):
    return {table_name: [*shop.make_master_tables()[table_name], *rows]}


@pytest.mark.parametrize(
    "tables",
    [
        {
            "cust_accounts": [
                shop.make_customer(1, "97130", shop.DEFAULT_CUSTOMER, party_id=None)
            ]
        },
        {
            "cust_accounts": [
                shop.make_customer(1, "97130", shop.DEFAULT_CUSTOMER, terms=[])
            ]
        },
        {"cust_site_uses": [shop.make_site(11, 1, "bill_to")]},
    ],
    ids=["no party", "no profile", "no bill-to site"],
)
def test_header_errors_accumulate_for_unbillable_customer(shop_books, tables):
    books = shop_books(sales_feed=[feed_row(1), feed_row(2, kind="Invoice")], **tables)
    assert collect_sorted_tuples(
        PostingPreview(books, DEFAULTS).checked, "sequence_no", "header_error"
    ) == [
        (1, "-Error in Getting Customer Details"),
        (2, "-Unmapped Trx Type-Invalid AR Trx Type-Error in Getting Customer Details"),
    ]


def test_debit_uses_credit_routing_but_keeps_payment_term(shop_books):
    kinds_and_items = [
        (kind, code)
        for kind in ("INVOICE", "CREDIT", "DEBIT")
        for code in ("CD1", "DV2", "DV3")
    ]
    rows = [
        feed_row(n, "A1", code, kind=kind)
        for n, (kind, code) in enumerate(kinds_and_items)
    ]
    assert collect_validation_results(
        shop_books(sales_feed=rows), "cust_trx_type_id", "term_id"
    ) == [
        *[(1150, 30), (1145, 30), (1143, 30)],
        *[(1122, None), (1014, None), (1013, None)],
        *[(1122, 30), (1014, 30), (1013, 30)],
    ]


def test_invalid_transaction_type_takes_precedence_over_item_and_price_errors(
    shop_books,
):
    duplicate_type = {
        "cust_trx_type_id": 1143,
        "type_name": "Another name",
        "type_class": "INV",
        "gl_id_rev": 1143,
    }
    rows = [
        feed_row(n, item_number=code)
        for n, code in enumerate(["NOPE", "DV4", "DV5", "CD1"])
    ]
    assert collect_validation_results(
        shop_books(sales_feed=rows, **extend_master_table("trx_types", duplicate_type)),
        "error_msg",
    ) == [
        *[(MESSAGES.invalid_routed_type,)] * 3,
        (None,),
    ]


def test_duplicate_master_rows_reject_line_instead_of_double_billing(shop_books):
    books = shop_books(
        sales_feed=[
            feed_row(n, item_number=code)
            for n, code in enumerate(["CD1", "DV2", "DV3"])
        ],
        **extend_master_table("catalog_items", shop.make_item(9, "C-D1", 1)),
        **extend_master_table(
            "ledger_accounts", shop.make_account(2, "C2", segment10="30")
        ),
        **extend_master_table("price_list", shop.make_price("DV-3", "30.5")),
    )
    assert collect_validation_results(books, "error_msg") == [
        (MESSAGES.invalid_item,),
        (MESSAGES.no_cost_account,),
        (MESSAGES.no_price,),
    ]


def test_posts_unrounded_amounts_zero_prices_and_null_quantities(shop_books):
    books = shop_books(
        sales_feed=[
            feed_row(1, quantity="-0.0001"),
            feed_row(2, quantity=None),
            feed_row(3, item_number="CD1"),
        ],
        price_list=[shop.make_price("DV-3", "0.000007"), shop.make_price("CD-1", 0)],
    )
    assert collect_validation_results(books, "process_flag", "amount") == [
        ("Y", Decimal("-7e-10")),
        ("Y", None),
        ("Y", 0),
    ]


def test_routes_and_output_constraints_are_configurable(shop_books):
    checks = OutputChecks(
        line=("quantity * price < 100",), distribution=("segment10 <> '30'",)
    )
    settings = replace(DEFAULTS, checks=checks, routes={"40": Route(1146, 1218)})
    rows = [
        feed_row(1),
        feed_row(2, quantity=9),
        feed_row(3, item_number="DV2"),
        feed_row(4, "A1", "DV2", 9),
    ]
    assert collect_validation_results(
        shop_books(sales_feed=rows), "cust_trx_type_id", "error_msg", settings=settings
    ) == [
        (1146, None),
        (1146, "-Error in Line Insert"),
        (1143, "-Error in Distribution Insert"),
        (1143, "-Error in Line Insert-Error in Distribution Insert"),
    ]


def test_revenue_share_reassigns_only_matching_lines_to_partner(shop_books):
    books = shop_books(
        sales_feed=[
            feed_row(1),
            feed_row(2, item_number="CD1"),
            feed_row(3, kind="CREDIT"),
        ]
    )
    columns = (
        "overridden",
        "cust_account_id",
        "term_id",
        "cust_trx_type_id",
        "amount",
        "segment1",
    )
    assert collect_validation_results(
        books, *columns, settings=REVENUE_SHARE_SETTINGS
    ) == [
        (True, 2, 60, 1146, 25, "R1146.1"),
        (False, 1, 30, 1150, 10, "R1150.1"),
        (True, 2, None, 1218, 25, "R1218.1"),
    ]


def test_revenue_share_without_billable_partner_rejects_only_matching_lines(shop_books):
    books = shop_books(
        sales_feed=[feed_row(1), feed_row(2, item_number="CD1")],
        cust_site_uses=[shop.make_site(11, 1)],
    )
    assert collect_validation_results(
        books,
        "overridden",
        "cust_trx_type_id",
        "error_msg",
        settings=REVENUE_SHARE_SETTINGS,
    ) == [
        (True, 1143, MESSAGES.no_bill_to),
        (False, 1150, None),
    ]


def test_posting_options_can_be_combined(shop_books):
    books = shop_books(
        sales_feed=[
            feed_row(1, "A1", "CD1", customer_number="PARTNER."),
            feed_row(2),
            feed_row(3, kind="CREDIT"),
        ],
        price_list=[
            shop.make_price("CD-1", 8, "95463", "SALE"),
            shop.make_price("DV-3", 9, "95463", "SALE"),
        ],
        **extend_master_table(
            "catalog_items",
            shop.make_item(9, "C-D1", 1, inventory_item_status_code="Inactive"),
        ),
    )
    settings = replace(
        REVENUE_SHARE_SETTINGS,
        all_customers=True,
        active_items_only=True,
        price_by_order_type=True,
    )
    expected = [(8, None), (9, None), (None, MESSAGES.no_price)]
    assert (
        collect_validation_results(books, "amount", "error_msg", settings=settings)
        == expected
    )
