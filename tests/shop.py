"""Valid master data for a small fictional distributor, and builders for rows that reference it."""

from datetime import datetime

DEFAULT_CUSTOMER = "000000000000222995."
LINE_CONTEXT = "E1 TRANSACTIONS"
MARCH_START = datetime(2023, 3, 1)

TRANSACTION_TYPES = {
    1143: ("Trade Invoice", "INV"),
    1145: ("Lifestyle Invoice", "INV"),
    1146: ("Shared Invoice", "INV"),
    1150: ("Music Invoice", "INV"),
    1013: ("Trade Credit", "CM"),
    1014: ("Lifestyle Credit", "CM"),
    1122: ("Music Credit", "CM"),
    1218: ("Shared Credit", "CM"),
    1300: ("Trade Debit", "DM"),
}


def make_account(account_id, prefix, **segments):
    return {
        "code_combination_id": account_id,
        **{f"segment{n}": f"{prefix}.{n}" for n in range(1, 11)},
        **segments,
    }


def make_item(item_id, item_code, cost_account, **changes):
    return {
        "inventory_item_id": item_id,
        "organization_id": 85,
        "segment1": item_code,
        "description": f"Title {item_id}",
        "cost_of_sales_account": cost_account,
        "inventory_item_status_code": "Active",
        **changes,
    }


def make_price(item_code, price, account_number="97130", order_type=None):
    return {
        "account_number": account_number,
        "item_code": item_code,
        "order_type": order_type,
        "price": price,
    }


def make_customer(account_id, account_number, feed_code, terms=(30,), party_id=1):
    return {
        "cust_account_id": account_id,
        "account_number": account_number,
        "party_id": party_id,
        "profile_terms": terms,
        "orig_system_reference": feed_code,
    }


def make_site(site_id, account_id, site_use_code="BILL_TO", salesrep_id=7):
    return {
        "cust_acct_site_id": site_id,
        "cust_account_id": account_id,
        "site_use_code": site_use_code,
        "primary_salesrep_id": salesrep_id,
    }


def make_type_mapping(feed_type, type_name, order_type):
    return {
        "feed_type": feed_type,
        "datamart_transaction_type": type_name,
        "datamart_order_type": order_type,
    }


def make_master_tables():
    """Return master data rows keyed by table name.

    CD-1 is a music item, DV-2 lifestyle and DV-3 trade. DV-4 has no cost account and DV-5 has no price.
    """
    return {
        "type_map": [
            make_type_mapping("INVOICE", "trade invoice", "SALE"),
            make_type_mapping("CREDIT", "TRADE CREDIT", "RETURN"),
            make_type_mapping("DEBIT", "Trade Debit", "SALE"),
        ],
        "trx_types": [
            {
                "cust_trx_type_id": type_id,
                "type_name": name,
                "type_class": type_class,
                "gl_id_rev": type_id,
            }
            for type_id, (name, type_class) in TRANSACTION_TYPES.items()
        ],
        "ledger_accounts": [
            *(make_account(type_id, f"R{type_id}") for type_id in TRANSACTION_TYPES),
            make_account(1, "C1", segment10="21"),
            make_account(2, "C2", segment10="30"),
            make_account(3, "C3", segment5="1210", segment10="40"),
        ],
        "payment_terms": [
            {"term_id": 30, "due_days": 30},
            {"term_id": 60, "due_days": 60},
        ],
        "cust_accounts": [
            make_customer(1, "97130", DEFAULT_CUSTOMER),
            make_customer(2, "95463", "PARTNER.", terms=[60]),
        ],
        "cust_site_uses": [
            make_site(12, 1),
            make_site(11, 1),
            make_site(10, 1, "SHIP_TO"),
            make_site(21, 2),
        ],
        "catalog_items": [
            make_item(1, "CD-1", 1),
            make_item(2, "DV-2", 2),
            make_item(3, "DV-3", 3),
            make_item(4, "DV-4", None),
            make_item(5, "DV-5", 3),
        ],
        "item_rights": [{"inventory_item_id": 3, "worldwide_rights": "550"}],
        "price_list": [
            make_price("CD-1", 10),
            make_price("DV-2", 20),
            make_price("DV-3", "30.5"),
            make_price("DV-3", 25, "95463"),
        ],
    }


def feed_row(
    sequence_no, document="A1", item_number="DV3", quantity=1, kind="INVOICE", **changes
):
    return {
        "sequence_no": sequence_no,
        "customer_number": DEFAULT_CUSTOMER,
        "process_flag": "I",
        "invoice_cm_number": document,
        "invoice_cm_type_description": kind,
        "invoice_cm_date": MARCH_START,
        "item_number": item_number,
        "quantity": quantity,
        "loaded_at": MARCH_START,
        **changes,
    }


def make_line_key(group_key, line_number=1, document="Z1", context=LINE_CONTEXT):
    return {
        "interface_line_context": context,
        "interface_line_attribute1": group_key,
        "interface_line_attribute2": document,
        "interface_line_attribute3": str(line_number),
    }


def line(trx_number, group_key, line_number=1, context=LINE_CONTEXT, **changes):
    return {
        **make_line_key(group_key, line_number, context=context),
        "trx_number": trx_number,
        "line_number": line_number,
        "orig_system_bill_customer_id": 1,
        "cust_trx_type_id": 1143,
        "inventory_item_id": 3,
        "quantity": 2,
        "unit_standard_price": "30.5",
        "unit_selling_price": "30.5",
        "amount": 61,
        "trx_date": MARCH_START,
        "gl_date": MARCH_START,
        "creation_date": MARCH_START,
        **changes,
    }


def distribution(group_key, line_number=1, amount=61, **changes):
    entry = {"account_class": "REV", "amount": amount, "dist_percent": 100}
    return {**make_line_key(group_key, line_number), **entry, **changes}
