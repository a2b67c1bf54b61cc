"""Declared schemas for the sales feed, the master tables and the two interface tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerflow.functions.accounts import SEGMENTS

FEED = "sales_feed"
LINES = "interface_lines"
DISTRIBUTIONS = "interface_distributions"
# Tables that jobs update. The other declared tables are read-only master data.
UPDATED_TABLES = (FEED, LINES, DISTRIBUTIONS)
# History tables that receive settled rows. Archived rows also have an ``archive_month`` column.
ARCHIVE = "sales_feed_archive"
RELEASED_LINES = "released_lines"
RELEASED_DISTRIBUTIONS = "released_distributions"
HISTORY_TABLES = {
    FEED: ARCHIVE,
    LINES: RELEASED_LINES,
    DISTRIBUTIONS: RELEASED_DISTRIBUTIONS,
}

# A line's composite key is its context plus three attributes: group key, feed document number and line number.
CONTEXT = "interface_line_context"
ATTRIBUTES = (
    "interface_line_attribute1",
    "interface_line_attribute2",
    "interface_line_attribute3",
)
GROUP_KEY, DOCUMENT_NUMBER = ATTRIBUTES[:2]
LINE_KEY = (CONTEXT, *ATTRIBUTES)
BILLED_CUSTOMER = "orig_system_bill_customer_id"

TEXT = StringType()
ID = LongType()
TIME = TimestampNTZType()
QUANTITY = DecimalType(18, 4)
PRICE = DecimalType(18, 6)
# Wide enough to hold any quantity * price without losing precision.
AMOUNT = DecimalType(37, 10)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    FEED: _build_schema(
        sequence_no=ID,
        customer_number=TEXT,
        process_flag=TEXT,
        error_msg=TEXT,
        invoice_cm_number=TEXT,
        invoice_cm_type_description=TEXT,
        invoice_cm_date=TIME,
        item_number=TEXT,
        quantity=QUANTITY,
        cust_po_number=TEXT,
        loaded_at=TIME,
    ),
    "type_map": _build_schema(
        feed_type=TEXT, datamart_transaction_type=TEXT, datamart_order_type=TEXT
    ),
    "trx_types": _build_schema(
        cust_trx_type_id=ID, type_name=TEXT, type_class=TEXT, gl_id_rev=ID
    ),
    "ledger_accounts": _build_schema(
        code_combination_id=ID, **dict.fromkeys(SEGMENTS, TEXT)
    ),
    "payment_terms": _build_schema(term_id=ID, term_name=TEXT, due_days=IntegerType()),
    "cust_accounts": _build_schema(
        cust_account_id=ID,
        account_number=TEXT,
        party_id=ID,
        profile_terms=ArrayType(ID),
        orig_system_reference=TEXT,
    ),
    "cust_site_uses": _build_schema(
        cust_acct_site_id=ID,
        cust_account_id=ID,
        site_use_code=TEXT,
        primary_salesrep_id=ID,
    ),
    "catalog_items": _build_schema(
        inventory_item_id=ID,
        organization_id=ID,
        segment1=TEXT,
        description=TEXT,
        cost_of_sales_account=ID,
        inventory_item_status_code=TEXT,
    ),
    "item_rights": _build_schema(inventory_item_id=ID, worldwide_rights=TEXT),
    "price_list": _build_schema(
        account_number=TEXT, item_code=TEXT, order_type=TEXT, price=PRICE
    ),
    LINES: _build_schema(
        batch_source_name=TEXT,
        **dict.fromkeys(LINE_KEY, TEXT),
        sales_order=TEXT,
        sales_order_line=TEXT,
        sales_order_date=TIME,
        orig_system_sold_customer_id=ID,
        orig_system_bill_customer_id=ID,
        orig_system_bill_address_id=ID,
        orig_system_ship_customer_id=ID,
        orig_system_ship_address_id=ID,
        amount=AMOUNT,
        cust_trx_type_id=ID,
        term_id=ID,
        trx_number=ID,
        line_number=ID,
        line_type=TEXT,
        inventory_item_id=ID,
        description=TEXT,
        uom_code=TEXT,
        trx_date=TIME,
        gl_date=TIME,
        purchase_order=TEXT,
        quantity=QUANTITY,
        quantity_ordered=QUANTITY,
        unit_standard_price=PRICE,
        unit_selling_price=PRICE,
        primary_salesrep_id=ID,
        comments=TEXT,
        set_of_books_id=ID,
        org_id=ID,
        tax_code=TEXT,
        currency_code=TEXT,
        created_by=ID,
        creation_date=TIME,
        last_updated_by=ID,
        last_update_date=TIME,
        conversion_type=TEXT,
        conversion_rate=PRICE,
        printing_option=TEXT,
    ),
    DISTRIBUTIONS: _build_schema(
        **dict.fromkeys(LINE_KEY, TEXT),
        account_class=TEXT,
        amount=AMOUNT,
        dist_percent=ID,
        **dict.fromkeys(SEGMENTS, TEXT),
        org_id=ID,
    ),
}
