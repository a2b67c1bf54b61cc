"""Synthetic tables with deliberately dirty data for edge-case tests.

Values have low cardinality, so ties and key collisions are common. Nulls are injected into nullable
columns, some strings are empty, and every table except the feed contains duplicate rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests import shop

NON_NULL_COLUMNS = {
    "sales_feed": {"sequence_no", "loaded_at"},
    "cust_accounts": {"cust_account_id"},
    "cust_site_uses": {"cust_account_id", "cust_acct_site_id"},
    "catalog_items": {"inventory_item_id", "organization_id"},
}

# The two non-ASCII values sort in opposite orders by code point and by UTF-16 code unit.
DOCUMENT_NUMBERS = [
    "10",
    "9",
    "9 ",
    "a",
    "B",
    "～",
    "\U0001f4bf",
    *map(str, range(100, 125)),
]
ITEM_CODES = [f"DV-{n}" for n in range(10, 40)] + [
    "D-V10",
    "MD-7",
    "AB-1LIT",
    "--",
    "DV-1-1",
    "AAB",
    "dv-12",
]
DIRTY_ITEM_CODES = [
    "LIT",
    " ",
    "DV-10",
    "dv13",
    "DV1",
    "DV100",
    "AB",
    "DV14XYZ",
    "DV15XYZ",
    "QQXYZ",
    "DV16\t",
    "\u00a0DV17",
    "--",
]
PURCHASE_ORDERS = [
    "P1",
    "P2",
    "P1 ",
    'say "x", y',
    "two\nlines",
    "\U0001f4bf" * 100,
    "p" * 101,
    *(f"Q{n}" for n in range(20)),
]
DOCUMENT_TYPES = (
    ["INVOICE"] * 12
    + ["CREDIT"] * 4
    + ["DEBIT", "TWICE", "NAMELESS", "CLASSLESS", "TWIN", "Invoice"]
)
CUSTOMERS = [shop.DEFAULT_CUSTOMER] * 12 + [
    f" {shop.DEFAULT_CUSTOMER} ",
    f"{shop.DEFAULT_CUSTOMER}\t",
    "222995",
    "C3.",
    "C4.",
    "C5.",
]
QUANTITIES = [
    "0",
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "-1",
    "-2",
    "-7",
    "0.3333",
    "-0.0001",
    "500",
    "12",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = shop.make_master_tables()
    _add_invalid_reference_data(tables)
    lines = _generate_lines(rng)
    generated = {
        **_generate_master_data(rng),
        "sales_feed": _generate_feed(rng),
        "interface_lines": lines,
        "interface_distributions": _generate_distributions(rng, lines),
    }
    for name, rows in generated.items():
        rows = [
            _inject_missing_values(rng, row, NON_NULL_COLUMNS.get(name, ()))
            for row in rows
        ]
        duplicates = [] if name == "sales_feed" else rng.sample(rows, len(rows) // 20)
        tables[name] = tables.get(name, []) + rows + duplicates
        rng.shuffle(tables[name])
    return tables


def _inject_missing_values(rng, row, non_null_columns):
    def make_missing(value):
        return rng.choice([None, ""]) if isinstance(value, str) else None

    return {
        name: (
            value
            if name in non_null_columns or rng.random() > 0.03
            else make_missing(value)
        )
        for name, value in row.items()
    }


def _add_invalid_reference_data(tables):
    tables["type_map"] += [
        *[shop.make_type_mapping("TWICE", "Trade Invoice", "SALE")] * 2,
        shop.make_type_mapping("NAMELESS", None, "SALE"),
        shop.make_type_mapping("CLASSLESS", "RÉGLEMENT", ""),
        shop.make_type_mapping("TWIN", "North", "SALE"),
        shop.make_type_mapping("", "Trade Invoice", "SALE"),
    ]
    tables["trx_types"] += [
        {
            "cust_trx_type_id": 1301,
            "type_name": "Réglement",
            "type_class": "",
            "gl_id_rev": 1300,
        },
        {
            "cust_trx_type_id": 1302,
            "type_name": "North",
            "type_class": "INV",
            "gl_id_rev": 1300,
        },
        {
            "cust_trx_type_id": 1302,
            "type_name": "South",
            "type_class": "CM",
            "gl_id_rev": 1300,
        },
        {
            "cust_trx_type_id": 1303,
            "type_name": "Trade Invoice",
            "type_class": "INV",
            "gl_id_rev": None,
        },
    ]
    tables["ledger_accounts"] += [
        shop.make_account(4, "C4", segment3="", segment10=None),
        shop.make_account(5, "C5", segment4="s" * 101, segment10="21 "),
        *[shop.make_account(6, "C6")] * 2,
    ]
    tables["payment_terms"] += [
        {"term_id": 9, "due_days": 5},
        {"term_id": 9, "due_days": 5},
        {"term_id": 8},
    ]


def _generate_master_data(rng):
    choice = rng.choice
    statuses = ["Active"] * 5 + ["Inactive", "ACTIVE"]
    site_uses = ["BILL_TO", "BILL_TO", "bill_to"]
    return {
        "cust_accounts": [
            shop.make_customer(
                n,
                str(choice(range(3, 9))),
                f"C{n}.",
                choice([[9, None], [77], [], [60, 30]]),
            )
            for n in range(3, 12)
        ],
        "cust_site_uses": [
            shop.make_site(
                choice(range(30, 34)),
                choice(range(3, 12)),
                choice(site_uses),
                choice([1, 2, None]),
            )
            for _ in range(30)
        ],
        "catalog_items": [
            shop.make_item(
                min(10 + n, 45),
                code,
                choice([1, 1, 1, 2, 2, 3, 3, 3, 4, 4, 5, 6, 99]),
                organization_id=organization,
                inventory_item_status_code=choice(statuses),
                description=choice(
                    [f"Title {n}"] * 12 + [" Same", "same ", "É", "é", "d" * 1001]
                ),
            )
            for n, code in enumerate(ITEM_CODES)
            for organization in (85, 86)
        ],
        "item_rights": [
            {
                "inventory_item_id": n,
                "worldwide_rights": choice(["550", "550", "550 ", "100"]),
            }
            for n in range(10, 40)
        ],
        "price_list": [
            shop.make_price(
                code,
                Decimal(choice(["0", "1.999999", "12.5", "700"])),
                account_number,
                order_type,
            )
            for code in ITEM_CODES
            for account_number in ("97130", "95463", "3", "4", "5")
            for order_type in (None, "SALE", "RETURN")
        ],
    }


def _random_timestamp(rng):
    """Return a timestamp near a month end or a DST transition. Some values are exactly 30 minutes apart."""
    start = rng.choice(
        [
            (1, 31, 23),
            (3, 12, 1),
            (3, 13, 1),
            (4, 2, 0),
            (6, 30, 23),
            (11, 5, 1),
            (12, 31, 22),
        ]
    )
    offset = timedelta(
        minutes=rng.choice([0, 30, 60, 61, 95]),
        microseconds=rng.choice([0, 0, 1, 999_999]),
    )
    return datetime(2023, *start) + offset


def _generate_feed(rng):
    choice = rng.choice
    rows = []
    for sequence_no in rng.sample(range(-50, 5_000), 700):
        code = choice(ITEM_CODES[10:13] * 8 + ITEM_CODES).replace("-", "")
        row = shop.feed_row(
            sequence_no,
            document=choice(["STANDING"] * 16 + DOCUMENT_NUMBERS),
            item_number=choice(
                [code] * 5
                + [
                    f" {code} ",
                    f"{code}LIT",
                    f"{code}KM5 ",
                    f"M{code}",
                    choice(DIRTY_ITEM_CODES),
                ]
            ),
            quantity=Decimal(choice(QUANTITIES)),
            kind=choice(DOCUMENT_TYPES),
            customer_number=choice(CUSTOMERS),
            process_flag=choice(
                ["I"] * 10 + ["Y", "Y", "Y", "E", "E", "E", "N", "i", "I "]
            ),
            error_msg=choice([None, "old fault", "older fault"]),
            cust_po_number=choice(PURCHASE_ORDERS),
            invoice_cm_date=_random_timestamp(rng),
            loaded_at=_random_timestamp(rng),
        )
        if rows and rng.random() < 0.1:
            row = {
                **choice(rows),
                **{
                    name: row[name]
                    for name in ("sequence_no", "process_flag", "loaded_at")
                },
            }
        rows.append(row)
    return rows


def _generate_lines(rng):
    """Generate lines with invoice numbers up to 200. Some group keys start with numbers not yet issued."""
    choice = rng.choice
    rows = []
    for _ in range(400):
        trx_number = choice(range(100, 201))
        type_id = choice([1143, 1143, 1143, 1145, 1150, 1013, 1302, 9999])
        quantity = Decimal(choice(QUANTITIES))
        unit_price = Decimal(choice(["1.999999", "12.5", "700"]))
        row = shop.line(
            choice([trx_number] * 9 + [-(10**12)]),
            choice(
                [f"{trx_number}-{type_id}"] * 5
                + [
                    f"{trx_number + 101}-1143",
                    f"{trx_number - 7}-1143",
                    "x-1",
                    str(trx_number),
                ]
            ),
            line_number=choice(range(1, 4)),
            context=choice([shop.LINE_CONTEXT] * 5 + ["WEB STORE"]),
            interface_line_attribute2=choice(DOCUMENT_NUMBERS[:9]),
            orig_system_bill_customer_id=choice([1] * 8 + [2, 3, 404]),
            cust_trx_type_id=type_id,
            term_id=choice([None, 8, 9, 30, 60, 77]),
            inventory_item_id=choice([20] * 15 + list(range(8, 48))),
            quantity=quantity,
            unit_standard_price=unit_price,
            unit_selling_price=unit_price,
            amount=quantity * unit_price + choice([0] * 9 + [Decimal("1e-10")]),
            **{
                name: _random_timestamp(rng)
                for name in ("trx_date", "gl_date", "creation_date")
            },
        )
        if rows and rng.random() < 0.15:
            row = {
                **choice(rows),
                **{name: row[name] for name in ("trx_number", "creation_date")},
            }
        rows.append(row)
    return rows


def _generate_distributions(rng, lines):
    choice = rng.choice
    accounts = [
        shop.make_account(0, "R1143"),
        shop.make_account(0, "C4", segment3=None, segment10=""),
        shop.make_account(0, "X"),
    ]
    return [
        {
            **{
                name: value
                for name, value in line.items()
                if name.startswith("interface_line")
            },
            **{
                name: value
                for name, value in choice(accounts).items()
                if name.startswith("segment")
            },
            "account_class": choice(["REV"] * 9 + ["FREIGHT"]),
            "amount": choice([line["amount"]] * 9 + [Decimal(1)]),
            "dist_percent": 100,
        }
        for line in rng.sample(lines, 330)
    ]
