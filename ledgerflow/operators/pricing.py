"""Compute prices and amounts from the price list or from user-defined pricing rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import (
    HotKeys,
    join_on_sequential_key,
    join_lookup,
    join_skewed,
    build_unique_lookup,
)
from ledgerflow.sources.schemas import PRICE

PricingRule = Callable[[DataFrame], DataFrame]
"""Takes the lines that need a price and returns their ``sequence_no`` with a ``price``.

A rule that grants discounts also returns the ``list_price``, which becomes the line's standard price.
"""


def build_price_lookup(price_list: DataFrame, by_order_type: bool = False) -> DataFrame:
    """Return the price per account and item code, keeping only non-null prices that are listed exactly once.

    With ``by_order_type``, order type is a third key and there is no fallback to the general price.
    """
    if by_order_type:
        prices = price_list.filter("order_type IS NOT NULL")
        keys = ["account_number", "item_code", "order_type"]
    else:
        prices = price_list.filter("order_type IS NULL")
        keys = ["account_number", "item_code"]
    return build_unique_lookup(prices.select(*keys, "price"), keys).filter(
        "price IS NOT NULL"
    )


def price_lines(
    lines: DataFrame, prices: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add each line's ``price`` from ``build_price_lookup``, if any. Zero is a valid price."""
    return join_lookup(
        lines, prices, [name for name in prices.columns if name != "price"], hot=hot
    )


def attach_item_prices(items: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each item's rows from ``build_price_lookup`` as the array ``listed``. Requires few prices per item."""
    price_struct = F.struct(*(name for name in prices.columns if name != "item_code"))
    prices_by_item = prices.groupBy("item_code").agg(
        F.collect_list(price_struct).alias("listed")
    )
    return join_lookup(items, prices_by_item, ["item_code"])


def select_attached_price(lines: DataFrame) -> DataFrame:
    """Add ``price`` like ``price_lines`` but without a join, using the array from ``attach_item_prices``."""
    keys = [
        name
        for name in lines.schema["listed"].dataType.elementType.names
        if name != "price"
    ]
    predicate = " AND ".join(f"entry.{key} = {key}" for key in keys)
    return lines.withColumn(
        "price", F.expr(f"get(filter(listed, entry -> {predicate}), 0).price")
    ).drop("listed")


def price_by_rule(lines: DataFrame, rule: PricingRule) -> DataFrame:
    """Add each line's ``price`` from a user-defined rule. ``lines`` is read twice.

    The rule receives only lines without an error. If it drops a line, duplicates it or returns
    an invalid price for it, that line is left unpriced and no other is affected.
    """
    rule_output = rule(lines.filter("error_msg IS NULL"))
    price_columns = (
        ("price", "list_price") if "list_price" in rule_output.columns else ("price",)
    )
    prices = [F.col(name).try_cast(PRICE) for name in price_columns]
    return join_on_sequential_key(
        lines,
        build_unique_lookup(
            rule_output.select("sequence_no", *prices), ["sequence_no"]
        ),
        "sequence_no",
    )


def last_billed_price(
    history: DataFrame, discounts: Mapping[int, Decimal]
) -> PricingRule:
    """Return a rule that charges the list price at which the customer last bought the item, less a discount.

    ``discounts`` maps a minimum quantity to a discount rate. If the latest run has several prices,
    the highest is used. An item that the customer never bought gets no price.
    """
    last_prices = (
        history.filter("unit_standard_price IS NOT NULL")
        .groupBy(
            F.col("orig_system_bill_customer_id").alias("cust_account_id"),
            "inventory_item_id",
        )
        .agg(
            F.expr(
                "max(struct(creation_date, unit_standard_price)).unit_standard_price AS list_price"
            )
        )
    )
    price_multiplier = F.lit(Decimal(1))
    for min_quantity, discount in sorted(discounts.items()):
        price_multiplier = F.when(
            F.abs("quantity") >= min_quantity, 1 - discount
        ).otherwise(price_multiplier)

    def rule(lines: DataFrame) -> DataFrame:
        matched = join_skewed(
            lines, last_prices, ["cust_account_id", "inventory_item_id"], "inner"
        )
        return matched.withColumn("price", F.col("list_price") * price_multiplier)

    return rule


def extend_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount``: quantity times price, unrounded and with the quantity's sign."""
    return lines.withColumn("amount", F.expr("quantity * price"))
