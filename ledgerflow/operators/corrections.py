"""Correct missing distributions and stale prices on lines that are posted but not yet imported."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.functions.text import all_not_null
from ledgerflow.operators import sieve
from ledgerflow.operators.accounting import (
    compose_revenue_account,
    item_cost_segments,
    revalidate_trx_type,
)
from ledgerflow.operators.lookup import (
    HotKeys,
    find_unmatched_rows,
    join_lookup,
    join_skewed,
    lookup_exactly_one,
    build_unique_lookup,
)
from ledgerflow.sources.schemas import CONTEXT, LINE_KEY
from ledgerflow.sources.scratch import materialize

DISTRIBUTION_KEY = (*LINE_KEY, "account_class")


def find_duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Return line keys that occur more than once, ignoring keys with a null column."""
    counts = lines.filter(all_not_null(*LINE_KEY)).groupBy(*LINE_KEY).count()
    return counts.filter("`count` > 1").drop("count")


def find_lines_missing_revenue(lines: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return one row per fully non-null line key without a revenue distribution, with its row count in ``copies``."""
    keyed_lines = lines.filter(all_not_null(*LINE_KEY)).select(
        *LINE_KEY, "cust_trx_type_id", "inventory_item_id", "amount"
    )
    return find_unmatched_rows(
        build_unique_lookup(keyed_lines, LINE_KEY, count_as="copies"), revenue, LINE_KEY
    )


def rebuild_accounts(
    unbooked_lines: DataFrame, revenue_accounts: DataFrame, cost_accounts: DataFrame
) -> DataFrame:
    """Return each unbooked line's amount and rebuilt account, or a ``status`` explaining why it cannot be repaired."""
    rebuilt = (
        unbooked_lines.transform(revalidate_trx_type, revenue_accounts)
        .transform(item_cost_segments, cost_accounts)
        .transform(compose_revenue_account)
    )
    status = (
        F.when(F.expr("copies > 1"), "ambiguous")
        .when(F.expr("has_revenue_account AND has_cost_account"), "repaired")
        .otherwise("no_account")
    )
    return rebuilt.withColumn("status", status).selectExpr(
        *LINE_KEY,
        "status",
        "CASE WHEN status = 'repaired' THEN amount END AS amount",
        *SEGMENTS,
    )


def get_current_prices(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``new_price`` of each item ID that maps to exactly one code with exactly one price."""
    item_codes = build_unique_lookup(
        catalog.select("inventory_item_id", "item_code"), ["inventory_item_id"]
    )
    with_prices = lookup_exactly_one(item_codes, prices, ["item_code"]).filter(
        "price IS NOT NULL"
    )
    return with_prices.selectExpr("inventory_item_id", "price AS new_price")


@dataclass(frozen=True)
class Repricing:
    """Apply prices from ``get_current_prices`` to a context's lines, skipping lines with an ``exempt`` key."""

    prices: DataFrame
    exempt: DataFrame | None
    context: str
    outdated: sieve.KeyPrefilter | None = None

    def for_lines(self, lines: DataFrame) -> Repricing:
        """Return a repricing that avoids shuffling the context's up-to-date ``lines``, adding a prefilter if needed."""
        if self.prices.count() <= sieve.FEW_KEYS:
            return self
        billed_prices = lines.select(
            "inventory_item_id", "unit_selling_price"
        ).distinct()
        with_prices = join_lookup(
            billed_prices, self.prices, ["inventory_item_id"], "inner"
        )
        stale_keys = materialize(
            with_prices.filter("unit_selling_price IS DISTINCT FROM new_price").select(
                billed_prices.columns
            )
        )
        return replace(
            self, outdated=sieve.KeyPrefilter.of(stale_keys, stale_keys.count())
        )

    def stale(self, lines: DataFrame) -> DataFrame:
        """Return lines with an outdated price, adding the current price as ``new_price``."""
        return self._with_new_price(lines).filter("new_price IS NOT NULL")

    def changes(self, lines: DataFrame) -> DataFrame:
        """Return one row per stale line with its old and new price and amount."""
        return self.stale(lines).selectExpr(
            *LINE_KEY,
            "trx_number",
            "unit_selling_price AS old_price",
            "new_price",
            "amount AS old_amount",
            "quantity * new_price AS new_amount",
        )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Return all lines, updating the price and amount of stale ones."""
        new_values = {
            "unit_standard_price": "new_price",
            "unit_selling_price": "new_price",
            "amount": "quantity * new_price",
        }
        updates = {
            name: F.expr(f"if(new_price IS NULL, {name}, {value})")
            for name, value in new_values.items()
        }
        return self._with_new_price(lines).withColumns(updates).drop("new_price")

    def _with_new_price(self, lines: DataFrame) -> DataFrame:
        if not self.outdated:
            return self._look_up(lines)
        candidates, unchanged_lines = self.outdated.part(lines)
        return self._look_up(candidates).unionByName(
            unchanged_lines, allowMissingColumns=True
        )

    def _look_up(self, lines: DataFrame) -> DataFrame:
        hot_items = HotKeys.find(lines, ["inventory_item_id"], self.prices)
        is_stale = (F.col(CONTEXT) == self.context) & F.expr(
            "unit_selling_price IS DISTINCT FROM new_price"
        )
        if self.exempt is not None:
            lines = join_skewed(
                lines, self.exempt.withColumn("_exempt", F.lit(True)), LINE_KEY
            )
            is_stale &= F.isnull("_exempt")
        with_prices = join_lookup(
            lines, self.prices, ["inventory_item_id"], hot=hot_items
        )
        return with_prices.withColumn(
            "new_price", F.when(is_stale, F.col("new_price"))
        ).drop("_exempt")


def get_distribution_updates(
    changes: DataFrame, lines: DataFrame, account_class: str
) -> DataFrame:
    """Return the ``new_amount`` for each ``DISTRIBUTION_KEY`` that uniquely identifies a changed line."""
    unambiguous_changes = join_skewed(
        changes.select(*LINE_KEY, "new_amount"),
        find_duplicate_line_keys(lines),
        LINE_KEY,
        "anti",
    )
    return unambiguous_changes.withColumn("account_class", F.lit(account_class))


def reprice_distributions(distributions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all distributions, applying the new amounts from ``get_distribution_updates``."""
    joined = sieve.join_sparse(
        distributions, updates.withColumn("_changed", F.lit(True)), DISTRIBUTION_KEY
    )
    return joined.withColumn("amount", F.expr("if(_changed, new_amount, amount)")).drop(
        "new_amount", "_changed"
    )
