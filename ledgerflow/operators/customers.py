"""Resolve customer billing details: account, bill-to site, sales rep and payment term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import CREDIT_CLASS, Settings
from ledgerflow.operators.lookup import join_lookup, build_unique_lookup

# Listed in sort priority for choosing among an account's bill-to candidates.
BILL_TO = ("cust_account_id", "cust_acct_site_id", "primary_salesrep_id", "term_id")


def get_bill_to_candidates(
    accounts: DataFrame, site_uses: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Return the profiles of accounts that have a party, each with the account's lowest bill-to site ID.

    Sites are deduplicated to one per account first to avoid join fan-out with profiles.
    A profile's ``term_id`` is null unless it exists in the terms table.
    """
    bill_to_uses = site_uses.filter(F.col("site_use_code") == settings.bill_to_use)
    sites = _first_row_per_key(
        bill_to_uses, "cust_account_id", ("cust_acct_site_id", "primary_salesrep_id")
    )
    profiles = accounts.filter(
        "account_number IS NOT NULL AND party_id IS NOT NULL"
    ).selectExpr(
        "account_number",
        "cust_account_id",
        "explode(array_distinct(profile_terms)) AS profile_term",
    )
    known_terms = terms.selectExpr("term_id AS profile_term", "term_id").distinct()
    with_sites = join_lookup(profiles, sites, ["cust_account_id"], "inner")
    return join_lookup(with_sites, known_terms, ["profile_term"]).select(
        "account_number", *BILL_TO
    )


def select_first_bill_to(candidates: DataFrame) -> DataFrame:
    """Select the first candidate per account number, ordered by ``BILL_TO`` for determinism."""
    return _first_row_per_key(candidates, "account_number", BILL_TO)


def resolve_bill_to(
    accounts: DataFrame, site_uses: DataFrame, terms: DataFrame, settings: Settings
) -> DataFrame:
    """Return every account number with its bill-to details and a ``resolved`` flag set if any were found."""
    account_numbers = (
        accounts.select("account_number")
        .filter("account_number IS NOT NULL")
        .distinct()
    )
    bill_to = select_first_bill_to(
        get_bill_to_candidates(accounts, site_uses, terms, settings)
    )
    resolved = account_numbers.join(bill_to, "account_number", "left")
    return resolved.selectExpr(
        "account_number", "cust_account_id IS NOT NULL AS resolved", *BILL_TO
    )


def resolve_customer_billing(
    accounts: DataFrame, bill_to: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per billable feed customer, with its account number and bill-to details."""
    if not settings.all_customers:
        configured_bill_to = bill_to.filter(
            F.col("account_number") == settings.billed_account
        )
        return configured_bill_to.withColumn("customer", F.lit(settings.feed_customer))
    customer_accounts = build_unique_lookup(
        accounts.selectExpr("orig_system_reference AS customer", "account_number"),
        ["customer"],
    )
    return join_lookup(customer_accounts, bill_to, ["account_number"], "inner")


def clear_credit_terms(lines: DataFrame) -> DataFrame:
    """Set the payment term to null on credit memos, which have no due date."""
    term = F.when(F.col("type_class") == CREDIT_CLASS, None).otherwise(F.col("term_id"))
    return lines.withColumn("term_id", term)


def _first_row_per_key(df: DataFrame, key: str, order_by: tuple[str, ...]) -> DataFrame:
    """Return the first row per key. Spark reduces each partition to one row per key before the shuffle."""
    window = Window.partitionBy(key).orderBy(
        *(F.asc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
