"""Checks for errors in posted lines and distributions that would otherwise reach the ledger undetected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.audits.reconciliation import reconcile_lines_with_distributions
from ledgerflow.config import CREDIT_CLASS, Settings
from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.functions.amounts import total
from ledgerflow.functions.text import all_not_null, concat_failure_reasons
from ledgerflow.operators.accounting import with_expected_type
from ledgerflow.operators.corrections import find_duplicate_line_keys
from ledgerflow.operators.lookup import (
    HotKeys,
    find_unmatched_rows,
    join_lookup,
    join_skewed,
    with_source_partition,
)
from ledgerflow.operators.ordering import with_running_totals
from ledgerflow.operators.reversals import SALE, sales_billed_again
from ledgerflow.sources.schemas import (
    ATTRIBUTES,
    BILLED_CUSTOMER,
    DOCUMENT_NUMBER,
    GROUP_KEY,
    LINE_KEY,
)
from ledgerflow.sources.scratch import materialize, materialize_all


def with_rule_violations(
    lines: DataFrame, trx_types: DataFrame, catalog: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing the receivables import rules each line violates, or null if it is valid.

    Invalid keys are found first, reading only the key columns. There are usually few of them, so the
    wide rows can then be validated without a shuffle.
    """

    def find_unknown_ids(
        key_col: str, master_ids: DataFrame, flag_col: str
    ) -> DataFrame:
        return find_unmatched_rows(
            lines.select(key_col).distinct(), master_ids.toDF(key_col), [key_col]
        ).withColumn(flag_col, F.lit(True))

    is_credit = F.bool_or(F.col("type_class").eqNullSafe(CREDIT_CLASS)).alias(
        "is_credit"
    )
    lookups = materialize_all(
        keys=find_duplicate_line_keys(lines).withColumn("repeated_key", F.lit(True)),
        types=trx_types.groupBy("cust_trx_type_id").agg(is_credit),
        items=find_unknown_ids(
            "inventory_item_id", catalog.select("inventory_item_id"), "unknown_item"
        ),
        customers=find_unknown_ids(
            BILLED_CUSTOMER, accounts.select("cust_account_id"), "unknown_customer"
        ),
    )
    flagged_lines = join_skewed(with_source_partition(lines), lookups["keys"], LINE_KEY)
    for name, join_key in (
        ("types", "cust_trx_type_id"),
        ("items", "inventory_item_id"),
        ("customers", BILLED_CUSTOMER),
    ):
        hot_keys = HotKeys.find(lines, [join_key], lookups[name])
        flagged_lines = join_lookup(
            flagged_lines,
            lookups[name],
            [join_key],
            nulls_match=name != "types",
            hot=hot_keys,
        )
    violations = concat_failure_reasons(
        (~all_not_null("trx_number", "trx_date", *LINE_KEY), "missing_value"),
        (F.col("repeated_key"), "repeated_key"),
        (F.isnull("is_credit"), "unknown_type"),
        (F.col("unknown_item"), "unknown_item"),
        (F.col("unknown_customer"), "unknown_customer"),
        (
            F.expr("amount IS DISTINCT FROM quantity * unit_selling_price"),
            "wrong_amount",
        ),
        (F.expr("term_id IS NOT NULL AND is_credit"), "term_on_credit"),
        separator=",",
    )
    return flagged_lines.select(*lines.columns, violations.alias("reasons"))


def validate_invoices(
    validated_lines: DataFrame, revenue: DataFrame, ledger_accounts: DataFrame
) -> DataFrame:
    """Aggregate the output of ``with_rule_violations`` to one row per invoice with its hold ``reasons``, or null."""
    lines = materialize(
        validated_lines.selectExpr(
            *ATTRIBUTES, "trx_number", "amount", "reasons IS NOT NULL AS bad_line"
        )
    )
    unbalanced = reconcile_lines_with_distributions(lines, revenue).filter(
        "status <> 'ok'"
    )
    unknown_accounts = _filter_unknown_accounts(revenue, ledger_accounts).filter(
        all_not_null(*ATTRIBUTES)
    )
    error_flags = unbalanced.select(*ATTRIBUTES, F.lit(True).alias("mark")).union(
        unknown_accounts.select(*ATTRIBUTES, F.lit(False))
    )
    invalid_keys = error_flags.groupBy(*ATTRIBUTES).agg(
        F.expr("bool_or(mark) AS unbalanced"),
        F.expr("bool_or(NOT mark) AS unknown_account"),
    )
    flagged_lines = join_skewed(
        lines.filter("trx_number IS NOT NULL"),
        materialize(invalid_keys),
        ATTRIBUTES,
        nulls_match=True,
    )
    group_key = F.coalesce(GROUP_KEY, F.lit(""))
    checks = [
        (F.bool_or(name), name)
        for name in ("bad_line", "unbalanced", "unknown_account")
    ]
    hold_reasons = concat_failure_reasons(
        (F.min(group_key) < F.max(group_key), "mixed"), *checks, separator=","
    )
    return flagged_lines.groupBy("trx_number").agg(hold_reasons.alias("reasons"))


def find_invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Return ranges of unused invoice numbers, with the count in each that was retired by invoice splitting.

    Retired numbers are recovered from the group key prefix. Gaps are never expanded into individual numbers.
    """
    original_number = (
        f"try_cast(regexp_extract({GROUP_KEY}, '^([0-9]{{1,18}})-', 1) AS BIGINT)"
    )
    stacked = lines.selectExpr(
        f"stack(2, trx_number, true, {original_number}, false) AS (number, used)"
    )
    numbers = materialize(
        stacked.filter("number IS NOT NULL")
        .groupBy("number")
        .agg(F.bool_or("used").alias("used"))
    )
    with_previous_used = with_running_totals(
        numbers,
        order=["number"],
        latest={"used_before": "CASE WHEN used THEN number END"},
        include_current=False,
    )
    ranges = with_previous_used.groupBy("used_before").agg(
        F.expr("max(CASE WHEN used THEN number END) AS used_after"),
        F.expr("count_if(NOT used) AS retired_count"),
    )
    return ranges.filter("used_after - 1 > used_before").selectExpr(
        "used_before + 1 AS gap_start",
        "used_after - 1 AS gap_end",
        "used_after - used_before - 1 AS missing_count",
        "retired_count",
        "used_after - used_before - 1 - retired_count AS unexplained_count",
    )


def find_double_billed_sales(lines: DataFrame) -> DataFrame:
    """Return sales billed on different invoices by different runs, with the amount billed after the first run."""
    rebilled = sales_billed_again(
        lines.select(*SALE, "trx_number", "creation_date", "amount")
    )
    return rebilled.groupBy(
        F.col(DOCUMENT_NUMBER).alias("document_number"), *SALE[1:]
    ).agg(
        F.count_distinct("trx_number").alias("invoice_count"),
        F.expr(
            "min(CASE WHEN creation_date = first_run THEN trx_number END) AS first_trx_number"
        ),
        F.expr("count_if(creation_date > first_run) AS excess_rows"),
        total("amount", where="creation_date > first_run").alias("excess_amount"),
    )


def find_misrouted_revenue(
    lines: DataFrame, cost_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize by item the lines whose posted transaction type differs from their business line's current type."""
    with_expected = with_expected_type(lines, cost_accounts, settings)
    return (
        with_expected.withColumnRenamed("cust_trx_type_id", "posted_type_id")
        .filter("posted_type_id <> expected_type_id")
        .groupBy("inventory_item_id", "posted_type_id", "expected_type_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("trx_number").alias("invoice_count"),
            total("amount").alias("amount"),
        )
    )


def find_unknown_accounts(revenue: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Return segment combinations used in distributions but missing from the chart of accounts."""
    return (
        _filter_unknown_accounts(revenue, ledger_accounts)
        .groupBy(*SEGMENTS)
        .agg(
            F.count("*").alias("distribution_count"),
            F.count_distinct(DOCUMENT_NUMBER).alias("document_count"),
            total("amount").alias("amount"),
        )
    )


def _filter_unknown_accounts(
    revenue: DataFrame, ledger_accounts: DataFrame
) -> DataFrame:
    return join_skewed(
        revenue,
        ledger_accounts.select(*SEGMENTS).distinct(),
        SEGMENTS,
        "anti",
        nulls_match=True,
    )
