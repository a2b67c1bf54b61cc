from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import (
    DEFAULTS,
    ItemCodeRule,
    RevenueShareRule,
    Route,
    load_settings,
)
from ledgerflow.functions.amounts import (
    negative_total,
    positive_total,
    deterministic_sum,
    total,
)
from ledgerflow.functions.dates import age_in_days, month_start
from ledgerflow.functions.items import strip_hyphens, item_key, alphanumeric_code
from ledgerflow.functions.text import concat_failure_reasons, trim_to_null


def evaluate_expression(spark, expression, values):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias("text")
    )
    return dict(input_df.select("text", expression).collect())


def test_normalize_item_code_strips_one_suffix_or_else_first_prefix_character(spark):
    expected = {
        "AB1LITLIT": "AB1LIT",
        "MD12": "D12",
        "MD12LIT": "MD12",
        "  DV-1HPR ": "DV-1",
        "DV1 KM1": "DV1 ",
        "ab1lit": "ab1lit",
        "DV1KM2": "DV1KM2",
        "DV1LIT\t": "DV1LIT\t",
        "\U0001f4bfWMU": "\U0001f4bf",
        "IT": "IT",
        "LIT": None,
        " ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, item_key("text", DEFAULTS.item_codes), expected)
        == expected
    )


def test_normalize_item_code_prefers_longest_configured_suffix(spark):
    rule = ItemCodeRule(suffixes=("X", "BOX", "'"), prefix="ZZ", prefix_drop=2)
    expected = {"1BOX": "1", "1OX": "1O", "1'": "1", "ZZ1": "1", "1LIT": "1LIT"}
    assert evaluate_expression(spark, item_key("text", rule), expected) == expected


def test_codes_empty_after_normalization_become_null(spark):
    assert evaluate_expression(spark, strip_hyphens("text"), ["A-B-1", "--"]) == {
        "A-B-1": "AB1",
        "--": None,
    }
    assert evaluate_expression(spark, alphanumeric_code("text"), ["a.ß-1 ", "é"]) == {
        "a.ß-1 ": "A1",
        "é": None,
    }
    assert evaluate_expression(spark, trim_to_null("text"), [" \ta\u00a0 ", "  "]) == {
        " \ta\u00a0 ": "\ta\u00a0",
        "  ": None,
    }


def test_concat_failure_reasons_preserves_order_and_skips_null_conditions(spark):
    checks = [(F.col("text").contains("a"), "A"), (F.col("text").contains("b"), "B")]
    expected = {"ba": "A,B", "b": "B", "c": None, None: None}
    assert (
        evaluate_expression(
            spark, concat_failure_reasons(*checks, separator=","), expected
        )
        == expected
    )


def test_totals_preserve_decimal_scale_and_default_to_zero(spark):
    amounts_df = spark.sql(
        "SELECT CAST(x AS DECIMAL(37,10)) AS x FROM VALUES (1.0000000001), (-3), (NULL) AS t(x)"
    )
    totals_df = amounts_df.agg(
        total("x"), positive_total("x"), negative_total("x"), total("x", where="x > 5")
    )
    assert tuple(totals_df.first()) == (
        Decimal("-1.9999999999"),
        Decimal("1.0000000001"),
        3,
        0,
    )
    assert {dtype for _, dtype in totals_df.dtypes} == {"decimal(38,10)"}


def test_deterministic_sum_does_not_depend_on_partitioning(spark):
    sums = {
        spark.range(1, 5000, numPartitions=n)
        .agg(deterministic_sum("ln(id)"))
        .first()[0]
        for n in (1, 3, 7)
    }
    assert len(sums) == 1


def test_date_functions_ignore_session_time_zone(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2023-03-31 23:59:59.999999' AS moment"
    )
    month, age = timestamps_df.select(
        month_start("moment"), age_in_days("moment", date(2023, 4, 1))
    ).first()
    assert (month, age) == (date(2023, 3, 1), 1)


def test_load_settings_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        billed_account = "1"
        item_codes.suffixes = ["BOX"]
        routes.77 = {invoice_type = 1, credit_type = 2}
        revenue_share.route = {invoice_type = 3, credit_type = 4}
        """)
    settings = load_settings(str(path))
    assert (settings.billed_account, settings.feed_customer) == (
        "1",
        DEFAULTS.feed_customer,
    )
    assert settings.item_codes == ItemCodeRule(suffixes=("BOX",))
    assert settings.routes == {"77": Route(1, 2)}
    assert settings.revenue_share == RevenueShareRule(route=Route(3, 4))


def test_load_settings_rejects_unknown_key(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('biled_account = "1"')
    with pytest.raises(TypeError, match="biled_account"):
        load_settings(str(path))
