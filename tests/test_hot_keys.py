"""Tests that joins on hot or null keys avoid partition skew, even with auto-broadcast and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.audits.interface import with_rule_violations
from ledgerflow.models.unusual_invoices import with_line_baselines
from ledgerflow.sources.schemas import DISTRIBUTIONS, GROUP_KEY, LINES
from ledgerflow.sources.scratch import materialize
from tests.shop import distribution, line
from tests.support import create_dataframe

NUM_ROWS = 120_000


@pytest.fixture
def lines(spark, configure):
    """Return skewed lines that share one customer, item and transaction type and have a null group key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    template_df = create_dataframe(spark, LINES, [line(1, None)])
    literal_columns = [
        F.lit(value).cast(dtype).alias(name)
        for value, (name, dtype) in zip(template_df.first(), template_df.dtypes)
    ]
    return materialize(spark.range(NUM_ROWS, numPartitions=24).select(literal_columns))


def get_max_partition_size(df):
    by_partition = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("used")
    ).groupBy("task")
    return max(
        count for _, count, _ in by_partition.agg(F.count("*"), F.max("used")).collect()
    )


def test_line_validation_avoids_skew_on_unmatched_hot_item_and_customer(spark, lines):
    master_dfs = (
        create_dataframe(spark, name, [])
        for name in ("trx_types", "catalog_items", "cust_accounts")
    )
    assert (
        get_max_partition_size(with_rule_violations(lines, *master_dfs)) < NUM_ROWS / 4
    )


@pytest.mark.parametrize("group_key", [None, "one for all"])
def test_invoice_scoring_avoids_skew_on_null_or_hot_group_key(spark, lines, group_key):
    keyed_df = lines.withColumn(GROUP_KEY, F.coalesce(GROUP_KEY, F.lit(group_key)))
    result_df = with_line_baselines(
        keyed_df, create_dataframe(spark, DISTRIBUTIONS, [distribution("one for all")])
    )
    assert get_max_partition_size(result_df) < NUM_ROWS / 4
