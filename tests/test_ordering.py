import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ordering
from ledgerflow.operators.numbering import compute_line_ranges, number_documents
from ledgerflow.operators.ordering import KeyRanges, nulls_last, with_running_totals
from tests.support import get_final_plan, collect_sorted_tuples


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the range size limit so a few thousand rows span as many ranges as a large table."""
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 30)


def create_skewed_dataframe(spark, num_rows):
    """Create unsorted rows: a third share one owner, a sixth have a null owner, and the rest form small groups."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "xxhash64(id) AS sequence_no",
        "CASE WHEN id % 3 = 0 THEN 'hot \"one\"' WHEN id % 6 <> 1 THEN string(id % 211) END AS owner",
        "if(id % 7 = 0, NULL, TIMESTAMP_NTZ '2023-03-12 02:00:00' + id % 50 * INTERVAL 1 MICROSECOND) AS moment",
        "CAST(if(id % 11 = 0, NULL, (id - 900) * 1.0000000001) AS DECIMAL(38,10)) AS amount",
    )


@pytest.mark.parametrize(
    ("size", "group", "include_current"),
    [
        (3000, ["owner"], True),
        (3000, ["owner"], False),
        (3000, [], True),
        (5, ["owner"], True),
        (0, [], False),
    ],
)
def test_running_totals_match_window_functions(spark, size, group, include_current):
    df = create_skewed_dataframe(spark, size)
    sparse_expr = "CASE WHEN sequence_no % 97 = 0 THEN struct(moment, amount) END"
    actual_df = with_running_totals(
        df,
        group=group,
        order=[*nulls_last("moment"), "sequence_no"],
        rank_as="place",
        sums={"balance": "amount"},
        latest={"last_rare": sparse_expr},
        include_current=include_current,
    )
    window = f"""OVER (PARTITION BY {group[0] if group else 1} ORDER BY moment NULLS LAST, sequence_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if include_current else "1 PRECEDING"})"""
    expected_df = df.selectExpr(
        "*",
        f"count(*) {window}",
        f"coalesce(sum(amount) {window}, 0)",
        f"last({sparse_expr}, true) {window}",
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert dict(actual_df.dtypes)["balance"] == "decimal(38,10)"


def test_ranges_preserve_key_order_and_split_skewed_group(spark):
    df = create_skewed_dataframe(spark, 30_000)
    sort_key = "struct(owner, sequence_no)"
    ranged_df = KeyRanges.sample(df, sort_key).assign(df)
    range_ids = [
        row["_range"]
        for row in ranged_df.orderBy(F.expr(sort_key)).select("_range").collect()
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < 30_000 / 6


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_numbering_matches_sequential_counter(spark, size):
    df = create_skewed_dataframe(spark, size).filter("owner IS NOT NULL")
    numbered = number_documents(df, ["owner"], start=7_000_000_000)

    expected = []
    next_number = 7_000_000_000
    previous_owner = None
    for owner, sequence_no in collect_sorted_tuples(df, "owner", "sequence_no"):
        if owner != previous_owner:
            previous_owner = owner
            next_number = next_number + 1
            line_number = 0
        line_number += 1
        expected.append((sequence_no, next_number - 1, line_number))
    assert collect_sorted_tuples(
        numbered.rows, "sequence_no", "first_number", "line_number"
    ) == sorted(expected)
    assert numbered.next_number == next_number


def test_numbering_is_independent_of_range_boundaries(spark):
    full_df = create_skewed_dataframe(spark, 3000)
    subset_df = full_df.filter("owner IS NOT NULL AND sequence_no % 40 = 0")
    with_default_ranges = number_documents(subset_df, ["owner"], 1)
    with_empty_ranges = number_documents(
        subset_df, ["owner"], 1, compute_line_ranges(full_df, ["owner"])
    )
    assert collect_sorted_tuples(with_empty_ranges.rows) == collect_sorted_tuples(
        with_default_ranges.rows
    )


def test_numbering_shuffles_once_and_avoids_single_partition(spark):
    plan = get_final_plan(
        number_documents(create_skewed_dataframe(spark, 3000), ["owner"], 1).rows
    )
    assert plan.count("Exchange") == 1
    assert "SinglePartition" not in plan
