"""Exact ranks and running totals over groups of any size, up to a whole table.

A plain window sends each group to one task. Here the rows are range-partitioned about evenly by sort
key, the window runs within each range, and each range is offset by the totals of the preceding ones.
Sampling only determines the range boundaries and never affects results. A row's range depends only on
its own values, so a recomputed task assigns it to the same partition.

The input is read several times. Pass a scan or a materialized DataFrame, not an expensive plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import localcontext
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

# Each range is one task. Small inputs get fewer ranges than there are cores; large ones get as many as needed.
MIN_ROWS_PER_RANGE = 20_000
# A task buffers its rows in up to two sorts and a window at once, and spills whatever does not fit in memory.
MAX_ROWS_PER_RANGE = 400_000
SAMPLES_PER_RANGE = 200
# These limit all data collected on a single node: the sample, and one row of totals per range.
MAX_RANGES = 65_536
MAX_SAMPLE = 1_000_000


@dataclass(frozen=True)
class KeyRanges:
    """Ascending range partition boundaries for ``key``, an SQL struct expression."""

    key: str
    key_type: StructType
    bounds: Sequence[Row]

    @classmethod
    def sample(cls, df: DataFrame, key: str) -> KeyRanges:
        num_rows = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_ranges = min(
            MAX_RANGES,
            max(
                2,
                min(num_cores, num_rows // MIN_ROWS_PER_RANGE),
                num_rows // MAX_ROWS_PER_RANGE,
            ),
        )
        fraction = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLE, num_rows) / max(
            num_rows, 1
        )
        sorted_keys = df.sample(fraction, seed=0).selectExpr(
            f"sort_array(collect_list({key})) AS keys"
        )
        bounds_expr = f"transform(sequence(1L, {num_ranges - 1}L), cut -> get(keys, int(cut * size(keys) DIV {num_ranges})))"
        bounds = sorted_keys.selectExpr(f"array_compact({bounds_expr})")
        key_type = bounds.schema[0].dataType.elementType
        # If the sample is empty, use a single all-null boundary, which sorts before any other key.
        return cls(
            key, key_type, bounds.first()[0] or [Row(**dict.fromkeys(key_type.names))]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries less than or equal to the row's key.

        This is a binary search with one projection per level, so it stays within whole-stage codegen.
        """
        pivots = {}
        search_exprs = {"_key": self.key}
        node = "0"
        for level in reversed(range(len(self.bounds).bit_length())):
            pivots[f"_pivots{level}"] = struct_array(
                self.bounds[2**level - 1 :: 2 ** (level + 1)], self.key_type
            )
            search_exprs[f"_node{level}"] = (
                f"2 * {node} + if(get(_pivots{level}, {node}) <= _key, 1, 0)"
            )
            node = f"_node{level}"
        searched = df.withColumns(pivots).selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in search_exprs.items())
        )
        return searched.selectExpr(
            f"* EXCEPT ({', '.join([*pivots, *search_exprs])})", f"{node} AS _range"
        )

    def shuffle(self, ranged: DataFrame) -> DataFrame:
        """Repartition to one partition per range. Hash partitioning would give some several ranges and others none."""
        return ranged.repartitionById(len(self.bounds) + 1, "_range")


def struct_array(
    rows: Iterable[Row | Mapping[str, Any] | None], element_type: StructType
) -> Column:
    """Build a literal array of structs in a single call, regardless of its length."""

    def to_serializable(value: Any) -> Any:
        fields = value.asDict() if isinstance(value, Row) else value
        return (
            {name: to_serializable(item) for name, item in fields.items()}
            if isinstance(fields, Mapping)
            else value
        )

    json_text = json.dumps([to_serializable(row) for row in rows], default=str)
    return F.from_json(
        F.lit(json_text), f"array<{element_type.simpleString()}>", {"mode": "FAILFAST"}
    )


def with_range_offset(
    ranged: DataFrame, offsets: Mapping[int, Mapping[str, Any]], kind: StructType
) -> DataFrame:
    """Add ``_opening``, the offset struct for the row's ``_range``, or null if it has none."""
    offsets_by_range = [
        offsets.get(index) for index in range(max(offsets, default=-1) + 1)
    ]
    return ranged.withColumn(
        "_opening", F.get(struct_array(offsets_by_range, kind), "_range")
    )


def nulls_last(name: str) -> tuple[str, str]:
    """Return sort keys that order the column ascending with nulls last."""
    return f"{name} IS NULL", name


def with_running_totals(
    df: DataFrame,
    *,
    order: Sequence[str],
    group: Sequence[str] = (),
    rank_as: str | None = None,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per ``group``, in ascending ``order`` with nulls first.

    ``rank_as`` names a running row count column. Each entry in ``sums`` adds the running sum of an SQL
    expression (zero before the first value), and each entry in ``latest`` adds an expression's last
    non-null value. Ties are ordered arbitrarily.
    """
    sums, latest = {**({rank_as: "1"} if rank_as else {}), **(sums or {})}, latest or {}
    group_key = f"struct({', '.join(group)})" if group else "0"
    # The group hash comes first because it short-circuits most comparisons.
    key_fields = "".join(
        f", {expr} AS part{i}" for i, expr in enumerate([*group, *order])
    )
    ranges = KeyRanges.sample(
        df, f"struct(xxhash64({group_key}) AS group_hash{key_fields})"
    )
    ranged = ranges.assign(df)

    window_spec = f"""OVER (
        PARTITION BY {", ".join(["_range", *group])} ORDER BY {", ".join(order)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if include_current else "1 PRECEDING"})"""
    within_range = ranges.shuffle(ranged).selectExpr(
        "*",
        *(f"sum({expr}) {window_spec} AS {name}" for name, expr in sums.items()),
        *(
            f"last({expr}, true) {window_spec} AS {name}"
            for name, expr in latest.items()
        ),
    )

    subtotals = _aggregate_boundary_groups(ranged, ranges, group_key, sums, latest)
    with_offsets = with_range_offset(
        within_range,
        _compute_range_offsets(subtotals.collect(), sums, latest),
        subtotals.schema,
    )
    offset_expr = f"(CASE WHEN _opening._group = {group_key} THEN _opening END)"
    return with_offsets.selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            _exact_sum(name, f"{offset_expr}.{name}", subtotals.schema[name].dataType)
            + f" AS {name}"
            for name in sums
        ),
        *(f"coalesce({name}, {offset_expr}.{name}) AS {name}" for name in latest),
    )


def _aggregate_boundary_groups(
    ranged: DataFrame,
    ranges: KeyRanges,
    group_key: str,
    sums: Mapping[str, str],
    latest: Mapping[str, str],
) -> DataFrame:
    """Compute per-range subtotals for groups that span a range boundary. A range has at most two such groups."""
    hashes = ", ".join(sorted({f"{bound.group_hash or 0}L" for bound in ranges.bounds}))
    sum_exprs = [f"sum({expr}) AS {name}" for name, expr in sums.items()]
    latest_exprs = [
        f"max_by({expr}, {ranges.key}) FILTER (WHERE ({expr}) IS NOT NULL) AS {name}"
        for name, expr in latest.items()
    ]
    boundary_rows = ranged.filter(f"xxhash64({group_key}) IN ({hashes})")
    return boundary_rows.groupBy("_range", F.expr(f"{group_key} AS _group")).agg(
        *map(F.expr, sum_exprs + latest_exprs)
    )


def _compute_range_offsets(
    subtotals: list[Row], sums: Iterable[str], latest: Iterable[str]
) -> dict[int, dict[str, Any]]:
    """Map each range to the group that continues from earlier ranges, with its cumulative totals from those ranges."""
    offsets, totals_by_group = {}, {}
    with localcontext(prec=38):
        for row in sorted(subtotals, key=lambda row: row["_range"]):
            group = row["_group"]
            previous_totals = totals_by_group.get(group, {})
            if previous_totals:
                offsets[row["_range"]] = {"_group": group, **previous_totals}
            totals_by_group[group] = {
                **{
                    name: previous_totals.get(name, 0) + (row[name] or 0)
                    for name in sums
                },
                **{
                    name: previous_totals.get(name) if row[name] is None else row[name]
                    for name in latest
                },
            }
    return offsets


def _exact_sum(left: str, right: str, kind: DataType) -> str:
    """Build SQL that adds two sums, treating null as zero.

    Decimal operands are capped at precision 37 because at 38 Spark would drop a decimal place.
    """
    operand_type = (
        DecimalType(min(kind.precision, 37), kind.scale)
        if isinstance(kind, DecimalType)
        else kind
    )
    terms = (
        f"CAST(coalesce({term}, 0) AS {operand_type.simpleString()})"
        for term in (left, right)
    )
    return f"CAST({' + '.join(terms)} AS {kind.simpleString()})"
