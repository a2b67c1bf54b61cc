"""Gapless, deterministic invoice and line numbering without a sequential counter."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerflow.operators.ordering import KeyRanges, with_range_offset

_RANGE_OFFSET_SCHEMA = StructType().add("number", LongType()).add("lines", LongType())


class NumberingResult(NamedTuple):
    """The numbered rows and the next available number."""

    rows: DataFrame
    next_number: int


def get_next_invoice_number(lines: DataFrame) -> int:
    """Return the maximum invoice number across all systems plus one, or 1 if there is none."""
    return lines.selectExpr("coalesce(max(trx_number), 0) + 1").first()[0]


def compute_line_ranges(
    rows: DataFrame, document_keys: Sequence[str], line_order: str = "sequence_no"
) -> KeyRanges:
    """Compute evenly sized key ranges in numbering order: by document, then by the columns in ``line_order``."""
    return KeyRanges.sample(rows, f"struct({', '.join(document_keys)}, {line_order})")


def number_documents(
    rows: DataFrame,
    document_keys: Sequence[str],
    start: int,
    ranges: KeyRanges | None = None,
    line_order: str = "sequence_no",
) -> NumberingResult:
    """Add ``first_number``, consecutive from ``start`` in document order, and ``line_number`` from 1.

    A single shuffle on the ranges from ``compute_line_ranges`` produces both, and distributes a standing
    document that dominates the feed across many tasks. ``ranges`` may come from any DataFrame with
    roughly the same rows.
    """
    key_expr = ", ".join(document_keys)
    ranges = ranges or compute_line_ranges(rows, document_keys, line_order)
    ranged = ranges.assign(rows)
    line_counts = ranged.groupBy("_range", *document_keys).agg(
        F.expr("count(*) AS lines")
    )
    summaries = line_counts.groupBy("_range").agg(
        F.expr("count(*) AS documents"),
        F.expr(f"min(struct({key_expr})) AS first"),
        F.expr(f"max(struct(struct({key_expr}) AS document, lines)) AS last"),
    )
    offsets, next_number = _compute_range_offsets(summaries.collect(), start)

    within_range = ranges.shuffle(ranged).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY _range, {key_expr} ORDER BY {line_order}) AS _line",
    )
    ranked = within_range.selectExpr(
        "*",
        f"dense_rank() OVER (PARTITION BY _range ORDER BY {key_expr}) - 1 AS _earlier",
    )
    numbered = with_range_offset(ranked, offsets, _RANGE_OFFSET_SCHEMA).selectExpr(
        "* EXCEPT (_range, _line, _earlier, _opening)",
        "_opening.number + _earlier AS first_number",
        "CASE WHEN _earlier = 0 THEN _opening.lines ELSE 0 END + _line AS line_number",
    )
    return NumberingResult(numbered, next_number)


def _compute_range_offsets(
    summaries: list[Row], start: int
) -> tuple[dict[int, dict[str, int]], int]:
    """Return the offset of each range and the next available number.

    An offset holds the number of the range's first document and that document's line count in earlier ranges.
    """
    offsets = {}
    next_number = start
    previous_document = None
    line_offset = 0
    for summary in sorted(summaries, key=lambda summary: summary["_range"]):
        if summary.first == previous_document:
            next_number -= 1
        else:
            line_offset = 0
        offsets[summary["_range"]] = {"number": next_number, "lines": line_offset}
        next_number += summary.documents
        previous_document = summary.last.document
        line_offset = summary.last.lines + (
            line_offset if summary.documents == 1 else 0
        )
    return offsets, next_number
