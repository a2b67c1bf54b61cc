"""Helpers for reading documents and joining narrow results back to their source rows.

Ids may be null or duplicated, so results identify a row by ``ROW_KEY``: its id and a hash of its text.
Rows with the same key are indistinguishable to every operator and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import parent_indices, list_lengths
from ledgerflow.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_texts,
    checkpoint_to_storage,
)
from ledgerflow.llm.words import Words
from ledgerflow.operators.lookup import join_lookup, join_skewed

ROW_KEY = ("doc_id", "text_key")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_key", F.xxhash64("text"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, regardless of input order and partitioning.

    A hash threshold prefilters the input to about twice that many rows, so the final sort is small at any scale.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 53))
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(row_hash < int(fraction * (1 << 53)))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def drop_rows_by_key(docs: DataFrame, checkpointed_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` is in ``checkpointed_keys``, preserving all columns."""
    return _filter_by_keys(docs, checkpointed_keys, "anti").select("row.*")


def keep_one_per_group(docs: DataFrame, members: DataFrame, rank: Column) -> DataFrame:
    """Deduplicate documents by ``group`` in the checkpointed ``members``, keeping one row with the highest ``rank``."""
    ranked = members.select(
        *ROW_KEY, "group", F.struct(rank.alias("rank"), "text_key").alias("rank")
    )
    max_ranks = (
        ranked.groupBy("group")
        .agg(F.max("rank").alias("best"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    grouped_by_key = join_skewed(
        ranked, checkpoint_to_storage(max_ranks), ["group"], "inner"
    ).groupBy(*ROW_KEY, F.expr("rank = best AS kept"))
    duplicate_keys = checkpoint_to_storage(
        grouped_by_key.count().filter("NOT kept OR `count` > 1")
    )
    retained_docs = drop_rows_by_key(docs, duplicate_keys)
    repeated_best_keys = duplicate_keys.filter("kept")
    if repeated_best_keys.isEmpty():
        return retained_docs
    deduplicated = (
        _filter_by_keys(docs, repeated_best_keys, "semi")
        .groupBy(*ROW_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return retained_docs.union(deduplicated.select("row.*"))


def fetch_passages(
    texts: DataFrame,
    spans: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    *,
    sparse: bool = False,
) -> DataFrame:
    """Add a ``text`` column to the checkpointed spans: up to ``length`` words from word ``start`` of the document.

    Spans are grouped by row key first, so a long text is not copied or tokenized once per span.
    With ``sparse``, the spans are broadcast if they are small enough, to avoid shuffling the texts.
    """
    span_columns = [name for name in spans.columns if name not in ROW_KEY]
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct(*span_columns)).alias("places")
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = tokenize(batch["text"])
        row_indices = parent_indices(list_lengths(batch["places"]))
        span_fields = dict(zip(span_columns, batch["places"].flatten().flatten()))
        starts = span_fields["start"].to_numpy()
        lengths = np.minimum(
            span_fields["length"].to_numpy(), words.counts[row_indices] - starts
        )
        keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
        return {
            **keys,
            **span_fields,
            "text": words.joined(words.offsets[row_indices] + starts, lengths),
        }

    if sparse:
        spans_by_row = broadcast_if_small(spans_by_row, spans.count())
    texts_with_spans = join_lookup(
        texts, spans_by_row, ROW_KEY, "inner", nulls_match=True
    )
    return map_texts(
        texts_with_spans,
        extract_passages,
        ", ".join(
            f"{name} {dtype}" for name, dtype in [*spans.dtypes, ("text", "string")]
        ),
    )


def _filter_by_keys(
    docs: DataFrame, checkpointed_keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents by key, nesting their original columns in the ``row`` struct to avoid name collisions."""
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_key"),
    )
    keys = broadcast_if_small(
        checkpointed_keys.select(*ROW_KEY), checkpointed_keys.count()
    )
    return join_lookup(keyed_docs, keys, ROW_KEY, how, nulls_match=True)
