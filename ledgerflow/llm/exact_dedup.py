"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and the filters
are then merged by shard. This avoids skew: a text with a million duplicates becomes one counter rather than a
million rows in one task. Only texts whose fingerprint occurs more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import find_runs
from ledgerflow.llm.corpus import ROW_KEY, keep_one_per_group, select_keyed_texts
from ledgerflow.llm.quotient_filter import QuotientFilter
from ledgerflow.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_small,
    non_text_columns,
    map_texts,
    checkpoint_to_storage,
)
from ledgerflow.operators.lookup import join_lookup, join_skewed

FINGERPRINT_BITS = 56
ROWS_PER_FILTER = 500_000


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = FINGERPRINT_BITS,
    rows_per_filter: int = ROWS_PER_FILTER,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if identical after ASCII lowercasing, with null treated as empty. The largest id in each
    group is kept; a null id is kept only if the group has no other. Identical rows each count towards
    ``group_size`` and all get the same result. Lowering ``fingerprint_bits`` (at most 60) shrinks the filters
    and produces more candidates to verify, but never changes the result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    with_groups = _with_duplicate_groups(docs, fingerprint_bits, rows_per_filter)
    return with_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with all its columns, even if that row is repeated."""
    duplicates = _with_duplicate_groups(docs, FINGERPRINT_BITS, ROWS_PER_FILTER).filter(
        "group_size > 1"
    )
    return keep_one_per_group(
        docs,
        checkpoint_to_storage(duplicates.selectExpr(*ROW_KEY, "text_sha256 AS group")),
        F.col("doc_id"),
    )


def find_duplicate_fingerprints(
    df: DataFrame, bits: int, rows_per_filter: int = ROWS_PER_FILTER
) -> DataFrame:
    """Return each duplicated ``fingerprint`` (``bits`` wide) in the checkpointed ``df``, with its ``count``."""
    shard_bits = min((df.count() // rows_per_filter).bit_length(), bits - 1)
    low_bits = bits - shard_bits

    def build_filters(batches: Batches) -> Batches:
        for fingerprints in _iter_sorted_chunks(batches, rows_per_filter):
            shard_starts, _ = find_runs(fingerprints >> low_bits)
            parts = np.split(fingerprints & ((1 << low_bits) - 1), shard_starts[1:])
            filters = [QuotientFilter.of(part, low_bits).to_bytes() for part in parts]
            yield pa.record_batch(
                {"shard": fingerprints[shard_starts] >> low_bits, "filter": filters}
            )

    def merge_filters(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        merged = []
        for batch in batches:
            merged = [
                QuotientFilter.merged(
                    [
                        *merged,
                        *map(QuotientFilter.from_bytes, batch["filter"].to_pylist()),
                    ]
                )
            ]
        fingerprints, counts = merged[0].entries()
        fingerprints |= key[0].as_py() << low_bits
        yield pa.record_batch(
            {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
        )

    filters = df.select("fingerprint").mapInArrow(
        build_filters, "shard bigint, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint bigint, count bigint"
    )


def _with_duplicate_groups(
    docs: DataFrame, bits: int, rows_per_filter: int
) -> DataFrame:
    if not 1 <= bits <= 60:
        raise ValueError("Fingerprints must have from 1 to 60 bits.")
    texts = select_keyed_texts(docs)
    digests = map_texts(
        texts, _digest_batch, "doc_id bigint, text_key bigint, text_sha256 string"
    )
    fingerprint = F.shiftright(
        F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint"), 60 - bits
    )
    digests = checkpoint_to_storage(digests.withColumn("fingerprint", fingerprint))
    duplicate_fingerprints = checkpoint_to_storage(
        find_duplicate_fingerprints(digests, bits, rows_per_filter)
    )
    candidates = checkpoint_to_storage(
        join_skewed(digests, duplicate_fingerprints, ["fingerprint"], "semi")
        .select(*ROW_KEY)
        .distinct()
    )
    with_groups = join_skewed(
        digests,
        checkpoint_to_storage(_verify_candidates(texts, candidates)),
        ["text_sha256"],
    )
    singleton_defaults = {
        "keep_id": F.coalesce("keep_id", "doc_id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return with_groups.withColumns(singleton_defaults)


def _verify_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by their normalized bytes. Partial aggregation shuffles only one copy of a text per task."""
    candidate_texts = join_lookup(
        texts,
        broadcast_if_small(candidates, candidates.count()),
        ROW_KEY,
        "semi",
        nulls_match=True,
    )
    normalized = (
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        .cast("binary")
        .alias("bytes")
    )
    groups = candidate_texts.groupBy(normalized).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return groups.filter("group_size > 1").selectExpr(
        "sha2(bytes, 256) AS text_sha256", "keep_id", "group_size"
    )


def _digest_batch(batch: pa.RecordBatch) -> Columns:
    normalized = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
    return {
        **non_text_columns(batch),
        "text_sha256": [hashlib.sha256(text).hexdigest() for text in normalized],
    }


def _iter_sorted_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in sorted chunks of about ``chunk_size`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield np.sort(np.concatenate(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield np.sort(np.concatenate(buffer))
