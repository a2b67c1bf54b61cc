"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., CVPR 2012).

Two fingerprints within Hamming distance ``k`` are within ``k // 2`` in at least one half. Each fingerprint is
therefore indexed by both halves, probes the index with the small Hamming ball around each half, and is
checked against the candidates on the full distance. Oversized buckets are neither truncated nor compared
pairwise: they are searched recursively on the two halves of their remaining free bits.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    flatten_values,
    parent_indices,
    concat_ranges,
    list_lengths,
)
from ledgerflow.llm.corpus import ROW_KEY, keep_one_per_group, select_keyed_texts
from ledgerflow.llm.tasks import (
    Batches,
    Columns,
    non_text_columns,
    map_texts,
    checkpoint_to_storage,
)
from ledgerflow.llm.words import Words, hash_strings
from ledgerflow.operators.components import (
    connected_components,
    local_connected_components,
)
from ledgerflow.operators.lookup import join_without_broadcast, join_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 256
# The last level leaves 8 bits free, so its buckets hold at most 256 distinct fingerprints.
SEGMENT_WIDTHS = (32, 16, 8)
_BUCKET = ("free_from", "fixed_bits")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Null texts and texts
    without words have fingerprint zero and are matched like any other. Duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_duplicate_groups(
        docs, shingle_words, max_distance, bucket_size
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component, preserving all columns."""
    members = _with_duplicate_groups(
        docs, shingle_words, max_distance, BUCKET_SIZE
    ).select(*ROW_KEY, "group")
    return keep_one_per_group(
        docs, checkpoint_to_storage(members), F.bitwise_not("doc_id")
    )


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash by strict bitwise majority of its shingle hashes. A short text is a single shingle."""
    words = Words.split(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    hashes = hash_strings(
        words.joined(
            concat_ranges(words.offsets[:-1], shingle_counts),
            np.repeat(shingle_lengths, shingle_counts),
        )
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    histogram_offsets = parent_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the full set of matching pairs.

    ``fingerprints`` must be distinct and already materialised.
    """
    entries = fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("sought"), F.lit(0).alias("free_from")
    )
    probes, neighbour_dfs = entries, []
    for width in SEGMENT_WIDTHS:
        entries, probes = _fix_segment(entries, width, 0), _fix_segment(
            probes, width, max_distance
        )
        if width == SEGMENT_WIDTHS[0]:
            # Matching is symmetric, so only probe from the side with the larger segment.
            probes = probes.filter("sought <= fingerprint")
        oversized = (
            entries.groupBy(*_BUCKET)
            .count()
            .filter(F.col("count") > bucket_size)
            .select(*_BUCKET)
        )
        if (
            width == SEGMENT_WIDTHS[-1]
            or (skewed_buckets := checkpoint_to_storage(oversized)).isEmpty()
        ):
            neighbour_dfs.append(_find_neighbours(entries, probes, max_distance))
            break
        non_skewed_dfs = (
            join_skewed(rows, skewed_buckets, _BUCKET, "anti")
            for rows in (entries, probes)
        )
        neighbour_dfs.append(_find_neighbours(*non_skewed_dfs, max_distance))
        entries, probes = (
            checkpoint_to_storage(join_skewed(rows, skewed_buckets, _BUCKET, "semi"))
            for rows in (entries, probes)
        )
    return reduce(DataFrame.union, neighbour_dfs).mapInArrow(
        _reduce_to_spanning_edges, "node bigint, other bigint"
    )


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    schema = "doc_id bigint, text_key bigint, fingerprint bigint"
    rows = checkpoint_to_storage(
        map_texts(
            select_keyed_texts(docs), partial(_fingerprint_batch, shingle_words), schema
        )
    )
    distinct_df = checkpoint_to_storage(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        link_fingerprints(distinct_df, max_distance, bucket_size)
    )
    linked_df = checkpoint_to_storage(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_ids = linked_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = join_skewed(linked_df.drop("first_id"), component_ids, ["component"])
    groups = distinct_df.join(labelled_df, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS group",
        "coalesce(component_id, first_id) AS component_id",
    )
    return join_without_broadcast(rows, groups, ["fingerprint"])


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    return {
        **non_text_columns(batch),
        "fingerprint": compute_simhashes(batch["text"], shingle_words),
    }


def _fix_segment(rows: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Generate bucket keys by fixing either half of each row's free bits to every value in that half's Hamming ball.

    ``sought`` is the fingerprint with all bit flips so far applied. Each flip counts against ``max_distance``.
    """
    flip_positions = (
        bits
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    )
    flip_masks_sql = ", ".join(
        f"{sum(1 << bit for bit in bits)}L" for bits in flip_positions
    )
    halves = rows.selectExpr("*", f"explode(array(0, {width})) AS half")
    flips = halves.selectExpr("*", f"explode(array({flip_masks_sql})) AS flip")
    flipped_df = flips.filter(
        f"2 * bit_count(flip) <= {max_distance} - bit_count(sought ^ fingerprint)"
    ).selectExpr(
        "fingerprint",
        "sought ^ shiftleft(flip, free_from + half) AS sought",
        f"free_from + {width} - half AS free_from",
    )
    return flipped_df.selectExpr(
        "*", f"sought & ~shiftleft({(1 << width) - 1}L, free_from) AS fixed_bits"
    )


def _find_neighbours(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Return each probe's fingerprint with the ``near`` fingerprints in its bucket, dropping unmatched probes."""
    buckets = entries.groupBy(*_BUCKET).agg(
        F.collect_list("fingerprint").alias("filed")
    )
    candidates = join_without_broadcast(
        probes.drop("sought"), buckets, _BUCKET, "inner"
    )
    neighbours_sql = f"filter(filed, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    return candidates.selectExpr("fingerprint", neighbours_sql).filter("size(near) > 0")


def _reduce_to_spanning_edges(batches: Batches) -> Batches:
    """Reduce each batch's edges to a spanning forest, to avoid emitting every pair in a dense component."""
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), list_lengths(batch["near"])
        )
        nodes, endpoints = np.unique(
            np.append(sources, flatten_values(batch["near"])), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
