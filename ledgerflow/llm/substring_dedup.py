"""Exact substring deduplication across a corpus, using one FM-index per shard.

Streaming every document through every shard would take quadratic time, so the corpus is sharded by content.
Each sliding window of words has an *anchor* (its minimizer): the n-gram with the lowest hash. Consecutive windows
with the same anchor form a *passage*, and passages are partitioned by anchor. Identical windows have the same
anchor and therefore land in the same shard. Each shard indexes its passages and queries them against that index;
a matching statistic of at least the window length marks a duplicated interval.

Three optimisations keep the shards small without missing any duplicates. Passages whose anchor occurs only once are
filtered out. Identical passages are deduplicated and flagged as repeated. Passages with a skewed anchor (one shared
by too many distinct passages) are split into single windows that serve as their own anchors.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import to_list_array, find_runs
from ledgerflow.llm.corpus import ROW_KEY, fetch_passages, select_keyed_texts
from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.tasks import (
    Columns,
    TempTableStore,
    non_text_columns,
    map_groups,
    map_texts,
    checkpoint_to_storage,
)
from ledgerflow.llm.words import Words
from ledgerflow.operators.lookup import join_lookup, join_skewed

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
PASSAGES_PER_SHARD = 4096
_PASSAGE_KEY = ("anchor", "digest")
_OCCURRENCES_SCHEMA = "doc_id bigint, text_key bigint, start int, length int, anchor bigint, digest bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, end_word: bigint>>, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    passages_per_shard: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals, and the
    remaining ``text``, joined by single spaces. All occurrences are removed, so no tie-breaking is needed, and
    duplicates are detected on the original input. Null texts and texts shorter than a window lose no words.
    Duplicate rows match each other, so each copy loses every word. ``anchor_words`` and ``passages_per_shard``
    only affect performance. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    occurrences = _find_candidate_occurrences(
        texts.withColumn("start", F.lit(0)),
        window_words,
        min(anchor_words, window_words),
    )
    passages = _deduplicate_passages(occurrences)
    skewed_anchors = checkpoint_to_storage(
        passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > passages_per_shard)
        .select("anchor")
    )
    if not skewed_anchors.isEmpty():
        skewed_occurrences = checkpoint_to_storage(
            join_skewed(occurrences, skewed_anchors, ["anchor"], "semi")
            .drop(*_PASSAGE_KEY)
            .distinct()
        )
        windows = _find_candidate_occurrences(
            fetch_passages(texts, skewed_occurrences, Words.split),
            window_words,
            window_words,
        )
        passages = checkpoint_to_storage(
            join_skewed(passages, skewed_anchors, ["anchor"], "anti").unionByName(
                _deduplicate_passages(windows)
            )
        )
        occurrences = occurrences.unionByName(windows)

    shard = F.pmod(
        F.xxhash64("anchor"),
        F.lit(max(math.ceil(passages.count() / passages_per_shard), 1)),
    )
    # Duplicate rows each return the same passages, but the shard needs only one copy.
    passage_texts = (
        fetch_passages(texts, passages, Words.split)
        .select(*_PASSAGE_KEY, "repeated", "text")
        .distinct()
    )
    sharded_passages = passage_texts.withColumn("shard", shard)
    find_intervals = partial(_find_repeated_intervals, window_words)
    repeated_intervals = checkpoint_to_storage(
        map_groups(
            "shard",
            find_intervals,
            "anchor bigint, digest bigint, first int, end int",
            sharded_passages,
        )
    )

    grouped_intervals = join_skewed(
        occurrences, repeated_intervals, _PASSAGE_KEY, "inner"
    ).groupBy(*ROW_KEY)
    intervals_per_row = grouped_intervals.agg(
        F.expr(
            "collect_set(struct(start + first AS first, start + end AS end)) AS intervals"
        )
    )
    return map_texts(
        join_lookup(texts, intervals_per_row, ROW_KEY, nulls_match=True),
        _remove_intervals,
        _RESULT_SCHEMA,
    )


def _find_candidate_occurrences(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return passage occurrences whose anchor is not unique. ``start`` is each text's word offset in its source row."""
    with TempTableStore() as temp_tables:
        occurrences = temp_tables.put(
            map_texts(
                texts, partial(_cut, window_words, anchor_words), _OCCURRENCES_SCHEMA
            )
        )
        repeated_anchors = checkpoint_to_storage(
            occurrences.groupBy("anchor").count().filter("`count` > 1").select("anchor")
        )
        return checkpoint_to_storage(
            join_skewed(occurrences, repeated_anchors, ["anchor"], "semi")
        )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Keep one occurrence per passage, with a ``repeated`` flag for passages that have more."""
    first_occurrence = F.min(F.struct(*ROW_KEY, "start", "length")).alias("place")
    passages = occurrences.groupBy(*_PASSAGE_KEY).agg(
        first_occurrence, (F.count("*") > 1).alias("repeated")
    )
    return checkpoint_to_storage(passages.select(*_PASSAGE_KEY, "repeated", "place.*"))


def _cut(window_words: int, anchor_words: int, batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    ngram_hashes = words.gram_hashes(anchor_words)
    window_starts = words.gram_starts(window_words)
    anchor_indices = _leftmost_minima(ngram_hashes, window_words - anchor_words + 1)[
        window_starts
    ]
    run_starts, run_lengths = find_runs(anchor_indices)
    starts = window_starts[run_starts]
    lengths = run_lengths + window_words - 1
    word_hashes = memoryview(words.hashes)
    rows = words.owners[starts]
    digests = [
        xxhash.xxh3_64_intdigest(word_hashes[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return {
        **non_text_columns(batch, rows),
        "start": batch["start"].to_numpy()[rows] + starts - words.offsets[rows],
        "length": lengths,
        "anchor": ngram_hashes[anchor_indices[run_starts]],
        "digest": np.array(digests, np.uint64).view(np.int64),
    }


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & 0xFFFFFFFF


def _find_repeated_intervals(
    window_words: int, shard: int, passages: pa.Table
) -> Columns:
    """Return each passage's duplicated word interval. Its windows all overlap, so there is at most one."""
    words = Words.split(passages["text"].combine_chunks())
    symbols = words.values.dictionary_encode().indices.to_numpy() + 1
    index = FmIndex(symbols, words.counts, passages["repeated"].to_numpy())
    match_lengths = index.matching_statistics(symbols, words.counts, twice=True)
    match_starts = np.flatnonzero(match_lengths >= window_words)
    run_starts, run_lengths = find_runs(words.owners[match_starts])
    first = match_starts[run_starts]
    last = match_starts[run_starts + run_lengths - 1]
    rows = words.owners[first]
    interval = {
        "first": first - words.offsets[rows],
        "end": last + match_lengths[last] - words.offsets[rows],
    }
    return {**{name: passages[name].take(rows) for name in _PASSAGE_KEY}, **interval}


def _remove_intervals(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    base_offsets = np.repeat(
        words.offsets[:-1], batch["intervals"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + endpoints.to_numpy(), minlength=len(words.values) + 1
        )
        for endpoints in batch["intervals"].flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    removed_indices = np.flatnonzero(is_removed)
    n_removed = np.bincount(words.owners[removed_indices], minlength=batch.num_rows)

    # Gaps and islands: this key is constant across consecutive removed words of one text and increases between runs.
    run_starts, run_lengths = find_runs(
        removed_indices
        - np.arange(len(removed_indices))
        + words.owners[removed_indices]
    )
    rows = words.owners[removed_indices[run_starts]]
    span_starts = removed_indices[run_starts] - words.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + run_lengths], ["first_word", "end_word"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": to_list_array(spans, np.bincount(rows, minlength=batch.num_rows)),
        "text": pc.binary_join(
            to_list_array(words.values.filter(~is_removed), words.counts - n_removed),
            " ",
        ),
    }
