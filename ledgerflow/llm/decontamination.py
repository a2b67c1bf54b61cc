"""Benchmark decontamination using seed-and-extend alignment.

A seed is a pair of words with at most one word between them. Seeds are the join keys between corpus positions and
benchmark items. Smith-Waterman alignment then scores the passage around each position against the item, so copies
are detected despite word substitutions, insertions and deletions.

The result is equivalent to aligning every document with every item. Between consecutive matched words, an alignment
gains 2 if they are adjacent in both texts, 1 if a word is skipped, and nothing across a wider gap. Its entire score
after the first word therefore comes from seeds, so candidates with a low seed score can be pruned before alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    lookup_indices,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from ledgerflow.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitize_text,
    drop_rows_by_key,
)
from ledgerflow.llm.tasks import (
    Columns,
    non_text_columns,
    map_texts,
    checkpoint_to_storage,
)
from ledgerflow.llm.words import Words
from ledgerflow.operators.lookup import join_lookup, join_skewed

MIN_WORDS = 4
MIN_SCORE = 0.5
# Half of a short item may be just a common phrase, so a partial match must score the equivalent of this many words.
MIN_PARTIAL_WORDS = 7
# An alignment scoring the equivalent of this many matched words is significant regardless of item length.
TELLING_WORDS = 13
RARE_UP_TO = 64
MATCH, MISMATCH, GAP = 2, -1, -1
# Each task holds an index over about this many bytes of benchmark text. Larger benchmarks take multiple passes.
INDEX_BYTES = 4 << 20
# Items are processed in chunks of about this many seed hits, to bound memory when many items share a phrase.
HITS_AT_ONCE = 1 << 20
_ALIGNED = "doc_id bigint, text_key bigint, item_key bigint, score double, first_word bigint, end_word bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_score: float = MIN_SCORE,
    rare_up_to: int = RARE_UP_TO,
    telling_words: int = TELLING_WORDS,
) -> DataFrame:
    """Return the best alignment of each document with each ``benchmark`` item (``item_id``, ``text``) that it leaks.

    Output columns are ``doc_id``, ``text_key``, ``item_id``, ``score``, and the aligned span of the document, from
    ``first_word`` (inclusive) to ``end_word`` (exclusive). Case and punctuation are ignored. ``score`` is 1 for a
    full copy, and 0.5 for half of the item or for a copy with a third of its words replaced. Seeds found in more than
    ``rare_up_to`` items may be assumed to match instead of being looked up, which affects cost but not the result.

    A leak scores at least ``min_score``, or the equivalent of ``telling_words`` matched words at any item length.
    Ties go to the earliest alignment. Duplicate documents and items are reported once. Texts with fewer than
    ``min_words`` words, including nulls, are too short to rule out chance overlap and never match.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    items = benchmark.select("item_id", sanitize_text().alias("text")).withColumn(
        "item_key", F.xxhash64("text")
    )
    indexes = (
        ItemIndex(chunk, min_words, min_score, rare_up_to, telling_words)
        for chunk in _chunk_items(items)
    )
    alignments = reduce(
        DataFrame.union,
        (
            checkpoint_to_storage(map_texts(texts, index.scan, _ALIGNED))
            for index in indexes
        ),
    )
    best_alignments = alignments.groupBy(*ROW_KEY, "item_key").agg(
        F.expr(
            "min_by(struct(score, first_word, end_word), struct(-score, first_word, end_word)) AS best"
        )
    )
    with_item_ids = join_skewed(
        checkpoint_to_storage(best_alignments),
        items.select("item_key", "item_id").distinct(),
        ["item_key"],
        "inner",
    )
    return with_item_ids.select(*ROW_KEY, "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    telling_words: int = TELLING_WORDS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``n_items`` leaked, and its highest-scoring leak.

    Ties go to the smallest ``item_id``. Uncontaminated documents have score 0 and a null ``item_id``.
    """
    leaks_by_row = find_leaks(
        docs, benchmark, min_score=min_score, telling_words=telling_words
    ).groupBy(*ROW_KEY)
    best_leak_expr = "min_by(struct(item_id, score, first_word, end_word), struct(-score, item_id, first_word, end_word))"
    leaks = leaks_by_row.agg(
        F.count("*").alias("n_items"), F.expr(best_leak_expr).alias("best")
    )
    return join_lookup(
        select_keyed_texts(docs).drop("text"), leaks, ROW_KEY, nulls_match=True
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.score, 0D) AS score",
        "best.first_word",
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    telling_words: int = TELLING_WORDS,
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns. An empty benchmark drops nothing."""
    leaks = find_leaks(
        docs, benchmark, min_score=min_score, telling_words=telling_words
    )
    return drop_rows_by_key(
        docs, checkpoint_to_storage(leaks.select(*ROW_KEY).distinct())
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end offsets in the passage.

    Each cell stores its score times ``scale`` plus its alignment's start column, so taking maxima propagates
    the start and no traceback is needed. Gaps within a row are computed with a running maximum.
    """
    columns = np.arange(len(passage) + 1)
    scale = len(columns)
    gap_costs = columns * GAP * scale
    row = best = columns
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_costs) + gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


class ItemIndex:
    """An index of each benchmark item's seeds, their score gains, and the minimum total gain required for a leak."""

    def __init__(
        self,
        items: pa.Table,
        min_words: int,
        min_score: float,
        rare_up_to: int,
        telling_words: int,
    ):
        words = Words.normalized(items["text"].combine_chunks().cast(pa.string()))
        eligible_indices = np.flatnonzero(words.counts >= min_words)
        words = words.take(eligible_indices)
        self._keys = items["item_key"].to_numpy()[eligible_indices]
        self._words = words.hashes
        self._offsets = words.offsets
        self._sizes = words.counts
        required_words = np.maximum(
            self._sizes * min_score, np.minimum(self._sizes, MIN_PARTIAL_WORDS)
        )
        self._least = np.ceil(
            MATCH * np.minimum(required_words, telling_words) - 1e-9
        ).astype(np.int64)
        # Upper bound on the number of document words spanned by an alignment that meets the score threshold.
        self._reach = self._sizes + (MATCH * self._sizes - self._least) // -GAP

        ends, seeds, gains = _extract_seeds(words)
        self._seeds, codes = np.unique(seeds, return_inverse=True)
        item_seed_keys, max_gains, total_gains = _aggregate_gains_by_key(
            words.owners[ends] << 32 | codes, gains
        )
        item_indices, codes = item_seed_keys >> 32, item_seed_keys & 0xFFFFFFFF

        # Assume an item's most frequent seeds match at every position, up to half of the required gain.
        required_gains = self._least - MATCH
        seed_frequencies = np.bincount(codes)[codes]
        order = np.lexsort((-seed_frequencies, item_indices))
        cumulative_gains = lengths_to_offsets(total_gains[order])
        within_budget = (
            cumulative_gains[1:]
            - cumulative_gains[np.searchsorted(item_indices, item_indices)]
            <= required_gains[item_indices] // 2
        )
        assumed_hits = order[within_budget & (seed_frequencies[order] > rare_up_to)]
        self._needed = required_gains - np.bincount(
            item_indices[assumed_hits], total_gains[assumed_hits], len(required_gains)
        )
        self._holders, self._codes, self._gains = (
            np.delete(array, assumed_hits) for array in (item_indices, codes, max_gains)
        )

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words.normalized(batch["text"])
        alignments = []
        for hits in self._hits(words):
            for row, item, start, end in zip(*self._passages(words, *hits)):
                item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
                score, *span = smith_waterman(item_words, words.hashes[start:end])
                if score >= self._least[item]:
                    alignments.append(
                        (
                            row,
                            item,
                            score,
                            *(start - words.offsets[row] + offset for offset in span),
                        )
                    )
        rows, items, scores, starts, ends = (
            np.array(alignments, np.int64).reshape(-1, 5).T
        )
        leaks = {
            "item_key": self._keys[items],
            "score": scores / (MATCH * self._sizes[items]),
        }
        return {
            **non_text_columns(batch, rows),
            **leaks,
            "first_word": starts,
            "end_word": ends,
        }

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item index, last word position and gain of every seed hit, one chunk of items at a time."""
        ends, seeds, gains = _extract_seeds(words)
        matched_indices, codes = lookup_indices(self._seeds, seeds)
        matched_indices = matched_indices[np.argsort(codes)]
        counts = np.bincount(codes, minlength=len(self._seeds))
        postings = np.flatnonzero(counts[self._codes])
        item_indices = self._holders[postings]
        codes = self._codes[postings]
        item_gains = self._gains[postings]
        hit_offsets = lengths_to_offsets(counts)[codes]
        counts = counts[codes]
        for start, size in zip(
            *find_runs(
                lengths_to_offsets(counts)[np.searchsorted(item_indices, item_indices)]
                // HITS_AT_ONCE
            )
        ):
            chunk = slice(start, start + size)
            hits = matched_indices[concat_ranges(hit_offsets[chunk], counts[chunk])]
            hit_counts = counts[chunk]
            yield item_indices[chunk].repeat(hit_counts), ends[hits], np.minimum(
                gains[hits], item_gains[chunk].repeat(hit_counts)
            )

    def _passages(
        self, words: Words, items: np.ndarray, ends: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, item, start and end of candidate passages covering all alignments that meet the threshold."""
        hit_keys, gains, _ = _aggregate_gains_by_key(items << 32 | ends, gains)
        items = hit_keys >> 32
        ends = hit_keys & 0xFFFFFFFF
        rows = words.owners[ends]
        cumulative_gains = lengths_to_offsets(gains)
        starts = np.maximum(ends - self._reach[items], words.offsets[rows])
        is_candidate = (
            cumulative_gains[1:]
            - cumulative_gains[np.searchsorted(hit_keys, items << 32 | starts)]
            >= self._needed[items]
        )
        rows = rows[is_candidate]
        items = items[is_candidate]
        starts = starts[is_candidate]
        ends = np.minimum(
            ends[is_candidate] + self._reach[items], words.offsets[rows + 1]
        )
        is_new_passage = np.ones(len(rows), bool)
        is_new_passage[1:] = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
        run_starts, counts = find_runs(is_new_passage.cumsum())
        return (
            rows[run_starts],
            items[run_starts],
            starts[run_starts],
            ends[run_starts + counts - 1],
        )


def _chunk_items(items: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct texts and their keys in chunks of about ``INDEX_BYTES``. Always yields at least one chunk."""
    texts = checkpoint_to_storage(items.select("item_key", "text").distinct())
    n_chunks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // INDEX_BYTES + 1
    for chunk_id in range(n_chunks):
        yield texts.filter(F.pmod("item_key", F.lit(n_chunks)) == chunk_id).toArrow()


def _extract_seeds(words: Words) -> tuple[np.ndarray, ...]:
    """Return each seed's last word position, hash and maximum gain. The hash ignores whether a word is skipped."""
    mixed_hashes = mix64(words.hashes)
    seeds_by_step = []
    for step, gain in enumerate(range(MATCH, 0, max(MISMATCH, GAP)), 1):
        starts = words.gram_starts(step + 1)
        seeds_by_step.append(
            (
                starts + step,
                mixed_hashes[starts] ^ words.hashes[starts + step],
                np.full(len(starts), gain),
            )
        )
    return tuple(map(np.concatenate, zip(*seeds_by_step)))


def _aggregate_gains_by_key(
    keys: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys with the maximum and total gain for each."""
    order = np.argsort(keys)
    keys, gains = keys[order], gains[order]
    run_starts, _ = find_runs(keys)
    return (
        keys[run_starts],
        np.maximum.reduceat(gains, run_starts),
        np.add.reduceat(gains, run_starts),
    )
