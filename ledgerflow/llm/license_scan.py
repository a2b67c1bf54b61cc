"""Detect licenses by comparing passages with templates using the Dice coefficient over word bigrams.

A license is usually a small part of a document, or even of a sentence, so a passage can be any contiguous span of
words. The Dice coefficient of two bigram multisets is twice their overlap divided by the sum of their sizes. It can
reach ``d`` only if the overlap, and therefore each size, is at least ``d / (2 - d)`` of the other size. This bound
prunes nearly all document-template pairs up front, and then most passage-template pairs.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import (
    count_pairs,
    lookup_indices,
    parent_indices,
    concat_ranges,
    find_runs,
)
from ledgerflow.llm.corpus import select_texts
from ledgerflow.llm.license_templates import TEMPLATES
from ledgerflow.llm.tasks import Columns, map_texts
from ledgerflow.llm.words import Words

MIN_DICE = 0.85
_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_RESULT_SCHEMA = "doc_id bigint, matches array<struct<license: string, dice: double, start: bigint, end: bigint>>"


class Match(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


class _Passage(NamedTuple):
    """The word span from ``first`` to ``last`` inclusive, scored against a template. Better passages sort first."""

    unshared_less_shared: int
    first: int
    last: int
    negated_dice: float
    template: int


def find_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Find license matches in each document.

    Returns one row per document: ``doc_id`` and ``matches`` (``license``, ``dice``, ``start``, ``end``) in text order.

    ``templates`` contains (license name, text) pairs. Case, punctuation and line wrapping are ignored. Offsets are
    in code points, and ``end`` is exclusive. A match that starts or ends a sentence includes the punctuation at that
    boundary. Overlapping matches are resolved by the highest count of shared minus unshared bigrams, then by
    earliest position, then by template order. If a template ends in a version number, its match must end at a
    complete version number or the end of a sentence; otherwise the prefix of "CC BY 3.0" would match "CC BY 4.0".

    Null or empty text has no matches. Rows are scanned without a shuffle, so null and duplicate IDs pass through.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        select_texts(docs), TemplateIndex(templates, min_dice).scan, _RESULT_SCHEMA
    )


class _TokenizedText:
    """Per-word offsets, bigram hashes, and flags for words that contain a digit or end a sentence."""

    def __init__(self, text: str):
        spans = np.array([match.span() for match in _SENTENCE_PATTERN.finditer(text)])
        words = Words.normalized(
            pa.array([text[start:end] for start, end in spans.tolist()])
        )
        # Unlike str.lower, Arrow lowercases code points one-to-one, which preserves offsets.
        lowercase_text, end = pc.utf8_lower(text).as_py(), 0
        self.ends = np.array(
            [
                end := lowercase_text.index(word, end) + len(word)
                for word in words.values.to_pylist()
            ]
        )
        self.starts = self.ends - pc.utf8_length(words.values).to_numpy()
        sentences = np.flatnonzero(words.counts)
        first_indices = words.offsets[sentences]
        last_indices = words.offsets[sentences + 1] - 1
        self.starts[first_indices], self.ends[last_indices] = spans[sentences].T
        self.bigrams = words.gram_hashes(2)[:-1]
        self.numbered = np.append(_contains_digit(words), False)
        self.closing = np.zeros(len(self.ends), bool)
        self.closing[last_indices] = True


class TemplateIndex:
    """Inverted index from each bigram to the templates that contain it, with occurrence counts."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        templates = list(templates)
        words = Words.normalized(pa.array([text for _, text in templates], pa.string()))
        starts, hashes = words.grams(2)
        self._licenses = [name for name, _ in templates]
        self._min_dice = min_dice
        self._sizes = np.maximum(words.counts - 1, 0)
        self._smallest = np.ceil(self._sizes * min_dice / (2 - min_dice) - 1e-9).astype(
            np.int64
        )
        self._largest = np.floor(self._sizes * (2 - min_dice) / min_dice + 1e-9).astype(
            np.int64
        )
        self._bigrams, codes = np.unique(hashes, return_inverse=True)
        codes, self._holders, self._counts = count_pairs(codes, words.owners[starts])
        self._first_holder, self._holder_count = find_runs(codes)
        template_ids = words.owners[starts]
        is_version_suffix = (
            starts + 2 == words.offsets[template_ids + 1]
        ) & _contains_digit(words)[starts + 1]
        self._versions = dict(
            zip(template_ids[is_version_suffix].tolist(), hashes[is_version_suffix])
        )

    def scan(self, batch: pa.RecordBatch) -> Columns:
        matches = [[] for _ in range(batch.num_rows)]
        rows, template_ids = self._possible_pairs(Words.normalized(batch["text"]))
        for run_start, run_length in zip(*find_runs(rows)):
            text = batch["text"][rows[run_start]].as_py()
            matches[rows[run_start]] = self._matches(
                _TokenizedText(text), template_ids[run_start : run_start + run_length]
            )
        return {"doc_id": batch["doc_id"], "matches": matches}

    def _possible_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (row, template) pairs that share enough bigrams, regardless of position."""
        starts, hashes = words.grams(2)
        hits, codes = lookup_indices(self._bigrams, hashes)
        rows, codes, counts = count_pairs(words.owners[starts[hits]], codes)
        code_indices, postings = self._postings(codes)
        shared_counts = np.minimum(counts[code_indices], self._counts[postings])
        rows, template_ids, overlaps = count_pairs(
            rows[code_indices].repeat(shared_counts),
            self._holders[postings].repeat(shared_counts),
        )
        is_candidate = overlaps >= self._smallest[template_ids]
        return rows[is_candidate], template_ids[is_candidate]

    def _matches(self, text: _TokenizedText, template_ids: np.ndarray) -> list[Match]:
        """Greedily select the best non-overlapping passages.

        Each start position is queued by a lower bound on its cost and scored lazily when popped from the heap.
        """
        hits = dict(self._hits(text, template_ids))
        heap = [
            bound
            for template_id, (positions, _) in hits.items()
            for bound in self._bounds(template_id, positions)
        ]
        heapq.heapify(heap)
        is_matched = np.zeros(len(text.ends), bool)
        matches = []
        while heap:
            passage = _, first, last, negated_dice, template_id = heapq.heappop(heap)
            if is_matched[first] or is_matched[first + self._smallest[template_id]]:
                continue
            lookahead = is_matched[first : first + self._largest[template_id] + 1]
            best = self._best_passage(
                text,
                template_id,
                *hits[template_id],
                first,
                first + (lookahead.argmax() or len(lookahead)),
            )
            if best == passage:
                is_matched[first : last + 1] = True
                span = int(text.starts[first]), int(text.ends[last])
                matches.append(Match(self._licenses[template_id], -negated_dice, *span))
            elif best:
                heapq.heappush(heap, best)
        return sorted(matches, key=lambda match: match.start)

    def _hits(
        self, text: _TokenizedText, template_ids: np.ndarray
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield each template's bigram positions in the text, with a start threshold for each position.

        A hit counts toward the overlap only if the passage starts after its threshold. This caps each bigram's
        count at its frequency in the template.
        """
        positions, codes = lookup_indices(self._bigrams, text.bigrams)
        order = np.argsort(codes, kind="stable")
        positions, codes = positions[order], codes[order]
        run_starts, run_lengths = find_runs(codes)
        run_indices, postings = self._postings(codes[run_starts])
        posting_template_ids = self._holders[postings]
        for template_id in template_ids.tolist():
            selected = np.flatnonzero(posting_template_ids == template_id)
            text_counts = run_lengths[run_indices[selected]]
            ranks = concat_ranges(0, text_counts)
            template_counts = self._counts[postings[selected]].repeat(text_counts)
            hit_indices = run_starts[run_indices[selected]].repeat(text_counts) + ranks
            start_thresholds = np.where(
                ranks < template_counts,
                -1,
                positions.take(hit_indices - template_counts, mode="clip"),
            )
            order = np.argsort(positions[hit_indices])
            yield template_id, (positions[hit_indices[order]], start_thresholds[order])

    def _bounds(self, template_id: int, positions: np.ndarray) -> Iterator[_Passage]:
        """Yield a lower bound for each hit with enough hits in its window.

        Each bound is a placeholder passage that sorts before any real passage starting at that position.
        """
        size = self._sizes[template_id]
        max_overlaps = np.minimum(
            np.searchsorted(positions, positions + self._largest[template_id])
            - np.arange(len(positions)),
            size,
        )
        is_candidate = max_overlaps >= self._smallest[template_id]
        for bound, first in zip(
            (size - 2 * max_overlaps[is_candidate]).tolist(),
            positions[is_candidate].tolist(),
        ):
            yield _Passage(bound, first, first, -1.0, template_id)

    def _best_passage(
        self,
        text: _TokenizedText,
        template_id: int,
        positions: np.ndarray,
        start_thresholds: np.ndarray,
        first: int,
        end: int,
    ) -> _Passage | None:
        """Return the best passage that starts at word ``first`` and ends before word ``end``, or None if none match."""
        last_indices = np.arange(first + self._smallest[template_id], end)
        window = slice(*np.searchsorted(positions, (first, end)))
        overlaps = np.searchsorted(
            positions[window][start_thresholds[window] < first], last_indices
        )
        totals = last_indices - first + self._sizes[template_id]
        dice = 2 * overlaps / totals
        costs = totals - 3 * overlaps
        is_valid = dice >= self._min_dice
        if template_id in self._versions:
            is_number_end = (
                text.numbered[last_indices] & ~text.numbered[last_indices + 1]
            )
            is_valid &= (
                is_number_end
                | text.closing[last_indices]
                | (text.bigrams[last_indices - 1] == self._versions[template_id])
            )
        if not is_valid.any():
            return None
        best = np.flatnonzero(is_valid)[costs[is_valid].argmin()]
        return _Passage(
            int(costs[best]),
            first,
            int(last_indices[best]),
            -float(dice[best]),
            template_id,
        )

    def _postings(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``codes`` and the posting index for each bigram and template that contains it."""
        return parent_indices(self._holder_count[codes]), concat_ranges(
            self._first_holder[codes], self._holder_count[codes]
        )


def _contains_digit(words: Words) -> np.ndarray:
    return pc.match_substring_regex(words.values, "[0-9]").to_numpy(
        zero_copy_only=False
    )
