"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Features are structural rather than lexical, so one model works for all languages. Each line's features are its
own metrics and those of the previous and next lines. A document's quality score is the expected fraction of its
characters that belong to good lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ledgerflow.llm.arrays import (
    to_list_array,
    flatten_values,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    list_lengths,
)
from ledgerflow.llm.corpus import bounded_sample, select_texts, sanitize_text
from ledgerflow.llm.crf import LinearChainCrf
from ledgerflow.llm.tasks import (
    Columns,
    non_text_columns,
    map_texts,
    checkpoint_to_storage,
    make_text_udf,
)
from ledgerflow.llm.training import sample_labelled_texts
from ledgerflow.llm.words import Words, get_string_buffers

MIN_QUALITY = 0.3
MAX_TRAINING_ROWS = 10_000
LINES_PER_CHAIN = 64
LINES_PER_SPLICE = 3

# Byte classes. Lowercase letters and all non-ASCII bytes fall into the default class, 0.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".",
    ",;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8)
WORD_COUNT_BIN_EDGES = (2, 3, 4, 6, 9, 13, 24, 48, 96)
WORD_LENGTH_BIN_EDGES = (3, 4, 5, 6, 7, 8, 10, 14, 24)
# Metrics per line: the ratio of each byte class, the classes of the first and last bytes, and four word statistics.
NUM_LINE_METRICS = len(BYTE_CLASSES) + 6
# Each metric falls into one of ten bins. An eleventh bin marks a missing previous or next line.
NUM_BINS = 11


@dataclass(frozen=True)
class QualityModel:
    chain: LinearChainCrf

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1. Null and blank texts score 0."""
        return make_text_udf(self.score_texts, "double")(sanitize_text(text))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        lines, p_good = self.judge_lines(texts)
        lengths = pc.utf8_length(lines.values).to_numpy()
        char_counts = np.maximum(np.bincount(lines.owners, lengths, len(texts)), 1)
        return np.minimum(
            np.bincount(lines.owners, p_good * lengths, len(texts)) / char_counts, 1
        )

    def judge_lines(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the non-blank lines of the texts and the probability that each line is good."""
        lines = _split_lines(texts)
        return lines, self.chain.marginals(
            _build_features(_bin_line_metrics(lines.values), lines.counts), lines.counts
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    l2: float = 1.0,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``: 1 for good). Each line inherits its document's label.

    Training samples at most ``max_rows`` documents, and from those at most ``max_rows`` chains of up to
    ``LINES_PER_CHAIN`` lines. The label is constant within a chain, so the same lines are also spliced
    into mixed chains for the model to learn transitions between good and bad text. If there are no labels,
    the model predicts a probability of 0.5 for every line.
    """
    schema = "doc_id bigint, part bigint, label int, bins array<tinyint>"
    chains = checkpoint_to_storage(
        map_texts(
            sample_labelled_texts(docs, labels, max_rows),
            _build_training_chains,
            schema,
        )
    )
    chains = (
        bounded_sample(chains, max_rows)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("part", "ascending")])
    )
    bins = flatten_values(chains["bins"]).reshape(-1, NUM_LINE_METRICS)
    lengths = list_lengths(chains["bins"]) // NUM_LINE_METRICS
    line_labels = np.repeat(chains["label"].to_numpy(), lengths)

    spliced_indices, spliced_lengths = _splice_chains(lengths)
    line_indices = np.append(np.arange(len(line_labels)), spliced_indices)
    lengths = np.append(lengths, spliced_lengths)
    features = _build_features(bins[line_indices], lengths)
    return QualityModel(
        LinearChainCrf.fit(
            features,
            line_labels[line_indices],
            lengths,
            3 * NUM_LINE_METRICS * NUM_BINS,
            l2,
        )
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each document. Scores depend only on the text, so duplicates score the same.

    Null and blank texts score 0, and null ids are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows that score at least ``min_quality``, preserving all columns. Null and blank texts are dropped."""
    return docs.filter(model.score() >= min_quality)


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, ``position`` among those lines, trimmed ``line`` and ``p_good``."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        lines, p_good = model.judge_lines(batch["text"])
        line_columns = {
            "position": concat_ranges(0, lines.counts),
            "line": lines.values,
            "p_good": p_good,
        }
        return {**non_text_columns(batch, lines.owners), **line_columns}

    return map_texts(
        select_texts(docs),
        label_batch,
        "doc_id bigint, position bigint, line string, p_good double",
    )


def _split_lines(texts: pa.Array) -> Words:
    lines = pc.split_pattern(texts, "\n")
    return Words.of_lists(
        to_list_array(pc.ascii_trim_whitespace(lines.flatten()), list_lengths(lines))
    )


def _bin_line_metrics(lines: pa.Array) -> np.ndarray:
    """Compute the ``NUM_LINE_METRICS`` metrics for each line and return their bin indices."""
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(BYTE_CLASSES) + 1
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    offsets, data = get_string_buffers(lines)
    byte_lengths = np.diff(offsets)
    data = byte_to_class.take(data)
    class_counts = np.bincount(
        parent_indices(byte_lengths) * num_classes + data,
        minlength=len(lines) * num_classes,
    ).reshape(-1, num_classes)

    words = Words.split(lines)
    line_word_keys = (
        words.owners << 32 | words.values.dictionary_encode().indices.to_numpy()
    )
    adjacent_repeats, total_repeats = (
        np.bincount(words.owners[1:], keys[1:] == keys[:-1], len(lines))
        for keys in (line_word_keys, np.sort(line_word_keys))
    )
    return np.column_stack(
        [
            np.digitize(class_counts[:, 1:] / byte_lengths[:, None], RATIO_BIN_EDGES),
            data[offsets[:-1]],
            data[offsets[1:] - 1],
            np.digitize(words.counts, WORD_COUNT_BIN_EDGES),
            np.digitize(byte_lengths / words.counts, WORD_LENGTH_BIN_EDGES),
            np.digitize(adjacent_repeats / words.counts, RATIO_BIN_EDGES),
            np.digitize(total_repeats / words.counts, RATIO_BIN_EDGES),
        ]
    ).astype(np.int8)


def _build_features(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each line's feature ids, built from its own bins and those of the previous and next lines."""
    offsets = lengths_to_offsets(lengths[lengths > 0])
    prev_bins = np.roll(bins, 1, axis=0)
    next_bins = np.roll(bins, -1, axis=0)
    prev_bins[offsets[:-1]] = next_bins[offsets[1:] - 1] = NUM_BINS - 1
    return np.asfortranarray(
        np.hstack([bins, prev_bins, next_bins])
        + NUM_BINS * np.arange(3 * NUM_LINE_METRICS, dtype=np.int16)
    )


def _cut(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into chunks of at most ``max_length``. Return each chunk's parent index, position and length."""
    chunk_counts = -(-lengths // max_length)
    parents = parent_indices(chunk_counts)
    positions = concat_ranges(0, chunk_counts)
    return (
        parents,
        positions,
        np.minimum(lengths[parents] - positions * max_length, max_length),
    )


def _build_training_chains(batch: pa.RecordBatch) -> Columns:
    lines = _split_lines(batch["text"])
    row_indices, part_indices, lengths = _cut(lines.counts, LINES_PER_CHAIN)
    bins = to_list_array(
        _bin_line_metrics(lines.values).ravel(), lengths * NUM_LINE_METRICS
    )
    return {**non_text_columns(batch, row_indices), "part": part_indices, "bins": bins}


def _splice_chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle short chunks of lines into new chains. Return the line indices and the new chain lengths."""
    *_, chunk_lengths = _cut(lengths, LINES_PER_SPLICE)
    order = np.random.default_rng(0).permutation(len(chunk_lengths))
    *_, new_lengths = _cut(np.array([chunk_lengths.sum()]), LINES_PER_CHAIN)
    return (
        concat_ranges(lengths_to_offsets(chunk_lengths)[order], chunk_lengths[order]),
        new_lengths,
    )
