"""A toxicity classifier regularised with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a sparse logistic regression on log-scaled counts of words, word stems and bigrams. Abusive text
often names its target, so a standard model learns that mentioning a group is itself toxic. To reduce this bias,
each labelled sentence containing an identity term is paired with counterfactuals that substitute comparable terms,
and any difference in their logits is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    to_list_array,
    flatten_values,
    count_pairs,
    lookup_indices,
    parent_indices,
    mix64,
    list_lengths,
)
from ledgerflow.llm.corpus import bounded_sample, sanitize_text
from ledgerflow.llm.tasks import (
    Columns,
    non_text_columns,
    map_texts,
    checkpoint_to_storage,
    make_text_udf,
)
from ledgerflow.llm.training import sample_labelled_texts, minimize, sigmoid
from ledgerflow.llm.words import Words, hash_strings

MIN_TOXICITY = 0.5
MAX_TRAINING_ROWS = 10_000
MAX_FEATURES = 4096
MAX_COUNTERFACTUALS = 100_000
# Word prefixes approximate stemming, so unseen inflections and compounds still match in any language.
STEM_LENGTHS = (3, 5, 7)
# Emitted once per WORDS_PER_LENGTH_FEATURE words, so the model can correct for chance matches in long texts.
LENGTH_FEATURE = 0
WORDS_PER_LENGTH_FEATURE = 64

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    ("straight", "gay", "lesbian", "bisexual", "queer", "heterosexual", "homosexual"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican", "immigrant"),
    ("young", "elderly", "disabled", "blind", "deaf", "autistic"),
)

_SPARSE_ROW_SCHEMA = "columns array<int>, values array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    # Hashes of words, stems and bigrams, and the logit contribution of a single occurrence of each.
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty text is scored as having no known features."""
        return make_text_udf(self.score_texts, "double")(sanitize_text(text))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.bias
            + _SparseMatrix.of_texts(self.features, Words.normalized(texts)).times(
                self.weights
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    l1: float = 0.3,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    max_counterfactuals: int = MAX_COUNTERFACTUALS,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``label``: 1 for toxic).

    Each counterfactual adds ``fairness`` times its squared logit difference to the loss. Training uses at most
    ``max_rows`` untruncated documents, their ``max_features`` most informative features, and
    ``max_counterfactuals`` distinct counterfactuals. Near-duplicates count as one example; otherwise every word of
    a heavily duplicated toxic document would look toxic. Toxic examples are usually the minority class, so they are
    weighted by the square root of the non-toxic to toxic ratio. Without labels, every text scores 0.5.
    """
    hashed_docs = sample_labelled_texts(docs, labels, max_rows).withColumn(
        "family", make_text_udf(_min_hashes, "bigint")("text")
    )
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    sample = checkpoint_to_storage(
        hashed_docs.groupBy("label", "family")
        .agg(first_doc)
        .select("first.doc_id", "label", "first.text")
    )
    term_hashes = hash_strings(
        pa.array([term for group in identity_terms for term in group], pa.string())
    )
    features = np.union1d(
        _select_features(sample, max_features), np.append(term_hashes, LENGTH_FEATURE)
    )
    examples = map_texts(
        sample,
        partial(_build_examples, features),
        f"doc_id bigint, label int, {_SPARSE_ROW_SCHEMA}",
    )
    examples = examples.toArrow().sort_by("doc_id")
    deltas = map_texts(
        sample,
        partial(_counterfactual_deltas, features, identity_terms),
        _SPARSE_ROW_SCHEMA,
    )
    deltas = bounded_sample(
        checkpoint_to_storage(deltas.groupBy("columns", "values").count()),
        max_counterfactuals,
    ).toArrow()

    n_features = len(features)
    targets = examples["label"].to_numpy()
    penalty_weights = fairness * deltas["count"].to_numpy()
    feature_matrix = _SparseMatrix.of_table(examples)
    delta_matrix = _SparseMatrix.of_table(deltas)
    class_counts = np.maximum(np.bincount(targets, minlength=2), 1)
    sample_weights = np.sqrt(class_counts[0] / class_counts[targets])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = parameters[-1] + feature_matrix.times(parameters)
        logit_deltas = delta_matrix.times(parameters)
        residuals = sample_weights * (sigmoid(logits) - targets)
        penalty_gradient = 2 * penalty_weights * logit_deltas
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty_weights @ logit_deltas**2
        )
        return loss, np.append(
            feature_matrix.spread(residuals, n_features)
            + delta_matrix.spread(penalty_gradient, n_features),
            residuals.sum(),
        )

    parameters = minimize(
        objective,
        n_features + 1,
        l1=np.append(np.full(n_features, l1), 0),
        iterations=500,
    )
    nonzero_indices = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        features[nonzero_indices], parameters[nonzero_indices], float(parameters[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and toxicity ``score`` for each document. Rows with the same text get the same score.

    Null or empty text is scored from the bias alone, and null ids pass through.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score"))


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_texts(cls, features: np.ndarray, words: Words) -> _SparseMatrix:
        text_indices, hashes = _extract_features(words)
        matches, feature_indices = lookup_indices(features, hashes)
        rows, columns, counts = count_pairs(text_indices[matches], feature_indices)
        return cls(len(words.counts), rows, columns, np.log2(1 + counts))

    @classmethod
    def of_table(cls, table: pa.Table) -> _SparseMatrix:
        columns = table["columns"]
        values = table["values"]
        return cls(
            len(table),
            parent_indices(list_lengths(columns)),
            flatten_values(columns),
            flatten_values(values),
        )

    def as_columns(self) -> Columns:
        lengths = np.bincount(self.rows, minlength=self.height)
        return {
            "columns": to_list_array(self.columns, lengths),
            "values": to_list_array(self.values, lengths),
        }

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        packed_coords = np.append(self.rows, other.rows) << 32 | np.append(
            self.columns, other.columns
        )
        packed_coords, inverse = np.unique(packed_coords, return_inverse=True)
        values = np.bincount(inverse, np.append(self.values, -other.values))
        return _SparseMatrix(
            self.height,
            *np.divmod(packed_coords[values != 0], 1 << 32),
            values[values != 0].astype(float),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def spread(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    dict_encoded = words.values.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    vocab = dict_encoded.dictionary
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(vocab, 0, length), seed=length)[codes]
        for length in STEM_LENGTHS
    ]
    bigram_starts, bigram_hashes = words.grams(2)
    length_feature_rows = parent_indices(words.counts // WORDS_PER_LENGTH_FEATURE)
    text_indices = np.concatenate(
        [
            length_feature_rows,
            words.owners[bigram_starts],
            np.tile(words.owners, len(stem_hashes) + 1),
        ]
    )
    return text_indices, np.concatenate(
        [
            np.full(len(length_feature_rows), LENGTH_FEATURE),
            bigram_hashes,
            words.hashes,
            *stem_hashes,
        ]
    )


def _min_hashes(texts: pa.Array) -> np.ndarray:
    """Return each text's 5-gram MinHash, which near-duplicates usually share. Texts under five words are hashed whole."""
    words = Words.normalized(texts)
    starts, hashes = words.grams(5)
    min_hashes = np.where(words.counts < 5, hash_strings(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners[starts], hashes)
    return min_hashes


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic documents by G-test. Each must occur in at least two."""
    toxic_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    doc_features = map_texts(sample, _distinct_features, "label int, feature bigint")
    counts = doc_features.groupBy("feature").agg(
        F.count("*").alias("seen"), F.sum("label").alias("toxic")
    )
    doc_count = F.col("seen")
    toxic_count = F.col("toxic")
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (doc_count * prior))
        ).otherwise(0)
        for observed, prior in (
            (toxic_count, toxic_rate),
            (doc_count - toxic_count, 1 - toxic_rate),
        )
    )
    top_features = (
        counts.filter((toxic_count > 1) & (toxic_count > doc_count * toxic_rate))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
    )
    return top_features.toArrow()["feature"].to_numpy()


def _distinct_features(batch: pa.RecordBatch) -> Columns:
    text_indices, hashes = _extract_features(Words.normalized(batch["text"]))
    _, unique_indices = np.unique(mix64(text_indices) ^ hashes, return_index=True)
    return {
        "label": batch["label"].take(text_indices[unique_indices]),
        "feature": hashes[unique_indices],
    }


def _build_examples(features: np.ndarray, batch: pa.RecordBatch) -> Columns:
    return {
        **non_text_columns(batch),
        **_SparseMatrix.of_texts(
            features, Words.normalized(batch["text"])
        ).as_columns(),
    }


def _counterfactual_deltas(
    features: np.ndarray, identity_terms: Sequence[Sequence[str]], batch: pa.RecordBatch
) -> Columns:
    """Return the change in a sentence's feature vector for each possible identity term substitution."""
    sentences = Words.normalized(
        pc.split_pattern_regex(batch["text"], r"[.!?\n]+").flatten()
    )
    deltas = {"columns": [], "values": []}
    for original, counterfactual in _generate_counterfactuals(
        sentences, identity_terms
    ):
        delta_matrix = _SparseMatrix.of_texts(features, counterfactual).minus(
            _SparseMatrix.of_texts(features, original)
        )
        for name, lists in delta_matrix.as_columns().items():
            deltas[name] += lists.to_pylist()
    return deltas


def _generate_counterfactuals(
    sentences: Words, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[Words, Words]]:
    """Yield (original, counterfactual) sentences, replacing each identity term with every other term in its group."""
    for group in identity_terms:
        mentions, term_indices = lookup_indices(
            hash_strings(pa.array(group, pa.string())), sentences.hashes
        )
        for term_index in np.unique(term_indices):
            original = sentences.take(
                np.unique(sentences.owners[mentions[term_indices == term_index]])
            )
            is_term = pc.equal(original.values, group[term_index])
            for replacement in (*group[:term_index], *group[term_index + 1 :]):
                yield original, Words(
                    pc.if_else(is_term, replacement, original.values), original.offsets
                )
