import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import flatten_values, factorize_pairs
from ledgerflow.llm.bigram_counts import count_bigrams
from ledgerflow.llm.language_model import PitmanYorConfig, score_documents
from ledgerflow.llm.seating import sample_table_counts, log_stirling_numbers
from ledgerflow.llm.tasks import HUGE_ROWS, TempTableStore
from tests.llm.support import documents, lower_ascii, edge_case_rows, split_words

END_TOKEN = ""


def reference_tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def generate_markov_texts(rng, count):
    """Yield texts from a 30-word Markov chain in which each word has two likely successors."""
    for _ in range(count):
        words = [rng.randrange(3)]
        for _ in range(rng.randint(5, 40)):
            words.append(
                (2 * words[-1] + rng.randrange(2)) % 30
                if rng.random() < 0.8
                else rng.randrange(30)
            )
        yield " ".join(f"W{word}" for word in words)


class ReferenceCRPSampler:
    """Standard Chinese restaurant process sampler that tracks every table and resamples one customer at a time."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.dishes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return (self.strength + self.discount * self.tables) * parent_prob

    def probability(self, word):
        discounted_count = sum(self.dishes[word]) - self.discount * len(
            self.dishes[word]
        )
        return (discounted_count + self.opening(word)) / (
            self.strength + self.customers
        )

    def move(self, word, delta):
        sizes = self.dishes[word]
        weights = (
            [*(size - self.discount for size in sizes), self.opening(word)]
            if delta > 0
            else sizes
        )
        sampled_table = self.rng.choices(range(len(weights)), weights)[0]
        new_sizes = [
            size + delta * (table == sampled_table)
            for table, size in enumerate([*sizes, 0])
        ]
        self.dishes[word] = [size for size in new_sizes if size]
        self.customers += delta
        if len(self.dishes[word]) != len(sizes):
            self.tables += delta
            if not isinstance(self.parent, float):
                self.parent.move(word, delta)


def reference_scores(train_texts, eval_texts, config):
    def get_bigrams(text):
        return list(
            zip([END_TOKEN, *reference_tokenize(text)], reference_tokenize(text))
        )

    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    root = ReferenceCRPSampler(
        config.parent_discount,
        config.parent_strength,
        1 / (len({w for _, w in train_bigrams}) + 1),
        rng,
    )
    samplers = defaultdict(
        lambda: ReferenceCRPSampler(config.discount, config.strength, root, rng)
    )
    mean_probs = Counter()
    for sweep in range(40):
        for context, word in train_bigrams:
            if sweep:
                samplers[context].move(word, -1)
            samplers[context].move(word, 1)
        for context, word in (
            {bigram for text in eval_texts for bigram in get_bigrams(text)}
            if sweep >= 20
            else ()
        ):
            mean_probs[context, word] += samplers[context].probability(word) / 20
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in eval_texts
    ]


@pytest.mark.parametrize(
    "customers, rate",
    [(2, 0.3), (6, 1.5), (200, 4.0), (600, 0.05), (600, 20.0), (600, 3000.0)],
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, 0.75)[
        customers
    ] + table_counts * np.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, customers), rate, 0.75, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1
    )


def test_generalized_stirling_numbers_match_known_values():
    assert np.exp(log_stirling_numbers(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


def test_sharded_sampler_matches_reference_and_beats_unigram_baseline(spark):
    texts = list(generate_markov_texts(random.Random(17), 150))
    config = PitmanYorConfig(
        discount=0.5, strength=1.0, parent_strength=1.0, burn_in=3, samples=3
    )
    docs_df = documents(spark, list(enumerate(texts)))
    scores = (
        score_documents(docs_df, F.col("doc_id") < 120, config, block_tokens=40)
        .filter("NOT learned")
        .collect()
    )
    actual = [row.score for row in sorted(scores)]
    expected = reference_scores(texts[:120], texts[120:], config)
    assert actual == pytest.approx(expected, rel=0.04)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.01)
    assert sum(actual) > 0.7 * sum(row.base_score for row in scores)


def test_counts_and_base_scores_match_brute_force(spark):
    rows = (
        list(enumerate(generate_markov_texts(random.Random(18), 40))) + edge_case_rows()
    )
    train_mask = [doc_id is not None and doc_id % 4 != 3 for doc_id, _ in rows]
    counts = Counter(
        token
        for (_, text), is_train in zip(rows, train_mask)
        if is_train
        for token in reference_tokenize(text)
    )
    total, expected = counts.total(), Counter()
    for (doc_id, text), is_train in zip(rows, train_mask):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected[
            doc_id,
            is_train,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            round(base_score, 3),
        ] += 1

    config = PitmanYorConfig(burn_in=1, samples=1)
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 3, config, block_tokens=5000
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in scores) == expected
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_log_probability_is_zero_without_training_data(spark, rows):
    scores_df = score_documents(
        documents(spark, rows), F.lit(False), PitmanYorConfig(burn_in=0, samples=2)
    )
    assert [(row.n_tokens, row.n_known, row.score) for row in scores_df.collect()] == [
        (3, 0, 0)
    ] * len(rows)


@pytest.mark.parametrize("size", [30, 2**31])
def test_factorize_pairs_matches_numpy_unique_for_small_and_large_keys(size):
    pairs = size - 1 - np.random.default_rng(0).integers(30, size=(2, 1000))
    distinct, expected = np.unique(pairs, axis=1, return_inverse=True)
    left, right, index = factorize_pairs(*pairs, size)
    assert np.array_equal([left, right], distinct) and np.array_equal(
        index, expected.ravel()
    )


def test_counts_round_trip_through_spark_as_packed_binary(spark):
    texts_df = spark.createDataFrame(
        [(1, True, "a b a b a")], "doc_id bigint, learned boolean, text string"
    )
    with TempTableStore() as store:
        counts = count_bigrams(texts_df, store)
        assert dict(counts.pairs.dtypes)["counts"] == "struct<int64:binary>"
        assert sorted(flatten_values(counts.words.toArrow()["counts"])) == [1, 2, 3]
        assert list(flatten_values(counts.pairs.toArrow()["counts"])) == [2, 2]


def test_large_rows_are_written_to_multiple_row_groups(spark):
    random_bytes_udf = F.udf(
        lambda seed: random.Random(seed).randbytes(2 << 20), "binary"
    )
    with TempTableStore(HUGE_ROWS) as store:
        (file,) = store.put(
            spark.range(20, numPartitions=1).select(
                random_bytes_udf("id").alias("noise")
            )
        ).inputFiles()
        assert pq.read_metadata(file).num_row_groups >= 4
