import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, edge_case_rows, random_text, split_words

SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=20), min_size=1, max_size=5
)


def flatten_sequences(sequences):
    return np.concatenate(sequences), np.array(list(map(len, sequences)))


@settings(max_examples=200, deadline=None, database=None)
@given(
    indexed=SEQUENCES,
    others=SEQUENCES,
    twice=st.booleans(),
    first_repeated=st.booleans(),
)
def test_matching_statistics_equal_brute_force(indexed, others, twice, first_repeated):
    corpus = indexed + indexed[:first_repeated]
    substring_counts = Counter(
        tuple(seq[a:b])
        for seq in corpus
        for a in range(len(seq))
        for b in range(a + 1, len(seq) + 1)
    )
    patterns = [*indexed, *others, [1, 9, 2]]
    expected = [
        max(
            (
                b - a
                for b in range(a + 1, len(pattern) + 1)
                if substring_counts[tuple(pattern[a:b])] > twice
            ),
            default=0,
        )
        for pattern in patterns
        for a in range(len(pattern))
    ]
    index = FmIndex(
        *flatten_sequences(indexed), np.arange(len(indexed)) < first_repeated
    )
    assert (
        index.matching_statistics(*flatten_sequences(patterns), twice=twice).tolist()
        == expected
    )


def brute_force_dedup(rows, window):
    tokenized_docs = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), deduped_text


def assert_equals_brute_force(spark, rows, window=35, **options):
    results = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert Counter(
        (*row[:3], tuple(row.removed), row.text) for row in results
    ) == Counter(brute_force_dedup(rows, window))


def test_removes_duplicates_within_and_across_documents_unless_shorter_than_window(
    spark,
):
    rng = random.Random(6)
    below_threshold = random_text(rng, 34)
    at_threshold = random_text(rng, 35)
    boilerplate = random_text(rng, 80)
    texts = [
        f"{random_text(rng, 20)} a{n} {shared} b{n} {random_text(rng, 9)}"
        for shared in (below_threshold, at_threshold)
        for n in range(2)
    ]
    texts += [
        f"{random_text(rng, n)}\n{boilerplate}\t{random_text(rng, 50)}"
        for n in range(60)
    ]
    texts += [
        "la " * 35,
        "di " * 36,
        "tick tock " * 500,
        f"{(passage := random_text(rng, 40))} bridge {passage}",
        boilerplate.upper(),
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)) + edge_case_rows())


@pytest.mark.parametrize("passages_per_shard", [4096, 25])
def test_finds_all_duplicates_with_frequent_anchors_and_many_shards(
    spark, passages_per_shard
):
    rng = random.Random(7)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randint(0, 80)))) for n in range(60)]
    assert_equals_brute_force(
        spark, rows, window=7, anchor_words=3, passages_per_shard=passages_per_shard
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
