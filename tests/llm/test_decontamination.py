import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import decontamination
from ledgerflow.llm.decontamination import (
    smith_waterman,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import collect_multiset, documents, edge_case_rows, random_text


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def best_local_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(max_examples=300, deadline=None, database=None)
@given(
    item=st.lists(st.integers(0, 3), max_size=15),
    passage=st.lists(st.integers(0, 3), max_size=30),
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


def test_flags_exact_and_edited_copies_but_not_clean_documents(spark):
    rng = random.Random(8)
    items = [random_text(rng, 40) for _ in range(5)]
    words = [item.split() for item in items]
    leaks = [
        items[0],
        ", ".join(words[1]).upper() + "?",
        " ".join("changed" if i % 6 == 5 else word for i, word in enumerate(words[2])),
        " ".join(
            words[3][:12] + ["some", "more", "words"] + words[3][12:25] + words[3][29:]
        ),
        " ".join(words[4][:10]),
        " ".join(rng.sample(words[4], 40)),
    ]
    rows = [
        (n, f"{random_text(rng, 300)} {leak} {random_text(rng, 20)}")
        for n, leak in enumerate(leaks)
    ]
    rows += [
        rows[0],
        (None, items[1]),
        (20, f"{random_text(rng, 200_000)} {items[2]}"),
        *edge_case_rows(),
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            *enumerate(items),
            (0, items[0]),
            (7, items[0]),
            (8, None),
            (9, "x"),
            (None, ""),
        ],
    )
    results = flag_contaminated(documents(spark, rows), benchmark_df).collect()

    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    flagged = Counter(
        (row.doc_id, row.item_id, row.n_items, row.score)
        for row in results
        if row.contaminated
    )
    expected = [
        (0, 0, 2, 1),
        (0, 0, 2, 1),
        (1, 1, 1, 1),
        (2, 2, 1, 62 / 80),
        (3, 3, 1, 65 / 80),
        (None, 1, 1, 1),
    ]
    assert flagged == Counter([*expected, (20, 2, 1, 1)])
    spans = {(row.first_word, row.end_word) for row in results if row.doc_id in (0, 20)}
    assert spans == {(300, 340), (200_000, 200_040)}


def test_detects_widespread_leak_but_ignores_boilerplate(spark):
    rng = random.Random(9)
    prefix = "which of the following is true"
    items = [f"{prefix} {random_text(rng, 30)}" for _ in range(10)]
    items.append("which of the following is false")
    rows = [
        (
            n,
            f"{random_text(rng, 9)} {items[0] if n % 2 else prefix} {random_text(rng, 9)}",
        )
        for n in range(200)
    ]
    rows.append((200, "So, which of the following is false?"))
    leaks_df = find_leaks(
        documents(spark, rows),
        create_benchmark_df(spark, list(enumerate(items))),
        rare_up_to=3,
    )
    assert collect_multiset(leaks_df, "doc_id", "item_id") == Counter(
        [*((n, 0) for n in range(1, 200, 2)), (200, 10)]
    )


def test_empty_benchmark_drops_nothing_and_empty_input_returns_no_rows(spark):
    assert collect_multiset(
        drop_contaminated(
            documents(spark, edge_case_rows()), create_benchmark_df(spark, [])
        ),
        "doc_id",
        "text",
    ) == Counter(edge_case_rows())
    assert (
        flag_contaminated(
            documents(spark, []), create_benchmark_df(spark, [(1, "a b c d e")])
        ).count()
        == 0
    )


def test_detects_edited_copies_with_no_shared_four_grams(spark):
    rng = random.Random(14)
    item = random_text(rng, 35)
    indexed_words = list(enumerate(item.split(), 1))
    copies = [
        ["changed" if i % 4 == 0 else word for i, word in indexed_words],
        ["changed" if i % 3 == 0 else word for i, word in indexed_words],
        [f"{word} added" if i % 2 == 0 else word for i, word in indexed_words],
        [word for i, word in indexed_words if i % 4],
        ["changed" if i % 2 == 0 else word for i, word in indexed_words],
    ]
    rows = [
        (n, " ".join([random_text(rng, 100), *copy, random_text(rng, 20)]))
        for n, copy in enumerate(copies)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, [(1, item)])
    )
    assert dict(leaks_df.select("doc_id", "score").collect()) == {
        0: 46 / 70,
        1: 37 / 70,
        2: 53 / 70,
        3: 46 / 70,
    }


def test_detects_thousands_of_edited_copies_of_one_item(spark):
    # The item and its corrupted copies are synthetic test data.
    rng = random.Random(15)
    item = random_text(rng, 20).split()
    copies = [
        [f"x{rng.randrange(10**6)}" if rng.random() < 0.2 else word for word in item]
        for _ in range(5000)
    ]
    rows = [
        (n, " ".join([random_text(rng, 5), *copy, random_text(rng, 5)]))
        for n, copy in enumerate(copies)
    ]
    scores = {
        n: best_local_alignment_score(item, text.split()) / 40 for n, text in rows
    }
    expected = {n: score for n, score in scores.items() if score >= 0.5}
    leaks_df = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, [(1, " ".join(item))])
    )
    actual = dict(leaks_df.select("doc_id", "score").collect())
    assert len(actual) == len(expected)
    assert actual == expected


def test_flags_long_exact_match_regardless_of_item_coverage(spark):
    rng = random.Random(16)
    items = [random_text(rng, 59), random_text(rng, 300)]
    overlaps = [(0, 29), (1, 140), (1, 13), (1, 12)]
    rows = [
        (n, " ".join(["before", *items[item_id].split()[20 : 20 + n], "after"]))
        for item_id, n in overlaps
    ]
    flags_df = flag_contaminated(
        documents(spark, rows), create_benchmark_df(spark, list(enumerate(items)))
    )
    actual = collect_multiset(
        flags_df.filter("contaminated"),
        "doc_id",
        "item_id",
        "score",
        "first_word",
        "end_word",
    )
    assert actual == Counter(
        [(29, 0, 29 / 59, 1, 30), (140, 1, 140 / 300, 1, 141), (13, 1, 13 / 300, 1, 14)]
    )


def test_detects_copies_with_insertions_at_any_interval(spark):
    # The item and its corrupted copies are synthetic test data.
    item = random_text(random.Random(17), 36).split()
    rows = [
        (
            n,
            " ".join(
                word + " added" * (n_inserted if i % interval == 0 else 0)
                for i, word in enumerate(item, 1)
            ),
        )
        for n, (interval, n_inserted) in enumerate([(3, 2), (3, 3), (2, 2), (1, 1)])
    ]
    leaks_df = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert dict(leaks_df.select("doc_id", "score").collect()) == {
        0: 50 / 72,
        1: 39 / 72,
        2: 38 / 72,
        3: 37 / 72,
    }


@pytest.mark.parametrize("rare_up_to", [0, 64])
def test_seeded_search_matches_all_pairs_alignment(monkeypatch, rare_up_to):
    # The items and their corrupted copies are synthetic test data.
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = random.Random(18)
    vocabulary = [f"w{n}" for n in range(25)]
    items = [rng.choices(vocabulary, k=size) for size in (4, 6, 9, 16, 20, 36, 70)]
    texts = []
    for item in rng.choices(items, k=400):
        edits = (
            [[word], [], rng.choices(vocabulary), [word, *rng.choices(vocabulary, k=2)]]
            for word in item
        )
        weights = rng.randint(2, 12), 1, 1, 1
        copy = [word for choices in edits for word in rng.choices(choices, weights)[0]]
        texts.append(
            rng.choices(vocabulary, k=rng.choice([0, 60]))
            + copy
            + rng.choices(vocabulary, k=len(texts) % 9)
        )
    expected = {
        (n, key): score / (2 * len(item))
        for n, text in enumerate(texts)
        for key, item in enumerate(items)
        if (score := best_local_alignment_score(item, text))
        >= min(max(len(item), 2 * min(len(item), 7)), 26)
    }
    table = pa.table(
        {"item_key": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [" ".join(text) for text in texts]}
    )
    leaks = pa.table(
        decontamination.ItemIndex(table, 4, 0.5, rare_up_to, 13).scan(batch)
    ).sort_by("score")
    assert 100 < len(expected) < 300
    assert {
        (leak["doc_id"], leak["item_key"]): leak["score"] for leak in leaks.to_pylist()
    } == expected


def test_searches_all_items_when_benchmark_exceeds_index_size(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 300)
    rng = random.Random(19)
    rows = [(n, random_text(rng, 20)) for n in range(6)]
    leaks_df = find_leaks(documents(spark, rows), create_benchmark_df(spark, rows))
    assert collect_multiset(leaks_df, "doc_id", "item_id", "score") == Counter(
        (n, n, 1) for n in range(6)
    )
