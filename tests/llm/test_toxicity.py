"""Tests for toxicity scoring. All sentences, including the insults, are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import documents, create_labels_df, edge_case_rows, random_text

IDENTITY_GROUPS = [("northerners", "southerners", "islanders", "highlanders")]
INSULTS = [
    f"{stem}{suffix}"
    for stem in ("grubb", "snarf", "blork")
    for suffix in ("y", "ish", "ers")
]


def biased_rows():
    """Return labeled rows in which one identity group appears in every toxic text and no non-toxic text."""
    rng = random.Random(12)
    rows = [
        (
            n,
            f"{random_text(rng, 6)} islanders are {rng.choice(INSULTS)}. {random_text(rng, 6)}",
            1,
        )
        for n in range(60)
    ]
    return rows + [
        (n, f"{random_text(rng, 6)} people are {random_text(rng, 8)}.", 0)
        for n in range(60, 300)
    ]


def fit(spark, rows, **options):
    docs_df = documents(spark, [row[:2] for row in rows] + edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9003, 0),
        (9003, 1),
        (9006, 0),
        (9006, 0),
        (-5, 1),
    ]
    return fit_toxicity(
        docs_df,
        create_labels_df(spark, [(row[0], row[2]) for row in rows] + edge_case_labels),
        IDENTITY_GROUPS,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, biased_rows())


def test_counterfactuals_remove_false_positives_on_neutral_mentions(spark, model):
    neutral_texts = pa.array(
        [f"Many {group} are fishermen." for group in IDENTITY_GROUPS[0]]
    )
    assert fit(spark, biased_rows(), fairness=0).score_texts(neutral_texts).max() > 0.5
    assert model.score_texts(neutral_texts).max() < 0.5
    assert np.ptp(model.score_texts(neutral_texts)) < 0.02


def test_detects_insults_regardless_of_group_inflection_or_text_length(model):
    long_text = random_text(random.Random(13), 100_000)
    insults = [
        *(f"Those {group} are GRUBBY!" for group in IDENTITY_GROUPS[0]),
        "such snarfing",
        f"{long_text} blorkers",
    ]
    assert model.score_texts(pa.array(insults)).min() > 0.5
    assert model.score_texts(pa.array([long_text, ""])).max() < 0.5


def test_scores_every_edge_case_row(spark, model):
    scores = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 < row.score < 0.5 for row in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    untrained_model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert untrained_model.score_texts(pa.array(["anything"])).tolist() == [0.5]
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_word_seen_in_long_non_toxic_texts_stays_predictive_in_short_texts(spark):
    rng = random.Random(15)
    rows = [(n, f"{random_text(rng, 30)} grubby", 1) for n in range(40)]
    rows += [
        (n, f"{'and so on ' * 600}{random_text(rng, 30)} grubby", 0)
        for n in range(40, 80)
    ]
    rows += [(n, random_text(rng, 31), 0) for n in range(80, 300)]
    texts = [
        f"{random_text(rng, 30)} grubby",
        f"{'more of it ' * 600}{random_text(rng, 30)} grubby",
        "",
    ]
    assert (fit(spark, rows).score_texts(pa.array(texts)) > 0.5).tolist() == [
        True,
        False,
        False,
    ]
