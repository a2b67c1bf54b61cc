"""Tests for quality scoring. The low-quality lines are synthetic, deliberately corrupted text."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.crf import LinearChainCrf
from ledgerflow.llm.quality import (
    drop_low_quality,
    fit_quality,
    label_lines,
    score_quality,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    create_labels_df,
    edge_case_rows,
    random_text,
)


def good_line(rng):
    return random_text(rng, rng.randint(8, 30)).capitalize() + "."


def bad_line(rng):
    words = random_text(rng, rng.randint(8, 30)).split()
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:1] * 20),
        ]
    )


def training_rows():
    rng = random.Random(14)
    line_factories = [good_line if n % 3 else bad_line for n in range(300)]
    return [
        (n, "\n".join(make_line(rng) for _ in range(rng.randint(1, 9))))
        for n, make_line in enumerate(line_factories)
    ]


def fit(spark, partitions):
    edge_case_labels = [(None, 1), (9000, 1), (9002, 0), (9003, None)]
    labels_df = create_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(300)] + edge_case_labels
    )
    return fit_quality(
        documents(spark, training_rows() + edge_case_rows(), partitions),
        labels_df,
        max_rows=200,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, partitions=3)


def test_crf_marginals_and_loss_match_enumeration_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=10)
    features = rng.integers(0, 6, (8, 2))
    labels = rng.integers(0, 2, 8)
    lengths = np.array([4, 0, 1, 3])
    crf = LinearChainCrf.of(parameters)
    expected_marginals, expected_loss = [], 0
    for span in (slice(0, 4), slice(4, 5), slice(5, 8)):
        emissions, paths = crf.weights[features[span]].sum(axis=1), list(
            product((0, 1), repeat=len(labels[span]))
        )
        path_weights = np.exp(
            [
                emissions @ path + sum(crf.transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        expected_marginals.extend(path_weights @ paths / path_weights.sum())
        expected_loss -= np.log(
            path_weights[paths.index(tuple(labels[span]))] / path_weights.sum()
        )

    actual_loss, gradient = crf.loss(features, labels, lengths)
    assert crf.marginals(features, lengths) == pytest.approx(expected_marginals)
    assert actual_loss == pytest.approx(expected_loss)
    perturbed_losses = [
        LinearChainCrf.of(parameters + 1e-6 * unit).loss(features, labels, lengths)[0]
        for unit in np.eye(10)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - expected_loss) / 1e-6, abs=1e-4
    )


def test_classifies_mixed_quality_lines_and_weights_score_by_length(spark, model):
    rng = random.Random(15)
    labels = [1] * 6 + [0] * 4 + [1] * 5 + [0] * 5
    lines = [(good_line if is_good else bad_line)(rng) for is_good in labels]
    docs_df = documents(spark, [(1, "\r\n\n".join(lines))])
    predictions = label_lines(docs_df, model).orderBy("position").collect()
    assert [(row.line, round(row.p_good)) for row in predictions] == list(
        zip(lines, labels)
    )
    expected = np.average(
        [row.p_good for row in predictions], weights=list(map(len, lines))
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(expected)


def test_ambiguous_line_score_depends_on_adjacent_lines(model):
    rng = random.Random(16)
    texts = [
        "\n".join(
            [make_line(rng), make_line(rng), "see 12", make_line(rng), make_line(rng)]
        )
        for make_line in (good_line, bad_line)
    ]
    _, p_good = model.judge_lines(pa.array(texts))
    assert p_good[2] > p_good[7]


def test_model_is_independent_of_partitioning(spark, model):
    assert (
        fit(spark, partitions=7).chain.weights.tolist() == model.chain.weights.tolist()
    )


def test_scores_edge_cases_and_drops_low_quality_rows(spark, model):
    docs_df = documents(spark, training_rows()[:30] + edge_case_rows())
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(
        filtered_df.filter("doc_id < 9003"), "doc_id", "score"
    ) == Counter((n, "score") for n in range(30) if n % 3)


def test_untrained_model_gives_lines_neutral_scores(spark):
    untrained_model = fit_quality(documents(spark, []), create_labels_df(spark, []))
    assert untrained_model.score_texts(pa.array(["one\ntwo", ""])).tolist() == [0.5, 0]
    assert score_quality(documents(spark, []), untrained_model).collect() == []
