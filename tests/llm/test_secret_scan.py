"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.secret_scan import (
    MIN_LOG_RATIO,
    find_secrets,
    fit_secret_model,
    generate_training_samples,
)
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import get_final_plan

SECRET_TYPES = ["assign", "access", "hex"]
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    matches_by_type = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (match.start(), type_idx, match.end())
        for type_idx, matches in enumerate(matches_by_type)
        for match in matches
    )
    return tuple((SECRET_TYPES[type_idx], start, end) for start, type_idx, end in spans)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    return fit_secret_model(
        generate_training_samples(
            documents(spark, [(n, random_text(rng, 400)) for n in range(40)])
        )
    )


def test_pattern_spans_match_brute_force(spark, model):
    rng = random.Random(4)
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", " : ", '"', "'"]
    fragments += ["AKIA", "Q7Z" * 5, "0af" * 4, "ab", " ", "😀"]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(400)
    ] + edge_case_rows()
    rows.append((400, "é token=abcdef " * 20_000))
    results = find_secrets(documents(spark, rows), model).collect()
    pattern_spans = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in SECRET_TYPES),
        )
        for row in results
    ]
    assert Counter(pattern_spans) == Counter(
        (doc_id, find_pattern_spans(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in pattern_spans for span in spans} == set(
        SECRET_TYPES
    )


def test_model_detects_keys_missed_by_patterns_without_duplicating_spans(spark, model):
    key = "q8ZrT2vLx0PnW5aKd7YbHs3E"
    rows = [
        (1, f"😀 use {key} here"),
        (2, f"token={key}"),
        (3, "get_customer_account_balance openFileForReading"),
    ]
    actual = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_secrets(documents(spark, rows), model).collect()
    }
    assert actual == {1: [("random", 6, 30)], 2: [("assign", 0, 30)], 3: []}


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(5)
    names = "user account request config stream window message client update manager folder token limit reader".split()
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    samples = [
        ("".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44))), True)
        for _ in range(300)
    ]
    samples += [
        (rng.choice("_-/").join(rng.choices(names, k=4)), False) for _ in range(150)
    ]
    samples += [
        ("".join(name.title() for name in rng.choices(names, k=4)), False)
        for _ in range(150)
    ]
    samples_df = spark.createDataFrame(samples, "sample string, is_secret boolean")
    n_correct = samples_df.where(
        (model.log_ratio(F.col("sample")) >= MIN_LOG_RATIO) == F.col("is_secret")
    ).count()
    assert n_correct / len(samples) >= 0.98


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters, string.ascii_uppercase],
    ids=["mixed case", "capitals"],
)
def test_detects_held_out_keys_without_digits(spark, model, alphabet):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices(alphabet, k=32))) for n in range(1000)]
    assert (
        find_secrets(documents(spark, rows), model).where("size(spans) > 0").count()
        / len(rows)
        >= 0.85
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, small_tables):
    plan = get_final_plan(
        find_secrets(spark.read.parquet(f"{small_tables}/documents.parquet"), model)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    untrained_model = fit_secret_model(generate_training_samples(documents(spark, [])))
    assert not any(untrained_model.log_ratios)
    assert find_secrets(documents(spark, []), untrained_model).count() == 0
