import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import tasks
from ledgerflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ledgerflow.llm.quotient_filter import QuotientFilter
from tests.llm.support import (
    collect_multiset,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    sha256,
)


def corpus():
    rng = random.Random(2)
    texts = (
        [random_text(rng, 8) for _ in range(200)]
        + ["Hot text"] * 100
        + ["hOT TEXT", "hot  text", "École", "école"]
    )
    return list(enumerate(texts + texts[:20])) + edge_case_rows()


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text)


@settings(max_examples=200, deadline=None, database=None)
@given(bits=st.integers(1, 62), data=st.data())
def test_quotient_filters_of_any_size_merge_losslessly(bits, data):
    entries_strategy = st.lists(
        st.tuples(st.integers(0, 2**bits - 1), st.integers(1, 600)),
        min_size=1,
        max_size=60,
    )
    batches = [
        np.repeat(*np.array(entries).T)
        for entries in data.draw(st.lists(entries_strategy, min_size=1, max_size=4))
    ]
    serialized = [QuotientFilter.of(batch, bits).to_bytes() for batch in batches]
    merged = QuotientFilter.merged(map(QuotientFilter.from_bytes, serialized))
    assert list(zip(*merged.entries())) == sorted(
        Counter(np.concatenate(batches).tolist()).items()
    )


def test_repeated_fingerprint_uses_single_counter():
    assert len(QuotientFilter.of(np.full(1_000_000, 12345), 56).to_bytes()) < 64


@pytest.mark.parametrize(
    "options", [{}, {"fingerprint_bits": 6, "rows_per_filter": 40}]
)
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, options
):
    assert collect_multiset(
        find_exact_duplicates(documents(spark, corpus()), **options)
    ) == Counter(brute_force_dedup(corpus()))


@pytest.mark.parametrize("broadcast_rows", [tasks.BROADCAST_ROWS, 0])
def test_keeps_one_complete_row_per_duplicate_group(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(tasks, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, corpus())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, sha256(lower_ascii(row.text)), row.group)
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(
        {(row[1], row[4], "group") for row in brute_force_dedup(corpus())}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
