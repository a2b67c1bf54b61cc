import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgerflow.llm import simhash
from ledgerflow.llm.tasks import checkpoint_to_storage
from tests.llm.support import documents, edge_case_rows, random_text
from tests.llm.test_quality import bad_line, good_line, training_rows
from tests.support import get_final_plan

COPY = 1001
NEAR_COPY = 1002
LEAK = 1003
JUNK = 1004


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a labeled corpus plus one document to trigger each filtering stage, and return the directory."""
    rng = random.Random(21)
    path = tmp_path_factory.mktemp("corpus")
    rows = training_rows()
    item = good_line(rng)
    long_text = "\n".join(good_line(rng) for _ in range(300))
    rows += [
        (1000, long_text),
        (COPY, rows[1][1]),
        (NEAR_COPY, f"{long_text} {random_text(rng, 1).capitalize()}."),
        (LEAK, f"{good_line(rng)}\n{item}\n{good_line(rng)}"),
        (JUNK, bad_line(rng)),
    ]
    tables = {
        "documents": (rows, "doc_id bigint, text string"),
        "labels": (
            [(n, int(n % 3 > 0)) for n in range(300)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, item)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_drops_bad_documents_and_encodes_clean_ones(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in encoded) == Counter(
        [*(n for n in range(2, 300) if n % 3), 1000, COPY]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = checkpoint_to_storage(
        documents(spark, training_rows() + edge_case_rows())
    )
    result_df = checkpoint_to_storage(stage(spark, docs_df, folder))
    if stage is corpus_pipeline.encode_tokens:
        assert result_df.count() == docs_df.count()
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.drop("tags").exceptAll(docs_df.drop("tags")).isEmpty()
        assert result_df.filter("doc_id < 300 AND doc_id % 3 > 0").count() == 200
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_near_duplicate_search_does_not_broadcast_probes_or_buckets(spark, monkeypatch):
    plans = []
    original_fn = simhash.connected_components
    monkeypatch.setattr(
        simhash,
        "connected_components",
        lambda df: plans.append(get_final_plan(df)) or original_fn(df),
    )
    docs_df = documents(spark, [(1, "a b c"), (2, "d e f"), (3, "A b c")])
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.drop_near_copies(spark, docs_df, "").collect()
    ) == [1, 2]
    assert "SortMergeJoin" in plans[0] and "BroadcastExchange" not in plans[0]
