import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries, sql
from tests.llm.support import sha256
from tests.llm.test_secret_scan import find_pattern_spans
from tests.llm.test_simhash import UINT64_MASK, reference_simhash
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    return dict(
        queries.read_table(spark, small_tables).select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact copies", "repeated passages"],
)
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{small_tables}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, small_tables).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query, label, least_recalls",
    [
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
        (queries.quality_scores, "quality", (0.99, 0.99)),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, large_tables, query, label, least_recalls
):
    """Some cases are ambiguous: in three of the sample's languages, insults also occur by chance in clean texts."""
    labels_df = queries.read_table(spark, large_tables, "labels")
    held_out_df = (
        query(spark, large_tables).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(
        recall >= least_recalls[value] for value, recall in recalls
    )


def test_decoded_digests_match_source_text_digests(spark, small_tables, texts):
    result_df = queries.sentencepiece_round_trip(spark, small_tables).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(result_df.collect()) == {
        doc_id: sha256(text) for doc_id, text in texts.items()
    }


def test_secret_spans_and_digests_match_reference(spark, small_tables, texts):
    expected_spans = {
        n: ",".join(":".join(map(str, span)) for span in find_pattern_spans(text))
        for n, text in texts.items()
    }
    results = queries.secret_spans(spark, small_tables).collect()
    assert {row.doc_id: (row.spans, row.base_sha256) for row in results} == {
        n: (s, sha256(s)) for n, s in expected_spans.items()
    }


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_tables, texts):
    result_df = queries.near_copies(spark, small_tables).select("doc_id", "fingerprint")
    assert dict(result_df.collect()) == {
        doc_id: f"{reference_simhash(text) & UINT64_MASK:016x}"
        for doc_id, text in texts.items()
    }


def test_detects_exactly_the_documents_with_license_notices(spark, small_tables, texts):
    licensed_ids = {
        row.doc_id
        for row in queries.document_licenses(spark, small_tables).collect()
        if row.license
    }
    assert licensed_ids == {
        doc_id
        for doc_id, text in texts.items()
        if "icense" in text or "rights reserved" in text
    }
