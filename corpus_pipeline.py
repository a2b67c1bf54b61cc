"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables. The filtering stages preserve
the input schema and the retained rows, regardless of column names. Only ``doc_id`` and ``text`` are read, without
truncation, and both are nullable. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, exact_dedup, quality, simhash
from ledgerflow.llm.queries import read_table, tokens_with_digests, read_training_labels
from ledgerflow.llm.tasks import checkpoint_to_storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as low quality, including null and blank texts. Duplicate rows get the same result."""
    model = quality.fit_quality(
        read_table(spark, sf_dir), read_training_labels(spark, sf_dir, "quality")
    )
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, keeping one row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by a SimHash distance of at most 3 bits and keep one row per cluster.

    The row with the smallest id is kept. Texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or edited copy of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids with encoding and decoding digests. Null or empty text yields no ids."""
    return tokens_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
