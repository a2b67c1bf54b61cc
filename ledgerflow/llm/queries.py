"""Queries that run each corpus operator on the full ``documents`` table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    decontamination,
    exact_dedup,
    language_model,
    license_scan,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    tokenizer,
    toxicity,
)


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the 20% of documents held out for testing."""
    return (
        read_table(spark, source, "labels")
        .filter(~in_fold(5, 0))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return tokenizer.round_trip(docs, tokenizer.PieceModel.load()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "token_ids",
    )


def sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and the decoded text."""
    return tokens_with_digests(read_table(spark, source)).drop("token_ids")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those detected by regex."""
    docs = read_table(spark, source)
    secrets_df = secret_scan.find_secrets(
        docs, secret_scan.fit_secret_model(secret_scan.generate_training_samples(docs))
    )

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = ("assign", "access", "hex")
    regex_spans_sql = format_spans_sql(f"filter(spans, span -> span.kind IN {kinds})")
    return secrets_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({regex_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word sequences and a digest of the text without them."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, source)
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with its best-matching ``benchmark`` item, if it is contaminated."""
    return decontamination.flag_contaminated(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all its matches as ``license:start:end``."""
    licenses_df = license_scan.find_licenses(read_table(spark, source))
    best_match_sql = (
        "get(matches, int(array_position(matches.dice, array_max(matches.dice))) - 1)"
    )
    return licenses_df.selectExpr(
        "doc_id",
        f"{best_match_sql}.license AS license",
        "array_max(matches.dice) AS dice",
        "bigint(size(matches)) AS n_matches",
        "array_join(transform(matches, found -> concat_ws(':', found.license, found.start, found.end)), ',') AS spans",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label, and whether its true label was held out."""
    docs = read_table(spark, source)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, source, "toxic"))
    return _to_predictions(toxicity.score_toxicity(docs, model), toxicity.MIN_TOXICITY)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether its label was held out."""
    docs = read_table(spark, source)
    model = quality.fit_quality(docs, read_training_labels(spark, source, "quality"))
    return _to_predictions(quality.score_quality(docs, model), quality.MIN_QUALITY)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained with one of seven folds held out."""
    scores = language_model.score_documents(
        read_table(spark, source), learn_from=~in_fold(7, 2)
    )
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with its hexadecimal SimHash and the smallest id in its near-duplicate group."""
    duplicates_df = simhash.find_near_duplicates(read_table(spark, source))
    return duplicates_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", predicted.alias("predicted")
    )
