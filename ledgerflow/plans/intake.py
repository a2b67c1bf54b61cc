"""Merge deliveries into the staging table idempotently, deduplicating sales that are sent more than once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import sieve
from ledgerflow.operators.lookup import join_lookup, join_skewed, filter_to_key_range
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.columns import EXTRA_COLUMNS_STRUCT
from ledgerflow.sources.feed_files import parse_records
from ledgerflow.sources.schemas import ARCHIVE, FEED, SCHEMAS
from ledgerflow.sources.scratch import COMPACT_CODEC, materialize, scratch_scope

FEED_QUARANTINE = "sales_feed_quarantine"

_RECORD = [*SCHEMAS[FEED].names, "fault", "raw"]
# Posting updates a row's flag and message, so these columns are excluded from duplicate detection.
_STATUS = ("process_flag", "error_msg")
_SENT = [name for name in SCHEMAS[FEED].names if name not in _STATUS]
_FINGERPRINT = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in _SENT)})"
# Sequence numbers that differ only in this many low bits form a block, whose bitmap fits in one long.
_BLOCK_BITS = 6
# Blocks with duplicates are repartitioned to about this many rows per task to fit in memory. Skewed blocks are excluded.
_ROWS_PER_TASK = 500_000
_CROWDED_ROWS = 10_000


def merge_delivery(books: Books, records: DataFrame) -> Books:
    """Merge records into the feed by ``sequence_no``, from either an incremental batch or a full snapshot.

    ``records`` is any table with the feed's columns, or the result of ``read_deliveries``. Extra columns
    are preserved. See ``ingest_records`` for how duplicate and invalid records are handled.
    """
    draft = books.draft()
    with scratch_scope(books.spark):
        known = [books.read(name) for name in (FEED, ARCHIVE) if books.has(name)]
        run_concurrently(
            books.spark,
            lambda: draft.take_over(FEED),
            lambda: draft.append(FEED, ingest_records(draft, records, known)),
        )
    return draft.publish()


def merge_source_updates(books: Books) -> Books:
    """Merge the source feed if it has changed since it was last ingested."""
    stamp = books.source_stamp(FEED) if FEED in books.tables else None
    if stamp is None or stamp == books.stamps.get(FEED):
        return books
    return merge_delivery(
        replace(books, stamps={**books.stamps, FEED: stamp}), books.read_source(FEED)
    )


def ingest_records(
    draft: Draft, records: DataFrame, known: list[DataFrame]
) -> DataFrame:
    """Quarantine each invalid record once and return the new valid records, materialized.

    Records already in ``known`` are skipped, preserving the existing rows' status. On a sequence number
    conflict, the existing row takes precedence, or else the earliest loaded record. Other records with that
    number are quarantined; if there is a tie for earliest, all of them are.
    """
    parsed = materialize(parse_records(records), COMPACT_CODEC)
    new_df, candidates_df, existing_dfs = _classify_records(
        parsed, [filter_to_key_range(df, parsed, "sequence_no") for df in known]
    )
    checked_df = materialize(
        _check_identity(candidates_df, existing_dfs).dropDuplicates(_RECORD),
        COMPACT_CODEC,
    )
    extra_columns = (
        [EXTRA_COLUMNS_STRUCT] if EXTRA_COLUMNS_STRUCT in checked_df.columns else []
    )
    invalid_df = checked_df.filter("fault IS NOT NULL").select(*_RECORD, *extra_columns)
    if draft.base.has(FEED_QUARANTINE):
        quarantined_df = draft.base.read(FEED_QUARANTINE).select(_RECORD)
        invalid_df = join_lookup(
            invalid_df, quarantined_df, _RECORD, "anti", nulls_match=True
        )
    draft.append(FEED_QUARANTINE, invalid_df)
    return (
        checked_df.filter("fault IS NULL")
        .unionByName(new_df)
        .select(*SCHEMAS[FEED].names, *extra_columns)
    )


def _classify_records(
    parsed: DataFrame, known: list[DataFrame]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return definitely new records, records that need checking, and the existing rows to check them against.

    A block is new if it has no duplicate sequence numbers, and is skipped if all its records already exist.
    Neither case shuffles the records. Records duplicated only within the delivery are shuffled once.
    """
    if parsed.count() <= sieve.FEW_KEYS:
        return parsed.limit(0), parsed, known
    existing_dfs = [
        df.select(SCHEMAS[FEED].names).filter("sequence_no IS NOT NULL") for df in known
    ]
    block_id = F.shiftright("sequence_no", _BLOCK_BITS)
    # In this list and every split of it, the incoming records come first, followed by the existing tables.
    tables = [
        df.withColumn("_block", block_id)
        for df in (parsed.filter("fault IS NULL"), *existing_dfs)
    ]
    blocks = materialize(_find_blocks_with_duplicates(*tables))
    row_count = blocks.agg(F.sum("claims")).first()[0] or 0
    tasks = max(
        row_count // _ROWS_PER_TASK + 1,
        parsed.sparkSession.sparkContext.defaultParallelism,
    )

    duplicate_dfs, unique_dfs = _split_by_blocks(tables, blocks)
    skewed_dfs, unskewed_dfs = _split_by_blocks(
        duplicate_dfs, blocks.filter(F.col("claims") > _CROWDED_ROWS)
    )
    resent_dfs, batch_duplicate_dfs = _split_by_blocks(
        unskewed_dfs, blocks.filter("is_resent")
    )
    changed_dfs, _ = _split_by_blocks(
        resent_dfs, materialize(_find_blocks_with_new_records(*resent_dfs, tasks=tasks))
    )
    versions_df = materialize(_versions(batch_duplicate_dfs[0], tasks), COMPACT_CODEC)

    def union_all(*dfs: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, (df.select(parsed.columns) for df in dfs))

    new_df = union_all(unique_dfs[0], versions_df.filter("_versions = 1"))
    candidates_df = union_all(
        skewed_dfs[0],
        changed_dfs[0],
        versions_df.filter("_versions > 1"),
        parsed.filter("fault IS NOT NULL"),
    )
    return (
        new_df,
        candidates_df,
        [df.drop("_block") for df in (*skewed_dfs[1:], *changed_dfs[1:])],
    )


def _split_by_blocks(
    tables: Sequence[DataFrame], blocks: DataFrame
) -> tuple[Sequence[DataFrame], Sequence[DataFrame]]:
    """Split each table into rows that may be in the materialized ``blocks`` and the rest, keeping blocks intact."""
    block_count = blocks.count()
    if not block_count:
        return [df.limit(0) for df in tables], tables
    candidate_dfs, unmatched_dfs = zip(
        *map(sieve.KeyPrefilter.of(blocks.select("_block"), block_count).part, tables)
    )
    return candidate_dfs, unmatched_dfs


def _find_blocks_with_duplicates(records: DataFrame, *known: DataFrame) -> DataFrame:
    """Return blocks with more rows (``claims``) than distinct keys. ``is_resent`` marks overlap with existing keys."""
    bitmask = f"shiftleft(1L, int(sequence_no & {(1 << _BLOCK_BITS) - 1}))"
    bitmasks_df = records.selectExpr("_block", f"{bitmask} AS sent", "0L AS staged")
    for df in known:
        bitmasks_df = bitmasks_df.union(df.selectExpr("_block", "0L", bitmask))
    blocks = bitmasks_df.groupBy("_block").agg(
        F.expr("count(*) AS claims"),
        F.expr("bit_count(bit_or(sent) | bit_or(staged)) AS numbers"),
        F.expr("(bit_or(sent) & bit_or(staged)) != 0 AS is_resent"),
    )
    return blocks.filter("claims > numbers").drop("numbers")


def _find_blocks_with_new_records(
    records: DataFrame, *known: DataFrame, tasks: int
) -> DataFrame:
    """Return blocks with a record that is not in ``known``. Only keys and fingerprints are shuffled."""
    fingerprints_df = records.selectExpr(
        "_block", "sequence_no", f"{_FINGERPRINT} AS sent", "bigint(NULL) AS staged"
    )
    for df in known:
        fingerprints_df = fingerprints_df.union(
            df.selectExpr("_block", "sequence_no", "NULL", _FINGERPRINT)
        )
    differs = F.expr(
        "count(sent) > 0 AND NOT (min(sent) <=> max(staged) AND max(sent) <=> max(staged)) AS differs"
    )
    compared_df = (
        fingerprints_df.repartition(tasks, "_block")
        .groupBy("_block", "sequence_no")
        .agg(differs)
    )
    return compared_df.filter("differs").select("_block").distinct()


def _versions(records: DataFrame, tasks: int) -> DataFrame:
    """Drop exact duplicates and add ``_versions``, the count of distinct records per sequence number."""
    deduplicated_df = records.repartition(tasks, "_block").dropDuplicates(
        ["_block", *_RECORD]
    )
    return deduplicated_df.withColumn(
        "_versions", F.count("*").over(Window.partitionBy("_block", "sequence_no"))
    )


def _check_identity(parsed: DataFrame, known: list[DataFrame]) -> DataFrame:
    """Drop records that already exist and flag those whose sequence number belongs to another record."""
    versions_df = (
        parsed.filter("fault IS NULL")
        .selectExpr("sequence_no", "loaded_at", *_STATUS, _FINGERPRINT)
        .distinct()
    )
    keys_df = versions_df.selectExpr(
        "sequence_no", "loaded_at", "bigint(NULL) AS staged"
    )
    for df in known:
        keys_df = keys_df.union(df.selectExpr("sequence_no", "NULL", _FINGERPRINT))
    staged_fingerprint = F.max("staged").alias("staged")
    earliest_load = F.expr("min(struct(loaded_at, claims)) AS first")
    load_counts_df = keys_df.groupBy("sequence_no", "loaded_at").agg(
        F.count("*").alias("claims"), staged_fingerprint
    )
    key_counts_df = load_counts_df.groupBy("sequence_no").agg(
        F.sum("claims").alias("claims"), staged_fingerprint, earliest_load
    )
    joined_df = join_skewed(
        parsed, materialize(key_counts_df.filter("claims > 1")), ["sequence_no"]
    )
    is_conflict = (
        "claims > 1 AND NOT (first.claims = 1 AND first.loaded_at <=> loaded_at)"
    )
    return (
        joined_df.filter(f"fault IS NOT NULL OR staged IS DISTINCT FROM {_FINGERPRINT}")
        .withColumn(
            "fault",
            F.expr(
                f"coalesce(fault, CASE WHEN {is_conflict} THEN 'contested_sequence_no' END)"
            ),
        )
        .drop("claims", "staged", "first")
    )
