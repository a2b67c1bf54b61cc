"""Shared streaming utilities: the Parquet file source and exactly-once publishing of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.text import blanks_to_null
from ledgerflow.operators.lookup import join_lookup, filter_to_key_range
from ledgerflow.sources.books import Books, Draft
from ledgerflow.sources.columns import (
    with_missing_column_sentinels,
    fail_on_missing_columns,
    infer_parquet_schema,
)
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the table's declared schema.

    Existing files must contain the declared columns, and determine which extra columns are read. If a later
    file is missing a declared column, any job that reads that column fails before publishing the batch.
    """
    try:
        schema = infer_parquet_schema(spark, table, path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = SCHEMAS[table]
    reader = spark.readStream.schema(
        with_missing_column_sentinels(table, schema)
    ).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return blanks_to_null(fail_on_missing_columns(table, reader.parquet(path)))


def start_foreach_batch(
    stream_df: DataFrame,
    books: Books,
    name: str,
    batch_handler: Callable[[DataFrame, int, Books], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch, its ID and the latest books snapshot.

    With a trigger ``interval`` such as "1 minute" the query keeps running; without one it processes the
    available data and stops. The checkpoint is stored with the books, so a restart resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(books.spark):
            batch_handler(batch_df, batch_id, books.latest())

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{books.location}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def publish_batches(
    stream_df: DataFrame,
    books: Books,
    name: str,
    write_batch: Callable[[DataFrame, Draft], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Stage each micro-batch with ``write_batch`` and publish the result together with the batch ID.

    Spark replays a batch that was interrupted before its checkpoint. The stored ID makes the replay idempotent.
    """
    last_batch_key = f"{name}.last_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int, snapshot: Books) -> None:
        last_published_id = snapshot.state.get(last_batch_key, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"The checkpoint of stream {name} is older than what it has published."
            )
        if batch_id == last_published_id:
            # Stateful operators must still process the replayed batch to commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = snapshot.draft()
        write_batch(batch_df, draft)
        draft.record({last_batch_key: batch_id})
        draft.publish()

    return start_foreach_batch(
        stream_df, books, name, publish_batch, interval, output_mode
    )


def upsert(
    draft: Draft, table: str, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``updates_df`` into the table, replacing existing rows with the same keys."""
    updated_keys = draft.append(table, updates_df).select(*keys)
    if draft.base.has(table):
        draft.rewrite(
            table,
            lambda df: join_lookup(
                filter_to_key_range(df, updated_keys, keys[0]),
                updated_keys,
                keys,
                "semi",
                nulls_match=True,
            ),
            lambda df: join_lookup(df, updated_keys, keys, "anti", nulls_match=True),
        )


def add_stored_totals(
    books: Books, table: str, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's ``totals`` to the previously published totals, summing all non-key columns."""
    if table not in books.tables:
        return totals
    sum_exprs = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in totals.dtypes
        if column not in keys
    ]
    return (
        books.read(table)
        .select(totals.columns)
        .union(totals)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
