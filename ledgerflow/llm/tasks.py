"""Helpers for running Arrow code in Spark tasks with bounded memory and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.arrays import cast_to_declared_type, find_runs
from ledgerflow.sources.filesystem import TemporaryFolder
from ledgerflow.sources.scratch import materialize, get_scratch_root

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time. Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20
# Broadcast threshold. With a few numeric columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000
# Write options for megabyte-sized rows. By default Parquet buffers 100 rows before its first size check, and a
# reader then decompresses the whole row group at once.
HUGE_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def cast_to_schema(columns: Columns, schema: pa.Schema) -> Columns:
    """Cast list columns to vectors where the schema declares a vector type."""
    return {
        name: cast_to_declared_type(column, schema.field(name).type)
        for name, column in columns.items()
    }


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (offset, length) pairs for row slices of about ``SLICE_BYTES``. Individual texts are never split."""
    return zip(
        *find_runs(
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
        )
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a default batch size suited to document-sized rows."""
    _set_default_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of rows to zero or more rows of ``schema``. The ``text`` column must be non-null."""
    result_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for offset, length in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(offset, length)), result_schema
                )

    return map_batches(rows, process_batches, schema)


def map_rows(
    rows: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each row, passed as a single-row table, to zero or more rows of ``schema``. Intended for very large rows."""
    result_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_index in range(batch.num_rows):
                columns = func(pa.table(batch.slice(row_index, 1)))
                yield pa.RecordBatch.from_pydict(
                    cast_to_schema(columns, result_schema), result_schema
                )

    return map_batches(rows, process_batches, schema)


def map_groups(
    key: str,
    func: Callable[..., Columns | list[Columns]],
    schema: str,
    *frames: DataFrame,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and call ``func`` with each key value and its rows.

    Group sizes must be bounded. ``func`` returns a mapping of ``schema`` columns, or a list of such mappings;
    missing columns are filled with nulls.
    """
    result_schema = ddl_to_arrow_schema(schema)

    def process_group(group_key: tuple[pa.Scalar, ...], *tables: pa.Table) -> pa.Table:
        result = func(group_key[0].as_py(), *tables)
        result_tables = [
            pa.table(
                cast_to_schema(columns, result_schema),
                pa.schema(map(result_schema.field, columns)),
            )
            for columns in (result if isinstance(result, list) else [result])
        ]
        return pa.concat_tables(
            [result_schema.empty_table(), *result_tables], promote_options="default"
        )

    grouped, *other_grouped = (frame.groupBy(key) for frame in frames)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda group_key, left, right: process_group(group_key, left, right), schema
        )
    return grouped.applyInArrow(
        lambda group_key, rows: process_group(group_key, rows), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that returns one number per text in a slice."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(texts.slice(*bounds)) for bounds in iter_text_slices(texts)]
            )
        )

    _set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, return_type)


def non_text_columns(
    batch: pa.RecordBatch | pa.Table, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return all columns except ``text``, optionally taking only the given row indices."""
    names = [name for name in batch.schema.names if name != "text"]
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def checkpoint_to_storage(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory, clean up its shuffle files, and read it back."""
    with _shuffle_cleanup(frame):
        return materialize(frame)


class TempTableStore(AbstractContextManager):
    """Stores large intermediate tables until they are discarded or the ``with`` block exits."""

    def __init__(self, write_options: Mapping[str, Any] | None = None) -> None:
        self._write_options = write_options or {}
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def put(self, frame: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame temporarily. Materialize anything derived from it before discarding it."""
        spark = frame.sparkSession
        folder = TemporaryFolder(spark, get_scratch_root(spark))
        with _shuffle_cleanup(frame):
            frame.write.options(**self._write_options).parquet(
                folder.path, compression="zstd"
            )
        temp_table = spark.read.schema(frame.schema).parquet(folder.path)
        self._folders[temp_table] = folder
        return temp_table

    def discard(self, temp_table: DataFrame) -> None:
        self._folders.pop(temp_table).remove()

    def discard_all_but(self, *tables_to_keep: DataFrame) -> None:
        for temp_table in self._folders.keys() - set(tables_to_keep):
            self.discard(temp_table)

    def __exit__(self, *exc_info: object) -> None:
        self.discard_all_but()


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if the row count ``rows`` is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is configured, since both the JVM and Python buffer them off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * SLICE_BYTES)


@contextmanager
def _shuffle_cleanup(frame: DataFrame) -> Iterator[None]:
    conf = frame.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)
