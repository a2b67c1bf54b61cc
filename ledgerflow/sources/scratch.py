"""Scratch storage in the cluster's shared directory, configured by ``spark.checkpoint.dir``.

Intermediate results that several jobs read are materialized there as Parquet. Unlike caching, this
survives executor loss, allows column pruning per reader, and gives Spark accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import run_concurrently
from ledgerflow.sources.filesystem import TemporaryFolder

# Codec for tables that grow with the feed. Lookups keep the session codec, as their size drives broadcast decisions.
COMPACT_CODEC = "zstd"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/ledgerflow-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads it back.

    The files are removed when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    spark, scope = frame.sparkSession, _scope.get()
    folder = scope or TemporaryFolder(spark, get_scratch_root(spark))
    path = f"{folder.path}/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    if not scope:
        folder.remove_at_exit()
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(
    compression: str | None = None, /, **frames: DataFrame
) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently and return them by name."""
    spark = next(iter(frames.values())).sparkSession
    write_tasks = (
        partial(materialize, frame, compression) for frame in frames.values()
    )
    return dict(zip(frames, run_concurrently(spark, *write_tasks)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and remove it on exit."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
