"""Versioned table storage (the books): input tables overlaid with the tables that jobs have published.

Parquet files are immutable, and a posting run changes several tables that must stay consistent. A job therefore
writes its tables to a new folder under ``runs/`` and then commits a small manifest under ``versions/``
that lists the folders making up each table, along with counters such as the next invoice number.
Readers use the latest manifest, so a job's output becomes visible atomically.
Input files and earlier versions are never modified. Only one job at a time may publish to a location.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.text import blanks_to_null, is_in
from ledgerflow.sources.columns import (
    conform_to_schema,
    pack_undeclared,
    infer_parquet_schema,
    unpack_undeclared,
)
from ledgerflow.sources.filesystem import Folder
from ledgerflow.sources.schemas import (
    DISTRIBUTIONS,
    LINES,
    SCHEMAS,
    HISTORY_TABLES,
    UPDATED_TABLES,
)
from ledgerflow.sources.scratch import (
    COMPACT_CODEC,
    materialize,
    materialize_all,
    new_scratch_path,
)

Transform = Callable[[DataFrame], DataFrame]

_FILE_NAME = "_metadata.file_name"
# Maps each input path to its fingerprint and schema. Parquet footers are reread only when the fingerprint changes.
_schema_cache: dict[str, tuple[Mapping[str, int] | None, StructType]] = {}


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published to the location since this job read it."""


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a table: its folders, schema, file format and partitioning."""

    folders: Sequence[str]
    schema: Mapping[str, Any]
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    # Files to skip because their rows have been rewritten elsewhere. Spark never reuses a file name.
    superseded: Sequence[str] = field(default_factory=list)

    def load(self, spark: SparkSession, root: str) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema)).format(
            self.file_format
        )
        paths = [f"{root}/{folder}" for folder in self.folders]
        if self.partition_by:
            # Spark's partition discovery supports only one root path per read.
            return reduce(DataFrame.unionByName, map(reader.load, paths))
        df = reader.load(paths)
        return df.filter(~is_in(_FILE_NAME, self.superseded)) if self.superseded else df

    def followed_by(self, other: StoredTable) -> StoredTable:
        """Return this table with ``other`` appended and the schemas merged. Missing columns read as null."""
        fields = {}
        for column in (
            column
            for table in (self, other)
            for column in StructType.fromJson(table.schema)
        ):
            stored_type = fields.setdefault(
                column.name.lower(), column
            ).dataType.simpleString()
            if column.dataType.simpleString() != stored_type:
                raise ValueError(
                    f"Column {column.name} is stored as {stored_type} and cannot change its type."
                )
        schema = StructType(list(fields.values())).jsonValue()
        return replace(self, folders=[*self.folders, *other.folders], schema=schema)

    def without(
        self, file_names: Sequence[str], all_files: Sequence[str]
    ) -> StoredTable:
        """Return this table without the named files, pruning fully superseded folders and their file entries."""
        excluded_files = {*self.superseded, *file_names}
        folder_by_file = {
            file.split("/")[-1]: "/".join(file.split("/")[-4:-1]) for file in all_files
        }
        active = {
            folder
            for name, folder in folder_by_file.items()
            if name not in excluded_files
        }
        superseded = sorted(
            name for name in excluded_files if folder_by_file.get(name) in active
        )
        return replace(
            self,
            folders=[folder for folder in self.folders if folder in active],
            superseded=superseded,
        )


@dataclass(frozen=True)
class Books:
    """A consistent, immutable snapshot of all tables. See ``open_books`` and ``read_books``."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)
    # Fingerprint of each input when it was copied into the books, or None if it was missing from the source.
    stamps: Mapping[str, Mapping[str, int] | None] = field(default_factory=dict)
    # Unpublished tables resolve to supplied DataFrames first, then to the source folder or its published books.
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    source: str | None = None
    upstream: Books | None = None

    def read(self, name: str) -> DataFrame:
        """Read all columns of a table. Empty strings become null in tables with a declared schema."""
        return blanks_to_null(self._load(name)) if name in SCHEMAS else self._load(name)

    def scan(self, name: str, **filters: Any) -> DataFrame:
        """Read a table's declared columns, optionally filtering columns on a value or list of values.

        Filters are applied before empty strings are converted to null, to allow predicate pushdown.
        """
        df = self._load(name)
        for column, value in filters.items():
            df = df.filter(F.col(column).isin(value))
        return blanks_to_null(df, SCHEMAS[name])

    def carry(self, name: str) -> DataFrame:
        """Read a table for rewriting. Undeclared columns stay packed in a struct until a draft writes them."""
        return _pack_for_table(name, self.read(name))

    def read_last_added(self, name: str) -> DataFrame:
        """Read only the rows from the most recent write to a published table."""
        table = self.tables[name]
        return replace(table, folders=table.folders[-1:]).load(
            self.spark, self.location
        )

    def has(self, name: str) -> bool:
        """Return whether the table has been published or exists as an input."""
        return (
            name in self.tables
            or name in self.given
            or self.source_stamp(name) is not None
        )

    def published(self, name: str) -> StoredTable | None:
        """Return the metadata of a table published here or upstream, or None if it is unpublished."""
        return self.tables.get(name) or self.upstream and self.upstream.published(name)

    def source_stamp(self, name: str) -> dict[str, int] | None:
        """Return the source table's fingerprint for change detection, or None if the table is missing."""
        if self.upstream and name in self.upstream.tables:
            return {
                "content": zlib.crc32(
                    json.dumps(asdict(self.upstream.tables[name])).encode()
                )
            }
        if self.upstream:
            return self.upstream.source_stamp(name)
        folder = name in SCHEMAS and self.source and Folder(self.spark, self.source)
        return (
            folder.stamp(f"{name}.parquet")
            if folder and folder.has(f"{name}.parquet")
            else None
        )

    def read_source(self, name: str) -> DataFrame:
        """Read the current source table, ignoring any version published here."""
        if self.upstream:
            return self.upstream._load(name)
        if name not in SCHEMAS or not self.source:
            raise KeyError(f"No table {name} has been published at {self.location}.")
        path = f"{self.source}/{name}.parquet"
        fingerprint = self.source_stamp(name)
        if path not in _schema_cache or _schema_cache[path][0] != fingerprint:
            _schema_cache[path] = fingerprint, infer_parquet_schema(
                self.spark, name, path
            )
        return self.spark.read.schema(_schema_cache[path][1]).parquet(path)

    def with_inputs(self, **input_dfs: DataFrame) -> Books:
        """Return these books with input DataFrames from any source, such as a database or a catalog.

        Each is cast to its declared schema and materialized once, so that it cannot change during a run.
        """
        if already_published := sorted(input_dfs.keys() & self.tables.keys()):
            raise ValueError(
                f"{', '.join(already_published)} has been published here. Add feed rows with merge_delivery."
            )
        conformed_dfs = {
            name: conform_to_schema(name, df) for name, df in input_dfs.items()
        }
        return replace(
            self,
            given={**self.given, **materialize_all(COMPACT_CODEC, **conformed_dfs)},
        )

    def with_history(self) -> Books:
        """Return a read-only view with archived rows and released invoices unioned back into their tables."""
        combined_dfs = {
            name: self._load(name)
            .select(SCHEMAS[name].names)
            .union(self._load(history).select(SCHEMAS[name].names))
            for name, history in HISTORY_TABLES.items()
            if self.has(history)
        }
        return Books(
            self.spark,
            self.location,
            given=combined_dfs,
            source=self.location,
            upstream=self,
        )

    def latest(self) -> Books:
        """Return the latest version published at this location."""
        versions = _versions(self)
        latest_version = self.version
        step = 1
        # Versions are consecutive, so an exponential search finds the latest without listing them all.
        while step:
            if versions.has(_version_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return (
            self if latest_version == self.version else self.at_version(latest_version)
        )

    def at_version(self, version: int) -> Books:
        """Return the snapshot at the given version (time travel)."""
        manifest = json.loads(_versions(self).read_text(_version_file_name(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        books = replace(
            self,
            version=version,
            tables=tables,
            state=manifest["state"],
            stamps=manifest.get("stamps", {}),
        )
        return books if self.source else _with_source(books, manifest["source"])

    def draft(self) -> Draft:
        if self.location == self.source:
            raise ValueError(
                "Input tables are read-only. Use open_books with a target to publish."
            )
        for name in self.stamps.keys() & {LINES, DISTRIBUTIONS}:
            current_fingerprint = self.source_stamp(name)
            saved_fingerprint = self.stamps[name] or {}
            if current_fingerprint and current_fingerprint[
                "content"
            ] != saved_fingerprint.get("content"):
                raise ValueError(
                    f"{name} has changed in {self.source}, but jobs use the copy published at {self.location}. "
                    "Restore it, or take it out of the source."
                )
        return Draft(self)

    def publish_table(
        self, name: str, rows: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a version that overwrites the table with ``rows``, and read the table back."""
        draft = self.draft()
        draft.replace(name, rows, partition_by=partition_by)
        return draft.publish().read(name).select(rows.columns)

    def _load(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name].load(self.spark, self.location)
        return self.given[name] if name in self.given else self.read_source(name)


class Draft:
    """A transaction that stages the next version of the books. Its writes are not visible until ``publish``.

    Each table supports one ``replace``, ``rewrite`` or ``withdraw``, plus one ``append``. The writes are independent,
    so they may run concurrently. ``replace`` and ``append`` return a DataFrame of only the rows written.
    """

    def __init__(self, base: Books):
        self.base = base
        self._folder = f"runs/{base.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._replaced: dict[str, StoredTable] = {}
        self._added: dict[str, StoredTable] = {}
        self._state = dict(base.state)
        self._stamps = dict(base.stamps)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        self._replaced[name] = self._write(name, rows, file_format, partition_by)
        return self._replaced[name].load(self.base.spark, self.base.location)

    def append(
        self, name: str, rows: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table published here or upstream. A plain input table requires ``take_over``."""
        self._added[name] = self._write(f"{name}.added", rows, "parquet", partition_by)
        return self._added[name].load(self.base.spark, self.base.location)

    def rewrite(self, name: str, row_filter: Transform, transform: Transform) -> None:
        """Apply ``transform`` to the files that contain a row matching ``row_filter`` (copy-on-write).

        The table must be unpartitioned. An input table is rewritten in full, which copies it into the books.
        """
        if name not in self.base.tables:
            self._copy(name, transform)
            return
        table = self.base.tables[name]
        df = table.load(self.base.spark, self.base.location)
        matched_df = row_filter(
            _pack_for_table(name, df).withColumn("_file", F.col(_FILE_NAME))
        )
        if matched_files := matched_df.agg(F.collect_set("_file")).first()[0]:
            written = self._write(
                name,
                transform(
                    _pack_for_table(name, df.filter(is_in(_FILE_NAME, matched_files)))
                ),
                "parquet",
                (),
            )
            self._replaced[name] = table.without(
                matched_files, df.inputFiles()
            ).followed_by(written)

    def withdraw(self, name: str, flag_rows: Transform) -> DataFrame:
        """Delete and return the rows for which ``flag_rows`` sets ``leaving`` to true, with any other columns it adds.

        Only the affected files are rewritten. The rows are materialized in scratch storage for the job to write out.
        """
        flagged_dfs = []

        def drop_flagged_rows(df: DataFrame) -> DataFrame:
            flagged_dfs.append(materialize(flag_rows(df), COMPACT_CODEC))
            return flagged_dfs[0].filter("leaving IS NOT TRUE").select(df.columns)

        self.rewrite(
            name, lambda df: flag_rows(df).filter("leaving"), drop_flagged_rows
        )
        return (
            (
                flagged_dfs[0]
                if flagged_dfs
                else flag_rows(self.base.carry(name).limit(0))
            )
            .filter("leaving")
            .drop("leaving")
        )

    def take_over(self, name: str) -> None:
        """Copy an input table into the books unless already published here, so that appends keep its existing rows."""
        if name not in self.base.tables:
            self._copy(name, lambda df: df)

    def record(self, state: Mapping[str, Any]) -> None:
        """Set counters or other small state values to publish with the tables."""
        self._state.update(state)

    def publish(self) -> Books:
        """Atomically commit the staged writes and state as a new version."""
        base = self.base
        for name in self._added.keys() - self._replaced.keys():
            if base.published(name):
                self.take_over(name)
        tables = {**base.tables, **self._replaced}
        for name, appended in self._added.items():
            tables[name] = (
                tables[name].followed_by(appended) if name in tables else appended
            )
        books = replace(
            base,
            version=base.version + 1,
            tables=tables,
            state=dict(self._state),
            stamps=self._stamps,
        )
        manifest = {
            "source": base.source and Folder(base.spark, base.source).uri,
            "state": books.state,
            "stamps": books.stamps,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        try:
            _versions(base).create_text(
                _version_file_name(books.version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"Version {books.version} already exists at {base.location}."
            ) from error
        return books

    def _copy(self, name: str, transform: Transform) -> None:
        if name in UPDATED_TABLES:
            self._stamps[name] = self.base.source_stamp(name)
        if self.base.has(name):
            published = self.base.published(name)
            self.replace(
                name,
                transform(self.base.carry(name)),
                partition_by=published.partition_by if published else (),
            )

    def _write(
        self, name: str, rows: DataFrame, file_format: str, partition_by: Sequence[str]
    ) -> StoredTable:
        folder = f"{self._folder}/{name}"
        rows = unpack_undeclared(rows)
        options = {"compression": COMPACT_CODEC} if file_format == "parquet" else {}
        rows.write.save(
            f"{self.base.location}/{folder}",
            file_format,
            partitionBy=list(partition_by),
            **options,
        )
        return StoredTable(
            [folder], rows.schema.jsonValue(), file_format, list(partition_by)
        )


def open_books(
    spark: SparkSession, source: str | None, target: str | None = None
) -> Books:
    """Open the books for writing, overlaying the tables in ``source`` with those already published to ``target``.

    ``source`` contains either one ``<table>.parquet`` per input table or another job's published output.
    Without a target, output goes to a new folder under ``spark.checkpoint.dir``.
    """
    if target is None:
        return _with_source(Books(spark, new_scratch_path(spark, "books")), source)
    if source and Folder(spark, source).uri == Folder(spark, target).uri:
        raise ValueError("Source and target must be different folders.")
    return _with_source(Books(spark, target), source).latest()


def read_books(spark: SparkSession, path: str) -> Books:
    """Open the books for reporting. ``path`` contains either plain input tables or a job's published output."""
    published = Books(spark, path).latest()
    return published if published.version else replace(published, source=path)


def _pack_for_table(name: str, rows: DataFrame) -> DataFrame:
    return pack_undeclared(rows, SCHEMAS[name].names) if name in SCHEMAS else rows


def _with_source(books: Books, source: str | None) -> Books:
    published = Books(books.spark, source).latest() if source else None
    return replace(
        books,
        source=source,
        upstream=published if published and published.version else None,
    )


def _versions(books: Books) -> Folder:
    return Folder(books.spark, f"{books.location}/versions")


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
