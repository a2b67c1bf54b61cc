"""Schema enforcement: declared columns are required, and undeclared columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerflow.functions.text import quote_identifier, significant_digits
from ledgerflow.sources.schemas import SCHEMAS, UPDATED_TABLES

# Undeclared columns are packed into this struct during a job to avoid name collisions with the job's own columns.
EXTRA_COLUMNS_STRUCT = "_carried"
# SQL literals that never occur in real data. They distinguish a column missing from a file from an all-null column.
_MISSING_COLUMN_SENTINELS = {
    StringType(): "'<this file has no such column>'",
    LongType(): f"{1 - 2**63}L",
    TimestampNTZType(): "TIMESTAMP_NTZ '0001-02-03 04:05:06.000007'",
}


def require_declared_columns(table: str, columns: Sequence[str]) -> None:
    """Raise if a declared column is missing, since Spark would silently read it as null."""
    present = {column.lower() for column in columns}
    if missing := [column for column in SCHEMAS[table].names if column not in present]:
        raise ValueError(f"Input table {table} has no column {', '.join(missing)}.")


def build_input_schema(table: str, actual_schema: StructType) -> StructType:
    """Return the declared schema, plus any undeclared columns for tables that jobs rewrite."""
    require_declared_columns(table, actual_schema.names)
    extra_columns = [
        column
        for column in actual_schema
        if column.name.lower() not in SCHEMAS[table].names
    ]
    return StructType(
        [*SCHEMAS[table], *(extra_columns if table in UPDATED_TABLES else [])]
    )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the schema from ``build_input_schema``. The job fails if a decimal cast would round a value."""
    schema = build_input_schema(table, df.schema)
    for column in SCHEMAS[table]:
        if isinstance(column.dataType, DecimalType):
            string_col = F.col(column.name).cast("string")
            error_message = F.concat(
                F.lit(f"{table}.{column.name} cannot hold "), string_col
            )
            is_rounded = significant_digits(string_col) != significant_digits(
                string_col.cast(column.dataType).cast("string")
            )
            validated_col = F.when(is_rounded, F.raise_error(error_message)).otherwise(
                F.col(column.name)
            )
            df = df.withColumn(column.name, validated_col)
    return df.to(schema)


def infer_parquet_schema(
    spark: SparkSession, table: str, path: str, **options: bool
) -> StructType:
    """Infer the input schema of Parquet files. The newest must have every declared column, to catch schema drift."""
    df = spark.read.options(mergeSchema=table in UPDATED_TABLES, **options).parquet(
        path
    )
    if len(df.inputFiles()) > 1:
        files_df = (
            spark.read.options(**options)
            .format("binaryFile")
            .load(path)
            .drop("content")
        )
        latest_df = spark.read.parquet(
            files_df.agg(F.max_by("path", "modificationTime")).first()[0]
        )
        require_declared_columns(table, [*latest_df.columns, *files_df.columns])
    return build_input_schema(table, df.schema)


def with_missing_column_sentinels(table: str, schema: StructType) -> StructType:
    """Add column defaults to the schema so that a declared column missing from a file reads as a sentinel value."""
    sentinel_fields = {
        column.name: StructField(
            column.name,
            column.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(column.dataType)},
        )
        for column in SCHEMAS[table]
    }
    return StructType([sentinel_fields.get(column.name, column) for column in schema])


def fail_on_missing_columns(table: str, df: DataFrame) -> DataFrame:
    """Add missing-column checks to a DataFrame read using ``with_missing_column_sentinels``.

    Evaluating a missing column fails the job with an error that names the file. No extra scan is needed.
    """
    validated_cols = {}
    for column in SCHEMAS[table]:
        error_sql = f"raise_error('Input table {table} has no column {column.name} in ' || _metadata.file_path)"
        validated_cols[column.name] = F.expr(
            f"if({column.name} = {_get_sentinel(column.dataType)}, {error_sql}, {column.name})"
        )
    return df.withColumns(validated_cols)


def pack_undeclared(df: DataFrame, declared_columns: Sequence[str]) -> DataFrame:
    """Keep the declared columns and pack any others into ``EXTRA_COLUMNS_STRUCT``."""
    extra_columns = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in declared_columns
    ]
    return (
        df.select(
            *declared_columns, F.struct(*extra_columns).alias(EXTRA_COLUMNS_STRUCT)
        )
        if extra_columns
        else df
    )


def unpack_undeclared(df: DataFrame) -> DataFrame:
    """Undo ``pack_undeclared``. An unpacked column that collides with one added by a job gets an underscore suffix."""
    if EXTRA_COLUMNS_STRUCT not in df.columns:
        return df
    extra_columns = df.schema[EXTRA_COLUMNS_STRUCT].dataType.names
    used_names = {name.lower() for name in [*df.columns, *extra_columns]}

    def make_unique(name: str) -> str:
        return make_unique(f"{name}_") if name.lower() in used_names else name

    unpacked = [
        F.col(EXTRA_COLUMNS_STRUCT)[name].alias(
            make_unique(name) if name.lower() in df.columns else name
        )
        for name in extra_columns
    ]
    return df.select("*", *unpacked).drop(EXTRA_COLUMNS_STRUCT)


def _get_sentinel(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        # Spark's Parquet reader accepts a decimal default only if its unscaled value fits in a long.
        return f"-{'9' * (min(data_type.precision, 18) - data_type.scale)}.{'7' * data_type.scale}BD"
    return _MISSING_COLUMN_SENTINELS[data_type]
