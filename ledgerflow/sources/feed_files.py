"""Read delivered feed files and cast them losslessly to the feed schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from ledgerflow.functions.text import (
    blanks_to_null,
    is_in,
    concat_failure_reasons,
    significant_digits,
)
from ledgerflow.sources.columns import pack_undeclared, require_declared_columns
from ledgerflow.sources.schemas import FEED, SCHEMAS, TIME

# Standard CSV with a header. Whitespace is significant, and quoted values may contain any line break.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REQUIRED_COLUMNS = ("sequence_no", "loaded_at")
# Holds the raw record when its field count does not match the feed schema.
CORRUPT_RECORD = "unsplit_record"


def read_deliveries(
    spark: SparkSession, folders: Sequence[str], **csv_options: str
) -> DataFrame:
    """Read all CSV files under ``folders`` into the feed's columns, as strings.

    Files may use LF or CRLF line endings. A file is split across tasks unless it has a quoted line break,
    in which case it must be read from the start to find record boundaries. The ``lineSep`` and ``multiLine``
    options override the detected values. The read fails if a header does not list the columns in order.
    """
    schema_ddl = ", ".join(
        f"{name} STRING" for name in [*SCHEMAS[FEED].names, CORRUPT_RECORD]
    )
    options = {
        **CSV_OPTIONS,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
        **csv_options,
    }
    dfs = [
        spark.read.schema(schema_ddl)
        .options(
            **{
                "lineSep": line_sep,
                "multiLine": is_multiline,
                "recursiveFileLookup": True,
                **options,
            }
        )
        .csv(list(folders))
        .filter(is_in("_metadata.file_path", files))
        for line_sep, is_multiline, files in _detect_csv_layouts(
            spark, folders, options["quote"]
        )
    ]
    return blanks_to_null(
        reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], schema_ddl)
    )


def parse_records(df: DataFrame) -> DataFrame:
    """Cast string or typed records to the feed schema, packing any undeclared columns into a struct.

    A record gets a ``fault`` and keeps its ``raw`` text if it is malformed, a required value is missing,
    or a cast fails or is lossy, such as rounding a quantity or dropping a time zone.
    """
    require_declared_columns(FEED, df.columns)
    if CORRUPT_RECORD not in df.columns:
        df = df.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    names = [*SCHEMAS[FEED].names, CORRUPT_RECORD]
    df = blanks_to_null(pack_undeclared(df, names))
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    fields_to_cast = [
        column
        for column in SCHEMAS[FEED]
        if actual_types[column.name] != column.dataType
    ]
    string_cols = {name: F.col(name).cast("string") for name in names}
    typed_cols = {name: F.col(name) for name in names} | {
        c.name: string_cols[c.name].try_cast(c.dataType) for c in fields_to_cast
    }
    failure_reasons = concat_failure_reasons(
        (F.isnotnull(CORRUPT_RECORD), "wrong_field_count"),
        *((F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS),
        *(
            (F.isnotnull(c.name) & typed_cols[c.name].isNull(), f"unreadable_{c.name}")
            for c in fields_to_cast
        ),
        *(
            (
                _is_lossy_cast(c, string_cols[c.name], typed_cols[c.name]),
                f"inexact_{c.name}",
            )
            for c in fields_to_cast
        ),
        separator=",",
    )
    raw = F.when(
        F.isnotnull("fault"),
        F.struct(*(col.alias(name) for name, col in string_cols.items())),
    )
    return (
        df.withColumn("fault", failure_reasons)
        .withColumn("raw", raw)
        .withColumns(typed_cols)
        .drop(CORRUPT_RECORD)
    )


def _detect_csv_layouts(
    spark: SparkSession, folders: Sequence[str], quote: str
) -> list[Row]:
    """Group the files by line ending and by whether they contain multiline quoted values."""
    lines_df = spark.read.text(list(folders), lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    is_header = F.col("value").rlike(r"(?i)^\W*sequence_no\W+customer_number\W")
    is_crlf = F.coalesce(
        F.bool_or(F.when(is_header, line.endswith("\r"))), F.mode(line.endswith("\r"))
    )
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(quote)))
    files_df = lines_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.when(is_crlf, "\r\n").otherwise("\n").alias("line_end"),
        F.bool_or(quote_count % 2 == 1).alias("has_breaks"),
    )
    return (
        files_df.groupBy("line_end", "has_breaks").agg(F.collect_list("file")).collect()
    )


def _is_lossy_cast(field: StructField, string_col: Column, typed_col: Column) -> Column:
    if isinstance(field.dataType, DecimalType):
        return significant_digits(string_col) != significant_digits(
            typed_col.cast("string")
        )
    if field.dataType == TIME:
        submicrosecond_pattern = r"\.\d{6}0*[1-9]"
        timezone_pattern = r"\d:\d.*[A-Za-z+-]"
        return typed_col.isNotNull() & string_col.rlike(
            f"{submicrosecond_pattern}|{timezone_pattern}"
        )
    return F.lit(False)
