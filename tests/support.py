"""Helpers for writing small test tables and comparing results against DuckDB."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.sources.schemas import SCHEMAS


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using the table's declared schema. Missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(converted_rows, schema)


def create_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_parquet_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def write_tables(directory, rows_by_table):
    """Write every input table to ``directory``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            f"{directory}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(directory)


def run_sql(directory, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{directory}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by all columns with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def row_counts(table):
    """Count occurrences of each row in an Arrow table, rounding floats to nine decimal places."""
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (unexpected, missing) == ([], [])


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
