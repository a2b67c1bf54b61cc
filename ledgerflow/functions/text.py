"""String and null handling. Empty strings are treated as null to match the source system."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_LINE_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r"}


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def quote_identifier(col_name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + col_name.replace("`", "``") + "`"


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Tabs are preserved."""
    return F.expr(f"nullif(trim(`{col_name}`), '')")


def blanks_to_null(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Select the columns in ``schema`` (all columns by default), converting empty strings to null."""
    is_string_by_col = {
        quote_identifier(field.name): field.dataType == StringType()
        for field in schema or df.schema
    }
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if is_string else name
            for name, is_string in is_string_by_col.items()
        )
    )


def is_in(col_name: str, values: Iterable[str]) -> Column:
    """Build a SQL ``IN`` predicate. Unlike ``isin``, this takes one JVM call regardless of the number of values."""
    in_list = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"{col_name} IN ({in_list})")


def significant_digits(numeric_str: Column) -> Column:
    """Strip the sign, decimal point, exponent and zero padding from a numeric string. Rounding changes the result."""
    return F.btrim(F.regexp_replace(numeric_str, r"[eE].*|\D", ""), F.lit("0"))


def escape_newlines(text: Column | str) -> Column:
    """Escape backslashes and line breaks, as in a string literal."""
    return reduce(
        lambda acc, escape_pair: F.replace(acc, *map(F.lit, escape_pair)),
        _LINE_ESCAPES.items(),
        text,
    )


def unescape_newlines(text: Column | str) -> Column:
    """Restore the backslashes and line breaks escaped by ``escape_newlines``."""

    def unescape_part(part: Column) -> Column:
        return reduce(
            lambda acc, char: F.replace(acc, F.lit(_LINE_ESCAPES[char]), F.lit(char)),
            "\n\r",
            part,
        )

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")


def all_not_null(*col_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def concat_failure_reasons(*checks: tuple[Column, str], separator: str = "") -> Column:
    """Concatenate the messages of failing ``(failed, message)`` checks in order, or return null if none fail."""
    return blank_to_null(
        F.concat_ws(separator, *(F.when(failed, message) for failed, message in checks))
    )
