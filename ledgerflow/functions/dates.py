"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(col_name: str) -> Column:
    return F.expr(f"CAST({col_name} AS DATE)")


def month_start(col_name: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(as_date(col_name), "month")


def month_index(col_name: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.expr(f"year({col_name}) * 12 + month({col_name}) - 1")


def age_in_days(col_name: str, as_of: date) -> Column:
    return F.datediff(F.lit(as_of.isoformat()).cast("date"), as_date(col_name))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are converted to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
