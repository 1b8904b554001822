"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `unix_timestamp` use the session time zone, which shifts
timestamps around daylight-saving transitions. These helpers don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def seconds_interval(seconds: int) -> Column:
    """Return an interval that can be added to a timestamp or compared with a timestamp difference."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal. Plain `lit` would interpret it in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_start(day: Column | str | date) -> Column:
    """Return the start-of-day timestamp for a date column or Python date."""
    return (lit(day.isoformat()) if isinstance(day, date) else _to_column(day)).cast(
        "timestamp_ntz"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return (
        (_to_column(end) - _to_column(start)).cast("decimal(18,6)") * 1_000_000
    ).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1_000_000


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from `date.min`."""
    return call_function(
        "div", (_to_column(timestamp) - day_start(date.min)).cast("long"), lit(seconds)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    return day_start(to_date(timestamp)) + make_dt_interval(lit(0), hour(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return the months since year 0, so that subtracting two indexes gives a difference in calendar months."""
    return year(timestamp) * 12 + month(timestamp) - 1
