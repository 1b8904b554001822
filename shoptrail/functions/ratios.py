"""Ratios of counts. All are null when the divisor is 0.

Percentages are rounded in exact arithmetic: as doubles, 201 of 20,000 would round down to 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, try_divide, when


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, when(divisor != 0, divisor))


def truncated_ratio(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """Return `scale * part / whole`, truncated to an integer."""
    return _integer_divide(_to_decimal(part) * scale, _to_decimal(whole))


def rounded_ratio(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """Return `scale * part / whole`, rounded half up to an integer."""
    return _integer_divide(
        _to_decimal(part) * (2 * scale) + _to_decimal(whole), _to_decimal(whole) * 2
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up to two decimal places."""
    return rounded_ratio(part, whole, 10_000) / 100


def percent_missing(part: Column | str, whole: Column | str) -> Column:
    """Return 100 minus `percent(part, whole)`, avoiding floating-point subtraction error."""
    return (10_000 - rounded_ratio(part, whole, 10_000)) / 100


def mean_percent(part: Column | str, whole: Column | str) -> Column:
    """Return an aggregate for the unweighted mean of per-row percentages, rounded half up to two decimal places.

    Ratios have 19 decimal places. Rounding to 16 first restores exact ties from repeating decimals like 1/3 and 1/6.
    """
    mean = avg(try_divide(_to_decimal(part), _to_decimal(whole)))
    return (F.round(F.round(mean, 16), 4) * 100).cast("double")
