"""Strict parsing of raw input strings into typed values.

Spark's built-in casts accept far more than the input format allows (`12.5` or ` 7` as an integer, a date
as a timestamp), so each conversion validates the format first. Unparseable strings become null.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substr, translate, trim, when
from pyspark.sql.types import DataType

from shoptrail.model import DATE, INTEGER, TEXT, TIME

# Input formats for nulls, integers, dates (dd-MM-yyyy) and times of day (HH:mm:ss[.SSS]).
NULL_MARKERS = ("", "NULL")
_INTEGER_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_order(text: Column) -> Column:
    """Reformat `dd-MM-yyyy` as `yyyy-MM-dd`, preserving any time suffix."""
    return concat(
        text.substr(7, 4), text.substr(3, 4), text.substr(1, 2), substr(text, lit(11))
    )


def is_present(text: Column) -> Column:
    """Return whether `text` is neither null nor one of the `NULL_MARKERS`."""
    return text.isNotNull() & ~text.isin(*NULL_MARKERS)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is missing or invalid."""
    if data_type == TEXT:
        return when(is_present(text), text)
    if data_type == INTEGER:
        return when(_matches_fully(text, _INTEGER_PATTERN), text.try_cast(INTEGER))
    if data_type == DATE:
        return when(
            _matches_fully(text, _DATE_PATTERN), _to_iso_order(text).try_cast(DATE)
        )
    if data_type == TIME:
        return when(
            _matches_fully(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
            _to_iso_order(text).try_cast(TIME),
        )
    raise TypeError(f"deliveries have no spelling for {data_type.simpleString()}")


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters and remove spaces, tabs and no-break spaces, so that name variants match."""
    return translate(name, ascii_uppercase + " \t\N{NO-BREAK SPACE}", ascii_lowercase)


def normalize_segment_label(value: Column | str) -> Column:
    """Trim and lowercase a demographic value, returning 'unknown' if it is null or blank."""
    label = lower(trim(value))
    return when(label != "", label).otherwise("unknown")
