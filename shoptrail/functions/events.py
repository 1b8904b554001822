"""Predicates on the `event_name` column, and aggregates for counting events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when


def has_event_name(event_name: str) -> Column:
    """Return a null-safe equality check on `event_name`, which is false for unknown event types."""
    return col("event_name").eqNullSafe(event_name)


def count_events_by_name(**event_names: str) -> list[Column]:
    """Return one count aggregate per `alias=event_name` keyword argument."""
    return [
        count_if(has_event_name(name)).alias(column)
        for column, name in event_names.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum partial counts, keeping the column names and defaulting to 0 for empty input."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Return an aggregate that sums a partial count over rows matching `condition`, or 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))
