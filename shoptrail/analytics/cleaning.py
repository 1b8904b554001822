"""Cleaning for logged and imported events: type casting, name standardization, null handling and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, trim, when

from shoptrail.analytics.facts import not_null
from shoptrail.functions.text import try_parse, is_present, normalize_name
from shoptrail.model import EVENT_COLUMNS, INTEGER, TEXT, TIME

# Fill values for nulls in optional event columns.
DEFAULTS = {"cookie_id": "unknown", "page_id": -1}

_STAGED_TYPES = {
    "visit_id": TEXT,
    "cookie_id": TEXT,
    "page_id": INTEGER,
    "event_name": TEXT,
    "event_time": TIME,
}


class CleaningResult(NamedTuple):
    """The valid and rejected rows of a cleaning step. Rejected rows are unchanged apart from an added `reason`."""

    kept: DataFrame
    left_out: DataFrame


def _missing_value_reason(columns: Mapping[str, Column]) -> Column:
    """Return a rejection reason naming the first null column, or null if no value is missing."""
    return coalesce(
        *(
            when(column.isNull(), f"no usable {name}")
            for name, column in columns.items()
        )
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest `received_at` and counting `copies`. Nulls compare as equal."""
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("received_at").alias("received_at"), count("*").alias("copies")
    )


def handle_missing_values(
    df: DataFrame,
    required: Sequence[str] = ("visit_id", "event_type", "event_time"),
    defaults: Mapping[str, str | int] = DEFAULTS,
) -> CleaningResult:
    """Reject rows missing a required value. Fill other nulls from `defaults` and flag those rows as `was_filled`."""
    is_complete = not_null(*required)
    valid_df = (
        df.filter(is_complete)
        .withColumn("was_filled", ~not_null(*defaults))
        .fillna(dict(defaults))
    )
    reason = _missing_value_reason({name: col(name) for name in required})
    return CleaningResult(
        valid_df, df.filter(~is_complete).withColumn("reason", reason)
    )


def cast_staged_events(staged_df: DataFrame) -> DataFrame:
    """Cast the staged `page_id` and `event_time` strings. Values that fail to parse become null and are flagged."""
    cast_exprs = {
        name: try_parse(trim(name), _STAGED_TYPES[name])
        for name in ("page_id", "event_time")
    }
    failure_flags = {
        f"{name}_failed": is_present(trim(name)) & value.isNull()
        for name, value in cast_exprs.items()
    }
    return staged_df.withColumns(cast_exprs | failure_flags)


def with_standard_name(
    df: DataFrame, name_col: str, event_types: DataFrame
) -> DataFrame:
    """Add `standard_name` and `event_type` by looking up the normalized name. Unmatched names are kept as is."""
    lookup_df = event_types.groupBy(normalize_name("event_name").alias("name_key")).agg(
        min_by("event_name", "event_type").alias("standard_name"),
        F.min("event_type").alias("event_type"),
    )
    joined_df = df.join(
        lookup_df, normalize_name(name_col) == col("name_key"), "left"
    ).drop("name_key")
    return joined_df.withColumn("standard_name", coalesce("standard_name", name_col))


def standardize_event_names(staged_df: DataFrame, event_types: DataFrame) -> DataFrame:
    """Return each distinct raw event name with its standard name, event type and row count."""
    raw_name_counts = staged_df.groupBy(col("event_name").alias("raw_name")).agg(
        count("*").alias("row_count")
    )
    named_df = with_standard_name(raw_name_counts, "raw_name", event_types)
    return named_df.select("raw_name", "standard_name", "event_type", "row_count")


def clean_events(
    staged_df: DataFrame, event_types: DataFrame, *, known_types_only: bool = False
) -> CleaningResult:
    """Cast all-string staged events, standardize their names and deduplicate them, counting `copies`.

    Rows without a valid visit ID, event name or timestamp are rejected. With `known_types_only`, so are
    rows whose name is not in the lookup. Missing cookie and page IDs are filled with defaults.
    """
    cast_exprs = {
        name: try_parse(trim(name), data_type)
        for name, data_type in _STAGED_TYPES.items()
    }
    required_cols = {
        name: cast_exprs[name] for name in ("visit_id", "event_name", "event_time")
    }
    if known_types_only:
        required_cols["event_type"] = col("event_type")
    named_df = with_standard_name(
        staged_df.withColumn("given_name", cast_exprs["event_name"]),
        "given_name",
        event_types,
    )
    flagged_df = named_df.withColumn("reason", _missing_value_reason(required_cols))

    valid_df = flagged_df.filter(col("reason").isNull()).withColumns(
        cast_exprs | {"event_name": col("standard_name")}
    )
    filled_df = valid_df.fillna(DEFAULTS)
    grouped_events = filled_df.groupBy(
        "visit_id", "cookie_id", "page_id", "event_type", "event_name", "event_time"
    )
    rejected_df = flagged_df.filter(not_null("reason")).select(
        *staged_df.columns, "reason"
    )
    return CleaningResult(grouped_events.agg(count("*").alias("copies")), rejected_df)
