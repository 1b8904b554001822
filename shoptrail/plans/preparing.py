"""Jobs that write cleaned, sampled or aggregated events for downstream analysis."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.analytics import cleaning, estimates, visits
from shoptrail.functions.events import sum_columns
from shoptrail.operators.relational import union_all
from shoptrail.plans.loading import RowReconciliationError
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import Store


def store_with_quarantine(
    result: cleaning.CleaningResult, store: Store, table_name: str
) -> cleaning.CleaningResult:
    """Overwrite a table and `<table_name>_quarantine`, and return both as read back from storage."""
    tables = (store.table(table_name), store.table(f"{table_name}_quarantine"))
    write_steps = (partial(table.replace, df) for table, df in zip(tables, result))
    return cleaning.CleaningResult(*run_concurrently(store.spark, write_steps))


def store_clean_events(
    staged_events: DataFrame, event_types: DataFrame, store: Store
) -> DataFrame:
    """Overwrite `clean_events` and its quarantine from string-typed staged events, and return the clean table.

    Raises `RowReconciliationError` unless the clean, duplicate and quarantined rows sum to the staged row count.
    """
    clean, quarantine = store_with_quarantine(
        cleaning.clean_events(staged_events, event_types), store, "clean_events"
    )
    signed_counts = (
        (staged_events, lit(1)),
        (clean, -col("copies")),
        (quarantine, lit(-1)),
    )
    row_count_diff = (
        union_all(df.select(count.alias("rows")) for df, count in signed_counts)
        .agg(*sum_columns("rows"))
        .first()
        .rows
    )
    if row_count_diff:
        raise RowReconciliationError(
            f"{row_count_diff} staged rows are neither in the clean table nor in its quarantine"
        )
    return clean


def store_complete_events(events: DataFrame, store: Store) -> DataFrame:
    """Overwrite `complete_events` with the events that have all required values, and quarantine the rest."""
    return store_with_quarantine(
        cleaning.handle_missing_values(events), store, "complete_events"
    ).kept


def store_typed_import(staged_events: DataFrame, store: Store) -> DataFrame:
    """Write string-typed events to `staged_events`, then overwrite it with the columns cast to their target types."""
    table = store.table("staged_events")
    return table.replace(cleaning.cast_staged_events(table.replace(staged_events)))


def store_visit_sample(
    events: DataFrame, store: Store, fraction: float = 0.1
) -> DataFrame:
    """Overwrite `sampled_events` with a visit-level sample, and return each visit's event count and start time."""
    sample = store.table("sampled_events").replace(
        visits.sample_visits(events, fraction)
    )
    return sample.groupBy("visit_id").agg(
        F.count("*").alias("event_count"), F.min("event_time").alias("first_event_time")
    )


def store_reach_sketches(events: DataFrame, store: Store) -> DataFrame:
    """Overwrite `daily_reach` with one sketch row per date, and return the monthly reach estimated from it."""
    return estimates.monthly_reach(
        store.table("daily_reach").replace(estimates.daily_reach_sketches(events))
    )
