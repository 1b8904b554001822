"""Idempotent merges of a delivery into existing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, max_by, struct, when

from shoptrail.analytics.facts import not_null
from shoptrail.plans.loading import store_rejected
from shoptrail.sources.csv_lines import FEED_SCHEMAS, check_lines
from shoptrail.sources.event_log import EventLog
from shoptrail.sources.tables import Store

_USER_KEY = ["user_id", "cookie_id"]


def _get_latest_changes(
    lines: DataFrame,
    feed: str,
    key: Sequence[str],
    store: Store,
    whole_lines_only: bool = False,
) -> DataFrame:
    """Return the latest record for each key, with its non-key fields in a `change` struct.

    Invalid lines and lines with a null key are quarantined. With `whole_lines_only`, so are lines with any null.
    """
    validated = check_lines(
        lines, feed, FEED_SCHEMAS[feed].names if whole_lines_only else key
    )
    store_rejected(validated, store)
    value_struct = struct(
        *(name for name in FEED_SCHEMAS[feed].names if name not in key)
    )
    changes = validated.accepted("file_name", "line_no")
    return changes.groupBy(*key).agg(
        max_by(value_struct, struct("file_name", "line_no")).alias("change")
    )


def append_delivered_events(
    log: EventLog, lines: DataFrame, store: Store, delivery: str
) -> None:
    """Append delivered events that are not already in the log, and quarantine invalid lines."""
    validated = check_lines(lines, "events")
    store_rejected(validated, store)
    log.append_new(validated.accepted(), delivery)


def append_event_delivery(
    events: DataFrame, lines: DataFrame, store: Store, delivery: str
) -> DataFrame:
    """Append a delivery's new events to the log, initializing it from `events` if it doesn't exist.

    Returns row counts per date: rows from this delivery, all other rows, and the total.
    """
    log = EventLog(store)
    log.start_from(events)
    append_delivered_events(log, lines, store, delivery)

    in_delivery = col("delivery").eqNullSafe(delivery)
    counts = {
        "rows_before": count_if(~in_delivery),
        "rows_appended": count_if(in_delivery),
        "rows_after": F.count("*"),
    }
    return (
        log.read()
        .groupBy("event_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )


def deduplicate_user_cookies(users: DataFrame) -> DataFrame:
    """Deduplicate user-cookie pairs, keeping the earliest start date and dropping null keys."""
    return (
        users.filter(not_null(*_USER_KEY))
        .groupBy(*_USER_KEY)
        .agg(F.min("start_date").alias("start_date"))
    )


def merged_users(stored: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Merge stored and delivered user-cookie pairs, adding `outcome`. The latest line's date applies unless null."""
    existing = stored.select(*_USER_KEY, struct("start_date").alias("stored"))
    joined = existing.join(
        _get_latest_changes(lines, "users", _USER_KEY, store), _USER_KEY, "full"
    )
    start_date = coalesce("change.start_date", "stored.start_date")
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(start_date.eqNullSafe(col("stored.start_date")), "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        *_USER_KEY, start_date.alias("start_date"), outcome.alias("outcome")
    )


def merged_lookup(
    feed: str,
    key: list[str],
    stored: DataFrame,
    lines: DataFrame,
    store: Store,
    *,
    whole_lines_only: bool = False,
) -> DataFrame:
    """Merge a stored lookup table with a new snapshot, adding each row's `outcome`.

    The latest line per key overwrites stored values, even with nulls. Rows missing from the snapshot
    are retained because historical events reference them.
    """
    value_columns = [name for name in FEED_SCHEMAS[feed].names if name not in key]
    existing = stored.select(*key, struct(*value_columns).alias("stored"))
    joined = existing.join(
        _get_latest_changes(lines, feed, key, store, whole_lines_only), key, "full"
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("change").isNull(), "retired")
        .when(col("change") == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        *key, coalesce("change", "stored").alias("row"), outcome.alias("outcome")
    )
    return merged.select(*key, "row.*", "outcome")


def upsert_user_cookies(users: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Upsert delivered pairs into `user_cookies`, initializing it from `users` if it doesn't exist."""
    table = store.table("user_cookies")
    return table.replace(
        merged_users(table.read_or_start(deduplicate_user_cookies(users)), lines, store)
    )


def merge_page_hierarchy(pages: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Merge delivered pages into `page_hierarchy`, initializing it from `pages` if it doesn't exist."""
    table = store.table("page_hierarchy")
    return table.replace(
        merged_lookup("pages", ["page_id"], table.read_or_start(pages), lines, store)
    )


def with_event_counts(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `logged_events` count per page, showing how many historical events a change affects."""
    counts = events.groupBy("page_id").agg(F.count("*").alias("logged_events"))
    return pages.join(counts, "page_id", "left").fillna({"logged_events": 0})
