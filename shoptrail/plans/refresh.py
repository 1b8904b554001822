"""Recurring job that merges a delivery into the five core tables and refreshes the report."""

from __future__ import annotations

from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shoptrail.analytics import visits
from shoptrail.model import SCHEMAS, Clickstream, stored_name
from shoptrail.plans import merging
from shoptrail.plans.derived import VISIT_SUMMARY, store_summaries
from shoptrail.plans.report import store_answers
from shoptrail.session import run_concurrently
from shoptrail.sources.event_log import EventLog
from shoptrail.sources.inputs import open_clickstream
from shoptrail.sources.tables import Store

# Merge function for each feed except events. Each takes the existing rows, the delivered lines and the store.
_MERGE_FUNCTIONS = {
    "users": merging.merged_users,
    "pages": partial(merging.merged_lookup, "pages", ["page_id"]),
    "event_types": partial(
        merging.merged_lookup, "event_types", ["event_type"], whole_lines_only=True
    ),
    "campaigns": partial(
        merging.merged_lookup,
        "campaigns",
        ["campaign_id", "products"],
        whole_lines_only=True,
    ),
}


def _with_outcome(current_visits: DataFrame, previous_visits: DataFrame) -> DataFrame:
    new, old = (
        df.select(struct("*").alias(name))
        for name, df in (("new", current_visits), ("old", previous_visits))
    )
    join_condition = [
        col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in visits.VISIT_KEY
    ]
    outcome = when(col("old").isNull(), "inserted").when(
        col("old") == col("new"), "unchanged"
    )
    return new.join(old, join_condition, "left").select(
        "new.*", outcome.otherwise("updated").alias("outcome")
    )


def refresh_from_delivery(
    initial_tables: Clickstream, lines: DataFrame, store: Store, delivery: str
) -> DataFrame:
    """Merge a delivery's `lines` into the stored tables, and overwrite all summary and report tables.

    Missing tables are initialized from `initial_tables`. Returns the new visit table, with each row's
    `outcome` relative to a snapshot taken before this delivery. The snapshot is keyed by delivery
    name, so rerunning after an interruption completes the refresh and returns the same rows.
    """
    spark, log = store.spark, EventLog(store)
    tables = {
        feed: store.table(stored_name(feed), SCHEMAS[feed]) for feed in _MERGE_FUNCTIONS
    }
    initial_tables = initial_tables.replace(
        users=merging.deduplicate_user_cookies(initial_tables.users)
    )
    init_steps = [
        partial(table.read_or_start, initial_tables.table(feed))
        for feed, table in tables.items()
    ]
    run_concurrently(
        spark, [partial(log.start_from, initial_tables.events), *init_steps]
    )
    visit_snapshot = store.table(
        f"visits_before_{uuid5(NAMESPACE_URL, delivery).hex}",
        visits.VISIT_SUMMARY_SCHEMA,
    )
    if not visit_snapshot.exists():
        visit_snapshot.replace(
            visits.visit_summary(open_clickstream(spark, store.folder))
        )

    def merge_feed(feed: str) -> None:
        tables[feed].replace(_MERGE_FUNCTIONS[feed](tables[feed].read(), lines, store))

    append_events = partial(
        merging.append_delivered_events, log, lines, store, delivery
    )
    run_concurrently(
        spark,
        [append_events, *(partial(merge_feed, feed) for feed in _MERGE_FUNCTIONS)],
    )

    clickstream = open_clickstream(spark, store.folder)
    summaries = store_summaries(clickstream, store)
    store_answers(clickstream, summaries, store)
    return _with_outcome(summaries[VISIT_SUMMARY], visit_snapshot.read())
