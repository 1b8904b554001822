"""Exploratory study that merges site events and a spreadsheet import into a clean log and runs eight analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json

from shoptrail.analytics import (
    campaigns,
    cleaning,
    facts,
    journeys,
    traffic,
    users,
    visits,
)
from shoptrail.model import EVENT_COLUMNS, Clickstream, stored_name
from shoptrail.operators.relational import union_with_label
from shoptrail.operators.spreading import repartition_by_time, estimate_partitions
from shoptrail.plans.preparing import store_with_quarantine
from shoptrail.plans.report import compute_control_totals, compute_measures
from shoptrail.session import run_concurrently
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

CLEAN_LOG = "clean_log"


def _build_clean_log(clickstream: Clickstream) -> cleaning.CleaningResult:
    """Return deduplicated valid events from both sources with a `copies` count, and rejected rows as JSON."""
    logged = cleaning.handle_missing_values(clickstream.events)
    imported = cleaning.clean_events(
        clickstream.table("staged_events"),
        clickstream.event_types,
        known_types_only=True,
    )
    combined = imported.kept.unionByName(
        logged.kept.withColumn("copies", lit(1)), allowMissingColumns=True
    )
    combined = repartition_by_time(
        combined,
        estimate_partitions(clickstream.events, clickstream.table("staged_events")),
    )
    rejected = {
        stored_name(source): df.select(
            "reason", to_json(struct(*df.drop("reason").columns)).alias("row")
        )
        for source, df in (
            ("events", logged.left_out),
            ("staged_events", imported.left_out),
        )
    }
    return cleaning.CleaningResult(
        combined.groupBy(*EVENT_COLUMNS).agg(F.sum("copies").alias("copies")),
        union_with_label("source", rejected),
    )


def _get_analysis_builders(
    clickstream: Clickstream,
) -> dict[str, Callable[[], DataFrame]]:
    campaign_visits = materialize(visits.campaign_visits(clickstream))
    return {
        "segment_engagement": partial(
            users.segment_engagement, campaign_visits, clickstream.profiles
        ),
        "campaign_performance": partial(
            campaigns.campaign_performance, campaign_visits
        ),
        "event_sequences": partial(journeys.event_sequences, clickstream),
        "peak_activity": partial(traffic.peak_activity, clickstream),
        "top_pages": partial(
            traffic.top_pages, facts.aggregate_event_counts(clickstream)
        ),
        "navigation_paths": partial(journeys.navigation_paths, clickstream),
        "drop_off_points": partial(journeys.drop_off_points, clickstream),
        "section_flow": partial(journeys.section_flow, clickstream),
    }


def run_study(clickstream: Clickstream, store: Store) -> DataFrame:
    """Overwrite `clean_log`, its quarantine and one table per analysis, and return the stored tables' control totals.

    The clean log's `row_count`, `left_out` (rejected rows) and `repeats` (duplicates) sum to both sources' row count.
    """
    log, quarantine = store_with_quarantine(
        _build_clean_log(clickstream), store, CLEAN_LOG
    )
    builders = _get_analysis_builders(clickstream.replace(events=log.drop("copies")))

    def store_analysis(name: str) -> DataFrame:
        return compute_control_totals(store.table(name).replace(builders[name]()))

    totals = dict(
        zip(
            builders,
            run_concurrently(
                store.spark, (partial(store_analysis, name) for name in builders)
            ),
        )
    )
    reconciliation_counts = compute_measures(
        log.unionByName(quarantine, allowMissingColumns=True),
        row_count=count("copies"),
        left_out=count("reason"),
        repeats=coalesce(F.sum(col("copies") - 1), lit(0)),
    )
    return union_with_label("result_name", {CLEAN_LOG: reconciliation_counts, **totals})
