"""Batch job entry points, each taking a session and a data directory. See `sql/` for the equivalent SQL.

Tables are written to `output_dir`, or to a new directory under `spark.checkpoint.dir` if none is given.
"""

from __future__ import annotations

from datetime import date
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import quality
from shoptrail.functions.times import day_start
from shoptrail.model import CORE_TABLES
from shoptrail.plans import erasure, loading, merging, preparing
from shoptrail.plans.incremental import IncrementalVisits
from shoptrail.plans.refresh import refresh_from_delivery
from shoptrail.plans.report import build_report
from shoptrail.plans.study import run_study
from shoptrail.plans.warehouse import build_warehouse, load_and_report
from shoptrail.sources.csv_files import unpack_delivery
from shoptrail.sources.inputs import find_table, open_clickstream
from shoptrail.sources.tables import Store
from shoptrail.streaming.arrivals import read_event_stream, land_events

FIRST_EDITION_END = date(2025, 1, 1)
ERASURE_CUTOFF = date(2024, 2, 1)


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    input_dir = unpack_delivery(
        loading.get_delivered_lines(open_clickstream(spark, data_dir), feed), [feed]
    )
    return loading.load_feed(
        input_dir, feed, Store(spark, output_dir), by_date=feed == "events"
    )


def _resolve_warehouse_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, str, str]:
    """Unpack the delivery to CSV files, and return the input directory, database name and database location."""
    location = Store(spark, output_dir).folder
    input_dir = unpack_delivery(
        loading.get_delivered_lines(open_clickstream(spark, data_dir)), CORE_TABLES
    )
    return input_dir, f"shop_{uuid5(NAMESPACE_URL, location).hex}", location


# End to end


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five CSV feeds into a database and build the four derived tables."""
    return build_warehouse(
        spark, *_resolve_warehouse_locations(spark, data_dir, output_dir)
    )


def warehouse_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five CSV feeds into a database, and run all report queries against its tables."""
    return load_and_report(
        spark, *_resolve_warehouse_locations(spark, data_dir, output_dir)
    )


def delivery_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivery into the five core tables, refresh the report, and return visits with their change status."""
    clickstream = open_clickstream(spark, data_dir)
    return refresh_from_delivery(
        clickstream,
        loading.get_delivered_lines(clickstream),
        Store(spark, output_dir),
        data_dir,
    )


def engagement_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge logged and staged events into one clean table, and write its segment, campaign and journey analyses."""
    return run_study(open_clickstream(spark, data_dir), Store(spark, output_dir))


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the summaries and write the traffic, funnel and campaign report tables."""
    return build_report(
        open_clickstream(spark, data_dir, as_stored=True), Store(spark, output_dir)
    )


# Derived tables


def visit_summary_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the visit table incrementally by quarter, correcting visits with late-arriving events."""
    job = IncrementalVisits(Store(spark, output_dir), open_clickstream(spark, data_dir))
    return job.catch_up(
        read_event_stream(
            spark, land_events(find_table(spark, data_dir, "events"), job.store).path
        )
    )


# Deliveries


def load_events_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the event files into a typed table partitioned by date."""
    return _load(spark, data_dir, output_dir, "events")


def load_users_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the user and cookie files into a typed table."""
    return _load(spark, data_dir, output_dir, "users")


def load_event_types_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the event type file into a typed table."""
    return _load(spark, data_dir, output_dir, "event_types")


def load_pages_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the page file into a typed table."""
    return _load(spark, data_dir, output_dir, "pages")


def load_campaigns_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the campaign file into a typed table."""
    return _load(spark, data_dir, output_dir, "campaigns")


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line in the delivery, with its source location and rejection reason."""
    clickstream = open_clickstream(spark, data_dir)
    return loading.quarantine_delivery(
        loading.get_delivered_lines(clickstream), Store(spark, output_dir)
    )


def append_event_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the delivery's new events to the stored log exactly once."""
    clickstream = open_clickstream(spark, data_dir)
    return merging.append_event_delivery(
        clickstream.events,
        clickstream.table("csv_lines"),
        Store(spark, output_dir),
        data_dir,
    )


def upsert_user_cookies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered user-cookie pairs into the stored table."""
    clickstream = open_clickstream(spark, data_dir)
    return merging.upsert_user_cookies(
        clickstream.users, clickstream.table("csv_lines"), Store(spark, output_dir)
    )


def merge_page_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered pages into the page hierarchy, with event counts to show each change's impact."""
    clickstream = open_clickstream(spark, data_dir)
    pages = merging.merge_page_hierarchy(
        clickstream.pages,
        clickstream.table("lookup_csv_lines"),
        Store(spark, output_dir),
    )
    return merging.with_event_counts(pages, clickstream.events)


# Preparation


def source_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the violation count for each data quality check on the inputs."""
    clickstream = open_clickstream(spark, data_dir)
    return (
        Store(spark, output_dir)
        .table("source_quality_audit")
        .replace(quality.source_quality_audit(clickstream))
    )


def clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean event table from the string-typed staged events."""
    clickstream = open_clickstream(spark, data_dir)
    return preparing.store_clean_events(
        clickstream.table("staged_events"),
        clickstream.event_types,
        Store(spark, output_dir),
    )


def retype_staged_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the staged string columns to their target types, flagging values that fail to cast."""
    clickstream = open_clickstream(spark, data_dir)
    return preparing.store_typed_import(
        clickstream.table("staged_events"), Store(spark, output_dir)
    )


def handle_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine events that lack a required value, and fill the remaining missing values."""
    return preparing.store_complete_events(
        open_clickstream(spark, data_dir).events, Store(spark, output_dir)
    )


def erase_inactive_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase users inactive since February 2024 from the stored tables, with an audit record for each."""
    return erasure.erase_inactive_users(
        open_clickstream(spark, data_dir), Store(spark, output_dir), ERASURE_CUTOFF
    )


def sample_whole_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of visits, each with all its events."""
    return preparing.store_visit_sample(
        open_clickstream(spark, data_dir).events, Store(spark, output_dir)
    )


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visits and cookies per month from stored daily sketches."""
    return preparing.store_reach_sketches(
        open_clickstream(spark, data_dir).events, Store(spark, output_dir)
    )
