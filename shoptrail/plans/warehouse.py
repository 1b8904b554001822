"""Initial load job that builds a database of typed and derived tables from five CSV feeds."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shoptrail.model import CORE_TABLES, Clickstream
from shoptrail.operators.relational import union_with_label
from shoptrail.plans.derived import (
    WIDE_EVENTS,
    control_figures,
    store_summaries,
    store_wide_events,
)
from shoptrail.plans.loading import load_feed
from shoptrail.plans.report import report_on_warehouse
from shoptrail.session import run_concurrently
from shoptrail.sources.folders import resolve_path
from shoptrail.sources.tables import Store


def open_database(
    spark: SparkSession, database: str, location: str | None = None
) -> Store:
    """Create the database if it doesn't exist, at `location` if given, and return a `Store` for its directory."""
    if location:
        # The catalog would otherwise resolve a relative location against Spark's warehouse directory.
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, resolve_path(spark, location)],
        )
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    return Store(spark, unquote(spark.catalog.getDatabase(database).locationUri))


def build_warehouse(
    spark: SparkSession, input_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Load the five feeds under `input_dir` into a database, and build the four derived tables from them.

    The database is created if it doesn't exist, at `location` if given. Tables are staged until all
    nine are written, so an interruption leaves no partially written table and a rerun overwrites them.
    Quarantine tables and file reports are stored alongside them, and any analysis can use the database
    directory as its input. Returns each table's row count, and the summaries' total views and cart adds.
    """
    store = open_database(spark, database, location)
    with store.together() as staging:
        load_steps = (
            partial(load_feed, input_dir, feed, staging) for feed in CORE_TABLES
        )
        core_tables = dict(zip(CORE_TABLES, run_concurrently(spark, load_steps)))
        build_steps = (
            partial(step, Clickstream.of(**core_tables), staging)
            for step in (store_wide_events, store_summaries)
        )
        wide_events, summaries = run_concurrently(spark, build_steps)

    tables = {**core_tables, WIDE_EVENTS: wide_events, **summaries}
    for name, df in tables.items():
        store.table(name, df.schema).publish(f"{database}.{name}")
    return union_with_label(
        "table_name",
        {name: control_figures(spark.table(f"{database}.{name}")) for name in tables},
    )


def load_and_report(
    spark: SparkSession, input_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Load CSV files with `build_warehouse`, then write the report tables with `report_on_warehouse`."""
    build_warehouse(spark, input_dir, database, location)
    return report_on_warehouse(open_database(spark, database))
