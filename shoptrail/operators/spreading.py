"""Repartitioning helpers that size shuffles by row count.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle
partition count. Events compress so well that a single task ends up sorting or hashing millions of rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.shoptrail.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000


def estimate_partitions(*dfs: DataFrame) -> int | None:
    """Estimate the partition count for `dfs`, rounded up to a multiple of the core count; None if they fit one task."""
    return estimate_partitions_for_rows(
        dfs[0].sparkSession, sum(df.count() for df in dfs)
    )


def estimate_partitions_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partition count from a known row count. See `estimate_partitions`."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * ceil(row_count / (rows_per_task * cores))
        if row_count > rows_per_task
        else None
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Hash-partition `df` by `keys`. Spark chooses the partition count if `num_partitions` is None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_time(events: DataFrame, num_partitions: int | None) -> DataFrame:
    """Range-partition events by time, keeping duplicates colocated. No-op if `num_partitions` is None."""
    return (
        events.repartitionByRange(num_partitions, "event_time", "visit_id")
        if num_partitions
        else events
    )
