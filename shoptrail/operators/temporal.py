"""Skew-aware as-of joins, sessionization and rolling counts.

These operators avoid pairwise row joins and never sort a heavy key in a single task. Heavy keys are
processed in time slices, with one summary row per slice carrying state to the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    when,
)

from shoptrail.functions.times import seconds_interval, time_bucket
from shoptrail.operators.skew import SLICE_COLUMN, SkewSlicePlan, split_distinct
from shoptrail.operators.spreading import (
    repartition_by_keys,
    estimate_partitions_for_rows,
)

SLOT_COLUMN = "slot"


def as_of_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_right_col: str,
    *,
    direction: Literal["backward", "forward"],
    within_seconds: int,
    allow_equal: bool,
) -> DataFrame:
    """Return distinct left rows with `mark_time`: the time of the key's nearest right row in `direction`, or null.

    Both join sides are passed in `df`, distinguished by the boolean column `is_right_col`, since they
    usually come from the same scan. `df` is read more than once. Keys and timestamps must not be null.
    """
    nearest, sort_order = (F.max, asc) if direction == "backward" else (F.min, desc)
    right_time = when(col(is_right_col), col(time_col))
    order_by = [
        sort_order(time_col),
        desc(is_right_col) if allow_equal else asc(is_right_col),
    ]

    def with_match(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        match_time = nearest(right_time).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("match", match_time).filter(~col(is_right_col))

    light, heavy = split_distinct(df, keys, time_col)
    matched = with_match(light, *keys)
    if heavy is not None:
        prior_slices = (
            Window.partitionBy(*keys)
            .orderBy(sort_order(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slices = heavy.groupBy(*keys, SLICE_COLUMN).agg(
            nearest(right_time).alias("carried")
        )
        slices = slices.withColumn("carried", nearest("carried").over(prior_slices))
        sliced = with_match(heavy, *keys, SLICE_COLUMN).join(
            slices, [*keys, SLICE_COLUMN]
        )
        sliced = sliced.withColumn("match", coalesce("match", "carried"))
        matched = matched.unionByName(sliced.select(*matched.columns))

    within_tolerance = F.abs(col("match") - col(time_col)) <= seconds_interval(
        within_seconds
    )
    return matched.withColumn("mark_time", when(within_tolerance, col("match"))).drop(
        is_right_col, "match"
    )


def build_activity_spans(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    *,
    by: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate rows into one span per key, `by` group and `gap_seconds` time bucket, for `with_session_start`.

    A session boundary can't fall between rows in one bucket. Spans from different batches can safely be unioned.
    """
    return df.groupBy(
        key, time_bucket(time_col, gap_seconds).alias(SLOT_COLUMN), *by
    ).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *measures,
    )


def with_session_start(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add `session_start` to `build_activity_spans` output (read twice). A gap over `gap_seconds` starts a session."""
    buckets = spans.groupBy(key, SLOT_COLUMN).agg(
        F.min("first_time").alias("opened"), F.max("last_time").alias("closed")
    )
    key_window = Window.partitionBy(key).orderBy(SLOT_COLUMN)
    gap = col("opened") - lag("closed").over(key_window)
    flagged = buckets.withColumn(
        "begins", coalesce(gap > seconds_interval(gap_seconds), lit(True))
    )
    session_start = F.max(when(col("begins"), col("opened"))).over(key_window)
    return spans.join(
        flagged.select(key, SLOT_COLUMN, session_start.alias("session_start")),
        [key, SLOT_COLUMN],
    )


def with_trailing_count(
    df: DataFrame,
    key: str,
    time_col: str,
    window_seconds: int,
    output_col: str,
    *,
    per_key: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate rows and add a rolling row count per key over the trailing `window_seconds`.

    The window includes its end but not its start. Counts come from running totals, so unlike a sliding
    frame, the cost doesn't depend on the number of rows in the window. The optional `per_key` aggregation
    is applied to the counted rows; for light keys it runs in the same tasks, without another shuffle.
    """

    def count_rows_until(bound: str) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}"
        return expr(
            f"count(*) OVER (PARTITION BY `{key}` ORDER BY `{time_col}` {frame})"
        )

    slice_plan = SkewSlicePlan(df, [key], time_col)
    light, heavy = slice_plan.split_distinct(df)
    expired_count = count_rows_until(
        f"INTERVAL {int(window_seconds)} SECONDS PRECEDING"
    )
    result = per_key(
        light.withColumn(output_col, count_rows_until("CURRENT ROW") - expired_count)
    )
    if heavy is None:
        return result

    # Each row contributes +1 to its key's count at its timestamp and -1 when it leaves the window.
    deltas = heavy.drop(SLICE_COLUMN).withColumn("step", explode(lit([1, -1])))
    delta_time = when(col("step") == 1, col(time_col)).otherwise(
        col(time_col) + seconds_interval(window_seconds)
    )
    deltas = slice_plan.split(deltas.withColumn(time_col, delta_time)).heavy
    slices = deltas.groupBy(key, SLICE_COLUMN).agg(F.sum("step").alias("net"))
    initial_count = F.sum("net").over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN)
    ) - col("net")
    # A slice's initial count has a null timestamp, so it sorts before the slice's deltas.
    deltas = deltas.unionByName(
        slices.select(key, SLICE_COLUMN, initial_count.alias("opening")),
        allowMissingColumns=True,
    )
    deltas = repartition_by_keys(
        deltas,
        estimate_partitions_for_rows(df.sparkSession, 2 * slice_plan.heavy_rows),
        key,
        SLICE_COLUMN,
    )
    running_count = F.sum(coalesce("step", "opening")).over(
        Window.partitionBy(key, SLICE_COLUMN).orderBy(time_col)
    )
    counted = deltas.withColumn(output_col, running_count).filter(col("step") == 1)
    return result.unionByName(per_key(counted.select(*df.columns, output_col)))
