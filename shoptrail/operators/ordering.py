"""Skew-aware window operators over each key's time-ordered rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, rank, row_number, when

from shoptrail.operators.skew import SLICE_COLUMN, split_distinct, split_heavy_keys
from shoptrail.operators.spreading import repartition_by_keys, estimate_partitions


def with_lag_lead(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    offset_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Deduplicate rows and add lag and lead columns within each key.

    `offset_specs` maps each new column to a (source column, offset) pair: 1 is the next row and -1 the
    previous one. `order_by` starts with the time column and must uniquely order a key's distinct rows.

    Light keys are deduplicated and ordered with one shuffle and one sort. Heavy keys are sorted per
    time slice, and only the few rows at a key's slice boundaries are shuffled to a single task.
    """

    def build_offset_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in offset_specs.items()
        }

    key_window = Window.partitionBy(key).orderBy(*order_by)
    light, heavy = split_heavy_keys(df, [key], order_by[0])
    light = repartition_by_keys(light, estimate_partitions(df), key)
    deduped = light.withColumn(
        "first", row_number().over(key_window) == rank().over(key_window)
    ).filter("first")
    result = deduped.drop("first").withColumns(build_offset_cols(key_window))
    if heavy is None:
        return result

    offsets = [0, *(offset for _, offset in offset_specs.values())]
    max_lag, max_lead = -min(offsets), max(offsets)
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)

    def is_boundary(first_n: int, last_n: int) -> Column:
        return (row_number().over(slice_window) <= first_n) | lead(
            SLICE_COLUMN, last_n
        ).over(slice_window).isNull()

    # `unsure` rows need a lag or lead value from another slice. `bordering` rows may supply those values.
    flags = {
        "unsure": is_boundary(max_lag, max_lead),
        "bordering": is_boundary(max_lag + max_lead, max_lag + max_lead),
    }
    sliced = heavy.distinct().withColumns(build_offset_cols(slice_window) | flags)
    recomputed = (
        sliced.filter("bordering")
        .withColumns(build_offset_cols(key_window))
        .filter("unsure")
    )
    return result.unionByName(
        sliced.filter(~col("unsure")).unionByName(recomputed).select(*result.columns)
    )


def _with_funnel_step_times(
    df: DataFrame, keys: Sequence[str], time_col: str, step_col: str, steps: range
) -> DataFrame:
    """Add `reached_<n>` columns with the earliest time each group reached each funnel step in order."""
    is_in_order = lit(True)
    for step in steps:
        candidate_time = when((col(step_col) == step) & is_in_order, col(time_col))
        df = df.withColumn(
            f"reached_{step}", F.min(candidate_time).over(Window.partitionBy(*keys))
        )
        is_in_order = col(time_col) >= col(f"reached_{step}")
    return df


def _prune_funnel_rows(
    heavy: DataFrame, key: str, time_col: str, step_col: str, step_count: int
) -> DataFrame:
    """Keep only the rows in each time slice that could advance the funnel from any possible starting step."""
    df = heavy.distinct().withColumn("used", lit(False))
    for start_step in range(1, step_count + 1):
        steps = range(start_step, step_count + 1)
        df = _with_funnel_step_times(df, [key, SLICE_COLUMN], time_col, step_col, steps)
        reached_at = coalesce(
            *(when(col(step_col) == step, col(f"reached_{step}")) for step in steps)
        )
        df = df.withColumn("used", col("used") | reached_at.eqNullSafe(col(time_col)))
    return df.filter("used").select(key, time_col, step_col)


def compute_ordered_funnel(
    df: DataFrame, key: str, time_col: str, step_col: str, step_count: int
) -> DataFrame:
    """Return one row per key with the funnel timestamps `reached_1` to `reached_<step_count>`.

    `step_col` holds each row's 1-based step number. A key reaches step 1 at its earliest matching row, and
    each later step at its earliest matching row at or after the previous step. Steps never reached are null.
    """
    light, heavy = split_heavy_keys(df.select(key, time_col, step_col), [key], time_col)
    pruned = (
        light
        if heavy is None
        else light.unionByName(
            _prune_funnel_rows(heavy, key, time_col, step_col, step_count)
        )
    )
    # Only the earliest row of step 1 matters, so pre-aggregate that step to one row per key before the shuffle.
    later_time = when(col(step_col) > 1, col(time_col)).alias("later_time")
    candidates = pruned.groupBy(key, step_col, later_time).agg(
        F.min(time_col).alias(time_col)
    )
    steps = range(1, step_count + 1)
    funnel = _with_funnel_step_times(candidates, [key], time_col, step_col, steps)
    return funnel.select(key, *(f"reached_{step}" for step in steps)).distinct()


def with_key_minimum(
    df: DataFrame, key: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the minimum `value` per key as `output_col`."""
    light, heavy = split_distinct(df, [key], time_col)
    key_window = Window.partitionBy(key)
    result = light.withColumn(output_col, F.min(value).over(key_window))
    if heavy is None:
        return result
    slices = (
        heavy.groupBy(key, SLICE_COLUMN)
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(key_window))
    )
    return result.unionByName(
        heavy.join(slices, [key, SLICE_COLUMN]).select(*result.columns)
    )
