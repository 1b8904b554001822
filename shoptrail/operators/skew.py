"""Handle data skew by splitting heavy keys (those too large for one task) into time slices.

Spark mitigates skew with partial aggregation before a shuffle and with adaptive query execution in joins.
Neither helps a window function, which needs all of a key's rows in order. Order-dependent operators
therefore use a regular window for light (non-skewed) keys and a per-slice variant for heavy keys.
Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from shoptrail.functions.times import HOUR, micros_between, day_start
from shoptrail.operators.spreading import (
    repartition_by_keys,
    estimate_partitions,
    estimate_partitions_for_rows,
)

# A slice's ID is its start time in microseconds, so slices sort chronologically and equal timestamps share a slice.
SLICE_COLUMN = "time_slice"
SKEW_THRESHOLD_SETTING = "spark.shoptrail.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD = 50_000
# Each slice-width lookup table is broadcast with two longs per entry, so this caps it at 1.6 MB.
MAX_LISTED_KEYS = 100_000
_MAX_SLICE_MICROS = HOUR * 1_000_000
# Skew tolerance: a slice may be this many times larger than in an even split of the largest key.
_CROWDING = 16


class KeySplit(NamedTuple):
    """Input rows split by light and heavy keys. `heavy` has an extra `SLICE_COLUMN`, and is None if empty."""

    light: DataFrame
    heavy: DataFrame | None


def _deduplicate_and_rebalance(
    rows: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Deduplicate rows into `num_partitions` balanced partitions, first per input partition and then globally.

    A plain `distinct` runs the first stage in the scan task, which then holds its entire input in memory.
    """
    if num_partitions:
        tagged = rows.withColumn("input_partition", spark_partition_id())
        partially_deduped = repartition_by_keys(
            tagged, num_partitions, *tagged.columns
        ).distinct()
        rows = repartition_by_keys(
            partially_deduped.select(*rows.columns), num_partitions, *rows.columns
        )
    return rows.distinct()


class SkewSlicePlan:
    """A time-slicing plan for keys whose row count exceeds `spark.shoptrail.heavyKeyRows`.

    A heavy key with n rows is split into sqrt(n) slices of equal duration, or into hours if those are
    shorter, which keeps both slice size and slice count small. Slices that are still oversized because of
    a burst are split recursively, so only rows with identical timestamps can't be separated.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], time_col: str):
        self._keys, self._time = keys, time_col
        self._cuts: list[pa.Table] = []
        skew_threshold = int(
            rows.sparkSession.conf.get(
                SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)
            )
        )
        oversized = self._crowded(
            rows.withColumn(SLICE_COLUMN, lit(0)), count("*"), skew_threshold
        )
        self.heavy_rows = (
            rows.count()
            if oversized.num_rows == MAX_LISTED_KEYS
            else sum(oversized["size"].to_pylist())
        )
        max_key_rows = oversized["size"][0].as_py() if oversized.num_rows else 0
        max_timestamps = max(skew_threshold, _CROWDING * isqrt(max_key_rows))
        while oversized.num_rows:
            self._cuts.append(oversized.drop_columns("size"))
            if max_key_rows <= 2 * max_timestamps:
                break
            oversized = self._crowded(
                self.split(rows).heavy,
                approx_count_distinct(time_col, 0.2),
                max_timestamps,
            )

    def _slice_hash(self) -> Column:
        return xxhash64(*self._keys, SLICE_COLUMN)

    def _crowded(self, sliced: DataFrame, size: Column, threshold: int) -> pa.Table:
        """Return the slices whose `size` exceeds `threshold`, largest first, with the `slice_width` to split by."""
        span = micros_between(F.min(self._time), F.max(self._time))
        sizes = sliced.groupBy(self._slice_hash().alias("slice_hash")).agg(
            size.alias("size"), span.alias("span")
        )
        width = least(floor(col("span") / sqrt("size")) + 1, lit(_MAX_SLICE_MICROS))
        oversized = (
            sizes.filter(col("size") > threshold)
            .orderBy(desc("size"))
            .limit(MAX_LISTED_KEYS)
        )
        return oversized.select(
            "slice_hash", "size", width.alias("slice_width")
        ).toArrow()

    def split(self, rows: DataFrame) -> KeySplit:
        """Split `rows` into light keys and time-sliced heavy keys. Requires the plan's key and time columns."""
        if not self._cuts:
            return KeySplit(rows, None)

        def with_slice_width(sliced: DataFrame, width_table: pa.Table) -> DataFrame:
            widths = broadcast(rows.sparkSession.createDataFrame(width_table))
            return sliced.withColumn("slice_hash", self._slice_hash()).join(
                widths, "slice_hash", "left"
            )

        def assign_slices(sliced: DataFrame) -> DataFrame:
            micros = micros_between(day_start(date.min), self._time)
            slice_index = call_function(
                "div", micros - col(SLICE_COLUMN), col("slice_width")
            )
            slice_start = col(SLICE_COLUMN) + coalesce(
                slice_index * col("slice_width"), lit(0)
            )
            return sliced.select(*rows.columns, slice_start.alias(SLICE_COLUMN))

        key_widths, *slice_width_tables = self._cuts
        tagged = with_slice_width(rows.withColumn(SLICE_COLUMN, lit(0)), key_widths)
        if key_widths.num_rows == MAX_LISTED_KEYS:
            # The list of heavy keys may be truncated, so treat every key as heavy.
            tagged = tagged.fillna({"slice_width": _MAX_SLICE_MICROS})
        is_heavy = col("slice_width").isNotNull()
        heavy = assign_slices(tagged.filter(is_heavy))
        for width_table in slice_width_tables:
            heavy = assign_slices(with_slice_width(heavy, width_table))
        return KeySplit(tagged.filter(~is_heavy).select(*rows.columns), heavy)

    def split_distinct(self, rows: DataFrame) -> KeySplit:
        """Split and deduplicate `rows`. The light side is partitioned by key, ready for a window function.

        A plain `distinct` spreads a key's rows across partitions, forcing another shuffle downstream.
        Only heavy keys are deduplicated that way, since it avoids sending all their duplicates to one task.
        """
        light, heavy = self.split(rows)
        light = repartition_by_keys(light, estimate_partitions(rows), *self._keys)
        if heavy is not None:
            heavy = _deduplicate_and_rebalance(
                heavy, estimate_partitions_for_rows(rows.sparkSession, self.heavy_rows)
            )
        return KeySplit(light.distinct(), heavy)


def split_heavy_keys(rows: DataFrame, keys: Sequence[str], time_col: str) -> KeySplit:
    """Detect heavy keys and split `rows` into light and heavy sides."""
    return SkewSlicePlan(rows, keys, time_col).split(rows)


def split_distinct(rows: DataFrame, keys: Sequence[str], time_col: str) -> KeySplit:
    """Detect heavy keys and split `rows` into deduplicated light and heavy sides."""
    return SkewSlicePlan(rows, keys, time_col).split_distinct(rows)


def deduplicate_with_key_partitioning(
    rows: DataFrame,
    key: str,
    time_col: str,
    *,
    per_key: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Deduplicate rows, leaving light keys partitioned by key for a downstream aggregation.

    Pass that aggregation as `per_key` to avoid reshuffling the light keys, even when other keys are heavy.
    """
    light, heavy = split_distinct(rows, [key], time_col)
    return (
        per_key(light)
        if heavy is None
        else per_key(light).unionByName(per_key(heavy.drop(SLICE_COLUMN)))
    )
