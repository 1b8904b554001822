"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright, when

from shoptrail.sources.folders import materialize


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute `size`, `mean` and the named quantiles of an integer column per key, using linear interpolation.

    Spark's `percentile` keeps all of a group's values in one task's memory. This uses a histogram to find
    the few buckets that contain the target ranks, and sorts only those. A bucket has at most
    2 ** `bucket_bits` distinct values. Neither `key` nor `value_col` may contain nulls.
    """

    def contains_rank(rank: Column, start_col: str, count_col: str) -> Column:
        return (rank >= col(start_col)) & (rank < col(start_col) + col(count_col))

    def get_value_at(rank: Column) -> Column:
        return F.max(when(contains_rank(rank, "value_start", "copies"), col(value_col)))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    positions = {
        name: (col("size") - 1) * quantile for name, quantile in quantiles.items()
    }
    bucketed = materialize(df.select(key, value_col)).withColumn(
        "bucket", shiftright(value_col, bucket_bits)
    )

    key_window = Window.partitionBy(key)
    histogram = bucketed.groupBy(key, "bucket").agg(
        count("*").alias("bucket_size"),
        F.sum(col(value_col).cast("double")).alias("total"),
    )
    histogram = histogram.withColumns(
        {
            "size": F.sum("bucket_size").over(key_window),
            "total": F.sum("total").over(key_window),
            "bucket_start": F.sum("bucket_size").over(key_window.orderBy("bucket"))
            - col("bucket_size"),
        }
    )
    ranks = [
        to_rank(position)
        for position in positions.values()
        for to_rank in (floor, ceil)
    ]
    target_buckets = histogram.filter(
        reduce(
            or_, (contains_rank(rank, "bucket_start", "bucket_size") for rank in ranks)
        )
    )

    rank_offset = F.sum("copies").over(
        Window.partitionBy(key, "bucket").orderBy(value_col)
    ) - col("copies")
    grouped = bucketed.join(materialize(target_buckets), [key, "bucket"]).groupBy(
        *target_buckets.columns, value_col
    )
    ranked = grouped.agg(count("*").alias("copies")).withColumn(
        "value_start", col("bucket_start") + rank_offset
    )
    return ranked.groupBy(key, "size").agg(
        (F.max("total") / col("size")).alias("mean"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )
