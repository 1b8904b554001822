"""Frequent item, co-occurrence and sequential pattern mining."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    expr,
    flatten,
    floor,
    inline,
    least,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from shoptrail.operators import kernels
from shoptrail.operators.skew import SLICE_COLUMN, split_heavy_keys
from shoptrail.sources.folders import materialize

_MERGE_FAN_IN = 1_000


def with_shard(df: DataFrame) -> DataFrame:
    """Add a `shard` column derived from the partition ID, so that sketches can be merged in two stages.

    Every task builds one sketch per group. A single-stage merge could send a million sketches to one task.
    """
    return df.withColumn("shard", spark_partition_id() % _MERGE_FAN_IN)


def frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Find the frequent values of a string column in one pass, returning (`item`, `estimate`, `total`).

    `total` is the non-null row count. Every value with at least `min_share` of it is reported, and none
    with less than half that share. The estimation error is at most `min_share / 4` of `total`. Each task
    keeps a Misra-Gries sketch whose size depends only on `min_share`; sketches are merged in two stages.
    """
    # The sketch's error is at most 3.5 / capacity of the total row count.
    capacity = ceil(3.5 / (min_share / 4))
    non_null = with_shard(
        df.filter(col(item_col).isNotNull()).select(col(item_col).alias("item"))
    )
    partial_sketches = non_null.groupBy("shard").agg(
        expr(f"approx_top_k_accumulate(item, {capacity})").alias("sketch"),
        count("*").alias("total"),
    )
    # Spark can't combine zero sketches, so group by a constant to return no rows for empty input.
    merged = partial_sketches.groupBy(lit(True).alias("everything")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = merged.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})"))
    )
    frequent = candidates.filter(col("count") >= 0.75 * min_share * col("total"))
    return frequent.select("item", col("count").alias("estimate"), "total")


def count_cooccurrences(df: DataFrame, items_col: str) -> DataFrame:
    """Count the rows containing each item pair a < b, returning (`item_a`, `item_b`, `sets`).

    `items_col` must hold arrays of distinct integers. Each task computes X^T X for its part of the sparse
    set-by-item matrix, so large sets are never exploded into pairs and only partial counts are shuffled.
    """
    item_sets = df.filter(size(items_col) > 1).select(
        sort_array(items_col).alias("items")
    )
    partial_counts = item_sets.mapInArrow(
        kernels.count_item_pairs, "item_a bigint, item_b bigint, sets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(F.sum("sets").alias("sets"))


def _collect_ordered(order_by: Sequence[str], value_col: str) -> Column:
    """Collect `value_col` from a group's distinct rows into an array sorted by `order_by`."""
    return sort_array(collect_set(struct(*order_by, value_col)))[value_col]


def prune_sequence(items: Column, max_length: int) -> Column:
    """Drop array elements that complete no new subsequence of up to `max_length` items.

    The accumulator's `needs` field maps each item seen to the length of the shortest new subsequence
    its next occurrence would complete (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """

    def build_state(retained: Column, min_lengths: Column) -> Column:
        return struct(retained.alias("kept"), min_lengths.alias("needs"))

    def update_state(acc: Column, item: Column) -> Column:
        min_len = coalesce(try_element_at(acc["needs"], item), lit(1))
        other_lengths = map_filter(
            acc["needs"], lambda other_item, _: other_item != item
        )
        other_lengths = transform_values(
            other_lengths, lambda _, length: least(length, min_len + 1)
        )
        min_lengths = map_concat(other_lengths, create_map(item, min_len + 1))
        return when(
            min_len <= max_length,
            build_state(array_append(acc["kept"], item), min_lengths),
        ).otherwise(acc)

    empty = F.slice(items, 1, 0)
    return aggregate(
        items,
        build_state(empty, map_from_arrays(empty, array().cast("array<int>"))),
        update_state,
    )["kept"]


def build_bounded_sequences(
    df: DataFrame, key: str, order_by: Sequence[str], item_col: str, max_length: int
) -> DataFrame:
    """Build (`key`, `items`) sequences from distinct rows, preserving all subsequences of up to `max_length` items.

    Heavy keys are pruned per time slice and again as the slices are concatenated. The pruned length
    is bounded in terms of the number of distinct items, regardless of the key's row count.
    """
    light, heavy = split_heavy_keys(
        df.select(key, *order_by, item_col), [key], order_by[0]
    )
    sequences = light.groupBy(key).agg(
        _collect_ordered(order_by, item_col).alias("items")
    )
    if heavy is None:
        return sequences

    def prune_items(partial_sequences: DataFrame) -> DataFrame:
        return partial_sequences.withColumn(
            "items", prune_sequence(col("items"), max_length)
        )

    concatenated = flatten(_collect_ordered([SLICE_COLUMN], "items")).alias("items")
    slices = prune_items(
        heavy.groupBy(key, SLICE_COLUMN).agg(
            _collect_ordered(order_by, item_col).alias("items")
        )
    )
    chunk_id = floor(
        row_number().over(Window.partitionBy(key).orderBy(SLICE_COLUMN)) / _MERGE_FAN_IN
    )
    slice_to_chunk = (
        heavy.select(key, SLICE_COLUMN).distinct().withColumn("stretch", chunk_id)
    )
    chunks = (
        slices.join(slice_to_chunk, [key, SLICE_COLUMN])
        .groupBy(key, "stretch")
        .agg(concatenated)
    )
    chunks = prune_items(chunks.withColumnRenamed("stretch", SLICE_COLUMN))
    return sequences.unionByName(prune_items(chunks.groupBy(key).agg(concatenated)))


def frequent_subsequences(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    item_col: str,
    *,
    min_share: Fraction,
    max_length: int,
) -> DataFrame:
    """Mine sequential patterns that occur in at least `min_share` of keys, returning (`pattern`, `keys`, `support`)."""
    sequences = build_bounded_sequences(df, key, order_by, item_col, max_length)
    sequences = materialize(
        sequences.select(transform("items", lambda item: array(item)).alias("sequence"))
    )
    total = max(sequences.count(), 1)
    # PrefixSpan rounds the support up to a whole count; subtracting 0.5 guards against floating-point error.
    min_support = (ceil(min_share * total) - 0.5) / total
    # By default PrefixSpan finishes a prefix locally, which loads every sequence with that prefix into one task.
    prefix_span = PrefixSpan(
        minSupport=min_support, maxPatternLength=max_length, maxLocalProjDBSize=1
    )
    return prefix_span.findFrequentSequentialPatterns(sequences).select(
        flatten("sequence").alias("pattern"),
        col("freq").alias("keys"),
        (col("freq") / total).alias("support"),
    )
