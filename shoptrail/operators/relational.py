"""Union, ranking and join helpers shared by several analyses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def rank_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with their rank as `place`. Each task keeps only `k` rows, avoiding a full sort."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys occur in `lookup_df`, using a null-safe left semi join."""
    lookup_keys = lookup_df.select(
        *(col(key).alias(f"known_{key}") for key in keys)
    ).distinct()
    join_conditions = [col(key).eqNullSafe(col(f"known_{key}")) for key in keys]
    return df.join(lookup_keys, join_conditions, "left_semi")
