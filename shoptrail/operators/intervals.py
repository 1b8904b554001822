"""Range joins between dates and periods (`start_date` to `end_date`).

Spark plans a pure range condition as a nested loop join. Exploding each period into the months it
overlaps turns it into an equi-join, and stays small even for a period that ends in the year 9999.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    sequence,
    sort_array,
    struct,
    to_date,
)

from shoptrail.functions.times import day_start, month_index

_MONTH_COLUMN = "period_month"


def _explode_by_month(periods: DataFrame) -> DataFrame:
    months = sequence(month_index("start_date"), month_index("end_date"))
    return periods.filter(col("start_date") <= col("end_date")).withColumn(
        _MONTH_COLUMN, explode(months)
    )


def join_periods(
    df: DataFrame, date_col: str, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every period that contains its `date_col`, with both bounds inclusive."""
    join_condition = (month_index(date_col) == col(_MONTH_COLUMN)) & col(
        date_col
    ).between(col("start_date"), col("end_date"))
    return df.join(_explode_by_month(periods), join_condition, how).drop(_MONTH_COLUMN)


def label_with_period(
    df: DataFrame,
    time_col: str,
    periods: DataFrame,
    labels: Sequence[str],
    *,
    whole_days: bool,
) -> DataFrame:
    """Add the `labels` of the period containing each row's `time_col`, or nulls. The row count is preserved.

    With `whole_days`, a period includes its start and end dates. Otherwise its bounds are the midnights
    at the start of those dates, both exclusive. If periods overlap, the one whose labels sort first is used.
    """

    def contains_time(period: Column) -> Column:
        if whole_days:
            return to_date(time_col).between(period["start_date"], period["end_date"])
        return (col(time_col) > day_start(period["start_date"])) & (
            col(time_col) < day_start(period["end_date"])
        )

    sorted_periods = sort_array(collect_set(struct(*labels, "start_date", "end_date")))
    periods_by_month = (
        _explode_by_month(periods)
        .groupBy(_MONTH_COLUMN)
        .agg(sorted_periods.alias("periods"))
    )
    first_match = get(F.filter("periods", contains_time), 0)
    joined = df.join(
        periods_by_month, month_index(time_col) == col(_MONTH_COLUMN), "left"
    )
    return joined.select(
        *df.columns, *(first_match[label].alias(label) for label in labels)
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of `date_col`."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias("dates")).select(
        explode("dates").alias(date_col)
    )
