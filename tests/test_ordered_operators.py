"""Test order-dependent operators against brute-force results, slicing no keys, only the hot key, or all keys."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.operators import mining, ordering, skew, temporal
from tests.comparing import assert_rows_equal, to_row_multiset
from tests.shops import create_df

SCHEMA = "key string, time timestamp_ntz, value int"
START = datetime(2024, 3, 10, 1, 55)


def random_rows() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 300 + [f"k{rng.randrange(60)}" for _ in range(400)]
    rows = [
        (
            key,
            START + timedelta(seconds=30 * int(rng.random() ** 3 * 600)),
            rng.randint(1, 4),
        )
        for key in keys
    ]
    return rows + rows[::9]


ROWS = random_rows()
ROWS_BY_KEY = {
    key: sorted({row[1:] for row in ROWS if row[0] == key}) for key, _, _ in ROWS
}


@pytest.fixture(params=["none", "hot", "all"])
def rows(request, spark, configure, monkeypatch):
    configure(
        {
            skew.SKEW_THRESHOLD_SETTING: {"none": 10_000, "hot": 100, "all": 0}[
                request.param
            ]
        }
    )
    if request.param == "all":
        # Overflow the heavy key list and force oversized slices to be split again.
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 20)
        monkeypatch.setattr(skew, "_CROWDING", 0.5)
    return create_df(spark, ROWS, SCHEMA)


def test_split_heavy_keys_preserves_all_rows(rows):
    light_df, heavy_df = skew.split_heavy_keys(rows, ["key"], "time")
    assert to_row_multiset(light_df) + (
        Counter() if heavy_df is None else to_row_multiset(heavy_df, *rows.columns)
    ) == Counter(ROWS)


@pytest.mark.parametrize(
    "seconds",
    [
        [i / 1_000 for i in range(10_000)],
        [i * 60 for i in range(10_000)],
        [-3e7, 1_000, 3e7, *(i / 10_000 for i in range(10_000))],
    ],
    ids=["burst", "long run", "burst amid stray times"],
)
def test_slices_are_time_ordered_and_bounded_in_count_and_size(
    spark, configure, seconds
):
    configure({skew.SKEW_THRESHOLD_SETTING: 1_000})
    hot_key_df = create_df(
        spark,
        [("hot", START + timedelta(seconds=second), 1) for second in seconds],
        SCHEMA,
    )
    slice_ids = [
        row[skew.SLICE_COLUMN]
        for row in sorted(
            skew.split_heavy_keys(hot_key_df, ["key"], "time").heavy.collect()
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) <= 200 and max(Counter(slice_ids).values()) <= 200


def test_lag_lead(rows):
    offsets = (-1, 1, 2)
    expected = [
        (
            key,
            *row,
            *(
                key_rows[i + offset][1] if 0 <= i + offset < len(key_rows) else None
                for offset in offsets
            ),
        )
        for key, key_rows in ROWS_BY_KEY.items()
        for i, row in enumerate(key_rows)
    ]
    column_specs = {f"value_{i}": ("value", offset) for i, offset in enumerate(offsets)}
    assert_rows_equal(
        ordering.with_lag_lead(rows, "key", ["time", "value"], column_specs), expected
    )


def test_ordered_funnel(rows):
    def iter_step_times(key_rows):
        step_time = datetime.min
        for step in (1, 2, 3, 4):
            step_time = step_time and min(
                (
                    time
                    for time, value in key_rows
                    if value == step and time >= step_time
                ),
                default=None,
            )
            yield step_time

    expected = [
        (key, *iter_step_times(key_rows)) for key, key_rows in ROWS_BY_KEY.items()
    ]
    assert_rows_equal(
        ordering.compute_ordered_funnel(rows, "key", "time", "value", 4), expected
    )


def test_key_minimum(rows):
    min_times = {
        key: min((time for time, value in key_rows if value == 4), default=None)
        for key, key_rows in ROWS_BY_KEY.items()
    }
    result_df = ordering.with_key_minimum(
        rows, "key", "time", when(col("value") == 4, col("time")), "least"
    )
    assert_rows_equal(result_df, [(*row, min_times[row[0]]) for row in set(ROWS)])


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("allow_equal", [True, False])
def test_as_of_join(rows, direction, allow_equal):
    sign = 1 if direction == "forward" else -1

    def find_nearest_marker(key, time):
        distances = {
            sign * (marker_time - time).total_seconds(): marker_time
            for marker_time, value in ROWS_BY_KEY[key]
            if value == 1
        }
        return distances.get(
            min(
                (d for d in distances if 0 <= d <= 1800 and (d or allow_equal)),
                default=None,
            )
        )

    timeline_df = rows.withColumn("is_mark", col("value") == 1)
    joined_df = temporal.as_of_join(
        timeline_df,
        ["key"],
        "time",
        "is_mark",
        direction=direction,
        within_seconds=1800,
        allow_equal=allow_equal,
    )
    assert_rows_equal(
        joined_df,
        [
            (key, time, value, find_nearest_marker(key, time))
            for key, time, value in set(ROWS)
            if value != 1
        ],
    )


def test_trailing_count(rows):
    def count_in_window(key, time):
        return sum(
            time - timedelta(seconds=600) < other_time <= time
            for other_time, _ in ROWS_BY_KEY[key]
        )

    expected = [
        (key, time, value, count_in_window(key, time)) for key, time, value in set(ROWS)
    ]
    assert_rows_equal(
        temporal.with_trailing_count(rows, "key", "time", 600, "recent"), expected
    )


def test_frequent_subsequences(rows):
    def contains_subsequence(key_rows, pattern):
        remaining = (value for _, value in key_rows)
        return all(item in remaining for item in pattern)

    patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product((1, 2, 3, 4), repeat=length)
    ]
    support_counts = {
        pattern: sum(
            contains_subsequence(key_rows, pattern) for key_rows in ROWS_BY_KEY.values()
        )
        for pattern in patterns
    }
    items_df = rows.withColumn("item", col("value"))
    order_by = ["time", "value"]
    result_df = mining.frequent_subsequences(
        items_df, "key", order_by, "item", min_share=Fraction(1, 4), max_length=3
    )
    assert {tuple(row.pattern): row["keys"] for row in result_df.collect()} == {
        pattern: count
        for pattern, count in support_counts.items()
        if 4 * count >= len(ROWS_BY_KEY)
    }


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    expected = Counter()
    for key in ROWS_BY_KEY:
        previous_time = session_start = datetime.min
        for time in sorted(row[1] for row in ROWS if row[0] == key):
            session_start = (
                time if time - previous_time > timedelta(seconds=60) else session_start
            )
            expected[key, session_start] += 1
            previous_time = time

    aggregations = [F.count("*").alias("rows")]
    spans_df = temporal.build_activity_spans(
        create_df(spark, ROWS, SCHEMA),
        "key",
        "time",
        60,
        by=["value"],
        measures=aggregations,
    )
    sessions_df = (
        temporal.with_session_start(spans_df, "key", 60)
        .groupBy("key", "session_start")
        .sum("rows")
    )
    assert_rows_equal(
        sessions_df, [(*session, row_count) for session, row_count in expected.items()]
    )
