import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from shoptrail.functions import ratios, times
from shoptrail.functions.text import try_parse
from shoptrail.model import DATE, INTEGER, TEXT, TIME
from tests.shops import create_df


def round_half_up(value: Fraction) -> float:
    return math.floor(value * 100 + Fraction(1, 2)) / 100


def test_percentages_match_exact_arithmetic(spark):
    rng = random.Random(0)
    pairs = [(201, 20_000), (1, 800), (0, 3), (2**62, 2**63 - 1)]
    pairs += [
        (rng.randrange(5_000), rng.choice([8, 160, 4_000, 20_000, 777]))
        for _ in range(500)
    ]
    percentages = [ratios.percent("a", "b"), ratios.truncated_ratio("a", "b", 100)]
    result_df = create_df(spark, pairs, "a long, b long").select("*", *percentages)
    for numerator, denominator, rounded, truncated in result_df.collect():
        assert (rounded, truncated) == (
            round_half_up(Fraction(100 * numerator, denominator)),
            100 * numerator // denominator,
        )


def test_division_by_zero_returns_null(spark):
    columns = [
        ratio("a", "b")
        for ratio in (ratios.percent, ratios.percent_missing, ratios.truncated_ratio)
    ]
    assert create_df(spark, [(1, 0)], "a long, b long").select(*columns).first() == (
        None,
        None,
        None,
    )


def test_mean_percent_of_repeating_decimals_rounds_half_up(spark):
    pairs = [(1, 3), (1, 3), (1, 3), (1, 5_000), (7, 0)]
    assert (
        create_df(spark, pairs, "a long, b long")
        .agg(ratios.mean_percent("a", "b"))
        .first()[0]
        == 25.01
    )


def test_time_arithmetic_ignores_dst_gap(spark):
    before_gap = datetime(2024, 3, 10, 1, 30)
    in_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    result_df = create_df(
        spark, [(before_gap, in_gap)], "a timestamp_ntz, b timestamp_ntz"
    ).select(
        times.micros_between("a", "b"),
        times.time_bucket("b", times.HOUR) - times.time_bucket("a", times.HOUR),
        times.hour_start("b"),
        times.timestamp_literal(in_gap),
    )
    assert result_df.first() == (3_600_000_001, 1, datetime(2024, 3, 10, 2), in_gap)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (TEXT, {" a ": " a ", "null": "null"}, []),
        (
            INTEGER,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["-1", "+1", " 1", "1\n", "1.0", "1e2", "9" * 19],
        ),
        (
            DATE,
            {"29-02-2024": date(2024, 2, 29)},
            ["29-02-2023", "1-2-2024", "2024-02-01", "01-13-2024", "01-01-0000"],
        ),
        (
            TIME,
            {"01-02-2024 23:59:59.007": datetime(2024, 2, 1, 23, 59, 59, 7_000)},
            [
                "01-02-2024",
                "01-02-2024 24:00:00",
                "01-02-2024 10:00:00.1",
                "01-02-2024 10:00:00Z",
            ],
        ),
    ],
)
def test_try_parse_accepts_only_exact_formats(spark, kind, good, bad):
    expected = good | dict.fromkeys([None, "", "NULL", *bad])
    text_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(text_df.select("text", try_parse(col("text"), kind)).collect()) == expected
    )
