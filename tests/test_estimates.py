"""Compare estimates and samples with exact results, on tables large enough to exceed sketch capacity."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from shoptrail import open_clickstream
from shoptrail.analytics.visits import sample_visits
from shoptrail.catalog import QUERIES
from shoptrail.definitions import get_sql_definition
from shoptrail.operators.mining import frequent_items
from tests.comparing import connect, to_row_multiset


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def assert_heavy_hitters(estimates, exact_counts, min_support):
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= {row[:-2] for row in estimates}
    for *item, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[tuple(item)] >= min_support / 2 * total
        assert abs(estimate - exact_counts[tuple(item)]) <= min_support / 4 * total


def test_frequent_items_in_high_cardinality_column(spark):
    row_id = col("id")
    item = (
        when(row_id % 3 == 0, "")
        .when(row_id % 150 == 1, "é")
        .when(row_id % 600 == 2, "rare")
    )
    items_df = spark.range(600_000).select(
        item.otherwise(row_id.cast("string")).alias("item")
    )
    estimates = {
        row.item: row.estimate
        for row in frequent_items(items_df, "item", 0.005).collect()
    }
    assert estimates == pytest.approx({"": 200_000, "é": 4_000}, abs=750)


def test_heavy_cookies(spark, data_dir):
    counts = exact(
        data_dir,
        "SELECT cookie_id, count(*) FROM site_events WHERE cookie_id IS NOT NULL GROUP BY ALL",
    )
    estimates = QUERIES["approx_heavy_cookies"](spark, data_dir).collect()
    assert_heavy_hitters(estimates, {row[:-1]: row[-1] for row in counts}, 0.002)


def test_frequent_paths(spark, data_dir):
    third_page_sql = "lead(next_page) OVER (PARTITION BY visit_id ORDER BY step)"
    paths_sql = f"SELECT page_id, next_page, {third_page_sql} AS third FROM ({get_sql_definition('page_views')})"
    counts = exact(
        data_dir,
        f"SELECT *, count(*) FROM ({paths_sql}) WHERE third IS NOT NULL GROUP BY ALL",
    )
    estimates = QUERIES["approx_frequent_paths"](spark, data_dir).collect()
    assert_heavy_hitters(estimates, {row[:-1]: row[-1] for row in counts}, 0.001)


def test_monthly_reach(spark, data_dir):
    sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT visit_id), count(DISTINCT cookie_id)
             FROM (SELECT *, strftime(event_time, '%Y-%m') AS month FROM site_events WHERE event_time IS NOT NULL)
             GROUP BY ROLLUP (month)"""
    estimates = sorted(QUERIES["approx_monthly_reach"](spark, data_dir).collect())
    for estimate, expected in zip(estimates, sorted(exact(data_dir, sql)), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_campaign_overlap(spark, data_dir):
    sql = f"""SELECT campaign_id, list(DISTINCT cookie_id) FROM ({get_sql_definition("named_events")})
              JOIN campaign_identifier ON event_time::DATE BETWEEN start_date AND end_date
              WHERE event_name = 'Ad Impression' AND cookie_id IS NOT NULL GROUP BY ALL"""
    audiences = {campaign: set(cookies) for campaign, cookies in exact(data_dir, sql)}
    estimates = sorted(QUERIES["approx_campaign_overlap"](spark, data_dir).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in estimates:
        expected = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=max(2, 0.05 * expected[0])
        )


def test_visit_duration(spark, data_dir):
    sql = f"""SELECT month, purchased, list(seconds ORDER BY seconds) FROM (
                  SELECT date_trunc('month', min(event_time))::DATE AS month,
                         count(*) FILTER (event_name = 'Purchase') > 0 AS purchased,
                         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
                  FROM ({get_sql_definition("named_events")})
                  WHERE visit_id IS NOT NULL AND event_time IS NOT NULL GROUP BY visit_id
              ) GROUP BY ALL"""
    estimates = sorted(QUERIES["approx_visit_duration"](spark, data_dir).collect())
    for estimate, (month, purchased, durations) in zip(
        estimates, sorted(exact(data_dir, sql)), strict=True
    ):
        size = len(durations)
        assert estimate[:3] == (month, purchased, size)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size))
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_sample_contains_ten_percent_of_visits_with_all_their_events(spark, data_dir):
    sql = "SELECT visit_id, count(*), min(event_time) FROM site_events WHERE visit_id IS NOT NULL GROUP BY ALL"
    all_visits = set(exact(data_dir, sql))
    sample = to_row_multiset(QUERIES["sample_whole_visits"](spark, data_dir))
    assert set(sample) <= all_visits
    assert abs(sample.total() - len(all_visits) / 10) <= 1.5 * math.sqrt(
        len(all_visits)
    )


def test_sample_membership_depends_only_on_visit_id(spark, awkward_dir):
    events_df = open_clickstream(spark, awkward_dir).events
    visit_ids_df = events_df.select("visit_id").distinct().repartition(5)
    assert set(to_row_multiset(sample_visits(events_df, 0.5), "visit_id")) == set(
        to_row_multiset(sample_visits(visit_ids_df, 0.5))
    )
