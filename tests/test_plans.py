"""Test properties of the executed query plans that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from shoptrail import open_clickstream
from shoptrail.analytics import facts, journeys, traffic, visits
from shoptrail.operators.skew import SKEW_THRESHOLD_SETTING, SLICE_COLUMN
from shoptrail.sources.folders import materialize


def get_executed_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_event_log_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "site_events" in line
    ]


@pytest.fixture
def shop(spark, given_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    return open_clickstream(spark, given_dir)


def test_visit_summary_scans_event_log_once(shop):
    assert len(find_event_log_scans(get_executed_plan(visits.visit_summary(shop)))) == 1


@pytest.mark.parametrize(
    ("analysis", "scans"),
    [
        (journeys.navigation_paths, 1),
        (journeys.drop_off_points, 1),
        (traffic.traffic_anomalies, 0),
    ],
)
def test_purchase_flags_and_date_spines_add_no_event_log_scans(shop, analysis, scans):
    plan = get_executed_plan(analysis(shop))
    assert len(find_event_log_scans(plan)) == scans and "SortAggregate" not in plan


def test_cart_add_burst_within_one_hour_is_split_into_small_slices(
    spark, small_dir, configure
):
    configure({SKEW_THRESHOLD_SETTING: 100})
    time_expr = (
        "TIMESTAMP_NTZ '2020-01-05 10:00' + id * INTERVAL 1 SECOND AS event_time"
    )
    columns = [
        "'v' AS visit_id",
        "'c1' AS cookie_id",
        "3 + id % 2 AS page_id",
        "2L AS event_type",
        time_expr,
    ]
    burst_df = spark.range(3_000).selectExpr(*columns)
    clickstream = open_clickstream(spark, small_dir).replace(events=burst_df)
    parts_df = visits.visit_parts(clickstream)
    assert (
        visits.plan_large_cart_slices(parts_df)
        .split(parts_df)
        .heavy.groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )
    assert visits.visit_summary(clickstream).first().cart_products == ", ".join(
        ["Rye", "Spelt"] * 1_500
    )


def test_filters_are_pushed_down_to_scan(shop):
    (scan,) = find_event_log_scans(get_executed_plan(traffic.peak_activity(shop)))
    assert "PushedFilters: [IsNotNull(event_time)]" in scan


def test_views_are_deduplicated_and_ordered_in_one_shuffle(shop):
    assert (
        get_executed_plan(
            facts.get_page_transitions(shop, known_pages_only=True)
        ).count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    "analysis",
    [visits.wide_events, visits.visit_summary, visits.visit_summary_corrected],
)
def test_hot_cookie_uses_skew_join_when_users_exceed_broadcast_threshold(
    shop, configure, analysis
):
    skewed_cookie = when(pmod(F.hash("visit_id"), lit(3)) == 0, "robot").otherwise(
        col("cookie_id")
    )
    skewed_clickstream = shop.replace(
        events=materialize(
            shop.events.withColumn("cookie_id", skewed_cookie).repartition(
                8, "visit_id"
            )
        )
    )
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.autoBroadcastJoinThreshold": "12k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[cookie_id",
        get_executed_plan(analysis(skewed_clickstream)),
    )
