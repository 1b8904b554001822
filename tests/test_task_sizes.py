"""Tests that in-memory stages scale their task count with input size, regardless of spark.sql.shuffle.partitions."""

import re

import pytest

from shoptrail import open_clickstream
from shoptrail.analytics import users, visits
from shoptrail.catalog import QUERIES
from shoptrail.definitions import get_sql_definition
from shoptrail.learning import propensity
from shoptrail.operators.skew import SKEW_THRESHOLD_SETTING, SLICE_COLUMN
from shoptrail.operators.spreading import TASK_ROWS_SETTING
from shoptrail.plans import study
from tests import shops
from tests.comparing import assert_matches_sql, to_row_multiset
from tests.shops import ADD, BUY, VIEW

TASKS = 12


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the small shop dataset with 600 additional events."""
    tables = shops.small_shop()
    for n in range(120):
        steps = (
            (1, VIEW),
            (3, VIEW),
            (3 + n % 2, ADD),
            (4, VIEW),
            (13, VIEW if n % 3 else BUY),
        )
        tables["events"] += shops.make_visit_events(
            f"busy{n}", f"c{n % 7}", f"2020-0{1 + n % 3}-{10 + n % 17}", *steps
        )
    return shops.write_shop(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_ROWS_SETTING: 30, "spark.sql.shuffle.partitions": 2})


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def partition_counts_by_key(df, key):
    """Return the partition count of each shuffle partitioned only by `key`."""
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\({key}#\d+, (\d+)\)", get_executed_plan(df)
        )
    ]


def partition_counts_including_key(df, key):
    """Return the partition count of each shuffle whose partition keys include `key`."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", get_executed_plan(df)
    )
    return [int(count) for keys, count in shuffles if f"{key}#" in keys]


def run_and_verify_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, get_sql_definition(name), data_dir)
    return result_df


def test_drop_off_query_has_bounded_task_size(spark, busy_dir):
    assert open_clickstream(spark, busy_dir).events.count() >= 30 * TASKS
    assert (
        min(
            partition_counts_by_key(
                run_and_verify_query(spark, "drop_off_points", busy_dir), "visit_id"
            )
        )
        >= TASKS
    )


def test_clean_log_deduplication_has_bounded_task_size(spark, awkward_dir, configure):
    shop = open_clickstream(spark, awkward_dir)
    configure({TASK_ROWS_SETTING: 10**9})
    expected = to_row_multiset(study._build_clean_log(shop).kept)
    configure({TASK_ROWS_SETTING: shop.events.count() // TASKS})
    clean_df = study._build_clean_log(shop).kept
    assert (
        to_row_multiset(clean_df) == expected
        and clean_df.rdd.getNumPartitions() >= TASKS
    )


def test_first_cart_add_query_has_bounded_task_size(spark, busy_dir, configure):
    shop = open_clickstream(spark, busy_dir)
    first_adds_df = propensity._visits_at_first_add(shop)
    assert min(partition_counts_by_key(first_adds_df, "visit_id")) >= TASKS
    configure({TASK_ROWS_SETTING: 10**9})
    assert to_row_multiset(first_adds_df) == to_row_multiset(
        propensity._visits_at_first_add(shop)
    )


def test_cookie_event_rate_aggregation_has_bounded_task_size(
    spark, busy_dir, monkeypatch
):
    monkeypatch.setattr(users, "materialize", lambda df: df)
    assert (
        min(
            partition_counts_by_key(
                users.robot_cookies(open_clickstream(spark, busy_dir)), "cookie_id"
            )
        )
        >= TASKS
    )


def test_user_event_deduplication_has_bounded_task_size(spark, busy_dir):
    assert (
        min(
            partition_counts_by_key(
                run_and_verify_query(spark, "user_engagement_profile", busy_dir),
                "cookie_id",
            )
        )
        >= TASKS
    )


def test_refresh_for_many_users_aggregates_both_visit_tables_without_shuffle(
    spark, awkward_dir, configure, monkeypatch
):
    configure({visits.LOOKUP_ROWS_SETTING: 1})
    plans, visit_parts = [], visits.visit_parts

    def visit_parts_spy(shop, **kwargs):
        parts_df = visit_parts(shop, **kwargs)
        plans.append(get_executed_plan(parts_df))
        return parts_df

    monkeypatch.setattr(visits, "visit_parts", visit_parts_spy)
    run_and_verify_query(spark, "delivery_refresh", awkward_dir)
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False, False]


@pytest.mark.parametrize("name", ["event_sequences", "section_flow"])
def test_visit_event_sort_has_bounded_task_size(spark, busy_dir, name):
    assert (
        min(
            partition_counts_by_key(
                run_and_verify_query(spark, name, busy_dir), "visit_id"
            )
        )
        >= TASKS
    )


def test_skewed_cookie_event_rate_aggregation_has_bounded_task_size(
    spark, busy_dir, configure, monkeypatch
):
    monkeypatch.setattr(users, "materialize", lambda df: df)
    configure({SKEW_THRESHOLD_SETTING: 3})
    shop = open_clickstream(spark, busy_dir)
    cookies_df = users.robot_cookies(
        shop.replace(events=shop.events.union(shop.events)), min_peak=1
    )
    assert min(
        partition_counts_including_key(cookies_df, "event_time")
    ) >= TASKS and not partition_counts_including_key(cookies_df, "pace")
    slice_partition_counts = re.findall(
        rf"Exchange hashpartitioning\(cookie_id#\d+, {SLICE_COLUMN}#\d+L, (\d+)\)",
        get_executed_plan(cookies_df),
    )
    assert int(slice_partition_counts[0]) >= TASKS
    assert_matches_sql(
        cookies_df,
        get_sql_definition("robot_cookies").replace(">= 30", ">= 1"),
        busy_dir,
    )


def test_user_partial_aggregate_merge_has_bounded_task_size(spark, busy_dir):
    profiles_df = run_and_verify_query(spark, "user_engagement_profile", busy_dir)
    assert (
        not partition_counts_including_key(profiles_df, "visit_id")
        and min(partition_counts_including_key(profiles_df, "share")) >= TASKS
    )
    assert profiles_df.rdd.getNumPartitions() >= TASKS


def test_profiles_match_sql_with_skewed_cookies_and_no_user_broadcast(
    spark, awkward_dir, configure
):
    configure({SKEW_THRESHOLD_SETTING: 30, "spark.sql.autoBroadcastJoinThreshold": -1})
    shop = open_clickstream(spark, awkward_dir)
    configure({TASK_ROWS_SETTING: shop.events.count() // TASKS})
    shop = shop.replace(
        pages=shop.pages.hint("broadcast"),
        event_types=shop.event_types.hint("broadcast"),
    )
    assert_matches_sql(
        users.user_engagement_profile(shop),
        get_sql_definition("user_engagement_profile"),
        awkward_dir,
    )
