"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shoptrail import Clickstream, open_clickstream
from shoptrail.catalog import QUERIES
from shoptrail.model import DATE, INTEGER, SchemaError, build_schema
from shoptrail.plans import queries
from shoptrail.plans.compaction import compact, get_partition_stats
from shoptrail.plans.incremental import IncrementalVisits
from shoptrail.plans.report import build_report
from shoptrail.sources.inputs import table_path
from shoptrail.streaming.arrivals import read_event_stream
from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal, to_row_multiset
from tests.stopping import stopped_while_moving, stopped_while_writing


def test_append_event_delivery_is_idempotent(spark, awkward_dir, store):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(store.path("event_log")).rglob("*.parquet")
        }

    first_run_rows = to_row_multiset(
        queries.append_event_delivery(spark, awkward_dir, store.folder)
    )
    mtimes = get_file_mtimes()
    assert (
        to_row_multiset(queries.append_event_delivery(spark, awkward_dir, store.folder))
        == first_run_rows
    )
    assert get_file_mtimes() == mtimes


@pytest.mark.parametrize(
    ("name", "feed"),
    [("upsert_user_cookies", "users"), ("merge_page_hierarchy", "pages")],
)
def test_merge_is_idempotent(spark, awkward_dir, store, name, feed):
    first_run_rows = to_row_multiset(
        QUERIES[name](spark, awkward_dir, store.folder).drop("outcome")
    )
    rerun_df = QUERIES[name](spark, awkward_dir, store.folder)
    assert to_row_multiset(rerun_df.drop("outcome")) == first_run_rows
    assert set(to_row_multiset(rerun_df, "outcome")) <= {("unchanged",), ("retired",)}
    assert {("key",), ("value",)} <= set(
        to_row_multiset(store.table(f"{feed}_quarantine").read(), "reason")
    )


def test_rejected_rows_are_quarantined_unchanged_with_reason(spark, awkward_dir, store):
    queries.handle_missing_values(spark, awkward_dir, store.folder)
    sql = """SELECT *, 'no usable ' || CASE WHEN visit_id IS NULL THEN 'visit_id' WHEN event_type IS NULL
                       THEN 'event_type' WHEN event_time IS NULL THEN 'event_time' END AS reason
             FROM site_events WHERE reason IS NOT NULL"""
    assert_matches_sql(
        store.table("complete_events_quarantine").read(), sql, awkward_dir
    )


def test_report_writes_nothing_on_schema_mismatch(spark, small_dir, store):
    clickstream = open_clickstream(spark, small_dir)
    clickstream = clickstream.replace(
        pages=clickstream.pages.drop("product_id"),
        users=clickstream.users.withColumn("user_id", lit("1")),
    )
    with pytest.raises(
        SchemaError,
        match="user_id should be bigint but is string.*product_id should be bigint",
    ):
        build_report(clickstream, store)
    assert not Path(store.folder).exists()


def test_validation_drops_extra_columns_that_would_collide_in_join(spark, small_dir):
    clickstream = open_clickstream(spark, small_dir)
    clickstream = clickstream.replace(
        events=clickstream.events.withColumn("page_name", lit("Start"))
    )
    assert "page_name" not in clickstream.validated().events.columns


def test_missing_table_error_includes_table_name():
    with pytest.raises(LookupError, match="pages"):
        Clickstream.of().table("pages")


def test_late_event_rewrites_only_its_visit_in_open_quarter_and_after_interruption(
    spark, small_dir, store, tmp_path
):
    job = IncrementalVisits(store, open_clickstream(spark, small_dir))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_batch(events):
        shops.write_table(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            "events",
            events,
        )
        return job.catch_up(read_event_stream(spark, str(landing_dir)))

    on_time_events = shops.make_visit_events(
        "a", "c1", "2020-01-16 10:00", (3, shops.ADD)
    )
    on_time_events += shops.make_visit_events(
        "b", "c3", "2020-01-16 11:00", (3, shops.VIEW)
    )
    late_events = [
        ("a", "c2", 4, shops.ADD, datetime(2020, 1, 13), datetime(2020, 3, 1))
    ]
    late_purchases = [
        ("a", "c1", 13, shops.BUY, None, datetime(2020, month, 2)) for month in (3, 4)
    ]

    ingest_batch(on_time_events)
    with stopped_while_writing("/visit_changes/"):
        ingest_batch(late_events)
    for events in (late_purchases, []):
        assert_rows_equal(
            ingest_batch(events),
            [
                (
                    1,
                    "a",
                    datetime(2020, 1, 13),
                    4,
                    2,
                    2,
                    0,
                    0,
                    "Bread Weeks",
                    "Spelt, Rye",
                    2,
                ),
                (
                    2,
                    "b",
                    datetime(2020, 1, 16, 11),
                    1,
                    0,
                    0,
                    0,
                    0,
                    "Spice Days",
                    None,
                    1,
                ),
            ],
        )
    assert to_row_multiset(job.table.changes.read(), "visit_id") == {
        ("a",): 4,
        ("b",): 1,
    }


def test_erasure_preserves_shared_cookies_and_leaves_no_copies_of_deleted_data(
    spark, store, tmp_path
):
    old_date = date(2023, 5, 1)
    recent_date = date(2024, 2, 1)
    retained_users = [
        (2, "shared", recent_date),
        (3, "active", old_date),
        (None, "stray", old_date),
    ]
    erased_users = [
        (1, "own", old_date),
        (1, "own", None),
        (1, "shared", old_date),
        (4, "own", None),
        (None, "own", recent_date),
    ]
    visits = {
        cookie: shops.make_visit_events("v", cookie, "2024-01-31 23:58", (1, 1), (2, 1))
        for cookie in ("own", "shared", None)
    }
    visits["active"] = shops.make_visit_events("w", "active", "2024-02-01", (1, 1))
    profiles = [(user, None, None, None, None) for user in (1, 2, 5)]
    tables = {
        "users": retained_users + erased_users,
        "events": sum(visits.values(), []),
        "profiles": profiles,
    }
    data_dir = shops.write_shop(tmp_path / "in", tables)

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(store.folder).rglob("*.parquet")
        }

    expected_audit_rows = [(1, 3, 1, 1, 2), (4, 1, 0, 1, 2), (5, 0, 1, 0, 0)]
    assert_rows_equal(
        queries.erase_inactive_users(spark, data_dir, store.folder), expected_audit_rows
    )
    remaining = open_clickstream(spark, store.folder)
    mtimes = get_file_mtimes()
    assert_rows_equal(remaining.users, retained_users)
    assert_rows_equal(remaining.profiles, profiles[1:2])
    assert_rows_equal(
        remaining.events, visits["shared"] + visits[None] + visits["active"]
    )
    assert store.leftovers() == []
    assert_rows_equal(
        queries.erase_inactive_users(spark, data_dir, store.folder), expected_audit_rows
    )
    assert get_file_mtimes() == mtimes


def test_compaction_recovers_from_interruption_between_moves_and_is_idempotent(
    spark, store
):
    def open_table():
        return store.table(
            "log", build_schema(amount=INTEGER, day=DATE), partition_by="day"
        )

    def list_files():
        return set(Path(store.path("log")).rglob("*.parquet"))

    large_partition = date(2024, 1, 1)
    compact_partition = date(2024, 1, 2)
    rows = [(7, large_partition)] * 90 + [(None, None)] * 20 + [(1, compact_partition)]
    open_table().replace(
        shops.create_df(spark, rows, "amount long, day date").repartition(6),
        rebalance=False,
    )
    untouched_files = {
        path for path in list_files() if str(compact_partition) in path.parent.name
    }
    with stopped_while_moving(after=3):
        compact(open_table(), rows_per_file=40)
    compact(open_table(), rows_per_file=40)
    assert_rows_equal(spark.read.parquet(store.path("log")), rows)
    file_counts = {
        row.day: row.files for row in get_partition_stats(open_table()).collect()
    }
    compacted_files = list_files()
    assert (
        file_counts[large_partition] <= 3
        and file_counts[None] == 1
        and untouched_files < compacted_files
    )
    compact(open_table(), rows_per_file=40)
    assert list_files() == compacted_files
