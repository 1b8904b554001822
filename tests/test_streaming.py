"""Tests for streaming jobs with out-of-order events, restarts after failure and late-arriving data."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from shoptrail import open_clickstream
from shoptrail.catalog import QUERIES
from shoptrail.definitions import get_sql_definition
from shoptrail.operators.spreading import TASK_ROWS_SETTING
from shoptrail.session import STATE_SETTINGS
from shoptrail.sources import folders
from shoptrail.sources.tables import BatchLog
from shoptrail.streaming import arrivals, jobs, queries
from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.shops import ADD, BUY, CLICK, SHOW, VIEW
from tests.stopping import stopped_while_writing

RESUMABLE_QUERIES = [
    name
    for name in QUERIES
    if name.startswith("stream_") or name.endswith("_incremental")
]


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Write the edge-case dataset with events shuffled across three files, so nearly every visit has late events."""
    tables = shops.edge_case_shop(seed=1)
    data_dir = tmp_path_factory.mktemp("shuffled")
    events = tables.pop("events")
    random.Random(0).shuffle(events)
    (data_dir / "site_events.parquet").mkdir()
    for file_index in range(3):
        shops.write_table(
            data_dir / "site_events.parquet" / f"{file_index}.parquet",
            "events",
            events[file_index::3],
        )
    for table, rows in tables.items():
        shops.write_table(shops.table_path(str(data_dir), table), table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def on_growing_input(spark, tmp_path_factory):
    """Verify jobs concurrently, rerunning each on its own output directory as input grows from one file to four."""

    def verify_incremental_runs(name, data_dir):
        tables = shops.edge_case_shop(seed=2)
        incremental_tables = {
            table: tables.pop(table) for table in ("events", "csv_lines")
        }
        for table, rows in tables.items():
            shops.write_table(shops.table_path(data_dir, table), table, rows)
        for file_index in range(4):
            for table, rows in incremental_tables.items():
                Path(shops.table_path(data_dir, table)).mkdir(exist_ok=True)
                shops.write_table(
                    f"{shops.table_path(data_dir, table)}/[{file_index}].parquet",
                    table,
                    rows[file_index::4],
                )
            assert_matches_sql(
                QUERIES[name](spark, data_dir, f"{data_dir}/out"),
                get_sql_definition(name),
                data_dir,
            )

    with ThreadPoolExecutor(len(RESUMABLE_QUERIES)) as pool:
        return {
            name: pool.submit(
                verify_incremental_runs, name, str(tmp_path_factory.mktemp("growing"))
            )
            for name in RESUMABLE_QUERIES
        }


def test_overwritten_log_ingests_only_new_rows_even_after_failure(store, tmp_path):
    log_path = str(tmp_path / "log.parquet")
    events = shops.make_visit_events("v", "c1", "2020-01-05", (1, VIEW), (2, VIEW))
    shops.write_table(log_path, "events", events[:1])
    with stopped_while_writing("/landed_files/"):
        arrivals.land_events(log_path, store)
    assert_rows_equal(
        arrivals.land_events(log_path, store).read().drop("batch_id"), events[:1]
    )
    shops.write_table(log_path, "events", events * 2)
    for _ in range(2):
        assert_rows_equal(
            arrivals.land_events(log_path, store).read().drop("batch_id"), events * 2
        )


@pytest.fixture
def shop(spark, small_dir):
    return open_clickstream(spark, small_dir)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes one event of a fixed visit to a new file and restarts the job to process it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_event(job, time_of_day, page_id, event_type):
        events = shops.make_visit_events(
            "v", "c1", f"2020-01-05 {time_of_day}", (page_id, event_type)
        )
        shops.write_table(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            "events",
            events,
        )
        return job.catch_up(
            arrivals.read_event_stream(spark, str(landing_dir), files_per_batch=1)
        )

    return ingest_event


def at(hour, minute):
    return datetime(2020, 1, 5, hour, minute)


def test_event_enrichment_processes_each_file_once(store, shop, arrive):
    arrive(jobs.EventEnrichmentJob(store, shop), "10:00", 3, VIEW)
    arrive(jobs.EventEnrichmentJob(store, shop), "10:01", 4, VIEW)
    assert_rows_equal(
        jobs.EventEnrichmentJob(store, shop).result().select("page_name"),
        [("Rye",), ("Spelt",)],
    )


def test_product_funnel_counts_purchase_and_retracts_it_after_second_add(
    store, shop, arrive
):
    job = jobs.ProductFunnelJob(store, shop)
    assert_rows_equal(arrive(job, "10:00", 3, ADD), [("Rye", 0, 1, 1, 0)])
    assert_rows_equal(arrive(job, "10:05", 13, BUY), [("Rye", 0, 1, 0, 1)])
    assert_rows_equal(arrive(job, "09:00", 3, ADD), [("Rye", 0, 2, 0, 0)])


def test_late_view_linking_cart_to_purchase_retracts_abandoned_cart(
    store, shop, arrive
):
    job = jobs.AbandonedCartsJob(store, shop)
    expected_carts = [("v", at(10, 0), at(10, 0), at(10, 0), 1)]
    arrive(job, "10:00", 3, ADD)
    assert_rows_equal(job.due(at(10, 30)), [])
    assert_rows_equal(job.due(at(10, 31)), expected_carts)
    assert_rows_equal(arrive(job, "11:00", 13, BUY), expected_carts)
    assert_rows_equal(arrive(job, "10:30", 1, VIEW), [])


def test_late_click_replaces_unmatched_impression(store, shop, arrive):
    job = jobs.ImpressionClicksJob(store, shop)
    assert_rows_equal(arrive(job, "10:03", 1, SHOW), [("v", 1, at(10, 3), None)])
    assert_rows_equal(arrive(job, "10:08", 1, CLICK), [("v", 1, at(10, 3), at(10, 8))])


def test_running_job_ingests_files_regardless_of_modification_time(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = jobs.CsvIngestJob(store)
    query = job.start(
        arrivals.read_csv_stream(spark, str(landing_dir), files_per_batch=10),
        every="200 milliseconds",
    )
    try:
        for filename, file_times in (("new.csv", None), ("restored.csv", (1e9, 1e9))):
            (tmp_path / filename).write_text(
                f"{shops.EVENTS_HEADER}\nv,c,1,1,\ncut off\n"
            )
            os.utime(tmp_path / filename, file_times)
            (landing_dir / filename).hardlink_to(tmp_path / filename)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result(),
        [("new.csv", 1, 1, None, None), ("restored.csv", 1, 1, None, None)],
    )


def test_replaying_applied_batch_is_idempotent(store, shop, small_dir):
    class FailBeforeCommitJob(jobs.HourlyTrafficJob):
        def apply(self, batch):
            super().apply(batch)
            raise RuntimeError("stopped on purpose")

    def run_job(job):
        return job.catch_up(
            arrivals.replay_events(shops.table_path(small_dir, "events"), job.store)
        )

    with pytest.raises(Exception, match="stopped on purpose"):
        run_job(FailBeforeCommitJob(store, shop))
    assert_matches_sql(
        run_job(jobs.HourlyTrafficJob(store, shop)),
        get_sql_definition("stream_hourly_traffic"),
        small_dir,
    )


def test_state_reads_and_directory_listings_stay_constant_across_batches(
    spark, store, shop, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 1})
    (tmp_path / "landing").mkdir()
    for file_index in range(24):
        events = shops.make_visit_events(f"v{file_index}", "c1", "2020-01-05", (3, ADD))
        events += shops.make_visit_events("robot", "c2", "2020-01-05", (4, ADD))
        events += shops.make_visit_events(
            f"v{file_index - 3}", "c1", "2020-01-05", (13, BUY)
        )
        shops.write_table(
            tmp_path / "landing" / f"{file_index}.parquet", "events", events
        )
        os.utime(
            tmp_path / "landing" / f"{file_index}.parquet", (1e9, 1e9 + file_index)
        )

    batch_metrics = []
    list_names = folders.list_names
    read_batches = BatchLog.read_batches

    def list_names_spy(*args):
        batch_metrics[-1]["names"] += len(list_names(*args))
        return list_names(*args)

    def read_batches_spy(log, *batch_ids):
        batch_metrics[-1]["rows"] += read_batches(log, *batch_ids).count()
        return read_batches(log, *batch_ids)

    class InstrumentedFunnelJob(jobs.ProductFunnelJob):
        def apply(self, batch):
            batch_metrics.append({"names": 0, "rows": 0})
            super().apply(batch)

    monkeypatch.setattr(folders, "list_names", list_names_spy)
    monkeypatch.setattr(BatchLog, "read_batches", read_batches_spy)
    stream = arrivals.read_event_stream(
        spark, str(tmp_path / "landing"), files_per_batch=1
    )
    funnel_df = InstrumentedFunnelJob(store, shop).catch_up(stream)
    assert_rows_equal(funnel_df, [("Rye", 0, 24, 3, 21), ("Spelt", 0, 24, 0, 0)])
    assert batch_metrics[6:] == [batch_metrics[6]] * 18


def test_replay_splits_duplicates_with_same_arrival_time_across_files(store, tmp_path):
    shops.write_table(
        tmp_path / "log.parquet",
        "events",
        shops.make_visit_events("v", "c1", "2020-01-05", (1, VIEW)) * 3_000,
    )
    arrivals.replay_events(str(tmp_path / "log.parquet"), store)
    assert (
        len(store.log("landed_events").read().inputFiles()) >= arrivals.REPLAY_BATCHES
    )


def test_single_file_log_replays_in_batches_and_quarantines_null_event_times(
    spark, awkward_dir, store
):
    queries.stream_dedupe_events(spark, awkward_dir, store.folder)
    quarantine = jobs.EventDeduplicationJob(store).quarantine
    assert len(quarantine.batches()) == arrivals.REPLAY_BATCHES
    assert_matches_sql(
        quarantine.read().drop("batch_id"),
        "FROM site_events WHERE event_time IS NULL",
        awkward_dir,
    )


@pytest.mark.parametrize("task_rows", [20, 1_000])
def test_deduplicates_across_batches_with_one_state_row_per_hour(
    spark, store, tmp_path, configure, task_rows
):
    configure({TASK_ROWS_SETTING: task_rows})
    events = [
        (f"v{n}" if n else None, None, 1, VIEW, at(10 + n % 2, n), at(12, 0))
        for n in range(60)
    ]
    (tmp_path / "landing").mkdir()
    for file_index, batch in enumerate([events[:25] * 2, events[25:50], events]):
        shops.write_table(
            tmp_path / "landing" / f"{file_index}.parquet", "events", batch
        )
        os.utime(
            tmp_path / "landing" / f"{file_index}.parquet", (1e9, 1e9 + file_index)
        )
    job = jobs.EventDeduplicationJob(store)
    query = job.start(
        arrivals.read_event_stream(spark, str(tmp_path / "landing"), files_per_batch=1)
    )
    query.awaitTermination()
    assert_rows_equal(job.result(), [event[:5] for event in events])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_state_store_defaults_to_rocksdb_without_changing_session_config(
    spark, store, shop, small_dir, configure
):
    configure(STATE_SETTINGS)
    for key in STATE_SETTINGS:
        spark.conf.unset(key)
    job = jobs.HourlyTrafficJob(store, shop)
    query = job.start(
        arrivals.replay_events(
            shops.table_path(small_dir, "events"), job.store, batches=1
        )
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
