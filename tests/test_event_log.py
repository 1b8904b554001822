"""Tests that the event log stores all rows with minimal shuffling."""

import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from shoptrail.model import EVENT_COLUMNS, SCHEMAS
from shoptrail.operators.spreading import TASK_ROWS_SETTING
from shoptrail.sources import event_log
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import BatchLog
from tests.comparing import to_row_multiset

TIMES = [datetime(2024, 3, 8) + timedelta(minutes=30 * n) for n in range(4 * 48)]
ON_TIME_EVENTS = [
    (f"v{n // 5}", f"c{n % 7}", 1, 1, time, time)
    for n, time in enumerate(TIMES)
    for _ in range(2)
]
LATE_EVENTS = [
    ("late", None, 2, 1, time, TIMES[-1])
    for time in (TIMES[0], TIMES[0], TIMES[50], None)
]


def materialize_events(spark, rows):
    return materialize(spark.createDataFrame(rows, SCHEMAS["events"]).coalesce(2))


def to_event_multiset(rows):
    return Counter(row[: len(EVENT_COLUMNS)] for row in rows)


@pytest.fixture
def writes(monkeypatch):
    """Record each appended batch and its `rebalance` flag, which requests a full shuffle by date."""
    calls, original_append = [], BatchLog.append

    def append_spy(self, batch_id, df, *, rebalance):
        calls.append((df, rebalance))
        original_append(self, batch_id, df, rebalance=rebalance)

    monkeypatch.setattr(BatchLog, "append", append_spy)
    monkeypatch.setitem(vars(event_log), "_LEAST_FILE_ROWS", 40)
    monkeypatch.setitem(vars(event_log), "_ROWS_PER_PASS", 80)
    return calls


@pytest.mark.parametrize(
    ("dropped", "shuffled"), [([], len(LATE_EVENTS)), (["received_at"], 0)]
)
def test_arrival_ordered_input_shuffles_only_late_events(
    spark, store, writes, capsys, dropped, shuffled
):
    log = event_log.EventLog(store)
    log.start_from(
        materialize_events(spark, ON_TIME_EVENTS + LATE_EVENTS).drop(*dropped)
    )
    assert to_row_multiset(log.read(), *EVENT_COLUMNS) == to_event_multiset(
        ON_TIME_EVENTS + LATE_EVENTS
    )

    ((batch_df, rebalance),) = writes
    batch_df.toArrow()
    batch_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert not rebalance and sum(map(int, shuffle_row_counts)) == shuffled


def test_unordered_input_writes_one_file_per_date(spark, store, writes):
    log = event_log.EventLog(store)
    log.start_from(materialize_events(spark, ON_TIME_EVENTS).repartition(8))
    assert to_row_multiset(log.read(), *EVENT_COLUMNS) == to_event_multiset(
        ON_TIME_EVENTS
    )
    assert len(list(Path(store.path(event_log.EVENT_LOG)).rglob("*.parquet"))) == 4


def test_large_batch_is_deduplicated_by_hash_without_broadcast(
    spark, store, writes, configure
):
    configure({TASK_ROWS_SETTING: 30})
    log = event_log.EventLog(store)
    existing_events = ON_TIME_EVENTS[:100] + LATE_EVENTS[-1:]
    log.start_from(materialize_events(spark, existing_events))
    log.append_new(materialize_events(spark, ON_TIME_EVENTS + LATE_EVENTS))
    assert to_row_multiset(log.read(), *EVENT_COLUMNS) == to_event_multiset(
        [*existing_events, *({*ON_TIME_EVENTS, *LATE_EVENTS} - {*existing_events})]
    )

    plan = writes[-1][0]._jdf.queryExecution().executedPlan().toString()
    assert (
        "Broadcast" not in plan
        and len(re.findall(r"Exchange hashpartitioning\(.*visit_id", plan)) == 1
    )
