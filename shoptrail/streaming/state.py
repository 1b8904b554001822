"""State management for streams that accept arbitrarily late events, with cost scaling by batch size, not history.

A key's state can be too large for a single state row: one bot session may contain a third of the log. State
is therefore stored in a table, where each batch writes a full snapshot for the keys it touches. Spark's
state store only tracks which batches each key appeared in. The next batch uses that index to locate the few
directories holding the latest state for its keys, so no other directory is read or listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    unix_millis,
)
from pyspark.sql.types import StructType

from shoptrail.functions.events import sum_columns
from shoptrail.operators.relational import filter_by_keys
from shoptrail.session import STATE_SETTINGS
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import BATCH_ID_COLUMN, BatchLog, Store

# A micro-batch may be applied in several steps, numbered from 0 to MAX_STEPS - 1.
MAX_STEPS = 100_000
_ARRIVALS_COLUMN = "arrived_in"
_start_lock = Lock()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep state on disk instead of the heap for streams started in this context, unless the session overrides it."""
    with _start_lock:
        unset_configs = [
            name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_configs:
            spark.conf.set(name, STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_configs:
                spark.conf.unset(name)


def batch_number(step: Column) -> Column:
    """Return an increasing batch ID for a stream. Spark logs each batch's start time, so retries get the same ID."""
    return unix_millis(current_timestamp()) * MAX_STEPS + step


def with_key_arrivals(
    events_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union a stream's events with one row per key listing every batch it has appeared in. Use in update mode.

    Both input streams must have a `batch_id` column generated by `batch_number`.
    """
    arrivals_df = keys_df.groupBy(*key).agg(
        collect_set(BATCH_ID_COLUMN).alias(_ARRIVALS_COLUMN)
    )
    return events_df.unionByName(
        arrivals_df.withColumn(BATCH_ID_COLUMN, array_max(_ARRIVALS_COLUMN)),
        allowMissingColumns=True,
    )


class KeyedBatch(NamedTuple):
    """A batch's events and its distinct keys, each with the previous `batch_id` it appeared in (null if new).

    `arrivals` has one row per key for every earlier `batch_id` it appeared in.
    """

    number: int
    events: DataFrame
    keys: DataFrame
    arrivals: DataFrame

    def new_keys(self) -> DataFrame:
        """Return the keys first seen in this batch."""
        return self.keys.filter(col(BATCH_ID_COLUMN).isNull()).drop(BATCH_ID_COLUMN)

    def earlier_state(self, state_log: BatchLog, template_df: DataFrame) -> DataFrame:
        """Return the latest state in `state_log` for this batch's keys, with the columns of `template_df`."""
        previous_batch_ids = [
            row[0]
            for row in self.keys.select(BATCH_ID_COLUMN).dropna().distinct().collect()
        ]
        if not previous_batch_ids:
            return template_df.limit(0)
        latest_df = filter_by_keys(
            state_log.read_batches(*previous_batch_ids), self.keys, self.keys.columns
        )
        return materialize(latest_df.select(*template_df.columns))

    def store_state(self, state_log: BatchLog, state_df: DataFrame) -> DataFrame:
        """Write a full state snapshot for this batch's keys, and return it read back from storage."""
        state_log.append(self.number, state_df)
        return state_log.read_batches(self.number).drop(BATCH_ID_COLUMN)


def iter_keyed_batches(
    spark: SparkSession, micro_batch_df: DataFrame, key: Sequence[str]
) -> Iterator[KeyedBatch]:
    """Yield a `KeyedBatch` for each step of a `with_key_arrivals` micro-batch, in order."""
    df = materialize(micro_batch_df, spark)
    batch_ids = sorted(
        row[0] for row in df.select(BATCH_ID_COLUMN).distinct().collect()
    )
    if len({batch_id // MAX_STEPS for batch_id in batch_ids}) > 1:
        raise RuntimeError(
            "the clock was set back: this batch started before one that is stored already"
        )
    for batch_id in batch_ids:
        earlier_batch_ids = F.filter(
            _ARRIVALS_COLUMN, lambda arrival_id: arrival_id < batch_id
        )
        events_df = df.filter(
            col(_ARRIVALS_COLUMN).isNull() & (col(BATCH_ID_COLUMN) == batch_id)
        ).drop(_ARRIVALS_COLUMN, BATCH_ID_COLUMN)
        key_history_df = df.filter(array_contains(_ARRIVALS_COLUMN, batch_id))
        keys_df, arrivals_df = (
            key_history_df.select(
                *key, array_fn(earlier_batch_ids).alias(BATCH_ID_COLUMN)
            )
            for array_fn in (array_max, explode)
        )
        yield KeyedBatch(batch_id, events_df, keys_df, arrivals_df)


class RunningTotals:
    """Running counts per low-cardinality `key`, such as product or hour. The table records the last applied `batch_id`."""

    def __init__(self, store: Store, name: str, schema: StructType, key: str):
        self._schema, self._key = schema, key
        self._table = store.table(
            name, StructType(list(schema)).add(BATCH_ID_COLUMN, "long")
        )

    def add(self, batch_id: int, changes_df: DataFrame) -> None:
        """Add a batch's changes unless already applied. Counts missing from `changes_df` are left unchanged."""
        if (
            self._table.exists()
            and not self._table.read()
            .filter(col(BATCH_ID_COLUMN) == batch_id)
            .isEmpty()
        ):
            return
        count_columns = [name for name in self._schema.names if name != self._key]
        totals_df = (
            self.read()
            .unionByName(changes_df, allowMissingColumns=True)
            .groupBy(self._key)
            .agg(*sum_columns(*count_columns))
        )
        self._table.replace(totals_df.withColumn(BATCH_ID_COLUMN, lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the current counts."""
        if not self._table.exists():
            return self._table.spark.read.schema(self._schema).parquet()
        return self._table.read().drop(BATCH_ID_COLUMN)
