"""Date-partitioned event log that stores each new event exactly once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.model import DATE, EVENT_COLUMNS, EVENT_SCHEMA, TEXT, build_schema
from shoptrail.operators.relational import filter_by_keys, union_all
from shoptrail.operators.spreading import repartition_by_time, estimate_partitions
from shoptrail.sources.tables import Store

EVENT_LOG = "event_log"
LOG_SCHEMA = StructType([*EVENT_SCHEMA, *build_schema(delivery=TEXT, event_date=DATE)])
# The initial load skips a full shuffle if output files average at least this many rows and few passes are needed.
_LEAST_FILE_ROWS = 16_000
_ROWS_PER_PASS = 2_500_000
_MAX_PASSES = 8


def _with_delivery_and_date(
    events: DataFrame, delivery: str | None = None
) -> DataFrame:
    return events.withColumns(
        {"delivery": lit(delivery).cast(TEXT), "event_date": to_date("event_time")}
    )


def _repartition_late_events(rows: DataFrame) -> DataFrame | None:
    """Sort rows for a date-partitioned write, shuffling only late events.

    Partitions too large to sort at once are read in several passes, each covering a subset of the
    dates. Sorting keeps a visit's events adjacent, which improves compression. Returns None if there
    are no on-time events, the output files would be too small, or too many passes would be needed.
    """
    is_late = ~col("event_date").eqNullSafe(to_date("received_at"))
    is_late = is_late if "received_at" in rows.columns else lit(False)
    late_df, on_time_df = (
        rows.filter(condition).select(*LOG_SCHEMA.names)
        for condition in (is_late, ~is_late)
    )
    file_stats = on_time_df.groupBy(
        spark_partition_id().alias("partition"), "event_date"
    ).count()
    partition_stats = file_stats.groupBy("partition").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    avg_file_rows, max_partition_rows = partition_stats.agg(
        F.sum("rows") / F.sum("files"), F.max("rows")
    ).first()
    if (
        not max_partition_rows
        or avg_file_rows < _LEAST_FILE_ROWS
        or max_partition_rows > _MAX_PASSES * _ROWS_PER_PASS
    ):
        return None
    num_passes = ceil(max_partition_rows / _ROWS_PER_PASS)
    pass_index = coalesce(pmod(unix_date("event_date"), lit(num_passes)), lit(0))
    parts = [
        late_df.hint("rebalance", "event_date"),
        *(on_time_df.filter(pass_index == i) for i in range(num_passes)),
    ]
    return union_all(parts).sortWithinPartitions("event_date", "cookie_id", "visit_id")


def _find_new_events(
    incoming_df: DataFrame, existing_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the distinct events in `incoming_df` that are not in `existing_df`, using null-safe equality."""
    combined_df = incoming_df.unionByName(
        existing_df.select(*EVENT_COLUMNS, lit(True).alias("held")),
        allowMissingColumns=True,
    )
    grouped = repartition_by_time(combined_df, num_partitions).groupBy(*EVENT_COLUMNS)
    return grouped.agg(count("held").alias("copies")).filter(col("copies") == 0)


class EventLog:
    """Append-only log of events, each with its `event_date` and the name of its source `delivery`."""

    def __init__(self, store: Store, name: str = EVENT_LOG):
        self._batches = store.log(name, LOG_SCHEMA, partition_by="event_date")

    def append(
        self,
        batch_id: int,
        events: DataFrame,
        delivery: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Append events that are known to be new as batch `batch_id`, unless that batch already exists."""
        self._batches.append(
            batch_id, _with_delivery_and_date(events, delivery), rebalance=rebalance
        )

    def start_from(self, events: DataFrame) -> None:
        """Bootstrap the log from existing events, keeping duplicates. No-op if it already has a batch."""
        if self._batches.batches():
            return
        sorted_df = _repartition_late_events(_with_delivery_and_date(events))
        if sorted_df is None:
            self.append(0, events)
        else:
            self._batches.append(0, sorted_df, rebalance=False)

    def append_new(self, events: DataFrame, delivery: str | None = None) -> None:
        """Append the distinct events that are not yet in the log, using null-safe equality.

        Duplicates share a date, so only the date partitions of the incoming events are read.
        """
        dates = [
            row[0] for row in events.select(to_date("event_time")).distinct().collect()
        ]
        incoming_df = events.select(*EVENT_COLUMNS)
        # Pre-filter the log to the incoming events so that a small delivery does not shuffle unrelated rows.
        # Hash collisions are harmless because full rows are compared afterwards.
        event_hash = xxhash64(*EVENT_COLUMNS).alias("event_hash")
        # The planner underestimates such a narrow projection and would broadcast it even for a large delivery.
        hashes_df = (
            incoming_df.hint("merge")
            if estimate_partitions(incoming_df)
            else incoming_df
        ).select(event_hash)
        existing_df = filter_by_keys(
            self._batches.read_dates(dates).select("*", event_hash),
            hashes_df,
            ["event_hash"],
        )
        self.append(
            max(self._batches.batches(), default=-1) + 1,
            _find_new_events(incoming_df, existing_df),
            delivery,
        )

    def append_unseen(
        self, batch_id: int, events: DataFrame, partitions: Collection[tuple[int, date]]
    ) -> None:
        """Append the distinct events not yet in the log as batch `batch_id`. `event_time` must not be null.

        `partitions` must include every (batch ID, date) that may hold a duplicate; no other batch is listed.
        """
        incoming_df = events.select(*EVENT_COLUMNS)
        existing_df = self._batches.read_dates(
            {day for _, day in partitions}, {batch for batch, _ in partitions}
        )
        if partitions and estimate_partitions(incoming_df) is None:
            # If the batch fits in one task, compare it only against stored events with matching timestamps.
            existing_df = existing_df.join(
                broadcast(incoming_df.select("event_time")), "event_time", "left_semi"
            )
        num_partitions = estimate_partitions(incoming_df, existing_df)
        # Each time range spans few dates, so rows repartitioned by time need no further shuffle on write.
        self.append(
            batch_id,
            _find_new_events(incoming_df, existing_df, num_partitions),
            rebalance=num_partitions is None,
        )

    def read(self) -> DataFrame:
        """Read all stored events."""
        return self._batches.read().select(*LOG_SCHEMA.names)
