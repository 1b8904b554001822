"""Streaming jobs. Each keeps its checkpoint, state and output in its own subdirectory of a store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.analytics import campaigns, carts, funnel, visits
from shoptrail.analytics.facts import not_null, with_event_name
from shoptrail.functions.events import count_events_by_name
from shoptrail.functions.times import seconds_interval, hour_start, timestamp_literal
from shoptrail.model import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    INTEGER,
    PAGE_VIEW,
    PURCHASE,
    TEXT,
    TIME,
    Clickstream,
    build_schema,
)
from shoptrail.operators.temporal import SLOT_COLUMN
from shoptrail.plans.loading import warn_on_header_mismatch
from shoptrail.session import run_concurrently
from shoptrail.sources.csv_files import validate_file_lines
from shoptrail.sources.csv_lines import QUARANTINE_SCHEMA
from shoptrail.sources.event_log import EventLog
from shoptrail.sources.folders import short_lived_scratch
from shoptrail.sources.tables import BATCH_ID_COLUMN, Store
from shoptrail.streaming.state import (
    KeyedBatch,
    RunningTotals,
    batch_number,
    iter_keyed_batches,
    state_on_disk,
    with_key_arrivals,
)


class StreamJob(ABC):
    """Base class for jobs that write a stream to tables and resume from their checkpoint on restart."""

    name: str

    def __init__(self, store: Store):
        self.store = Store(store.spark, store.path(self.name))

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables. Safe to call while the job runs, or from another application."""

    def _for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.store.spark):
                process_batch(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_with_cleanup)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or with `availableNow` if omitted."""
        writer = self._writer(stream).option(
            "checkpointLocation", self.store.path("progress")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class KeyedJob(StreamJob):
    """Base class for stateful jobs that merge each batch into their tables and track when each `key` was last seen."""

    key: Sequence[str]
    # Whether key cardinality grows with traffic, in which case state is kept on disk.
    many_keys = True

    def _step(self) -> Column:
        """Return the expression that splits a micro-batch into sub-batches, which are applied in order."""
        return lit(0)

    def _keys(self, events: DataFrame) -> DataFrame:
        """Return the stream with the key columns and at least one row per key whose state an event may change."""
        return events

    def _needed(self, events: DataFrame) -> DataFrame:
        """Return the events that `apply` needs in addition to the keys."""
        return events

    @abstractmethod
    def apply(self, batch: KeyedBatch) -> None:
        """Merge one batch idempotently: retrying after an interruption completes it without creating duplicates."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_micro_batch(micro_batch: DataFrame, _: int) -> None:
            for batch in iter_keyed_batches(self.store.spark, micro_batch, self.key):
                self.apply(batch._replace(events=batch.events.select(*stream.columns)))

        events = stream.withColumn(BATCH_ID_COLUMN, batch_number(self._step()))
        tracked_df = with_key_arrivals(
            self._needed(events), self._keys(events), self.key
        )
        return self._for_each_batch(tracked_df, process_micro_batch).outputMode(
            "update"
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with state_on_disk(stream.sparkSession) if self.many_keys else nullcontext():
            return super().start(stream, every)


class EventEnrichmentJob(StreamJob):
    """Enrich incoming events with their type, page, user and campaign. This job is stateless."""

    name = "final_raw_data_stream"

    def __init__(self, store: Store, clickstream: Clickstream):
        super().__init__(store)
        self._shop = clickstream
        self._schema = None

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        enriched_df = visits.wide_events(self._shop.replace(events=stream))
        self._schema = enriched_df.schema
        return enriched_df.writeStream.format("parquet").option(
            "path", self.store.path("events")
        )

    def result(self) -> DataFrame:
        reader = self.store.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            self.store.path("events")
        )


class CsvIngestJob(StreamJob):
    """Ingest event files from a `csv_files.read_lines` stream, quarantining invalid lines."""

    name = "csv_ingest"

    def __init__(self, store: Store):
        super().__init__(store)
        self.events = self.store.log(
            "events", StructType([*EVENT_SCHEMA, *build_schema(file_name=TEXT)])
        )
        self.quarantine = self.store.log("quarantine", QUARANTINE_SCHEMA)
        self.file_report = self.store.log("file_report")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(stream, self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_file_lines(batch_df, "events")

        def write_file_report() -> None:
            self.file_report.append(batch_id, validated.file_report())
            warn_on_header_mismatch(self.file_report.read_batches(batch_id))

        write_events = partial(
            self.events.append, batch_id, validated.accepted("file_name")
        )
        write_quarantine = partial(
            self.quarantine.append, batch_id, validated.rejected()
        )
        run_concurrently(
            self.store.spark, [write_events, write_quarantine, write_file_report]
        )

    def result(self) -> DataFrame:
        """Return each file's accepted and rejected line counts and its first and last event time."""
        lines = self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count_if(col("reason").isNull()).alias("accepted"),
            count("reason").alias("rejected"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )


class EventDeduplicationJob(KeyedJob):
    """Deduplicate events, however late a duplicate arrives. Events with a null `event_time` are quarantined.

    Events are deduplicated against the stored log itself. Duplicates fall in the same hour, so Spark's
    state store holds one row per hour, recording which batches to search.
    """

    name = "distinct_events"
    key = ("hour_start",)
    many_keys = False

    def __init__(self, store: Store):
        super().__init__(store)
        self.log = EventLog(self.store)
        self.quarantine = self.store.log("quarantine")

    def _keys(self, events: DataFrame) -> DataFrame:
        return events.filter(not_null("event_time")).withColumn(
            "hour_start", hour_start("event_time")
        )

    def apply(self, batch: KeyedBatch) -> None:
        partitions = (
            batch.arrivals.select(BATCH_ID_COLUMN, to_date("hour_start"))
            .distinct()
            .collect()
        )
        has_event_time = not_null("event_time")
        write_events = partial(
            self.log.append_unseen,
            batch.number,
            batch.events.filter(has_event_time),
            partitions,
        )
        write_quarantine = partial(
            self.quarantine.append, batch.number, batch.events.filter(~has_event_time)
        )
        run_concurrently(self.store.spark, [write_events, write_quarantine])

    def result(self) -> DataFrame:
        return self.log.read().select(*EVENT_COLUMNS)


class HourlyTrafficJob(KeyedJob):
    """Count events and exact distinct visits per hour. A late event updates only the hour it belongs to."""

    name = "hourly_traffic"
    key = ("hour_start", "visit_id")
    _KINDS = {
        "page_views": PAGE_VIEW,
        "cart_adds": ADD_TO_CART,
        "purchases": PURCHASE,
        "impressions": AD_IMPRESSION,
        "ad_clicks": AD_CLICK,
    }
    _COUNTS = ("event_count", "visits", *_KINDS)

    def __init__(self, store: Store, clickstream: Clickstream):
        super().__init__(store)
        self._shop = clickstream
        schema = build_schema(hour_start=TIME, **dict.fromkeys(self._COUNTS, INTEGER))
        self.hours = RunningTotals(self.store, "hours", schema, "hour_start")

    def _needed(self, events: DataFrame) -> DataFrame:
        return events.filter(not_null("event_time"))

    def _keys(self, events: DataFrame) -> DataFrame:
        return events.filter(not_null("visit_id", "event_time")).withColumn(
            "hour_start", hour_start("event_time")
        )

    def apply(self, batch: KeyedBatch) -> None:
        by_hour = with_event_name(batch.events, self._shop).groupBy(
            hour_start("event_time").alias("hour_start")
        )
        event_counts = by_hour.agg(
            count("*").alias("event_count"), *count_events_by_name(**self._KINDS)
        )
        new_visits = batch.new_keys().select("hour_start", lit(1).alias("visits"))
        self.hours.add(
            batch.number, event_counts.unionByName(new_visits, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class ProductFunnelJob(KeyedJob):
    """Update the product funnel incrementally. Each batch retracts and recomputes the counts for its visits."""

    name = "product_funnel"
    key = ("visit_id",)

    def __init__(self, store: Store, clickstream: Clickstream):
        super().__init__(store)
        self._shop = clickstream
        self._lines = self.store.log("lines")
        self.products = RunningTotals(
            self.store, "products", funnel.PRODUCT_SUMMARY_SCHEMA, "page_name"
        )

    def _keys(self, events: DataFrame) -> DataFrame:
        # The funnel groups most events under a null `visit_id`, so emit that key too.
        return events.withColumn("visit_id", explode(array("visit_id", lit(None))))

    def apply(self, batch: KeyedBatch) -> None:
        incoming_df = funnel.funnel_lines(self._shop.replace(events=batch.events))
        previous_df = batch.earlier_state(self._lines, incoming_df)
        updated_df = batch.store_state(
            self._lines, funnel.merge_lines(incoming_df.unionByName(previous_df))
        )
        signed_df = updated_df.withColumn("sign", lit(1)).unionByName(
            previous_df.withColumn("sign", lit(-1))
        )
        summary_df = funnel.summarize_lines(signed_df, "page_name", apart=["sign"])
        self.products.add(
            batch.number,
            summary_df.withColumns(
                {c: col(c) * col("sign") for c in funnel.FUNNEL_COUNTS}
            ),
        )

    def result(self) -> DataFrame:
        return self.products.read()


class AbandonedCartsJob(KeyedJob):
    """Track carts abandoned without a purchase, retracting those invalidated by a later event."""

    name = "abandoned_carts"
    key = ("visit_id",)

    def __init__(self, store: Store, clickstream: Clickstream):
        super().__init__(store)
        self._shop = clickstream
        self._activity = self.store.log("activity")
        self.carts = self.store.keyed("cart", carts.ABANDONED_CART_SCHEMA, ["visit_id"])

    def apply(self, batch: KeyedBatch) -> None:
        incoming_df = carts.cart_activity(self._shop.replace(events=batch.events))
        previous_df = batch.earlier_state(self._activity, incoming_df)
        updated_df = batch.store_state(
            self._activity, incoming_df.unionByName(previous_df)
        )
        self.carts.upsert(
            batch.number,
            carts.abandoned_carts(updated_df),
            withdraw=previous_df.filter(not_null("added_product")),
        )

    def result(self) -> DataFrame:
        """Return all abandoned carts, as if the stream had ended."""
        return self.carts.read()

    def due(self, now: datetime) -> DataFrame:
        """Return the carts due for a reminder: those whose inactivity timeout has expired by `now`, in event time."""
        inactivity_cutoff = timestamp_literal(now) - seconds_interval(
            carts.CART_INACTIVITY_SECONDS
        )
        return self.result().filter(col("burst_end") < inactivity_cutoff)


class ImpressionClicksJob(KeyedJob):
    """Match ad clicks to impressions in any arrival order. A late click fills in its impression's null `click_time`."""

    name = "impression_clicks"
    key = campaigns.AD_JOIN_KEY

    def __init__(self, store: Store, clickstream: Clickstream):
        super().__init__(store)
        self._shop = clickstream
        self._ads = self.store.log("ads")
        schema = build_schema(
            visit_id=TEXT,
            page_id=INTEGER,
            **{SLOT_COLUMN: INTEGER},
            impression_time=TIME,
            click_time=TIME,
        )
        self.matches = self.store.keyed("match", schema, self.key)

    def _keys(self, events: DataFrame) -> DataFrame:
        return campaigns.bucket_ad_events(self._shop.replace(events=events))

    def apply(self, batch: KeyedBatch) -> None:
        incoming_df = campaigns.distinct_ad_events(
            self._shop.replace(events=batch.events)
        )
        ad_events = batch.store_state(
            self._ads,
            incoming_df.unionByName(batch.earlier_state(self._ads, incoming_df)),
        )
        self.matches.upsert(
            batch.number, campaigns.match_impressions_to_clicks(ad_events)
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop(SLOT_COLUMN)
