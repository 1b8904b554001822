"""Incrementally update the visit table, handling arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, quarter, year
from pyspark.sql.types import StructType

from shoptrail.analytics import visits
from shoptrail.model import INTEGER, Clickstream, build_schema
from shoptrail.sources.tables import Store
from shoptrail.streaming.jobs import KeyedJob
from shoptrail.streaming.state import MAX_STEPS, KeyedBatch

VISIT_TABLE_SCHEMA = StructType(
    [*visits.VISIT_SUMMARY_SCHEMA, *build_schema(batches=INTEGER)]
)


class IncrementalVisits(KeyedJob):
    """Incrementally upsert visits from event files. `batches` counts the arrival quarters contributing to each row.

    Progress is tracked by processed file, so new files are picked up regardless of `received_at`. Events
    are merged by arrival quarter, oldest first, and each quarter recomputes only the visits it affects.
    """

    name = "visit_summary_incremental"
    key = ("visit_id",)

    def __init__(self, store: Store, shop: Clickstream):
        super().__init__(store)
        self._shop = shop
        self._parts = self.store.log("visit_parts")
        self.table = self.store.keyed("visit", VISIT_TABLE_SCHEMA, visits.VISIT_KEY)

    def _step(self) -> Column:
        return coalesce(4 * year("received_at") + quarter("received_at"), lit(0))

    def apply(self, batch: KeyedBatch) -> None:
        new_parts = visits.visit_parts(self._shop.replace(events=batch.events))
        new_parts = new_parts.withColumn("quarter", lit(batch.number % MAX_STEPS))
        parts = batch.store_state(
            self._parts,
            new_parts.unionByName(batch.earlier_state(self._parts, new_parts)),
        )
        quarters = (
            parts.select(*visits.VISIT_KEY, "quarter")
            .distinct()
            .withColumn("batches", lit(1))
        )
        parts_with_counts = parts.unionByName(quarters, allowMissingColumns=True)
        merged = visits.merge_visit_parts(
            parts_with_counts, visits.plan_large_cart_slices(parts), ["batches"]
        )
        self.table.upsert(
            batch.number, visits.with_campaign(merged, self._shop.campaigns)
        )

    def result(self) -> DataFrame:
        return self.table.read()
