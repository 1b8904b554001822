"""Run each streaming job over a replay of a data directory. `sql/` defines their final results in plain SQL.

Checkpoints and tables are written to `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. When rerun with the same `output_dir`, a job resumes from its checkpoint
and processes any new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.inputs import find_table, open_clickstream
from shoptrail.sources.tables import Store
from shoptrail.streaming import jobs
from shoptrail.streaming.arrivals import replay_csv_files, replay_events


def _replay_log(job: jobs.StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        replay_events(find_table(job.store.spark, data_dir, "events"), job.store)
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each event file exactly once as it lands, quarantining invalid lines."""
    job = jobs.CsvIngestJob(Store(spark, output_dir))
    return job.catch_up(
        replay_csv_files(
            open_clickstream(spark, data_dir).table("csv_lines"), "events", job.store
        )
    )


def stream_final_raw_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming events with their type, page, user and campaign."""
    return _replay_log(
        jobs.EventEnrichmentJob(
            Store(spark, output_dir), open_clickstream(spark, data_dir)
        ),
        data_dir,
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming events, including those redelivered days later."""
    return _replay_log(jobs.EventDeduplicationJob(Store(spark, output_dir)), data_dir)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly visit and event counts, updating them when late events arrive."""
    return _replay_log(
        jobs.HourlyTrafficJob(
            Store(spark, output_dir), open_clickstream(spark, data_dir)
        ),
        data_dir,
    )


def stream_product_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the product funnel, reclassifying abandoned products as purchased when the purchase arrives."""
    return _replay_log(
        jobs.ProductFunnelJob(
            Store(spark, output_dir), open_clickstream(spark, data_dir)
        ),
        data_dir,
    )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track carts from visits that were inactive for 30 minutes without a purchase."""
    return _replay_log(
        jobs.AbandonedCartsJob(
            Store(spark, output_dir), open_clickstream(spark, data_dir)
        ),
        data_dir,
    )


def stream_impression_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match ad clicks to impressions as they arrive, keeping impressions with no click."""
    return _replay_log(
        jobs.ImpressionClicksJob(
            Store(spark, output_dir), open_clickstream(spark, data_dir)
        ),
        data_dir,
    )
