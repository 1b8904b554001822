"""Streaming file sources over a landing directory, and replays of stored data through them for backfills.

A replay copies its input into a landing directory in the job's store, which remains the source for the
job's lifetime. Each call copies only the data added to the input since the previous call.
"""

from __future__ import annotations

from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, unix_millis
from pyspark.sql.streaming import DataStreamReader

from shoptrail.model import SCHEMAS
from shoptrail.sources import folders
from shoptrail.sources.csv_files import read_lines, unpack_feed
from shoptrail.sources.tables import BATCH_ID_COLUMN, BatchLog, Store, Table

REPLAY_BATCHES = 3

_LINE_KEY = ["file_name", "line_no"]


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_event_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files anywhere under `landing_dir`, using the declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["events"])
        .parquet(landing_dir, recursiveFileLookup=True)
    )


def read_csv_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from CSV files anywhere under `landing_dir`."""
    return read_lines(_create_stream_reader(spark, files_per_batch), landing_dir)


def _files_per_batch(df: DataFrame, batches: int) -> int:
    return max(1, ceil(len(df.inputFiles()) / batches))


def _find_pending_events(
    source_files: set[tuple], landing_log: BatchLog, manifest: Table
) -> DataFrame | None:
    """Return the events in `source_files` not yet in `landing_log`, or None if the manifest shows no new files.

    If the files in the manifest are unchanged, only new files are read. If the source was rewritten,
    or an interrupted run left the manifest stale, fall back to a row-level comparison.
    """
    reader = landing_log.spark.read.schema(SCHEMAS["events"])
    is_current = col(BATCH_ID_COLUMN) == len(landing_log.batches()) - 1
    processed_files = (
        manifest.read().filter(is_current).drop(BATCH_ID_COLUMN).collect()
        if manifest.exists()
        else []
    )
    if processed_files and source_files.issuperset(processed_files):
        new_paths = sorted(
            path for path, *_ in source_files.difference(processed_files)
        )
        return reader.parquet(*new_paths) if new_paths else None
    events = reader.parquet(*sorted(path for path, *_ in source_files))
    return (
        events.exceptAll(landing_log.read().drop(BATCH_ID_COLUMN))
        if landing_log.batches()
        else events
    )


def land_events(path: str, store: Store, min_files: int = 1) -> BatchLog:
    """Copy new events from a stored log into the store's landing table, targeting at least `min_files` files."""
    landing_log = store.log("landed_events", SCHEMAS["events"])
    manifest = store.table("landed_files")
    listing = store.spark.read.format("binaryFile").load(path)
    escaped_path = regexp_replace("path", r"([\\*?\[\]{}])", r"\\$1").alias("path")
    listing = listing.select(
        escaped_path, "length", unix_millis("modificationTime").alias("modified")
    ).toArrow()
    events = _find_pending_events(
        {tuple(file.values()) for file in listing.to_pylist()}, landing_log, manifest
    )
    if events is not None:
        batch_id = len(landing_log.batches())
        landing_log.append(
            batch_id, events, rows_per_file=ceil(events.count() / min_files)
        )
        manifest.replace(
            store.spark.createDataFrame(listing)
            .withColumn(BATCH_ID_COLUMN, lit(batch_id))
            .coalesce(1)
        )
    return landing_log


def replay_events(path: str, store: Store, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored log as a stream, splitting its latest increment into about `batches` micro-batches."""
    landing_log = land_events(
        path, store, batches * store.spark.sparkContext.defaultParallelism
    )
    return read_event_stream(
        store.spark,
        landing_log.path,
        _files_per_batch(landing_log.read_batches(landing_log.batches()[-1]), batches),
    )


def replay_csv_files(
    lines: DataFrame, feed: str, store: Store, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay one feed from `lines` as a stream of CSV files. Lines added to a file later land as a separate file."""
    spark = store.spark
    landing_dir = store.path(f"landed_{feed}_files")
    feed_lines = lines.filter(col("feed") == feed)
    write_ahead_log = store.log(
        f"landed_{feed}_lines", feed_lines.select(*_LINE_KEY).schema
    )
    new_keys = feed_lines.select(*_LINE_KEY).join(
        write_ahead_log.read(), _LINE_KEY, "left_anti"
    )
    if not write_ahead_log.batches() or not new_keys.isEmpty():
        write_ahead_log.append(len(write_ahead_log.batches()), new_keys)

    # Line keys are logged before unpacking, so this also recovers from an interruption between the two steps.
    for batch_id in sorted(
        {*write_ahead_log.batches()}
        - {*map(int, folders.list_names(spark, landing_dir))}
    ):
        keys = write_ahead_log.read_batches(batch_id).drop(BATCH_ID_COLUMN)
        with_headers = feed_lines.join(
            keys.union(keys.select("file_name", lit(1))).distinct(),
            _LINE_KEY,
            "left_semi",
        )
        staging_dir = store.path(f"_unpacking/{uuid4().hex}")
        unpack_feed(with_headers, feed, staging_dir)
        folders.move(spark, staging_dir, f"{landing_dir}/{batch_id}")
    latest_df = read_lines(spark.read, f"{landing_dir}/{write_ahead_log.batches()[-1]}")
    return read_csv_stream(spark, landing_dir, _files_per_batch(latest_df, batches))
