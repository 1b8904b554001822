"""Load CSV feeds into typed tables and quarantine invalid lines."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.model import DATE, Clickstream
from shoptrail.operators.relational import union_all
from shoptrail.session import run_concurrently
from shoptrail.sources.csv_files import validate_files
from shoptrail.sources.csv_lines import FEED_SCHEMAS, ValidatedLines, check_lines
from shoptrail.sources.tables import Store

logger = logging.getLogger(__name__)

# Maps each table of raw CSV lines to the feeds it contains.
_LINE_TABLES = {
    "csv_lines": ("events", "users"),
    "lookup_csv_lines": ("event_types", "pages", "campaigns"),
}
_MAX_NAMES_IN_MESSAGE = 10


class RowReconciliationError(RuntimeError):
    """Raised when a job's written and rejected row counts don't reconcile with its input row count."""


def get_delivered_lines(shop: Clickstream, *feeds: str) -> DataFrame:
    """Return the raw CSV lines for the given feeds, or for all feeds if none are given."""
    selected = {
        table: [f for f in available if f in feeds or not feeds]
        for table, available in _LINE_TABLES.items()
    }
    return union_all(
        shop.table(table).filter(col("feed").isin(names))
        for table, names in selected.items()
        if names
    )


def warn_on_header_mismatch(file_report: DataFrame) -> None:
    """Log a warning if a stored file report lists files whose header differs from the declared schema."""
    files = (
        file_report.filter(~col("header_ok"))
        .select("file_name")
        .take(_MAX_NAMES_IN_MESSAGE)
    )
    if files:
        names = ", ".join(row.file_name for row in files)
        logger.warning(
            "Unexpected header in %s; the file report lists all such files", names
        )


def store_rejected(checked: ValidatedLines, store: Store) -> DataFrame:
    """Overwrite the feed's quarantine table with its rejected lines."""
    return store.table(f"{checked.feed}_quarantine").replace(checked.rejected())


def load_feed(
    input_dir: str, feed: str, store: Store, *, by_date: bool = False
) -> DataFrame:
    """Overwrite the `<feed>` table with the CSV files in `<input_dir>/<feed>`, and return it.

    Invalid lines are written to `<feed>_quarantine`. `<feed>_file_report` records each file's line count
    and flags headers that differ from the schema; those files are still parsed by column position.
    `by_date` partitions events by `event_date`.
    """
    validated = validate_files(store.spark, input_dir, feed)
    accepted = validated.accepted()
    if by_date:
        accepted = accepted.withColumn("event_date", col("event_time").cast(DATE))
    table = store.table(
        feed, accepted.schema, partition_by="event_date" if by_date else None
    )
    write_jobs = [
        partial(table.replace, accepted),
        partial(store_rejected, validated, store),
        lambda: warn_on_header_mismatch(
            store.table(f"{feed}_file_report").replace(validated.file_report())
        ),
    ]
    return run_concurrently(store.spark, write_jobs)[0]


def quarantine_delivery(lines: DataFrame, store: Store) -> DataFrame:
    """Write all rejected lines to the quarantine table, partitioned by feed, and return that table.

    Raises `RowReconciliationError` unless each file's accepted, ignored and quarantined lines sum to its line count.
    """
    validated = run_concurrently(
        store.spark, (partial(check_lines, lines, feed) for feed in FEED_SCHEMAS)
    )
    quarantine = store.table("csv_quarantine", partition_by="feed").replace(
        union_all(f.rejected() for f in validated)
    )

    reports = union_all(feed.file_report() for feed in validated)
    signed_counts = union_all(
        [
            lines.select("file_name", lit(1).alias("lines")),
            quarantine.select("file_name", lit(-1).alias("lines")),
            reports.select(
                "file_name", (-col("accepted") - col("ignored")).alias("lines")
            ),
        ]
    )
    count_diffs = signed_counts.groupBy("file_name").agg(F.sum("lines").alias("lines"))
    mismatches = count_diffs.filter(col("lines") != 0).take(_MAX_NAMES_IN_MESSAGE)
    if mismatches:
        raise RowReconciliationError(
            ", ".join(f"{row.lines} lines of {row.file_name}" for row in mismatches)
        )
    return quarantine
