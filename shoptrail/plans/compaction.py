"""Compact the small files left by repeated appends into a few files per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, xxhash64

from shoptrail.plans.loading import RowReconciliationError
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Table

ROWS_PER_FILE = 5_000_000


def get_partition_stats(table: Table) -> DataFrame:
    """Return the `row_count` and number of data `files` for each stored partition."""
    df = table.spark.read.schema(table.schema).parquet(table.path)
    return df.groupBy(table.partition_by).agg(
        count("*").alias("row_count"),
        count_distinct("_metadata.file_path").alias("files"),
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite each partition that has more files than its row count requires. The table must have a declared schema.

    Old files are removed only after the new ones are fully written and the row counts match. Other
    partitions are untouched, so compaction is idempotent and resumes where an interrupted run stopped.
    """
    table.restore_partitions()
    partition_col = table.partition_by
    stats = get_partition_stats(table).withColumn(
        "needed_files", ceil(col("row_count") / rows_per_file)
    )
    fragmented = materialize(stats.filter(col("files") > col("needed_files")))
    if fragmented.isEmpty():
        return

    def validate_row_counts(written: DataFrame) -> None:
        if (
            mismatch := fragmented.select(partition_col, "row_count")
            .exceptAll(written.groupBy(partition_col).count())
            .first()
        ):
            raise RowReconciliationError(
                f"{partition_col} {mismatch[0]} no longer has its {mismatch[1]} rows after rewriting"
            )

    df = table.spark.read.schema(table.schema).parquet(table.path)
    # Salt by source file and row index so that even duplicate rows spread evenly over a large partition's new files.
    df = df.withColumn(
        "place_hash", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    plan = fragmented.select(
        col(partition_col).alias("crowded_partition"), "needed_files"
    )
    df = df.join(plan, col(partition_col).eqNullSafe(col("crowded_partition")))
    repartitioned = df.repartition(
        col(partition_col), pmod("place_hash", "needed_files")
    )
    table.replace_partitions(
        repartitioned.select(*table.schema.names), validate_row_counts
    )
