"""Read input tables from a data directory or from the output directory of the loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.model import SCHEMAS, Clickstream, stored_name
from shoptrail.sources.event_log import EVENT_LOG
from shoptrail.sources.folders import exists


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{stored_name(table)}.parquet"


def find_table(spark: SparkSession, base_dir: str, table: str) -> str:
    """Resolve a table's path, trying the data directory, merge job and warehouse layouts. Defaults to the first."""
    names = [stored_name(table), table, *([EVENT_LOG] if table == "events" else [])]
    candidate_paths = [
        table_path(base_dir, table),
        *(f"{base_dir}/{name}" for name in names),
    ]
    return next(
        (path for path in candidate_paths if exists(spark, path)), candidate_paths[0]
    )


def open_clickstream(
    spark: SparkSession, data_dir: str, *, as_stored: bool = False
) -> Clickstream:
    """Return a `Clickstream` over the tables in `data_dir`, located with `find_table`.

    Tables are read with their declared schemas, which triggers no Spark job. With `as_stored`, schemas are
    inferred from the files: extra columns are kept, and `Clickstream.validated` sees the actual schemas.
    """

    def read_table(table: str) -> DataFrame:
        path = find_table(spark, data_dir, table)
        if as_stored:
            return spark.read.parquet(path)
        return (
            spark.read.schema(SCHEMAS[table])
            .parquet(path)
            .select(*SCHEMAS[table].names)
        )

    return Clickstream(read_table)
