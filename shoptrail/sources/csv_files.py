"""Read and write CSV files on shared storage. An input directory has one subdirectory per feed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shoptrail.session import run_concurrently
from shoptrail.sources.csv_lines import (
    ValidatedLines,
    parse_lines,
    count_lines_by_status,
)
from shoptrail.sources.folders import exists, materialize, new_scratch

LINES_PER_CHUNK = 500_000
# Matches the path of a chunk written by `unpack_feed`, capturing the feed directory and the chunk ID.
_CHUNK_PATH_PATTERN = "^(.*)/pieces/piece=([^/]+)/[^/]+$"
# Maps each chunk to its source file and line offset. Stored next to the chunks, but hidden from text readers.
_CHUNK_INDEX_TABLE = "_index/pieces"
_CHUNK_INDEX_SCHEMA = "piece string, file_name string, lines_before long"


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files under a directory as lines, each with its file `path` and `block` start offset."""
    raw_lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return raw_lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("path", "block", "line_text")


def _with_file_name(df: DataFrame, chunk_index: DataFrame) -> DataFrame:
    """Add the source `file_name` for each `path`, and the `lines_before` offset for chunks."""
    base_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    joined = df.withColumn(
        "piece", regexp_extract("path", _CHUNK_PATH_PATTERN, 2)
    ).join(chunk_index, "piece", "left")
    return joined.withColumn("file_name", coalesce("file_name", base_name))


def _with_line_numbers(parsed: DataFrame, chunk_index: DataFrame) -> DataFrame:
    """Add `file_name` and `line_no`, which is a line's position in its block plus the preceding blocks' line count."""
    blocks = parsed.groupBy("path", "block").agg(
        F.min("position").alias("first"), count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("lines")
    blocks = _with_file_name(
        blocks.withColumn("shift", preceding_line_count - col("first") + 1), chunk_index
    )
    physical_line_no = col("position") + col("shift")
    line_no = when(physical_line_no == 1, physical_line_no).otherwise(
        physical_line_no + coalesce("lines_before", lit(0))
    )
    return parsed.join(blocks, ["path", "block"]).withColumn("line_no", line_no)


def validate_file_lines(
    lines: DataFrame, feed: str, unpacked_folders: Sequence[str] | None = None
) -> ValidatedLines:
    """Validate the output of `read_lines` against a feed's declared schema.

    Blocks of a large file are parsed in parallel, without sorting or collecting the file. Line numbers
    are computed only for results that include them. `unpacked_folders` lists the `unpack_feed` output
    directories that the lines came from; by default they are inferred from the paths.
    """
    parsed = materialize(
        parse_lines(lines.withColumn("position", monotonically_increasing_id()), feed)
    )
    if unpacked_folders is None:
        feed_folders = (
            parsed.select("path")
            .distinct()
            .select(regexp_extract("path", _CHUNK_PATH_PATTERN, 1))
            .distinct()
        )
        unpacked_folders = [unquote(row[0]) for row in feed_folders.collect() if row[0]]
    chunk_index = lines.sparkSession.read.schema(_CHUNK_INDEX_SCHEMA).parquet(
        *(f"{f}/{_CHUNK_INDEX_TABLE}" for f in unpacked_folders)
    )
    header_order = when(col("block") == 0, col("position"))
    headers = (
        parsed.groupBy("path").agg(F.min(header_order).alias("position")).drop("path")
    )
    line_counts = _with_file_name(
        count_lines_by_status(parsed, "path", header_order), chunk_index
    )
    return ValidatedLines(
        feed,
        _with_line_numbers(parsed, chunk_index),
        parsed.join(headers, "position", "left_anti"),
        line_counts,
    )


def validate_files(spark: SparkSession, input_dir: str, feed: str) -> ValidatedLines:
    """Read and validate one feed's CSV files from an input directory."""
    folder = f"{input_dir}/{feed}"
    unpacked_folders = (
        [folder] if exists(spark, f"{folder}/{_CHUNK_INDEX_TABLE}") else []
    )
    return validate_file_lines(read_lines(spark.read, folder), feed, unpacked_folders)


def unpack_feed(
    lines: DataFrame, feed: str, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write one feed from a table of delivered lines to a new directory as CSV files.

    Large files are split into chunks, each with a copy of the header, so that no single task writes an
    entire large file. Chunk IDs are hashes because a file name may be too long for a directory name.
    """
    chunk_no = floor(greatest(col("line_no") - 2, lit(0)) / lines_per_piece)
    feed_lines = lines.filter(col("feed") == feed).withColumn("part", chunk_no)
    is_header = col("line_no") == 1
    line_offset = F.min(when(~is_header, col("line_no") - 2)).alias("lines_before")
    chunk_index = feed_lines.groupBy("file_name", "part").agg(line_offset)
    headers = chunk_index.join(
        feed_lines.filter(is_header).select("file_name", "line_text"),
        "file_name",
        "left",
    )
    # Headers have a null line number here, so they sort first.
    output_lines = feed_lines.filter(~is_header).unionByName(
        headers.fillna({"line_text": ""}), allowMissingColumns=True
    )

    chunk_id = md5(concat_ws("/", lit(folder), "part", "file_name")).alias("piece")
    chunk_index = chunk_index.select(chunk_id, "file_name", "lines_before")
    output_lines = output_lines.select(chunk_id, "line_no", "line_text").repartition(
        "piece"
    )
    output_lines = output_lines.sortWithinPartitions("piece", "line_no").drop("line_no")
    write_text = partial(
        output_lines.write.option("maxRecordsPerFile", 0).partitionBy("piece").text,
        f"{folder}/pieces",
    )
    run_concurrently(
        lines.sparkSession,
        [
            write_text,
            partial(chunk_index.write.parquet, f"{folder}/{_CHUNK_INDEX_TABLE}"),
        ],
    )


def unpack_delivery(lines: DataFrame, feeds: Iterable[str]) -> str:
    """Unpack the given feeds into a scratch directory on shared storage, and return it as an input directory."""
    with new_scratch(lines.sparkSession) as input_dir:
        run_concurrently(
            lines.sparkSession,
            (
                partial(unpack_feed, lines, feed, f"{input_dir}/{feed}")
                for feed in feeds
            ),
        )
    return input_dir
