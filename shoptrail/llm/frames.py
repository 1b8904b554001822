"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from shoptrail.llm.kernels.arrays import lengths_to_offsets
from shoptrail.llm.kernels.words import CHUNK_BYTES, iter_chunks
from shoptrail.sources.folders import materialize

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, and they count towards executor memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(mapper: BatchMapper) -> BatchMapper:
    """Wrap a `mapInArrow` function to release unused worker memory when the task ends."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mapper(batches)
        _release_memory()

    return wrapper


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one result per text by applying `kernel` to chunks of about `chunk_bytes`. Texts are never split."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )
        _release_memory()
        return results

    # Mark the UDF nondeterministic, or the optimiser may inline it into a filter on its result and run it twice.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(
        sanitize_text(column)
    )


def shard_count(
    documents: DataFrame, shard_bytes: int, *, fill_cores: bool = False
) -> int:
    """Return the number of shards of about `shard_bytes` needed for the documents, with a minimum of one.

    With `fill_cores`, shards can be as small as `CHUNK_BYTES` if cores would otherwise be idle.
    """
    row_overhead = 16
    total_bytes = (
        documents.agg(F.sum(octet_length(sanitize_text()) + row_overhead)).first()[0]
        or 0
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism if fill_cores else 1
    return max(
        1, ceil(total_bytes / shard_bytes), min(cores, ceil(total_bytes / CHUNK_BYTES))
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], 4 * CHUNK_BYTES):
            grouped = pa.table(batch[chunk]).group_by(
                ["shard", "doc_id", "text"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "rows"}
            ).to_batches()


def shard_documents(
    documents: DataFrame, num_shards: int, shard_range: range | None = None
) -> DataFrame:
    """Assign documents to `num_shards` shards by a hash of id and text; return (`shard`, `doc_id`, `text`, `rows`).

    Duplicate texts with different ids are distributed evenly. Identical rows hash to the same shard, so
    each task first deduplicates them locally to limit skew, recording their count in `rows`.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        "doc_id",
        "text",
    )
    if shard_range is not None:
        texts = texts.filter(
            col("shard").between(shard_range.start, shard_range.stop - 1)
        )
    return texts.mapInArrow(
        _deduplicate_batches, "shard long, doc_id long, text string, rows long"
    )


def with_global_index(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `place`, a zero-based global row index in the given sort order. Tied rows get consecutive indices.

    Range partitions are sorted and numbered in parallel, then materialised so that the indices survive
    executor loss. Only one count per partition is collected. Large groups of ties can span several partitions.
    """
    ranged = df.withColumn("place", spark_partition_id()).repartitionByRange(
        *order_by, "place"
    )
    indexed = materialize(
        ranged.sortWithinPartitions(*order_by).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    indexed = indexed.withColumn("place_range", shiftright("place", _ROW_BITS))
    sizes = indexed.groupBy("place_range").count().toArrow().sort_by("place_range")
    offsets = lengths_to_offsets(sizes["count"].to_numpy())[:-1] - (
        sizes["place_range"].to_numpy() << _ROW_BITS
    )
    offsets = df.sparkSession.createDataFrame(
        pa.table({"place_range": sizes["place_range"], "place_shift": offsets})
    )
    joined = indexed.join(broadcast(offsets), "place_range")
    return joined.select(
        *df.columns, (col("place") + col("place_shift")).alias("place")
    )
