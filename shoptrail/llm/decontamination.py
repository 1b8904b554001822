"""Find and remove documents that contain benchmark text, using suffix arrays over the training corpus.

Each task splits its documents into shards and builds a suffix array of each shard's words. Every
suffix of every benchmark item is binary-searched in every shard, which gives the longest verbatim
matches and all their locations. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from shoptrail.llm.frames import map_texts, sanitize_text
from shoptrail.llm.kernels.arrays import group_into_lists, make_struct_array
from shoptrail.llm.kernels.suffix_arrays import longest_matches
from shoptrail.llm.kernels.words import NOT_ALPHANUMERIC, CHUNK_BYTES, split_words
from shoptrail.sources.folders import materialize

# Maximum bytes of benchmark text per broadcast, unless a single item is larger.
BLOCK_BYTES = 16 << 20

_MATCHES = "array<struct<start: long, length: long, item_id: string>>"


def _encode_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[dict]:
    """Yield the benchmark as dictionary-encoded words, in one or more blocks of at most `block_bytes`."""

    def encode_block(items: list) -> dict:
        words = split_words(
            pa.array([text for _, text in items], pa.large_string()),
            NOT_ALPHANUMERIC,
            lower=True,
        )
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return {
            "item_ids": item_ids,
            "words": words.values.dictionary_encode(),
            "bounds": words.bounds,
        }

    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).filter(col("text") != "")
    buffer, buffer_bytes = [], 0
    for item_id, text, size in items.select(
        "*", octet_length(concat_ws("", "item_id", "text"))
    ).toLocalIterator():
        if buffer and buffer_bytes + size > block_bytes:
            yield encode_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append((item_id, text))
        buffer_bytes += size
    yield encode_block(buffer)


def _search_shard(texts: pa.Array, block: dict, window: int) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    encoded = words.values.dictionary_encode()
    # End each document with a unique sentinel, so that matches can't cross document boundaries.
    corpus = np.insert(
        encoded.indices.to_numpy(),
        words.bounds[1:],
        len(encoded.dictionary) + np.arange(len(texts)),
    )
    doc_starts = words.bounds[:-1] + np.arange(len(texts))
    token_ids = (
        pc.index_in(block["words"].dictionary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )

    hits = longest_matches(
        corpus, token_ids[block["words"].indices.to_numpy()], block["bounds"], window
    )
    doc_indices = np.searchsorted(doc_starts, hits.starts, "right") - 1
    item_ids = block["item_ids"].take(hits.items)
    matches = make_struct_array(
        start=hits.starts - doc_starts[doc_indices],
        length=hits.lengths,
        item_id=item_ids,
    )
    return make_struct_array(
        n_words=words.counts, matches=group_into_lists(doc_indices, len(texts), matches)
    )


def _with_matches(
    df: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each `row` as a struct, with its `n_words` and `matches`. Scans the corpus once per benchmark block."""
    if window < 1:
        raise ValueError("a window needs at least one word")

    def search_block(block: dict) -> Column:
        block_bc = df.sparkSession.sparkContext.broadcast(block)
        schema = f"struct<n_words: long, matches: {_MATCHES}>"
        return map_texts(
            lambda texts: _search_shard(texts, block_bc.value, window),
            schema,
            "row.text",
            shard_bytes,
        )

    result = df.select(
        struct("*").alias("row"), array().cast(_MATCHES).alias("matches")
    )
    for block_index, block in enumerate(
        _encode_benchmark_blocks(benchmark, block_bytes)
    ):
        result = (materialize(result) if block_index else result).withColumn(
            "found", search_block(block)
        )
        result = result.select(
            "row", "found.n_words", concat("matches", "found.matches").alias("matches")
        )
    return result


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        stop = greatest(acc["stop"], match["start"] + match["length"])
        word_count = acc["words"] + stop - greatest(acc["stop"], match["start"])
        return struct(word_count.alias("words"), stop.alias("stop"))

    initial = struct(
        lit(0).cast("long").alias("words"), lit(0).cast("long").alias("stop")
    )
    return aggregate(matches, initial, merge_match)["words"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return (`doc_id`, `n_words`, `n_hit`, `longest_match`, `item_ids`, `matches`) for every row of `documents`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    (`start`, `length`, `item_id`) is a run of at least `window` words that also occurs in an item of
    `benchmark` (`item_id`, `text`), or all words of a shorter item. `n_hit` counts the words inside any
    match, and `item_ids` are distinct and sorted as strings. `block_bytes` and `shard_bytes` do not
    affect the result.

    Null texts have no words, and an item without words matches nothing. An item with a null id can
    match, but isn't listed in `item_ids`. Duplicate items count once; duplicate documents each get a
    result. Other columns are ignored. An empty corpus gives no rows, and an empty benchmark no matches.
    """
    result = _with_matches(
        documents.select("doc_id", "text"), benchmark, window, block_bytes, shard_bytes
    )
    return result.withColumn("matches", sort_array("matches")).select(
        "row.doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        sort_array(array_compact(array_distinct("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of `documents` in which `find_contamination` finds no match, preserving all columns."""
    result = _with_matches(documents, benchmark, window, block_bytes, shard_bytes)
    return result.filter(F.size("matches") == 0).select("row.*")
