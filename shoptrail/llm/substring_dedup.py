"""Remove passages that already appear in an earlier document, using prefix doubling.

A window of words can repeat only if both its halves do (Karp, Miller and Rosenberg, 1972), so only
the shortest windows are counted exhaustively. Repeated windows are combined into candidates of twice
the length, which are counted at the next level, until the target length is reached. For a 50-word
window the levels are 13, 25 and 50; the halves of an odd-length window overlap by one word.

Texts are shuffled once, into shards that are reused at every level. At each level, shards partition
their candidate hashes into buckets, emitting each hash at most twice, and the buckets return the
duplicates. Hashes are shuffled packed, in one row per shard and bucket, and need no positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from shoptrail.llm.frames import shard_documents, shard_count
from shoptrail.llm.kernels.arrays import (
    lengths_to_offsets,
    group_into_lists,
    is_run_start,
    splitmix64_mix,
    make_struct_array,
)
from shoptrail.llm.kernels.words import (
    binary_array_from_offsets,
    hash_values,
    to_bytes_and_offsets,
    split_words,
)

_PACKED_KEYS_SCHEMA = "shard long, bucket long, keys binary, first_ids binary"
_TRIMMED_SCHEMA = "doc_id long, rows long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _ceil_half(length: int) -> int:
    return (length + 1) // 2


def level_lengths(window: int, min_length: int) -> list[int]:
    """Return the window length for each level, roughly doubling up to `window`."""
    return (
        [window]
        if window == 1 or _ceil_half(window) < min_length
        else [*level_lengths(_ceil_half(window), min_length), window]
    )


def _key_type(is_last_level: bool) -> type:
    """Return the key dtype. 32 bits suffice before the last level, since collisions there only add candidates."""
    return np.uint64 if is_last_level else np.uint32


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array_from_offsets(
        values, np.minimum(offsets, len(values)) * values.itemsize
    ).cast(pa.binary())


def _unpack_values(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(column.combine_chunks())
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


class _Shard:
    """Sliding word windows over a shard of documents. Arrays are indexed by each window's first word."""

    def __init__(self, documents: pa.Table):
        self.documents = documents
        self.texts = documents["text"].combine_chunks()
        self.words = split_words(self.texts)
        encoded = self.words.values.dictionary_encode()
        self._hashed = 1, hash_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def _hashes(self, length: int) -> np.ndarray:
        """Return the window hashes. Lengths must be requested in ascending order, as only the latest is cached."""
        if length != self._hashed[0]:
            half_hashes = self._hashes(_ceil_half(length))
            self._hashed = length, splitmix64_mix(
                half_hashes * _HASH_MULTIPLIER
                + np.roll(half_hashes, _ceil_half(length) - length)
            )
        return self._hashed[1]

    def _ids(self) -> np.ndarray:
        return np.repeat(
            self.documents["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(),
            self.words.counts,
        )

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the windows that do not cross a document boundary."""
        return np.repeat(
            self.words.bounds[1:] - length, self.words.counts
        ) >= np.arange(len(self.words.values))

    def doubled(self, repeated_keys: pa.Table, length: int) -> np.ndarray:
        """Return a mask of the windows whose halves are both among the previous level's repeated keys."""
        keys, _ = _unpack_values(repeated_keys["keys"], np.uint32)
        is_repeated = pc.is_in(
            self._hashes(_ceil_half(length)).astype(np.uint32), pa.array(keys)
        ).to_numpy(zero_copy_only=False)
        return (
            is_repeated
            & np.roll(is_repeated, _ceil_half(length) - length)
            & self.fitting(length)
        )

    def parcels(
        self,
        candidate_mask: np.ndarray,
        length: int,
        is_last_level: bool,
        bucket_count: int,
    ) -> pa.Table:
        """Pack candidate keys into one row per bucket. The last level includes each key's smallest id in this shard."""
        hashes = self._hashes(length)[candidate_mask]
        ids = np.empty(0, np.int64)
        if is_last_level:
            ids = self._ids()[candidate_mask]
            ids = ids[np.lexsort((ids, hashes))]
        hashes = np.sort(hashes)
        is_first = is_run_start(hashes)
        emit_mask = is_first | np.roll(is_first, 1)
        buckets = ((hashes[emit_mask] >> 32) * np.uint64(bucket_count) >> 32).astype(
            np.int64
        )
        offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        return pa.table(
            {
                "shard": pa.repeat(self.documents["shard"][0], len(offsets) - 1),
                "bucket": buckets[offsets[:-1]],
                "keys": _pack_values(
                    hashes[emit_mask].astype(_key_type(is_last_level)), offsets
                ),
                "first_ids": _pack_values(
                    ids[emit_mask] if is_last_level else ids, offsets
                ),
            }
        )

    def trimmed(self, repeated_keys: pa.Table, length: int) -> pa.Table:
        """Remove windows that also occur in a document with a smaller id, given the last level's repeated keys."""
        (keys, _), (first_ids, _) = _unpack_values(
            repeated_keys["keys"], np.uint64
        ), _unpack_values(repeated_keys["first_ids"], np.int64)
        key_indices = (
            pc.index_in(self._hashes(length), pa.array(keys))
            .fill_null(len(keys))
            .to_numpy()
        )
        duplicate_starts = np.flatnonzero(
            (np.append(first_ids, _NULL_ID_SENTINEL)[key_indices] < self._ids())
            & self.fitting(length)
        )
        text_indices = np.searchsorted(self.words.bounds, duplicate_starts, "right") - 1
        is_span_start = is_run_start(text_indices) | (
            np.diff(duplicate_starts, prepend=0) > length
        )
        starts, stops, text_indices = (
            duplicate_starts[is_span_start],
            duplicate_starts[np.roll(is_span_start, -1)] + length,
            text_indices[is_span_start],
        )

        data, text_offsets = to_bytes_and_offsets(self.texts)
        byte_starts = self.words.byte_starts[starts]
        byte_stops = np.minimum(
            np.append(self.words.byte_starts, len(data))[stops],
            text_offsets[text_indices + 1],
        )
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(data),
        )
        output_bytes = np.frombuffer(data, np.uint8)[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(self.texts)).astype(np.int64)

        output_offsets = text_offsets - lengths_to_offsets(
            sum_per_text(byte_stops - byte_starts)
        )
        spans = make_struct_array(
            start=starts - self.words.bounds[text_indices],
            stop=stops - self.words.bounds[text_indices],
        )
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "rows": self.documents["rows"],
                "n_words": self.words.counts,
                "n_removed": sum_per_text(stops - starts),
                "removed": group_into_lists(text_indices, len(self.texts), spans),
                "text": binary_array_from_offsets(output_bytes, output_offsets).cast(
                    pa.string()
                ),
            }
        )


def _generate_candidates(
    texts: DataFrame,
    repeated_keys: DataFrame | None,
    length: int,
    is_last_level: bool,
    bucket_count: int,
) -> DataFrame:
    """Return packed candidate keys: all windows at the first level, then only those whose halves both repeat."""

    def pack_all_windows(documents: pa.Table) -> pa.Table:
        shard = _Shard(documents)
        return shard.parcels(shard.fitting(length), length, is_last_level, bucket_count)

    def pack_doubled_windows(
        documents: pa.Table, repeated_halves: pa.Table
    ) -> pa.Table:
        if not repeated_halves.num_rows:
            return repeated_halves
        shard = _Shard(documents)
        return shard.parcels(
            shard.doubled(repeated_halves, length), length, is_last_level, bucket_count
        )

    if repeated_keys is None:
        return texts.groupBy("shard").applyInArrow(
            pack_all_windows, _PACKED_KEYS_SCHEMA
        )
    return (
        texts.groupBy("shard")
        .cogroup(repeated_keys.groupBy("shard"))
        .applyInArrow(pack_doubled_windows, _PACKED_KEYS_SCHEMA)
    )


def _find_repeated_keys(candidates: DataFrame, is_last_level: bool) -> DataFrame:
    """Keep the packed keys that occur more than once in the corpus, with their smallest ids at the last level."""

    def filter_repeated_keys(packed_keys: pa.Table) -> pa.Table:
        keys, offsets = _unpack_values(packed_keys["keys"], _key_type(is_last_level))
        ids, _ = _unpack_values(packed_keys["first_ids"], np.int64)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated_indices = np.flatnonzero(counts[inverse] > 1)
        if is_last_level:
            first_ids = np.full(len(counts), _NULL_ID_SENTINEL)
            np.minimum.at(first_ids, inverse, ids)
            ids = first_ids[inverse[repeated_indices]]
        offsets = np.searchsorted(repeated_indices, offsets)
        result = packed_keys.select(["shard", "bucket"]).append_column(
            "keys", _pack_values(keys[repeated_indices], offsets)
        )
        return result.append_column("first_ids", _pack_values(ids, offsets)).filter(
            np.diff(offsets) > 0
        )

    return candidates.groupBy("bucket").applyInArrow(
        filter_repeated_keys, _PACKED_KEYS_SCHEMA
    )


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 50,
    shortest_level: int = 8,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Deduplicate passages and return (`doc_id`, `n_words`, `n_removed`, `removed`, `text`) for every input row.

    A word and its trailing whitespace are removed if the word is part of `window` consecutive words that
    also appear in a document with a smaller id. Windows are taken from the original input and compared
    by a 64-bit hash. `removed` lists word ranges (`start`, `stop`), and `text` is the remaining text.
    `shortest_level` and `shard_bytes` affect only performance. A task needs about 25 times `shard_bytes`
    of memory, and larger shards pack shuffle data more efficiently.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Null ids sort
    last. Rows that share an id are not deduplicated against each other, and each gets a result.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    n_shards = shard_count(documents, shard_bytes, fill_cores=True)
    texts = shard_documents(documents, n_shards)
    repeated_keys = None
    for length in level_lengths(window, shortest_level):
        repeated_keys = _find_repeated_keys(
            _generate_candidates(
                texts, repeated_keys, length, length == window, n_shards
            ),
            length == window,
        )

    def deduplicate_shard(shard: pa.Table, shard_repeated_keys: pa.Table) -> pa.Table:
        return _Shard(shard).trimmed(shard_repeated_keys, window)

    deduplicated = (
        texts.groupBy("shard")
        .cogroup(repeated_keys.groupBy("shard"))
        .applyInArrow(deduplicate_shard, _TRIMMED_SCHEMA)
    )
    return deduplicated.withColumn("rows", explode(sequence(lit(1), "rows"))).drop(
        "rows"
    )
