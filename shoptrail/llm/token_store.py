"""Write a corpus as raw token ids, with a minimal perfect hash index for lookup by document key.

A store is a directory with the following layout (all binary data is little-endian):

- `shard-NNNNNN.bin`: raw token ids, two or four bytes each. In file name order, the shards contain
  the documents sorted by `doc_id`, each followed by the end-of-document token.
- `index-NNNNNN.mph`: a header, a minimal perfect hash function for the keys in this index partition,
  and one entry per slot with the key's fingerprint and the document's shard, offset and length.
- `keys`: the keys as Parquet, because a hash index can't enumerate them.
- `manifest.json`: the commit marker. It is written last, so a store without it is incomplete.

A key is a `doc_id` and a `copy` number, which is 0 unless the id is duplicated. Executors read and write
the files directly, so the directory must be on shared storage that PyArrow can access from all of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from math import ceil
from pathlib import Path
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from shoptrail.llm.frames import releasing_memory, shard_count, sanitize_text
from shoptrail.llm.kernels import perfect_hash
from shoptrail.llm.kernels.arrays import lengths_to_offsets, is_run_start
from shoptrail.llm.kernels.tokenizing import Encoder
from shoptrail.llm.kernels.words import (
    binary_array_from_offsets,
    hash_values,
    iter_chunks,
)
from shoptrail.sources.folders import resolve_path, list_names, materialize

_HEADER_DTYPE = np.dtype([("seed", "<u8"), ("blocks", "<u8"), ("entries", "<u8")])
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<u4"),
        ("length", "<u4"),
    ]
)
_LOCATION_FIELDS = ["start", "offset", "shard", "length"]
_MANIFEST_FILE = "manifest.json"
# XXH64 seeds. The partition seed matches Spark's `xxhash64`, so Spark and Python partition keys identically.
_PART_SEED, _FINGERPRINT_SEED = 42, 1 << 40
_ID_BATCH_SIZE = 1 << 20


class _StoreDirectory:
    def __init__(self, location: str):
        has_scheme = bool(urlsplit(location).scheme)
        self.storage, self.path = fs.FileSystem.from_uri(
            quote(location, ":/@") if has_scheme else Path(location)
        )

    def open(self, name: str) -> pa.NativeFile:
        return self.storage.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
        temp_path = f"{self.path}/.{name}.{uuid4().hex}"
        self.storage.create_dir(self.path)
        with self.storage.open_output_stream(temp_path, compression=None) as file:
            yield file
        self.storage.move(temp_path, f"{self.path}/{name}")


class _FileBackedArray:
    """An on-disk array. Small lookups read individual records; large ones read the whole array."""

    def __init__(self, file: pa.NativeFile, start: int, kind: np.dtype, count: int):
        self._file = file
        self._start = start
        self._kind = kind
        self._count = int(count)
        self.stop = start + self._count * kind.itemsize

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        size = self._kind.itemsize
        if len(indices) > 64:
            return np.frombuffer(
                self._file.read_at(self._count * size, self._start), self._kind
            )[indices]
        return np.frombuffer(
            b"".join(self._file.read_at(size, self._start + i * size) for i in indices),
            self._kind,
        )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _index_name(partition: int) -> str:
    return f"index-{partition:06d}.mph"


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    keyed = keys.withColumn(
        "key", concat_ws("#", col("doc_id").cast("long"), "copy").cast("binary")
    )
    return keyed.withColumn("part", pmod(xxhash64("key"), lit(num_partitions)))


class TokenStore:
    """Reader for a completed store. `get` needs no Spark session, so a training job can call it directly."""

    def __init__(self, folder: str):
        self.folder = folder
        self._files = _StoreDirectory(folder)
        with self._files.open(_MANIFEST_FILE) as file:
            self.manifest = json.loads(file.read())

    def _locate(self, partition: int, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` in one index partition and return the positions and index entries of those found."""
        with self._files.open(_index_name(partition)) as file:
            header = np.frombuffer(
                file.read_at(_HEADER_DTYPE.itemsize, 0), _HEADER_DTYPE
            )[0]
            blocks = _FileBackedArray(
                file, _HEADER_DTYPE.itemsize, perfect_hash.BLOCK, header["blocks"]
            )
            entries = _FileBackedArray(
                file, blocks.stop, _ENTRY_DTYPE, header["entries"]
            )
            slots = perfect_hash.lookup_slots(keys, int(header["seed"]), blocks)
            candidate_idx = np.flatnonzero(slots < len(entries))
            candidate_entries = entries[slots[candidate_idx]]
        is_match = (
            candidate_entries["fingerprint"]
            == hash_values(keys, _FINGERPRINT_SEED)[candidate_idx]
        )
        return candidate_idx[is_match], candidate_entries[is_match]

    def _ids(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the concatenated token ids of documents in one shard, coalescing adjacent ranges into one read."""
        id_bytes = self.manifest["id_bytes"]
        stops = offsets + lengths
        run_starts = np.append(True, offsets[1:] != stops[:-1])
        with self._files.open(_shard_name(shard)) as file:
            chunks = [
                file.read_at((b - a) * id_bytes, a * id_bytes)
                for a, b in zip(offsets[run_starts], stops[np.roll(run_starts, -1)])
            ]
        ids = np.frombuffer(b"".join(chunks), f"<u{id_bytes}")
        if len(ids) != lengths.sum():
            raise OSError(
                f"{_shard_name(shard)} in {self.folder} is shorter than its index says"
            )
        return ids.astype("<u4")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end-of-document token, or None if it isn't found.

        A lookup takes six small reads regardless of the store's size.
        """
        key = pa.array(
            [str(copy) if doc_id is None else f"{doc_id}#{copy}"], pa.binary()
        )
        partition = (
            int(hash_values(key, _PART_SEED).view(np.int64)[0])
            % self.manifest["index_parts"]
        )
        _, entry = self._locate(partition, key)
        return (
            self._ids(entry["shard"][0], entry["offset"], entry["length"])
            if len(entry)
            else None
        )

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Return (`doc_id`, `copy`, `start`, `ids`) for `keys` (`doc_id`, `copy`), or for all documents by default.

        Keys are deduplicated and looked up in the index; missing keys are skipped. `ids` holds
        little-endian unsigned 32-bit integers, and `start` is the document's global token offset.
        """

        def lookup_entries(partition_keys: pa.Table) -> pa.Table:
            matched_idx, entries = self._locate(
                partition_keys["part"][0].as_py(),
                partition_keys["key"].combine_chunks(),
            )
            matched_keys = {
                name: partition_keys[name].take(matched_idx)
                for name in ("doc_id", "copy")
            }
            return pa.table(
                matched_keys
                | {name: entries[name].astype(np.int64) for name in _LOCATION_FIELDS}
            )

        @releasing_memory
        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, offsets, shards, lengths = (
                    batch[name].to_numpy() for name in _LOCATION_FIELDS
                )
                chunk_starts = np.flatnonzero(
                    is_run_start(shards, np.cumsum(lengths) // _ID_BATCH_SIZE)
                )
                for rows in map(slice, chunk_starts, [*chunk_starts[1:], len(shards)]):
                    ids = self._ids(shards[rows.start], offsets[rows], lengths[rows])
                    ids = binary_array_from_offsets(
                        ids, lengths_to_offsets(lengths[rows]) * ids.itemsize
                    ).cast(pa.binary())
                    yield batch[rows].select(["doc_id", "copy", "start"]).append_column(
                        "ids", ids
                    )

        keys = (
            spark.read.parquet(f"{self.folder}/keys")
            if keys is None
            else keys.dropDuplicates(["doc_id", "copy"])
        )
        keys = keys.select(col("doc_id").cast("long"), col("copy").cast("long")).filter(
            col("copy").isNotNull()
        )
        schema = ", ".join(
            f"{name} long" for name in ["doc_id", "copy", *_LOCATION_FIELDS]
        )
        locations = (
            _with_index_partition(keys, self.manifest["index_parts"])
            .groupBy("part")
            .applyInArrow(lookup_entries, schema)
        )
        # Index entries are tiny compared with their token data, so set the partition count explicitly, not by shuffle size.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, self.manifest["shards"]
        )
        clustered = locations.repartition(
            num_partitions, floor(col("start") / _ID_BATCH_SIZE)
        ).sortWithinPartitions("start")
        return clustered.mapInArrow(
            fetch_tokens, "doc_id long, copy long, start long, ids binary"
        )


def _write_shards(
    texts: DataFrame,
    store_dir: _StoreDirectory,
    tokenizer_json: str,
    end_id: int,
    id_bytes: int,
    num_shards: int,
) -> DataFrame:
    """Write one shard per range partition and return each document's `shard`, `offset`, `length` and row `number` in it."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    @releasing_memory
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer_broadcast.value)
        token_offset = 0
        row_offset = 0
        with store_dir.create(_shard_name(shard)) as file:
            for chunk in chain([first_chunk], chunks):
                ids, bounds = encoder.encode(chunk["text"])
                file.write(
                    np.insert(ids, bounds[1:], end_id).astype(f"<u{id_bytes}").tobytes()
                )
                lengths = np.diff(bounds) + 1
                positions = {
                    "offset": token_offset + lengths_to_offsets(lengths)[:-1],
                    "number": row_offset + np.arange(len(chunk)),
                }
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(chunk), shard),
                        "length": lengths,
                        **positions,
                    }
                )
                token_offset, row_offset = (
                    token_offset + lengths.sum(),
                    row_offset + len(chunk),
                )

    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    # Salt with the input partition id to split large groups of identical rows, whose order is irrelevant.
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_texts = (
        texts.repartitionByRange(num_shards, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    return materialize(
        sorted_texts.mapInArrow(
            write_shard,
            "doc_id long, shard long, length long, offset long, number long",
        )
    )


def _write_index(
    entries: DataFrame, store_dir: _StoreDirectory, num_partitions: int
) -> None:
    def write_partition(rows: pa.Table) -> pa.Table:
        partition = rows["part"][0].as_py()
        rows = rows.drop_null()
        keys = rows["key"].combine_chunks()
        seed, blocks = perfect_hash.build_perfect_hash(keys)
        table = np.empty(len(keys), _ENTRY_DTYPE)
        slots = perfect_hash.lookup_slots(keys, seed, blocks)
        table["fingerprint"][slots] = hash_values(keys, _FINGERPRINT_SEED)
        for name in _LOCATION_FIELDS:
            table[name][slots] = rows[name].to_numpy()
        with store_dir.create(_index_name(partition)) as file:
            for section in (
                np.array((seed, len(blocks), len(table)), _HEADER_DTYPE),
                blocks,
                table,
            ):
                file.write(section.tobytes())
        return pa.table({"part": [partition]})

    all_partitions = entries.sparkSession.range(num_partitions).toDF("part")
    rows = _with_index_partition(entries, num_partitions).select(
        "part", "key", *_LOCATION_FIELDS
    )
    rows.unionByName(all_partitions, allowMissingColumns=True).groupBy(
        "part"
    ).applyInArrow(write_partition, "part long").count()


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_bytes: int = 48 << 20,
    index_keys: int = 200_000,
) -> TokenStore:
    """Tokenize each `text` in full, append `end_id`, and write the store to `folder`, which must be new or empty.

    `tokenizer_file` is a `tokenizers` JSON file on the machine that submits the job. A shard covers about
    `shard_bytes` of text, or less if needed to use all cores. An index partition holds about `index_keys` keys.

    Null or empty text is encoded as just `end_id`. Null document ids sort last. Rows with a duplicate
    `doc_id` are all written, ordered by text hash, as copies 0, 1 and so on. Other columns are ignored,
    and empty input produces an empty store.
    """
    spark = documents.sparkSession
    folder = resolve_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    store_dir = _StoreDirectory(folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    locations = _write_shards(
        texts,
        store_dir,
        tokenizer_json,
        end_id,
        id_bytes,
        shard_count(texts, shard_bytes, fill_cores=True),
    )

    shard_sizes = locations.groupBy("shard").agg(
        F.sum("length").alias("ids"), F.count("*").alias("rows")
    )
    shard_sizes = shard_sizes.toArrow().sort_by("shard")
    token_offsets = lengths_to_offsets(shard_sizes["ids"].to_numpy())
    row_offsets = lengths_to_offsets(shard_sizes["rows"].to_numpy())
    shard_offsets = pa.table(
        {
            "shard": shard_sizes["shard"],
            "ids_before": token_offsets[:-1],
            "rows_before": row_offsets[:-1],
        }
    )
    global_locations = locations.join(
        broadcast(spark.createDataFrame(shard_offsets)), "shard"
    ).withColumns(
        {
            "start": col("ids_before") + col("offset"),
            "number": col("rows_before") + col("number"),
        }
    )
    by_id = global_locations.groupBy(col("doc_id").alias("same_id"))
    id_stats = by_id.agg(F.min("number").alias("first"), F.count("*").alias("n"))
    entries = global_locations.join(
        materialize(id_stats.filter(col("n") > 1)), expr("doc_id <=> same_id"), "left"
    )
    entries = entries.withColumn("copy", col("number") - coalesce("first", "number"))

    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    num_partitions = max(1, ceil(row_offsets[-1] / index_keys))
    _write_index(entries, store_dir, num_partitions)
    manifest = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "shards": len(shard_sizes),
        "index_parts": num_partitions,
    }
    with store_dir.create(_MANIFEST_FILE) as file:
        file.write(
            json.dumps(
                manifest
                | {"documents": int(row_offsets[-1]), "ids": int(token_offsets[-1])}
            ).encode()
        )
    return TokenStore(folder)
