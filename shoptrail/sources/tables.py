"""Parquet tables with atomic writes, readable by any client at a fixed path.

Writes are staged under the store's `_versions` directory and committed by a rename once complete,
so a table's directory never exposes partial writes or two versions at once. Data from earlier runs
is never deleted: superseded versions stay under `_versions`, subject to the storage's retention
policy. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from shoptrail.sources import folders

BATCH_ID_COLUMN = "batch_id"
_TOMBSTONE_COLUMN = "withdrawn"
_VERSIONS_DIR = "_versions"
# Appended to a write's staging path to name the backup directory for the data it replaces.
_REPLACED_SUFFIX = "-replaced"
# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _add_field(schema: StructType, name: str, data_type: str) -> StructType:
    return StructType(list(schema)).add(name, data_type)


class _StagedWrites:
    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | None,
        partition_by: str | None,
    ):
        self.spark = store.spark
        self.path = store.path(name)
        self.schema = schema
        self.partition_by = partition_by
        self._versions = store.path(f"{_VERSIONS_DIR}/{name}")

    def _stage(
        self,
        write_id: int,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        rows_per_file: int | None = None,
    ) -> str:
        staging_dir = f"{self._versions}/write={write_id:06d}-{uuid4().hex[:8]}"
        if self.schema is not None:
            rows = rows.select(*self.schema.names).to(self.schema)
        if self.partition_by and rebalance:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        writer = (
            rows.write.partitionBy(self.partition_by)
            if self.partition_by
            else rows.write
        )
        writer = writer.option(
            "compression",
            self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        )
        (
            writer.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else writer
        ).parquet(staging_dir)
        return staging_dir


class Table(_StagedWrites):
    """A table that is overwritten in full. With a declared schema, columns are matched to it by name.

    A version written by this instance is deleted once the next one is committed. A concurrent
    reader will fail and must retry.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(store, name, schema, partition_by)
        self._postponed = store.postponed
        self._wrote_current = False

    def _set_aside(self) -> list[str]:
        return [
            f"{self._versions}/{name}"
            for name in folders.list_names(self.spark, self._versions)
        ]

    def _interrupted(self) -> list[str]:
        """Return the fully staged writes whose commit was interrupted, oldest first."""
        version_dirs = self._set_aside()
        return [
            folder
            for folder in version_dirs
            if folder + _REPLACED_SUFFIX in version_dirs
        ]

    def exists(self) -> bool:
        """Return whether a complete version of the table exists."""
        return folders.exists(self.spark, self.path) or bool(self._interrupted())

    def location(self) -> str:
        """Return the table path, or the staging path if a commit was interrupted between its two renames."""
        if folders.exists(self.spark, self.path):
            return self.path
        if interrupted := self._interrupted():
            return interrupted[-1]
        raise FileNotFoundError(f"nothing was written completely to {self.path}")

    def leftovers(self) -> list[str]:
        """Return the paths of superseded versions and incomplete writes, which are unused once the job ends."""
        current_dir = self.location() if self.exists() else None
        return [folder for folder in self._set_aside() if folder != current_dir]

    def superseded(self) -> list[str]:
        """Return the `leftovers` that are previously committed versions, oldest first."""
        return [
            folder for folder in self._set_aside() if folder.endswith(_REPLACED_SUFFIX)
        ]

    def _read(self, folder: str, schema: StructType | None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(folder)
        return self.spark.read.schema(schema).parquet(folder).to(schema.toNullable())

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read(self.location(), self.schema)

    def _swap(self, staging_dir: str, subpath: str = "") -> None:
        if folders.exists(self.spark, self.path + subpath):
            folders.move(
                self.spark,
                self.path + subpath,
                staging_dir + _REPLACED_SUFFIX + subpath,
            )
        folders.move(self.spark, staging_dir + subpath, self.path + subpath)

    def _put_in_place(self, staging_dir: str) -> None:
        self._swap(staging_dir)
        if self._wrote_current:
            folders.remove_owned_folder(self.spark, staging_dir + _REPLACED_SUFFIX)
        self._wrote_current = True

    def _next_number(self) -> int:
        return len(self._set_aside()) + folders.exists(self.spark, self.path) + 1

    def replace(self, rows: DataFrame, *, rebalance: bool = True) -> DataFrame:
        """Write `rows` as the next version and read them back.

        Without `rebalance`, each task writes one file to every partition it has rows for.
        """
        staging_dir = self._stage(self._next_number(), rows, rebalance=rebalance)
        if self._postponed is not None:
            self._postponed.append(partial(self._put_in_place, staging_dir))
            return self._read(staging_dir, self.schema or rows.schema)
        self._put_in_place(staging_dir)
        return self._read(self.path, self.schema or rows.schema)

    def read_or_start(self, initial_df: DataFrame) -> DataFrame:
        """Read the current version, initializing the table from `initial_df` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)

    def replace_partitions(
        self, rows: DataFrame, validate: Callable[[DataFrame], None]
    ) -> None:
        """Overwrite the partitions present in `rows` one at a time, unless `validate` raises on the staged data.

        Each task writes one file per partition. After an interruption, call `restore_partitions` before reading.
        """
        staging_dir = self._stage(self._next_number(), rows, rebalance=False)
        validate(self._read(staging_dir, rows.schema))
        for name in folders.list_names(self.spark, staging_dir):
            if name.startswith(f"{self.partition_by}="):
                self._swap(staging_dir, f"/{name}")
        folders.remove_owned_folder(self.spark, staging_dir)
        if self._wrote_current:
            folders.remove_owned_folder(self.spark, staging_dir + _REPLACED_SUFFIX)

    def restore_partitions(self) -> None:
        """Commit any staged partition whose old files were already moved out by an interrupted `replace_partitions`."""
        for staging_dir in reversed(self._interrupted()):
            staged, backed_up, current = (
                set(folders.list_names(self.spark, folder))
                for folder in (staging_dir, staging_dir + _REPLACED_SUFFIX, self.path)
            )
            for name in (staged & backed_up) - current:
                self._swap(staging_dir, f"/{name}")

    def publish(self, name: str) -> None:
        """Register or refresh the table in the session catalog. Supports only unpartitioned tables."""
        if self.partition_by:
            raise ValueError(
                "a catalog would keep a list of its own of a partitioned table's folders"
            )
        if self.spark.catalog.tableExists(name):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, self.path]
            )
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, self.path, "parquet", self.schema)


class BatchLog(_StagedWrites):
    """An append-only table with one directory per batch. Appends are idempotent by batch ID."""

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"

    def _read(self, paths: Collection[str]) -> DataFrame:
        reader = (
            self.spark.read.option("basePath", self.path) if paths else self.spark.read
        )
        if self.schema is not None:
            schema = _add_field(self.schema, BATCH_ID_COLUMN, "long")
            return reader.schema(schema).parquet(*paths).to(schema.toNullable())
        if not paths:
            raise FileNotFoundError(f"nothing was written completely to {self.path}")
        return reader.parquet(*paths).withColumn(
            BATCH_ID_COLUMN, col(BATCH_ID_COLUMN).cast("long")
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        names = folders.list_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_ID_COLUMN}=")
        )

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        rows_per_file: int | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Write a batch unless it already exists, without listing other batches."""
        self.schema = self.schema or rows.schema.toNullable()
        if not folders.exists(self.spark, self._folder(batch_id)):
            staging_dir = self._stage(
                batch_id, rows, rebalance=rebalance, rows_per_file=rows_per_file
            )
            folders.move(self.spark, staging_dir, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch_id` column."""
        return self.read_batches(*self.batches())

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        return self._read([self._folder(batch_id) for batch_id in batch_ids])

    def read_dates(
        self, dates: Collection[date | None], batch_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given dates from a date-partitioned log, optionally restricted to `batch_ids`.

        Other date partitions are pruned without listing their files.
        """
        partition_names = {
            f"{self.partition_by}={day or _NULL_PARTITION}" for day in dates
        }
        batch_dirs = map(
            self._folder, self.batches() if batch_ids is None else batch_ids
        )
        paths = [
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in partition_names & {*folders.list_names(self.spark, batch_dir)}
        ]
        return self._read(sorted(paths))


class UpsertTable:
    """A keyed table backed by the changelog `<name>_changes`, where each batch writes only the keys it changes.

    A key may have several rows. Reads return each key's rows from the latest batch that changed it.
    """

    def __init__(self, store: Store, name: str, schema: StructType, key: Sequence[str]):
        self.schema = schema
        self.key = key
        self.changes = store.log(
            f"{name}_changes", _add_field(schema, _TOMBSTONE_COLUMN, "boolean")
        )

    def upsert(
        self, batch_id: int, rows: DataFrame, withdraw: DataFrame | None = None
    ) -> None:
        """Replace the stored rows for the keys in `rows`, and delete keys that appear only in `withdraw`."""
        changes_df = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if withdraw is not None:
            tombstones_df = withdraw.select(
                *self.key, lit(True).alias(_TOMBSTONE_COLUMN)
            ).distinct()
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.changes.append(batch_id, changes_df)

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding tombstones."""
        batch_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_ID_COLUMN))
        )
        latest_df = (
            self.changes.read().withColumn("age", batch_rank).filter(col("age") == 1)
        )
        return latest_df.filter(~col(_TOMBSTONE_COLUMN)).select(*self.schema.names)


class Store:
    """The root directory for a job's tables. Defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or folders.new_scratch_path(spark, "output")
        self.postponed: list[Callable[[], None]] | None = None

    def path(self, name: str) -> str:
        """Return the path of a table or other entry in the store."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Return a table that is overwritten in full."""
        return Table(self, name, schema, partition_by)

    def log(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> BatchLog:
        """Return an append-only batch log."""
        return BatchLog(self, name, schema, partition_by)

    def keyed(self, name: str, schema: StructType, key: Sequence[str]) -> UpsertTable:
        """Return a table that is upserted by key."""
        return UpsertTable(self, name, schema, key)

    def leftovers(self) -> list[str]:
        """Return the `Table.leftovers` of every table in the store."""
        names = folders.list_names(self.spark, self.path(_VERSIONS_DIR))
        return [folder for name in names for folder in self.table(name).leftovers()]

    @contextmanager
    def together(self) -> Iterator[Store]:
        """Yield a view of this store that defers committing table replacements until all of them are staged."""
        staging_store = Store(self.spark, self.folder)
        staging_store.postponed = []
        yield staging_store
        for commit in staging_store.postponed:
            commit()
