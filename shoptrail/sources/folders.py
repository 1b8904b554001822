"""Filesystem helpers for listing, moving and creating scratch directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_paths", default=None
)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. `target` must not already exist."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def _get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, or a temporary one on one machine."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    fs, temp_dir = _locate(spark, "file://" + tempfile.mkdtemp(prefix="shoptrail-"))
    fs.deleteOnExit(temp_dir)
    sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def new_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path that is deleted when the enclosing `short_lived_scratch`, or else the application, exits."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        scoped_paths = _temp_paths.get()
        if scoped_paths is None:
            fs, hadoop_path = _locate(spark, path)
            fs.deleteOnExit(hadoop_path)
        else:
            scoped_paths.append(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch path in the shared directory and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the planner
    accurate size statistics and allows column pruning downstream. Pass `spark` to read the result
    in a session other than the DataFrame's own.
    """
    spark = spark or rows.sparkSession
    with new_scratch(spark) as path:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context on exit, so a long-running stream does not accumulate them."""
    scoped_paths: list[str] = []
    token = _temp_paths.set(scoped_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in scoped_paths:
            remove_owned_folder(spark, path)
