from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.model import DATE, INTEGER, TEXT, build_schema
from shoptrail.sources import folders
from tests.comparing import assert_rows_equal
from tests.shops import create_df
from tests.stopping import stopped_while_moving, stopped_while_writing

SCHEMA = build_schema(name=TEXT, amount=INTEGER)


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_df(spark, list(rows), "name string, amount long")


def test_interrupted_replace_preserves_previous_version(store, amounts):
    store.table("t").replace(amounts(("old", 1)))
    with stopped_while_writing("/t/"):
        store.table("t").replace(amounts(("half", 2)))
    assert_rows_equal(store.table("t").read(), [("old", 1)])
    store.table("t").replace(amounts(("new", 3)))
    assert_rows_equal(store.table("t").read(), [("new", 3)])
    assert_rows_equal(
        store.spark.read.parquet(*store.table("t").superseded()), [("old", 1)]
    )


def test_direct_read_sees_one_complete_version_and_cleanup_is_limited_to_current_run(
    spark, store, amounts
):
    store.table("t").replace(amounts(("earlier run", 1)))
    with stopped_while_writing("/t/"):
        store.table("t").replace(amounts(("half", 2)))
    assert_rows_equal(spark.read.parquet(store.path("t")), [("earlier run", 1)])
    table = store.table("t")
    for version in (3, 4):
        table.replace(amounts(("this run", version)))
        assert_rows_equal(spark.read.parquet(store.path("t")), [("this run", version)])
    assert_rows_equal(
        spark.read.parquet(*store.leftovers()), [("earlier run", 1), ("half", 2)]
    )


def test_failure_between_directory_moves_preserves_both_versions(spark, store, amounts):
    store.table("t").replace(amounts(("old", 1)))
    with stopped_while_moving(after=1):
        store.table("t").replace(amounts(("new", 2)))
    assert_rows_equal(store.table("t").read_or_start(amounts()), [("new", 2)])
    assert_rows_equal(spark.read.parquet(*store.leftovers()), [("old", 1)])
    store.table("t").replace(store.table("t").read())
    assert_rows_equal(spark.read.parquet(store.path("t")), [("new", 2)])


def test_uncommitted_table_cannot_be_read(store, amounts):
    with stopped_while_writing("/t/"):
        store.table("t").replace(amounts(("half", 2)))
    assert not store.table("t").exists()
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_columns_are_matched_to_declared_schema_by_name(spark, store):
    stored_df = store.table("t", SCHEMA).replace(
        create_df(spark, [(1, True, "a")], "amount int, other boolean, name string")
    )
    assert (stored_df.schema, stored_df.collect()) == (SCHEMA, [("a", 1)])


def test_empty_partitioned_table_preserves_schema(store, amounts):
    store.table("t", SCHEMA, partition_by="name").replace(amounts())
    stored_df = store.table("t", SCHEMA, partition_by="name").read()
    assert (stored_df.schema, stored_df.count()) == (SCHEMA, 0)


def test_batch_append_is_idempotent(store, amounts):
    log = store.log("t", SCHEMA)
    assert_rows_equal(log.read(), [])
    with stopped_while_writing("/t/"):
        log.append(0, amounts(("a", 1)))
    for batch_id in (0, 0, 1):
        log.append(batch_id, amounts(("a", 1)))
    assert_rows_equal(store.log("t").read(), [("a", 1, 0), ("a", 1, 1)])
    assert_rows_equal(store.spark.read.parquet(log.path), [("a", 1, 0), ("a", 1, 1)])


def test_read_dates_prunes_partitions(spark, store):
    days = [date(2024, 1, 1), date(2024, 1, 2), None]
    log = store.log("t", build_schema(amount=INTEGER, day=DATE), partition_by="day")
    log.append(0, create_df(spark, list(enumerate(days)), "amount long, day date"))
    filtered_df = log.read_dates([days[1], None, date(1999, 1, 1)])
    assert_rows_equal(filtered_df, [(1, days[1], 0), (2, None, 0)])
    assert len(filtered_df.inputFiles()) == 2


def test_upsert_replaces_or_deletes_all_rows_for_key(store, amounts):
    table = store.keyed("t", SCHEMA, ["name"])
    table.upsert(
        0, amounts(("kept", 1), ("changed", 2), ("changed", 3), ("gone", 4), (None, 5))
    )
    table.upsert(
        1,
        amounts(("changed", 6), (None, 7)),
        withdraw=amounts(("changed", 0), ("gone", 0)),
    )
    assert_rows_equal(table.read(), [("kept", 1), ("changed", 6), (None, 7)])


def test_materialize_uses_checkpoint_dir_and_only_scoped_scratch_is_deleted(
    spark, amounts
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    long_lived_df = folders.materialize(amounts(("a", 1)))
    initial_paths = set(checkpoint_dir.iterdir())
    with folders.short_lived_scratch(spark):
        folders.materialize(long_lived_df)
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert_rows_equal(long_lived_df, [("a", 1)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(cluster_session, "scratch")
