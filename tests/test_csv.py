"""Tests for CSV parsing and ingestion. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shoptrail.plans import loading
from shoptrail.sources.csv_files import validate_files, unpack_feed
from shoptrail.sources.csv_lines import check_lines, split_fields
from tests import shops
from tests.comparing import assert_rows_equal, to_row_multiset

USERS_HEADER = "user_id,cookie_id,start_date"


def test_split_fields_parses_python_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a", \\é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    lines_df = shops.create_df(
        spark,
        list(enumerate(buffer.getvalue().splitlines())),
        "number int, line string",
    )
    assert dict(lines_df.select("number", split_fields(col("line"))).collect()) == dict(
        enumerate(records)
    )


def test_load_feed_parses_raw_files_and_quarantines_malformed_lines(
    store, tmp_path, caplog
):
    feed_dir = tmp_path / "users"
    feed_dir.mkdir()
    (feed_dir / "week 1+2.csv").write_bytes(
        f"{USERS_HEADER}\r\n1,a,02-01-2024\r\n\r\nx,b,NULL\r\n".encode("utf-8-sig")
    )
    (feed_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b'"user_id","cookie_id","start_date"\n2,"b,c",NULL\n3')
    )
    (feed_dir / "renamed.csv").write_text("id,cookie,since\n4,,\n")

    users_df = loading.load_feed(str(tmp_path), "users", store)

    assert_rows_equal(
        users_df, [(1, "a", date(2024, 1, 2)), (2, "b,c", None), (4, None, None)]
    )
    assert_rows_equal(
        store.table("users_quarantine").read(),
        [
            ("week 1+2.csv", 4, "users", "x,b,NULL\r", "value", 1),
            ("packed.csv.gz", 3, "users", "3", "shape", None),
        ],
    )
    assert_rows_equal(
        store.table("users_file_report").read().drop("feed"),
        [
            ("week 1+2.csv", True, 1, 1, 2),
            ("packed.csv.gz", True, 1, 1, 1),
            ("renamed.csv", False, 1, 0, 1),
        ],
    )
    assert "renamed.csv" in caplog.text and "packed.csv.gz" not in caplog.text


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1_000})
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "long.csv").write_text(
        "".join(f"{number},cookie,\r\n" for number in range(1, 1_001))
    )
    accepted_df = validate_files(spark, str(tmp_path), "users").accepted("line_no")
    assert_rows_equal(
        accepted_df.select("user_id", "line_no"),
        [(number, number) for number in range(2, 1_001)],
    )


@pytest.mark.parametrize("lines_per_piece", [3, 1_000])
def test_unpack_feed_round_trips_lines(spark, tmp_path, lines_per_piece):
    complete_file_rows = [
        line for line in shops.edge_case_shop()["csv_lines"] if line[0] != "gaps.csv"
    ]
    random.Random(0).shuffle(complete_file_rows)
    lines_df = shops.create_df(spark, complete_file_rows, "csv_lines")
    unpack_feed(lines_df, "events", str(tmp_path / "events"), lines_per_piece)
    from_files = validate_files(spark, str(tmp_path), "events")
    from_table = check_lines(lines_df, "events")
    assert to_row_multiset(from_files.rejected()) == to_row_multiset(
        from_table.rejected()
    )
    assert to_row_multiset(
        from_files.accepted("file_name", "line_no")
    ) == to_row_multiset(from_table.accepted("file_name", "line_no"))


def test_max_length_file_names_are_preserved(spark, store, tmp_path):
    names = ["я" * 125 + "1.csv", "語" * 83 + "%2.csv"]
    lines = [
        line
        for name in names
        for line in shops.make_csv_rows(name, "users", USERS_HEADER, "1,a,", "broken")
    ]
    unpack_feed(
        shops.create_df(spark, lines, "csv_lines"), "users", str(tmp_path / "users")
    )
    assert_rows_equal(
        loading.load_feed(str(tmp_path), "users", store), [(1, "a", None)] * 2
    )
    assert_rows_equal(
        store.table("users_quarantine").read().select("file_name", "line_no"),
        [(name, 3) for name in names],
    )


def test_reload_replaces_all_date_partitions(store, tmp_path):
    (tmp_path / "events").mkdir()
    for day in ("01", "02"):
        (tmp_path / "events" / "day.csv").write_text(
            f"{shops.EVENTS_HEADER}\nv,c,1,1,{day}-02-2025 10:00:00\n"
        )
        loading.load_feed(str(tmp_path), "events", store, by_date=True)
    assert [
        path.name for path in Path(store.table("events").location()).glob("*=*")
    ] == ["event_date=2025-02-02"]
    assert_rows_equal(
        store.table("events").read().select("event_date"), [(date(2025, 2, 2),)]
    )


def test_unknown_feed_raises_row_reconciliation_error(spark, store):
    lines_df = shops.create_df(
        spark,
        shops.make_csv_rows("returns.csv", "returns", "order_id", "1"),
        "csv_lines",
    )
    with pytest.raises(loading.RowReconciliationError, match="2 lines of returns.csv"):
        loading.quarantine_delivery(lines_df, store)
