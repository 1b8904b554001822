"""Compare corpus queries that are fully expressible in SQL with their SQL definitions."""

import duckdb
import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.llm import queries
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("name", "table"),
    [("repeated_passages", "documents"), ("nearest_vectors", "embeddings")],
)
def test_query_matches_sql_definition(spark, corpus, name, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    result_df = getattr(queries, name)(spark, corpus)
    expected = connection.sql(get_sql_definition(name))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
