import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, repeat, when

from shoptrail.llm.frames import (
    shard_documents,
    with_global_index,
    shard_count,
    sanitize_text,
)
from shoptrail.llm.kernels.words import CHUNK_BYTES, iter_chunks, split_words
from tests.llm.corpora import lower, words


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aZé \n\v\x85\x00\N{GRINNING FACE}", max_size=12),
        max_size=6,
    ),
    st.integers(1, 30),
)
def test_chunked_word_splitting_matches_reference(texts, chunk_bytes):
    array, actual = pa.array(texts, pa.string()), []
    for chunk in iter_chunks(array, chunk_bytes):
        tokenized = split_words(array[chunk], lower=True)
        actual += pa.LargeListArray.from_arrays(
            tokenized.bounds, tokenized.values.cast(pa.string())
        ).to_pylist()
    assert actual == [words(lower(text)) for text in texts]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    assert (
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
        .select(sanitize_text())
        .first()[0]
        == "a\ufffdb"
    )


def test_global_index_follows_sort_order_and_spreads_skewed_key_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 6_000, 1, 8).select(
        when(col("id") % 2 == 0, 3_000).otherwise(col("id")).alias("value")
    )
    indexed_df = with_global_index(df, [desc("value")])
    actual = sorted((index, value) for value, index in indexed_df.collect())
    assert actual == list(
        enumerate(sorted((row.value for row in df.collect()), reverse=True))
    )
    assert (
        max(spark.read.parquet(file).count() for file in indexed_df.inputFiles())
        < 1_500
    )


def test_duplicate_rows_are_preaggregated_before_sharding(spark):
    duplicates_df = spark.range(0, 9_000, 1, 3).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    assert [row.rows for row in shard_documents(duplicates_df, 5).collect()] == [
        3_000
    ] * 3


def test_shard_count_scales_to_cores_but_is_capped_by_chunk_count(spark):
    texts_df = spark.range(5).select(repeat(lit("a"), CHUNK_BYTES // 2).alias("text"))
    assert shard_count(texts_df, 100 * CHUNK_BYTES) == 1
    assert shard_count(texts_df, 100 * CHUNK_BYTES, fill_cores=True) == min(
        3, spark.sparkContext.defaultParallelism
    )
    assert shard_count(texts_df.limit(0), CHUNK_BYTES, fill_cores=True) == 1
