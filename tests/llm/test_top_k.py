from math import floor, isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from shoptrail.llm import queries, top_k
from tests.comparing import assert_rows_equal
from tests.llm.corpora import read_stored_rows
from tests.shops import create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows, k=20, query_id_modulus=20):
    valid_rows = [
        (i, v)
        for i, v in rows
        if v is not None and all(x is not None and isfinite(x) for x in v)
    ]
    valid_rows = [(i, [floor(64 * x) for x in v]) for i, v in valid_rows]
    results = []
    for index, (query_id, query) in enumerate(valid_rows):
        if query_id is not None and query_id % query_id_modulus == 0:
            scores = [
                (i, sum(a * b for a, b in zip(query, v)))
                for i, v in valid_rows[:index] + valid_rows[index + 1 :]
            ]
            top_hits = sorted(
                scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0])
            )[:k]
            results += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return results


def test_nearest_vectors_match_brute_force_reference(spark, corpus):
    expected = reference_top_k(
        read_stored_rows(corpus, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(queries.nearest_vectors(spark, corpus), expected)


def test_multi_round_search_handles_ties_duplicates_and_skewed_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 5)) * rng.choice(
        [1 / 64, 1 / 8, 1, 1e6], (400, 1), p=[0.5, 0.3, 0.19, 0.01]
    )
    vectors[::3] = vectors[1]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = top_k.top_inner_products(
        embeddings_df, col("vec_id") % 7 == 0, k=9, block_rows=6, query_rows=25
    )
    assert_rows_equal(result_df, reference_top_k(rows, 9, 7))


def test_handles_fewer_than_k_candidates_negative_scores_and_overflow(spark):
    embeddings_df = create_df(
        spark, [(0, [1.0]), (1, [-0.001]), (2, [-1.0]), (3, [1e300])], EMBEDDINGS_SCHEMA
    )
    assert_rows_equal(
        top_k.top_inner_products(embeddings_df, col("vec_id") == 0),
        [(0, 1, 1, -64), (0, 2, 2, -4_096)],
    )


def test_score_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(4_000, 4)) @ rng.normal(0, 20, (4, 32))
        + rng.normal(size=(4_000, 32))
    ).astype(int)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    indices = np.arange(len(vectors))
    columns = {
        "vector": vectors.tolist(),
        "length": np.linalg.norm(vectors, axis=1),
        "floor": np.full(4_000, -np.inf),
    }
    block = pa.table({"place": indices, "vec_id": indices, **columns})
    pair_counts = []
    exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[-1])) or exact_scores(*args),
    )
    hits = top_k.search_block(
        block.take(indices[::40]), block, np.linalg.svd(vectors.T @ vectors)[0], 4, 5
    )
    assert hits.num_rows == 500 and sum(pair_counts) < 0.02 * 100 * 4_000
