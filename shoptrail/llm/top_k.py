"""Exact top-k inner product search, with norm ordering and SVD-based pruning (after Li et al., 2017).

Candidates are scanned in descending norm order. A query terminates early once its norm times the
next candidate's falls below its k-th best score. Vectors are also rotated into the SVD basis, which
concentrates most of an inner product in the leading components. That partial sum plus the product
of the residual norms is an upper bound on the score (Cauchy-Schwarz), and exact integer scores are
computed only for pairs whose bound reaches the k-th best score.

Candidate blocks are cogrouped with query blocks in rounds of increasing size. Between rounds the running
top-k is merged and materialized, and finished queries are dropped. Only the rotation is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from shoptrail.llm.frames import with_global_index
from shoptrail.sources.folders import materialize

_HITS_SCHEMA = "query_place long, query_id long, vec_id long, score long"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
# Inner products of vectors below this norm cannot overflow a long.
_MAX_NORM = 3e9
# Bounds are computed in floating point, so they are widened by this fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-9
# Fraction of the total energy (sum of squared norms) that the leading components must capture.
_LEADING_ENERGY_RATIO = 0.8
_ROUND_GROWTH_FACTOR = 8
_QUERY_BATCH_SIZE = 2_048
_CANDIDATE_BATCH_SIZE = 512
_COMPONENTS_PER_BATCH = 1 << 18


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_svd_rotation(rows: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, computed from the Gram matrix, and the number of leading components."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = rows.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    basis, energies, _ = np.linalg.svd(cells["value"].to_numpy().reshape(dim, dim))
    return (
        basis,
        int(
            np.searchsorted(np.cumsum(energies), _LEADING_ENERGY_RATIO * energies.sum())
        )
        + 1,
    )


class _RotatedVectors(NamedTuple):
    places: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    residual_lengths: np.ndarray


def _rotate_vectors(
    rows: pa.Table, basis: np.ndarray, num_leading: int
) -> _RotatedVectors:
    matrix = _to_matrix(rows["vector"].combine_chunks(), len(basis))
    rotated = matrix @ basis
    residual_norms = np.linalg.norm(rotated[:, num_leading:], axis=1)
    return _RotatedVectors(
        rows["place"].to_numpy(),
        matrix,
        rows["length"].to_numpy(),
        rotated[:, :num_leading],
        residual_norms,
    )


def _exact_scores(
    queries: _RotatedVectors,
    candidates: _RotatedVectors,
    asking: np.ndarray,
    found: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(asking), np.int64)
    batch_size = max(1, _COMPONENTS_PER_BATCH // queries.exact.shape[1])
    for start in range(0, len(asking), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.exact[asking[pairs]], candidates.exact[found[pairs]]
        )
    return scores


def search_block(
    query_rows: pa.Table, block: pa.Table, basis: np.ndarray, num_leading: int, k: int
) -> pa.Table:
    """Return each query's top `k` candidates in one block, among those that meet its score threshold (`floor`)."""
    block = block.sort_by("place")
    queries = _rotate_vectors(query_rows, basis, num_leading)
    candidates = _rotate_vectors(block, basis, num_leading)
    ids = block["vec_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    thresholds = query_rows["floor"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    start, stop = 0, min(k + 1, _CANDIDATE_BATCH_SIZE)
    while start < len(ids):
        norm_bounds = queries.lengths * candidates.lengths[start]
        active = np.flatnonzero(norm_bounds * (1 + _BOUND_TOLERANCE) >= thresholds)
        if not len(active):
            break
        upper_bounds = queries.leading[active] @ candidates.leading[start:stop].T
        upper_bounds += np.outer(
            queries.residual_lengths[active], candidates.residual_lengths[start:stop]
        )
        query_idx, candidate_idx = np.nonzero(
            upper_bounds >= (thresholds - norm_bounds * _BOUND_TOLERANCE)[active, None]
        )
        query_idx = active[query_idx]
        candidate_idx = candidate_idx + start
        scores = _exact_scores(queries, candidates, query_idx, candidate_idx)
        is_hit = (scores >= thresholds[query_idx]) & (
            queries.places[query_idx] != candidates.places[candidate_idx]
        )

        top_k = np.hstack(
            [top_k, np.stack([query_idx, candidate_idx, scores])[:, is_hit]]
        )
        top_k = top_k[:, np.lexsort((ids[top_k[1]], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
        start = stop
        stop = stop + min(stop, _CANDIDATE_BATCH_SIZE)
    query_idx, candidate_idx, scores = top_k
    query_ids = query_rows["vec_id"].take(query_idx)
    candidate_ids = block["vec_id"].take(candidate_idx)
    columns = [queries.places[query_idx], query_ids, candidate_ids, scores]
    return pa.table(columns, names=["query_place", "query_id", "vec_id", "score"])


def _quantise_embeddings(
    embeddings: DataFrame, is_query: Column, scale: float
) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * float(scale))
    vectors = embeddings.filter(forall(scaled, lambda x: F.abs(x) < _MAX_NORM)).select(
        col("vec_id").cast("long"),
        is_query.alias("is_query"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return vectors.withColumn("length", norm).filter(col("length") < _MAX_NORM)


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    scale: float = 64,
    block_rows: int = 16_384,
    query_rows: int = 16_384,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for the top `k` other rows of each row matching `is_query`.

    `embeddings` has `vec_id` and `embedding`. Each component x is quantised to floor(`scale` * x), and
    the score is the exact inner product. Ties are broken by ascending id, nulls last. A task compares up to
    `block_rows` candidates with about `query_rows` queries, or fewer if needed to use all cores. Larger
    blocks shuffle fewer copies of each vector; block sizes do not affect the result.

    Vectors are excluded if they are null, contain null or non-finite components, or have a norm too large
    for 64-bit scores. Lower-dimensional vectors are zero-padded. Duplicate rows count as separate queries
    and candidates. If there are fewer than `k` candidates, all are returned. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = embeddings.sparkSession
    vectors = with_global_index(
        _quantise_embeddings(embeddings, is_query, scale),
        [desc("length"), col("vec_id")],
    )
    row_count, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    top_k = spark.createDataFrame([], _HITS_SCHEMA).limit(0).withColumn("rank", lit(1))
    if row_count:
        rotation = spark.sparkContext.broadcast(
            _compute_svd_rotation(vectors, max(1, dim))
        )

    def search_cogroup(queries: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            queries.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(queries) or 1, _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            search_block(batch, block, *rotation.value, k) for batch in batches
        )

    vector_columns = ["place", "vec_id", "vector", "length"]
    block_rows = max(1, min(block_rows, ceil(row_count / _ROUND_GROWTH_FACTOR)))
    start_block = 0
    block_count = ceil(row_count / block_rows)
    while start_block < block_count:
        stop_block = min(block_count, max(1, start_block * _ROUND_GROWTH_FACTOR))
        candidates = vectors.filter(
            col("place").between(start_block * block_rows, stop_block * block_rows - 1)
        )
        max_norm = candidates.agg(F.max("length")).first()[0]
        kth_scores = top_k.filter(col("rank") == k).select(
            col("query_place").alias("place"), "score"
        )
        queries = vectors.filter("is_query").join(kth_scores, "place", "left")
        threshold = coalesce(col("score").cast("double"), lit(-np.inf))
        queries = queries.select(*vector_columns, threshold.alias("floor"))
        queries = materialize(
            queries.filter(
                col("length") * max_norm * (1 + _BOUND_TOLERANCE) >= col("floor")
            )
        )
        query_count = queries.count()
        if not query_count:
            break

        cores_per_block = ceil(
            spark.sparkContext.defaultParallelism / (stop_block - start_block)
        )
        group_count = max(
            ceil(query_count / query_rows), min(query_count, cores_per_block)
        )
        queries = queries.withColumn(
            "group", pmod(xxhash64("place"), lit(group_count)).cast("int")
        )
        queries = queries.withColumn(
            "block", explode(sequence(lit(start_block), lit(stop_block - 1)))
        )
        candidates = candidates.select(
            *vector_columns, floor(col("place") / block_rows).cast("int").alias("block")
        )
        candidates = candidates.withColumn(
            "group", explode(sequence(lit(0), lit(group_count - 1)))
        )
        hits = (
            queries.groupBy("group", "block")
            .cogroup(candidates.groupBy("group", "block"))
            .applyInArrow(search_cogroup, _HITS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_place").orderBy(
            desc("score"), asc_nulls_last("vec_id")
        )
        rank = row_number().over(rank_window)
        top_k = materialize(
            top_k.drop("rank")
            .unionByName(hits)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        start_block = stop_block
    return top_k.select("query_id", "rank", "vec_id", "score")
