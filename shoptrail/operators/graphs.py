"""Iterative graph algorithms on edge tables with integer node ids.

Results are checkpointed to shared storage after every iteration, or every few. This keeps query
plans short and limits recomputation after executor loss to the work since the last checkpoint.
"""

from __future__ import annotations

import logging
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators import kernels
from shoptrail.sources.folders import materialize

logger = logging.getLogger(__name__)

_ITERATIONS_PER_CYCLE = 8


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(col("node").alias(column), col("root").alias("relabelled"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("relabelled", column))
        .drop("relabelled")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each endpoint of the undirected edges (`a`, `b`). Connected nodes share a root.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each task merges the nodes connected by
    its local edges, and edges between merged nodes carry over to the next iteration. An iteration removes at
    least a quarter of the nodes on average, so even long chains take a logarithmic number of iterations.
    """
    root_mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    for seed in count():
        ranked = edges.withColumns(
            {f"priority_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
        )
        local_roots = ranked.mapInArrow(
            kernels.find_local_roots, "node bigint, root bigint"
        )
        min_hash_root = min_by("root", xxhash64("root", lit(seed)))
        roots = materialize(
            local_roots.groupBy("node").agg(min_hash_root.alias("root"))
        )
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).filter(
            col("a") != col("b")
        )
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
        root_mappings.append(roots)
    for mapping in reversed(root_mappings):
        roots = materialize(_relabel(mapping, "root", roots))
    return roots.select("node", "root")


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (`node`, `hops`) with each reachable node's shortest distance from any source `node`.

    Edges are directed from `a` to `b`. Each task traverses its local edges as far as possible, so an
    iteration advances at least one hop and usually many. The search stops when no distance improves.
    """
    edges = materialize(edges.select("a", "b"))
    distances = materialize(sources.select("node", lit(0).alias("hops")).distinct())
    while True:
        edges_with_hops = edges.join(
            distances.withColumnRenamed("node", "a"), "a", "left"
        )
        local_distances = edges_with_hops.mapInArrow(
            kernels.follow_edges, "node bigint, found int"
        )
        nodes = distances.unionByName(
            local_distances, allowMissingColumns=True
        ).groupBy("node")
        nodes = materialize(
            nodes.agg(
                F.min("hops").alias("before"),
                F.min(least("hops", "found")).alias("hops"),
            )
        )
        distances = nodes.drop("before")
        if nodes.filter(~col("hops").eqNullSafe(col("before"))).isEmpty():
            return distances


def _iteration_aggregates(value_cols: list[str]) -> list[list[Column]]:
    """Build each iteration's aggregates for a node's previous and next values, named `<name>_<iteration>`."""
    history_aggs, iteration_aggs = [], []
    for i in range(_ITERATIONS_PER_CYCLE):
        # A node's constant term is a self-edge with a null weight, so that row carries the node's own history.
        history_aggs += [
            F.max(when(col("weight").isNull(), col(f"{c}_{i}"))).alias(f"{c}_{i}")
            for c in value_cols
        ]
        next_aggs = [
            F.sum(coalesce(c, col("weight") * col(f"{c}_{i}"))).alias(f"{c}_{i + 1}")
            for c in value_cols
        ]
        iteration_aggs.append([*history_aggs, *next_aggs])
    return iteration_aggs


def _run_cycle(
    terms: DataFrame,
    values: DataFrame,
    value_cols: list[str],
    iteration_aggs: list[list[Column]],
) -> DataFrame:
    """Run one cycle and return each node's values before and after every iteration."""
    history = values.select(
        "node", *(col(name).alias(f"{name}_0") for name in value_cols)
    )
    for aggregates in iteration_aggs:
        history = (
            terms.join(history.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(*aggregates)
        )
    return materialize(history)


def _iteration_deltas(name: str) -> list[Column]:
    return [
        after - before
        for before, after in pairwise(
            col(f"{name}_{i}") for i in range(_ITERATIONS_PER_CYCLE + 1)
        )
    ]


def _solve_extrapolation_weights(
    inner_products: list[float],
) -> tuple[np.ndarray, float]:
    """Return the weights, summing to 1, that minimise the norm of the combined deltas, and that squared norm."""
    gram = np.zeros((_ITERATIONS_PER_CYCLE, _ITERATIONS_PER_CYCLE))
    gram[np.triu_indices_from(gram)] = gram.T[np.triu_indices_from(gram)] = (
        inner_products
    )
    norms = np.sqrt(np.maximum(gram.diagonal(), 1e-200))
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-14 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    return weights / weights.sum(), 1 / abs(weights.sum())


def solve_fixed_point(
    constants: DataFrame,
    weights: DataFrame,
    *,
    tolerance: float = 1e-12,
    max_passes: int = 20_000,
) -> DataFrame:
    """Solve `x[node] = constant[node] + sum(weight * x[other])` for each value column of `constants`.

    `constants` has one row per `node`. `weights` has (`node`, `other`, `weight`) between those nodes, and must
    be substochastic, like the transient part of an absorbing Markov chain. All values must be non-negative.

    An iteration is one sparse matrix-vector product: a join and an aggregation. After each cycle of eight,
    the iterates are combined to minimise the residual (reduced rank extrapolation), which needs only 36
    sums. An extrapolation that doesn't improve on the last accepted one is skipped, which preserves the
    convergence guarantee. A node with no path to a non-zero constant stays exactly 0.
    """
    value_cols = [name for name in constants.columns if name != "node"]
    terms = materialize(
        constants.withColumn("other", col("node")).unionByName(
            weights, allowMissingColumns=True
        )
    )
    values = terms.filter(col("weight").isNull())
    best_residuals = dict.fromkeys(value_cols, np.inf)
    deltas = {name: _iteration_deltas(name) for name in value_cols}
    latest = {c: col(f"{c}_{_ITERATIONS_PER_CYCLE}") for c in value_cols}

    def build_convergence_stats(name: str) -> Column:
        inner_products = [
            F.sum(a * b) for i, a in enumerate(deltas[name]) for b in deltas[name][i:]
        ]
        return struct(
            count_if(F.abs(deltas[name][-1]) > tolerance * latest[name]),
            array(*inner_products),
        )

    stats_aggs = list(map(build_convergence_stats, value_cols))
    iteration_aggs = _iteration_aggregates(value_cols)
    for iterations in range(
        _ITERATIONS_PER_CYCLE, max_passes + 1, _ITERATIONS_PER_CYCLE
    ):
        history = _run_cycle(terms, values, value_cols, iteration_aggs)
        stats = dict(zip(value_cols, history.agg(*stats_aggs).first()))
        unconverged = {
            name: inner_products
            for name, (changed_count, inner_products) in stats.items()
            if changed_count
        }
        estimates = dict(latest)
        for name, inner_products in unconverged.items():
            coeffs, residual = _solve_extrapolation_weights(inner_products)
            if residual < 0.9 * best_residuals[name]:
                correction = sum(
                    delta * float(coeff)
                    for delta, coeff in zip(deltas[name][1:], np.cumsum(coeffs))
                )
                estimates[name], best_residuals[name] = (
                    greatest(latest[name] - correction, lit(0.0)),
                    residual,
                )
        values = history.select(
            "node", *(value.alias(name) for name, value in estimates.items())
        )
        if not unconverged:
            logger.info("The values settled after %d passes", iterations)
            return values
    raise ConvergenceError(
        f"values still moved by more than {tolerance} after {max_passes} passes"
    )
