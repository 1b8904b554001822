"""Test graph, mining and quantile operators against brute-force results, with data spread across multiple tasks."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.analytics import queries
from shoptrail.definitions import get_sql_definition
from shoptrail.operators import graphs, mining, quantiles
from tests.comparing import assert_rows_equal, connect
from tests.shops import create_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_connected_components_on_long_chains_and_star_graph(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    shuffled = random.Random(0).sample(range(-400, 0), 400)
    edges = [
        *pairwise(range(400)),
        *pairwise(shuffled),
        *((1_000, leaf) for leaf in range(1_001, 1_400)),
    ]
    edges += [(2**62, 2**62), *edges[:20]]
    components = {}
    for node, root in graphs.connected_components(
        create_df(spark, edges, "a long, b long")
    ).collect():
        components.setdefault(root, []).append(node)
    expected = [range(-400, 0), range(400), range(1_000, 1_400), [2**62]]
    assert sorted(map(sorted, components.values())) == list(map(list, expected))


def test_shortest_paths_minimize_hops_and_respect_edge_direction(spark):
    edges = [*pairwise(range(40)), (0, 30), (39, 0), (5, 5), (99, 0)]
    distances_df = graphs.shortest_path_lengths(
        create_df(spark, edges, "a long, b long"), create_df(spark, [(0,)], "node long")
    )
    assert_rows_equal(
        distances_df, [(node, node if node < 30 else node - 29) for node in range(40)]
    )


def create_solver_inputs(spark, constants, matrix):
    weights = [(int(a), int(b), matrix[a, b]) for a, b in zip(*matrix.nonzero())]
    return (
        create_df(spark, list(enumerate(constants)), "node long, x double"),
        create_df(spark, weights, "node long, other long, weight double"),
    )


@pytest.fixture
def linear_system(spark):
    matrix = np.random.default_rng(0).random((9, 9)) / 100
    matrix[8, :8] = 0
    constants = np.array([*range(8), 0], dtype=float)
    return *create_solver_inputs(spark, constants, matrix), np.linalg.solve(
        np.eye(9) - matrix, constants
    )


def test_fixed_point_solves_small_system(linear_system):
    constants_df, weights_df, expected = linear_system
    solution = dict(graphs.solve_fixed_point(constants_df, weights_df).collect())
    assert [solution[node] for node in range(9)] == pytest.approx(expected, rel=1e-11)
    assert solution[8] == 0


def test_fixed_point_solves_large_graph_with_long_visits_without_broadcast(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, **NO_COALESCE_SETTINGS})
    rng = np.random.default_rng(0)
    num_nodes = 2_500
    num_dead_ends = 100
    popularity = 1 / np.arange(1, num_nodes + 1)
    targets = rng.choice(num_nodes, (num_nodes, 8), p=popularity / popularity.sum())
    targets[-num_dead_ends:] = rng.integers(
        num_nodes - num_dead_ends, num_nodes, (num_dead_ends, 8)
    )
    matrix = np.zeros((num_nodes, num_nodes))
    continue_probs = rng.uniform(0.8, 0.97, num_nodes)
    np.add.at(
        matrix, (np.arange(num_nodes)[:, None], targets), continue_probs[:, None] / 8
    )
    constants = np.where(np.isin(np.arange(num_nodes), [3, 40]), 1 - continue_probs, 0)

    solution = dict(
        graphs.solve_fixed_point(
            *create_solver_inputs(spark, constants, matrix)
        ).collect()
    )
    values = [solution[node] for node in range(num_nodes)]
    assert values == pytest.approx(
        np.linalg.solve(np.eye(num_nodes) - matrix, constants), rel=1e-9, abs=1e-18
    )
    assert values[-num_dead_ends:] == [0] * num_dead_ends


def test_fixed_point_raises_when_not_converged(spark):
    constants_df = create_df(
        spark, [(node, 1.0) for node in range(30)], "node long, x double"
    )
    chain_df = create_df(
        spark,
        [(a, b, 1.0) for a, b in pairwise(range(30))],
        "node long, other long, weight double",
    )
    with pytest.raises(graphs.ConvergenceError):
        graphs.solve_fixed_point(constants_df, chain_df, max_passes=8)
    assert dict(
        graphs.solve_fixed_point(constants_df, chain_df).collect()
    ) == pytest.approx({n: 30 - n for n in range(30)})


def test_counts_cooccurrences_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(0)
    baskets = [
        rng.sample(range(-5, 55), rng.choice([0, 1, 2, 3, 5, 60])) for _ in range(200)
    ]
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    counts_df = mining.count_cooccurrences(
        create_df(spark, [(items,) for items in baskets], "basket array<long>"),
        "basket",
    )
    assert_rows_equal(counts_df, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_pruning_preserves_short_subsequences_across_concatenated_chunks(spark, length):
    def get_subsequences(chunks):
        items = [item for chunk in chunks for item in chunk]
        return {
            subsequence
            for size in range(1, length + 1)
            for subsequence in combinations(items, size)
        }

    sequences = [
        (items,) for size in range(8) for items in product(range(3), repeat=size)
    ]
    chunks_df = create_df(spark, sequences, "items array<long>")
    pairs = chunks_df.select(
        "items", mining.prune_sequence(col("items"), length)
    ).collect()
    rng = random.Random(0)
    for sample in [[pair] for pair in pairs] + [
        rng.sample(pairs, 3) for _ in range(100)
    ]:
        original, pruned = zip(*sample)
        assert get_subsequences(pruned) == get_subsequences(original)


def test_pruning_shrinks_long_sequence(spark):
    df = create_df(
        spark, [(random.Random(0).choices(range(20), k=100_000),)], "items array<long>"
    )
    assert len(df.select(mining.prune_sequence(col("items"), 4)).first()[0]) < 400


@pytest.mark.parametrize("bucket_bits", [2, 20])
def test_exact_quantiles(spark, bucket_bits):
    rng = random.Random(0)
    groups = {
        size: [rng.choice([0, rng.randrange(-50, 500)]) for _ in range(size)]
        for size in (1, 2, 11, 500)
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value long",
    )
    probabilities = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    quantiles_df = quantiles.exact_quantiles(
        df, "key", "value", probabilities, bucket_bits
    )
    result = {key: stats for key, *stats in quantiles_df.collect()}
    for key, values in groups.items():
        assert result[key] == pytest.approx(
            [
                len(values),
                np.mean(values),
                *np.quantile(values, list(probabilities.values())),
            ]
        )


@pytest.fixture(params=["awkward_dir", "given_dir"])
def site(request):
    """Return the data directory, viewed page IDs, transition count matrix, and per-page view and purchase counts.

    Purchases are attributed to the visit's exit page.
    """
    data_dir = request.getfixturevalue(request.param)
    page_views = (
        connect(data_dir)
        .sql(
            f"SELECT page_id, next_page, purchased FROM ({get_sql_definition('page_views')})"
        )
        .fetchall()
    )
    page_index = {
        page: index for index, page in enumerate(sorted({row[0] for row in page_views}))
    }
    transitions = np.zeros((len(page_index), len(page_index)))
    views = np.zeros(len(page_index))
    purchases = np.zeros(len(page_index))
    for page, next_page, purchased in page_views:
        views[page_index[page]] += 1
        if next_page is None:
            purchases[page_index[page]] += purchased
        else:
            transitions[page_index[page], page_index[next_page]] += 1
    return data_dir, list(page_index), transitions, views, purchases


def test_page_importance_matches_stationary_distribution(spark, site):
    data_dir, pages, transitions, _, _ = site
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0,
        0.85 * transitions / np.maximum(out_degree, 1) + 0.15 / len(pages),
        1 / len(pages),
    )
    result = queries.page_importance(spark, data_dir).toPandas().sort_values("page_id")
    assert list(result.page_id) == pages
    assert list(result.moves_in) == list(transitions.sum(axis=0))
    assert list(result.importance) == pytest.approx(
        np.linalg.matrix_power(transition_probs, 512)[0], rel=1e-9
    )


def test_purchase_probability_matches_markov_chain_solution(spark, site):
    data_dir, pages, transitions, views, purchases = site
    purchase_probs = remaining_views = np.zeros(len(pages))
    for _ in range(2_000):
        purchase_probs = (purchases + transitions @ purchase_probs) / views
        remaining_views = transitions @ (1 + remaining_views) / views
    result = (
        queries.purchase_chance_by_page(spark, data_dir)
        .toPandas()
        .sort_values("page_id")
    )
    assert (list(result.page_id), list(result.views)) == (pages, list(views))
    assert list(result.purchase_chance) == pytest.approx(
        purchase_probs, rel=1e-9, abs=0
    )
    assert list(result.remaining_views) == pytest.approx(
        remaining_views, rel=1e-9, abs=0
    )
