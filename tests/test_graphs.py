"""Tests for graph operators, checked against brute force on hubs, cycles and long chains."""

import math
import random
from collections import defaultdict

import pytest

from kerbline.operators import graphs
from kerbline.session import ROWS_PER_TASK
from tests.brute_force import connected_components
from tests.comparison import assert_same_rows


@pytest.fixture
def staged_tables(monkeypatch) -> list:
    """Record the intermediate tables the operators stage, as a proxy for their pass count."""
    staged, original_stage = [], graphs.stage

    def spy_stage(df, **measures):
        staged.append(original_stage(df, **measures))
        return staged[-1]

    monkeypatch.setattr(graphs, "stage", spy_stage)
    return staged


@pytest.mark.parametrize("block_size", [150, 100_000])
def test_components_are_correct_with_random_locality_hints(
    spark, configure, block_size
):
    configure({ROWS_PER_TASK: block_size})
    rng = random.Random(5)
    ids = rng.sample(range(-(2**61), 2**61), 900)
    pairs = [(ids[n], ids[n + 1]) for n in range(400)]
    pairs += [(ids[500], node) for node in ids[501:700]]
    pairs += [tuple(rng.sample(ids[700:], 2)) for _ in range(90)]
    degenerate_pairs = [(1, 1), (None, ids[0]), (None, None), pairs[0], pairs[0][::-1]]
    edges_df = spark.createDataFrame(
        [(*pair, rng.random()) for pair in pairs + degenerate_pairs],
        "src long, dst long, place double",
    )
    nodes_by_component = defaultdict(set)
    for node, component in graphs.connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == connected_components(
        pairs
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_long_chain_resolves_to_one_component_in_two_passes(
    spark, configure, staged_tables
):
    configure({ROWS_PER_TASK: 5000})
    chain_df = spark.range(40_000).selectExpr(
        "xxhash64(id) src", "xxhash64(id + 1) dst", "id place"
    )
    sizes = graphs.connected_components(chain_df).groupBy("component").count().collect()
    assert [size for _, size in sizes] == [40_001]
    assert len(staged_tables) <= 7


@pytest.mark.parametrize("block_size", [120, 100_000])
def test_distances_match_bellman_ford(spark, configure, block_size):
    configure({ROWS_PER_TASK: block_size})
    rng = random.Random(6)
    pairs = [(n, n + 1) for n in range(300)] + [(400, 401), (402, 402), (5, 6), (6, 5)]
    pairs += [(n, n + rng.randint(0, 25)) for n in rng.sample(range(270), 60)]
    edges = [
        (a, b, rng.randint(0, 40) / 4, n in (0, 200), a)
        for n, (a, b) in enumerate(pairs)
    ]
    dist = {node: math.inf for pair in pairs for node in pair}
    dist |= dict.fromkeys([0, 1, 200, 201], 0.0)
    for _ in dist:
        for a, b, cost, _, _ in edges:
            dist[a], dist[b] = min(dist[a], dist[b] + cost), min(
                dist[b], dist[a] + cost
            )

    schema = "src long, dst long, cost double, is_source boolean, place long"
    result_df = graphs.distances_to_sources(spark.createDataFrame(edges, schema))
    assert dict(result_df.collect()) == {
        n: None if d == math.inf else d for n, d in dist.items()
    }


@pytest.fixture
def solver_passes(monkeypatch) -> list[int]:
    """Record the number of blocks in each pass of a block solver."""
    block_counts = []
    original_per_block = graphs._per_block

    def spy_per_block(df, n_blocks, *solver_args):
        block_counts.append(n_blocks)
        return original_per_block(df, n_blocks, *solver_args)

    monkeypatch.setattr(graphs, "_per_block", spy_per_block)
    return block_counts


@pytest.mark.parametrize("block_size", [100, 200_000])
def test_chain_with_random_locality_hints_takes_few_passes(
    spark, configure, solver_passes, block_size
):
    configure({ROWS_PER_TASK: block_size})
    chain_df = spark.range(400).selectExpr(
        "id src", "id + 1 dst", "2D cost", "id = 0 is_source", "xxhash64(id) place"
    )
    distances = dict(graphs.distances_to_sources(chain_df).collect())
    assert distances == {node: 2 * max(node - 1, 0) for node in range(401)}
    assert solver_passes[0] > 1 and len(solver_passes) <= 9


def test_first_components_pass_runs_in_parallel(spark, solver_passes):
    chain_df = spark.range(1000).selectExpr("id src", "id + 1 dst", "id place")
    assert (
        graphs.connected_components(chain_df).select("component").distinct().count()
        == 1
    )
    assert solver_passes[0] == min(spark.sparkContext.defaultParallelism, 7)


def test_distances_are_correct_on_dense_graph_that_does_not_contract(spark, configure):
    configure({ROWS_PER_TASK: 150})
    pairs = [(a, b) for a in range(30) for b in range(a)]
    edges = [(a, b, float((a - b) ** 2), (a, b) == (1, 0), a) for a, b in pairs]
    schema = "src long, dst long, cost double, is_source boolean, place long"
    result_df = graphs.distances_to_sources(spark.createDataFrame(edges, schema))
    assert dict(result_df.collect()) == {node: max(node - 1, 0) for node in range(30)}


def reference_bfs(edges, seeds: dict) -> dict:
    """Map each reachable node to its depth and the smallest origin at that depth."""
    visited = {node: (0, origin) for node, origin in seeds.items()}
    while True:
        frontier = defaultdict(list)
        for src, dst in edges:
            if src in visited and dst not in visited:
                frontier[dst].append((visited[src][0] + 1, visited[src][1]))
        if not frontier:
            return visited
        visited |= {node: min(candidates) for node, candidates in frontier.items()}


def test_deep_bfs_matches_reference_in_few_passes(spark, staged_tables):
    edges = [(n, n + 1) for n in range(600)] + [
        (600, 3),
        (50, 70),
        (90, 90),
        (900, 1),
        (950, 951),
    ]
    searches = {"a": {0: 8, 900: 7}, "b": {400: 1}, "c": {999: 2}}
    seed_rows = [
        (name, *seed) for name, seeds in searches.items() for seed in seeds.items()
    ]
    result_df = graphs.breadth_first_search(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame(seed_rows, "search string, node long, origin long"),
        ["search"],
    )
    expected = [
        (name, node, *depth_and_origin)
        for name, seeds in searches.items()
        for node, depth_and_origin in reference_bfs(edges, seeds).items()
    ]
    assert_same_rows(result_df.collect(), expected)
    assert len(staged_tables) < 30


def test_bfs_avoids_quadratic_edge_growth_at_hubs(spark, staged_tables):
    edges = [(n, n + 1) for n in range(9)]
    edges += [edge for n in range(100, 200) for edge in ((n, 9), (9, -n))]
    result_df = graphs.breadth_first_search(
        spark.createDataFrame(edges, "src long, dst long"), spark.range(1).toDF("node")
    )
    assert dict(result_df.collect()) == {
        n: depth for n, (depth, _) in reference_bfs(edges, {0: 0}).items()
    }
    assert max(table.count for table in staged_tables) == len(edges)
