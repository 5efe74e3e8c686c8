"""Connected components, shortest paths and reachability for graphs of any size and depth.

Road graphs have a diameter of thousands of edges, so advancing one hop per Spark job is too slow.
The component and distance algorithms partition the edges into blocks of bounded size, solve the
blocks in parallel, and continue on the much smaller graph left between the block boundaries. The
`place` column is a locality hint; it affects performance, never the result. Because edges are
partitioned rather than nodes, a high-degree node's edges are distributed over many blocks. Each
pass is materialized as a table in the shared checkpoint directory.
"""

from collections.abc import Callable, Sequence
from math import ceil

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbline.operators import block_solvers
from kerbline.operators.frames import summarise, union
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable, union_staged_tables, stage
from kerbline.session import rows_per_task

# Pickle the solvers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(block_solvers)

_INFINITE_DISTANCE = "double('inf')"
# Hierarchies are rarely deeper than this; beyond it, the search starts doubling its stride.
_LEVELS_BEFORE_DOUBLING = 6
# Squaring adds some links where paths branch; a high-degree node could add an unbounded number.
_MAX_LINK_GROWTH = 8
# Minimum number of edges per block when splitting a graph further to use idle cores.
_MIN_BLOCK_SIZE = 128
# Contraction stops when a pass retains more than this fraction of the edges.
_STALL_RATIO = 0.95


def _partition_into_blocks(edges: StagedTable, spread: bool) -> tuple[DataFrame, int]:
    """Return the edges with a `block` ID, and the block count. `spread` targets one per core."""
    spark = edges.rows.sparkSession
    n_blocks = ceil(edges.count / rows_per_task(spark))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        n_blocks = max(n_blocks, min(cores, edges.count // _MIN_BLOCK_SIZE))
    if n_blocks <= 1:
        return edges.rows.drop("place").selectExpr("*", "0 AS block"), 1
    partitioned = edges.rows.repartitionByRange(n_blocks, "place", "src", "dst").drop(
        "place"
    )
    return partitioned.selectExpr("*", "spark_partition_id() AS block"), n_blocks


def _per_block(
    rows: DataFrame, n_blocks: int, solve: Callable, schema: str
) -> DataFrame:
    return (
        rows.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInPandas(solve, schema)
    )


def _simplify_edges(edges: DataFrame) -> StagedTable:
    """Drop self-loops, edges with a null endpoint and duplicate edges."""
    normalized = edges.where("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "place"
    )
    return stage(summarise(normalized, ["src", "dst"], place="min(place)"))


def _local_roots(
    edges: StagedTable, salt: int, spread: bool
) -> tuple[StagedTable, int]:
    blocks, n_blocks = _partition_into_blocks(edges, spread)

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        return block_solvers.find_local_roots(block, salt)

    return (
        stage(_per_block(blocks, n_blocks, solve, "node long, root long, place int")),
        n_blocks,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for the endpoints of undirected edges (`src`, `dst`, `place`).

    A component is identified by one of its nodes; isolated nodes are omitted. Each pass contracts
    the components found within blocks to single nodes. Even if `place` gives no locality, this
    removes a constant fraction of the nodes, so the number of passes is logarithmic.
    """
    simple_edges = _simplify_edges(edges)
    components = connected_components_from_staged(simple_edges, spread=True)
    simple_edges.folder.discard()
    return components


def connected_components_from_staged(
    edges: StagedTable, spread: bool = False
) -> DataFrame:
    """Compute `connected_components` for staged edges that have no self-loops or null endpoints."""
    remaining, contractions = edges, []
    while True:
        salt = len(contractions)
        roots, n_blocks = _local_roots(remaining, salt, spread and remaining is edges)
        if remaining is not edges:
            remaining.folder.discard()
        if n_blocks == 1:
            break
        leaders = stage(
            summarise(
                roots.rows, ["node"], leader=f"min_by(root, xxhash64(root, {salt}))"
            )
        ).rows
        links = skew_safe_join(roots.rows, leaders.toDF("node", "src"), ["node"])
        remaining = _simplify_edges(
            skew_safe_join(links, leaders.toDF("root", "dst"), ["root"])
        )
        roots.folder.discard()
        contractions.append(leaders)

    components = roots.rows.selectExpr("node", "root AS component")
    for leaders in reversed(contractions):
        expanded = skew_safe_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = stage(
            expanded.selectExpr("node", "nvl(component, leader) AS component")
        ).rows
    return components


def distances_to_sources(edges: DataFrame) -> DataFrame:
    """Return each `node` and its shortest `distance` to any source, or null if unreachable.

    The edges (`src`, `dst`, `cost`, `is_source`, `place`) are undirected, with non-negative costs.
    Both endpoints of an edge with `is_source` are sources.

    Each pass replaces a block's low-degree interior nodes with shortcut edges, and clusters the
    edges around randomly chosen nodes for the next pass. Road graphs therefore shrink by a constant
    factor per pass even if `place` gives no locality. Distances on the remaining graph are then
    propagated back through the contraction levels.
    """
    initialized_edges = edges.selectExpr(
        "*", f"IF(is_source, 0D, {_INFINITE_DISTANCE}) AS offer"
    )
    graph = _keep_min_cost_edges(initialized_edges)
    levels = []
    edge_counts = []
    while True:
        blocks, n_blocks = _partition_into_blocks(graph, spread=not levels)
        if n_blocks == 1:
            break
        blocks = stage(blocks).rows
        edge_counts.append(graph.measures["links"])
        if len(edge_counts) > 2 and edge_counts[-1] >= _STALL_RATIO * edge_counts[-2]:
            blocks = union(
                [
                    blocks,
                    _distances_to_self_loops(
                        _solve_boundary_distances(blocks, n_blocks)
                    ),
                ]
            )
            break
        levels.append((blocks, n_blocks))
        graph.folder.discard()
        graph = _contract_blocks(blocks, n_blocks, salt=len(levels))

    min_distances = summarise(
        _compute_local_distances(blocks, n_blocks), ["node"], best="min(distance)"
    )
    for blocks, n_blocks in reversed(levels):
        self_loops = _distances_to_self_loops(
            _get_block_nodes(blocks).join(stage(min_distances).rows, "node")
        )
        local_distances = _compute_local_distances(
            union([blocks, self_loops]), n_blocks
        )
        min_distances = summarise(local_distances, ["node"], best="min(distance)")
    return min_distances.selectExpr(
        "node", f"nullif(best, {_INFINITE_DISTANCE}) AS distance"
    )


def _keep_min_cost_edges(edges: DataFrame) -> StagedTable:
    min_exprs = {name: f"min({name})" for name in ("cost", "offer", "place")}
    return stage(
        summarise(edges, ["src", "dst"], **min_exprs), links="count_if(src != dst)"
    )


def _get_block_nodes(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("block", "explode(array(src, dst)) AS node").distinct()


def _find_boundary_nodes(blocks: DataFrame) -> DataFrame:
    """Return `block` and `node` for nodes in several blocks, with the lowest block ID as `home`."""
    block_nodes = _get_block_nodes(blocks)
    node_stats = summarise(
        block_nodes, ["node"], home="min(block)", n_blocks="count(*)"
    )
    return block_nodes.join(node_stats.where("n_blocks > 1"), "node")


def _contract_blocks(blocks: DataFrame, n_blocks: int, salt: int) -> StagedTable:
    def solve(block: pd.DataFrame) -> pd.DataFrame:
        return block_solvers.contract_inner_nodes(block, salt)

    rows = union(
        [
            blocks,
            _find_boundary_nodes(blocks).selectExpr(
                "block", "node src", "node dst", "home"
            ),
        ]
    )
    schema = "src long, dst long, cost double, offer double, home int, centre long"
    contracted = _per_block(rows, n_blocks, solve, schema)
    return _keep_min_cost_edges(
        contracted.selectExpr("*", "struct(home, centre) AS place")
    )


def _compute_local_distances(blocks: DataFrame, n_blocks: int) -> DataFrame:
    schema = "block int, node long, distance double"
    return _per_block(blocks, n_blocks, block_solvers.local_distances, schema)


def _distances_to_self_loops(distances: DataFrame) -> DataFrame:
    """Encode known distances as self-loops, so a block's solver receives them with its edges."""
    return distances.selectExpr(
        "block", "node AS src", "node AS dst", "0D AS cost", "best AS offer"
    )


def _solve_boundary_distances(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Return `block`, `node` and the final distance (`best`) of each boundary node.

    This is the fallback for a dense core that doesn't contract. A block is solved again only when
    a neighbouring block finds a shorter path to a shared node.
    """
    initial = _find_boundary_nodes(blocks).selectExpr(
        "block", "node", f"{_INFINITE_DISTANCE} AS best", "true AS stale"
    )
    boundary = stage(initial, stale="count(*)")
    while boundary.measures["stale"]:
        stale_blocks = boundary.rows.where("stale").select("block").distinct()
        active_edges = skew_safe_join(
            union([blocks, _distances_to_self_loops(boundary.rows)]),
            stale_blocks,
            ["block"],
            "left_semi",
        )
        local_distances = stage(
            boundary.rows.join(
                _compute_local_distances(active_edges, n_blocks),
                ["block", "node"],
                "left",
            ).selectExpr("block", "node", "least(best, distance) AS own")
        )
        min_distances = summarise(local_distances.rows, ["node"], best="min(own)")
        boundary.folder.discard()
        boundary = stage(
            local_distances.rows.join(min_distances, "node").selectExpr(
                "block", "node", "best", "best < own AS stale"
            ),
            stale="count_if(stale)",
        )
        local_distances.folder.discard()
    return boundary.rows


def breadth_first_search(
    links: DataFrame, seeds: DataFrame, search_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each `node` reachable from the seeds via directed links (`src`, `dst`), with `depth`.

    Seeds must be unique by `search_keys` and `node`; each value of `search_keys` is an independent
    search. Other seed columns are inherited from the nearest seed, with ties broken by the lowest
    values. Cycles are supported. A deep graph is squared repeatedly, doubling the levels covered
    per pass, as long as the link count stays within a fixed factor of the original.
    """
    keys = [*search_keys, "node"]
    inherited_columns = ["depth", *(name for name in seeds.columns if name not in keys)]
    layers = [
        stage(seeds.selectExpr("*", "0 AS depth").select(*keys, *inherited_columns))
    ]
    if not layers[0].count:
        return layers[0].rows
    graph = stage(links)
    max_links = _MAX_LINK_GROWTH * graph.count
    stride = 1
    current_depth = 0
    can_double = True
    while True:
        visited = union_staged_tables(layers)
        frontier = visited.where(f"depth > {current_depth - stride}").withColumnRenamed(
            "node", "src"
        )
        candidates = skew_safe_join(frontier, graph.rows, ["src"]).selectExpr(
            *search_keys,
            "dst AS node",
            f"depth + {stride} AS depth",
            *inherited_columns[1:],
        )
        nearest = summarise(
            candidates, keys, best=f"min(struct({', '.join(inherited_columns)}))"
        )
        unvisited = nearest.join(visited, keys, "left_anti").select(*keys, "best.*")
        layers.append(stage(unvisited, deepest="max(depth)"))
        current_depth += stride
        if layers[-1].measures["deepest"] != current_depth:
            return union_staged_tables(layers)
        if can_double and current_depth >= _LEVELS_BEFORE_DOUBLING:
            can_double = _count_two_hop_paths(graph.rows) <= max_links
            if can_double:
                graph, stride = _square_graph(graph), 2 * stride


def _count_two_hop_paths(links: DataFrame) -> float:
    endpoints = links.selectExpr("posexplode(array(src, dst)) AS (is_target, node)")
    path_counts = summarise(
        endpoints, ["node"], routes="double(sum(is_target)) * sum(1 - is_target)"
    )
    return path_counts.groupBy().sum("routes").first()[0] or 0


def _square_graph(links: StagedTable) -> StagedTable:
    pairs = links.rows.select("src", "dst")
    two_hop_paths = skew_safe_join(
        pairs.toDF("src", "via"), pairs.toDF("via", "dst"), ["via"]
    )
    squared = stage(two_hop_paths.select("src", "dst").distinct())
    links.folder.discard()
    return squared
