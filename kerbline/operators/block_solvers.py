"""Task-local graph algorithms for one bounded block of edges. See `graphs` for the orchestration."""

import heapq
from itertools import combinations

import numpy as np
import pandas as pd

# Nodes with a higher degree are never contracted, as they would need too many shortcut edges.
_MAX_NEIGHBOURS = 8


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct nodes and the node index of every `src`, then every `dst`."""
    endpoints, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    return nodes, endpoints


def _salted_hash(nodes: np.ndarray, salt: int) -> np.ndarray:
    return pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(salt))


def find_local_roots(edges: pd.DataFrame, salt: int) -> pd.DataFrame:
    """Map each node to its local connected component's root: the node with the lowest salted hash."""
    nodes, endpoints = _index_nodes(edges)
    order = np.argsort(_salted_hash(nodes, salt))
    src, dst = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    sorted_nodes = nodes[order]
    return pd.DataFrame(
        {
            "node": sorted_nodes,
            "root": sorted_nodes[parent],
            "place": edges["block"].iloc[0],
        }
    )


def local_distances(edges: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra on undirected edges, with `offer` as an upper bound on both endpoints' distance."""
    nodes, endpoints = _index_nodes(edges)
    initial_distances = np.full(len(nodes), np.inf)
    np.minimum.at(initial_distances, endpoints, np.tile(edges["offer"], 2))
    arc_order = np.argsort(endpoints)
    neighbours = np.roll(endpoints, len(edges))[arc_order].tolist()
    costs = np.tile(edges["cost"], 2)[arc_order].tolist()
    arc_offsets = [0, *np.bincount(endpoints).cumsum().tolist()]

    distances = initial_distances.tolist()
    queue = sorted(
        (distances[node], node)
        for node in np.flatnonzero(initial_distances < np.inf).tolist()
    )
    while queue:
        distance, node = heapq.heappop(queue)
        if distance == distances[node]:
            for arc in range(arc_offsets[node], arc_offsets[node + 1]):
                neighbour = neighbours[arc]
                new_distance = distance + costs[arc]
                if new_distance < distances[neighbour]:
                    distances[neighbour] = new_distance
                    heapq.heappush(queue, (new_distance, neighbour))
    return pd.DataFrame(
        {"block": edges["block"].iloc[0], "node": nodes, "distance": distances}
    )


def contract_inner_nodes(rows: pd.DataFrame, salt: int) -> pd.DataFrame:
    """Contract the block's inner nodes wherever doing so doesn't increase the edge count.

    Rows with a non-null `home` identify boundary nodes, which are shared with other blocks and
    never contracted. Distances between the remaining nodes are preserved, and their distance bounds
    (`offer`) are emitted as self-loops. Each returned edge has `centre`, the endpoint with the
    lower salted hash, and that endpoint's `home`.
    """
    edges = rows[rows["home"].isna()]
    boundary_nodes = rows[rows["home"].notna()]
    home_blocks = dict(
        zip(boundary_nodes["src"].tolist(), boundary_nodes["home"].astype(int).tolist())
    )
    adjacency, upper_bounds = {}, {}
    for a, b, cost, bound in zip(
        *(edges[c].tolist() for c in ("src", "dst", "cost", "offer"))
    ):
        for node in (a, b):
            adjacency.setdefault(node, {})
            upper_bounds[node] = min(upper_bounds.get(node, np.inf), bound)
        if a != b:
            adjacency[a][b] = adjacency[b][a] = min(adjacency[a].get(b, np.inf), cost)

    pending = list(adjacency)
    while pending:
        neighbours = adjacency.get(node := pending.pop())
        if (
            neighbours is None
            or node in home_blocks
            or len(neighbours) > _MAX_NEIGHBOURS
        ):
            continue
        if sum(b not in adjacency[a] for a, b in combinations(neighbours, 2)) > len(
            neighbours
        ):
            continue
        for a, b in combinations(neighbours, 2):
            adjacency[a][b] = adjacency[b][a] = min(
                adjacency[a].get(b, np.inf), neighbours[a] + neighbours[b]
            )
        for neighbour, cost in adjacency.pop(node).items():
            del adjacency[neighbour][node]
            upper_bounds[neighbour] = min(
                upper_bounds[neighbour], upper_bounds[node] + cost
            )
        pending.extend(neighbours)

    remaining = [
        (a, b, cost, np.inf)
        for a in adjacency
        for b, cost in adjacency[a].items()
        if a < b
    ]
    remaining += [
        (node, node, 0.0, upper_bounds[node])
        for node in adjacency
        if upper_bounds[node] < np.inf
    ]
    dtypes = {"src": "int64", "dst": "int64", "cost": "float64", "offer": "float64"}
    remaining = pd.DataFrame(remaining, columns=list(dtypes)).astype(dtypes)
    src = remaining["src"].to_numpy()
    dst = remaining["dst"].to_numpy()
    centres = np.where(_salted_hash(src, salt) < _salted_hash(dst, salt), src, dst)
    block = rows["block"].iloc[0]
    return remaining.assign(
        home=np.array([home_blocks.get(c, block) for c in centres], "i4"),
        centre=centres,
    )
