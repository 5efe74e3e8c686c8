"""Vectorized BK-trees (Burkhard and Keller) over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query
with radius r at distance d from a node only needs to search the children d - r to d + r.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from kerbline.llm.arrays import (
    distinct,
    find,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    sort_order,
)

# For each distance from 0 to 64, a bitmask of the edges up to that distance.
_EDGE_MASKS_BY_DISTANCE = np.array(
    [2**distance - 1 for distance in range(65)], np.uint64
)
_VISITS_PER_BATCH = 2**13
_MIXED = -1


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree for each of the sorted `keys`.

    Nodes are numbered in level order, roots first. Bit d - 1 of a node's `edges` is set if it has
    a child at distance d, and a popcount of those bits gives the child's position.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build all trees level by level, equivalent to inserting each value under its key."""
        order = np.argsort(keys, kind="stable")
        pending = values[order]
        is_node = run_start_mask(keys[order])
        root_keys = keys[order][is_node]
        levels = []
        edges = []
        while len(pending):
            levels.append(pending[is_node])
            parents = np.cumsum(is_node) - 1
            distances = np.bitwise_count(pending ^ levels[-1][parents])
            order = sort_order([parents, distances])
            order = order[distances[order] > 0]
            pending = pending[order]
            parents = parents[order]
            distances = distances[order]
            is_node = run_start_mask(parents, distances)
            edges.append(np.zeros_like(levels[-1]))
            np.bitwise_or.at(
                edges[-1], parents[is_node], np.uint64(1) << distances[is_node] - 1
            )
        return cls(root_keys, np.concatenate(levels), np.concatenate(edges))

    def connect(
        self, keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> list[np.ndarray]:
        """Link each query to all values within `radius` in its key's tree.

        Returns the connected components as two parallel arrays: every member other than its
        component's representative, and that representative. Subtrees that are already entirely
        in the query's component are pruned, which avoids pairwise comparisons in dense clusters.
        """
        vertices = distinct(np.concatenate([self.values, queries]))
        node_vertices = np.searchsorted(vertices, self.values)
        query_vertices = np.searchsorted(vertices, queries)
        child_offsets = len(self.keys) + sizes_to_offsets(np.bitwise_count(self.edges))
        labels = np.arange(len(vertices))
        subtree_labels = self._sole_leaders(node_vertices, child_offsets)

        roots = find(self.keys, keys)
        stack = [np.stack([query_vertices, roots])[:, roots < len(self.keys)]]
        matches, n_visits = [], 0
        while stack:
            visits = stack.pop()
            if visits.shape[1] > _VISITS_PER_BATCH:
                stack.append(visits[:, _VISITS_PER_BATCH:])
            query_ids, nodes = visits[:, :_VISITS_PER_BATCH]
            needs_visit = subtree_labels[nodes] != labels[query_ids]
            query_ids, nodes = query_ids[needs_visit], nodes[needs_visit]
            distances = np.bitwise_count(
                vertices[query_ids] ^ self.values[nodes]
            ).astype(np.int64)
            if (
                is_match := (distances <= radius)
                & (labels[query_ids] != labels[node_vertices[nodes]])
            ).any():
                matches.append(
                    np.stack([query_ids[is_match], node_vertices[nodes[is_match]]])
                )
            child_start, child_end = (
                np.bitwise_count(
                    self.edges[nodes] & _EDGE_MASKS_BY_DISTANCE.take(limit, mode="clip")
                )
                for limit in (distances - radius - 1, distances + radius)
            )
            if (n_children := child_end - child_start).any():
                children = ranges(child_offsets[nodes] + child_start, n_children)
                stack.append(np.stack([np.repeat(query_ids, n_children), children]))
            # Merging components costs about as much as visiting every node once.
            n_visits += len(query_ids)
            if matches and (n_visits > len(node_vertices) or not stack):
                labels = _union_pairs(labels, *np.concatenate(matches, axis=1))
                subtree_labels = self._sole_leaders(
                    labels[node_vertices], child_offsets
                )
                matches, n_visits = [], 0
        members = np.flatnonzero(labels != np.arange(len(vertices)))
        return [vertices[members], vertices[labels[members]]]

    def _sole_leaders(
        self, labels: np.ndarray, child_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the component label shared by each node's entire subtree, or `_MIXED`."""
        subtree_labels = labels.copy()
        level_offsets = [0, len(self.keys)]
        while level_offsets[-1] < len(subtree_labels):
            level_offsets.append(child_offsets[level_offsets[-1]])
        for start, end in zip(level_offsets[-3::-1], level_offsets[-2::-1]):
            parents = np.repeat(
                np.arange(start, end), np.diff(child_offsets[start : end + 1])
            )
            subtree_labels[
                parents[
                    subtree_labels[end : end + len(parents)] != subtree_labels[parents]
                ]
            ] = _MIXED
        return subtree_labels


def _union_pairs(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components by hooking and pointer jumping, and return the new labels."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
    return labels
