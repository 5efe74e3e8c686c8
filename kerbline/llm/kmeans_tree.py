"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

_ITERATIONS = 10


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each point to each centre. Fast, but only as precise as the squared norms."""
    norms = np.square(points).sum(axis=1)[:, None] + np.square(centres).sum(axis=1)
    return norms - 2 * (points @ centres.T)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. A node's `children` are a range of node ids, empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, n_leaves: int, branching: int) -> "KMeansTree":
        """Split the sample until each leaf holds about 1 / `n_leaves` of it. Identical points share a leaf."""
        rng = np.random.default_rng(0)
        leaf_size = ceil(len(sample) / n_leaves)
        centres = [sample.mean(axis=0)]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(centres):
            indices = members[len(children)]
            clusters = _run_kmeans(
                sample[indices], min(round(len(indices) / leaf_size), branching), rng
            )
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [sample[indices[cluster]].mean(axis=0) for cluster in clusters]
            members += [indices[cluster] for cluster in clusters]
        return cls(np.array(centres), children)

    def grafted(self, subtrees: dict[int, "KMeansTree"]) -> "KMeansTree":
        """Return a new tree in which each given leaf becomes the root of its subtree."""
        centres = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            root_children, *other_children = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children[leaf] = root_children
            children += other_children
            centres.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point reaches by always descending to the nearest child."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if (children := self.children[node]) and len(indices):
                nearest = squared_distances(
                    points[indices], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent pushes the unexplored branches onto a priority queue keyed by distance from the
        point, and the next descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                centres = self.centres[children.start : children.stop]
                distances = np.square(centres - point).sum(axis=1).tolist()
                (_, node), *unexplored = sorted(zip(distances, children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _run_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ seeding.

    Return the point indices of up to k clusters, or an empty list if there are fewer than two.
    """
    centres, min_distances = [], np.ones(len(points))
    while len(centres) < k and min_distances.any():
        centres.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        new_distances = np.square(points - centres[-1]).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, new_distances)
            if len(centres) > 1
            else new_distances
        )
    clusters = []
    for _ in range(_ITERATIONS if len(centres) > 1 else 0):
        nearest = squared_distances(points, np.array(centres)).argmin(axis=1)
        clusters = [
            np.flatnonzero(nearest == cluster) for cluster in np.unique(nearest)
        ]
        centres = [points[cluster].mean(axis=0) for cluster in clusters]
    return clusters if len(clusters) > 1 else []
