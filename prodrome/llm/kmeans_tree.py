"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np

_LLOYD_ITERATIONS = 12
_NODES_PER_PAGE = 256


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. A node's ``children`` are a range of node ids, which is empty for a leaf.

    ``reach`` estimates how much the best inner product in a node's subtree exceeds that of its centroid, for a unit
    query. It makes priorities comparable between high-variance nodes near the root and low-variance leaves, and between
    vectors of different norms.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_rows: int,
        seed: int = 0,
        weight: float = 1.0,
    ) -> KMeansTree:
        """Split ``sample`` with k-means until each leaf has at most ``leaf_rows`` rows or only identical rows.

        Each sampled row represents ``weight`` rows, which keeps ``reach`` comparable across sampling rates.
        """
        rng = np.random.default_rng(seed)
        node_rows, children = [np.arange(len(sample))], []
        for rows in node_rows:
            n_clusters = min(branching, -(-len(rows) // leaf_rows))
            clusters = _k_means(sample[rows], n_clusters, rng) if n_clusters > 1 else []
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            node_rows.extend(rows[cluster] for cluster in clusters)
        centroids = np.array([sample[rows].mean(axis=0) for rows in node_rows])
        # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above their mean.
        std_devs = np.array(
            [np.sqrt(sample[rows].var(axis=0).mean()) for rows in node_rows]
        )
        return cls(
            centroids,
            std_devs * np.sqrt(2 * np.log([weight * len(rows) for rows in node_rows])),
            children,
        )

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a new tree with the given leaves replaced by ``subtrees``. Existing node ids are preserved."""
        centroids = [self.centres.copy()]
        reach = [self.reach.copy()]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            shifted_children = [
                range(child_ids.start + offset, child_ids.stop + offset)
                for child_ids in subtree.children
            ]
            centroids[0][leaf], reach[0][leaf], children[leaf] = (
                subtree.centres[0],
                subtree.reach[0],
                shifted_children[0],
            )
            centroids.append(subtree.centres[1:])
            reach.append(subtree.reach[1:])
            children += shifted_children[1:]
        return KMeansTree(np.concatenate(centroids), np.concatenate(reach), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                leaves[rows] = child_ids.start + _nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child, rows[leaves[rows] == child])
                    for child in np.unique(leaves[rows])
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, most promising first, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)

        # One matrix product per page of nodes is cheaper than one per node, and a search visits few pages of a large tree.
        @cache
        def page_priorities(page: int) -> list[float]:
            nodes = slice(page * _NODES_PER_PAGE, (page + 1) * _NODES_PER_PAGE)
            return (
                -(self.centres[nodes] @ query) - query_norm * self.reach[nodes]
            ).tolist()

        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                for child in child_ids:
                    heapq.heappush(
                        queue,
                        (
                            page_priorities(child // _NODES_PER_PAGE)[
                                child % _NODES_PER_PAGE
                            ],
                            child,
                        ),
                    )
            else:
                yield node


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return each cluster's row indices using k-means++ initialization, or an empty list if the points can't be split."""
    initial_centroids = []
    distances = np.ones(len(points))
    while len(initial_centroids) < n_clusters and distances.any():
        initial_centroids.append(
            points[rng.choice(len(points), p=distances / distances.sum())]
        )
        new_distances = ((points - initial_centroids[-1]) ** 2).sum(axis=1)
        distances = (
            np.minimum(distances, new_distances)
            if len(initial_centroids) > 1
            else new_distances
        )
    centroids = np.array(initial_centroids)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.array([points[cluster].mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
