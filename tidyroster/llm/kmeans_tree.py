"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 12


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition the points into at most ``k`` non-empty clusters."""
    unique_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )[1]
    centroids = points[
        rng.choice(unique_indices, min(k, len(unique_indices)), replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroid(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        previous = centroids
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        if np.array_equal(previous, centroids):
            break
    return clusters


class KMeansTree:
    """Splits ``sample`` by k-means until each leaf has at most ``leaf_rows`` rows or only duplicates.

    Leaves are numbered depth first, so leaves with nearby ids are close in space.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self.leaf_count = 0
        # Each internal node stores its children's centroids, extents and ids. A leaf child is
        # encoded as the bitwise complement of its leaf id.
        self._nodes: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
        stack = [(sample, [], 0)]
        while stack:
            points, siblings, depth = stack.pop()
            k = min(branching, math.ceil(len(points) / leaf_rows))
            clusters = _kmeans(points, k, rng) if k > 1 else [points]
            if depth and len(clusters) == 1:
                siblings.append(~self.leaf_count)
                self.leaf_count += 1
                continue
            siblings.append(len(self._nodes))
            centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
            children: list[int] = []
            self._nodes.append(
                (centroids, np.array(list(map(_cluster_extent, clusters))), children)
            )
            stack += [(cluster, children, depth + 1) for cluster in reversed(clusters)]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at each level."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = ~node
                continue
            centroids, _, children = self._nodes[node]
            labels = _nearest_centroid(points[rows], centroids)
            stack += [
                (children[label], rows[labels == label]) for label in np.unique(labels)
            ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritized by their branch's estimated maximum inner product with ``query``."""
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield ~node
                continue
            centroids, extents, children = self._nodes[node]
            for entry in zip((-(centroids @ direction + extents)).tolist(), children):
                heapq.heappush(queue, entry)


def _cluster_extent(cluster: np.ndarray) -> float:
    """Estimate how far a cluster extends from its centroid along a typical direction."""
    return math.sqrt(2 * math.log(len(cluster)) * cluster.var(axis=0).mean())
