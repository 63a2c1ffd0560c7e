"""Balanced centroids and their search graph: the part of a vector index that every task holds in memory."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np

from castline.llm.ragged import RaggedArray

_SPLIT_ITERATIONS = 8
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 24

# Search points in batches of at most this many point-centroid pairs.
_PAIRS_PER_BATCH = 2**19
_ELEMENTS_PER_BATCH = 2**21


def squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance between each pair `left[left_rows[i]]` and `right[right_rows[i]]`."""
    distances = np.empty(len(left_rows), np.float32)
    batch_size = max(1, _ELEMENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(distances), batch_size):
        diffs = (
            left[left_rows[start : start + batch_size]]
            - right[right_rows[start : start + batch_size]]
        )
        distances[start : start + batch_size] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def compute_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute the centroids of `num_clusters` equal-sized clusters using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = np.subtract(*rng.choice(points, 2, replace=False))
    for _ in range(_SPLIT_ITERATIONS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        (
            compute_balanced_centroids(low, num_clusters // 2, rng),
            compute_balanced_centroids(high, num_clusters - num_clusters // 2, rng),
        )
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with long-range links at power-of-two offsets in bisection order."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        num_nodes = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        degree = min(_GRAPH_DEGREE, num_nodes - 1)
        nearest_links = [
            np.argpartition(squared_norms - 2 * block @ centroids.T, degree, axis=1)[
                :, : degree + 1
            ].copy()
            for block in np.array_split(
                centroids, 1 + num_nodes**2 // _ELEMENTS_PER_BATCH
            )
        ]
        long_range_links = (
            np.arange(num_nodes)[:, None] + 2 ** np.arange(num_nodes.bit_length())
        ) % num_nodes
        return cls(
            centroids,
            np.hstack((np.vstack(nearest_links), long_range_links)).astype(np.int32),
        )

    def search(
        self, points: np.ndarray, max_ratio: float, min_results: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each point's approximate nearest centroids, nearest first, and their squared distances.

        Includes the `min_results` nearest, plus any whose squared distance is at most `max_ratio` times the smallest.
        """
        batch_size = max(1, _PAIRS_PER_BATCH // len(self.centroids))
        results = [
            self._walk(points[start : start + batch_size], max_ratio, min_results)
            for start in range(0, len(points), batch_size)
        ]
        return RaggedArray.stacked(
            [node_ids for node_ids, _ in results]
        ), np.concatenate([distances for _, distances in results])

    def _walk(
        self, points: np.ndarray, max_ratio: float, min_results: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Run a vectorized beam search for all points. The beam widens to include every centroid within `max_ratio`."""
        num_nodes = len(self.centroids)
        visited = np.zeros(len(points) * num_nodes, bool)
        frontier = (
            np.arange(len(points))[:, None] * num_nodes
            + np.arange(0, num_nodes, isqrt(num_nodes))
        ).ravel()
        candidates = np.empty(0, np.int64)
        distances = np.empty(0, np.float32)
        while len(frontier):
            visited[frontier] = True
            num_expanded = len(candidates)
            candidates = np.append(candidates, frontier)
            distances = np.append(
                distances,
                squared_distances(
                    points, frontier // num_nodes, self.centroids, frontier % num_nodes
                ),
            )
            # Non-negative floats sort like their bit patterns, so one key orders by point, distance and centroid.
            point_ids, node_ids = np.divmod(candidates, num_nodes)
            ranking = RaggedArray(
                np.argsort(
                    (point_ids << 31 | distances.view(np.int32)) * num_nodes + node_ids
                ),
                np.bincount(point_ids),
            )
            min_distances = np.repeat(
                distances[ranking.values[ranking.bounds[:-1]]], ranking.lengths
            )
            within_ratio = distances[
                ranking.values
            ] <= max_ratio * min_distances.astype(float)
            selected = ranking.where(within_ratio | (ranking.places < min_results))
            result = (
                RaggedArray(node_ids[selected.values], selected.lengths),
                distances[selected.values],
            )

            beam = ranking.values[
                within_ratio | (ranking.places < max(min_results, _BEAM_WIDTH))
            ]
            to_expand = candidates[beam[beam >= num_expanded]]
            candidates = candidates[beam]
            distances = distances[beam]
            reached = np.zeros_like(visited)
            for neighbour_ids in self.links[to_expand % num_nodes].T:
                reached[to_expand - to_expand % num_nodes + neighbour_ids] = True
            frontier = np.flatnonzero(reached & ~visited)
        return result

    def homes(
        self, points: np.ndarray, max_ratio: float, max_replicas: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Assign each point to at most `max_replicas` posting lists: the nearest, plus others within `max_ratio`.

        Also returns each assignment's margin: its squared distance divided by that of the nearest centroid.

        A centroid is pruned if, seen from the point, it lies behind one already selected. A query that probes its
        list would usually probe the other too, so pruning spreads the replicas in different directions.
        """
        neighbours, distances = self.search(points, max_ratio, 1)
        point_ids = neighbours.rows
        is_candidate = np.ones(len(point_ids), bool)
        is_assigned = np.zeros(len(point_ids), bool)
        for _ in range(max_replicas):
            candidates = np.flatnonzero(is_candidate)
            is_nearest = np.diff(point_ids[candidates], prepend=-1) > 0
            selected = candidates[is_nearest][np.cumsum(is_nearest) - 1]
            centroid_distances = squared_distances(
                self.centroids,
                neighbours.values[candidates],
                self.centroids,
                neighbours.values[selected],
            )
            is_assigned[selected] = True
            is_candidate[candidates] = ~is_nearest & (
                centroid_distances > distances[candidates] - distances[selected]
            )
        clamped = np.maximum(distances, 1e-12)
        return (
            neighbours.where(is_assigned),
            (clamped / clamped[neighbours.bounds[point_ids]])[is_assigned],
        )
