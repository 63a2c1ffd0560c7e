"""Tune the inverted list size and replication rate of a vector index by grid search on a sample."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np

from castline.defaults import SEED
from castline.llm.centroids import CentroidGraph, compute_balanced_centroids

_TRIAL_VECTORS, _TRIAL_QUERIES = 4_096, 256

# Finding and opening a list costs about as much as scoring this many vectors.
_LIST_COST = 4


@dataclass(frozen=True)
class SearchConfig:
    """Result count, target recall and probing settings for a vector search."""

    count: int = 20
    recall: float = 0.96
    sample_queries: tuple[int, int] = (32, 256)
    """Recall is measured on 10% of the queries, clamped to these bounds."""

    first_lists: int = 4
    """Number of nearest lists a query always probes. Their results set the score threshold for the other lists."""


class IndexShape(NamedTuple):
    """A list size and number of extra `copies` per vector, with the resulting `cost` in vectors scored per query."""

    cost: float
    list_size: int
    copies: float


@dataclass(frozen=True)
class IndexConfig:
    """Parameter grid for an index, which is fitted on a sample of about `sample_numbers` total vector components."""

    list_sizes: Sequence[int] = (16, 64, 256)
    most_lists: int = 32_768
    """Maximum number of lists. Lists exceed the chosen size when this cap or the sample size limits their number."""

    copies: Sequence[float] = (0.05, 0.25, 0.5, 1.0)
    """Average extra postings per vector, allocated to the vectors closest to a list boundary."""

    most_homes: int = 4
    boundary_ratio: float = 1.3
    """Replicate a vector only to centroids whose squared distance is within this ratio of the nearest centroid's."""

    sample_numbers: int = 2**23
    seed: int = SEED

    def fit(
        self, points: np.ndarray, num_vectors: int, search_config: SearchConfig
    ) -> tuple[CentroidGraph, float]:
        """Fit the centroid graph and replication threshold on `points`, a random sample of `num_vectors` vectors."""
        sample = points[:_TRIAL_VECTORS]
        best_shape = min(self.shapes(sample, search_config))
        graph = self._graph(points, ceil(num_vectors / best_shape.list_size))
        return graph, _compute_margin_threshold(
            graph.homes(sample, self.boundary_ratio, self.most_homes)[1],
            len(sample),
            best_shape.copies,
        )

    def shapes(
        self, points: np.ndarray, search_config: SearchConfig
    ) -> Iterator[IndexShape]:
        """Index `points` with each parameter combination and yield its cost at target recall, querying a subset."""
        queries = normalize_queries(points[:_TRIAL_QUERIES, :-1])
        scores = queries @ points.T
        np.fill_diagonal(scores, -np.inf)
        ground_truth = np.argsort(-scores, axis=1)[:, : search_config.count]
        for list_size in self.list_sizes:
            graph = self._graph(points, ceil(len(points) / list_size))
            assignments, margins = graph.homes(
                points, self.boundary_ratio, self.most_homes
            )
            distances = np.maximum(
                1 + (graph.centroids**2).sum(axis=1) - 2 * queries @ graph.centroids.T,
                1e-12,
            )
            distance_ratios = distances / distances.min(axis=1, keepdims=True)
            for replication_rate in self.copies:
                postings = assignments.where(
                    margins
                    <= _compute_margin_threshold(margins, len(points), replication_rate)
                )
                relevant = postings.take(ground_truth.ravel())
                required_ratios = np.minimum.reduceat(
                    distance_ratios[
                        relevant.rows // ground_truth.shape[1], relevant.values
                    ],
                    relevant.bounds[:-1],
                )
                is_probed = distance_ratios <= np.quantile(
                    required_ratios, search_config.recall
                )
                list_costs = (
                    np.bincount(postings.values, minlength=distance_ratios.shape[1])
                    + _LIST_COST
                )
                yield IndexShape(
                    float((is_probed @ list_costs).mean()), list_size, replication_rate
                )

    def _graph(self, points: np.ndarray, num_lists: int) -> CentroidGraph:
        num_lists = max(1, min(num_lists, self.most_lists, len(points) // 4))
        return CentroidGraph.over(
            compute_balanced_centroids(
                points, num_lists, np.random.default_rng(self.seed)
            )
        )


def normalize_queries(queries: np.ndarray) -> np.ndarray:
    """Scale queries to unit length and append a zero, placing them on the same sphere as the indexed vectors."""
    norms = np.maximum(
        np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(queries.dtype).tiny
    )
    return np.column_stack((queries / norms, np.zeros(len(queries)))).astype(np.float32)


def _compute_margin_threshold(
    margins: np.ndarray, num_vectors: int, replication_rate: float
) -> float:
    """Return the margin cutoff for `replication_rate` extra postings per vector. Primary postings have margin 1."""
    return float(np.sort(margins)[: round(num_vectors * (1 + replication_rate))][-1])
