"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The design follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search" (2021).
Centroids of equal-sized clusters are held in memory and searched through a graph. Their posting lists are stored in a
table, with vectors near a cluster boundary replicated to several lists. A query probes only the lists whose centroid
distance is within a pruning ratio of the nearest centroid's. That ratio is calibrated as the smallest at which sample
queries reach the target recall against brute force. List size and replica count are also tuned by measured cost; see
`index_shape`. Neighbouring lists are grouped into shards (the `shelf` column), and a query is sent once to each shard
it probes.

An extra dimension projects all vectors onto a sphere, where the largest inner product is the smallest distance
(Bachrach et al., 2014). The projection is used only for routing; scores are computed from the original vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.functions.draws import RandomSampler
from castline.llm.centroids import CentroidGraph, squared_distances
from castline.llm.index_shape import IndexConfig, SearchConfig, normalize_queries
from castline.llm.ragged import RaggedArray
from castline.operators.combining import union_all
from castline.operators.ranking import top_per_group
from castline.operators.skew import add_join_blocks
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace, materialize, materialize_with_metrics

TILE_ROWS = 1_024

_RING_GROWTH = 16

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NORM_SQL = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"

log = logging.getLogger(__name__)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to `width`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    ragged = RaggedArray(
        vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    )
    if (ragged.lengths == width).all():
        return ragged.values.reshape(-1, width).astype(float)
    ragged, matrix = ragged.where(ragged.places < width), np.zeros((len(ragged), width))
    matrix[ragged.rows, ragged.places] = ragged.values
    return matrix


def _project_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    ).astype(np.float32)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return queries @ candidates.T


def _compute_approximate_scores(
    queries: pa.Table, candidates: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each query's inner product with the candidates in its `lists`, and -inf for the rest.

    If there is no `lists` column, all candidates are scored.
    """
    if "lists" not in queries.column_names:
        return _products(left, right)
    probed_lists = queries["lists"].combine_chunks()
    query_indices = probed_lists.value_parent_indices().to_numpy()
    list_ids = probed_lists.flatten().to_numpy()
    candidate_list_ids = candidates["list"].to_numpy()
    scores = np.full((len(left), len(right)), -np.inf)
    for list_id in np.intersect1d(list_ids, candidate_list_ids):
        rows = query_indices[list_ids == list_id]
        columns = np.flatnonzero(candidate_list_ids == list_id)
        scores[np.ix_(rows, columns)] = _products(left[rows], right[columns])
    return scores


def _find_top_k_pairs(
    queries: pa.Table, candidates: pa.Table, width: int, count: int
) -> pa.Table:
    """Return each query's top `count` candidates that reach its minimum score, `floor`."""
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(candidates["vector"], width)
    approx_scores = _compute_approximate_scores(queries, candidates, left, right)
    thresholds = queries["floor"].to_numpy()
    approx_scores[query_ids[:, None] == candidate_ids] = -np.inf
    # Results are deduplicated by id later, so an id's extra vectors must not displace other candidates.
    count += len(candidate_ids) - len(np.unique(candidate_ids))
    if len(right) > count:
        thresholds = np.maximum(
            thresholds, np.partition(approx_scores, -count, axis=1)[:, -count]
        )
    # Rounding in a matrix product varies by position, so it is only a prefilter. Scores are summed in a fixed order.
    tolerance = 1e-12 * np.abs(left).sum(axis=1) * np.abs(right).max(initial=0)
    rows, columns = np.nonzero(
        (approx_scores > -np.inf) & (approx_scores >= (thresholds - tolerance)[:, None])
    )
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(
        left.T.copy(), right.T.copy(), strict=True
    ):
        scores += query_values[rows] * candidate_values[columns]
    ranking = RaggedArray(
        np.lexsort((candidate_ids[columns], -scores, rows)), np.bincount(rows)
    )
    top_k = ranking.values[ranking.places < count]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": candidate_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _ranked(scores: DataFrame, count: int) -> DataFrame:
    best_scores = scores.groupBy("query_id", "vec_id").agg(
        F.expr("max(score) AS score")
    )
    return top_per_group(
        best_scores, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )


def _route_to_shards(
    df: DataFrame,
    width: int,
    lists_per_shard: int,
    route: Callable[[np.ndarray], RaggedArray],
) -> DataFrame:
    """Replicate each row once per target shard (`shelf`), with the `lists` that `route` selects in that shard."""

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                tile = batch[start : start + TILE_ROWS]
                list_ids = route(_to_matrix(tile["vector"], width)).sorted_sets()
                shard_ids = list_ids.values // lists_per_shard
                shard_starts = np.flatnonzero(
                    (np.diff(shard_ids, prepend=-1) != 0) | (list_ids.places == 0)
                )
                lists_by_shard = RaggedArray(
                    list_ids.values, np.diff(shard_starts, append=len(shard_ids))
                ).to_arrow()
                row_indices, chunk_size = list_ids.rows[shard_starts], 16 * TILE_ROWS
                for chunk in (
                    slice(offset, offset + chunk_size)
                    for offset in range(0, len(row_indices), chunk_size)
                ):
                    routed = tile.take(row_indices[chunk]).append_column(
                        "shelf", pa.array(shard_ids[shard_starts[chunk]])
                    )
                    yield routed.append_column("lists", lists_by_shard[chunk])

    columns = [*df.dtypes, ("shelf", "bigint"), ("lists", "array<bigint>")]
    return df.mapInArrow(
        replicate_rows, ", ".join(f"{name} {dtype}" for name, dtype in columns)
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `vectors` and `postings` tables, with a search graph over the posting list centroids."""

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    width: int
    shelf_lists: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        index_config: IndexConfig = IndexConfig(),
        search_config: SearchConfig = SearchConfig(),
    ) -> VectorIndex:
        """Build an index from rows of `vec_id` and `embedding`, tuned to minimize query cost for `search_config`.

        Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or non-finite value.
        Identical rows are deduplicated. Shorter vectors are zero-padded to the length of the longest.
        """
        vectors, metrics = materialize_with_metrics(
            _select_valid_vectors(df),
            total="count(*)",
            width="coalesce(max(size(vector)), 1)",
            radius=f"coalesce(max({_NORM_SQL}), 1D)",
        )
        num_vectors = metrics["total"]
        width = metrics["width"]
        radius = metrics["radius"]
        sampler = (
            RandomSampler(index_config.seed).within("centroids").per("vec_id", "vector")
        )
        sample_df = vectors.filter(
            f"{sampler.below_sql('sample', max(num_vectors, 1))} < {index_config.sample_numbers // width:d}"
        )
        sample = (
            sample_df.withColumn("lot", sampler.bits("order")).toArrow().sort_by("lot")
        )
        points = _project_to_unit_sphere(
            (
                _to_matrix(sample["vector"], width)
                if len(sample)
                else np.zeros((1, width))
            ),
            radius,
        )
        graph, ratio = index_config.fit(points, num_vectors, search_config)
        lists_per_shard = max(
            1, TILE_ROWS // 2 * len(graph.centroids) // max(num_vectors, 1)
        )

        def assign_lists(block: np.ndarray) -> RaggedArray:
            return graph.homes(
                _project_to_unit_sphere(block, radius), ratio, index_config.most_homes
            )[0]

        postings = _route_to_shards(
            vectors, width, lists_per_shard, assign_lists
        ).selectExpr("* EXCEPT (lists)", "explode(lists) AS list")
        return cls(vectors, materialize(postings), graph, width, lists_per_shard)

    def search(
        self, queries: DataFrame, search_config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Find the approximate nearest neighbours of each row of `vec_id` and `embedding`.

        The result has `query_id`, `rank`, `vec_id` and `score`. A query never matches its own id, and ties go to the
        smaller `vec_id`. Queries follow the same validation rules as indexed rows, and an id with multiple vectors
        counts once, with its best score. The result is empty if the index or the query set is empty.
        """
        with Workspace() as work:
            queries = _select_valid_vectors(queries).selectExpr(
                "vec_id AS query_id", "vector", "double('-inf') AS floor"
            )
            queries, num_queries = work.counted(queries)
            ratio = self._pruning_ratio(
                queries,
                int(np.clip(num_queries // 10, *search_config.sample_queries)),
                search_config,
            )
            # Identical vectors have equal scores, so only those with the smallest ids can appear in any result.
            postings = work.table(
                top_per_group(
                    self.postings,
                    ["list", "vector"],
                    ["vec_id"],
                    search_config.count + 1,
                )
            )

            # Probe the lists in growing ranges of distance rank. Each round prunes scores below the current top k.
            round_queries, prev_results, probe_range = (
                queries,
                [],
                range(search_config.first_lists),
            )
            while True:
                scores = self._scan(
                    work.table(
                        self._probes(round_queries, ratio, probe_range, search_config)
                    ),
                    postings,
                    search_config.count,
                )
                top_k = materialize(
                    _ranked(union_all([scores, *prev_results]), search_config.count)
                )
                if probe_range.stop >= len(self.graph.centroids):
                    return top_k.select("query_id", "rank", "vec_id", "score")
                thresholds = work.adopt(top_k).filter(f"rank = {search_config.count:d}")
                round_queries = queries.join(thresholds, "query_id", "left").selectExpr(
                    "query_id", "vector", "coalesce(score, floor) AS floor"
                )
                prev_results, probe_range = [top_k.drop("rank")], range(
                    probe_range.stop, probe_range.stop * _RING_GROWTH
                )

    def _probes(
        self,
        queries: DataFrame,
        ratio: float,
        probe_range: range,
        search_config: SearchConfig,
    ) -> DataFrame:
        """Route each query to its candidate posting lists whose distance rank is in `probe_range`."""
        graph = self.graph

        def select_lists(block: np.ndarray) -> RaggedArray:
            list_ids, _ = graph.search(
                normalize_queries(block), ratio, search_config.first_lists
            )
            return list_ids.where(
                (probe_range.start <= list_ids.places)
                & (list_ids.places < probe_range.stop)
            )

        return _route_to_shards(queries, self.width, self.shelf_lists, select_lists)

    def _scan(self, probes: DataFrame, postings: DataFrame, count: int) -> DataFrame:
        """Score each posting list against the queries that probe it, in tiles of bounded size regardless of skew."""
        width = self.width
        tile_keys = ["shelf", "left_block", "right_block"]
        entries = probes.selectExpr("shelf", "true AS is_query").union(
            postings.selectExpr("shelf", "false")
        )
        # Small enough to broadcast: one row per shard, and at most `most_lists` shards.
        shard_sizes = entries.groupBy("shelf").agg(
            F.expr("count_if(is_query) AS readers"),
            F.expr("count_if(NOT is_query) AS members"),
        )
        shard_sizes = F.broadcast(shard_sizes.filter("readers > 0 AND members > 0"))
        sides = add_join_blocks(
            probes.join(shard_sizes, "shelf"),
            postings.join(shard_sizes, "shelf"),
            ("query_id", "vec_id"),
            ("readers", "members"),
            TILE_ROWS,
        )
        queries, candidates = (
            side.drop("readers", "members")
            .repartition(shuffle_partitions(probes.sparkSession), *tile_keys)
            .groupBy(tile_keys)
            for side in sides
        )
        return queries.cogroup(candidates).applyInArrow(
            lambda left, right: _find_top_k_pairs(left, right, width, count),
            _SCORES_SCHEMA,
        )

    def _pruning_ratio(
        self, queries: DataFrame, sample_size: int, search_config: SearchConfig
    ) -> float:
        """Estimate the centroid distance ratio needed for the target recall by brute-force search on sample queries."""
        sample = (
            queries.orderBy(F.xxhash64("query_id", "vector"))
            .limit(sample_size)
            .toArrow()
            .sort_by("query_id")
        )
        width, count = self.width, search_config.count

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_pairs(
                    sample, pa.table(batch), width, count
                ).to_batches()

        ground_truth = _ranked(
            self.vectors.mapInArrow(search_brute_force, _SCORES_SCHEMA), count
        )
        neighbour_lists = (
            self.postings.select("vec_id", "list")
            .join(F.broadcast(ground_truth), "vec_id")
            .distinct()
            .toArrow()
            .to_pandas()
        )
        if neighbour_lists.empty:
            return 1.0
        points = normalize_queries(_to_matrix(sample["vector"], width))
        query_indices = np.searchsorted(
            sample["query_id"].to_numpy(), neighbour_lists["query_id"]
        )
        nearest_lists, nearest_distances = self.graph.search(points, 0, 1)
        list_distances = squared_distances(
            points,
            query_indices,
            self.graph.centroids,
            neighbour_lists["list"].to_numpy(),
        ).astype(float)
        neighbour_lists["ratio"] = list_distances / np.maximum(
            nearest_distances[nearest_lists.bounds[query_indices]], 1e-12
        )
        ratio = (
            neighbour_lists.groupby(["query_id", "vec_id"])["ratio"]
            .min()
            .quantile(search_config.recall, interpolation="higher")
        )
        log.info(
            "Lists within a ratio of %.3f hold %.0f%% of the sample's true neighbours.",
            ratio,
            100 * search_config.recall,
        )
        return float(ratio) * (1 + 1e-6)
