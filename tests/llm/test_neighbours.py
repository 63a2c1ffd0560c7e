"""Test the approximate nearest neighbour index against brute-force search."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from castline.llm import neighbours
from castline.llm.centroids import CentroidGraph, compute_balanced_centroids
from castline.llm.index_shape import IndexConfig, SearchConfig, normalize_queries
from castline.llm.neighbours import VectorIndex
from castline.llm.queries import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, read_stored_rows

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])


def embeddings(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def search(df, config=IndexConfig()):
    return VectorIndex.build(df, config).search(df.filter("vec_id % 20 = 0"))


def recall(result, vectors):
    """Validate ranks, ordering and scores, and return recall@20."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    rows_by_query = defaultdict(list)
    hits = 0
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 21)) and [
            row.score for row in rows
        ] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=exact_ranking.index)
        hits += len(set(ids) & set(exact_ranking[:20]))
    return hits / (20 * len(rows_by_query))


def generate_clustered_vectors(rng, count):
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )


@pytest.mark.parametrize("kind", ["clusters", "uneven lengths", "a third are copies"])
def test_recall_is_at_least_90_percent(spread, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 128)
    rng = np.random.default_rng(1)
    vectors = generate_clustered_vectors(rng, 3_000)
    if kind == "uneven lengths":
        vectors = rng.normal(size=vectors.shape) * rng.lognormal(size=(3_000, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    assert (
        recall(
            search(
                embeddings(spread, enumerate(vectors.tolist())),
                IndexConfig(list_sizes=[32]),
            ),
            vectors,
        )
        >= 0.9
    )


@pytest.fixture
def scored_pairs(spark, monkeypatch):
    """Return an accumulator counting dot products across all tasks, including those used to measure recall."""
    pair_count = spark.sparkContext.accumulator(0)

    def products_spy(queries, candidates):
        pair_count.add(len(queries) * len(candidates))
        return queries @ candidates.T

    monkeypatch.setattr(neighbours, "_products", products_spy)
    return pair_count


@pytest.mark.parametrize(("kind", "share"), [("clusters", 0.2), ("no clusters", 0.7)])
def test_search_scores_fewer_pairs_than_brute_force(spark, scored_pairs, kind, share):
    rng = np.random.default_rng(4)
    vectors = normalize_queries(
        generate_clustered_vectors(rng, 8_000)
        if kind == "clusters"
        else rng.normal(size=(8_000, 32))
    )
    assert (
        recall(search(embeddings(spark, enumerate(vectors.tolist()))), vectors) >= 0.9
    )
    assert 0 < scored_pairs.value < share * 400 * 8_000


@pytest.fixture(scope="module")
def points():
    return generate_clustered_vectors(np.random.default_rng(2), 8_000).astype(
        np.float32
    )


@pytest.fixture(scope="module")
def graph(points):
    return CentroidGraph.over(
        compute_balanced_centroids(points, 500, np.random.default_rng(3))
    )


def test_graph_search_finds_centroids_within_distance_ratio(graph, points):
    distances = ((points[:300, None] - graph.centroids) ** 2).sum(axis=2)
    expected = set(
        zip(
            *np.nonzero(distances <= 2 * distances.min(axis=1, keepdims=True)),
            strict=True,
        )
    )
    actual, _ = graph.search(points[:300], 2, 1)
    assert (
        len(expected ^ set(zip(actual.rows, actual.values, strict=True)))
        <= 0.02 * len(expected)
        < 300
    )


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated(
    graph, points
):
    assignments, distance_ratios = graph.homes(points, 1.3, 4)
    assert set(assignments.lengths) == {1, 2, 3, 4} and (
        distance_ratios.min(),
        distance_ratios.max(),
    ) == pytest.approx((1, 1.3), abs=0.01)
    assert max(Counter(assignments.values).values()) < 5 * len(assignments.values) / 500


def test_fit_selects_lowest_cost_index_shape(points):
    sample = normalize_queries(points[:2_000])
    config = IndexConfig()
    best_shape = min(config.shapes(sample, SearchConfig()))
    graph, ratio = config.fit(sample, 2_000, SearchConfig())
    assert best_shape.cost < 200 and len(graph.centroids) == pytest.approx(
        2_000 / best_shape.list_size, abs=1
    )
    assert (
        2_000
        < len(graph.homes(sample, ratio, config.most_homes)[0].values)
        <= 2_000 * (1 + best_shape.copies)
    )


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (-20, [-1]),
        (3, [2, 0.5]),
        (2, [1, 1]),
        (2, [0, 1]),
        (None, [9, 9]),
        (5, [0, 0, 4]),
    ]
    assert to_multiset(
        search(
            embeddings(
                spark, [*rows, *zip(range(20, 200, 20), invalid_vectors, strict=False)]
            )
        )
    ) == to_multiset(
        [
            *(
                (0, rank, *pair)
                for rank, pair in enumerate(
                    [(2, 3.0), (3, 3.0), (5, 0.0), (-20, -1.0)], 1
                )
            ),
            *(
                (-20, rank, *pair)
                for rank, pair in enumerate(
                    [(2, 0.0), (5, 0.0), (0, -1.0), (3, -2.0)], 1
                )
            ),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(embeddings(spark, rows)).isEmpty()


def test_query_searches_sample_vectors(spark, sample_dir):
    result = nearest_neighbours(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        recall(
            result,
            [
                row.embedding
                for row in sorted(read_stored_rows(sample_dir, "embeddings"))
            ],
        )
        >= 0.9
    )
