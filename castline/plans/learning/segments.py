"""User segmentation by chat, subscription and streaming activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import SEED
from castline.plans.learning.training import feature_vector
from castline.sources.database import Database, read_tables
from castline.sources.scratch import materialize, materialize_counted
from castline.sources.snapshots import Snapshot

COUNT_COLUMNS = ["message_count", "subscription_count", "stream_count"]
FEATURES = [f"log1p({column})" for column in COUNT_COLUMNS]

Centroid = tuple[float, ...]


def _count_user_activity(tables: Snapshot) -> DataFrame:
    stream_counts = (
        tables["streams"]
        .groupBy("channel_id")
        .count()
        .join(tables["channels"], "channel_id")
        .groupBy("user_id")
        .agg(F.expr("sum(count) AS stream_count"))
    )
    message_counts = (
        tables["messages"].groupBy("user_id").agg(F.expr("count(*) AS message_count"))
    )
    subscription_counts = (
        tables["subscriptions"]
        .groupBy("user_id")
        .agg(F.expr("count(*) AS subscription_count"))
    )
    users = tables["users"].select("user_id")
    for counts in (message_counts, subscription_counts, stream_counts):
        users = users.join(counts, "user_id", "left")
    return users.fillna(0, COUNT_COLUMNS)


def _with_nearest_centroid(df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add `segment`, the index of the nearest centroid, and the squared `distance` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return (
        df.withColumn("distances", F.expr(f"array({distances_sql})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("segment", F.expr("int(array_position(distances, distance) - 1)"))
        .drop("distances")
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    """Return the centroids of `k` non-empty clusters, least active first. Requires at least `k` distinct points."""
    if k < 2:
        return [(0.0,) * len(FEATURES)]
    vectors = points.select(feature_vector(FEATURES), "users")
    model = KMeans(k=k, weightCol="users", seed=seed, maxIter=100, tol=1e-3).fit(
        vectors
    )
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    # K-means may return fewer than k non-empty clusters. If so, seed a new one with the farthest point.
    while True:
        farthest_points = (
            _with_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(
                F.expr("max(distance) AS distance"),
                F.expr(f"max_by(array({', '.join(FEATURES)}), distance) AS point"),
            )
            .collect()
        )
        centroids = sorted(
            (centroids[row.segment] for row in farthest_points),
            key=lambda centroid: (sum(centroid), centroid),
        )
        if len(centroids) >= k:
            return centroids
        centroids.append(
            tuple(max(farthest_points, key=lambda row: row.distance).point)
        )


def segment_users(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = SEED,
    target: str | None = None,
) -> DataFrame:
    """Return each user's activity counts and segment, using k-means on ln(1 + count). Segment 0 is the least active.

    Many users have identical counts, so clustering runs on distinct points weighted by user count. The centroid and
    size of each segment are written to `user_segments`.
    """
    users = materialize(_count_user_activity(read_tables(spark, data_dir)))
    points, point_count = materialize_counted(
        users.groupBy(COUNT_COLUMNS).agg(F.expr("count(*) AS users"))
    )
    segmented = _with_nearest_centroid(
        users, _fit_centroids(points, min(segments, point_count), seed)
    ).drop("distance")
    means = (
        F.expr(f"avg({feature}) AS centre_{column}")
        for feature, column in zip(FEATURES, COUNT_COLUMNS)
    )
    Database(spark, target).write(
        user_segments=segmented.groupBy("segment").agg(
            F.expr("count(*) AS users"), *means
        )
    )
    return segmented
