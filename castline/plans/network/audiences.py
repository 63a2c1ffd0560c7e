"""Audience overlap and community detection. A channel's audience is the set of users who ever subscribed to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.communities import propagate_labels
from castline.operators.graphs import find_bipartite_core
from castline.operators.overlap import find_overlapping_sets, find_similar_sets
from castline.operators.skew import KeyAggregates
from castline.sources.database import read_tables
from castline.sources.scratch import materialize

log = logging.getLogger(__name__)


def _build_audience_sets(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct (channel, subscriber) pairs as `set_id` and `member`."""
    return materialize(
        subscriptions.selectExpr("channel_id AS set_id", "user_id AS member").distinct()
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, *, least_shared: int = 2
) -> DataFrame:
    """Return all channel pairs that share at least `least_shared` users, with their audiences' Jaccard similarity."""
    pairs = find_overlapping_sets(
        _build_audience_sets(read_tables(spark, data_dir)["subscriptions"]),
        least_shared,
    )
    return pairs.selectExpr(
        "set_a AS channel_a", "set_b AS channel_b", "shared AS shared_users", "jaccard"
    )


def approx_similar_channels(
    spark: SparkSession,
    data_dir: str,
    *,
    least_jaccard: float = 0.5,
    least_audience: int = 5,
) -> DataFrame:
    """Find channel pairs with nearly the same audience, such as secondary channels or those with purchased followers.

    Candidate filtering is lossless, so unlike hash-based approximations it produces no false negatives.
    """
    pairs = find_similar_sets(
        _build_audience_sets(read_tables(spark, data_dir)["subscriptions"]),
        least_jaccard,
        least_audience,
    )
    return pairs.selectExpr("set_a AS channel_a", "set_b AS channel_b", "jaccard")


def core_audience(
    spark: SparkSession, data_dir: str, *, least_partners: int = 3
) -> DataFrame:
    """Return the k-core of the user-channel graph: the largest subgraph with all degrees at least `least_partners`."""
    subscriptions = read_tables(spark, data_dir)["subscriptions"]
    edges = subscriptions.selectExpr(
        "channel_id AS channel", "user_id AS user"
    ).distinct()
    return find_bipartite_core(edges, "channel", "user", least_partners).toDF(
        "node_type", "node_id", "core_degree"
    )


def channel_communities(
    spark: SparkSession, data_dir: str, *, max_iterations: int = 60
) -> DataFrame:
    """Assign every channel to a community of channels with strongly overlapping audiences.

    Labels propagate from channels to their subscribers and back until convergence, without generating channel pairs.
    Votes from large channels are down-weighted so that a very popular channel does not absorb the rest. A channel with
    no shared subscribers forms its own community. A community's id is its lowest `channel_id`. `converged` is false if
    the labels were still not stable after `max_iterations` iterations.
    """
    tables = read_tables(spark, data_dir)
    labels, converged = propagate_labels(
        _build_audience_sets(tables["subscriptions"]), max_iterations
    )
    if not converged:
        log.warning("The communities were not stable after %d steps.", max_iterations)
    labelled_channels = materialize(
        tables["channels"]
        .join(labels.toDF("channel_id", "label"), "channel_id", "left")
        .selectExpr(
            "channel_id", "channel_name", "coalesce(label, channel_id) AS label"
        )
    )
    communities = KeyAggregates.of(
        labelled_channels, "label", "community_size", community_id="min(channel_id)"
    ).attach(labelled_channels)
    return communities.select(
        "channel_id",
        "channel_name",
        "community_id",
        "community_size",
        F.lit(converged).alias("converged"),
    )
