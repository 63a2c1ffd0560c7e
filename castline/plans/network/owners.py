"""The directed graph with an edge from each user to the owner of every channel they subscribe to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from castline.operators.skew import SaltPlan, salted_join
from castline.sources.database import read_tables
from castline.sources.snapshots import Snapshot


def _owned_channels(tables: Snapshot) -> DataFrame:
    return tables["channels"].join(tables["users"], "user_id", "left_semi")


def _build_subscriber_edges(tables: Snapshot) -> DataFrame:
    """Build subscriber-to-owner edges between existing users, excluding self-loops. Edges are not deduplicated."""
    subscriptions = tables["subscriptions"].select(
        "subscription_id", "user_id", "channel_id"
    )
    matched_subscriptions = salted_join(
        subscriptions, tables["users"], "user_id", "left_semi"
    )
    owners = _owned_channels(tables).selectExpr("channel_id", "user_id AS target")
    edges = SaltPlan.of(subscriptions, "channel_id").join(matched_subscriptions, owners)
    return edges.selectExpr("user_id AS source", "target").filter("source <> target")


def channel_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each channel's owner, which gives more weight to influential subscribers."""
    tables = read_tables(spark, data_dir)
    edges = _build_subscriber_edges(tables).distinct()
    scores = page_rank(
        tables["users"].selectExpr("user_id AS node"), edges, iterations, damping
    )
    ranked = tables["channels"].join(scores.toDF("user_id", "influence"), "user_id")
    return ranked.select("channel_id", "user_id", "influence")


def audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component and its size. Small components reveal isolated subscription rings."""
    tables = read_tables(spark, data_dir)
    components = connected_components(
        _build_subscriber_edges(tables)
    ).withColumnRenamed("node", "user_id")
    return (
        tables["users"]
        .join(components, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(component, user_id) AS component_id",
            "coalesce(size, 1) AS component_size",
        )
    )


def subscriber_reach(
    spark: SparkSession, data_dir: str, *, channel_name: str = "Ulmet and Brisk"
) -> DataFrame:
    """Return the users reachable from a channel's owner via subscribers, with their BFS hop count and predecessor."""
    tables = read_tables(spark, data_dir)
    owners = (
        _owned_channels(tables)
        .filter(F.col("channel_name") == channel_name)
        .selectExpr("user_id AS node")
    )
    reversed_edges = _build_subscriber_edges(tables).toDF("target", "source")
    return breadth_first_search(owners, reversed_edges).selectExpr(
        "node AS user_id", "hops", "via AS via_user_id"
    )
