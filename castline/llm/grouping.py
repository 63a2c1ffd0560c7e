"""Cluster similar items into connected components from candidate buckets, without all-pairs comparison.

1. Compare each bucket member only with the bucket's leader. This takes linear time and already connects clusters
   of near-duplicates of any size.
2. Links within a cluster are redundant, so next compare only members of different clusters, in blocks of bounded
   size. The resulting clusters are identical to those from comparing all pairs in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.operators.graphs import find_component_roots
from castline.operators.skew import SaltPlan, KeyAggregates, add_join_blocks
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace

TILE_ROWS = 512


def _generate_cross_group_pairs(
    members: DataFrame,
    salt_plan: SaltPlan,
    prefilter: Column,
    describe: Callable[[DataFrame], DataFrame],
    work: Workspace,
) -> DataFrame | None:
    """Pair members outside each bucket's largest cluster with all members of other clusters, or return None if none."""
    mixed_buckets, num_buckets = work.counted(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, root)).root AS main_root"),
            F.expr("sum(count) - max(count) AS outsiders"),
            F.expr("sum(count) AS everyone"),
        )
        .filter("outsiders > 0")
    )
    if not num_buckets:
        return None
    members = work.table(describe(salt_plan.join(members, mixed_buckets)))
    join_keys = ["bucket", "left_block", "right_block"]
    # The join does far more work than its input size suggests, so set the partition count explicitly.
    left, right = (
        side.repartition(shuffle_partitions(members.sparkSession), *join_keys)
        for side in add_join_blocks(
            members.filter("root <> main_root"),
            members,
            ("item", "item"),
            ("outsiders", "everyone"),
            TILE_ROWS,
        )
    )
    return (
        left.alias("one")
        .join(right.alias("other").hint("merge"), join_keys)
        .filter(
            "one.root <> other.root AND (other.root = other.main_root OR one.item < other.item)"
        )
        .filter(prefilter)
        .selectExpr("one.item AS source", "other.item AS target")
        .distinct()
    )


def cluster_linked_items(
    postings: DataFrame,
    prefilter: Column,
    verify_pairs: Callable[[DataFrame], DataFrame],
    prune_members: Callable[[DataFrame], DataFrame] = lambda members: members,
    describe: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Return a materialized table of `node` (item) and `root` (cluster id) for every item with a verified link.

    `postings` is a materialized table with one row per `bucket` and `item`. The highest-`weight` item is the leader.
    `prefilter` is a cheap predicate on two postings, `one` and `other`. Every link must pass it in at least one bucket.
    `verify_pairs` takes a materialized table of `source` and `target` items and returns the linked pairs.
    `prune_members` takes the postings with their `root` after step 1 and may drop those that cannot link clusters.
    `describe` may add the columns `prefilter` needs. It only receives postings in buckets with multiple clusters left.
    """
    with Workspace() as work:
        buckets = KeyAggregates.of(
            postings,
            "bucket",
            "members",
            "members > 1",
            leader="max(struct(weight, item)).item",
        )
        work.adopt(buckets.table)
        non_leaders = buckets.attach(postings.select("bucket", "item")).filter(
            "item <> leader"
        )
        clusters = find_component_roots(
            verify_pairs(
                work.table(
                    non_leaders.selectExpr(
                        "leader AS source", "item AS target"
                    ).distinct()
                )
            )
        )

        members = postings.join(
            clusters.toDF("item", "root"), "item", "left"
        ).withColumn("root", F.coalesce("root", "item"))
        pairs = _generate_cross_group_pairs(
            prune_members(members), buckets.lanes, prefilter, describe, work
        )
        if pairs is None:
            return clusters
        links, num_links = work.counted(verify_pairs(work.table(pairs)))
        if not num_links:
            return clusters
        return find_component_roots(links.union(work.adopt(clusters)))
