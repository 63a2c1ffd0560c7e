"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from castline.defaults import AS_OF
from castline.operators import skew
from castline.operators.builders import SeriesBuilder, RealisticBuilder
from castline.operators.graphs import adjacency
from castline.operators.ranking import top_per_group
from castline.operators.sampling import KeyPool
from castline.operators.skew import salted_join
from castline.plans.learning.recommendations import recommend_channels
from castline.plans.quality import rules
from castline.plans.reports import standard
from tests.support import to_multiset, executed_plan, recorded_plans


def hot_rows(spark):
    """Return a skewed DataFrame in which 90% of the rows have key 0."""
    return spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_without_partition_skew(spread, how):
    skewed_df = hot_rows(spread).union(spread.range(20_000).selectExpr("NULL", "id"))
    lookup_df = spread.range(0, 60_000, 20).selectExpr("id AS key", "-id AS detail")
    joined_df = salted_join(skewed_df, lookup_df, "key", how)
    assert (
        to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
        and max(partition_sizes(joined_df)) < 20_000
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = executed_plan(top_per_group(hot_rows(spark), ["key"], ["value"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_adjacency_avoids_edge_shuffle_and_splits_hub_across_partitions(spread):
    nodes_df = spread.range(60_000).toDF("node")
    with adjacency(hot_rows(spread).toDF("source", "target")) as graph:
        messages_df = graph.send(nodes_df)
        plan_above_edge_scan = executed_plan(messages_df).partition(
            "InMemoryTableScan"
        )[0]
        sizes = partition_sizes(messages_df)
    assert (
        "Join" in plan_above_edge_scan
        and "Exchange" not in plan_above_edge_scan
        and "Sort [" not in plan_above_edge_scan
    )
    assert sum(sizes) == 60_000 and max(sizes) < 30_000


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(standard.active_streams(spark, small_dir))
    assert (
        "EqualTo(status,Active)" in plan
        and "struct<stream_title:string,status:string,viewers:int>" in plan
    )
    assert "ReadSchema: struct<chat_id:bigint>" in executed_plan(
        standard.channel_message_counts(spark, small_dir)
    )
    assert "EqualTo(channel_name," in executed_plan(
        standard.channel_total_viewers(spark, small_dir)
    )
    assert "TakeOrderedAndProject" in executed_plan(
        standard.top_channels(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("check", "scans"),
    [
        (rules.check_not_null, 1),
        (rules.check_max_length, 1),
        (rules.check_primary_key, 9),
        (rules.check_foreign_key, 9),
    ],
)
def test_quality_check_scans_each_table_once_and_shuffles_at_most_once(
    spread, small_dir, check, scans
):
    plan = executed_plan(check(spread, small_dir))
    assert plan.count("FileScan") == scans and plan.count("Exchange") <= 1


def test_reports_are_lazily_evaluated(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=None)
    for report in standard.STANDARD_REPORTS:
        report(spark, small_dir)
    assert max(tracker.getJobIdsForGroup(), default=None) == last_job_id


@pytest.mark.parametrize("report", standard.STANDARD_REPORTS)
def test_reports_avoid_forced_broadcasts_and_row_explosion(spread, small_dir, report):
    plan = executed_plan(report(spread, small_dir))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "Expand", "Python", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize("builder", [SeriesBuilder, RealisticBuilder])
def test_builders_avoid_shuffle_for_consecutive_parent_keys(spark, builder):
    chat_pool = KeyPool.consecutive(spark, "chat_id", 10**10)
    user_pool = KeyPool.consecutive(spark, "user_id", 10**11)
    assert "Exchange" not in executed_plan(
        builder(spark, 1, AS_OF).messages(100, chat_pool, user_pool)
    )


def test_recommendations_do_not_auto_broadcast_based_on_file_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 5)
    with recorded_plans(spark) as plans:
        recommend_channels(spark, awkward_dir)
    broadcast_joins = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if ") BroadcastHashJoin" in node
    ]
    join_keys = {
        node.partition("Right keys")[2].partition(": [")[2].partition("#")[0]
        for node in broadcast_joins
    }
    # The only expected broadcasts are hot keys, aggregates carried across partitions and computed audience sizes.
    assert "_hot" in join_keys and all(
        key in ("_hot", "channel_id") or "_to_" in key for key in join_keys
    )
