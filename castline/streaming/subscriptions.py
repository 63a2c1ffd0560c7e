"""Maintain live subscription counts from a CDC feed of inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.combining import filter_by_batch_keys
from castline.plans.maintenance.subscriptions import get_latest_changes
from castline.sources.database import read_tables
from castline.sources.feeds import FeedOptions, read_feed
from castline.sources.partitions import PartitionSpec, by_id_bucket
from castline.sources.scratch import Workspace
from castline.sources.snapshots import Snapshot
from castline.streaming.runner import run_stream
from castline.streaming.tables import PlainTable, PartitionOverwrite, TableSink


def _get_placement_updates(latest_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Return the changes newer than each subscription's stored state, as placement rows with the previous channel."""
    current_df = filter_by_batch_keys(
        placements_df, latest_df, "subscription_id"
    ).selectExpr(
        "subscription_id",
        "struct(changed_at, change_id) AS known",
        "channel_id AS left_channel_id",
    )
    return (
        latest_df.join(current_df, "subscription_id", "left")
        .filter("known.change_id IS NULL OR struct(changed_at, change_id) > known")
        .selectExpr(
            "subscription_id",
            "changed_at",
            "change_id",
            "if(is_deleted, NULL, channel_id) AS channel_id",
            "left_channel_id",
        )
    )


class _SubscriptionState:
    """Defines the job's three state tables and computes their initial and per-batch partition overwrites."""

    def __init__(self, target: TableSink, places: int, buckets: int):
        self._target, self._places = target, places
        # Each subscription's current channel and last applied change, if any. Rows with a null channel are not counted.
        self.placements = PlainTable(
            "subscription_placements",
            "subscription_id bigint, changed_at timestamp_ntz, change_id bigint, channel_id bigint",
            by_id_bucket("subscription_id", buckets),
        )
        self.counts = PlainTable(
            "subscriber_counts",
            "channel_id bigint, subscriber_count bigint, net_change bigint",
            by_id_bucket("channel_id", buckets),
        )
        self.leaders = PlainTable(
            "leading_channels",
            "top_place int, channel_id bigint, subscriber_count bigint",
            PartitionSpec("top", f"{places:d}"),
        )
        self.tables = [self.counts, self.leaders, self.placements]

    def at_start(self, snapshot: Snapshot, work: Workspace) -> list[PartitionOverwrite]:
        counts_df = work.table(
            snapshot["channels"]
            .join(
                snapshot["subscriptions"].groupBy("channel_id").count(),
                "channel_id",
                "left",
            )
            .selectExpr(
                "channel_id",
                "coalesce(count, 0) AS subscriber_count",
                "0L AS net_change",
            )
        )
        null_change_exprs = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        ]
        placements_df = snapshot["subscriptions"].selectExpr(
            "subscription_id", *null_change_exprs, "channel_id"
        )
        return [
            PartitionOverwrite(counts_df),
            self._ranked(counts_df),
            PartitionOverwrite(placements_df),
        ]

    def after(self, changes_df: DataFrame, work: Workspace) -> list[PartitionOverwrite]:
        latest_df = work.table(get_latest_changes(changes_df))
        current_df = self._target.read(
            self.placements, self.placements.partitions.holding(latest_df)
        )
        updates_df = work.table(_get_placement_updates(latest_df, current_df))
        deltas_df = work.table(
            updates_df.selectExpr(
                "stack(2, channel_id, 1, left_channel_id, -1) AS (channel_id, gain)"
            )
            .groupBy("channel_id")
            .agg(F.expr("sum(gain) AS gain"))
            .filter("channel_id IS NOT NULL AND gain <> 0")
        )
        partition_filter = self.counts.partitions.holding(deltas_df)
        counts_df = work.table(
            self._target.read(self.counts, partition_filter)
            .join(deltas_df, "channel_id", "left")
            .fillna(0, "gain")
            .selectExpr(
                "channel_id",
                "subscriber_count + gain AS subscriber_count",
                "net_change + gain AS net_change",
            )
        )
        placements_df = current_df.join(
            updates_df, "subscription_id", "left_anti"
        ).union(updates_df.drop("left_channel_id"))
        leaders_overwrite = self._ranked(
            counts_df.union(self._target.read(self.counts, ~partition_filter))
        )
        return [
            PartitionOverwrite(counts_df),
            leaders_overwrite,
            PartitionOverwrite(placements_df),
        ]

    def _ranked(self, counts_df: DataFrame) -> PartitionOverwrite:
        top_channels_df = counts_df.orderBy(
            F.desc("subscriber_count"), "channel_id"
        ).limit(self._places)
        ranking_sql = "sort_array(collect_list(struct(-subscriber_count AS rank, channel_id, subscriber_count)))"
        return PartitionOverwrite(
            top_channels_df.selectExpr(
                f"posexplode({ranking_sql}) AS (position, leader)"
            ).selectExpr(
                "position + 1 AS top_place",
                "leader.channel_id",
                "leader.subscriber_count",
            )
        )


def streaming_subscriber_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    buckets: int = 64,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Return each channel's current subscription count, net change since the start, and rank if in the top `places`.

    Counts are initialized from the stored subscriptions and maintained in `<target>/subscriber_counts`, with the top
    channels in `<target>/leading_channels`. A change updates a subscription's channel unless a newer one was already
    applied. A batch overwrites only the affected id buckets. `places` and `buckets` cannot change for an existing target.
    """
    sink = TableSink(spark, target)
    state = _SubscriptionState(sink, places, buckets)
    sink.keep_settings(state.counts, places=places, buckets=buckets)
    with Workspace() as work:
        sink.revise(
            "start",
            state.tables,
            lambda: state.at_start(read_tables(spark, data_dir), work),
        )

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace() as work:
            sink.revise(
                f"batch-{batch_id}", state.tables, lambda: state.after(batch_df, work)
            )

    changes_df = read_feed(spark, data_dir, "subscription_changes", pace)
    run_stream(changes_df, sink, state.counts.name, apply_changes, pace)
    ranks_df = sink.read(state.leaders).select("channel_id", "top_place")
    return sink.read(state.counts).join(ranks_df, "channel_id", "left")
