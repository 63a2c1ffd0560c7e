"""Stream consistency checks that the declared constraints do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.temporal import overlapping_periods
from castline.sources.database import read_tables

# SQL predicates evaluated on each stream and the earliest and latest start times of its games.
TIME_CHECKS = {
    "ends_before_start": "end_datetime < start_datetime",
    "active_but_ended": "status = 'Active' AND end_datetime IS NOT NULL",
    "completed_without_end": "status = 'Completed' AND end_datetime IS NULL",
    "game_outside": "first_game < start_datetime OR last_game > end_datetime",
}


def check_broadcast_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streams that have inconsistent timestamps, status or game times, or that overlap on the same channel."""
    tables = read_tables(spark, data_dir)
    game_times_df = (
        tables["stream_games"]
        .groupBy("stream_id")
        .agg(
            F.expr("min(started_at) AS first_game"),
            F.expr("max(started_at) AS last_game"),
        )
    )
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in TIME_CHECKS.items()
    )
    inconsistencies_df = (
        tables["streams"]
        .join(game_times_df, "stream_id", "left")
        .selectExpr(
            "stream_id",
            "channel_id",
            f"explode(array_compact(array({findings_sql}))) AS finding",
        )
    )
    periods_df = tables["streams"].select(
        "stream_id", "channel_id", "start_datetime", "end_datetime"
    )
    overlaps_df = overlapping_periods(
        periods_df, ["channel_id"], "stream_id", "start_datetime", "end_datetime"
    )
    return inconsistencies_df.union(
        overlaps_df.selectExpr("stream_id", "channel_id", "'overlap' AS finding")
    )
