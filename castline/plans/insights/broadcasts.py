"""Chat engagement, concurrency and airtime metrics for live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import epoch_minute, month_start
from castline.operators.ordering import with_running_total
from castline.operators.ranking import top_per_group
from castline.operators.skew import salted_join
from castline.operators.temporal import as_of_join, flatten_periods
from castline.sources.database import read_tables

# Assumed duration of a stream with no recorded end time.
ASSUMED_DURATION_HOURS = 8


def live_periods(streams: DataFrame) -> DataFrame:
    """Return the half-open interval [`live_from`, `live_until`) of each stream, regardless of its status."""
    return streams.selectExpr(
        "stream_id",
        "channel_id",
        "start_datetime AS live_from",
        f"coalesce(end_datetime, start_datetime + INTERVAL {ASSUMED_DURATION_HOURS} HOURS) AS live_until",
    ).filter("live_from < live_until")


def broadcast_chat_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count, distinct chatters and peak messages per minute for each stream.

    A message is attributed to the stream that is live on its channel at that time. If streams overlap, the most
    recently started one is used.
    """
    tables = read_tables(spark, data_dir)
    timeline = flatten_periods(
        live_periods(tables["streams"]),
        ["channel_id"],
        "stream_id",
        "live_from",
        "live_until",
    )
    messages = tables["messages"].select(
        "chat_id", "user_id", "timestamp", "message_id"
    )
    channel_messages = salted_join(messages, tables["chats"], "chat_id")
    attributed = (
        as_of_join(
            channel_messages,
            timeline,
            ["channel_id"],
            "timestamp",
            ("since", "step"),
            "live",
        )
        .select("live.stream_id", "user_id", epoch_minute("timestamp").alias("minute"))
        .dropna(subset="stream_id")
    )
    engagement = (
        attributed.groupingSets(
            [["stream_id", "user_id"], ["stream_id", "minute"]],
            "stream_id",
            "user_id",
            "minute",
        )
        .agg(F.expr("count(*) AS messages"))
        .groupBy("stream_id")
        .agg(
            F.expr("sum(messages) FILTER (WHERE minute IS NOT NULL) AS message_count"),
            F.expr("count(user_id) AS chatters"),
            F.expr(
                "max(messages) FILTER (WHERE minute IS NOT NULL) AS peak_minute_messages"
            ),
        )
    )
    all_streams = (
        tables["streams"]
        .select("stream_id", "channel_id")
        .join(engagement, "stream_id", "left")
    )
    return all_streams.fillna(0, ["message_count", "chatters", "peak_minute_messages"])


def peak_concurrent_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's live stream count, peak concurrency and the time the peak was first reached."""
    periods = live_periods(read_tables(spark, data_dir)["streams"])
    starts_and_ends = periods.selectExpr(
        "stack(2, live_from, 1, 1, live_until, -1, 0) AS (instant, change, started)"
    )
    # Add a zero delta at each midnight to carry over the streams still live from the previous day.
    midnights = (
        periods.groupBy(F.expr("date(live_from) AS first_day"))
        .agg(F.expr("date(max(live_until)) AS last_day"))
        .selectExpr("explode(sequence(first_day, last_day)) AS day")
        .selectExpr(
            "CAST(day AS timestamp_ntz) AS instant", "0 AS change", "0 AS started"
        )
    )
    deltas = (
        starts_and_ends.union(midnights)
        .groupBy("instant")
        .agg(F.expr("sum(change) AS change"), F.expr("sum(started) AS started"))
    )
    return (
        with_running_total(deltas, ["instant"], "change", "live")
        .groupBy(F.expr("date(instant) AS activity_date"))
        .agg(
            F.expr("min_by(live - started, instant) + sum(started) AS live_streams"),
            F.expr("max(live) AS peak_streams"),
            F.expr("min_by(instant, struct(-live, instant)) AS peak_at"),
        )
        .filter("peak_streams > 0")
    )


def top_games_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top games by airtime per month and genre. Airtime is attributed to the month in which it began."""
    tables = read_tables(spark, data_dir)
    airtime = (
        tables["stream_games"]
        .filter("ended_at > started_at")
        .groupBy(month_start("started_at").alias("month_start"), "game_id")
        .agg(
            F.expr("sum(bigint(ended_at - started_at)) AS airtime_seconds"),
            F.expr("count(*) AS stream_count"),
        )
        .join(tables["games"].fillna("Unknown", ["genre"]), "game_id")
    )
    top_games = top_per_group(
        airtime, ["month_start", "genre"], [F.desc("airtime_seconds"), "game_id"], count
    )
    return top_games.select(
        "month_start",
        "genre",
        "place",
        "game_id",
        "game_name",
        "airtime_seconds",
        "stream_count",
    )
