"""Channel performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import MICROS_PER_DAY, micros_between, month_start
from castline.operators.ranking import first_per_group, median_per_group, top_per_group
from castline.operators.skew import SaltPlan, salted_join
from castline.sources.database import read_tables
from castline.sources.scratch import materialize
from castline.sources.snapshots import Snapshot


def _messages_per_author(tables: Snapshot) -> DataFrame:
    """Return `message_count` per `channel_id` and `user_id`.

    Messages are pre-aggregated before the join to chats, and hot chats are salted.
    """
    messages = tables["messages"]
    per_chat = messages.groupBy("chat_id", "user_id").agg(
        F.expr("count(*) AS message_count")
    )
    return (
        SaltPlan.of(messages, "chat_id")
        .join(per_chat, tables["chats"])
        .groupBy("channel_id", "user_id")
        .agg(F.expr("sum(message_count) AS message_count"))
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's owner, audience, streams, chat activity and most played game in one row."""
    tables = read_tables(spark, data_dir)
    audience_stats = (
        tables["subscriptions"]
        .groupBy("channel_id", "user_id")
        .agg(
            F.expr(
                "bool_or(subscription_status = 'Active' AND subscription_level = 'Subscriber') AS pays"
            )
        )
        .groupBy("channel_id")
        .agg(
            F.expr("count(*) AS subscribers"),
            F.expr("count_if(pays) AS paying_subscribers"),
        )
    )
    stream_stats = (
        tables["streams"]
        .groupBy("channel_id")
        .agg(
            F.expr("count(*) AS stream_count"), F.expr("sum(viewers) AS total_viewers")
        )
    )
    chat_stats = (
        _messages_per_author(tables)
        .groupBy("channel_id")
        .agg(
            F.expr("sum(message_count) AS message_count"),
            F.expr("count(*) AS chatters"),
        )
    )
    play_counts = (
        tables["stream_games"]
        .join(tables["streams"], "stream_id")
        .groupBy("channel_id", "game_id")
        .count()
    )
    top_games = first_per_group(
        play_counts, ["channel_id"], [F.desc("count"), "game_id"]
    )

    scorecards = tables["channels"].join(tables["users"], "user_id", "left")
    for stats in (audience_stats, stream_stats, chat_stats, top_games):
        scorecards = scorecards.join(stats, "channel_id", "left")
    count_cols = [
        "subscribers",
        "paying_subscribers",
        "stream_count",
        "total_viewers",
        "message_count",
        "chatters",
    ]
    return scorecards.fillna(0, count_cols).selectExpr(
        "channel_id",
        "channel_name",
        "username AS owner",
        *count_cols,
        "game_id AS top_game_id",
    )


def top_chatters_per_channel(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the most active chatters in each channel, with their share of its messages."""
    tables = read_tables(spark, data_dir)
    per_author = _messages_per_author(tables)
    totals = per_author.groupBy("channel_id").agg(
        F.expr("sum(message_count) AS channel_messages")
    )
    return (
        top_per_group(
            per_author, ["channel_id"], [F.desc("message_count"), "user_id"], count
        )
        .join(totals, "channel_id")
        .join(tables["users"], "user_id", "left")
        .withColumn("message_share", F.expr("message_count / channel_messages"))
        .select(
            "channel_id",
            "place",
            "user_id",
            "username",
            "message_count",
            "message_share",
        )
    )


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative subscribers per channel and month, based on each user's first subscription."""
    subscriptions = read_tables(spark, data_dir)["subscriptions"]
    # The window runs over months, not subscriptions, so its partitions stay small for any channel.
    running_total = F.expr(
        "sum(new_subscribers) OVER (PARTITION BY channel_id ORDER BY month_start)"
    )
    return (
        subscriptions.groupBy("channel_id", "user_id")
        .agg(F.expr("min(subscription_date) AS joined_at"))
        .groupBy("channel_id", month_start("joined_at").alias("month_start"))
        .agg(F.expr("count(*) AS new_subscribers"))
        .withColumn("total_subscribers", running_total)
        .withColumn(
            "growth_rate",
            F.expr("try_divide(new_subscribers, total_subscribers - new_subscribers)"),
        )
    )


def follower_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's conversion from follower to paying subscriber, and the median days to convert."""
    subscriptions = read_tables(spark, data_dir)["subscriptions"]
    join_keys = ["channel_id", "user_id"]
    follows = materialize(
        subscriptions.filter("subscription_level = 'Follower'")
        .groupBy(join_keys)
        .agg(F.expr("min(subscription_date) AS followed_at"))
    )
    # Keep `subscription_id` so that rows with the same key and date still spread across salt buckets.
    paid = subscriptions.filter("subscription_level = 'Subscriber'")
    conversion_times = (
        salted_join(
            paid.select(*join_keys, "subscription_id", "subscription_date"),
            follows,
            join_keys,
        )
        .filter("subscription_date > followed_at")
        .groupBy(join_keys)
        .agg(
            F.min(
                micros_between(F.col("followed_at"), F.col("subscription_date"))
            ).alias("wait")
        )
    )
    return (
        follows.groupBy("channel_id")
        .agg(F.expr("count(*) AS followers"))
        .join(
            median_per_group(conversion_times, ["channel_id"], "wait"),
            "channel_id",
            "left",
        )
        .fillna(0, ["value_count"])
        .selectExpr(
            "channel_id",
            "followers",
            "value_count AS converted",
            "value_count / followers AS conversion_rate",
            f"median / {MICROS_PER_DAY} AS median_days",
        )
    )
