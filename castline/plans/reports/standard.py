"""Standard reports on users, channels, streams, games, chat and subscriptions.

Names are matched exactly, and a "subscriber count" counts subscription rows of any status or level.

Large tables are aggregated by id before being joined to dimension tables, which reduces a hot channel or chat to one
row per task. No broadcast hints are used, since the users and channels tables grow with the service.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF, RETENTION_MONTHS
from castline.functions.times import subtract_months, start_of_day
from castline.model import MESSAGES, SUBSCRIPTIONS, Table
from castline.operators.skew import lazy_salted_join
from castline.sources.database import read_tables
from castline.sources.snapshots import Snapshot


def _count_per(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.expr(f"count(*) AS {alias}"))


def _sum_per(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in columns)
    )


def filter_older_than(
    tables: Snapshot, table: Table, as_of: date, months: int
) -> DataFrame:
    """Return rows dated more than `months` calendar months before `as_of`, pruning later monthly partitions."""
    cutoff = subtract_months(as_of, months)
    return tables.months_before(table.name, cutoff).filter(
        F.col(table.dated_by) < start_of_day(cutoff)
    )


def user_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's username and registration date."""
    return read_tables(spark, data_dir)["users"].select("username", "registration_date")


def channel_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel with its owner's username."""
    tables = read_tables(spark, data_dir)
    return (
        tables["channels"]
        .join(tables["users"], "user_id")
        .selectExpr("channel_name", "username AS owner")
    )


def active_streams(
    spark: SparkSession, data_dir: str, *, status: str = "Active"
) -> DataFrame:
    """Return the title and viewer count of streams with the given status, regardless of their timestamps."""
    streams_df = read_tables(spark, data_dir)["streams"]
    return streams_df.filter(F.col("status") == status).select(
        "stream_title", "viewers"
    )


def user_subscriptions(
    spark: SparkSession, data_dir: str, *, username: str = "tavlom42"
) -> DataFrame:
    """Return the subscriptions of all accounts with the given username."""
    tables = read_tables(spark, data_dir)
    accounts_df = tables["users"].filter(F.col("username") == username)
    subscriptions_df = accounts_df.join(tables["subscriptions"], "user_id").drop(
        "user_id"
    )
    return subscriptions_df.join(tables["channels"], "channel_id").select(
        "username", "channel_name", "subscription_date"
    )


def chat_history(spark: SparkSession, data_dir: str, *, chat_id: int = 4) -> DataFrame:
    """Return a chat's messages with their authors, oldest first."""
    tables = read_tables(spark, data_dir)
    messages_df = tables["messages"].filter(F.col("chat_id") == chat_id)
    return (
        lazy_salted_join(
            messages_df, tables["users"], "user_id", spread_by="message_id"
        )
        .orderBy("timestamp", "message_id")
        .select("message_text", "timestamp", "username")
    )


def channel_subscriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions per channel name, omitting names with no subscriptions."""
    tables = read_tables(spark, data_dir)
    counts_df = _count_per(tables["subscriptions"], "channel_id", "subscriber_count")
    return _sum_per(
        counts_df.join(tables["channels"], "channel_id"),
        "channel_name",
        "subscriber_count",
    )


def popular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streams per game name, most streamed first."""
    tables = read_tables(spark, data_dir)
    counts_df = _count_per(tables["stream_games"], "game_id", "stream_count")
    totals_df = _sum_per(
        counts_df.join(tables["games"], "game_id"), "game_name", "stream_count"
    )
    return totals_df.orderBy(F.desc("stream_count"), "game_name")


def channel_total_viewers(
    spark: SparkSession, data_dir: str, *, channel_name: str = "Korvane Live"
) -> DataFrame:
    """Sum viewers across all streams for a channel name. The result is empty if it has no streams."""
    tables = read_tables(spark, data_dir)
    channels_df = tables["channels"].filter(F.col("channel_name") == channel_name)
    totals_df = _sum_per(
        tables["streams"].withColumnRenamed("viewers", "total_viewers"),
        "channel_id",
        "total_viewers",
    )
    return _sum_per(
        totals_df.join(channels_df, "channel_id"), "channel_name", "total_viewers"
    )


def channel_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per channel name across all its chats, omitting names with no messages."""
    tables = read_tables(spark, data_dir)
    chat_counts_df = _count_per(tables["messages"], "chat_id", "message_count").join(
        tables["chats"], "chat_id"
    )
    return _sum_per(
        chat_counts_df.join(tables["channels"], "channel_id"),
        "channel_name",
        "message_count",
    )


def chat_avg_message_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average message length, in characters, for each chat."""
    messages_df = read_tables(spark, data_dir)["messages"]
    return messages_df.groupBy("chat_id").agg(
        F.expr("avg(length(message_text)) AS avg_message_length")
    )


def channel_subscribers(
    spark: SparkSession, data_dir: str, *, channel_name: str = "Ulmet and Brisk"
) -> DataFrame:
    """Return the username of each account subscribed to a channel.

    If several channels share the name, the query fails with SCALAR_SUBQUERY_TOO_MANY_ROWS.
    """
    tables = read_tables(spark, data_dir)
    channel_id = (
        tables["channels"]
        .filter(F.col("channel_name") == channel_name)
        .select("channel_id")
        .limit(2)
        .scalar()
    )
    subscriptions_df = tables["subscriptions"].filter(F.col("channel_id") == channel_id)
    return (
        tables["users"]
        .join(subscriptions_df.select("user_id").distinct(), "user_id", "left_semi")
        .select("username")
    )


def channel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions and streams per channel name, including zero counts, most subscribed first."""
    tables = read_tables(spark, data_dir)
    counts_df = (
        tables["channels"]
        .join(
            _count_per(tables["subscriptions"], "channel_id", "subscriber_count"),
            "channel_id",
            "left",
        )
        .join(
            _count_per(tables["streams"], "channel_id", "stream_count"),
            "channel_id",
            "left",
        )
        .fillna(0, ["subscriber_count", "stream_count"])
    )
    totals_df = _sum_per(counts_df, "channel_name", "subscriber_count", "stream_count")
    return totals_df.orderBy(F.desc("subscriber_count"), "channel_name")


def multi_subscription_users(
    spark: SparkSession, data_dir: str, *, more_than: int = 1
) -> DataFrame:
    """Return users whose subscription row count exceeds `more_than`, even if all rows are for the same channel."""
    tables = read_tables(spark, data_dir)
    counts_df = _count_per(tables["subscriptions"], "user_id", "subscription_count")
    above_threshold_df = counts_df.filter(F.col("subscription_count") > more_than)
    return above_threshold_df.join(tables["users"], "user_id").select(
        "user_id", "username", "subscription_count"
    )


def stale_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Return subscriptions older than `months` calendar months, regardless of status."""
    return filter_older_than(read_tables(spark, data_dir), SUBSCRIPTIONS, as_of, months)


def old_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Return messages older than `months` calendar months."""
    return filter_older_than(read_tables(spark, data_dir), MESSAGES, as_of, months)


def top_channels(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the most subscribed channels, breaking ties by lowest id. Channels sharing a name rank separately."""
    tables = read_tables(spark, data_dir)
    return (
        tables["channels"]
        .join(
            _count_per(tables["subscriptions"], "channel_id", "subscriber_count"),
            "channel_id",
            "left",
        )
        .fillna(0, ["subscriber_count"])
        .orderBy(F.desc("subscriber_count"), "channel_id")
        .limit(count)
        .select("channel_name", "subscriber_count")
    )


STANDARD_REPORTS = (
    user_registrations,
    channel_owners,
    active_streams,
    user_subscriptions,
    chat_history,
    channel_subscriber_counts,
    popular_games,
    channel_total_viewers,
    channel_message_counts,
    chat_avg_message_length,
    channel_subscribers,
    channel_overview,
    multi_subscription_users,
    stale_subscriptions,
    old_messages,
    top_channels,
)
