"""Join the subscription and message feeds to find messages sent by new subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castline.operators.combining import filter_by_batch_keys
from castline.operators.skew import salted_join
from castline.operators.temporal import interval_join
from castline.sources.database import read_tables
from castline.sources.feeds import FeedOptions, read_feed
from castline.sources.partitions import by_hour
from castline.sources.scratch import Workspace
from castline.streaming.runner import run_stream
from castline.streaming.tables import PlainTable, TableSink, hours_around

SEEN_SUBSCRIPTIONS = PlainTable(
    "seen_subscriptions",
    "change_id bigint, user_id bigint, channel_id bigint, subscribed_at timestamp_ntz, batch bigint",
    by_hour("subscribed_at"),
)
SEEN_MESSAGES = PlainTable(
    "seen_messages",
    "message_id bigint, user_id bigint, channel_id bigint, sent_at timestamp_ntz, batch bigint",
    by_hour("sent_at"),
)
MATCHES = PlainTable(
    "chat_after_subscribing",
    "change_id bigint, message_id bigint, user_id bigint, channel_id bigint, "
    "subscribed_at timestamp_ntz, sent_at timestamp_ntz, batch bigint",
    by_hour("subscribed_at"),
)


def _read_combined_feeds(
    spark: SparkSession, data_dir: str, pace: FeedOptions
) -> DataFrame:
    """Union new subscriptions and messages into one stream. Only subscription rows have a `change_id`."""
    subscriptions_df = (
        read_feed(spark, data_dir, "subscription_changes", pace)
        .filter("NOT is_deleted AND changed_at = subscription_date")
        .selectExpr("change_id", "user_id", "channel_id", "changed_at AS time")
    )
    messages_df = read_feed(spark, data_dir, "message_feed", pace).selectExpr(
        "message_id", "user_id", "chat_id", "timestamp AS time"
    )
    return subscriptions_df.dropna().unionByName(
        messages_df.dropna(), allowMissingColumns=True
    )


def _match_arrivals(
    batch_df: DataFrame,
    batch_id: int,
    chats_df: DataFrame,
    within_minutes: int,
    sink: TableSink,
) -> None:
    """Record the batch's new events and append the subscription-message matches that they complete."""
    subscription_events_df = batch_df.dropna(subset="change_id").selectExpr(
        "change_id", "user_id", "channel_id", "time AS subscribed_at"
    )
    new_subscriptions_df = sink.remember(
        SEEN_SUBSCRIPTIONS, subscription_events_df, "change_id", batch_id
    )
    message_events_df = batch_df.dropna(subset="message_id").selectExpr(
        "message_id", "user_id", "chat_id", "time AS sent_at"
    )
    enriched_df = salted_join(
        message_events_df,
        filter_by_batch_keys(chats_df, message_events_df, "chat_id").select(
            "chat_id", "channel_id"
        ),
        "chat_id",
    )
    new_messages_df = sink.remember(
        SEEN_MESSAGES, enriched_df.drop("chat_id"), "message_id", batch_id
    )

    def find_matches(subscriptions_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        join_keys = ["user_id", "channel_id"]
        time_columns = ("subscribed_at", "sent_at")
        joined_df = interval_join(
            subscriptions_df, messages_df, join_keys, time_columns, within_minutes
        )
        return joined_df.select("change_id", "message_id", *join_keys, *time_columns)

    join_interval = f"{within_minutes:d} minutes"
    lookahead_hours_df = hours_around(
        new_subscriptions_df, "subscribed_at", "0 minutes", join_interval
    ).toDF("sent_at")
    lookback_hours_df = hours_around(
        new_messages_df, "sent_at", join_interval, "0 minutes"
    ).toDF("subscribed_at")
    matches_df = find_matches(
        new_subscriptions_df,
        sink.read(SEEN_MESSAGES, SEEN_MESSAGES.partitions.holding(lookahead_hours_df)),
    )
    seen_subscriptions_df = sink.read(
        SEEN_SUBSCRIPTIONS, SEEN_SUBSCRIPTIONS.partitions.holding(lookback_hours_df)
    )
    matches_df = matches_df.union(
        find_matches(
            seen_subscriptions_df.filter(f"batch < {batch_id:d}"), new_messages_df
        )
    )
    sink.remember(MATCHES, matches_df, ["change_id", "message_id"], batch_id)


def streaming_chat_after_subscribing(
    spark: SparkSession,
    data_dir: str,
    *,
    within_minutes: int = 60,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Join each new subscription to the messages its user sent in that channel in the next `within_minutes` minutes.

    Matches are appended to `<target>/chat_after_subscribing`. Either side may arrive first and lateness is unbounded,
    so a stream-stream join would hold both feeds in executor state indefinitely. They are stored in narrow tables
    instead, and each batch reads only the hourly partitions it needs.
    """
    chats_df = read_tables(spark, data_dir)["chats"]
    sink = TableSink(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace() as work:
            _match_arrivals(
                work.table(batch_df), batch_id, chats_df, within_minutes, sink
            )

    run_stream(
        _read_combined_feeds(spark, data_dir, pace),
        sink,
        MATCHES.name,
        process_batch,
        pace,
    )
    return sink.read(MATCHES).drop("batch")
