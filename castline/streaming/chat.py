"""Streaming chat metrics: activity, flood alerts and sessions. Chat and user ids are not validated against any table.

Each job tracks the messages it has processed in a narrow state table, `<output table>_messages`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import epoch_hour_sql
from castline.operators.temporal import merge_sessions, build_partial_sessions
from castline.sources.feeds import FeedOptions, read_messages
from castline.sources.partitions import PartitionSpec, by_hour
from castline.sources.snapshots import schema_of
from castline.streaming.runner import run_stream
from castline.streaming.tables import (
    PlainTable,
    PartitionOverwrite,
    TableSink,
    hours_around,
)

ACTIVITY = PlainTable(
    "chat_activity",
    "chat_id bigint, window_start timestamp_ntz, message_count bigint, chatters bigint, late_count bigint",
    by_hour("window_start"),
)
ALERTS = PlainTable(
    "flood_alerts",
    "chat_id bigint, user_id bigint, window_start timestamp_ntz, message_count bigint, distinct_texts bigint",
    by_hour("window_start"),
)

# The partition value is the epoch-hour range from midnight of a session's first day to its end, for lookup by any hour.
SESSIONS = PlainTable(
    "chat_sessions",
    "chat_id bigint, user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, message_count bigint",
    PartitionSpec(
        "hours",
        f"concat(24L * unix_date(date(session_start)), '_', {epoch_hour_sql('session_end')})",
    ),
)


def _message_state_table(table: PlainTable, feed: DataFrame) -> PlainTable:
    return PlainTable(
        f"{table.name}_messages",
        f"{schema_of(feed)}, batch bigint",
        by_hour("timestamp"),
    )


def _maintain_window_aggregates(
    feed: DataFrame,
    table: PlainTable,
    window: tuple[str, str],
    aggregate: Callable[[DataFrame], DataFrame],
    sink: TableSink,
    pace: FeedOptions,
) -> DataFrame:
    """Maintain and return `table` by applying `aggregate` to messages by `window_start`. `window` is (duration, slide).

    Each hourly partition containing a window with new messages is recomputed from the message state table.
    """
    state_table = _message_state_table(table, feed)
    window_start = F.window("timestamp", *window).start

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = sink.remember(
            state_table, batch_df, "message_id", batch_id
        ).withColumn("window_start", window_start)
        start_hours_df = hours_around(new_df, "window_start", "0 hours", "0 hours")
        affected_hours = table.partitions.of(start_hours_df)
        input_hours_df = hours_around(
            start_hours_df.toDF("timestamp"),
            "timestamp",
            "0 hours",
            f"1 hour + INTERVAL {window[0]}",
        )
        windowed_df = sink.read(
            state_table, state_table.partitions.holding(input_hours_df)
        ).withColumn("window_start", window_start)
        sink.overwrite(
            table,
            aggregate(
                windowed_df.filter(F.expr(table.partitions.value).isin(affected_hours))
            ),
            affected_hours,
        )

    run_stream(feed, sink, table.name, process_batch, pace)
    return sink.read(table)


def streaming_chat_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: int = 5,
    late_minutes: int = 10,
    max_lateness: str | None = None,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Count messages, distinct users and late arrivals per chat and tumbling window in `<target>/chat_activity`."""

    def aggregate_activity(messages_df: DataFrame) -> DataFrame:
        return messages_df.groupBy("chat_id", "window_start").agg(
            F.expr("count(*) AS message_count"),
            F.expr("count(DISTINCT user_id) AS chatters"),
            F.expr("count_if(is_late) AS late_count"),
        )

    is_late_expr = (
        f"received_at > timestamp + INTERVAL {late_minutes:d} MINUTES AS is_late"
    )
    feed = read_messages(spark, data_dir, max_lateness, pace).dropna(
        subset=["chat_id", "timestamp"]
    )
    feed = feed.selectExpr(
        "message_id", "chat_id", "user_id", "timestamp", is_late_expr
    )
    duration = f"{window_minutes:d} minutes"
    return _maintain_window_aggregates(
        feed,
        ACTIVITY,
        (duration, duration),
        aggregate_activity,
        TableSink(spark, target),
        pace,
    )


def streaming_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_messages: int = 10,
    max_lateness: str | None = None,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Detect users flooding a chat in 60-second windows sliding every 30 seconds. Writes to `<target>/flood_alerts`."""

    def detect_floods(messages_df: DataFrame) -> DataFrame:
        counts_df = messages_df.groupBy("chat_id", "user_id", "window_start").agg(
            F.expr("count(*) AS message_count"),
            F.expr("count(DISTINCT text_digest) AS distinct_texts"),
        )
        # Counts only increase, so an alert may be updated but is never retracted.
        return counts_df.filter(f"message_count >= {min_messages:d}")

    digest_expr = "unhex(sha2(message_text, 256)) AS text_digest"
    feed = read_messages(spark, data_dir, max_lateness, pace).dropna(
        subset=["chat_id", "user_id", "timestamp"]
    )
    feed = feed.selectExpr("message_id", "chat_id", "user_id", "timestamp", digest_expr)
    return _maintain_window_aggregates(
        feed,
        ALERTS,
        ("60 seconds", "30 seconds"),
        detect_floods,
        TableSink(spark, target),
        pace,
    )


def _merge_into_sessions(
    new_df: DataFrame, sink: TableSink, gap_minutes: int
) -> PartitionOverwrite:
    """Return an overwrite that merges new messages into the session partitions within `gap_minutes` of them."""
    session_keys = ["chat_id", "user_id"]
    gap = f"{gap_minutes:d} minutes"
    hours_df = hours_around(new_df, "timestamp", gap, gap).selectExpr(
        epoch_hour_sql("timestamp")
    )
    affected_hours = F.lit([hour for (hour,) in hours_df.collect()]).cast(
        "array<bigint>"
    )
    start_hour, end_hour = (
        F.substring_index("hours", "_", index).cast("bigint") for index in (1, -1)
    )
    existing_df = sink.read(
        SESSIONS,
        F.exists(affected_hours, lambda hour: hour.between(start_hour, end_hour)),
    )
    sessions_df = build_partial_sessions(
        new_df, session_keys, "timestamp", gap_minutes
    ).union(existing_df)
    merged_df = merge_sessions(
        sessions_df, session_keys, gap_minutes
    ).withColumnRenamed("events", "message_count")
    return PartitionOverwrite(merged_df, vacated=SESSIONS.partitions.of(existing_df))


def streaming_chat_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    max_lateness: str | None = None,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Each user's messages in a chat as sessions, parted by silences, kept in `<target>/chat_sessions`.

    A late message may extend a session or join two long after they ended. Spark's session windows cannot revise
    their output, so each batch is merged with the stored sessions that lie within `gap_minutes` of it.
    """
    feed = read_messages(spark, data_dir, max_lateness, pace).select(
        "message_id", "chat_id", "user_id", "timestamp"
    )
    sink = TableSink(spark, target)
    state_table = _message_state_table(SESSIONS, feed)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = sink.remember(state_table, batch_df, "message_id", batch_id)
        sink.revise(
            f"batch-{batch_id}",
            [SESSIONS],
            lambda: [_merge_into_sessions(new_df, sink, gap_minutes)],
        )

    run_stream(feed.dropna(), sink, SESSIONS.name, process_batch, pace)
    return sink.read(SESSIONS)
