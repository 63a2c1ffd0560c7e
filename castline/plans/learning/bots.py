"""Heuristic detection of chat bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import epoch_minute
from castline.operators.skew import SaltPlan
from castline.sources.database import read_tables
from castline.sources.scratch import materialize
from castline.sources.snapshots import Snapshot

# Messages per minute considered too fast for a human to type.
SUSPICIOUS_MESSAGE_RATE = 20

# Pseudo-count added to each account's distinct messages, so that a single duplicate does not flag it as a bot.
REPETITION_PRIOR = 20

# The channel count threshold is this multiple of the 99th percentile across authors, subject to a minimum.
SUSPICIOUS_SPREAD_MULTIPLE = 3
MIN_SUSPICIOUS_SPREAD = 10


def _compute_author_metrics(tables: Snapshot) -> DataFrame:
    """Compute message rate, repetition and channel spread metrics per author.

    Two-stage aggregation avoids skew from high-volume accounts, and a salted join avoids skew from busy chats.
    """
    messages = tables["messages"]
    message_rate = (
        messages.groupBy("user_id", epoch_minute("timestamp"))
        .count()
        .groupBy("user_id")
        .agg(
            F.expr("sum(count) AS message_count"),
            F.expr("max(count) AS peak_minute_messages"),
        )
    )
    repetition = messages.groupBy("user_id").agg(
        F.expr("count(*) - count(DISTINCT xxhash64(message_text)) AS repeated_messages")
    )
    spread = (
        SaltPlan.of(messages, "chat_id")
        .join(messages.select("user_id", "chat_id").distinct(), tables["chats"], "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS chats"),
            F.expr("count(DISTINCT channel_id) AS channels"),
        )
    )
    return message_rate.join(repetition, "user_id").join(spread, "user_id")


def detect_chat_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a `bot_score` from 0 to 1 for each account with messages, plus the underlying metrics and signals.

    The signals are pace (peak messages per minute), repetition (duplicate messages) and spread (distinct channels).
    Each equals 0.5 when its metric reaches the threshold, and the score is the probability that at least one of them
    is correct (noisy-OR). Accounts scoring 0.5 or higher are flagged as `suspected`.
    """
    tables = read_tables(spark, data_dir)
    authors = materialize(
        tables["users"]
        .select("user_id", "username")
        .join(_compute_author_metrics(tables), "user_id")
    )
    p99_channels = authors.selectExpr(
        "coalesce(percentile_approx(channels, 0.99), 0)"
    ).first()[0]
    ratios = {
        "pace_signal": f"peak_minute_messages / {SUSPICIOUS_MESSAGE_RATE}",
        "repetition_signal": f"repeated_messages / (message_count - repeated_messages + {REPETITION_PRIOR})",
        "spread_signal": f"channels / {max(SUSPICIOUS_SPREAD_MULTIPLE * p99_channels, MIN_SUSPICIOUS_SPREAD)}",
    }
    human_probability_sql = " * ".join(f"(1 - {signal})" for signal in ratios)
    return (
        authors.selectExpr(
            "*",
            *(
                f"1 - 1 / (1 + pow({ratio}, 2)) AS {signal}"
                for signal, ratio in ratios.items()
            ),
        )
        .selectExpr("*", f"1 - {human_probability_sql} AS bot_score")
        .selectExpr("*", "bot_score >= 0.5 AS suspected")
    )
