"""User activity by day, cohort and subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import month_start
from castline.operators.combining import union_all
from castline.operators.skew import salted_join
from castline.operators.temporal import as_of_join
from castline.sources.database import read_tables

DAYS_PER_WEEK = 7

# Source table and timestamp column for each daily row count.
DAILY_COUNTS = {
    "registrations": ("users", "registration_date"),
    "streams_started": ("streams", "start_datetime"),
    "new_subscriptions": ("subscriptions", "subscription_date"),
    "message_count": ("messages", "timestamp"),
}


def daily_platform_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations, streams, subscriptions, messages and exact daily and 7-day chatters per active day."""
    tables = read_tables(spark, data_dir)
    events = [
        tables[table].selectExpr(
            f"date({time_col}) AS activity_date", f"'{metric}' AS kind"
        )
        for metric, (table, time_col) in DAILY_COUNTS.items()
    ]
    # Each active day counts a user as a weekly chatter until their next active day, for at most a week. These spans
    # never overlap, so a plain count per day is already distinct. The window holds one row per user and day.
    next_active_day = "lead(day) OVER (PARTITION BY user_id ORDER BY day)"
    chatters = (
        tables["messages"]
        .selectExpr("user_id", "date(timestamp) AS day")
        .distinct()
        .selectExpr(
            "day", f"least(datediff({next_active_day}, day), {DAYS_PER_WEEK}) AS span"
        )
        .selectExpr("day", "explode(sequence(0, span - 1)) AS days_later")
        .selectExpr(
            "date_add(day, days_later) AS activity_date",
            "if(days_later = 0, 'today', 'this_week') AS kind",
        )
    )
    return (
        union_all([*events, chatters])
        .groupBy("activity_date")
        .agg(
            *(
                F.expr(f"count_if(kind = '{metric}') AS {metric}")
                for metric in DAILY_COUNTS
            ),
            F.expr("count_if(kind = 'today') AS chatters"),
            F.expr("count_if(kind IN ('today', 'this_week')) AS chatters_7d"),
        )
        .filter(f"{' + '.join(DAILY_COUNTS)} > 0")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that chats in its registration month and in each later month."""
    tables = read_tables(spark, data_dir)
    users = tables["users"].withColumn("cohort_month", month_start("registration_date"))
    cohorts = users.groupBy("cohort_month").agg(F.expr("count(*) AS cohort_size"))
    return (
        tables["messages"]
        .groupBy("user_id", month_start("timestamp").alias("month"))
        .agg(F.expr("max(timestamp) AS last_message_at"))
        .join(users, "user_id")
        .filter("last_message_at >= registration_date")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_users"))
        .join(cohorts, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_size"))
    )


def messages_by_subscription_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chat's messages and authors by the author's subscription level at the time of the message.

    The level is `None` without a subscription, which reveals non-subscribers in private chats, and `Unknown` if the
    subscription's level is null.
    """
    tables = read_tables(spark, data_dir)
    join_keys = ["channel_id", "user_id"]
    messages = tables["messages"].select(
        "chat_id", "user_id", "timestamp", "message_id"
    )
    with_subscription = as_of_join(
        salted_join(messages, tables["chats"], "chat_id"),
        tables["subscriptions"].drop("subscription_status"),
        join_keys,
        "timestamp",
        ("subscription_date", "subscription_id"),
        "standing",
    )
    level = F.expr(
        "if(standing IS NULL, 'None', coalesce(standing.subscription_level, 'Unknown')) AS level"
    )
    return with_subscription.groupBy("chat_id", level, "is_private").agg(
        F.expr("count(*) AS message_count"),
        F.expr("count(DISTINCT user_id) AS chatters"),
    )
