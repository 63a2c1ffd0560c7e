"""Chat statistics from sketches and partial aggregates that are built per task and are cheap to merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.text import words
from castline.functions.times import month_start
from castline.sources.database import Database, read_tables

# A sketch has up to 2^14 registers, which gives a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_channel_chatters(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count messages and estimate distinct chatters for each channel, per month and overall (period `all`).

    A HyperLogLog sketch per channel and month is stored as `chatter_sketches`. Longer periods are computed by merging
    these sketches, without rescanning the messages.
    """
    tables = read_tables(spark, data_dir)
    merge_aggs = [
        F.expr("sum(message_count) AS message_count"),
        F.expr("hll_union_agg(authors) AS authors"),
    ]
    sketches = (
        tables["messages"]
        .groupBy("chat_id", month_start("timestamp").alias("month_start"))
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS authors"),
        )
        .join(tables["chats"], "chat_id")
        .groupBy("channel_id", F.expr("date_format(month_start, 'yyyy-MM') AS period"))
        .agg(*merge_aggs)
    )
    monthly = Database(spark, target).write(chatter_sketches=sketches)[
        "chatter_sketches"
    ]
    overall = monthly.groupBy("channel_id", F.expr("'all' AS period")).agg(*merge_aggs)
    return monthly.union(overall).selectExpr(
        "channel_id",
        "period",
        "message_count",
        "hll_sketch_estimate(authors) AS approx_chatters",
    )


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of message length per chat."""
    return (
        read_tables(spark, data_dir)["messages"]
        .selectExpr("chat_id", "length(message_text) AS length")
        .groupBy("chat_id")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("max(length) AS max_length"),
            F.expr(
                f"percentile_approx(length, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def approx_frequent_chat_words(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Return the words and emotes that make up at least `min_share` of a month's words. Counts are case-sensitive.

    Partial aggregation before the shuffle is as cheap as a sketch here, and gives exact counts.
    """
    counts = (
        read_tables(spark, data_dir)["messages"]
        .withColumn("month_start", month_start("timestamp"))
        .select("month_start", F.explode(words("message_text")).alias("word"))
        .groupBy("month_start", "word")
        .agg(F.expr("count(*) AS approx_count"))
    )
    # One row per calendar month, so it is safe to broadcast.
    totals = counts.groupBy("month_start").agg(
        F.expr("sum(approx_count) AS month_words")
    )
    return counts.join(F.broadcast(totals), "month_start").filter(
        f"approx_count >= {min_share!r}BD * month_words"
    )
