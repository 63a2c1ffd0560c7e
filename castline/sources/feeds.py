"""Streaming readers for incoming tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castline.functions.text import sql_string
from castline.model import INCOMING_SCHEMAS


@dataclass(frozen=True)
class FeedOptions:
    """Micro-batch size and trigger options for a feed. They do not affect a job's final output."""

    batch_bytes: int = 8 * 2**30
    """Soft limit on input bytes per micro-batch. Each batch reads at least one file."""

    poll_every: str | None = None
    """Trigger interval for polling for new files, e.g. `1 minute`. If unset, the job stops once it has caught up."""


def read_feed(
    spark: SparkSession, data_dir: str, name: str, options: FeedOptions
) -> DataFrame:
    """Stream `<name>.parquet`, either a landing directory or a single file, with its declared schema."""
    # The braces make the path a glob, which unlike a plain path may also refer to a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INCOMING_SCHEMAS[name]).option(
        "maxBytesPerTrigger", options.batch_bytes
    )
    # By default, Spark skips files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def read_messages(
    spark: SparkSession, data_dir: str, max_lateness: str | None, options: FeedOptions
) -> DataFrame:
    """Stream `message_feed`, dropping messages whose delivery delay exceeds `max_lateness` (e.g. `7 days`), if set."""
    feed = read_feed(spark, data_dir, "message_feed", options)
    return (
        feed.filter(f"received_at <= timestamp + INTERVAL {sql_string(max_lateness)}")
        if max_lateness
        else feed
    )
