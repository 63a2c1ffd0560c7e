"""Spark session setup, partition sizing, and concurrent submission of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Bounds on the number of generated rows per task.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 4_000_000

# Performance tuning only; these settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "castline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Master and resource settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Uses the session's setting. If it is unset in local mode, uses one partition per core instead of Spark's 200.
    """
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_range(spark: SparkSession, num_rows: int) -> DataFrame:
    """Return `spark.range(num_rows)`, partitioned to avoid very small or very large tasks and output files."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_ROWS_PER_TASK
    )
    return spark.range(
        num_rows, numPartitions=max(1, parallelism, ceil(num_rows / MAX_ROWS_PER_TASK))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that small tables do not leave the cluster idle.

    Actions inherit the caller's job group and tags. Results are returned in the order of `items`.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
