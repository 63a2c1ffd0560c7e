"""Materialize intermediate tables to shared scratch storage.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the optimizer
accurate size statistics, so that a join side is broadcast only when it is actually small.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any, Self
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from castline.session import is_local
from castline.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()
_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}
_written: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory. Does not modify the session config."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{warehouse_dir}/castline-work"


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    root = shared_root(spark)
    with _lock:
        if (app_id, root) not in _scratch_folders:
            _scratch_folders[app_id, root] = TemporaryFolder(spark, root)
        return _scratch_folders[app_id, root]


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job with no target. It is deleted when the application exits."""
    return f"{_scratch_folder(spark).uri}/output-{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection.

    An explicit session setting is never overridden.
    """
    with _lock:
        is_managed = (
            _running_writes[spark] or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            if is_managed:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back. The result is valid until `release` or application exit."""
    spark = rows.sparkSession
    folder = _scratch_folder(spark)
    name = uuid.uuid4().hex
    path = f"{folder.uri}/{name}"
    with _shuffle_cleanup_enabled(spark):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _written[materialized_df] = folder, name
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def materialize_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching the `where` predicate in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, matches=f"count_if({where})"
    )
    return materialized_df, metrics["matches"]


def release(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _written:
            folder, name = _written.pop(df)
            folder.remove(name)


class Workspace:
    """Context manager that materializes DataFrames and releases them on exit."""

    def __init__(self) -> None:
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        release(*self._tables)

    def adopt(self, df: DataFrame) -> DataFrame:
        """Register an already materialized DataFrame for release on exit."""
        self._tables.append(df)
        return df

    def table(self, rows: DataFrame) -> DataFrame:
        return self.adopt(materialize(rows))

    def counted(self, rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
        materialized_df, count = materialize_counted(rows, where)
        return self.adopt(materialized_df), count
