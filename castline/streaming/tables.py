"""State and output tables for streaming jobs: partitioned Parquet directories of current rows that any reader can open.

A batch reads the partitions it needs through partition pruning, then appends to or overwrites them. A very late row
therefore costs one extra hourly partition rather than a full scan. Spark replays uncommitted batches, so every write
method here supports retries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from castline.functions.times import epoch_hour_sql
from castline.operators.combining import find_new_rows
from castline.session import run_concurrently
from castline.sources.folders import Folder, NewFolder
from castline.sources.partitions import PartitionSpec
from castline.sources.scratch import Workspace, new_output_folder
from castline.sources.snapshots import empty_dataframe


@dataclass(frozen=True)
class PlainTable:
    """A partitioned Parquet table at `<target>/<name>`. Its `schema` excludes the partition column."""

    name: str
    schema: str
    partitions: PartitionSpec


@dataclass(frozen=True)
class PartitionOverwrite:
    """The complete replacement `rows` for a set of partitions. Partitions in `vacated` that get no rows are cleared."""

    rows: DataFrame
    vacated: Sequence[str] = ()


class TableSink:
    """Reads and writes the tables under `root`, or under a new shared directory, for a single job run.

    Spark deletes a partition when overwriting it. Partitions not written by this run are first moved to `_replaced`, so
    pre-existing data is never deleted. That directory is never read.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_output_folder(spark)).uri
        self._written: set[str] = set()

    def keep_settings(self, table: PlainTable, **settings: int) -> None:
        """Save a table's layout settings on first use, and raise `ValueError` if later settings differ."""
        step_log = Folder(self.spark, f"{self.root}/_steps/{table.name}")
        if not step_log.read("settings"):
            step_log.create("settings", settings)
        if (saved_settings := step_log.read("settings")) != settings:
            raise ValueError(f"{table.name} was started with {saved_settings}.")

    def read(
        self, table: PlainTable, partition_filter: Column | str = "true"
    ) -> DataFrame:
        """Read the partitions that match `partition_filter`, a predicate on the partition column."""
        path = f"{self.root}/{table.name}"
        partition_column = table.partitions.name
        if not Folder(self.spark, path).exists():
            return empty_dataframe(self.spark, table.schema)
        return (
            self.spark.read.schema(f"{table.schema}, {partition_column} string")
            .parquet(path)
            .filter(partition_filter)
            .drop(partition_column)
        )

    def remember(
        self,
        table: PlainTable,
        incoming_df: DataFrame,
        key: str | list[str],
        batch_id: int,
    ) -> DataFrame:
        """Append the incoming rows not yet in the table, and return all rows stored under `batch_id`.

        The table has a `batch` column, so a replayed batch returns the same result. Redelivered rows are assumed to be
        exact duplicates, so each is looked up only in its own partition.
        """
        path = f"{self.root}/{table.name}"
        with Workspace() as work:
            incoming_df = work.table(incoming_df.distinct())
            partition_filter = table.partitions.holding(incoming_df)
            new_df = find_new_rows(
                self.read(table, partition_filter), incoming_df, key
            ).selectExpr("*", f"{batch_id:d}L AS batch")
            # Task output left by an interrupted append would otherwise be committed along with this one.
            self._set_aside([f"{path}/_temporary"])
            table.partitions.assign(new_df).write.parquet(
                path, mode="append", partitionBy=table.partitions.name
            )
        return (
            self.read(table, partition_filter)
            .filter(f"batch = {batch_id:d}")
            .drop("batch")
        )

    def overwrite(
        self, table: PlainTable, df: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Dynamically overwrite the partitions present in `df`, all of which must be listed in `partitions`.

        This is idempotent only if `df` is not derived from the table itself. Otherwise use `revise`.
        """
        partition_paths = self._folders(table, partitions)
        self._set_aside(
            partition_paths
            & set(Folder(self.spark, f"{self.root}/{table.name}").partitions())
            - self._written
        )
        writer = table.partitions.assign(df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.root}/{table.name}",
            mode="overwrite",
            partitionBy=table.partitions.name,
        )
        self._written |= partition_paths

    def revise(
        self,
        step: str,
        tables: Sequence[PlainTable],
        compute_overwrites: Callable[[], Sequence[PartitionOverwrite]],
    ) -> None:
        """Apply overwrites computed from the current contents of `tables`, exactly once per `step`.

        New rows are staged before any table is modified. A step interrupted after that resumes from the staged data.
        """
        step_log = Folder(self.spark, f"{self.root}/_steps/{tables[0].name}")
        if step_log.read(f"{step}-done"):
            return
        staging = None if step_log.read(step) else NewFolder(self.spark, step_log.uri)
        if staging:
            overwrites = {
                table.name: overwrite
                for table, overwrite in zip(tables, compute_overwrites(), strict=True)
            }
            for name, overwrite in overwrites.items():
                overwrite.rows.write.parquet(f"{staging.uri}/{name}")
            vacated = {
                name: overwrite.vacated for name, overwrite in overwrites.items()
            }
            step_log.create(step, {"folder": staging.uri, "vacated": vacated})
        manifest = step_log.read(step)

        def apply_overwrite(table: PlainTable) -> None:
            staged_df = self.spark.read.schema(table.schema).parquet(
                f"{manifest['folder']}/{table.name}"
            )
            staged_partitions = table.partitions.of(staged_df)
            self.overwrite(table, staged_df, staged_partitions)
            self._set_aside(
                self._folders(
                    table, set(manifest["vacated"][table.name]) - set(staged_partitions)
                )
            )

        run_concurrently(self.spark, apply_overwrite, tables)
        step_log.create(f"{step}-done", True)
        if staging:
            staging.discard()

    def _folders(self, table: PlainTable, partitions: Iterable[str]) -> set[str]:
        return {
            f"{self.root}/{table.name}/{table.partitions.name}={value}"
            for value in partitions
        }

    def _set_aside(self, paths: Iterable[str]) -> None:
        archive_dir = f"{self.root}/_replaced/{uuid.uuid4().hex}"
        for path in paths:
            if (folder := Folder(self.spark, path)).exists():
                folder.move_to(archive_dir + path.removeprefix(self.root))


def hours_around(df: DataFrame, time_column: str, before: str, after: str) -> DataFrame:
    """Return the start of each hour that overlaps any row's time window, in a column named `time_column`.

    The intervals `before` and `after`, such as `30 seconds`, define the window around each row's `time_column`.
    """
    first_hour, last_hour = (
        epoch_hour_sql(f"{time_column} {offset}")
        for offset in (f"- INTERVAL {before}", f"+ INTERVAL {after}")
    )
    hours_df = df.selectExpr(
        f"explode(sequence({first_hour}, {last_hour})) AS hour"
    ).distinct()
    return hours_df.selectExpr(
        f"TIMESTAMP_NTZ '1970-01-01' + hour * INTERVAL 1 HOUR AS {time_column}"
    )
