"""Parquet tables with atomic multi-table commits.

A job writes new rows to new directories, then commits a small manifest listing the directories of every table:

    root/_manifests/000000000007.json        the highest manifest version is the current state
    root/_progress/...                       completed writes of an uncommitted transaction
    root/users/write_id=<random>/*.parquet   immutable data files
    root/messages/write_id=<random>/month_start=2024-08-01/*.parquet

A table consists only of the directories listed in the manifest.
As a result, transactions are atomic, an interrupted job exposes no partial writes, and a table can be
overwritten by a query that reads it. This module never deletes files. A database supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import SCHEMAS, STORED_COLUMNS, TABLES
from castline.session import run_concurrently
from castline.sources.folders import Folder
from castline.sources.partitions import (
    MONTH_COLUMN,
    MONTHLY_PARTITION_SPECS,
    PartitionSpec,
)
from castline.sources.scratch import new_output_folder
from castline.sources.snapshots import (
    WRITE_ID_COLUMN,
    CatalogTables,
    Snapshot,
    TableFiles,
    schema_of,
)

CATALOG_PREFIX = "catalog:"

# A DataFrame to write, or a callable that builds it. A resumed transaction skips the call for completed writes.
Rows = DataFrame | Callable[[], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because another writer committed after the transaction began."""


class Database:
    """The tables committed under `root`, which defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_output_folder(spark)).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        latest_version = self._manifests.last_name()
        manifest = (
            self._manifests.read(latest_version)
            if latest_version
            else {"tables": {}, "applied": {}}
        )
        self.version = int(latest_version or 0)
        self.tables = Snapshot(
            spark,
            {name: TableFiles(**files) for name, files in manifest["tables"].items()},
        )
        self._applied: dict[str, int] = manifest["applied"]

    def has_applied(self, name: str, sequence: int = 0) -> bool:
        """Return whether the named transaction was committed with this sequence number or a later one."""
        return self._applied.get(name, -1) >= sequence

    def change(
        self, name: str | None = None, sequence: int = 0, resumable: bool = False
    ) -> Transaction:
        """Begin a transaction. Its name is recorded in the manifest on commit.

        A resumable transaction checkpoints each completed write, so a retry with the same name can reuse it.
        """
        return Transaction(self, name, sequence, resumable)

    def write(self, **tables: DataFrame) -> Snapshot:
        """Create or replace the given tables in a single transaction."""
        txn = self.change()
        run_concurrently(
            self.spark, lambda name: txn.replace(name, tables[name]), tables
        )
        return txn.commit()

    def append(self, name: str, df: DataFrame) -> Snapshot:
        """Append rows to a table and commit."""
        txn = self.change()
        txn.append(name, df)
        return txn.commit()

    def _publish(
        self, version: int, files: Mapping[str, TableFiles], applied: Mapping[str, int]
    ) -> Snapshot:
        applied = {**self._applied, **applied}
        manifest = {
            "tables": {name: asdict(entry) for name, entry in files.items()},
            "applied": applied,
        }
        try:
            self._manifests.create(f"{version:012d}", manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer."
            ) from error
        self.version, self.tables, self._applied = (
            version,
            Snapshot(self.spark, files),
            applied,
        )
        return self.tables


class Transaction:
    """Stages writes that become visible on `commit`. Different tables may be written from different threads."""

    def __init__(
        self, database: Database, name: str | None, sequence: int, resumable: bool
    ):
        self.spark = database.spark
        self._version = database.version + 1
        self._database = database
        self._root = Folder(self.spark, database.root).uri
        self._files = dict(database.tables.files)
        self._applied = {name: sequence} if name else {}
        self._writes: Counter[str] = Counter()
        # Track progress per version, since writes staged against an older snapshot may be stale.
        progress_path = (
            f"{self._root}/_progress/{self._version}/{quote(str(name), safe='')}"
        )
        self._progress = Folder(self.spark, progress_path) if resumable else None

    @property
    def tables(self) -> Snapshot:
        """A snapshot of the tables, including this transaction's uncommitted changes."""
        return Snapshot(self.spark, self._files)

    def link(self, name: str, files: TableFiles) -> None:
        """Register the current set of external files as a table, without copying or ever modifying them."""
        self._files[name] = files.pinned(self.spark)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._files.pop(name, None)

    def replace(
        self, name: str, rows: Rows, partition_spec: PartitionSpec | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame over the written files."""
        self._files[name] = self._write(name, rows, partition_spec)
        return self._files[name].read(self.spark)

    def append(
        self, name: str, rows: Rows, partition_spec: PartitionSpec | None = None
    ) -> DataFrame:
        """Append `rows` to a table, creating it if needed, and return a DataFrame over the new files."""
        new_files = self._write(name, rows, partition_spec)
        self._add(name, new_files)
        return new_files.read(self.spark)

    def append_by_table(self, df: DataFrame, table_names: Iterable[str]) -> None:
        """Split `df` by its `table_name` column in a single pass and append to each of `table_names` in order."""
        steps = {name: self._next_step(name) for name in table_names}
        files_by_table = {name: self._recorded(step) for name, step in steps.items()}
        if pending := [name for name in steps if not files_by_table[name]]:
            path = f"{self._root}/loads/{WRITE_ID_COLUMN}={uuid.uuid4().hex}"
            month_cases = " ".join(
                f"WHEN '{name}' THEN string({spec.value})"
                for name, spec in MONTHLY_PARTITION_SPECS.items()
            )
            output_df = df.filter(F.col("table_name").isin(pending)).selectExpr(
                *STORED_COLUMNS,
                "table_name",
                f"CASE table_name {month_cases} ELSE 'all' END AS {MONTH_COLUMN}",
            )
            output_df.hint("rebalance", "table_name", MONTH_COLUMN).write.parquet(
                path, partitionBy=["table_name", MONTH_COLUMN]
            )
            partition_paths = Folder(self.spark, path).partitions()
            for name in pending:
                folders = [
                    folder
                    for folder in partition_paths
                    if folder.endswith(f"/table_name={name}")
                ]
                files_by_table[name] = self._record(
                    steps[name], TableFiles(TABLES[name].schema, folders)
                )
        for name, new_files in files_by_table.items():
            self._add(name, new_files)

    def commit(self) -> Snapshot:
        """Commit all staged writes atomically."""
        return self._database._publish(self._version, self._files, self._applied)

    def _add(self, name: str, new_files: TableFiles) -> None:
        existing_files = self._files.get(name, TableFiles(new_files.schema))
        self._files[name] = replace(
            existing_files, folders=existing_files.folders + new_files.folders
        )

    def _next_step(self, name: str) -> str:
        self._writes[name] += 1
        return f"{name}-{self._writes[name]}"

    def _recorded(self, step: str) -> TableFiles | None:
        checkpoint = self._progress and self._progress.read(step)
        return TableFiles(**checkpoint) if checkpoint else None

    def _record(self, step: str, files: TableFiles) -> TableFiles:
        if self._progress:
            self._progress.create(step, asdict(files))
        return files

    def _write(
        self, name: str, rows: Rows, partition_spec: PartitionSpec | None
    ) -> TableFiles:
        step = self._next_step(name)
        if checkpointed_files := self._recorded(step):
            return checkpointed_files
        rows = rows if isinstance(rows, DataFrame) else rows()
        path = f"{self._root}/{name}/{WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        if spec := partition_spec or MONTHLY_PARTITION_SPECS.get(name):
            spec.assign(rows).write.parquet(path, partitionBy=spec.name)
        else:
            rows.write.parquet(path)
        return self._record(step, TableFiles(schema_of(rows), [path]))


def read_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the tables in `data_dir`, using committed tables where present and `<name>.parquet` otherwise.

    Instead of a directory, pass `catalog:<namespace>` for Spark catalog tables, or `catalog:` for the session's views.
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        return CatalogTables(spark, data_dir.removeprefix(CATALOG_PREFIX))
    external_files = {
        name: TableFiles(schema, origin=f"{data_dir}/{name}.parquet")
        for name, schema in SCHEMAS.items()
    }
    return Snapshot(spark, external_files | Database(spark, data_dir).tables.files)


def working_copy(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    table_names: Iterable[str] = tuple(TABLES),
) -> Database:
    """Open the database at `target`, cloning any missing tables in `table_names` from `data_dir`.

    Clones are shallow: they reference the source's current files without copying data, and exclude files added
    later. Only catalog tables are deep-copied, since other writers may modify them. The source is never modified.
    """
    database = Database(spark, target)
    source = read_tables(spark, data_dir)
    missing = [
        name
        for name in table_names
        if name not in database.tables and source.exists(name)
    ]
    if missing:
        txn = database.change()
        for name in missing:
            if name in source.files:
                txn.link(name, source.files[name])
            else:
                txn.replace(name, source[name])
        txn.commit()
    return database


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the eight stored tables as temporary views for `spark.sql`."""
    tables = read_tables(spark, data_dir)
    for name in TABLES:
        tables[name].createOrReplaceTempView(name)
