"""Read-only table snapshots. Schemas are declared, never inferred."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castline.model import SCHEMAS
from castline.sources.folders import Folder
from castline.sources.partitions import MONTH_COLUMN

# Each write creates a new partition of this column, so Spark can read any number of writes as one table.
WRITE_ID_COLUMN = "write_id"


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {column_type}" for column, column_type in df.dtypes)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def checksum_sql(df: DataFrame) -> str:
    """Return SQL for a checksum that is sensitive to values and duplicate rows, but independent of row order."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
    return f"sum(CAST(xxhash64({hash_args}) AS decimal(38, 0)))"


@dataclass(frozen=True)
class TableFiles:
    """The schema and data file locations of a table."""

    schema: str
    folders: list[str] = field(default_factory=list)
    """Immutable directories written by this library."""

    origin: str | None = None
    """An externally managed file or directory."""

    origin_files: list[str] | None = None
    """The pinned list of files under `origin`. If None, all files present at read time are included."""

    def read(
        self, spark: SparkSession, month_filter: Column | None = None
    ) -> DataFrame:
        """Read the table, pruning monthly partitions with `month_filter` if given."""
        paths_by_base, dfs = defaultdict(list), []
        for path in self.folders:
            paths_by_base[path.rpartition(f"/{WRITE_ID_COLUMN}=")[0]].append(path)
        for base_path, paths in paths_by_base.items():
            df = (
                spark.read.schema(f"{self.schema}, {WRITE_ID_COLUMN} string")
                .option("basePath", base_path)
                .parquet(*paths)
            )
            if month_filter is not None and MONTH_COLUMN in df.columns:
                df = df.filter(month_filter)
            dfs.append(df.select(StructType.fromDDL(self.schema).names))
        if self.origin and self.origin_files is None:
            dfs.append(spark.read.schema(self.schema).parquet(self.origin))
        elif self.origin_files:
            escaped_paths = (
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in self.origin_files
            )
            dfs.append(
                spark.read.schema(self.schema)
                .option("basePath", self.origin)
                .parquet(*escaped_paths)
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(spark, self.schema)
        )

    def pinned(self, spark: SparkSession) -> TableFiles:
        """Return this table pinned to its current files, excluding any added to `origin` later."""
        if not self.origin or self.origin_files is not None:
            return self
        origin = Folder(spark, self.origin)
        if origin.is_file():
            return replace(self, origin=origin.uri)
        input_files = spark.read.schema(self.schema).parquet(origin.uri).inputFiles()
        return replace(
            self, origin=origin.uri, origin_files=sorted(map(unquote, input_files))
        )


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time mapping of table names to DataFrames."""

    def __init__(self, spark: SparkSession, files: Mapping[str, TableFiles]):
        self.spark = spark
        self.files = dict(files)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.files:
            raise KeyError(f"There is no table {name}.")
        if name not in self._frames:
            self._frames[name] = self.files[name].read(self.spark)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def or_empty(self, name: str, schema: str) -> DataFrame:
        """Return the table, or an empty DataFrame with `schema` if it does not exist."""
        return self[name] if self.exists(name) else empty_dataframe(self.spark, schema)

    def months_before(self, name: str, cutoff: date) -> DataFrame:
        """Read a table, pruning monthly partitions that start on or after `cutoff`. May still include later rows."""
        return (
            self.files[name].read(self.spark, F.col(MONTH_COLUMN) < cutoff)
            if name in self.files
            else self[name]
        )

    def exists(self, name: str) -> bool:
        """Return whether the table is in the snapshot and its external path, if any, exists."""
        return name in self and (
            not self.files[name].origin
            or Folder(self.spark, self.files[name].origin).exists()
        )

    def identity(self, name: str) -> str:
        """Return a short fingerprint of the table's current files. It changes when files are replaced or added."""
        files = self.files[name]
        hash_inputs = [
            *files.folders,
            Folder(self.spark, files.origin).stamp() if files.origin else "",
        ]
        return (
            f"{name}-{hashlib.sha256(' '.join(hash_inputs).encode()).hexdigest()[:16]}"
        )


class CatalogTables(Snapshot):
    """The tables or views in a Spark catalog namespace, in any format, cast to the declared schemas."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, files={})
        self._prefix = f"{namespace}." if namespace else ""

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self._prefix + name).to(
            StructType.fromDDL(SCHEMAS[name])
        )

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and self.spark.catalog.tableExists(
            f"{self._prefix}{name}"
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def exists(self, name: str) -> bool:
        return name in self

    def identity(self, name: str) -> str:
        """Return a short fingerprint of the table's current contents, based on row count and checksum."""
        count, checksum = (
            self[name].selectExpr("count(*)", checksum_sql(self[name])).first()
        )
        return f"{name}-{count}-{checksum}"
