"""Table partition specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.model import TABLES

MONTH_COLUMN = "month_start"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column `name`, computed from the SQL expression `value`."""

    name: str
    value: str

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid writing many small files."""
        return df.withColumn(self.name, F.expr(self.value)).hint("rebalance", self.name)

    def of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df` as strings."""
        return [
            value
            for (value,) in df.selectExpr(f"string({self.value})").distinct().collect()
        ]

    def holding(self, df: DataFrame) -> Column:
        """Return a partition pruning predicate that matches the partition values of `df`."""
        return F.col(self.name).isin(self.of(df))


def by_month(time_col: str) -> PartitionSpec:
    return PartitionSpec(MONTH_COLUMN, f"trunc(date({time_col}), 'month')")


def by_hour(time_col: str) -> PartitionSpec:
    return PartitionSpec(
        "hour", f"concat(date({time_col}), 'T', lpad(hour({time_col}), 2, '0'))"
    )


def by_id_bucket(id_col: str, num_buckets: int, range_size: int = 256) -> PartitionSpec:
    """Assign ranges of consecutive ids to buckets round-robin, so updates to recent ids touch few buckets."""
    return PartitionSpec(
        "bucket", f"pmod({id_col} DIV {range_size:d}, {num_buckets:d})"
    )


MONTHLY_PARTITION_SPECS = {
    name: by_month(table.dated_by) for name, table in TABLES.items() if table.dated_by
}
