"""Skew-resistant joins, for keys that may hold a large share of the rows.

Hot keys are salted explicitly, so these joins do not rely on session settings or the shape of the surrounding plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.session import shuffle_partitions
from castline.sources.scratch import materialize_with_metrics

# A salt bucket is sized to a fraction of one task's rows, with a minimum target of `LEAST_LANE_ROWS`.
SALT_BUCKETS_PER_TASK = 4
LEAST_LANE_ROWS = 1_000

# Maximum in-memory size of an explicitly broadcast table, and the hash table overhead per row.
BROADCAST_BYTES = 48 * 2**20
_ROW_OVERHEAD_BYTES = 40

# Target rows per task for aggregations in which nearly every key is distinct.
KEYS_PER_TASK = 1_000_000

# Minimum occurrences in a sample for a key to count as hot, and the number of rows sampled per task.
_HOT_SIGHTINGS, _SAMPLED_PER_TASK = 10, 200


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each hot key. The other side of a join is replicated to every bucket."""

    key: list[str]
    hot: DataFrame | None = None
    """`_hot` (key hash) and `_lanes` (bucket count). Never more than `SALT_BUCKETS_PER_TASK` keys per task."""

    @classmethod
    def of(cls, df: DataFrame, key: str | Sequence[str]) -> SaltPlan:
        """Detect hot keys by counting rows per key. Reads only the key columns."""
        return cls.of_sizes(
            df.groupBy(_as_list(key)).agg(F.expr("count(*) AS _size")), key, "_size"
        )

    @classmethod
    def of_sizes(
        cls, key_counts: DataFrame, key: str | Sequence[str], size: str
    ) -> SaltPlan:
        """Detect hot keys from precomputed row counts per key, given in the column `size`."""
        spark = key_counts.sparkSession
        key = _as_list(key)
        max_hot_keys = SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
        candidates = key_counts.filter(F.col(size) > LEAST_LANE_ROWS).select(
            F.xxhash64(*key), size
        )
        sizes = dict(candidates.orderBy(F.desc(size)).take(max_hot_keys))
        bucket_size = max(sum(sizes.values()) / max_hot_keys, LEAST_LANE_ROWS)
        buckets = {
            key_hash: ceil(count / bucket_size)
            for key_hash, count in sizes.items()
            if count > bucket_size
        }
        if not buckets:
            return cls(key)
        return cls(
            key,
            spark.createDataFrame(
                pa.table({"_hot": list(buckets), "_lanes": list(buckets.values())})
            ),
        )

    def on(self, *key: str) -> SaltPlan:
        """Return the same plan for a key with the same type but different column names."""
        return SaltPlan(list(key), self.hot)

    @property
    def columns(self) -> list[str]:
        """The join columns: the key, plus the salt column `_lane` if there are hot keys."""
        return self.key if self.hot is None else [*self.key, "_lane"]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing all of its columns."""
        return self._with_lane(
            df,
            "if(_lanes IS NULL, 0L, pmod(xxhash64(* EXCEPT (_hot, _lanes)), _lanes))",
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._with_lane(df, "explode(sequence(0L, coalesce(_lanes, 1L) - 1))")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join skewed `df` to a lookup with few rows per key and `also`. Supports inner, left, semi and anti joins."""
        return (
            self.deal(df)
            .join(self.copy(lookup), [*self.columns, *also], how)
            .drop("_lane")
        )

    def merge(
        self, df: DataFrame, lookup: DataFrame, also: Sequence[str] = ()
    ) -> DataFrame:
        """Run an inner `join` as a sort-merge join, so neither side is ever broadcast."""
        return (
            self.deal(df)
            .join(force_sort_merge_join(self.copy(lookup)), [*self.columns, *also])
            .drop("_lane")
        )

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot is None:
            return df
        with_bucket_counts = df.join(
            F.broadcast(self.hot), F.xxhash64(*self.key) == F.col("_hot"), "left"
        )
        return with_bucket_counts.selectExpr(
            "* EXCEPT (_hot, _lanes)", f"{salt_expr} AS _lane"
        )


@dataclass(frozen=True)
class KeyAggregates:
    """Materialized per-key aggregates, with the salt plan for joining them back to the source rows."""

    table: DataFrame
    count: int
    lanes: SaltPlan

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | Sequence[str],
        size: str,
        having: str = "true",
        **aggs: str,
    ) -> KeyAggregates:
        """Compute each key's row count as `size`, plus the SQL aggregates `aggs`, and filter by `having`."""
        aggregates = (
            F.expr(f"{sql} AS {name}")
            for name, sql in {size: "count(*)", **aggs}.items()
        )
        totals = df.groupBy(_as_list(key)).agg(*aggregates).filter(having)
        table, metrics = materialize_with_metrics(
            totals, keys="count(*)", hot=f"count_if({size} > {LEAST_LANE_ROWS})"
        )
        return cls(
            table,
            metrics["keys"],
            (
                SaltPlan.of_sizes(table, key, size)
                if metrics["hot"]
                else SaltPlan(_as_list(key))
            ),
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the aggregates to `df` by key. An all-integer table has a known size, so it may be broadcast."""
        dtypes = [dtype for _, dtype in self.table.dtypes]
        if set(dtypes) <= {"bigint", "int"} and fits_broadcast(
            self.table, self.count, 8 * len(dtypes)
        ):
            return df.join(F.broadcast(self.table), self.lanes.key, how)
        return self.lanes.join(df, self.table, how)


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def aggregate_high_cardinality(
    df: DataFrame, count: int, key: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute SQL aggregates per `key` over at most `count` rows, with up to about `KEYS_PER_TASK` keys per task.

    Adaptive query execution sizes partitions by compressed bytes, which can put ten million ids in one task, so the
    partition count is derived from the row count instead. Hot keys are handled separately, with partial aggregation
    before the shuffle, so their rows are never collected in one partition.
    """

    def aggregate_by_key(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key).agg(*map(F.expr, aggregates))

    if count <= KEYS_PER_TASK:
        return aggregate_by_key(df)
    tasks = ceil(count / KEYS_PER_TASK)
    key_hash = F.xxhash64(*key)
    sampled = (
        df.select(*key)
        .sample(_SAMPLED_PER_TASK / KEYS_PER_TASK, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_keys = (
        sampled.filter(f"count >= {_HOT_SIGHTINGS}")
        .orderBy(F.desc("count"))
        .take(SALT_BUCKETS_PER_TASK * tasks)
    )
    if not hot_keys:
        return aggregate_by_key(df.repartition(tasks, *key))
    is_hot = key_hash.isin([hot_hash for hot_hash, _ in hot_keys])
    return aggregate_by_key(df.filter(~is_hot).repartition(tasks, *key)).union(
        aggregate_by_key(df.filter(is_hot))
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect and salt the hot keys of `df`, then join to `lookup`. The key must have the same type on both sides."""
    return SaltPlan.of(df, key).join(df, lookup, how)


def lazy_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Build a salted inner join without running a job to detect hot keys, at the cost of an extra shuffle of the keys.

    Every key is salted with a hash of `spread_by`. Its `lookup` row is replicated only to the salt buckets in use, so
    the number of copies never exceeds the key's row count.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = salted.select(key, "_lane").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_lane"]).drop("_lane")


def add_join_blocks(
    left: DataFrame,
    right: DataFrame,
    spread_by: tuple[str, str],
    sizes: tuple[str, str],
    rows_per_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Add `left_block` and `right_block` as extra join keys that bound the group size of a many-to-many join.

    Both DataFrames must have the `sizes` columns, which hold the key's row count on each side. Each side is split into
    blocks of about `rows_per_block` by hashing its `spread_by` column. Every left/right pair of rows with the same key
    matches in exactly one pair of blocks.
    """
    block_counts = [f"ceil({size} / {rows_per_block:d})" for size in sizes]
    block_ids = [
        f"pmod(xxhash64({column}), {count})"
        for column, count in zip(spread_by, block_counts, strict=True)
    ]
    all_block_ids = [f"explode(sequence(0L, {count} - 1))" for count in block_counts]
    return (
        left.selectExpr(
            "*", f"{block_ids[0]} AS left_block", f"{all_block_ids[1]} AS right_block"
        ),
        right.selectExpr(
            "*", f"{all_block_ids[0]} AS left_block", f"{block_ids[1]} AS right_block"
        ),
    )


def fits_broadcast(df: DataFrame, count: int, row_bytes: int = 8) -> bool:
    """Return whether the session allows broadcast joins and a table of `count` rows is small enough for one."""
    enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return enabled and count * (row_bytes + _ROW_OVERHEAD_BYTES) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, count: int, row_bytes: int = 8) -> DataFrame:
    """Add a broadcast hint if `count` rows fit, to avoid shuffling a much wider table on the other side."""
    return F.broadcast(df) if fits_broadcast(df, count, row_bytes) else df


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Force the next join of `df` to be a sort-merge join.

    Spark estimates size from compressed files, and a few megabytes of sorted ids can exhaust driver memory once
    built into a broadcast hash table.
    """
    return df.hint("merge")


def broadcast_or_sort_merge(df: DataFrame, count: int, row_bytes: int = 8) -> DataFrame:
    """Choose a broadcast or sort-merge join from the row count, regardless of file size."""
    return (
        F.broadcast(df)
        if fits_broadcast(df, count, row_bytes)
        else force_sort_merge_join(df)
    )
