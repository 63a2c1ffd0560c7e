"""Exact-size, reproducible random sampling of rows and key pairs.

Rows are sampled by position. For sampling without replacement, positions come from a random permutation computed
per row, so there is no need to track previous draws or retry on collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.draws import RandomSampler
from castline.operators.ordering import (
    ROW_NUMBER,
    number_and_count_rows,
    number_rows,
    with_running_total,
    with_running,
)
from castline.operators.skew import broadcast_or_sort_merge, force_sort_merge_join
from castline.session import row_range, shuffle_partitions
from castline.sources.scratch import materialize, materialize_with_metrics

# Samples up to this size are cheapest as a top-k query, where each task returns k candidates.
SMALL_SAMPLE = 1_000

_PERMUTATION_ROUNDS = 6
_SLOTS_PER_RUN = 10_000


@dataclass(frozen=True)
class KeyPool:
    """A table's keys, which may have gaps, indexed by zero-based position in ascending order."""

    key: str
    size: int
    positions: DataFrame
    """Lookup table from `position` to `key`."""
    first: int | None = None
    """The minimum key if the keys are consecutive, in which case they are computed instead of looked up."""

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyPool:
        """Build a pool from a column of unique, non-null integers."""
        size, min_key, max_key = df.selectExpr(
            "count(*)", f"min({key})", f"max({key})"
        ).first()
        if not size or max_key - min_key + 1 == size:
            return cls.consecutive(
                df.sparkSession, key, size, first=min_key if size else 1
            )
        return cls(key, size, number_rows(df.select(key), [key], "position", start=0))

    @classmethod
    def consecutive(
        cls, spark: SparkSession, key: str, size: int, first: int = 1
    ) -> KeyPool:
        return cls(
            key,
            size,
            row_range(spark, size).selectExpr(
                "id AS position", f"id + {first:d} AS {key}"
            ),
            first,
        )

    @property
    def spark(self) -> SparkSession:
        return self.positions.sparkSession

    def pick(self, df: DataFrame, position: Column) -> DataFrame:
        """Add the key at `position` to each row."""
        if self.first is not None:
            return df.withColumn(self.key, position + self.first)
        key_lookup = broadcast_or_sort_merge(
            self.positions.withColumnRenamed("position", "_position"), self.size, 16
        )
        return (
            df.withColumn("_position", position)
            .drop(self.key)
            .join(key_lookup, "_position", "left")
            .drop("_position")
        )


def permute(
    df: DataFrame, column: str, size: int | str, sampler: RandomSampler
) -> DataFrame:
    """Randomly permute the positions 0 to `size - 1` in `column`, with a separate permutation per `sampler` key.

    `size` is an integer, or a SQL expression for a positive integer that depends only on that key.

    The positions are arranged in a near-square grid. Each round shifts every grid row by its own random offset,
    transposes the grid and rotates all positions, which also mixes in the few that fall outside the grid.
    """
    if isinstance(size, int) and size < 2:
        return df
    height = isqrt(size) if isinstance(size, int) else f"floor(sqrt({size}))"
    width = f"({size} DIV {height})"
    grid_row = f"{column} DIV {width}"
    for step in range(_PERMUTATION_ROUNDS):
        row_shift = f"pmod({sampler.per(*sampler.key, grid_row).bits_sql(f'slide {step}')}, {width})"
        transposed = f"({column} + {row_shift}) % {width} * {height} + {grid_row}"
        rotation = f"pmod({sampler.bits_sql(f'rotation {step}')}, {size})"
        permuted = f"(if({column} < {height} * {width}, {transposed}, {column}) + {rotation}) % {size}"
        df = df.withColumn(column, F.expr(permuted))
    # `explode` blocks predicate pushdown. A filter pushed through the rounds would inline them and grow exponentially.
    return df.withColumn(column, F.expr(f"explode(array({column}))"))


def with_random_rank(
    df: DataFrame, key: str, sampler: RandomSampler, output_col: str = "position"
) -> DataFrame:
    """Number the rows from 1 in a uniformly random order."""
    return number_rows(df, [sampler.per(key).bits("order"), key], output_col)


def exact_sample(
    df: DataFrame, key: str, size: int, sampler: RandomSampler
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if there are fewer."""
    if size <= SMALL_SAMPLE:
        return df.orderBy(sampler.per(key).bits("order"), key).limit(size)
    return (
        with_random_rank(df, key, sampler, "_drawn")
        .filter(f"_drawn <= {size:d}")
        .drop("_drawn")
    )


def with_random_parent(
    df: DataFrame, key: str, parents: KeyPool, sampler: RandomSampler
) -> DataFrame:
    """Assign each row a key from `parents`, sampled uniformly with replacement."""
    if not parents.size:
        raise ValueError(f"There is no {parents.key} to draw from.")
    return parents.pick(df, sampler.per(key).integer(parents.key, 0, parents.size - 1))


def _take_random_pairs(
    left: KeyPool, right: KeyPool, count: int, sampler: RandomSampler
) -> DataFrame:
    """Return the first `count` pairs of the permuted cross product. Each step permutes one side, keyed by the other."""
    index_pairs = row_range(left.spark, count).selectExpr(
        "id + 1 AS pair_no",
        f"id % {left.size} AS _left",
        f"id DIV {left.size} AS _right",
    )
    index_pairs = permute(
        index_pairs, "_left", left.size, sampler.within("left").per("_right")
    )
    index_pairs = permute(
        index_pairs, "_right", right.size, sampler.within("right").per("_left")
    )
    rotated_left = F.expr(
        f"(_left + {sampler.per('_right').below_sql('turn', left.size)}) % {left.size}"
    )
    return right.pick(left.pick(index_pairs, rotated_left), F.col("_right")).select(
        "pair_no", left.key, right.key
    )


def unique_pairs(
    left: KeyPool,
    right: KeyPool,
    count: int,
    sampler: RandomSampler,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly `count` distinct pairs that are not in `taken`, numbered from 1 by `pair_no`."""
    max_pairs = left.size * right.size
    key_cols = [left.key, right.key]
    if count <= max_pairs:
        if taken is None:
            return _take_random_pairs(left, right, count, sampler)
        # Slight oversampling almost always covers collisions with `taken`; oversampling by its row count always does.
        for get_extra_count in (lambda: count // 8 + 100, taken.count):
            candidates = _take_random_pairs(
                left, right, min(max_pairs, count + get_extra_count()), sampler
            )
            numbered, num_available = number_and_count_rows(
                candidates.join(
                    force_sort_merge_join(taken.select(key_cols).distinct()),
                    key_cols,
                    "left_anti",
                ),
                ["pair_no"],
                "pair_no",
            )
            if num_available >= count:
                return numbered.filter(f"pair_no <= {count:d}").select(
                    "pair_no", *key_cols
                )
    raise ValueError(
        f"Fewer than {count} pairs of {left.key} and {right.key} are free."
    )


def assign_random_members(
    parents: KeyPool,
    members: KeyPool,
    min_members: int,
    max_members: int,
    target_count: int,
    sampler: RandomSampler,
    taken: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Assign `min_members` to `max_members` distinct random members to each parent, in key order.

    Stops after the parent that brings the total to at least `target_count`, or when no parents remain. Returns the
    pairs, numbered from 1 by `pair_no`, and their count. Pairs in `taken` are excluded, and a parent with too few
    available members is assigned all of them.
    """
    if not 1 <= min_members <= max_members:
        raise ValueError(
            f"{min_members} to {max_members} is not a range of positive sizes."
        )
    if members.size < min_members:
        raise ValueError(
            f"Each {parents.key} needs {min_members} of {members.key}, but there are only {members.size}."
        )
    size = sampler.per(parents.key).integer(
        "size", min_members, min(max_members, members.size)
    )
    key_cols = [parents.key, members.key]
    if taken is None:
        # Every parent gets at least `min_members`, so parents beyond this position are never needed.
        parent_sizes = parents.positions.filter(
            f"position <= {target_count // min_members}"
        ).withColumns({"_size": size, "_taken": F.lit(0)})
    else:
        member_keys = broadcast_or_sort_merge(members.positions, members.size)
        taken = materialize(
            taken.select(key_cols)
            .distinct()
            .join(member_keys, members.key, "left_semi")
        )
        taken_counts = taken.groupBy(parents.key).agg(F.expr("count(*) AS _taken"))
        parent_sizes = parents.positions.join(
            force_sort_merge_join(taken_counts), parents.key, "left"
        ).fillna(0, "_taken")
        parent_sizes = parent_sizes.withColumn(
            "_size", F.least(size, members.size - F.col("_taken"))
        ).filter("_size > 0")
    selected_parents, metrics = materialize_with_metrics(
        with_running_total(parent_sizes, ["position"], "_size", "_total").filter(
            f"_total - _size < {target_count:d}"
        ),
        pairs="coalesce(max(_total), 0)",
    )
    # Oversample by one candidate for each of the parent's pairs in `taken`.
    slots = (
        selected_parents.selectExpr(
            "*", f"explode(sequence(0, _size + _taken - 1, {_SLOTS_PER_RUN})) AS _run"
        )
        .repartition(shuffle_partitions(parents.spark), parents.key, "_run")
        .selectExpr(
            "*",
            f"explode(sequence(_run, least(_run + {_SLOTS_PER_RUN}, _size + _taken) - 1)) AS _seat",
        )
        .selectExpr(parents.key, "_total", "_size", "_seat", "_seat + 1 AS _turn")
    )
    assignments = members.pick(
        permute(slots, "_seat", members.size, sampler.per(parents.key)), F.col("_seat")
    )
    if taken is not None:
        available_pairs = materialize(
            assignments.join(
                force_sort_merge_join(taken), key_cols, "left_anti"
            ).withColumnRenamed("_turn", "_drawn")
        )
        assignments = with_running(
            available_pairs, [parents.key], ["_drawn"], _turn=ROW_NUMBER
        ).filter("_turn <= _size")
    return (
        assignments.selectExpr("_total - _size + _turn AS pair_no", *key_cols),
        metrics["pairs"],
    )
