"""Distributed row numbering and running aggregates for windows too large for one task.

A standard window function sends a whole group, or the whole table, to a single task. These operators instead
range-partition the rows into sorted slices of roughly equal size, regardless of group boundaries. Each slice is
processed independently and then adjusted by the carryover from other slices. Slices are materialized so their
boundaries stay stable across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.sources.scratch import materialize_with_metrics

# The low 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_INDEX_MASK = (1 << 33) - 1

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over the rows before, through or after the current row.

    For an empty window frame, `sum` is 0 and `min` and `max` are null.
    """

    function: Literal["sum", "max", "min"]
    value: str
    frame: Literal["before", "through", "after"] = "through"

    def over(
        self,
        value_sql: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        include_current: bool,
    ) -> str:
        # Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time, so "after" reverses the sort order instead.
        direction = "DESC" if self.frame == "after" else "ASC"
        order_sql = ", ".join(f"{column} {direction}" for column in order_by)
        frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
        return (
            f"{self.function}({value_sql}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_sql} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )


ROW_NUMBER = RunningAggregate("sum", "1")


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], mark: str = "_slice"
) -> tuple[DataFrame, list, int]:
    """Range-partition and sort `df`, adding `_slice` and `_index`.

    Also returns the value of `mark` at the first row after each slice boundary, and the total row count.
    """
    sliced = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {_INDEX_MASK} AS _index",
        )
    )
    boundaries_sql = f"collect_list(if(_slice > 0 AND _index = 0, {mark}, NULL))"
    sliced, metrics = materialize_with_metrics(
        sliced, cuts=boundaries_sql, total="count(*)"
    )
    return sliced, metrics["cuts"], metrics["total"]


def _slice_offset(
    sliced: DataFrame, later_slice_ids: list[int], value_sql: str
) -> Column:
    if not later_slice_ids:
        return F.lit(0)
    totals = dict(sliced.groupBy("_slice").agg(F.expr(f"sum({value_sql})")).collect())
    offsets = accumulate(
        (totals.get(slice_id) or 0 for slice_id in range(max(later_slice_ids))),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def number_and_count_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the result of `number_rows` and the total row count."""
    sliced, later_slice_ids, row_count = _sort_into_slices(df, order_by)
    row_number = _slice_offset(sliced, later_slice_ids, "1") + F.expr(
        f"_index + {start:d}"
    )
    return sliced.withColumn(output_col, row_number).drop("_slice", "_index"), row_count


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`. The numbering is deterministic if `order_by` has no ties."""
    return number_and_count_rows(df, order_by, output_col, start)[0]


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    sliced, later_slice_ids, _ = _sort_into_slices(df, order_by)
    local_total = F.expr(
        f"sum(coalesce({value_col}, 0)) OVER (PARTITION BY _slice ORDER BY _index)"
    )
    total = _slice_offset(sliced, later_slice_ids, value_col) + local_total
    return sliced.withColumn(output_col, total).drop("_slice", "_index")


def _compute_slice_carryover(
    sliced: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice and group, compute the aggregates carried over from that group's rows in other slices."""
    totals = sliced.groupBy("_slice", *group_by).agg(
        *(
            F.expr(f"{agg.function}({agg.value}) AS {name}")
            for name, agg in aggregates.items()
        )
    )
    return totals.selectExpr(
        *(f"{column} AS _to_{column}" for column in ("_slice", *group_by)),
        *(
            f"{agg.over(name, group_by, ['_slice'], False)} AS _carry_{name}"
            for name, agg in aggregates.items()
        ),
    )


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `group_by` group, ordered by `order_by`. Groups can be arbitrarily large."""
    group_hash = f"xxhash64({', '.join(group_by)})"
    partition_by = ["_slice", *group_by]
    sliced, boundary_hashes, _ = _sort_into_slices(
        df, [*group_by, *order_by], mark=group_hash
    )
    partials = sliced.withColumns(
        {
            name: F.expr(
                agg.over(agg.value, partition_by, order_by, agg.frame == "through")
            )
            for name, agg in aggregates.items()
        }
    )
    if boundary_hashes:
        # Only a slice's first and last groups can cross its boundaries, so this has at most two rows per slice.
        carryover = _compute_slice_carryover(
            sliced.filter(f"{group_hash} IN ({', '.join(map(str, boundary_hashes))})"),
            group_by,
            aggregates,
        )
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _to_{column}" for column in partition_by)
        )
        partials = partials.join(F.broadcast(carryover), join_condition, "left")
    merge_exprs = (
        f"{_MERGE_TEMPLATES[agg.function].format(name, f'_carry_{name}' if boundary_hashes else 'NULL')} AS {name}"
        for name, agg in aggregates.items()
    )
    return partials.selectExpr(*(f"`{column}`" for column in df.columns), *merge_exprs)
