"""Top-N rows and exact medians per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castline.operators.ordering import RunningAggregate, with_running


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Keep the first `limit` rows of each group and number them from 1.

    Spark also applies the limit before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `limit` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {limit:d}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def median_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return `value_count` and the exact `median` of each group's non-null values.

    Spark's built-in `median` collects a group's values in one task. This ranks them across tasks instead and
    averages the values that have at most half of the group on either side.
    """
    frequencies = (
        df.dropna(subset=value_col)
        .groupBy(*group_by, value_col)
        .agg(F.expr("count(*) AS _rows"))
    )
    ranked = with_running(
        frequencies,
        group_by,
        [value_col],
        _below=RunningAggregate("sum", "_rows", "before"),
        _above=RunningAggregate("sum", "_rows", "after"),
    )
    middle_values = ranked.filter("abs(_below - _above) <= _rows")
    return middle_values.groupBy(*group_by).agg(
        F.expr("max(_below + _rows + _above) AS value_count"),
        F.avg(value_col).alias("median"),
    )
