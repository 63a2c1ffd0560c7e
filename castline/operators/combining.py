"""Union and join helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep query planning fast with many inputs."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str | list[str]
) -> DataFrame:
    """Return the rows of a large table whose key appears in `batch`.

    An outer or anti join from the batch would shuffle the whole table. With a small batch, this only scans it.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def find_new_rows(
    table: DataFrame, batch: DataFrame, key: str | list[str]
) -> DataFrame:
    """Return the rows of `batch` whose key does not appear in a large table."""
    return batch.join(filter_by_batch_keys(table, batch, key), key, "left_anti")
