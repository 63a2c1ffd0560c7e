"""Database INSERT semantics: column defaults, type casting, serial keys and conflict skipping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.functions.text import trim_excess_spaces
from castline.model import TABLES, Table
from castline.operators.combining import union_all
from castline.operators.ordering import number_rows
from castline.operators.ranking import first_per_group


def is_defaulted(column: str, omitted_col: str) -> Column:
    """Return whether `column` is null and listed in the array column `omitted_col`."""
    return F.expr(
        f"{column} IS NULL AND coalesce(array_contains({omitted_col}, '{column}'), false)"
    )


def with_defaults(
    df: DataFrame, defaults: Mapping[str, object], omitted_col: str | None = None
) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls.

    A column is omitted if it is missing from `df` or, per row, if it is listed in the array column `omitted_col`.
    """
    filled = {}
    for column, default in defaults.items():
        if column not in df.columns:
            filled[column] = F.lit(default)
        elif omitted_col:
            filled[column] = F.when(
                is_defaulted(column, omitted_col), default
            ).otherwise(F.col(column))
    return df.withColumns(filled)


def trim_varchar_columns(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Truncate strings that exceed their maximum length only by trailing spaces."""
    return df.withColumns(
        {
            column: trim_excess_spaces(column, max_length)
            for column, max_length in max_lengths.items()
        }
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast `df` to the table schema by name. Missing columns get their default or null; extra ones are dropped."""
    df = with_defaults(df, table.defaults)
    column_exprs = dict.fromkeys(table.columns, "NULL") | {
        column: column for column in df.columns
    }
    typed = df.selectExpr(
        *(
            f"CAST({column_exprs[field.name]} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )
    return trim_varchar_columns(typed, table.max_lengths)


def get_key_ranges(
    tables: Mapping[str, DataFrame], table_names: Iterable[str] = tuple(TABLES)
) -> DataFrame:
    """Return `table_name`, `row_count`, `min_id`, `max_id` and `next_key` per table.

    The last three are null for tables without a serial key.
    """

    def compute_stats(table: Table) -> DataFrame:
        key = table.serial_key or "bigint(NULL)"
        next_key = f"coalesce(max({key}), 0) + 1" if table.serial_key else key
        return tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({key}) AS min_id",
            f"max({key}) AS max_id",
            f"{next_key} AS next_key",
        )

    return union_all(compute_stats(TABLES[name]) for name in table_names)


def get_row_counts(
    tables: Mapping[str, DataFrame], table_names: Iterable[str]
) -> dict[str, int]:
    """Return the row count of each named table."""
    return dict(
        get_key_ranges(tables, table_names).select("table_name", "row_count").collect()
    )


def with_serial_keys(
    df: DataFrame, key: str, order_by: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive keys in `order_by` order, starting after the maximum key in `existing`."""
    max_key = (
        0
        if existing is None
        else existing.selectExpr(f"coalesce(max({key}), 0)").first()[0]
    )
    return number_rows(df, order_by, key, start=max_key + 1)


def drop_key_conflicts(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate incoming rows by key, keeping the first, and drop those whose key is already in `existing`."""
    return first_per_group(incoming, key_cols, order_by).join(
        existing.select(*key_cols), list(key_cols), "left_anti"
    )
