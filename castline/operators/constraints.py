"""Integrity checks for any DataFrame. Each returns its violations, or no rows if the data is valid.

Pass the input row `count` to checks that accept it to keep per-task memory bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.functions.text import sql_string
from castline.model import TABLES, Table
from castline.operators.combining import union_all
from castline.operators.skew import (
    aggregate_high_cardinality,
    fits_broadcast,
    force_sort_merge_join,
)

# Maximum size of a key or unique value: 255 characters at four bytes each.
_VALUE_BYTES = 1_020


def _length_sql(column: str) -> str:
    return f"length(rtrim({column}))"


def key_sql(columns: Sequence[str]) -> str:
    """Return SQL that formats a key as a comma-separated string, with `null` for missing parts."""
    return " || ',' || ".join(
        f"coalesce(string({column}), 'null')" for column in columns
    )


def _disallowed_sql(column: str, allowed: Sequence[str]) -> str:
    return f"{column} NOT IN ({', '.join(map(sql_string, allowed))})"


def _explode_failed_checks(
    df: DataFrame,
    keep_cols: Sequence[str],
    checks: Mapping[str, Sequence[str]],
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per input row and failed column.

    `checks` maps each column to its SQL violation predicate, followed by any detail expressions to report.
    """
    predicates = {
        column: f"({(where or {}).get(column, 'true')}) AND {check[0]}"
        for column, check in checks.items()
    }
    failures = ", ".join(
        f"if({predicates[column]}, struct({', '.join([f'{sql_string(column)} AS column_name', *details])}), NULL)"
        for column, (_, *details) in checks.items()
    )
    return df.filter(" OR ".join(predicates.values())).selectExpr(
        *keep_cols, f"inline(array_compact(array({failures})))"
    )


def find_null_values(
    df: DataFrame,
    columns: Iterable[str],
    keep_cols: Sequence[str],
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `keep_cols` and `column_name` for each null in `columns`. Empty strings are not treated as null.

    `where` optionally maps a column to a SQL predicate that selects the rows to check.
    """
    return _explode_failed_checks(
        df, keep_cols, {column: [f"{column} IS NULL"] for column in columns}, where
    )


def find_overlong_values(
    df: DataFrame,
    limits: Mapping[str, int],
    keep_cols: Sequence[str],
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `keep_cols`, `column_name`, `char_count` and `max_length` for each string over its length limit.

    `where` optionally filters the rows checked per column. Trailing spaces are ignored, as they are trimmed on load.
    """
    checks = {
        column: [
            f"{_length_sql(column)} > {limit}",
            f"{_length_sql(column)} AS char_count",
            f"{limit} AS max_length",
        ]
        for column, limit in limits.items()
    }
    return _explode_failed_checks(df, keep_cols, checks, where)


def find_disallowed_values(
    df: DataFrame, allowed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `column_name`, `bad_value` and `n_rows` for each non-null value outside its column's allowed list."""
    checks = {
        column: [_disallowed_sql(column, values), f"{column} AS bad_value"]
        for column, values in allowed.items()
    }
    return (
        _explode_failed_checks(df, [], checks)
        .groupBy("column_name", "bad_value")
        .agg(F.expr("count(*) AS n_rows"))
    )


def find_invalid_keys(
    df: DataFrame, key: Sequence[str], within: Sequence[str] = (), count: int = 0
) -> DataFrame:
    """Return `within`, `row_key` and `n_rows` for each key that is duplicated in its group or contains a null."""
    invalid_sql = " OR ".join(["n_rows > 1", *(f"{column} IS NULL" for column in key)])
    key_counts = aggregate_high_cardinality(
        df, count, [*within, *key], "count(*) AS n_rows"
    )
    return key_counts.filter(invalid_sql).selectExpr(
        *within, f"{key_sql(key)} AS row_key", "n_rows"
    )


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], count: int = 0
) -> DataFrame:
    """Return `columns` and `n_rows` for each duplicated value. Nulls never count as duplicates."""
    value_counts = aggregate_high_cardinality(
        df.dropna(subset=list(columns)), count, columns, "count(*) AS n_rows"
    )
    return value_counts.filter("n_rows > 1")


def find_orphan_keys(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
    count: int = 0,
) -> DataFrame:
    """Return `column` and `n_rows` for each non-null key with no parent, by aggregating both tables' keys together."""
    parent_ids = parent_df.selectExpr(parent_key or column, "true")
    ids = (
        child_df.selectExpr(column, "false AS is_parent")
        .union(parent_ids)
        .dropna(subset=column)
    )
    key_counts = aggregate_high_cardinality(
        ids, count, [column], "count(*) AS n_rows", "max(is_parent) AS has_parent"
    )
    return key_counts.filter("NOT has_parent").drop("has_parent")


def build_row_rules(table: Table) -> dict[str, str]:
    """Map each row-level constraint, named `kind:column`, to the SQL predicate that detects a violation."""
    limits = table.max_lengths
    allowed = table.allowed_values
    return (
        {f"not_null:{column}": f"{column} IS NULL" for column in table.required_columns}
        | {
            f"max_length:{column}": f"{_length_sql(column)} > {limits[column]}"
            for column in limits
        }
        | {
            f"allowed_values:{column}": _disallowed_sql(column, allowed[column])
            for column in allowed
        }
    )


def row_violations_sql(table: Table) -> str:
    """Return SQL for the array of rule names that a row violates, in `build_row_rules` order."""
    names_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)"
        for rule, predicate in build_row_rules(table).items()
    )
    return f"array_compact(array({names_sql}))"


def _find_added_duplicates(
    added: DataFrame, count: int, full_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Find duplicate values that involve the `count` added rows. Small batches are broadcast to avoid a full shuffle."""
    if fits_broadcast(added, count, _VALUE_BYTES):
        return find_duplicate_values(
            full_df.join(F.broadcast(added), columns, "left_semi"), columns
        )
    return find_duplicate_values(full_df, columns, full_df.count()).join(
        force_sort_merge_join(added), columns, "left_semi"
    )


def _find_table_violations(
    tables: Mapping[str, DataFrame], table: Table, added: DataFrame | None
) -> Iterator[DataFrame]:
    def format_report(
        violations_df: DataFrame, rule: str, key: str, n_rows: str = "n_rows"
    ) -> DataFrame:
        return violations_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{rule} AS rule",
            f"string({key}) AS row_key",
            f"{n_rows} AS n_rows",
        )

    def find_duplicates(*columns: str) -> DataFrame:
        if added is None:
            return find_duplicate_values(df, columns, count)
        return _find_added_duplicates(added, count, tables[table.name], list(columns))

    df = tables[table.name] if added is None else added
    invalid_df = df.filter(" OR ".join(build_row_rules(table).values()))
    count = df.count()
    yield format_report(
        invalid_df,
        f"explode({row_violations_sql(table)})",
        key_sql(table.key),
        n_rows="1L",
    )
    if added is None:
        yield format_report(
            find_invalid_keys(df, table.key, count=count), "'primary_key'", "row_key"
        )
    else:
        yield format_report(
            find_duplicates(*table.key), "'primary_key'", key_sql(table.key)
        )
    for column in table.unique_columns:
        yield format_report(find_duplicates(column), f"'unique:{column}'", column)
    for fk in table.foreign_keys:
        parent_df = tables[fk.parent]
        orphan_keys = find_orphan_keys(
            df, fk.name, parent_df, count=count + parent_df.count()
        )
        yield format_report(orphan_keys, f"'foreign_key:{fk.name}'", fk.name)


def violations(
    tables: Mapping[str, DataFrame], names: Iterable[str] = tuple(TABLES)
) -> DataFrame:
    """Check all declared constraints on the named tables and return `table_name`, `rule`, `row_key` and `n_rows`.

    `row_key` is the duplicate value for a unique column, the orphan id for a foreign key, and otherwise the row's key.
    """
    return union_all(
        report
        for name in names
        for report in _find_table_violations(tables, TABLES[name], None)
    )


def find_added_violations(
    tables: Mapping[str, DataFrame], added: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `violations` that involve rows just `added` to the tables."""
    return union_all(
        report
        for name, df in added.items()
        for report in _find_table_violations(tables, TABLES[name], df)
    )
