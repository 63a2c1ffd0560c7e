"""Pre-load validation reports, one per constraint type, and an audit of the stored tables.

Constraints that span rows are checked on the union of each stored table and its incoming rows from `load_rows`,
across all batches. The reports therefore reflect the tables as they would be if every row were loaded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import TABLES, Table
from castline.operators import constraints
from castline.operators.combining import union_all
from castline.operators.inserts import trim_varchar_columns
from castline.operators.offers import filter_by_target_table
from castline.sources.database import read_tables
from castline.sources.snapshots import Snapshot


def _union_stored_and_incoming(tables: Snapshot, table: Table) -> DataFrame:
    return tables[table.name].unionByName(
        filter_by_target_table(tables["load_rows"], table).selectExpr(table.columns)
    )


def _check_all_tables(check: Callable[[Table], Iterable[DataFrame]]) -> DataFrame:
    return union_all(
        violations_df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table in TABLES.values()
        for violations_df in check(table)
    )


def _explode_entries(
    tables: Snapshot, build_structs: Callable[[Table], list[str]]
) -> DataFrame:
    """Explode the SQL structs from `build_structs` for every stored and incoming row, scanning each table once."""
    array_exprs = {
        name: f"array({', '.join(build_structs(table))})"
        for name, table in TABLES.items()
    }
    incoming_sql = f"CASE table_name {' '.join(f'WHEN {name!r} THEN {expr}' for name, expr in array_exprs.items())} END"
    return union_all(
        tables[name].selectExpr(f"inline({expr})")
        for name, expr in (array_exprs | {"load_rows": incoming_sql}).items()
    )


def _table_filters_by_column(
    get_columns: Callable[[Table], Iterable[str]],
) -> dict[str, str]:
    """Map each column from `get_columns` to a SQL predicate matching the incoming rows of the tables that list it."""
    tables_by_column = defaultdict(list)
    for table in TABLES.values():
        for column in get_columns(table):
            tables_by_column[column].append(f"'{table.name}'")
    return {
        column: f"table_name IN ({', '.join(table_names)})"
        for column, table_names in tables_by_column.items()
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of incoming rows."""
    required_filters = _table_filters_by_column(lambda table: table.required_columns)
    return constraints.find_null_values(
        read_tables(spark, data_dir)["load_rows"],
        required_filters,
        ["row_no", "table_name"],
        required_filters,
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings that exceed their column's maximum length, and report the length and the limit."""
    incoming_df = read_tables(spark, data_dir)["load_rows"]
    table_filters = _table_filters_by_column(lambda table: table.max_lengths)
    max_lengths = {
        column: limit
        for table in TABLES.values()
        for column, limit in table.max_lengths.items()
    }
    return constraints.find_overlong_values(
        incoming_df, max_lengths, ["row_no", "table_name"], table_filters
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are duplicated or contain a null across stored and incoming rows."""
    table_names = list(TABLES)

    def build_key_structs(table: Table) -> list[str]:
        first, second = (*table.key, "0L")[:2]
        return [
            f"struct({table_names.index(table.name)} AS owner, {first} AS first, {second} AS second)"
        ]

    invalid_keys_df = constraints.find_invalid_keys(
        _explode_entries(read_tables(spark, data_dir), build_key_structs),
        ["first", "second"],
        within=["owner"],
    )
    key_lengths_sql = ", ".join(str(len(table.key)) for table in TABLES.values())
    return invalid_keys_df.select(
        F.lit(table_names)[F.col("owner")].alias("table_name"),
        F.expr(
            f"substring_index(row_key, ',', array({key_lengths_sql})[owner]) AS row_key"
        ),
        "n_rows",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails, logins, channel names and channel owners across stored and incoming rows."""
    tables = read_tables(spark, data_dir)

    def find_duplicates(table: Table) -> Iterable[DataFrame]:
        for column in table.unique_columns:
            combined_df = trim_varchar_columns(
                _union_stored_and_incoming(tables, table), table.max_lengths
            )
            yield constraints.find_duplicate_values(combined_df, [column]).selectExpr(
                f"'{column}' AS column_name",
                f"string({column}) AS repeated_value",
                "n_rows",
            )

    return _check_all_tables(find_duplicates)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys: ids in stored or incoming rows that match no stored or incoming parent."""
    table_names = list(TABLES)
    foreign_keys = [
        (table, fk) for table in TABLES.values() for fk in table.foreign_keys
    ]

    def build_key_structs(table: Table) -> list[str]:
        key_columns = [
            (fk.parent, fk.name, foreign_keys.index((table, fk)))
            for fk in table.foreign_keys
        ]
        if any(fk.parent == table.name for _, fk in foreign_keys):
            key_columns.append((table.name, table.serial_key, -1))
        return [
            f"struct({table_names.index(parent)} AS parent, {column} AS id, {fk_index} AS link)"
            for parent, column, fk_index in key_columns
        ]

    # A single aggregation checks whether each id exists as a primary key and counts its references per foreign key.
    orphans_df = (
        _explode_entries(read_tables(spark, data_dir), build_key_structs)
        .dropna(subset="id")
        .groupBy("parent", "id")
        .agg(
            F.expr("min(link) AS lowest"),
            *(
                F.expr(f"count_if(link = {n}) AS uses_{n}")
                for n in range(len(foreign_keys))
            ),
        )
        .filter("lowest >= 0")
    )
    stack_args = ", ".join(
        f"'{table.name}', '{fk.name}', id, uses_{n}"
        for n, (table, fk) in enumerate(foreign_keys)
    )
    columns = "table_name, column_name, missing_id, n_rows"
    return orphans_df.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS ({columns})"
    ).filter("n_rows > 0")


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and levels outside their allowed values across stored and incoming rows."""
    tables = read_tables(spark, data_dir)

    def find_invalid_values(table: Table) -> Iterable[DataFrame]:
        if table.allowed_values:
            yield constraints.find_disallowed_values(
                _union_stored_and_incoming(tables, table), table.allowed_values
            )

    return _check_all_tables(find_invalid_values)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every constraint violation in the stored tables, with the offending key or value and its row count."""
    return constraints.violations(read_tables(spark, data_dir))
