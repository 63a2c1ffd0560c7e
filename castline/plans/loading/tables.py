"""Scanning, resetting, appending to and compacting whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from castline.model import TABLES, group_tables_by_dependency
from castline.operators.combining import union_all
from castline.operators.inserts import (
    conform_to_schema,
    get_key_ranges,
    with_serial_keys,
)
from castline.operators.offers import filter_by_target_table, prepare_incoming_rows
from castline.session import run_concurrently
from castline.sources.database import Transaction, Database, read_tables, working_copy
from castline.sources.partitions import MONTHLY_PARTITION_SPECS
from castline.sources.snapshots import Snapshot


def drop_tables(
    transaction: Transaction, table_names: Iterable[str] = tuple(TABLES)
) -> None:
    """Drop the named tables if they exist, child tables first."""
    table_names = set(table_names)
    for name in reversed(TABLES):
        if name in table_names:
            transaction.drop(name)


def reset(database: Database, table_names: Iterable[str] = tuple(TABLES)) -> Snapshot:
    """Drop the named tables, then recreate them empty, parent tables first.

    New keys continue from the largest existing key, so this also restarts the serial keys at 1.
    """
    table_names, transaction = set(table_names), database.change()
    drop_tables(transaction, table_names)
    empty_df = database.spark.range(0)
    for dependency_level in group_tables_by_dependency():
        tables_to_create = [
            table for table in dependency_level if table.name in table_names
        ]
        run_concurrently(
            database.spark,
            lambda table: transaction.replace(
                table.name, conform_to_schema(empty_df, table)
            ),
            tables_to_create,
        )
    return transaction.commit()


def _reset_report(database: Database, table_names: list[str]) -> DataFrame:
    before = get_key_ranges(database.tables, table_names).selectExpr(
        "table_name", "row_count AS rows_before", "next_key AS next_key_before"
    )
    recreated = reset(database, table_names)
    after = get_key_ranges(recreated, table_names).selectExpr(
        "table_name", "row_count AS rows_after", "next_key AS next_key_after"
    )
    columns_by_table_sql = ", ".join(
        f"'{name}', '{','.join(recreated[name].columns)}'" for name in table_names
    )
    return before.join(after, "table_name").selectExpr(
        "table_name",
        f"map({columns_by_table_sql})[table_name] AS column_names",
        "rows_before",
        "rows_after",
        "next_key_before",
        "next_key_after",
    )


def reset_database(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Copy the eight tables, reset the copy, and report each table's row count and next key before and after."""
    source = read_tables(spark, data_dir)
    database = Database(spark, target)
    transaction = database.change()
    run_concurrently(
        spark,
        lambda name: transaction.replace(
            name, source.or_empty(name, TABLES[name].schema)
        ),
        TABLES,
    )
    transaction.commit()
    return _reset_report(database, list(TABLES))


def table_reset(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "messages",
    target: str | None = None,
) -> DataFrame:
    """Reset one table of a working copy, cascading to its dependent tables to avoid orphan rows."""
    table_names = [TABLES[table].name]
    for child in TABLES.values():
        if any(fk.parent in table_names for fk in child.foreign_keys):
            table_names.append(child.name)
    return _reset_report(working_copy(spark, data_dir, target), table_names)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "messages",
    columns: list[str] | None = None,
) -> DataFrame:
    """Read all rows of a table with its declared schema, optionally selecting only `columns`."""
    return read_tables(spark, data_dir)[table].select(columns or "*")


def table_append(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "streams",
    target: str | None = None,
) -> DataFrame:
    """Append one table's incoming rows with new serial keys, and return the table.

    This is a plain bulk insert for trusted rows: it fills defaults and matches columns by name, but does not validate
    constraints. Use `load_with_new_keys` for a validated insert.
    """
    table_spec = TABLES[table]
    database = working_copy(spark, data_dir, target)
    prepared = prepare_incoming_rows(read_tables(spark, data_dir)["load_rows"])
    incoming_rows = filter_by_target_table(prepared, table_spec).select(
        "row_no", *table_spec.columns
    )
    if table_spec.serial_key:
        incoming_rows = with_serial_keys(
            incoming_rows, table_spec.serial_key, ["row_no"], database.tables[table]
        )
    return database.append(table, conform_to_schema(incoming_rows, table_spec))[table]


def compact_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Compact tables fragmented by multiple writes into evenly sized files, and report row and folder counts.

    Loads and message ingestion add a folder per batch, so their target database should be compacted periodically,
    between runs. Messages and subscriptions still backed by the input files are rewritten into monthly partitions,
    which lets jobs on old rows prune the newer months.
    """
    database = working_copy(spark, data_dir, target)
    before = database.tables
    transaction = database.change()
    tables_to_compact = [
        name
        for name, files in before.files.items()
        if files.folders[1:] or files.origin and name in MONTHLY_PARTITION_SPECS
    ]
    run_concurrently(
        spark,
        lambda name: transaction.replace(name, before[name].hint("rebalance")),
        tables_to_compact,
    )
    after = transaction.commit()
    return union_all(
        after[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(before.files[name].folders)} AS folders_before",
            f"{len(after.files[name].folders)} AS folders_after",
        )
        for name in after
    )
