"""Reconcile the database with an earlier backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import TABLES, Table
from castline.operators.combining import union_all
from castline.operators.constraints import key_sql
from castline.operators.offers import filter_by_target_table
from castline.sources.database import Database, read_tables


def diff_table(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Diff two versions of a table, returning each changed key with its `change_type` and `changed_columns`.

    The `old_values` and `new_values` structs hold the non-key columns. If a key has conflicting old rows,
    `other_old_values` holds a second one. Comparison is exact and null-safe, and duplicate rows count once. Both sides
    are unioned into one aggregation, so a hot key is partially aggregated before the shuffle.
    """
    value_columns = [column for column in table.columns if column not in table.key]
    old_df, new_df = (
        df.select(*table.key, F.struct(*value_columns).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    is_ambiguous_sql = " OR ".join(
        [*(f"{column} IS NULL" for column in table.key), "other_old_values IS NOT NULL"]
    )
    change_type_sql = f"""
        CASE WHEN {is_ambiguous_sql} THEN 'ambiguous'
             WHEN old_values IS NULL THEN 'inserted'
             WHEN new_values IS NULL THEN 'deleted'
             WHEN old_values <> new_values THEN 'updated'
        END
    """
    changed_columns_sql = ", ".join(
        f"if(old_values.{column} <=> new_values.{column}, NULL, '{column}')"
        for column in value_columns
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            F.expr("min(old) AS old_values"),
            F.expr("nullif(max(old), min(old)) AS other_old_values"),
            F.expr("min(new) AS new_values"),
        )
        .withColumn("change_type", F.expr(change_type_sql))
        .dropna(subset="change_type")
        .withColumn(
            "changed_columns",
            F.expr(
                f"if(change_type = 'updated', concat_ws(',', {changed_columns_sql}), NULL)"
            ),
        )
    )


def diff_snapshots(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report the rows inserted, deleted or updated since the backup, and the columns that changed.

    A key is `ambiguous` if it contains a null or has conflicting rows in the backup. Each table's diff, including old
    and new values, is published as `<table>_differences`.
    """
    tables = read_tables(spark, data_dir)
    diffs = {
        f"{name}_differences": diff_table(
            filter_by_target_table(tables["backup_rows"], table), tables[name], table
        )
        for name, table in TABLES.items()
    }
    snapshot = Database(spark, target).write(**diffs)
    return union_all(
        snapshot[f"{name}_differences"].selectExpr(
            f"'{name}' AS table_name",
            f"{key_sql(table.key)} AS row_key",
            "change_type",
            "changed_columns",
        )
        for name, table in TABLES.items()
    )
