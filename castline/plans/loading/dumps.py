"""Text dumps of the database, with round-trip verification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import TABLES, Field, Table
from castline.operators.combining import union_all
from castline.session import run_concurrently
from castline.sources.database import read_tables
from castline.sources.delimited import read_delimited, write_delimited
from castline.sources.scratch import materialize_with_metrics, new_output_folder
from castline.sources.snapshots import checksum_sql


def dump_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each stored table as text to `folder/<table>`, which must not exist yet."""
    run_concurrently(
        spark,
        lambda name: write_delimited(tables[name], TABLES[name], f"{folder}/{name}"),
        TABLES,
    )


def restore_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all tables from a dump."""
    return {
        name: read_delimited(spark, table, f"{folder}/{name}")
        for name, table in TABLES.items()
    }


def compare_restored(original: DataFrame, restored: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `restored` and count the original rows that have no exact match in it.

    A row-level comparison fully shuffles both tables, so it runs only if their order-independent checksums differ.
    """
    checksum = checksum_sql(original)
    restored, metrics = materialize_with_metrics(restored, checksum=checksum)
    checksums_match = original.selectExpr(checksum).first()[0] == metrics["checksum"]
    return restored, 0 if checksums_match else original.exceptAll(restored).count()


def _cell_sql(field: Field) -> str:
    """Return SQL encoding a value as a (number, text) pair with one side null. Numbers are much cheaper to compare."""
    if field.type == "string":
        return f"bigint(NULL), {field.name}"
    if field.type == "timestamp_ntz":
        return f"bigint(CAST({field.name} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * 1000000), string(NULL)"
    return f"bigint({field.name}), string(NULL)"


def _profile_columns(
    tables: Mapping[str, DataFrame], columns: list[tuple[Table, Field]]
) -> DataFrame:
    """Compute statistics for each column of the non-empty tables, keyed by its `position` in `columns`."""

    def unpivot_table(table: Table) -> DataFrame:
        values = ", ".join(
            f"{columns.index((table, field))}, {_cell_sql(field)}"
            for field in table.fields
        )
        return tables[table.name].selectExpr(
            f"stack({len(table.fields)}, {values}) AS (position, number, text)"
        )

    return (
        union_all(map(unpivot_table, TABLES.values()))
        .groupBy("number", "text", "position")
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(
                "sum(count) FILTER (WHERE number IS NULL AND text IS NULL) AS null_count"
            ),
            F.expr("count(number) + count(text) AS distinct_count"),
            F.expr("sum(count * length(text)) AS total_chars"),
        )
    )


def dump_and_restore_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Dump all tables as text, restore them, and return column profiles and changed row counts."""
    tables = read_tables(spark, data_dir)
    folder = target or new_output_folder(spark)
    dump_tables(spark, tables, folder)
    parsed = restore_tables(spark, folder)
    comparisons = run_concurrently(
        spark, lambda name: compare_restored(tables[name], parsed[name]), TABLES
    )
    restored, changed_counts = (
        dict(zip(TABLES, part, strict=True)) for part in zip(*comparisons, strict=True)
    )

    columns = [(table, field) for table in TABLES.values() for field in table.fields]
    metadata_sql = ", ".join(
        f"({position}, '{table.name}', '{field.name}', {field.type == 'string'}, {changed_counts[table.name]}L)"
        for position, (table, field) in enumerate(columns)
    )
    return (
        spark.sql(
            f"VALUES {metadata_sql} AS columns (position, table_name, column_name, is_text, changed_rows)"
        )
        .join(_profile_columns(restored, columns), "position", "left")
        .fillna(0)
        .withColumn("total_chars", F.expr("if(is_text, total_chars, NULL)"))
        .select(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "total_chars",
            "changed_rows",
        )
    )
