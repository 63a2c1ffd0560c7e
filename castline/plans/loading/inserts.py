"""Individual insert steps, each exposed as a job over the incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import CHATS, STREAM_GAMES, STREAMS, TABLES, Table
from castline.operators.inserts import (
    is_defaulted,
    get_key_ranges,
    with_defaults,
    drop_key_conflicts,
)
from castline.operators.offers import filter_by_target_table
from castline.operators.ordering import ROW_NUMBER, with_running
from castline.sources.database import read_tables, working_copy
from castline.sources.scratch import materialize


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column defaults to incoming rows, returning the resulting values and whether a default was used."""
    incoming = read_tables(spark, data_dir)["load_rows"]

    def fill_default(table: Table, column: str) -> DataFrame:
        flagged = filter_by_target_table(incoming, table).withColumn(
            "defaulted", is_defaulted(column, "omitted")
        )
        return with_defaults(flagged, table.defaults, "omitted").select(
            "row_no", "table_name", column, "defaulted"
        )

    combined = fill_default(STREAMS, "viewers").unionByName(
        fill_default(CHATS, "is_private"), allowMissingColumns=True
    )
    return combined.select("row_no", "table_name", "viewers", "is_private", "defaulted")


def assign_serial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign serial keys to incoming rows in arrival order, continuing each table's sequence."""
    tables = read_tables(spark, data_dir)
    serial_tables = [name for name, table in TABLES.items() if table.serial_key]
    incoming = (
        tables["load_rows"]
        .filter(F.col("table_name").isin(serial_tables))
        .select("row_no", "table_name")
    )
    # `get_key_ranges` returns one row per table, so it is safe to broadcast.
    return (
        with_running(incoming, ["table_name"], ["row_no"], place=ROW_NUMBER)
        .join(F.broadcast(get_key_ranges(tables, serial_tables)), "table_name")
        .selectExpr("row_no", "table_name", "next_key + place - 1 AS new_id")
    )


def insert_ignore_conflicts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert and return the incoming `stream_games` rows that have all required values and no key conflict."""
    database = working_copy(spark, data_dir, target)
    incoming = filter_by_target_table(
        read_tables(spark, data_dir)["load_rows"], STREAM_GAMES
    )
    complete = incoming.select(*STREAM_GAMES.columns, "row_no").dropna(
        subset=STREAM_GAMES.required_columns
    )
    inserted = materialize(
        drop_key_conflicts(
            complete, database.tables["stream_games"], STREAM_GAMES.key, ["row_no"]
        )
    )
    database.append("stream_games", inserted.drop("row_no"))
    return inserted
