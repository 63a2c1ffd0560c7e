"""A load that inserts valid rows and quarantines invalid ones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.text import sql_string
from castline.model import TABLES, group_tables_by_dependency
from castline.operators.offers import KeyUses, prepare_incoming_rows
from castline.sources.database import read_tables, working_copy
from castline.sources.scratch import materialize


def find_rejected_rows(
    incoming_rows: DataFrame, existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `row_no` and `outcome` (the first violated constraint) for each prepared row that cannot be loaded.

    Parent tables are validated before their children, and each check sees only the rows that passed all earlier ones.
    A rejected row therefore causes no key conflicts for later rows, and its rejection cascades to its children.
    """
    keys = KeyUses.of(incoming_rows, existing_tables)
    invalid_rows = keys.rows.filter("size(broken) > 0").selectExpr(
        "row_no", "substring_index(broken[0], ':', 1) AS outcome"
    )
    keys = replace(keys, uses=materialize(keys.without(invalid_rows).uses))

    key_violations = invalid_rows.limit(0)
    for dependency_level in group_tables_by_dependency():
        table_names_sql = ", ".join(
            sql_string(table.name) for table in dependency_level
        )
        checks = [
            (
                "foreign_key",
                KeyUses.orphans,
                any(table.foreign_keys for table in dependency_level),
            ),
            ("primary_key", KeyUses.repeats, True),
            (
                "unique",
                KeyUses.repeats,
                any(table.unique_columns for table in dependency_level),
            ),
        ]
        for kind, check, applies in checks:
            if applies:
                failed = check(
                    keys.without(key_violations),
                    among=f"kind = '{kind}' AND table_name IN ({table_names_sql})",
                )
                key_violations = key_violations.union(
                    materialize(failed.selectExpr("row_no", "kind AS outcome"))
                )
    return invalid_rows.union(key_violations.distinct())


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the valid incoming rows into a working copy, and return the outcome of every row.

    Rejected rows are written unmodified to the `load_quarantine` table, with their `reason` and `load_id`.
    `load_id` defaults to the identity of the input files, so reloading the same files is idempotent.
    """
    source = read_tables(spark, data_dir)
    database = working_copy(spark, data_dir, target)
    incoming_rows = source["load_rows"]
    load_id = f"row by row {load_id or source.identity('load_rows')}"
    if not database.has_applied(load_id):
        prepared = prepare_incoming_rows(incoming_rows)
        transaction = database.change(load_id)
        reasons = find_rejected_rows(prepared, database.tables).select(
            "row_no", F.col("outcome").alias("reason"), F.lit(load_id).alias("load_id")
        )
        quarantined = transaction.append(
            "load_quarantine", incoming_rows.join(reasons, "row_no")
        )
        transaction.append_by_table(
            prepared.join(quarantined, "row_no", "left_anti"), TABLES
        )
        transaction.commit()
    reasons = (
        database.tables["load_quarantine"]
        .filter(F.col("load_id") == load_id)
        .select("row_no", "reason")
    )
    row_outcomes = incoming_rows.join(reasons, "row_no", "left")
    return row_outcomes.selectExpr(
        "row_no", "table_name", "coalesce(reason, 'accepted') AS outcome"
    )
