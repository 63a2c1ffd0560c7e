"""Removing accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF, RETENTION_MONTHS
from castline.functions.times import months_before
from castline.model import TABLES, USERS
from castline.operators.combining import union_all
from castline.operators.constraints import find_orphan_keys
from castline.operators.deletes import delete_where_allowed, delete_with_dependents
from castline.operators.inserts import get_key_ranges
from castline.session import run_concurrently
from castline.sources.database import working_copy
from castline.sources.snapshots import Snapshot


def delete_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
    target: str | None = None,
) -> DataFrame:
    """Attempt to delete each account older than `months`, and return the outcome for each.

    A delete cascades to the account's channels, and is blocked if any other row still references either. The remaining
    users and channels are written to the working copy, along with `delete_blockers`, which explains each blocked delete.
    """
    database = working_copy(spark, data_dir, target)
    users_to_delete = database.tables["users"].filter(
        F.col("registration_date") < months_before(as_of, months)
    )
    deletion = delete_where_allowed(database.tables, USERS, users_to_delete)
    database.write(
        delete_blockers=deletion.blockers.withColumnRenamed("request", "user_id"),
        **{
            name: df.select(TABLES[name].columns)
            for name, df in deletion.survivors.items()
        },
    )
    counts = union_all(
        [
            deletion.reached["users"].selectExpr(
                "request", "0L AS owned_channels", "0L AS blocking_rows"
            ),
            deletion.reached["channels"].selectExpr(
                "request", "1L AS owned_channels", "0L AS blocking_rows"
            ),
            deletion.blockers.selectExpr(
                "request", "0L AS owned_channels", "blocking_rows"
            ),
        ]
    )
    return (
        counts.groupBy(F.expr("request AS user_id"))
        .agg(
            F.expr("sum(owned_channels) AS owned_channels"),
            F.expr("sum(blocking_rows) AS blocking_rows"),
        )
        .withColumn("deleted", F.expr("blocking_rows = 0"))
    )


def _find_dormant_users(tables: Snapshot, cutoff: Column) -> DataFrame:
    active_channels = (
        tables["streams"]
        .filter(F.col("start_datetime") >= cutoff)
        .select("channel_id")
        .distinct()
    )
    recent_activity = (
        tables["messages"].filter(F.col("timestamp") >= cutoff),
        tables["subscriptions"].filter(F.col("subscription_date") >= cutoff),
        tables["channels"].join(active_channels, "channel_id", "left_semi"),
    )
    active_users = union_all(df.select("user_id") for df in recent_activity).distinct()
    return (
        tables["users"]
        .filter(F.col("registration_date") < cutoff)
        .join(active_users, "user_id", "left_anti")
    )


def _require_no_new_orphans(before: Snapshot, after: Snapshot) -> None:
    """Raise if a remaining row references a deleted parent. Pre-existing orphans are ignored."""
    new_orphans = union_all(
        find_orphan_keys(after[table.name], fk.name, after[fk.parent])
        .join(before[fk.parent], fk.name, "left_semi")
        .selectExpr(f"'{table.name}.{fk.name}' AS link")
        for table in TABLES.values()
        for fk in table.foreign_keys
    )
    if violated_fks := new_orphans.distinct().collect():
        raise RuntimeError(
            f"The purge would leave orphans in {', '.join(sorted(row.link for row in violated_fks))}."
        )


def purge_dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
    target: str | None = None,
) -> DataFrame:
    """Delete dormant accounts and all dependent rows, and report each table's row count before and after.

    An account is dormant if it is older than `months` and has not sent a message, subscribed or streamed in that time.
    """
    database = working_copy(spark, data_dir, target)
    before = database.tables
    transaction = database.change()
    remaining_by_table = delete_with_dependents(
        before, USERS, _find_dormant_users(before, months_before(as_of, months))
    )
    run_concurrently(
        spark,
        lambda name: transaction.replace(name, remaining_by_table[name]),
        remaining_by_table,
    )
    _require_no_new_orphans(before, transaction.tables)
    after = transaction.commit()
    return (
        get_key_ranges(before)
        .selectExpr("table_name", "row_count AS rows_before")
        .join(
            get_key_ranges(after).selectExpr("table_name", "row_count AS rows_after"),
            "table_name",
        )
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_before - rows_after AS rows_removed",
            "rows_after",
        )
    )
