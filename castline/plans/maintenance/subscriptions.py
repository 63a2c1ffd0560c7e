"""Maintenance jobs for the subscriptions table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF, RETENTION_MONTHS
from castline.functions.times import months_before
from castline.model import SUBSCRIPTIONS
from castline.operators.ordering import RunningAggregate, with_running
from castline.operators.ranking import first_per_group
from castline.sources.database import Database, read_tables, working_copy
from castline.sources.scratch import materialize


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each subscription's latest change by time, then by id. Tolerates out-of-order and duplicate delivery."""
    return first_per_group(
        changes, ["subscription_id"], [F.desc("changed_at"), F.desc("change_id")]
    )


def merge_subscription_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply the CDC feed of inserts, updates and deletes to a working copy, and return the merged table.

    The added `origin` column indicates whether a row was `kept`, `updated` or `inserted`.
    """
    database = working_copy(spark, data_dir, target)
    existing = database.tables["subscriptions"]
    latest_changes = materialize(
        get_latest_changes(read_tables(spark, data_dir)["subscription_changes"])
        .join(
            existing.selectExpr("subscription_id", "'updated' AS origin"),
            "subscription_id",
            "left",
        )
        .fillna("inserted", ["origin"])
    )
    unchanged = existing.join(
        latest_changes, "subscription_id", "left_anti"
    ).withColumn("origin", F.lit("kept"))
    merged = unchanged.unionByName(
        latest_changes.filter("NOT is_deleted").select(unchanged.columns)
    )
    database.write(subscriptions=merged.drop("origin"))
    return merged


def subscription_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history: every version of each subscription with its validity period.

    The existing row comes first, then the changes in order. A delete closes a version without opening a new one. Only
    subscriptions with a change are sorted; the others pass through as version 1.
    """
    tables = read_tables(spark, data_dir)
    tracked_columns = ["channel_id", "subscription_status", "subscription_level"]
    existing = tables["subscriptions"].selectExpr(
        "subscription_id",
        "false AS is_change",
        "subscription_date AS valid_from",
        "0L AS change_id",
        "false AS is_deleted",
        *tracked_columns,
    )
    changes = tables["subscription_changes"].selectExpr(
        "subscription_id",
        "true AS is_change",
        "changed_at AS valid_from",
        "change_id",
        "is_deleted",
        *tracked_columns,
    )
    changed_ids = materialize(changes.select("subscription_id").distinct())
    unchanged = existing.join(changed_ids, "subscription_id", "left_anti").selectExpr(
        "*", "1 AS version", "NULL AS valid_to"
    )
    versioned = with_running(
        existing.join(changed_ids, "subscription_id", "left_semi").union(
            changes.distinct()
        ),
        ["subscription_id"],
        ["is_change", "valid_from", "change_id"],
        version=RunningAggregate("sum", "if(is_deleted, 0, 1)"),
        valid_to=RunningAggregate("min", "valid_from", "after"),
    )
    all_versions = versioned.filter("NOT is_deleted").unionByName(unchanged)
    history = all_versions.selectExpr(
        "subscription_id",
        "int(version) AS version",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return Database(spark, target).write(subscription_history=history)[
        "subscription_history"
    ]


def expire_stale_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
    target: str | None = None,
) -> DataFrame:
    """Set old subscriptions to Inactive in a working copy, and return the table with a `changed` flag."""
    database = working_copy(spark, data_dir, target)
    status = F.col("subscription_status")
    should_expire = (
        F.col("subscription_date") < months_before(as_of, months)
    ) & ~status.eqNullSafe("Inactive")
    updated = database.tables["subscriptions"].withColumns(
        {
            "subscription_status": F.when(should_expire, "Inactive").otherwise(status),
            "changed": should_expire,
        }
    )
    database.write(subscriptions=updated.drop("changed"))
    return updated


def collapse_repeated_subscriptions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate subscriptions, keeping the latest per user and channel.

    Return the retained rows with each group's earliest subscription date and row count.
    """
    database = working_copy(spark, data_dir, target)
    struct_fields = [
        "subscription_date",
        "subscription_id",
        "subscription_status",
        "subscription_level",
    ]
    deduplicated = materialize(
        database.tables["subscriptions"]
        .groupBy("user_id", "channel_id")
        .agg(
            F.max(F.struct(*struct_fields)).alias("latest"),
            F.expr("min(subscription_date) AS first_date"),
            F.expr("count(*) AS merged_rows"),
        )
        .selectExpr(
            "user_id",
            "channel_id",
            "latest.subscription_id",
            "latest.subscription_date",
            "latest.subscription_status",
            "latest.subscription_level",
            "first_date",
            "merged_rows",
        )
    )
    database.write(subscriptions=deduplicated.select(SUBSCRIPTIONS.columns))
    return deduplicated
