"""Merging duplicate accounts that share the same normalized email."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.combining import union_all
from castline.operators.skew import KeyAggregates, fits_broadcast, salted_join
from castline.session import run_concurrently
from castline.sources.database import working_copy
from castline.sources.scratch import materialize, materialize_counted
from castline.sources.snapshots import Snapshot

# Maps each table that references users to its row count column.
_COUNT_COLUMN_BY_TABLE = {
    "channels": "channel_count",
    "messages": "message_count",
    "subscriptions": "subscription_count",
}


def _resolve_duplicate_accounts(tables: Snapshot) -> DataFrame:
    """Return `user_id`, `outcome` and `final_user_id` for each account that has a duplicate."""
    normalized_email = F.translate(
        F.trim("email"), ascii_uppercase, ascii_lowercase
    ).alias("address")
    accounts = (
        tables["users"]
        .select("user_id", "registration_date", normalized_email)
        .filter("address <> ''")
    )
    with_channel_counts = accounts.join(
        tables["channels"].groupBy("user_id").count(), "user_id", "left"
    )
    oldest_user_sql = "min(struct(registration_date, user_id)).user_id"
    duplicate_groups = KeyAggregates.of(
        with_channel_counts,
        "address",
        "accounts",
        "accounts > 1",
        survivor=oldest_user_sql,
        channels="sum(count)",
    )
    return duplicate_groups.attach(accounts).selectExpr(
        "user_id",
        "CASE WHEN channels > 1 THEN 'blocked' WHEN user_id = survivor THEN 'survivor' ELSE 'merged' END AS outcome",
        "if(channels > 1, user_id, survivor) AS final_user_id",
    )


def _count_rows_per_user(tables: Snapshot) -> DataFrame:
    """Count the rows per `user_id` in each table that references users."""
    user_references = union_all(
        tables[name].selectExpr("user_id", f"'{name}' AS table_name")
        for name in _COUNT_COLUMN_BY_TABLE
    )
    counts = (
        F.expr(f"count_if(table_name = '{name}') AS {column}")
        for name, column in _COUNT_COLUMN_BY_TABLE.items()
    )
    return user_references.groupBy("user_id").agg(*counts)


def _require_no_data_loss(
    before: Snapshot, counts_by_user: DataFrame, id_mapping: DataFrame
) -> None:
    """Raise if a table's row count, excluding rows that reference removed accounts, differs from before the merge."""
    totals = (
        counts_by_user.join(id_mapping, "user_id", "left_anti")
        .groupBy()
        .sum(*_COUNT_COLUMN_BY_TABLE.values())
        .first()
    )
    if mismatched_tables := [
        name
        for name, total in zip(_COUNT_COLUMN_BY_TABLE, totals, strict=True)
        if (total or 0) != before[name].count()
    ]:
        raise RuntimeError(
            f"The merge would lose or orphan rows of {', '.join(mismatched_tables)}; nothing was published."
        )


def _reassigned(df: DataFrame, id_mapping: DataFrame, count: int) -> DataFrame:
    if fits_broadcast(id_mapping, count, row_bytes=16):
        joined = df.join(F.broadcast(id_mapping), "user_id", "left")
    else:
        joined = salted_join(df, id_mapping, "user_id", "left")
    return joined.withColumn("user_id", F.coalesce("final_user_id", "user_id")).select(
        df.columns
    )


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge accounts whose emails differ only in ASCII case or surrounding spaces, and return every account's outcome.

    The earliest account in a group is its `survivor`, and inherits the channel, messages and subscriptions of the
    `merged` ones, which are deleted. A user may own only one channel, so a group with several is `blocked` and left
    unchanged. An account without a duplicate, or with an empty email, is `single`. The four tables of the working copy
    are validated and then committed atomically, and the returned counts are computed from the written rows.
    """
    database = working_copy(spark, data_dir, target)
    before = database.tables
    transaction = database.change()
    outcomes, merged_count = materialize_counted(
        _resolve_duplicate_accounts(before), "outcome = 'merged'"
    )
    id_mapping = outcomes.filter("outcome = 'merged'").drop("outcome")
    after = {
        name: _reassigned(before[name], id_mapping, merged_count)
        for name in _COUNT_COLUMN_BY_TABLE
    }
    after["users"] = before["users"].join(id_mapping, "user_id", "left_anti")
    run_concurrently(spark, lambda name: transaction.replace(name, after[name]), after)
    counts_by_user = materialize(_count_rows_per_user(transaction.tables))
    _require_no_data_loss(before, counts_by_user, id_mapping)
    transaction.commit()
    return (
        before["users"]
        .join(outcomes, "user_id", "left")
        .join(counts_by_user, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(outcome, 'single') AS outcome",
            "coalesce(final_user_id, user_id) AS final_user_id",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in _COUNT_COLUMN_BY_TABLE.values()
            ),
        )
    )
