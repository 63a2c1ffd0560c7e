"""Archiving old chat messages from the live table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF, RETENTION_MONTHS
from castline.functions.times import subtract_months, start_of_day, month_start
from castline.sources.database import working_copy
from castline.sources.partitions import MONTHLY_PARTITION_SPECS


def _verify_archived(expected: DataFrame, archived: DataFrame) -> None:
    month = month_start("timestamp").alias("month_start")
    signed_counts = expected.select(month, F.lit(1).alias("rows")).union(
        archived.select(month, F.lit(-1))
    )
    if (
        mismatch := signed_counts.groupBy("month_start")
        .agg(F.expr("sum(rows) AS missing"))
        .filter("missing <> 0")
        .first()
    ):
        raise RuntimeError(
            f"The archive of {mismatch.month_start} is off by {mismatch.missing} messages; nothing was moved."
        )


def archive_old_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = RETENTION_MONTHS,
    target: str | None = None,
) -> DataFrame:
    """Move old messages in a working copy to `message_archive`, and summarise both tables by month.

    The archive is partitioned by month. It is written and its row counts verified before the live table is rewritten.
    Both are committed atomically, so each message is in exactly one table even if the job fails partway.
    """
    database = working_copy(spark, data_dir, target)
    cutoff = subtract_months(as_of, months)
    is_old = F.col("timestamp") < start_of_day(cutoff)
    old_messages = database.tables.months_before("messages", cutoff).filter(is_old)

    transaction = database.change(
        f"archive {months} months before {as_of}", resumable=True
    )
    _verify_archived(
        old_messages,
        transaction.append(
            "message_archive", old_messages, MONTHLY_PARTITION_SPECS["messages"]
        ),
    )
    transaction.replace(
        "messages", database.tables["messages"].filter(~is_old.eqNullSafe(True))
    )
    snapshot = transaction.commit()

    live_messages = snapshot["messages"].withColumn("store", F.lit("live"))
    return (
        live_messages.unionByName(
            snapshot["message_archive"].withColumn("store", F.lit("archive"))
        )
        .groupBy("store", month_start("timestamp").alias("month_start"))
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(message_id) AS min_message_id"),
            F.expr("max(message_id) AS max_message_id"),
            F.expr("sum(length(message_text)) AS total_chars"),
        )
    )
