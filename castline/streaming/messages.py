"""Streaming message ingestion and incremental per-channel message totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import MESSAGES
from castline.operators.combining import find_new_rows, filter_by_batch_keys
from castline.operators.skew import SaltPlan
from castline.sources.database import working_copy
from castline.sources.feeds import FeedOptions, read_feed, read_messages
from castline.sources.partitions import by_hour, by_id_bucket
from castline.sources.scratch import Workspace
from castline.sources.snapshots import Snapshot
from castline.streaming.runner import run_stream
from castline.streaming.tables import PlainTable, PartitionOverwrite, TableSink

DELIVERIES = PlainTable(
    "message_deliveries",
    f"{MESSAGES.schema}, outcome string, received_at timestamp_ntz, batch bigint",
    by_hour("received_at"),
)

# Snapshot of the messages used to initialize the totals. Other jobs may have modified `messages` since.
BASELINE_MESSAGES = "messages_counted_at_start"

INCREMENTAL_MESSAGES = PlainTable(
    "channel_message_totals_messages",
    "message_id bigint, chat_id bigint, timestamp timestamp_ntz, characters int, batch bigint",
    by_hour("timestamp"),
)

# Limits the number of id range predicates that a batch pushes down to the scan of stored messages.
_ID_RANGES = 64


def _prune_by_id_ranges(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored messages to the id ranges covered by a batch.

    Ids are sequential, so Parquet statistics let the scan skip other files. An old outlier id gets its own range.
    """
    min_id, max_id = batch_df.selectExpr(
        "coalesce(min(message_id), 0)", "coalesce(max(message_id), 0)"
    ).first()
    ranges_df = batch_df.groupBy(
        F.expr(f"message_id DIV {(max_id - min_id) // _ID_RANGES + 1}")
    ).agg(
        F.expr(
            "concat('message_id BETWEEN ', min(message_id), ' AND ', max(message_id)) AS test"
        )
    )
    return stored_df.filter(
        " OR ".join(row.test for row in ranges_df.collect()) or "false"
    )


def _with_outcome(
    incoming_df: DataFrame, stored_df: DataFrame, tables: Snapshot
) -> DataFrame:
    missing_required_sql = " OR ".join(
        f"{column} IS NULL" for column in MESSAGES.required_columns
    )
    outcome_sql = f"""
        CASE WHEN is_stored THEN 'already_stored'
             WHEN {missing_required_sql} THEN 'not_null'
             WHEN has_chat IS NULL THEN 'unknown_chat'
             WHEN has_user IS NULL THEN 'unknown_user'
             ELSE 'appended'
        END AS outcome
    """
    lookup_df = filter_by_batch_keys(stored_df, incoming_df, "message_id").selectExpr(
        "message_id", "true AS is_stored"
    )
    flagged_df = incoming_df.join(lookup_df, "message_id", "left")
    for flag, table, key in (
        ("has_chat", "chats", "chat_id"),
        ("has_user", "users", "user_id"),
    ):
        lookup_df = filter_by_batch_keys(tables[table], incoming_df, key).selectExpr(
            key, f"true AS {flag}"
        )
        flagged_df = SaltPlan.of(incoming_df, key).join(flagged_df, lookup_df, "left")
    return flagged_df.selectExpr(*MESSAGES.columns, outcome_sql, "received_at")


def streaming_message_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Append each valid incoming message to a working copy exactly once, and return every message with its outcome.

    Invalid messages go to `message_quarantine` with a rejection reason, in the same commit as the valid ones. Outcomes
    are first logged to `<target>/message_deliveries`, which is partitioned by hour received and used for deduplication.
    """
    database = working_copy(spark, data_dir, target)
    sink = TableSink(spark, database.root)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if database.has_applied(DELIVERIES.name, batch_id):
            return
        with Workspace() as work:
            incoming_df = work.table(batch_df)
            outcomes_df = _with_outcome(
                incoming_df,
                _prune_by_id_ranges(database.tables["messages"], incoming_df),
                database.tables,
            )
            new_df = sink.remember(
                DELIVERIES, outcomes_df, "message_id", batch_id
            ).drop("received_at")
        transaction = database.change(DELIVERIES.name, batch_id)
        transaction.append(
            "messages", new_df.filter("outcome = 'appended'").drop("outcome")
        )
        rejected_df = new_df.filter("outcome NOT IN ('appended', 'already_stored')")
        transaction.append(
            "message_quarantine", rejected_df.withColumnRenamed("outcome", "reason")
        )
        transaction.commit()

    run_stream(
        read_feed(spark, data_dir, "message_feed", pace),
        sink,
        DELIVERIES.name,
        ingest_batch,
        pace,
    )
    return sink.read(DELIVERIES).drop("received_at", "batch")


def _channel_totals(
    messages_df: DataFrame, chats_df: DataFrame, are_new: bool
) -> DataFrame:
    chat_totals_df = messages_df.groupBy("chat_id").agg(
        F.expr("count(*) AS message_count"),
        F.expr(f"count_if({are_new}) AS new_messages"),
        F.expr("sum(characters) AS characters"),
    )
    return _sum_by_channel(chat_totals_df.join(chats_df, "chat_id"))


def _sum_by_channel(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("channel_id").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("message_count", "new_messages", "characters")
        )
    )


def streaming_channel_message_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 64,
    max_lateness: str | None = None,
    target: str | None = None,
    pace: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Return each channel's message count and average message length across stored and streamed messages.

    Totals are initialized from the stored messages and maintained in `<target>/channel_message_totals`. Each incoming
    message is counted once, unless it is incomplete or already stored. Channels are partitioned into `buckets` buckets,
    and a batch overwrites only the affected ones. The bucket count cannot change for an existing target.
    """
    database = working_copy(spark, data_dir, target, ["messages", "chats", "channels"])
    if BASELINE_MESSAGES not in database.tables:
        transaction = database.change()
        transaction.link(BASELINE_MESSAGES, database.tables.files["messages"])
        transaction.commit()
    baseline_df = database.tables[BASELINE_MESSAGES]
    chats_df = database.tables["chats"]
    sink = TableSink(spark, database.root)
    select_exprs = [
        "message_id",
        "chat_id",
        "timestamp",
        "length(message_text) AS characters",
    ]
    totals_table = PlainTable(
        "channel_message_totals",
        "channel_id bigint, message_count bigint, new_messages bigint, characters bigint",
        by_id_bucket("channel_id", buckets),
    )
    sink.keep_settings(totals_table, buckets=buckets)
    initial_totals_df = _channel_totals(
        baseline_df.selectExpr(select_exprs), chats_df, are_new=False
    )
    sink.revise(
        "start", [totals_table], lambda: [PartitionOverwrite(initial_totals_df)]
    )

    def compute_updated_totals(
        new_df: DataFrame, work: Workspace
    ) -> list[PartitionOverwrite]:
        uncounted_df = find_new_rows(
            _prune_by_id_ranges(baseline_df, new_df), new_df, "message_id"
        )
        deltas_df = work.table(_channel_totals(uncounted_df, chats_df, are_new=True))
        return [
            PartitionOverwrite(
                _sum_by_channel(
                    sink.read(
                        totals_table, totals_table.partitions.holding(deltas_df)
                    ).unionByName(deltas_df)
                )
            )
        ]

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_df = sink.remember(INCREMENTAL_MESSAGES, batch_df, "message_id", batch_id)
        with Workspace() as work:
            sink.revise(
                f"batch-{batch_id}",
                [totals_table],
                lambda: compute_updated_totals(new_df, work),
            )

    complete_df = read_messages(spark, data_dir, max_lateness, pace).dropna(
        subset=MESSAGES.required_columns
    )
    run_stream(
        complete_df.selectExpr(select_exprs),
        sink,
        totals_table.name,
        update_totals,
        pace,
    )
    return (
        sink.read(totals_table)
        .join(database.tables["channels"], "channel_id")
        .withColumn("avg_message_length", F.expr("characters / message_count"))
        .select(
            "channel_id",
            "channel_name",
            "message_count",
            "new_messages",
            "avg_message_length",
        )
    )
