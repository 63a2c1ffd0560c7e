"""Exporting each account's data for its owner.

Each document is one line of JSON and contains data for a single account:

    user_id, part
    account          the user without the password; only in part 0
    channels         channel_id, channel, chats, broadcasts (stream_id, stream, games)
    messages
    subscriptions

An account that is too large for one document is split into several parts. The full row of a channel or broadcast then
appears in one part; other parts that contain its child rows carry only its id.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.operators.skew import KeyAggregates, salted_join
from castline.sources.database import read_tables
from castline.sources.scratch import Workspace, new_output_folder
from castline.sources.snapshots import Snapshot

JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Estimated serialized size of a row, excluding its free-text columns.
_ROW_BYTES = 200


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _nest_broadcasts(
    tables: Snapshot, document_bytes: int, work: Workspace
) -> DataFrame:
    """Nest each stream and its games in a `broadcast` struct, alongside its `channel_id`.

    A stream with too many games for one document is split into hash buckets.
    """
    oversized_streams = KeyAggregates.of(
        tables["stream_games"],
        "stream_id",
        "games",
        f"games * {_ROW_BYTES} > {document_bytes:d}",
    )
    work.adopt(oversized_streams.table)
    num_buckets_sql = f"coalesce(ceil(games * {_ROW_BYTES} / {document_bytes:d}), 1)"
    stream_games = oversized_streams.attach(
        tables["stream_games"].selectExpr("stream_id", "struct(*) AS game"), "left"
    )
    stream_games = stream_games.selectExpr(
        "stream_id", "game", f"pmod(xxhash64(game), {num_buckets_sql}) AS lot"
    )
    return (
        _union_by_name(
            [
                tables["streams"].selectExpr(
                    "stream_id", "struct(*) AS stream", "0L AS lot"
                ),
                stream_games,
            ]
        )
        .groupBy("stream_id", "lot")
        .agg(
            F.expr("first(stream, true) AS stream"),
            F.expr("sort_array(collect_list(game)) AS games"),
        )
        .join(tables["streams"].select("stream_id", "channel_id"), "stream_id")
        .withColumn("bulk", F.size("games") * _ROW_BYTES)
        .selectExpr(
            "channel_id", "struct(stream_id, stream, games) AS broadcast", "bulk"
        )
    )


def _build_export_entries(
    tables: Snapshot, document_bytes: int, work: Workspace
) -> DataFrame:
    """Return all rows to export with their `user_id`, a struct column per record type, and extra bytes in `bulk`."""
    channels = tables["channels"].selectExpr(
        "channel_id", "struct(*) AS channel", "length(channel_description) bulk"
    )
    chats = tables["chats"].selectExpr(
        "channel_id", "struct(*) AS chat", "length(chat_rules) AS bulk"
    )
    channel_entries = work.table(
        _union_by_name(
            [channels, chats, _nest_broadcasts(tables, document_bytes, work)]
        )
    )
    return _union_by_name(
        [
            tables["users"]
            .drop("password")
            .selectExpr("user_id", "struct(*) AS account"),
            salted_join(
                channel_entries,
                tables["channels"].select("channel_id", "user_id"),
                "channel_id",
            ),
            tables["messages"].selectExpr(
                "user_id", "struct(*) AS message", "length(message_text) AS bulk"
            ),
            tables["subscriptions"].selectExpr("user_id", "struct(*) AS subscription"),
        ]
    )


def _build_documents(
    entries: DataFrame, document_bytes: int, work: Workspace
) -> DataFrame:
    """Build documents for existing accounts. Only multi-part accounts are looked up, so entries are shuffled once."""
    num_parts_sql = f"ceil(sum({_ROW_BYTES} + coalesce(bulk, 0)) / {document_bytes:d})"
    user_entries = entries.dropna(subset="user_id")
    oversized_accounts = KeyAggregates.of(
        user_entries,
        "user_id",
        "entries",
        "parts > 1",
        known="count(account.user_id)",
        parts=num_parts_sql,
    )
    work.adopt(oversized_accounts.table)
    part_index_sql = (
        "pmod(xxhash64(channel, chat, broadcast, message, subscription), parts)"
    )
    partitioned = (
        oversized_accounts.attach(user_entries, "left")
        .filter("known IS NULL OR known > 0")
        .withColumn(
            "part", F.expr(f"if(account IS NULL AND parts > 1, {part_index_sql}, 0)")
        )
        .repartition("user_id", "part")
    )
    columns_to_collect = ("chat", "broadcast", "message", "subscription")
    by_channel = partitioned.groupBy("user_id", "part", "channel_id").agg(
        *(
            F.expr(f"first({column}, true) AS {column}")
            for column in ("account", "channel")
        ),
        *(
            F.expr(f"sort_array(collect_list({column})) AS {column}s")
            for column in columns_to_collect
        ),
    )
    channel_sql = (
        "if(channel_id IS NULL, NULL, struct(channel_id, channel, chats, broadcasts))"
    )
    documents = by_channel.groupBy("user_id", "part").agg(
        F.expr("first(account, true) AS account"),
        F.expr(f"sort_array(collect_list({channel_sql})) AS channels"),
        *(
            F.expr(f"flatten(collect_list({column})) AS {column}")
            for column in ("messages", "subscriptions")
        ),
    )
    return documents.filter("part > 0 OR account IS NOT NULL")


def _summarise_documents(documents: DataFrame) -> DataFrame:
    aggregations = {
        "email": "max(account.email)",
        "channel_count": "sum(size(array_compact(channels.channel)))",
        "chat_count": "sum(size(flatten(channels.chats)))",
        "stream_count": "sum(size(array_compact(flatten(channels.broadcasts).stream)))",
        "stream_game_count": "sum(size(flatten(flatten(channels.broadcasts).games)))",
        "message_count": "sum(size(messages))",
        "subscription_count": "sum(size(subscriptions))",
        "message_chars": "sum(length(array_join(messages.message_text, '')))",
        "last_message_at": "max(array_max(messages.timestamp))",
    }
    return documents.groupBy("user_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def export_account_data(
    spark: SparkSession,
    data_dir: str,
    *,
    document_bytes: int = 2**20,
    target: str | None = None,
) -> DataFrame:
    """Export each account's data as nested JSON, and return a per-user summary of the written documents.

    Documents are written to the new folder `target`, and are limited to roughly `document_bytes` each. All values are
    preserved exactly, except the password, which is omitted. Rows not linked to an existing user are not exported.
    """
    output_dir = target or new_output_folder(spark)
    with Workspace() as work:
        documents = _build_documents(
            _build_export_entries(read_tables(spark, data_dir), document_bytes, work),
            document_bytes,
            work,
        )
        documents.write.options(**JSON_OPTIONS).json(output_dir)
    return _summarise_documents(
        spark.read.schema(documents.schema)
        .options(mode="FAILFAST", **JSON_OPTIONS)
        .json(output_dir)
    )
