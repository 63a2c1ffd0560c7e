"""Tests that streaming jobs produce the same rows regardless of batching, arrival order or restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from castline.jobs import JOBS
from castline.model import TABLES
from castline.plans.loading.tables import compact_tables
from castline.sources.database import Transaction, Database, read_tables
from castline.sources.feeds import FeedOptions
from castline.sources.folders import NewFolder
from castline.streaming.chat import streaming_chat_activity, streaming_chat_sessions
from castline.streaming.messages import (
    streaming_channel_message_counts,
    streaming_message_ingest,
)
from castline.streaming.subscriptions import streaming_subscriber_counts
from castline.streaming.tables import TableSink
from tests.support import (
    arrow_table,
    assert_matches_plain_sql,
    at,
    to_multiset,
    run_plain_sql,
    read_stored_rows,
)

FEEDS = ("message_feed", "subscription_changes")
ONE_FILE_PER_BATCH = FeedOptions(batch_bytes=1)
OUTPUT_TABLES = {
    "streaming_chat_activity": "chat_activity",
    "streaming_chat_sessions": "chat_sessions",
    "streaming_flood_alerts": "flood_alerts",
    "streaming_message_ingest": "message_deliveries",
    "streaming_channel_message_counts": "channel_message_totals",
    "streaming_chat_after_subscribing": "chat_after_subscribing",
    "streaming_subscriber_counts": "subscriber_counts",
}


class FeedSimulator:
    """Copies the static tables from `source` to an input directory and delivers each feed in three parts."""

    def __init__(self, source, folder):
        self.source, self.folder = source, str(folder)
        for name in FEEDS:
            Path(folder, f"{name}.parquet").mkdir(parents=True)
        for name in TABLES:
            pq.write_table(
                arrow_table(name, read_stored_rows(source, name)),
                f"{folder}/{name}.parquet",
            )

    def put(self, name, part, rows):
        pq.write_table(
            arrow_table(name, rows), f"{self.folder}/{name}.parquet/{part}.parquet"
        )

    def deliver(self, *parts):
        for part in parts:
            for name in FEEDS:
                self.put(name, part, read_stored_rows(self.source, name)[part::3])


def make_chat_message(message_id, event_time):
    """Return a synthetic `message_feed` row."""
    return message_id, 1, 1, "hi", at(event_time), at("2024-02-01")


def corrupt_file(path):
    """Overwrite a test file with zero bytes so that any attempt to scan it fails."""
    path.write_bytes(bytes(path.stat().st_size))


def assert_output_files_match(result, target, job_name):
    """Assert that the job's output directory, read as plain Parquet, contains exactly the result rows."""
    output_df = result.sparkSession.read.parquet(f"{target}/{OUTPUT_TABLES[job_name]}")
    if "channel_name" in result.columns:
        output_df = output_df.join(
            read_tables(result.sparkSession, target)["channels"], "channel_id"
        )
    common_cols = [column for column in result.columns if column in output_df.columns]
    assert len(common_cols) >= 3 and to_multiset(
        output_df.select(common_cols)
    ) == to_multiset(result.select(common_cols))


@pytest.fixture
def inbox(awkward_dir, tmp_path):
    return FeedSimulator(awkward_dir, tmp_path / "inbox")


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name.startswith("streaming_")]
)
def test_handles_out_of_order_batches_redelivery_and_restart(
    spark, inbox, target, name
):
    job = JOBS[name]
    inbox.deliver(2)
    job(spark, inbox.folder, target=target)
    inbox.deliver(0, 1)
    result = job(spark, inbox.folder, target=target, pace=ONE_FILE_PER_BATCH)
    assert_matches_plain_sql(result, job, inbox.source)
    assert_output_files_match(result, target, name)
    assert len(list(Path(target).glob("_checkpoints/*/commits/[0-9]*"))) == 3


@pytest.mark.parametrize(
    ("job", "owner", "step", "is_done"),
    [
        (streaming_message_ingest, Transaction, "commit", False),
        (streaming_message_ingest, Transaction, "commit", True),
        (streaming_chat_activity, TableSink, "overwrite", False),
        (streaming_chat_activity, TableSink, "overwrite", True),
        (streaming_channel_message_counts, TableSink, "overwrite", False),
        (streaming_channel_message_counts, NewFolder, "discard", True),
        (streaming_chat_sessions, TableSink, "overwrite", True),
        (streaming_subscriber_counts, TableSink, "overwrite", True),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, inbox, target, monkeypatch, job, owner, step, is_done
):
    def inject_failure(*args, original_method=getattr(owner, step)):
        if is_done:
            original_method(*args)
        raise ConnectionError

    inbox.deliver(0)
    job(spark, inbox.folder, target=target)
    inbox.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, inject_failure)
        job(spark, inbox.folder, target=target)
    inbox.deliver(2)
    assert_matches_plain_sql(job(spark, inbox.folder, target=target), job, inbox.source)


def test_run_deletes_own_replaced_files_and_retains_those_of_earlier_runs(
    spark, inbox, target
):
    inbox.put("message_feed", 0, [make_chat_message(0, "2024-01-20 10:00")])
    streaming_chat_activity(spark, inbox.folder, target=target)
    (first_run_file,) = Path(target).glob("chat_activity/*/*.parquet")
    for key in (1, 2):
        inbox.put("message_feed", key, [make_chat_message(key, "2024-01-20 10:01")])
    (window,) = streaming_chat_activity(
        spark, inbox.folder, target=target, pace=ONE_FILE_PER_BATCH
    ).collect()
    assert window.message_count == 3
    assert [path.name for path in Path(target, "_replaced").rglob("*.parquet")] == [
        first_run_file.name
    ]


def test_changing_bucket_count_of_existing_target_is_rejected(spark, inbox, target):
    streaming_channel_message_counts(spark, inbox.folder, target=target, buckets=4)
    with pytest.raises(ValueError, match="'buckets': 4"):
        streaming_channel_message_counts(spark, inbox.folder, target=target)


def test_totals_remain_correct_when_ingest_shares_the_database(spark, inbox, target):
    inbox.deliver(0)
    streaming_channel_message_counts(spark, inbox.folder, target=target)
    inbox.deliver(1, 2)
    streaming_message_ingest(spark, inbox.folder, target=target)
    totals = streaming_channel_message_counts(spark, inbox.folder, target=target)
    assert_matches_plain_sql(totals, streaming_channel_message_counts, inbox.source)


def test_ingest_appends_valid_messages_and_quarantines_invalid_ones(
    spark, awkward_dir, target
):
    streaming_message_ingest(spark, awkward_dir, target=target)
    _, outcomes = run_plain_sql(streaming_message_ingest, awkward_dir)
    tables = read_tables(spark, target)
    appended = [row[:-1] for row in outcomes if row[-1] == "appended"]
    assert to_multiset(tables["messages"]) == to_multiset(
        read_stored_rows(awkward_dir, "messages") + appended
    )
    quarantined = [
        row
        for row in outcomes
        if row[-1] in ("not_null", "unknown_chat", "unknown_user")
    ]
    assert to_multiset(tables["message_quarantine"]) == to_multiset(quarantined)


def test_late_message_merges_two_sessions(spark, inbox, target):
    times = [
        "2024-01-01 23:45",
        "2024-01-02 00:15",
        "2024-01-02 00:45",
        "2024-01-02 01:15:01",
    ]
    first, middle, last, after_gap = (
        make_chat_message(key, time) for key, time in enumerate(times)
    )
    inbox.put("message_feed", 0, [first, last, after_gap])
    assert streaming_chat_sessions(spark, inbox.folder, target=target).count() == 3
    inbox.put("message_feed", 1, [middle, first])
    sessions = sorted(
        streaming_chat_sessions(spark, inbox.folder, target=target).collect()
    )
    assert [
        (f"{row.session_start:%H:%M}", f"{row.session_end:%H:%M}", row.message_count)
        for row in sessions
    ] == [
        ("23:45", "00:45", 3),
        ("01:15", "01:15", 1),
    ]
    assert to_multiset(
        spark.read.parquet(f"{target}/chat_sessions").drop("hours")
    ) == to_multiset(sessions)


def test_feed_without_files_returns_empty_table(spark, inbox):
    result = streaming_chat_activity(spark, inbox.folder)
    assert (
        result.columns == run_plain_sql(streaming_chat_activity, inbox.source)[0]
        and result.isEmpty()
    )


@pytest.mark.parametrize(("max_lateness", "windows"), [(None, 4), ("15 days", 3)])
def test_late_rows_are_dropped_only_when_max_lateness_is_set(
    spark, inbox, target, max_lateness, windows
):
    options = {"target": target, "max_lateness": max_lateness}
    inbox.put(
        "message_feed",
        0,
        [
            make_chat_message(1, "2024-01-20 10:00"),
            make_chat_message(2, "2024-01-20 11:00"),
        ],
    )
    streaming_chat_activity(spark, inbox.folder, **options)
    inbox.put(
        "message_feed",
        1,
        [
            make_chat_message(3, "2024-01-01 10:00"),
            make_chat_message(4, "2024-01-20 09:00"),
        ],
    )
    assert streaming_chat_activity(spark, inbox.folder, **options).count() == windows


def test_file_with_old_modification_time_is_ingested(spark, inbox, target):
    inbox.put("message_feed", 0, [make_chat_message(1, "2024-01-20 10:00")])
    streaming_message_ingest(spark, inbox.folder, target=target)
    inbox.put("message_feed", 1, [make_chat_message(2, "2024-01-20 10:00")])
    os.utime(f"{inbox.folder}/message_feed.parquet/1.parquet", (1e9, 1e9))
    assert streaming_message_ingest(spark, inbox.folder, target=target).count() == 2


@pytest.mark.parametrize(
    "name", [name for name in OUTPUT_TABLES if name != "streaming_subscriber_counts"]
)
def test_late_data_skips_unaffected_partitions_and_leaves_no_stale_rows(
    spark, inbox, target, name
):
    def make_message_burst(first_key, day):
        return [
            (key, 4, 4, "spam", at(f"{day} 12:00:01"), at(f"{day} 12:01"))
            for key in range(first_key, first_key + 10)
        ]

    job = JOBS[name]
    days = ["2023-01-01", "2023-06-15", "2024-01-01"]
    subscription_changes = [
        (key, at(f"{day} 12:00"), False, key, 4, 4, at(f"{day} 12:00"), None, None)
        for key, day in enumerate(days)
    ]
    inbox.put("subscription_changes", 0, subscription_changes)
    inbox.put(
        "message_feed",
        0,
        make_message_burst(10_000, days[0])
        + make_message_burst(20_000, days[1])
        + make_message_burst(30_000, days[2]),
    )
    job(spark, inbox.folder, target=target)

    unaffected_files = {
        path: path.read_bytes()
        for partition_glob in ("hour=2023-06-15T*", f"hours={19_523 * 24}_*")
        for path in Path(target).glob(f"*/{partition_glob}/*.parquet")
    }
    for path in unaffected_files:
        corrupt_file(path)
    inbox.put(
        "message_feed",
        1,
        make_message_burst(10_005, days[0]) + make_message_burst(30_005, days[2]),
    )
    result = job(spark, inbox.folder, target=target)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert unaffected_files and not result.isEmpty()
    assert_output_files_match(result, target, name)
    assert_matches_plain_sql(result, job, inbox.folder)


def test_subscription_change_reads_only_affected_bucket(spark, inbox, target):
    job = JOBS["streaming_subscriber_counts"]
    job(spark, inbox.folder, target=target)
    (path,) = Path(target).glob("subscription_placements/bucket=0/*.parquet")
    corrupt_file(path)
    inbox.put(
        "subscription_changes",
        0,
        [(1, at("2024-09-01"), False, 5 * 256, 4, 4, at("2024-09-01"), None, None)],
    )
    assert_matches_plain_sql(job(spark, inbox.folder, target=target), job, inbox.folder)


def test_stream_resumes_after_table_compaction(spark, inbox, target):
    inbox.deliver(0, 1)
    streaming_message_ingest(
        spark, inbox.folder, target=target, pace=ONE_FILE_PER_BATCH
    )
    before = {
        name: to_multiset(df) for name, df in Database(spark, target).tables.items()
    }
    summary = {
        row.table_name: row
        for row in compact_tables(spark, target, target=target).collect()
    }
    assert {
        name: to_multiset(df) for name, df in Database(spark, target).tables.items()
    } == before
    assert summary["message_quarantine"][1:] == (
        before["message_quarantine"].total(),
        2,
        1,
    )
    inbox.deliver(2)
    assert_matches_plain_sql(
        streaming_message_ingest(spark, inbox.folder, target=target),
        streaming_message_ingest,
        inbox.source,
    )
