"""Tests for the standard reports on a small dataset with hand-computed expected results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from castline.plans.loading.tables import compact_tables
from castline.plans.reports import standard
from castline.plans.reports.publishing import publish_reports
from castline.sources.database import register_views
from tests.support import at, to_multiset, executed_plan, run_plain_sql, write_tables

# The accounts and chat messages are synthetic test data.
TABLES = {
    "users": [
        (key, name, f"u{key}@example.com", f"l{key}", "x", at("2024-01-01"))
        for key, name in enumerate(["ann", "ann", "bob", "cy", "dee", "eve"], start=1)
    ],
    "channels": [
        (10, "Alpha", None, 3),
        (20, "Beta", "b", 1),
        (30, "Gamma", None, 4),
        (40, "Delta", None, 5),
    ],
    "games": [
        (1, "Chess", "Strategy"),
        (2, "Chess", "Puzzle"),
        (3, "Go", None),
        (4, "Idle", "RPG"),
    ],
    "streams": [
        (1, 10, "s1", at("2024-03-01"), None, "Active", 100),
        (2, 10, "s2", at("2024-03-02"), at("2024-03-03"), "Completed", 50),
        (3, 30, "s3", at("2024-03-03"), at("2024-03-04"), "Active", None),
        (4, 10, "s4", at("2024-03-04"), None, None, 0),
    ],
    "chats": [(1, 10, None, False), (2, 10, "be kind", True), (4, 20, None, None)],
    "messages": [
        (1, 1, 1, "hi", at("2024-01-15")),
        (2, 2, 2, "привет", at("2024-02-29")),
        (3, 4, 3, "a  ", at("2024-08-02")),
        (4, 4, 1, "", at("2024-08-01")),
    ],
    "subscriptions": [
        (1, 1, 10, at("2024-02-28 23:59:59"), "Active", "Follower"),
        (2, 1, 10, at("2024-02-29"), "Inactive", "Subscriber"),
        (3, 2, 10, at("2024-06-01"), "Active", "Subscriber"),
        (4, 2, 20, at("2024-01-10"), "Inactive", "Follower"),
        (5, 3, 20, at("2024-08-01"), None, None),
    ],
    "stream_games": [
        (stream, game, at("2024-03-01"), None)
        for stream, game in [(1, 1), (1, 2), (2, 1), (3, 3)]
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize(
    ("report", "arguments", "expected"),
    [
        (
            standard.channel_owners,
            {},
            [("Alpha", "bob"), ("Beta", "ann"), ("Gamma", "cy"), ("Delta", "dee")],
        ),
        (standard.active_streams, {}, [("s1", 100), ("s3", None)]),
        (standard.active_streams, {"status": "Completed"}, [("s2", 50)]),
        (
            standard.user_subscriptions,
            {"username": "bob"},
            [("bob", "Beta", at("2024-08-01"))],
        ),
        # A synthetic username that mimics a SQL injection attempt.
        (standard.user_subscriptions, {"username": "' OR true --"}, []),
        (standard.channel_subscriber_counts, {}, [("Alpha", 3), ("Beta", 2)]),
        (standard.channel_total_viewers, {"channel_name": "Alpha"}, [("Alpha", 150)]),
        (standard.channel_total_viewers, {"channel_name": "Gamma"}, [("Gamma", None)]),
        (standard.channel_total_viewers, {"channel_name": "Beta"}, []),
        (standard.channel_message_counts, {}, [("Alpha", 2), ("Beta", 2)]),
        (standard.chat_avg_message_length, {}, [(1, 2.0), (2, 6.0), (4, 1.5)]),
        (standard.channel_subscribers, {"channel_name": "Alpha"}, [("ann",), ("ann",)]),
        (standard.channel_subscribers, {"channel_name": "Nobody"}, []),
        (standard.multi_subscription_users, {}, [(1, "ann", 2), (2, "ann", 2)]),
        (standard.multi_subscription_users, {"more_than": 2}, []),
        (
            standard.stale_subscriptions,
            {},
            [TABLES["subscriptions"][0], TABLES["subscriptions"][3]],
        ),
        (standard.old_messages, {}, [TABLES["messages"][0]]),
        (standard.old_messages, {"months": 12}, []),
    ],
)
def test_report_returns_expected_rows(spark, data_dir, report, arguments, expected):
    assert to_multiset(report(spark, data_dir, **arguments)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("report", "arguments", "expected"),
    [
        (
            standard.chat_history,
            {},
            [("", at("2024-08-01"), "ann"), ("a  ", at("2024-08-02"), "bob")],
        ),
        (standard.popular_games, {}, [("Chess", 3), ("Go", 1)]),
        (
            standard.channel_overview,
            {},
            [("Alpha", 3, 3), ("Beta", 2, 0), ("Delta", 0, 0), ("Gamma", 0, 1)],
        ),
        (
            standard.top_channels,
            {"count": 3},
            [("Alpha", 3), ("Beta", 2), ("Gamma", 0)],
        ),
    ],
)
def test_report_returns_rows_in_expected_order(
    spread, data_dir, report, arguments, expected
):
    assert [
        tuple(row) for row in report(spread, data_dir, **arguments).collect()
    ] == expected


def test_ambiguous_channel_name_raises(spark, awkward_dir):
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        standard.channel_subscribers(
            spark, awkward_dir, channel_name="Korvane Live"
        ).collect()


def test_published_reports_are_complete_and_overwritten_on_rerun(
    spark, awkward_dir, data_dir, target
):
    expected = {
        report.__name__: run_plain_sql(report, awkward_dir)
        for report in standard.STANDARD_REPORTS
    }
    summary_df = publish_reports(spark, awkward_dir, target=target)
    assert to_multiset(summary_df) == to_multiset(
        (name, len(rows), len(columns)) for name, (columns, rows) in expected.items()
    )

    rerun_summary_df = publish_reports(
        spark,
        data_dir,
        target=target,
        as_of=date(2020, 1, 1),
        parameters={"top_channels": {"count": 1}},
    )
    assert ("old_messages", 0, 5) in to_multiset(rerun_summary_df)
    assert to_multiset(spark.read.parquet(f"{target}/top_channels")) == to_multiset(
        [("Alpha", 3)]
    )
    for name, row_count, column_count in rerun_summary_df.collect():
        assert (
            pq.read_table(f"{target}/{name}").shape == (row_count, column_count)
            and row_count <= 6
        )
        assert spark.read.parquet(f"{target}/{name}").count() == row_count

    with pytest.raises(Py4JJavaError):
        ambiguous_params = {"channel_subscribers": {"channel_name": "Korvane Live"}}
        publish_reports(spark, awkward_dir, target=target, parameters=ambiguous_params)
    assert to_multiset(spark.read.parquet(f"{target}/top_channels")) == to_multiset(
        [("Alpha", 3)]
    )


def test_long_chat_history_is_not_truncated(spread, tmp_path):
    users = [
        (key, f"user {key}", f"{key}@example.com", f"l{key}", "x", at("2024-01-01"))
        for key in range(1_200)
    ]
    messages = [(key, 4, key % 1_200, "hi", at("2024-01-02")) for key in range(2_400)]
    history_df = standard.chat_history(
        spread, write_tables(tmp_path, users=users, messages=messages[::-1])
    )
    assert [row.username for row in history_df.collect()] == [
        user[1] for user in users
    ] * 2


def test_reports_prune_month_partitions_after_cutoff(spark, data_dir, target):
    compact_tables(spark, data_dir, target=target)
    recent_files = [
        path
        for path in Path(target).glob("*/*/*/*.parquet")
        if path.parent.name > "month_start=2024-02-01"
    ]
    for path in recent_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    for report in (standard.old_messages, standard.stale_subscriptions):
        report_df = report(spark, target)
        assert recent_files and to_multiset(report_df) == to_multiset(
            report(spark, data_dir)
        )
        assert "PartitionFilters: [isnotnull(month_start" in executed_plan(report_df)


def test_rejects_parameters_for_unknown_report(spark, data_dir):
    with pytest.raises(ValueError, match="top_chanels"):
        publish_reports(spark, data_dir, parameters={"top_chanels": {}})


def test_tables_can_be_queried_in_sql(spark, data_dir):
    register_views(spark, data_dir)
    assert (
        spark.sql(
            "SELECT count(*) FROM channels JOIN chats USING (channel_id)"
        ).first()[0]
        == 3
    )
    assert to_multiset(
        standard.top_channels(spark, "catalog:", count=1)
    ) == to_multiset([("Alpha", 3)])
