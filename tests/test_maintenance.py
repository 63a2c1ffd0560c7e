"""Tests for the table state left by maintenance jobs, including after a failure or a rerun."""

import pytest

from castline.model import TABLES
from castline.plans.maintenance import accounts, messages, subscriptions
from castline.sources.database import Transaction, read_tables, working_copy
from tests.support import at, to_multiset, run_plain_sql, read_stored_rows


@pytest.mark.parametrize(
    "job",
    [
        subscriptions.merge_subscription_changes,
        subscriptions.expire_stale_subscriptions,
        subscriptions.collapse_repeated_subscriptions,
    ],
)
def test_subscription_jobs_persist_results_and_are_idempotent(
    spark, awkward_dir, target, job
):
    columns, rows = run_plain_sql(job, awkward_dir)
    expected = to_multiset(
        [row[columns.index(column)] for column in TABLES["subscriptions"].columns]
        for row in rows
    )
    for _ in range(2):
        job(spark, awkward_dir, target=target)
        assert to_multiset(read_tables(spark, target)["subscriptions"]) == expected


def test_archiving_is_atomic_and_idempotent(spark, awkward_dir, target, monkeypatch):
    def fail_commit(_):
        raise ConnectionError

    all_messages = read_stored_rows(awkward_dir, "messages")
    working_copy(spark, awkward_dir, target)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "commit", fail_commit)
        messages.archive_old_messages(spark, awkward_dir, target=target)
    after_failure = read_tables(spark, target)
    assert (
        to_multiset(after_failure["messages"]) == to_multiset(all_messages)
        and "message_archive" not in after_failure
    )

    for _ in range(2):
        messages.archive_old_messages(spark, awkward_dir, target=target)
        tables = read_tables(spark, target)
        assert to_multiset(tables["messages"]) == to_multiset(
            row for row in all_messages if row.timestamp >= at("2024-02-29")
        )
        assert to_multiset(tables["messages"]) + to_multiset(
            tables["message_archive"].drop("month_start")
        ) == to_multiset(all_messages)
    assert any(
        "month_start=2024-01-01" in path
        for path in tables["message_archive"].inputFiles()
    )


def test_cascade_delete_removes_only_unblocked_users_and_their_channels(
    spark, sample_dir, target
):
    requests = accounts.delete_cascade(spark, sample_dir, target=target).collect()
    deleted_ids = {request.user_id for request in requests if request.deleted}
    assert any(request.deleted and request.owned_channels for request in requests)
    tables = read_tables(spark, target)
    for name in ("users", "channels"):
        assert to_multiset(tables[name]) == to_multiset(
            row
            for row in read_stored_rows(sample_dir, name)
            if row.user_id not in deleted_ids
        )
    blockers_df = tables["delete_blockers"].groupBy("user_id").sum("blocking_rows")
    assert to_multiset(blockers_df) == to_multiset(
        (request.user_id, request.blocking_rows)
        for request in requests
        if not request.deleted
    )


def test_purge_is_not_committed_if_it_would_orphan_rows(
    spark, awkward_dir, target, monkeypatch
):
    def delete_except_chats(
        tables, *args, original_delete=accounts.delete_with_dependents
    ):
        return original_delete(tables, *args) | {"chats": tables["chats"]}

    monkeypatch.setattr(accounts, "delete_with_dependents", delete_except_chats)
    with pytest.raises(RuntimeError, match=r"chats\.channel_id"):
        accounts.purge_dormant_accounts(spark, awkward_dir, target=target)
    assert to_multiset(read_tables(spark, target)["users"]) == to_multiset(
        read_stored_rows(awkward_dir, "users")
    )
