"""Tests for account exports and merges. All names, emails and passwords are synthetic."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from castline.model import TABLES
from castline.operators import skew
from castline.plans.maintenance import merges
from castline.plans.maintenance.exports import export_account_data
from castline.sources.database import read_tables
from tests.support import (
    assert_matches_plain_sql,
    at,
    to_multiset,
    recorded_plans,
    settings,
    read_stored_rows,
    write_tables,
)


def exported_rows(documents):
    """Flatten documents into (user_id, *row) tuples per table, asserting that each row is under the right parent."""
    rows_by_table = defaultdict(list)

    def add_rows(name, rows, **parent_key):
        for row in filter(None, rows):
            assert parent_key.items() <= row.items()
            typed_values = (
                (row[field.name], field.type)
                for field in TABLES[name].fields
                if field.name != "password"
            )
            rows_by_table[name].append(
                (
                    user_id,
                    *(
                        at(value) if value and "time" in dtype else value
                        for value, dtype in typed_values
                    ),
                )
            )

    for document in documents:
        user_id = document["user_id"]
        add_rows("users", [document["account"]], user_id=user_id)
        add_rows("messages", document["messages"], user_id=user_id)
        add_rows("subscriptions", document["subscriptions"], user_id=user_id)
        for channel in document["channels"]:
            add_rows("channels", [channel["channel"]], channel_id=channel["channel_id"])
            add_rows("chats", channel["chats"], channel_id=channel["channel_id"])
            for broadcast in channel["broadcasts"]:
                add_rows(
                    "streams", [broadcast["stream"]], channel_id=channel["channel_id"]
                )
                add_rows(
                    "stream_games", broadcast["games"], stream_id=broadcast["stream_id"]
                )
    return rows_by_table


@pytest.mark.parametrize("document_bytes", [2**24, 500])
def test_exports_each_account_row_once_and_unchanged(
    spark, awkward_dir, target, document_bytes
):
    result_df = export_account_data(
        spark, awkward_dir, document_bytes=document_bytes, target=target
    )
    assert_matches_plain_sql(result_df, export_account_data, awkward_dir)
    lines = [
        line
        for path in Path(target).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    exported = exported_rows(map(json.loads, lines))

    users = {
        user.user_id: user.user_id for user in read_stored_rows(awkward_dir, "users")
    }
    channel_owners = {
        channel.channel_id: users.get(channel.user_id)
        for channel in read_stored_rows(awkward_dir, "channels")
    }
    stream_owners = {
        stream.stream_id: channel_owners.get(stream.channel_id)
        for stream in read_stored_rows(awkward_dir, "streams")
    }
    owner_lookups = dict.fromkeys(
        ["channels", "messages", "subscriptions"], ("user_id", users)
    )
    owner_lookups |= dict.fromkeys(
        ["chats", "streams"], ("channel_id", channel_owners)
    ) | {"stream_games": ("stream_id", stream_owners)}
    for name, (foreign_key, owner_by_key) in owner_lookups.items():
        rows_with_owner = (
            (owner_by_key.get(getattr(row, foreign_key)), *row)
            for row in read_stored_rows(awkward_dir, name)
        )
        assert to_multiset(exported[name]) == to_multiset(
            row for row in rows_with_owner if row[0] is not None
        )
    assert to_multiset(exported["users"]) == to_multiset(
        (user.user_id, *user[:4], user[5])
        for user in read_stored_rows(awkward_dir, "users")
    )
    assert not any(b'"password"' in line for line in lines)
    assert (len(lines) > len(users)) == (document_bytes == 500)


def test_export_shuffles_entries_once_when_accounts_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), recorded_plans(
        spark
    ) as plans:
        export_account_data(spark, awkward_dir)
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    shuffles = [
        node.partition("Arguments:")[2]
        for node in nodes
        if ") Exchange" in node and "message#" in node
    ]
    assert shuffles and all("part#" in partition_keys for partition_keys in shuffles)


@pytest.fixture(scope="module")
def duplicates_dir(tmp_path_factory):
    emails = ["Ann@x.org", " ann@x.org ", "ANN@X.ORG", "bo@x.org", "BO@x.org"]
    emails += ["é@x.org", "É@x.org", " ", "", "\tann@x.org"]
    registration_dates = defaultdict(
        lambda: "2024-01-01", {2: "2023-01-01", 3: "2023-01-01"}
    )
    return write_tables(
        tmp_path_factory.mktemp("duplicates"),
        users=[
            (key, "name", email, f"l{key}", "x", at(registration_dates[key]))
            for key, email in enumerate(emails, 1)
        ],
        channels=[(key, f"channel {key}", None, key) for key in (1, 4, 5)],
        messages=[
            (key, 1, user_id, "hi", at("2024-02-01"))
            for key, user_id in enumerate([1, 1, 2, 3, 5, 99])
        ],
        subscriptions=[
            (key, user_id, 4, at("2024-02-01"), None, None)
            for key, user_id in enumerate([2, 3, 7])
        ],
    )


@pytest.mark.parametrize("session", ["spark", "spread"])
def test_merge_deduplicates_accounts_and_reassigns_rows_idempotently(
    request, session, duplicates_dir, target
):
    def read_output():
        return {
            name: to_multiset(read_tables(spark, target)[name])
            for name in ("users", "channels", "messages")
        }

    spark = request.getfixturevalue(session)
    result_df = merges.merge_duplicate_accounts(spark, duplicates_dir, target=target)
    assert_matches_plain_sql(result_df, merges.merge_duplicate_accounts, duplicates_dir)
    assert to_multiset(result_df.filter("outcome <> 'single'")) == to_multiset(
        [
            (1, "merged", 2, 0, 0, 0),
            (2, "survivor", 2, 1, 4, 2),
            (3, "merged", 2, 0, 0, 0),
            (4, "blocked", 4, 1, 0, 0),
            (5, "blocked", 5, 1, 1, 0),
        ]
    )
    first_output = read_output()
    assert first_output["users"] == to_multiset(
        user
        for user in read_stored_rows(duplicates_dir, "users")
        if user.user_id not in (1, 3)
    )
    assert [message[2] for message in sorted(first_output["messages"])] == [
        2,
        2,
        2,
        2,
        5,
        99,
    ]
    merges.merge_duplicate_accounts(spark, duplicates_dir, target=target)
    assert read_output() == first_output


def test_merge_that_would_orphan_rows_publishes_nothing(
    spark, duplicates_dir, target, monkeypatch
):
    monkeypatch.setattr(merges, "_reassigned", lambda df, *_: df)
    with pytest.raises(RuntimeError, match="channels, messages, subscriptions"):
        merges.merge_duplicate_accounts(spark, duplicates_dir, target=target)
    assert to_multiset(read_tables(spark, target)["users"]) == to_multiset(
        read_stored_rows(duplicates_dir, "users")
    )
