"""Tests that growing a populated database preserves existing rows and adds no constraint violations."""

from collections import Counter

import pytest

from castline.defaults import AS_OF, SEED
from castline.model import TABLES
from castline.operators import skew
from castline.operators.builders import RealisticBuilder
from castline.plans.seeding.databases import LoadRejectedError
from castline.plans.seeding.growth import grow_database
from castline.sources.database import Database, read_tables, working_copy
from tests import row_by_row
from tests.support import (
    to_multiset,
    ids,
    recorded_plans,
    read_stored_rows,
    write_tables,
)


def test_grows_all_tables_despite_existing_violations(
    spark, awkward_dir, tmp_path, target
):
    result_df = grow_database(spark, awkward_dir, followers=(30, 60), target=target)
    summary = {row.table_name: row for row in result_df.collect()}
    before = {name: read_stored_rows(awkward_dir, name) for name in TABLES}
    after = {name: read_tables(spark, target)[name].collect() for name in TABLES}
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] + ["bigint"] * 5
    assert to_multiset(
        row_by_row.audit(write_tables(tmp_path / "grown", **after))
    ) == to_multiset(row_by_row.audit(awkward_dir))

    requested_counts = {name: (len(rows) + 1) // 2 for name, rows in before.items()}
    requested_counts["channels"] = len(
        {row.user_id for row in after["users"]}
        - {row.user_id for row in before["channels"]}
    )
    requested_counts["chats"] = len(
        {row.channel_id for row in after["channels"]}
        - {row.channel_id for row in before["chats"]}
    )
    for name, table in TABLES.items():
        added_ids = sorted(
            row[0]
            for row in (to_multiset(after[name]) - to_multiset(before[name])).elements()
        )
        first_new_id = ids(awkward_dir, name)[-1] + 1 if table.serial_key else None
        assert summary[name][1:] == (
            len(before[name]),
            requested_counts[name],
            len(added_ids),
            first_new_id,
            0,
        )
        assert len(after[name]) == len(before[name]) + len(added_ids)
        assert (
            0
            <= len(added_ids) - requested_counts[name]
            < (60 if name == "subscriptions" else 1)
        )
        assert first_new_id is None or added_ids == list(
            range(first_new_id, first_new_id + len(added_ids))
        )

    user_ids = {row.user_id for row in after["users"]}
    existing_pairs = {row[1:3] for row in before["subscriptions"]}
    new_pairs = [
        row[1:3]
        for row in after["subscriptions"]
        if row.subscription_id >= summary["subscriptions"].first_new_id
    ]
    new_follower_counts = Counter(channel for _, channel in new_pairs)
    assert (
        len(set(new_pairs) - existing_pairs) == len(new_pairs)
        and sorted(new_follower_counts)
        == ids(awkward_dir, "channels")[: len(new_follower_counts)]
    )
    assert all(
        min(30, sum((user, channel) not in existing_pairs for user in user_ids))
        <= new_follower_counts[channel]
        <= 60
        for channel in new_follower_counts
    )


def test_grows_only_selected_junction_table_as_cross_product(spark, small_dir, target):
    summary = grow_database(
        spark, small_dir, tables=["stream_games"], grid=(5, 4), target=target
    ).collect()
    added_rows = to_multiset(read_tables(spark, target)["stream_games"]) - to_multiset(
        read_stored_rows(small_dir, "stream_games")
    )
    assert [row[2:4] for row in summary if row.rows_added] == [
        (len(added_rows), len(added_rows))
    ]
    assert (
        len({row[0] for row in added_rows}),
        len({row[1] for row in added_rows}),
    ) == (5, 4)


def test_new_user_does_not_reuse_existing_login_or_email(spark, tmp_path, target):
    next_user = RealisticBuilder(spark, SEED, AS_OF, {"users": 2}).users(1).first()
    grow_database(
        spark,
        write_tables(tmp_path, users=[(1, *next_user[1:])]),
        tables=["users"],
        target=target,
    )
    users = read_tables(spark, target)["users"].collect()
    assert (
        len({user.login for user in users}) == len({user.email for user in users}) == 2
    )


def test_empty_tables_stay_empty(spark, empty_dir):
    assert to_multiset(grow_database(spark, empty_dir)) == to_multiset(
        (name, 0, 0, 0, None, 0) for name in TABLES
    )


@pytest.mark.parametrize(
    "options",
    [
        {"sizes": {"games": -1}},
        {"tables": ["games"], "sizes": {"users": 1}},
        {"tables": ["games", "chats"], "sizes": {"chats": 1_000}},
        {"tables": ["stream_games"], "grid": (1, 1_000)},
        {"tables": ["stream_games"], "sizes": {"stream_games": 91 * 12}},
    ],
)
def test_infeasible_sizes_fail_without_publishing(spark, awkward_dir, target, options):
    initial_version = working_copy(spark, awkward_dir, target).version
    with pytest.raises(ValueError):
        grow_database(spark, awkward_dir, target=target, **options)
    assert Database(spark, target).version == initial_version


def test_new_constraint_violations_fail_without_publishing(
    spark, awkward_dir, target, monkeypatch
):
    monkeypatch.setattr(
        RealisticBuilder,
        "games",
        lambda *_: spark.sql("SELECT 4 AS game_id, 'again' AS game_name"),
    )
    with pytest.raises(LoadRejectedError, match="games break primary_key"):
        grow_database(spark, awkward_dir, tables=["games"], target=target)
    assert to_multiset(read_tables(spark, target)["games"]) == to_multiset(
        read_stored_rows(awkward_dir, "games")
    )


def test_keys_and_pairs_above_threshold_are_not_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with recorded_plans(spark) as plans:
        grow_database(
            spark,
            awkward_dir,
            tables=["chats", "subscriptions", "stream_games"],
            followers=(30, 60),
        )
    assert plans and not any("BroadcastHashJoin" in plan for plan in plans)
