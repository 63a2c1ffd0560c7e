"""Tests for synthetic table generation and database seeding."""

import re
from collections import Counter
from datetime import timedelta
from hashlib import md5
from statistics import correlation

import pytest

from castline.defaults import AS_OF
from castline.model import SCHEMAS, TABLES
from castline.operators.builders import GENRES, RealisticBuilder
from castline.operators.sampling import KeyPool
from castline.plans.seeding import samples, stand_ins
from castline.plans.seeding.databases import (
    LoadRejectedError,
    Sizes,
    seed_series_database,
    seed_varied,
    seed_varied_database,
)
from castline.sources.database import Database, read_tables, working_copy
from tests.support import (
    assert_uniform_over,
    assert_proportion,
    at,
    to_multiset,
    ids,
    settings,
    read_stored_rows,
    write_tables,
)

NOW, NEW_YEAR = at("2024-08-31"), at("2024-01-01")
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)


def build(spark, data_dir, name, may_be_null=None):
    """Build a table, validate its schema, nullability and serial keys, and return its series and varied rows."""
    table = TABLES[name]
    result = getattr(stand_ins, f"build_{name}")(spark, data_dir)
    assert result.dtypes == [
        ("profile", "string"),
        *((field.name, field.type) for field in table.fields),
    ]
    rows = result.orderBy(*table.key).collect()
    assert all(
        row[column] is not None
        for column in table.columns
        if column != may_be_null
        for row in rows
    )
    profiles = [
        [row for row in rows if row.profile == profile]
        for profile in ("series", "varied")
    ]
    for rows in profiles:
        if table.serial_key:
            assert [row[table.serial_key] for row in rows] == list(
                range(1, len(rows) + 1)
            )
    return profiles


def assert_whole_units_ago(times, unit, max_units):
    assert_uniform_over([(NOW - time) / unit for time in times], range(max_units + 1))


def assert_this_year(times):
    assert NEW_YEAR <= min(times) and max(times) <= NOW
    assert_proportion(
        sum(time < NEW_YEAR + (NOW - NEW_YEAR) / 3 for time in times), len(times), 1 / 3
    )


def assert_periods(series, varied, start_col, end_col):
    assert_whole_units_ago([row[start_col] for row in series], DAY, 365)
    assert_whole_units_ago([row[end_col] for row in series if row[end_col]], DAY, 180)
    assert_proportion(sum(row[end_col] is None for row in series), len(series), 0.5)
    assert_this_year([row[start_col] for row in varied])
    assert_uniform_over(
        [(row[end_col] - row[start_col]) / HOUR for row in varied], range(1, 9)
    )


def test_users(spark, sample_dir):
    series, varied = build(spark, sample_dir, "users")
    assert len(series) == len(varied) == len(ids(sample_dir, "users"))
    assert series[6][2:6] == (
        "user_7",
        "user7@example.com",
        "login_7",
        md5(b"password7").hexdigest(),
    )
    assert_whole_units_ago([row.registration_date for row in series], DAY, 365)
    assert (
        len({row.email for row in varied})
        == len({row.login for row in varied})
        == len(varied)
    )
    assert all(
        re.fullmatch(r"[^@]+@example\.(com|net|org)", row.email) for row in varied
    )
    assert_this_year([row.registration_date for row in varied])


def test_channels(spark, sample_dir):
    series, varied = build(spark, sample_dir, "channels")
    user_ids = ids(sample_dir, "users")
    assert (
        [row.user_id for row in series]
        == sorted(row.user_id for row in varied)
        == user_ids
    )
    assert series[1][2:4] == ("Channel_2", "Description for Channel 2")
    assert (
        abs(correlation(user_ids, [row.user_id for row in varied], method="ranked"))
        < 5 / len(user_ids) ** 0.5
    )
    assert len({row.channel_name for row in varied}) == len(user_ids)


def test_generated_channel_names_do_not_collide_with_existing_names(spark):
    builder = RealisticBuilder(spark, 1, AS_OF)
    users = KeyPool.consecutive(spark, "user_id", 300)
    first = builder.channels(users)
    assert (
        first.union(builder.channels(users, existing=first))
        .select("channel_name")
        .distinct()
        .count()
        == 600
    )


def test_chats(spark, sample_dir):
    profiles = build(spark, sample_dir, "chats")
    for rows, prefix in zip(
        profiles, ("Chat rules for channel", "Rules for channel"), strict=True
    ):
        assert sorted(row.channel_id for row in rows) == ids(sample_dir, "channels")
        assert all(row.chat_rules == f"{prefix} {row.channel_id}" for row in rows)
        assert_proportion(sum(row.is_private for row in rows), len(rows), 0.5)


def test_games(spark, sample_dir):
    series, varied = build(spark, sample_dir, "games")
    assert [row[2:] for row in series[3:6]] == [
        ("Game_4", "Strategy"),
        ("Game_5", "Action"),
        ("Game_6", "Adventure"),
    ]
    assert all(re.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+", row.game_name) for row in varied)
    assert_uniform_over([row.genre for row in varied], GENRES)


def test_streams(spark, sample_dir):
    series, varied = build(spark, sample_dir, "streams", may_be_null="end_datetime")
    assert series[0].stream_title == "Stream Title 1"
    assert_periods(series, varied, "start_datetime", "end_datetime")
    for rows, max_viewers in ((series, 1_000), (varied, 10_000)):
        assert len(rows) == len(ids(sample_dir, "streams"))
        assert_uniform_over(
            [row.channel_id for row in rows], ids(sample_dir, "channels")
        )
        assert_uniform_over([row.viewers for row in rows], range(max_viewers + 1))
        assert_uniform_over([row.status for row in rows], ["Active", "Completed"])


def test_messages(spark, small_dir):
    series, varied = build(spark, small_dir, "messages")
    assert series[2].message_text == "Sample message text 3"
    assert all(
        re.fullmatch(r"[A-Z][a-z]+( [a-z]+){2,8}\.", row.message_text) for row in varied
    )
    assert_whole_units_ago([row.timestamp for row in series], MINUTE, 525_600)
    assert_this_year([row.timestamp for row in varied])
    for rows in (series, varied):
        assert len(rows) == len(ids(small_dir, "messages"))
        assert_uniform_over([row.chat_id for row in rows], ids(small_dir, "chats"))
        assert_uniform_over([row.user_id for row in rows], ids(small_dir, "users"))


def test_subscriptions(spark, sample_dir):
    series, varied = build(spark, sample_dir, "subscriptions")
    channel_ids = ids(sample_dir, "channels")
    target_count = len(ids(sample_dir, "subscriptions"))
    assert len(series) == target_count
    assert_uniform_over([row.channel_id for row in series], channel_ids)
    assert_whole_units_ago([row.subscription_date for row in series], DAY, 365)

    used_ids, counts = zip(
        *sorted(Counter(row.channel_id for row in varied).items()), strict=True
    )
    assert list(used_ids) == channel_ids[: len(used_ids)] and sum(
        counts[:-1]
    ) < target_count <= sum(counts)
    assert len({(row.user_id, row.channel_id) for row in varied}) == len(varied)
    assert_this_year([row.subscription_date for row in varied])
    for rows in (series, varied):
        assert_uniform_over([row.user_id for row in rows], ids(sample_dir, "users"))
        states = [
            (status, level)
            for status in ("Active", "Inactive")
            for level in ("Follower", "Subscriber")
        ]
        assert_uniform_over([row[-2:] for row in rows], states)


def test_subscriptions_fall_back_to_unused_pairs_when_channels_are_exhausted(spark):
    users = KeyPool.consecutive(spark, "user_id", 100)
    channels = KeyPool.consecutive(spark, "channel_id", 6)
    rows = (
        RealisticBuilder(spark, 1, AS_OF).subscriptions(595, users, channels).collect()
    )
    assert sorted(row.subscription_id for row in rows) == list(range(1, 596))
    assert len({(row.user_id, row.channel_id) for row in rows}) == 595


def test_stream_games(spark, sample_dir):
    series, varied = build(spark, sample_dir, "stream_games", may_be_null="ended_at")
    assert (
        len({row.stream_id for row in series}),
        len({row.game_id for row in series}),
    ) == (1_000, 100)
    assert_periods(series, varied, "started_at", "ended_at")
    for rows, size in (
        (series, 100_000),
        (varied, len(read_stored_rows(sample_dir, "stream_games"))),
    ):
        assert len(rows) == len({row[1:3] for row in rows}) == size
        assert_uniform_over({row.stream_id for row in rows}, ids(sample_dir, "streams"))
        assert_uniform_over({row.game_id for row in rows}, ids(sample_dir, "games"))


@pytest.mark.parametrize("name", ["users", "games", "streams", "messages"])
def test_count_overrides_stored_row_count(spark, small_dir, name):
    result = getattr(stand_ins, f"build_{name}")(spark, small_dir, count=7)
    assert to_multiset(result.groupBy("profile").count()) == to_multiset(
        [("series", 7), ("varied", 7)]
    )


def test_follower_range_and_grid_are_configurable(spark, small_dir):
    varied = stand_ins.build_subscriptions(
        spark, small_dir, count=60, followers=(3, 4)
    ).filter("profile = 'varied'")
    assert {
        followers for _, followers in varied.groupBy("channel_id").count().collect()
    } == {3, 4}
    stream_games = stand_ins.build_stream_games(
        spark, small_dir, count=5, grid=(4, 3)
    ).collect()
    grid = [row for row in stream_games if row.profile == "series"]
    assert (
        len(stream_games),
        len({row.stream_id for row in grid}),
        len({row.game_id for row in grid}),
    ) == (17, 4, 3)
    with pytest.raises(ValueError, match="grid"):
        seed_series_database(spark, small_dir, sizes={"stream_games": 5})


@pytest.mark.parametrize("name", ["channels", "messages", "stream_games"])
def test_empty_input_generates_no_rows(spark, empty_dir, name):
    assert build(spark, empty_dir, name) == [[], []]


@pytest.fixture(scope="module")
def reversed_dir(small_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reversed"),
        **{name: read_stored_rows(small_dir, name)[::-1] for name in SCHEMAS},
    )


@pytest.mark.parametrize(
    "job",
    [
        samples.sample_exact,
        samples.shuffle_rows,
        samples.assign_random_parent,
        samples.sample_unique_pairs,
        stand_ins.build_subscriptions,
    ],
)
def test_output_depends_on_seed_not_input_order_or_partitioning(
    spark, small_dir, reversed_dir, job
):
    baseline = to_multiset(job(spark, small_dir))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(job(spark, reversed_dir)) == baseline
    assert to_multiset(job(spark, small_dir, seed=7)) != baseline


def test_series_seeding_satisfies_constraints_and_is_idempotent(
    spark, small_dir, target
):
    sizes = {name: len(read_stored_rows(small_dir, name)) for name in TABLES}
    sizes |= {"channels": sizes["users"], "chats": sizes["users"]}
    expected = [
        (name, size, 1, size, 0)
        for name, size in sizes.items()
        if name != "stream_games"
    ]
    expected.append(("stream_games", sizes["streams"] * 100, None, None, 0))
    assert to_multiset(
        seed_series_database(spark, small_dir, target=target)
    ) == to_multiset(expected)

    first = read_tables(spark, target)
    seed_series_database(spark, small_dir, target=target)
    second = read_tables(spark, target)
    assert all(to_multiset(first[name]) == to_multiset(second[name]) for name in TABLES)


def test_varied_seeding_satisfies_constraints_and_rejects_second_load(
    spark, small_dir, caplog
):
    sizes = {name: len(read_stored_rows(small_dir, name)) for name in TABLES}
    sizes |= {"channels": sizes["users"], "chats": sizes["users"]}
    summary = seed_varied_database(spark, small_dir).collect()
    assert {row.table_name: row.target_rows for row in summary} == sizes
    for row in summary:
        assert (
            0
            <= row.row_count - row.target_rows
            < (sizes["users"] if row.table_name == "subscriptions" else 1)
        )
        assert row[3:] == (None if row.table_name == "stream_games" else 1, 0, 0)
    assert "channels break unique:user_id" in caplog.text


def test_varied_seeding_references_existing_parent_rows(spark, small_dir, target):
    database = working_copy(spark, small_dir, target, ["users", "games"])
    existing_user_ids = ids(small_dir, "users")
    tables = seed_varied(
        database,
        Sizes(
            users=2, games=1, streams=5, messages=9, subscriptions=1, stream_games=20
        ),
    )
    owner_ids = sorted(row.user_id for row in tables["channels"].collect())
    assert owner_ids == [
        *existing_user_ids,
        existing_user_ids[-1] + 1,
        existing_user_ids[-1] + 2,
    ]

    with pytest.raises(LoadRejectedError) as exc_info:
        seed_varied(
            database, Sizes(users=1, games=1, streams=1, messages=1, subscriptions=1)
        )
    assert list(exc_info.value.broken) == [("channels", "unique:user_id")]
    assert Database(spark, target).tables.files == tables.files


@pytest.mark.parametrize(
    "sizes",
    [
        Sizes(49, 1, 1, 1, 1, 1),
        Sizes(50, 1, 1, 1, 2_501, 1),
        Sizes(50, 2, 2, 1, 1, 5),
        Sizes(50, 1, 1, -1, 1, 1),
    ],
)
def test_infeasible_sizes_are_rejected_before_any_write(spark, tmp_path, sizes):
    with pytest.raises(ValueError):
        seed_varied(Database(spark, str(tmp_path)), sizes)
    assert not list(tmp_path.iterdir())
