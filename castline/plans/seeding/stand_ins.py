"""Generate individual synthetic tables in both profiles, with foreign keys referencing stored parent rows.

Each profile generates `count` rows, defaulting to the stored table's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from castline.defaults import AS_OF, SEED
from castline.operators.builders import (
    FOLLOWER_RANGE,
    GRID,
    BaseBuilder,
    SeriesBuilder,
    RealisticBuilder,
)
from castline.operators.combining import union_all
from castline.plans.seeding.samples import key_pools
from castline.sources.database import read_tables
from castline.sources.snapshots import Snapshot

RowGenerator = Callable[[BaseBuilder], DataFrame]


def _build_both_profiles(
    spark: SparkSession,
    seed: int,
    as_of: date,
    build: RowGenerator,
    varied: RowGenerator | None = None,
) -> DataFrame:
    generators = {SeriesBuilder: build, RealisticBuilder: varied or build}
    return union_all(
        generate(builder_cls(spark, seed, as_of)).selectExpr(
            f"'{builder_cls.profile}' AS profile", "*"
        )
        for builder_cls, generate in generators.items()
    )


def _size(tables: Snapshot, table_name: str, count: int | None) -> int:
    return tables[table_name].count() if count is None else count


def build_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic users with unique emails and logins."""
    count = _size(read_tables(spark, data_dir), "users", count)
    return _build_both_profiles(
        spark, seed, as_of, lambda builder: builder.users(count)
    )


def build_channels(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate one synthetic channel with a unique name for each stored user."""
    tables = read_tables(spark, data_dir)
    (user_keys,) = key_pools(tables, "users")
    return _build_both_profiles(
        spark,
        seed,
        as_of,
        lambda builder: builder.channels(user_keys, tables["channels"]),
    )


def build_chats(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate one synthetic chat for each stored channel."""
    (channel_keys,) = key_pools(read_tables(spark, data_dir), "channels")
    return _build_both_profiles(
        spark, seed, as_of, lambda builder: builder.chats(channel_keys)
    )


def build_games(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate a synthetic catalogue of games across five genres."""
    count = _size(read_tables(spark, data_dir), "games", count)
    return _build_both_profiles(
        spark, seed, as_of, lambda builder: builder.games(count)
    )


def build_streams(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic streams, each assigned to a random stored channel."""
    tables = read_tables(spark, data_dir)
    count, parent_keys = _size(tables, "streams", count), key_pools(tables, "channels")
    return _build_both_profiles(
        spark, seed, as_of, lambda builder: builder.streams(count, *parent_keys)
    )


def build_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic messages, each assigned to a random stored user and chat."""
    tables = read_tables(spark, data_dir)
    count, parent_keys = _size(tables, "messages", count), key_pools(
        tables, "chats", "users"
    )
    return _build_both_profiles(
        spark, seed, as_of, lambda builder: builder.messages(count, *parent_keys)
    )


def build_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    followers: Sequence[int] = FOLLOWER_RANGE,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic subscriptions for stored users.

    The series profile distributes them uniformly, while the realistic profile skews them towards a few channels.
    `followers` gives the minimum and maximum follower count for each of those channels.
    """
    tables = read_tables(spark, data_dir)
    count, parent_keys = _size(tables, "subscriptions", count), key_pools(
        tables, "users", "channels"
    )
    return _build_both_profiles(
        spark,
        seed,
        as_of,
        lambda series_builder: series_builder.subscriptions(count, *parent_keys),
        lambda realistic_builder: realistic_builder.subscriptions(
            count, *parent_keys, followers
        ),
    )


def build_stream_games(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    grid: Sequence[int] = GRID,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic `stream_games` rows linking stored streams and games.

    The series profile builds a streams-by-games grid of size `grid`; the realistic profile samples `count` pairs.
    """
    tables = read_tables(spark, data_dir)
    count, parent_keys = _size(tables, "stream_games", count), key_pools(
        tables, "streams", "games"
    )
    return _build_both_profiles(
        spark,
        seed,
        as_of,
        lambda series_builder: series_builder.link_grid(*parent_keys, grid),
        lambda realistic_builder: realistic_builder.stream_games(count, *parent_keys),
    )
