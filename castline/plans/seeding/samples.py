"""Random sampling and pairing of stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castline.defaults import SEED
from castline.functions.draws import RandomSampler
from castline.model import TABLES
from castline.operators.builders import FOLLOWER_RANGE, GRID
from castline.operators.combining import union_all
from castline.operators.sampling import (
    KeyPool,
    exact_sample,
    assign_random_members,
    with_random_rank,
    unique_pairs,
    with_random_parent,
)
from castline.session import run_concurrently
from castline.sources.database import read_tables
from castline.sources.snapshots import Snapshot


def key_pools(tables: Snapshot, *table_names: str) -> list[KeyPool]:
    """Build a pool of primary keys to sample from for each of the given tables."""
    return run_concurrently(
        tables.spark,
        lambda name: KeyPool.of(tables[name], TABLES[name].serial_key),
        table_names,
    )


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    streams: int = GRID[0],
    games: int = GRID[1],
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly the requested number of stream and game ids, or all ids if a table has fewer rows."""
    tables = read_tables(spark, data_dir)

    def sample_ids(name: str, size: int) -> DataFrame:
        ids_df = tables[name].selectExpr(
            f"'{name}' AS table_name", f"{TABLES[name].serial_key} AS row_id"
        )
        return exact_sample(
            ids_df, "row_id", size, RandomSampler(seed, f"sample/{name}")
        )

    return union_all([sample_ids("streams", streams), sample_ids("games", games)])


def shuffle_rows(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Return each user's position in a random permutation."""
    return with_random_rank(
        read_tables(spark, data_dir)["users"].select("user_id"),
        "user_id",
        RandomSampler(seed, "shuffle"),
    )


def assign_random_parent(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each message a random existing chat and author, independent of its current ones."""
    tables = read_tables(spark, data_dir)
    messages_df = tables["messages"].select("message_id")
    for parent_keys in key_pools(tables, "chats", "users"):
        messages_df = with_random_parent(
            messages_df, "message_id", parent_keys, RandomSampler(seed, "parent")
        )
    return messages_df


def sample_unique_pairs(
    spark: SparkSession, data_dir: str, *, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample distinct user-channel pairs that have no existing subscription.

    `count` defaults to the number of subscriptions. Raises an error if too few pairs are available.
    """
    tables = read_tables(spark, data_dir)
    subscriptions_df = tables["subscriptions"]
    user_keys, channel_keys = key_pools(tables, "users", "channels")
    count = subscriptions_df.count() if count is None else count
    return unique_pairs(
        user_keys,
        channel_keys,
        count,
        RandomSampler(seed, "pairs"),
        taken=subscriptions_df,
    ).drop("pair_no")


def fan_out_with_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int | None = None,
    fewest: int = FOLLOWER_RANGE[0],
    most: int = FOLLOWER_RANGE[1],
    seed: int = SEED,
) -> DataFrame:
    """Assign distinct random followers to one channel at a time until the total reaches `budget`.

    `budget` defaults to the number of subscriptions. Raises an error if the user count is below `fewest`.
    """
    tables = read_tables(spark, data_dir)
    channel_keys, user_keys = key_pools(tables, "channels", "users")
    budget = tables["subscriptions"].count() if budget is None else budget
    pairs_df, _ = assign_random_members(
        channel_keys, user_keys, fewest, most, budget, RandomSampler(seed, "fan out")
    )
    return pairs_df.drop("pair_no")
