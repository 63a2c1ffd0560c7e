"""Seed an entire database with synthetic data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF, SEED
from castline.model import (
    CHANNELS,
    STREAM_GAMES,
    TABLES,
    Table,
    group_tables_by_dependency,
)
from castline.operators.builders import (
    FOLLOWER_RANGE,
    GRID,
    BaseBuilder,
    SeriesBuilder,
    RealisticBuilder,
)
from castline.operators.constraints import violations
from castline.operators.inserts import get_key_ranges, get_row_counts
from castline.operators.sampling import KeyPool
from castline.plans.loading.tables import drop_tables
from castline.plans.seeding.samples import key_pools
from castline.session import run_concurrently
from castline.sources.database import Transaction, Database, read_tables
from castline.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

AUDIT_TABLE = "seed_audit"

# A profile's generators for `subscriptions` and `stream_games`. Each takes the key pools of the two parent tables.
PairGenerators = Mapping[str, Callable[[KeyPool, KeyPool], DataFrame]]


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. Every user gets a channel and every channel gets a chat."""

    users: int
    games: int
    streams: int
    messages: int
    subscriptions: int
    stream_games: int = 0


# Default row counts for the full-size dataset of each profile.
FULL_SERIES_SIZES = Sizes(
    users=1_000_000,
    games=1_000,
    streams=100_000,
    messages=1_000_000,
    subscriptions=500_000,
)
FULL_VARIED_SIZES = Sizes(
    users=200_000,
    games=100_000,
    streams=100_000,
    messages=200_000,
    subscriptions=500_000,
    stream_games=100_000,
)


class LoadRejectedError(ValueError):
    """Raised when a load would violate constraints. None of its rows are committed."""

    def __init__(self, violation_counts: Mapping[tuple[str, str], int]):
        self.broken = dict(violation_counts)
        reasons = (
            f"{count} rows of {table} break {rule}"
            for (table, rule), count in sorted(violation_counts.items())
        )
        super().__init__("; ".join(reasons))


def _append_generated_rows(
    transaction: Transaction,
    builder: BaseBuilder,
    sizes: Sizes,
    table_group: list[Table],
    pair_generators: PairGenerators,
) -> None:
    """Append generated rows to each table in `table_group`, drawing foreign keys from both existing and new parents."""
    tables = transaction.tables
    parent_names = sorted(
        {fk.parent for table in table_group for fk in table.foreign_keys}
    )
    pools = dict(zip(parent_names, key_pools(tables, *parent_names), strict=True))

    def generate_stream_games() -> DataFrame:
        # Skip rows whose primary key already exists. Serial keys are always new, so only this table can conflict.
        generated_df = pair_generators["stream_games"](pools["streams"], pools["games"])
        stored_df = tables.or_empty(STREAM_GAMES.name, STREAM_GAMES.schema)
        return generated_df.join(stored_df, list(STREAM_GAMES.key), "left_anti")

    generators = {
        "users": lambda: builder.users(sizes.users),
        "channels": lambda: builder.channels(pools["users"], tables.get("channels")),
        "chats": lambda: builder.chats(pools["channels"]),
        "games": lambda: builder.games(sizes.games),
        "streams": lambda: builder.streams(sizes.streams, pools["channels"]),
        "messages": lambda: builder.messages(
            sizes.messages, pools["chats"], pools["users"]
        ),
        "subscriptions": lambda: pair_generators["subscriptions"](
            pools["users"], pools["channels"]
        ),
        "stream_games": generate_stream_games,
    }
    run_concurrently(
        transaction.spark,
        lambda table: transaction.append(table.name, generators[table.name]()),
        table_group,
    )


def _check_sizes(
    sizes: Sizes,
    min_followers: int,
    num_users: int,
    num_channels: int,
    num_streams: int,
    num_games: int,
) -> None:
    """Raise `ValueError` if the realistic profile cannot generate `sizes` from the given parent row counts."""
    if min(asdict(sizes).values()) < 0:
        raise ValueError("A size cannot be negative.")
    if num_users < min_followers:
        raise ValueError(
            f"A channel gets at least {min_followers} followers, but there are {num_users} users."
        )
    if sizes.subscriptions > num_users * num_channels:
        raise ValueError(
            f"{num_users} users and {num_channels} channels allow no {sizes.subscriptions} subscriptions."
        )
    if sizes.stream_games > num_streams * num_games:
        raise ValueError(
            f"{num_streams} broadcasts and {num_games} games allow no {sizes.stream_games} links."
        )


def _validate_tables(transaction: Transaction, tables: Iterable[Table]) -> None:
    """Validate staged tables against all constraints, appending the results to `seed_audit` in the same transaction."""
    raise_on_violations(
        transaction.append(
            AUDIT_TABLE,
            violations(transaction.tables, [table.name for table in tables]),
        )
    )


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise `LoadRejectedError` if `violations_df` is not empty."""
    if not violations_df.isEmpty():
        violation_counts = (
            violations_df.groupBy("table_name", "rule").agg(F.sum("n_rows")).collect()
        )
        raise LoadRejectedError(
            {(table, rule): count for table, rule, count in violation_counts}
        )


def seed_series(
    database: Database,
    sizes: Sizes = FULL_SERIES_SIZES,
    seed: int = SEED,
    as_of: date = AS_OF,
    grid: Sequence[int] = GRID,
) -> Snapshot:
    """Overwrite all eight tables with sequentially numbered rows. This operation is idempotent."""
    if sizes.stream_games:
        raise ValueError(
            "Numbered links have no size of their own. Give the sides of their grid instead."
        )
    transaction = database.change()
    drop_tables(transaction)
    builder = SeriesBuilder(database.spark, seed, as_of)
    pair_generators = {
        "subscriptions": partial(builder.subscriptions, sizes.subscriptions),
        "stream_games": partial(builder.link_grid, grid=grid),
    }
    for table_group in group_tables_by_dependency():
        _append_generated_rows(
            transaction, builder, sizes, table_group, pair_generators
        )
    _validate_tables(transaction, TABLES.values())
    return transaction.commit()


def seed_varied(
    database: Database,
    sizes: Sizes = FULL_VARIED_SIZES,
    seed: int = SEED,
    as_of: date = AS_OF,
    followers: Sequence[int] = FOLLOWER_RANGE,
) -> Snapshot:
    """Atomically append realistic rows to all eight tables, or raise `LoadRejectedError` and commit nothing.

    The load is rejected if any user already owns a channel, so channels are validated before the large tables are
    generated in order to fail fast.
    """
    existing_tables = [name for name in TABLES if name in database.tables]
    table_stats = (
        get_key_ranges(database.tables, existing_tables)
        .filter("row_count > 0")
        .collect()
        if existing_tables
        else []
    )
    row_counts = dict.fromkeys(TABLES, 0) | {
        stats.table_name: stats.row_count for stats in table_stats
    }
    num_users = row_counts["users"] + sizes.users
    num_streams = row_counts["streams"] + sizes.streams
    num_games = row_counts["games"] + sizes.games
    _check_sizes(
        sizes,
        followers[0],
        num_users,
        row_counts["channels"] + num_users,
        num_streams,
        num_games,
    )

    builder = RealisticBuilder(
        database.spark,
        seed,
        as_of,
        {stats.table_name: stats.next_key for stats in table_stats},
    )
    pair_generators = {
        "subscriptions": partial(
            builder.subscriptions, sizes.subscriptions, followers=followers
        ),
        "stream_games": partial(builder.stream_games, sizes.stream_games),
    }
    transaction = database.change()
    for table_group in group_tables_by_dependency():
        _append_generated_rows(
            transaction, builder, sizes, table_group, pair_generators
        )
        if CHANNELS in table_group and row_counts["channels"]:
            _validate_tables(transaction, [CHANNELS])
    _validate_tables(transaction, TABLES.values())
    return transaction.commit()


def _resolve_sizes(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    overrides: Mapping[str, int] | None,
) -> Sizes:
    """Build `Sizes` from `overrides`, defaulting to the stored row count for the rest of `table_names`."""
    overrides = dict(overrides or {})
    missing = [name for name in table_names if name not in overrides]
    return Sizes(
        **overrides
        | (get_row_counts(read_tables(spark, data_dir), missing) if missing else {})
    )


def _summarise_tables(tables: Snapshot) -> DataFrame:
    violation_counts_df = (
        tables[AUDIT_TABLE]
        .groupBy("table_name")
        .agg(F.expr("sum(n_rows) AS violations"))
    )
    return (
        get_key_ranges(tables)
        .join(violation_counts_df, "table_name", "left")
        .fillna(0, ["violations"])
    )


def seed_series_database(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: dict[str, int] | None = None,
    grid: Sequence[int] = GRID,
    seed: int = SEED,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Seed a database with sequentially numbered rows and audit it.

    Row counts match the stored database unless overridden in `sizes`. `grid` gives the number of streams and games
    whose Cartesian product forms `stream_games`.
    """
    target_sizes = _resolve_sizes(
        spark,
        data_dir,
        ["users", "games", "streams", "messages", "subscriptions"],
        sizes,
    )
    snapshot = seed_series(Database(spark, target), target_sizes, seed, as_of, grid)
    return _summarise_tables(snapshot).select(
        "table_name", "row_count", "min_id", "max_id", "violations"
    )


def seed_varied_database(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: dict[str, int] | None = None,
    followers: Sequence[int] = FOLLOWER_RANGE,
    seed: int = SEED,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Seed a database with realistic rows, audit it, and demonstrate that a second load is rejected atomically.

    The second load uses `seed + 1`. It would give every existing user a second channel, violating a unique constraint.
    """
    target_sizes = _resolve_sizes(
        spark, data_dir, list(asdict(FULL_VARIED_SIZES)), sizes
    )
    database = Database(spark, target)
    snapshot = seed_varied(database, target_sizes, seed, as_of, followers)
    try:
        seed_varied(database, target_sizes, seed + 1, as_of, followers)
    except LoadRejectedError as error:
        log.warning("The second load was refused: %s", error)

    target_rows_sql = ", ".join(
        f"'{name}', {asdict(target_sizes).get(name, target_sizes.users)}L"
        for name in TABLES
    )
    final_counts_df = get_key_ranges(read_tables(spark, database.root)).selectExpr(
        "table_name", "row_count AS final_rows"
    )
    return (
        _summarise_tables(snapshot)
        .join(final_counts_df, "table_name")
        .selectExpr(
            "table_name",
            f"map({target_rows_sql})[table_name] AS target_rows",
            "row_count",
            "min_id",
            "violations",
            "final_rows - row_count AS rerun_added",
        )
    )
