"""Append synthetic rows to an already populated database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from castline.defaults import AS_OF, SEED
from castline.model import STREAM_GAMES, TABLES, Table, group_tables_by_dependency
from castline.operators.builders import FOLLOWER_RANGE, RealisticBuilder
from castline.operators.combining import union_all
from castline.operators.constraints import find_added_violations
from castline.operators.inserts import conform_to_schema, get_key_ranges
from castline.operators.sampling import KeyPool
from castline.operators.skew import force_sort_merge_join
from castline.operators.uniqueness import make_columns_unique
from castline.plans.loading.signups import ACCOUNT_SUFFIX_FORMATS
from castline.plans.seeding.databases import raise_on_violations
from castline.plans.seeding.samples import key_pools
from castline.session import run_concurrently
from castline.sources.database import working_copy
from castline.sources.scratch import materialize, materialize_counted
from castline.sources.snapshots import Snapshot

# Tables that get one new row for each parent that has no child row yet.
_ONE_TO_ONE_TABLES = ("channels", "chats")


@dataclass(frozen=True)
class _GrowthPlan:
    """Settings for generating new rows. Without a size, `_ONE_TO_ONE_TABLES` get one row per unmatched parent."""

    builder: RealisticBuilder
    sizes: Mapping[str, int]
    followers: Sequence[int]
    grid: Sequence[int] | None

    def rows(
        self, table: Table, tables: Snapshot, pools: Mapping[str, KeyPool]
    ) -> tuple[DataFrame, int]:
        """Return a table's new rows and the requested row count. New parent rows must already be appended."""
        generate = getattr(self.builder, table.name)
        stored_df = tables[table.name]
        count = self.sizes.get(table.name)
        if table.name in _ONE_TO_ONE_TABLES:
            parent_keys = self._childless(table, tables)
            return (
                generate(parent_keys, stored_df)
                if table.name == "channels"
                else generate(parent_keys)
            ), parent_keys.size
        parent_keys = [pools[fk.parent] for fk in table.foreign_keys]
        if table is STREAM_GAMES and self.grid:
            if any(
                dimension > pool.size
                for dimension, pool in zip(self.grid, parent_keys, strict=True)
            ):
                raise ValueError(
                    f"There are too few broadcasts or games for a grid of {self.grid}."
                )
            return materialize_counted(
                self.builder.link_grid(*parent_keys, self.grid).join(
                    force_sort_merge_join(stored_df), list(table.key), "left_anti"
                )
            )
        if not count:
            return stored_df.limit(0), 0
        match table.name:
            case "users":
                return (
                    make_columns_unique(
                        generate(count), ACCOUNT_SUFFIX_FORMATS, "user_id", stored_df
                    ),
                    count,
                )
            case "subscriptions":
                min_followers, max_followers = self.followers
                return (
                    generate(
                        count,
                        *parent_keys,
                        (
                            min(min_followers, max(parent_keys[0].size, 1)),
                            max_followers,
                        ),
                        stored_df,
                    ),
                    count,
                )
            case "stream_games":
                return generate(count, *parent_keys, stored_df), count
            case _:
                return generate(count, *parent_keys), count

    def _childless(self, table: Table, tables: Snapshot) -> KeyPool:
        (fk,) = table.foreign_keys
        unmatched_parents_df = (
            tables[fk.parent]
            .select(fk.name)
            .join(
                force_sort_merge_join(tables[table.name].select(fk.name).distinct()),
                fk.name,
                "left_anti",
            )
        )
        pool = KeyPool.of(materialize(unmatched_parents_df), fk.name)
        count = self.sizes.get(table.name, pool.size)
        if count > pool.size:
            raise ValueError(
                f"{count} {table.name} were asked for, but only {pool.size} {fk.parent} lack one."
            )
        return KeyPool(
            pool.key, count, pool.positions.filter(f"position < {count:d}"), pool.first
        )


def grow_database(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(TABLES),
    sizes: dict[str, int] | None = None,
    followers: Sequence[int] = FOLLOWER_RANGE,
    grid: Sequence[int] | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Append realistic rows to the selected tables of a working copy and report requested and added row counts.

    Each table grows by its entry in `sizes`, or by 50% if it has none. By default, every user without a channel gets
    one, as does every channel without a chat. Subscriptions are generated one channel at a time, each gaining a number
    of followers within the `followers` range, so the total may overshoot by less than the upper bound. If `grid` is
    set, `stream_games` gets the pairs from a streams-by-games grid of that size that do not already exist.

    Serial keys continue without gaps. Sizes that cannot be met raise an error. New rows are validated against all
    constraints and committed atomically across tables. Existing rows are left unchanged, even if they are invalid.
    """
    sizes = sizes or {}
    if unknown_tables := (set(tables) - set(TABLES)) | (set(sizes) - set(tables)):
        raise ValueError(
            f"{', '.join(sorted(unknown_tables))} is not among the tables to grow."
        )
    if grid and (STREAM_GAMES.name in sizes or STREAM_GAMES.name not in tables):
        raise ValueError(
            "A grid takes the place of a size for stream_games, which must be among the tables to grow."
        )
    if (
        min([*sizes.values(), *(grid or ())], default=0) < 0
        or not 1 <= followers[0] <= followers[1]
    ):
        raise ValueError(
            "Sizes cannot be negative, and the followers must be a range of positive numbers."
        )

    database = working_copy(spark, data_dir, target)
    initial_stats = {
        stats.table_name: stats for stats in get_key_ranges(database.tables).collect()
    }
    default_sizes = {
        name: (initial_stats[name].row_count + 1) // 2
        for name in TABLES
        if name not in _ONE_TO_ONE_TABLES
    }
    builder = RealisticBuilder(
        spark,
        seed,
        as_of,
        {name: stats.next_key for name, stats in initial_stats.items()},
    )
    plan = _GrowthPlan(builder, default_sizes | sizes, followers, grid)
    transaction = database.change()

    requested_counts, added_dfs, pools = dict.fromkeys(TABLES, 0), {}, {}

    def append_rows(table: Table) -> None:
        generated_df, requested_counts[table.name] = plan.rows(
            table, staged_snapshot, pools
        )
        added_dfs[table.name] = transaction.append(
            table.name, conform_to_schema(generated_df, table)
        )

    for table_group in group_tables_by_dependency():
        selected_tables, staged_snapshot = [
            table for table in table_group if table.name in tables
        ], transaction.tables
        parent_names = {
            fk.parent
            for table in selected_tables
            if table.name not in _ONE_TO_ONE_TABLES
            for fk in table.foreign_keys
        }
        parents_to_load = sorted(parent_names - set(pools))
        pools |= zip(
            parents_to_load, key_pools(staged_snapshot, *parents_to_load), strict=True
        )
        run_concurrently(spark, append_rows, selected_tables)
    violations_df, violation_count = materialize_counted(
        find_added_violations(transaction.tables, added_dfs)
    )
    raise_on_violations(violations_df)
    committed_snapshot = transaction.commit()

    return union_all(
        added_dfs.get(name, committed_snapshot[name].limit(0)).selectExpr(
            f"'{name}' AS table_name",
            f"{initial_stats[name].row_count}L AS rows_before",
            f"{requested_counts[name]}L AS rows_asked",
            "count(*) AS rows_added",
            f"min({table.serial_key or 'bigint(NULL)'}) AS first_new_id",
            f"{violation_count}L AS bad_rows",
        )
        for name, table in TABLES.items()
    )
