"""Synthetic data for the eight tables, at any scale, for load tests and demos.

`SeriesBuilder` generates easily recognised numbered rows; `RealisticBuilder` generates realistic ones. Rows are derived
from `spark.range` with column expressions. Assigning foreign keys needs no shuffle when parent keys are contiguous.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castline import model
from castline.functions import filler
from castline.functions.draws import RandomSampler
from castline.functions.times import start_of_day
from castline.model import Table
from castline.operators.inserts import conform_to_schema
from castline.operators.sampling import (
    KeyPool,
    exact_sample,
    assign_random_members,
    permute,
    unique_pairs,
    with_random_parent,
)
from castline.operators.uniqueness import make_unique
from castline.session import row_range
from castline.sources.scratch import materialize

# The genres of the game catalogue.
GENRES = ("Action", "Adventure", "Puzzle", "RPG", "Strategy")

# Default minimum and maximum followers per channel when generating realistic subscriptions.
FOLLOWER_RANGE = (50, 10_000)

# Default numbers of streams and games in a link grid.
GRID = (1_000, 100)

MINUTES_PER_YEAR = 525_600


class BaseBuilder(ABC):
    """Base class for both data profiles. A table's serial keys start at its entry in `first_keys`, or at 1."""

    profile: str

    def __init__(
        self,
        spark: SparkSession,
        seed: int,
        as_of: date,
        first_keys: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self._seed = seed
        self._first_keys = first_keys or {}

    @abstractmethod
    def users(self, count: int) -> DataFrame:
        """Generate users with unique emails and logins."""

    @abstractmethod
    def channels(self, users: KeyPool, existing: DataFrame | None = None) -> DataFrame:
        """Generate one uniquely named channel per user. Random names also avoid collisions with `existing`."""

    @abstractmethod
    def chats(self, channels: KeyPool) -> DataFrame:
        """Generate one chat per channel, about half of them private."""

    @abstractmethod
    def games(self, count: int) -> DataFrame:
        """Generate games across the five genres."""

    @abstractmethod
    def streams(self, count: int, channels: KeyPool) -> DataFrame:
        """Generate streams on random channels. The status is sampled independently of the timestamps."""

    @abstractmethod
    def messages(self, count: int, chats: KeyPool, users: KeyPool) -> DataFrame:
        """Generate messages, each with a randomly assigned chat and author."""

    def link_grid(
        self, streams: KeyPool, games: KeyPool, grid: Sequence[int] = GRID
    ) -> DataFrame:
        """Generate the Cartesian product of randomly sampled streams and games, with sample sizes capped by `grid`."""
        streams, games = (
            self._sample(pool, size)
            for pool, size in zip((streams, games), grid, strict=True)
        )
        pair_ids = row_range(self.spark, streams.size * games.size)
        return self._links(
            games.pick(
                streams.pick(pair_ids, F.expr(f"id DIV {games.size}")),
                F.expr(f"id % {games.size}"),
            )
        )

    @abstractmethod
    def _period(self, table: Table) -> tuple[Column, Column]:
        """Return start and end timestamp expressions."""

    def _links(self, pairs: DataFrame) -> DataFrame:
        start, end = self._period(model.STREAM_GAMES)
        return _finalize_rows(pairs, model.STREAM_GAMES, started_at=start, ended_at=end)

    def _sample(self, pool: KeyPool, size: int) -> KeyPool:
        if pool.size <= size:
            return pool
        sampler = self._draws(model.STREAM_GAMES).within(pool.key)
        return KeyPool.of(
            materialize(
                exact_sample(pool.positions.select(pool.key), pool.key, size, sampler)
            ),
            pool.key,
        )

    def _draws(self, table: Table) -> RandomSampler:
        return RandomSampler(self._seed, f"{self.profile}/{table.name}", table.key)

    def _keyed(self, df: DataFrame, table: Table, position_sql: str) -> DataFrame:
        return df.withColumn(
            table.serial_key,
            F.expr(f"{position_sql} + {self._first_keys.get(table.name, 1):d}"),
        )

    def _new_rows(self, table: Table, count: int, *parents: KeyPool) -> DataFrame:
        if count < 0:
            raise ValueError("A size cannot be negative.")
        df = self._keyed(row_range(self.spark, count), table, "id")
        for pool in parents:
            if count:
                df = with_random_parent(df, table.serial_key, pool, self._draws(table))
        return df

    def _chats(self, channels: KeyPool, rules_prefix: str) -> DataFrame:
        return _finalize_rows(
            self._keyed(channels.positions, model.CHATS, "position"),
            model.CHATS,
            chat_rules=F.concat(F.lit(rules_prefix), "channel_id"),
            is_private=self._draws(model.CHATS).coin("private"),
        )

    def _subscriptions(self, pairs: DataFrame, subscription_date: Column) -> DataFrame:
        sampler = self._draws(model.SUBSCRIPTIONS)
        return _finalize_rows(
            pairs,
            model.SUBSCRIPTIONS,
            subscription_date=subscription_date,
            subscription_status=sampler.choice("status", model.SUBSCRIPTION_STATUSES),
            subscription_level=sampler.choice("level", model.SUBSCRIPTION_LEVELS),
        )


def _finalize_rows(df: DataFrame, table: Table, **columns: Column) -> DataFrame:
    return conform_to_schema(df.withColumns(columns), table)


class SeriesBuilder(BaseBuilder):
    """Generate rows with names derived from their keys and dates within the last year."""

    profile = "series"

    def users(self, count: int) -> DataFrame:
        return _finalize_rows(
            self._new_rows(model.USERS, count),
            model.USERS,
            username=F.expr("concat('user_', user_id)"),
            email=F.expr("concat('user', user_id, '@example.com')"),
            login=F.expr("concat('login_', user_id)"),
            password=F.expr("md5(concat('password', user_id))"),
            registration_date=self._days_ago(model.USERS, "registered", 365),
        )

    def channels(self, users: KeyPool, existing: DataFrame | None = None) -> DataFrame:
        return _finalize_rows(
            self._keyed(users.positions, model.CHANNELS, "position"),
            model.CHANNELS,
            channel_name=F.expr("concat('Channel_', channel_id)"),
            channel_description=F.expr(
                "concat('Description for Channel ', channel_id)"
            ),
        )

    def chats(self, channels: KeyPool) -> DataFrame:
        return self._chats(channels, "Chat rules for channel ")

    def games(self, count: int) -> DataFrame:
        return _finalize_rows(
            self._new_rows(model.GAMES, count),
            model.GAMES,
            game_name=F.expr("concat('Game_', game_id)"),
            genre=F.get(F.lit(list(GENRES)), F.expr(f"int(game_id % {len(GENRES)})")),
        )

    def streams(self, count: int, channels: KeyPool) -> DataFrame:
        sampler = self._draws(model.STREAMS)
        start, end = self._period(model.STREAMS)
        return _finalize_rows(
            self._new_rows(model.STREAMS, count, channels),
            model.STREAMS,
            stream_title=F.expr("concat('Stream Title ', stream_id)"),
            start_datetime=start,
            end_datetime=end,
            status=sampler.choice("status", model.STREAM_STATUSES),
            viewers=sampler.integer("viewers", 0, 1_000),
        )

    def messages(self, count: int, chats: KeyPool, users: KeyPool) -> DataFrame:
        age = self._draws(model.MESSAGES).duration("age", 0, MINUTES_PER_YEAR, "MINUTE")
        return _finalize_rows(
            self._new_rows(model.MESSAGES, count, chats, users),
            model.MESSAGES,
            message_text=F.expr("concat('Sample message text ', message_id)"),
            timestamp=start_of_day(self.as_of) - age,
        )

    def subscriptions(self, count: int, users: KeyPool, channels: KeyPool) -> DataFrame:
        """Generate exactly `count` uniformly distributed subscriptions. User-channel pairs may repeat."""
        pairs = self._new_rows(model.SUBSCRIPTIONS, count, users, channels)
        return self._subscriptions(
            pairs, self._days_ago(model.SUBSCRIPTIONS, "subscribed", 365)
        )

    def _days_ago(self, table: Table, label: str, max_days: int) -> Column:
        return start_of_day(self.as_of) - self._draws(table).duration(
            label, 0, max_days, "DAY"
        )

    def _period(self, table: Table) -> tuple[Column, Column]:
        """Return a start time and, for about half of the rows, an independent end time that may precede it."""
        end = F.when(
            self._draws(table).coin("has ended"), self._days_ago(table, "end", 180)
        )
        return self._days_ago(table, "start", 365), end


class RealisticBuilder(BaseBuilder):
    """Generate rows with fake names and sentences, dated within the current year."""

    profile = "varied"

    def users(self, count: int) -> DataFrame:
        sampler = self._draws(model.USERS)
        # Names contain no digits, so appending the key guarantees uniqueness without comparing rows.
        local_part = F.concat(filler.generate_full_name(sampler, "email"), "user_id")
        return _finalize_rows(
            self._new_rows(model.USERS, count),
            model.USERS,
            username=filler.generate_nickname(sampler, "username"),
            email=F.concat_ws(
                "@", local_part, sampler.choice("domain", filler.EMAIL_DOMAINS)
            ),
            login=F.concat(filler.generate_full_name(sampler, "login"), "user_id"),
            password=filler.generate_token(sampler, "password"),
            registration_date=sampler.moment_this_year("registered", self.as_of),
        )

    def channels(self, users: KeyPool, existing: DataFrame | None = None) -> DataFrame:
        sampler = self._draws(model.CHANNELS)
        owners = permute(users.positions, "position", users.size, sampler.per())
        channels_df = self._keyed(owners, model.CHANNELS, "position").select(
            "channel_id",
            "user_id",
            filler.generate_company_name(sampler, "name").alias("channel_name"),
        )
        return _finalize_rows(
            make_unique(
                materialize(channels_df),
                "channel_name",
                "channel_id",
                existing,
                separator=" ",
            ),
            model.CHANNELS,
            channel_description=filler.generate_sentence(sampler, "description", 8, 16),
        )

    def chats(self, channels: KeyPool) -> DataFrame:
        return self._chats(channels, "Rules for channel ")

    def games(self, count: int) -> DataFrame:
        sampler = self._draws(model.GAMES)
        return _finalize_rows(
            self._new_rows(model.GAMES, count),
            model.GAMES,
            game_name=filler.title(sampler, "name", 2),
            genre=sampler.choice("genre", GENRES),
        )

    def streams(self, count: int, channels: KeyPool) -> DataFrame:
        sampler = self._draws(model.STREAMS)
        start, end = self._period(model.STREAMS)
        return _finalize_rows(
            self._new_rows(model.STREAMS, count, channels),
            model.STREAMS,
            stream_title=filler.generate_sentence(sampler, "title", 3, 5),
            start_datetime=start,
            end_datetime=end,
            status=sampler.choice("status", model.STREAM_STATUSES),
            viewers=sampler.integer("viewers", 0, 10_000),
        )

    def messages(self, count: int, chats: KeyPool, users: KeyPool) -> DataFrame:
        sampler = self._draws(model.MESSAGES)
        return _finalize_rows(
            self._new_rows(model.MESSAGES, count, chats, users),
            model.MESSAGES,
            message_text=filler.generate_sentence(sampler, "text", 3, 9),
            timestamp=sampler.moment_this_year("sent", self.as_of),
        )

    def subscriptions(
        self,
        count: int,
        users: KeyPool,
        channels: KeyPool,
        followers: Sequence[int] = FOLLOWER_RANGE,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        """Generate subscriptions for distinct user-channel pairs not in `existing`, skewed towards the first channels.

        Each selected channel gets its full follower quota, so the last may push the total above `count`. If the
        channels are exhausted first, unused pairs make up the shortfall.
        """
        sampler = self._draws(model.SUBSCRIPTIONS)
        key = ["user_id", "channel_id"]
        pairs, n_pairs = assign_random_members(
            channels, users, *followers, count, sampler.within("followers"), existing
        )
        if n_pairs < count:
            used_pairs = (
                pairs
                if existing is None
                else pairs.select(key).union(existing.select(key))
            )
            extra_pairs = unique_pairs(
                users, channels, count - n_pairs, sampler.within("rest"), used_pairs
            )
            pairs = pairs.unionByName(
                extra_pairs.withColumn("pair_no", F.col("pair_no") + n_pairs)
            )
        keyed_pairs = self._keyed(pairs, model.SUBSCRIPTIONS, "pair_no - 1")
        return self._subscriptions(
            keyed_pairs, sampler.moment_this_year("subscribed", self.as_of)
        )

    def stream_games(
        self,
        count: int,
        streams: KeyPool,
        games: KeyPool,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        """Generate exactly `count` distinct random stream-game links that are not in `existing`."""
        return self._links(
            unique_pairs(
                streams, games, count, self._draws(model.STREAM_GAMES), existing
            )
        )

    def _period(self, table: Table) -> tuple[Column, Column]:
        """Return a start time and an end time one to eight whole hours later."""
        sampler = self._draws(table)
        start = sampler.moment_this_year("start", self.as_of)
        return start, start + sampler.duration("length", 1, 8, "HOUR")
