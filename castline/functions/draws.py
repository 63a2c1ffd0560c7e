"""Deterministic, hash-based random values.

`rand(seed)` can give a row a different value when the data is repartitioned or a task is retried. These
values are hashes of the seed, a label and the row's key, so they depend on nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from castline.functions.text import sql_string
from castline.functions.times import SECONDS_PER_DAY, start_of_day


@dataclass(frozen=True)
class RandomSampler:
    """Uniform sampler for rows identified by the `key` columns. Each scope and label is an independent stream."""

    seed: int
    scope: str = ""
    key: tuple[str, ...] = ()

    def within(self, scope: str) -> RandomSampler:
        """Return a sampler for a nested scope, independent of all other scopes."""
        return replace(self, scope=f"{self.scope}/{scope}")

    def per(self, *key: str) -> RandomSampler:
        """Return a sampler that samples independently for each value of the `key` columns."""
        return replace(self, key=key)

    def bits_sql(self, label: str) -> str:
        """Return SQL for 64 random bits. The inner hash is constant-folded, so Spark computes it once."""
        stream_seed = f"xxhash64({self.seed:d}L, {sql_string(f'{self.scope}/{label}')})"
        return f"xxhash64({', '.join([stream_seed, *self.key])})"

    def below_sql(self, label: str, upper_bound: int) -> str:
        """Return SQL for a random integer in `[0, upper_bound)`."""
        return f"pmod({self.bits_sql(label)}, {upper_bound:d}L)"

    def choice_sql(self, label: str, values: Sequence[str]) -> str:
        """Return SQL for a random element of `values`, none of which may contain `|`.

        Spark plans a single delimited literal much faster than a list of literals.
        """
        return f"split({sql_string('|'.join(values))}, '[|]')[int({self.below_sql(label, len(values))})]"

    def bits(self, label: str) -> Column:
        """Return 64 random bits for use as a sort key."""
        return F.expr(self.bits_sql(label))

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return F.expr(f"{low:d} + {self.below_sql(label, high - low + 1)}")

    def coin(self, label: str) -> Column:
        """Return a random boolean."""
        return F.expr(f"{self.bits_sql(label)} < 0")

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return F.expr(self.choice_sql(label, values))

    def duration(self, label: str, low: int, high: int, unit: str) -> Column:
        """Return a random interval of `low` to `high` whole units (DAY, HOUR, MINUTE or SECOND), inclusive."""
        return F.expr(
            f"INTERVAL '1' {unit} * ({low:d} + {self.below_sql(label, high - low + 1)})"
        )

    def moment_this_year(self, label: str, as_of: date) -> Column:
        """Return a random timestamp, at second precision, from the start of the year to the start of `as_of`."""
        year_start = as_of.replace(month=1, day=1)
        return start_of_day(year_start) + self.duration(
            label, 0, (as_of - year_start).days * SECONDS_PER_DAY, "SECOND"
        )
