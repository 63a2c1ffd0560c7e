"""Temporal joins and aggregations that avoid pairwise comparison of all rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castline.functions.times import epoch_minute
from castline.operators.ordering import RunningAggregate, number_rows, with_running
from castline.operators.skew import SaltPlan, KeyAggregates, salted_join
from castline.sources.scratch import materialize, materialize_with_metrics


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    version_order: tuple[str, str],
    alias: str,
) -> DataFrame:
    """Add the struct `alias` to each event: its key's latest version at or before `time_col`, or null.

    `version_order` names the timestamp and id columns of `versions`. Timestamp ties go to the highest id.

    Each version is valid until the next. A key's history is split into as many equal-width time buckets as it has
    versions, so a bucket holds about two validity intervals regardless of history length. Events are joined on key and
    bucket, with salting for hot combinations, and are never sorted by time.
    """
    valid_from = version_order[0]
    fields = [
        *version_order,
        *(column for column in versions.columns if column not in (*on, *version_order)),
    ]
    ordered = with_running(
        versions.dropna(subset=[*on, valid_from]),
        on,
        version_order,
        _until=RunningAggregate("min", valid_from, "after"),
    )
    intervals = ordered.filter(f"_until IS DISTINCT FROM {valid_from}").selectExpr(
        *on,
        f"{valid_from} AS _since",
        "_until",
        f"struct({', '.join(fields)}) AS {alias}",
    )
    stats = KeyAggregates.of(
        intervals, on, "_buckets", _first="min(_since)", _last="max(_since)"
    )

    def to_bucket(timestamp: str) -> str:
        elapsed, total_span = (
            f"double(CAST({end} - _first AS decimal(25, 6)))"
            for end in (f"least({timestamp}, _last)", "_last")
        )
        return f"floor(coalesce(try_divide({elapsed}, {total_span}), 0) * _buckets)"

    covered_buckets = (
        f"explode(sequence({to_bucket('_since')}, {to_bucket('_until')})) AS _bucket"
    )
    lookup = stats.attach(intervals).selectExpr(
        *on, covered_buckets, "_since", "_until", alias
    )
    probe = salted_join(events, stats.table, on, "left").selectExpr(
        *events.columns, f"{to_bucket(time_col)} AS _bucket"
    )
    salt_plan = SaltPlan.of(probe, [*on, "_bucket"])
    same_bucket = " AND ".join(
        f"event.{column} = version.{column}" for column in salt_plan.columns
    )
    is_valid = F.expr(
        f"{same_bucket} AND {time_col} >= _since AND (_until IS NULL OR {time_col} < _until)"
    )
    joined = (
        salt_plan.deal(probe)
        .alias("event")
        .join(salt_plan.copy(lookup).alias("version"), is_valid, "left")
    )
    return joined.select(*(f"event.{column}" for column in events.columns), alias)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    minutes: int,
) -> DataFrame:
    """Join rows with equal `on` where the right timestamp is 0 to `minutes` after the left one, inclusive.

    A time bucket is added to the join key, so even for a hot key a left row is compared only with rows in its own
    bucket and the next.
    """
    left_time, right_time = time_cols
    left_bucket, right_bucket = (
        F.floor(epoch_minute(time_col) / minutes) for time_col in time_cols
    )
    return (
        left.withColumn("_slot", F.explode(F.array(left_bucket, left_bucket + 1)))
        .join(right.withColumn("_slot", right_bucket), [*on, "_slot"])
        .filter(
            f"{right_time} BETWEEN {left_time} AND {left_time} + INTERVAL {minutes:d} MINUTES"
        )
        .drop("_slot")
    )


def overlapping_periods(
    periods: DataFrame, group_cols: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Return the periods that overlap another in their group. Sharing only an endpoint does not count."""
    neighbours = with_running(
        periods.filter(f"{start} < {end}"),
        group_cols,
        [start, key],
        _earlier_end=RunningAggregate("max", end, "before"),
        _later_start=RunningAggregate("min", start, "after"),
    )
    return neighbours.filter(f"_earlier_end > {start} OR _later_start < {end}").drop(
        "_earlier_end", "_later_start"
    )


def flatten_periods(
    periods: DataFrame, group_cols: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Flatten overlapping periods into a timeline of the active period at each boundary.

    Where periods overlap, the most recently started one is active, with ties going to the highest key. The result
    has `group_cols`, `since`, `step` (the sequence number) and `key`, which is null where no period is active.

    Every start and end is one step, so a period covers a range of steps. The range is split into aligned
    blocks of 1, 2, 4, ... steps, as in a segment tree. Each block keeps its highest-priority period, and each step
    takes the highest among its enclosing blocks. This needs O(log n) rows per period regardless of overlap.
    """
    bounds = periods.filter(f"{start} < {end}").selectExpr(
        *group_cols, key, f"explode(array({start}, {end})) AS since"
    )
    steps = number_rows(bounds, [*group_cols, "since", key], "step")
    ranges, metrics = materialize_with_metrics(
        steps.groupBy(key).agg(
            F.expr("min(step) AS opens"), F.expr("max(step) AS closes")
        ),
        steps="coalesce(max(closes - opens), 1)",
    )
    levels = f"explode(sequence(0, {metrics['steps'].bit_length() - 1})) AS level"
    blocks = (
        ranges.selectExpr("*", levels)
        .selectExpr(
            "*",
            "shiftright(opens - 1, level) + 1 AS low",
            "shiftright(closes, level) - 1 AS high",
        )
        .filter("low <= high")
        # If a block's sibling is also covered, both are handled at a higher level.
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy("level", "block")
        .agg(F.expr("max(opens) AS opens"), F.expr(f"max_by({key}, opens) AS {key}"))
    )
    enclosing = steps.selectExpr(*group_cols, "since", "step", levels).selectExpr(
        "*", "shiftright(step, level) AS block"
    )
    return materialize(
        salted_join(enclosing, blocks, ["level", "block"], "left")
        .groupBy(*group_cols, "since", "step")
        .agg(F.expr(f"max_by({key}, opens) AS {key}"))
    )


def build_partial_sessions(
    events: DataFrame, group_cols: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events into `session_start`, `session_end` and `events` per time bucket of `gap_minutes`.

    Events in one bucket always share a session, so even a hot key reduces to few rows per day.
    """
    time_bucket = F.floor(epoch_minute(time_col) / gap_minutes).alias("_slot")
    return (
        events.groupBy(*group_cols, time_bucket)
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, group_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge partial and existing sessions that are at most `gap_minutes` apart."""
    window = Window.partitionBy(*group_cols).orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > previous_end + F.expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    return (
        partial_sessions.withColumn("_after_gap", is_new_session)
        .withColumn("_session", F.count_if("_after_gap").over(window))
        .groupBy(*group_cols, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
