"""Tests for flattening overlapping periods and for as-of joins."""

from random import Random

from castline.operators.temporal import as_of_join, flatten_periods
from tests.support import to_multiset, frame


def test_overlapping_periods_resolve_to_latest_start(spread):
    rng = Random(5)
    nested_periods = [(0, key, key, 400 - key) for key in range(150)]
    random_periods = [
        (
            rng.randrange(3),
            key,
            start := rng.randrange(400),
            start + rng.choice([-5, 0, 1, 2, 10, 90]),
        )
        for key in range(150, 300)
    ]
    periods = nested_periods + random_periods
    event_rows = [(owner, time, 0) for owner in range(4) for time in range(-1, 500)]

    def get_active_period_key(owner, time):
        active = [
            (start, key)
            for owner_id, key, start, end in periods
            if owner_id == owner and start <= time < end
        ]
        return max(active, default=(None, None))[1]

    periods_df = frame(
        spread, "owner bigint, key bigint, begins bigint, ends bigint", periods
    )
    timeline = flatten_periods(periods_df, ["owner"], "key", "begins", "ends")
    events = frame(spread, "owner bigint, time bigint, id bigint", event_rows)
    joined = as_of_join(events, timeline, ["owner"], "time", ("since", "step"), "live")
    assert to_multiset(joined.select("owner", "time", "live.key")) == to_multiset(
        (owner, time, get_active_period_key(owner, time))
        for owner, time, _ in event_rows
    )


def test_as_of_join_includes_start_time_and_breaks_ties_by_highest_id(spark):
    version_rows = [
        ("a", 5, 1, "x"),
        ("a", 5, 2, None),
        ("a", 2, 9, "y"),
        (None, 0, 0, "z"),
    ]
    versions = frame(
        spark, "key string, since bigint, id bigint, state string", version_rows
    )
    events = frame(
        spark,
        "key string, time bigint, event bigint",
        [("a", 1, 1), ("a", 2, 2), ("a", 5, -3), ("b", 9, 4), (None, 9, 5)],
    )
    joined = as_of_join(events, versions, ["key"], "time", ("since", "id"), "held")
    assert to_multiset(joined.select("event", "held.id")) == to_multiset(
        [(1, None), (2, 9), (-3, 2), (4, None), (5, None)]
    )


def test_as_of_join_avoids_cartesian_product_on_long_history(spark):
    # Comparing every version with every event would take 40 billion comparisons.
    versions = spark.range(200_000).selectExpr("1L AS key", "3 * id AS since", "id")
    events = spark.range(200_000).selectExpr("1L AS key", "4 * id - 8 AS time")
    joined = as_of_join(events, versions, ["key"], "time", ("since", "id"), "held")
    assert (
        joined.filter(
            "held.id <=> if(time < 0, NULL, least(time DIV 3, 199999))"
        ).count()
        == 200_000
    )
