"""Tests for row numbering, running aggregates and medians when groups span multiple partitions."""

from itertools import accumulate
from random import Random
from statistics import median

import pytest

from castline.operators.ordering import (
    RunningAggregate,
    number_rows,
    with_running_total,
    with_running,
)
from castline.operators.ranking import median_per_group
from tests.support import to_multiset, frame

random = Random(3)
ROWS = [
    (
        random.choice(["hot", "hot", "hot", None, f"g{random.randrange(60)}"]),
        key,
        random.choice([None, *range(-3, 9)]),
    )
    for key in random.sample(range(10_000), 500)
]


@pytest.fixture(params=["spark", "spread"])
def rows(request):
    return frame(
        request.getfixturevalue(request.param),
        "team string, key bigint, value bigint",
        ROWS,
    )


def test_rows_are_numbered_in_order_without_gaps(rows):
    numbered_df = number_rows(rows, ["key"], "number", start=2**40)
    sorted_rows = sorted(ROWS, key=lambda row: row[1])
    assert to_multiset(numbered_df) == to_multiset(
        (*row, number) for number, row in enumerate(sorted_rows, start=2**40)
    )


def test_running_total_accumulates_across_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: row[1])
    totals = accumulate(value or 0 for *_, value in sorted_rows)
    expected = ((*row, total) for row, total in zip(sorted_rows, totals, strict=True))
    assert to_multiset(
        with_running_total(rows, ["key"], "value", "total")
    ) == to_multiset(expected)


def test_running_aggregates_are_computed_per_group(rows):
    def build_expected_row(team, key, value):
        preceding = [v for t, k, v in ROWS if t == team and k < key and v is not None]
        following = [v for t, k, v in ROWS if t == team and k > key and v is not None]
        return (
            team,
            key,
            value,
            sum(preceding) + (value or 0),
            sum(following),
            max(preceding, default=None),
            min(following, default=None),
        )

    actual_df = with_running(
        rows,
        ["team"],
        ["key"],
        so_far=RunningAggregate("sum", "value"),
        to_come=RunningAggregate("sum", "value", "after"),
        best_before=RunningAggregate("max", "value", "before"),
        worst_after=RunningAggregate("min", "value", "after"),
    )
    assert to_multiset(actual_df) == to_multiset(
        build_expected_row(*row) for row in ROWS
    )


def test_medians_are_exact(rows):
    values_by_team = {
        team: [v for t, _, v in ROWS if t == team and v is not None]
        for team, *_ in ROWS
    }
    expected = (
        (team, len(values), float(median(values)))
        for team, values in values_by_team.items()
        if values
    )
    assert to_multiset(median_per_group(rows, ["team"], "value")) == to_multiset(
        expected
    )


def test_single_group_is_split_across_partitions(spread):
    df = spread.range(8_000).selectExpr("0 AS team", "id")
    ranked_df = with_running(df, ["team"], ["id"], rank=RunningAggregate("sum", "1"))
    partition_sizes = (
        ranked_df.selectExpr("spark_partition_id() AS task", "rank")
        .groupBy("task")
        .agg({"rank": "count"})
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 4_000
