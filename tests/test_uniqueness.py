"""Tests for resolving uniqueness conflicts. All logins and emails are synthetic test data."""

from random import Random

import pytest

from castline.operators import uniqueness
from castline.operators.uniqueness import (
    SuffixFormat,
    resolve_conflicts_in_order,
    make_columns_unique,
    make_unique,
)
from tests.support import (
    frame,
    largest_shuffle_read,
    recorded_jobs,
    without_adaptive_execution,
)


def assert_matches_sequential_resolution(spark, rows):
    used_values, expected = set(), []
    for seq, *values in sorted(rows):
        if used_values.isdisjoint(enumerate(values)):
            used_values.update(enumerate(values))
            expected.append(seq)
    requests = frame(spark, "turn bigint, email string, login string", rows)
    accepted = resolve_conflicts_in_order(requests, "turn", ["email", "login"])
    assert sorted(row.turn for row in accepted.collect()) == expected


def test_long_conflict_chain_accepts_alternate_requests(spark):
    chain = [
        (seq, f"email {seq // 2}", f"login {(seq + 1) // 2}") for seq in range(30_000)
    ]
    requests = frame(spark, "turn bigint, email string, login string", chain)
    accepted = resolve_conflicts_in_order(requests, "turn", ["email", "login"])
    assert sorted(row.turn for row in accepted.collect()) == list(range(0, 30_000, 2))


def test_long_conflict_chain_does_not_cause_shuffle_skew(spark):
    rows = [(3 * i, f"email {i // 2}", f"login {(i + 1) // 2}") for i in range(6_000)]
    rows += [
        (seq, f"own {seq}", f"own {seq}" if seq % 3 == 1 else "hot")
        for seq in range(18_000)
        if seq % 3
    ]
    with recorded_jobs(spark) as jobs:
        assert_matches_sequential_resolution(without_adaptive_execution(spark), rows)
    assert largest_shuffle_read(spark, jobs) < 6_000 / 2


@pytest.mark.parametrize("tangle_rows", [1_000, 150])
def test_connected_conflict_groups_match_sequential_resolution(
    spread, monkeypatch, tangle_rows
):
    monkeypatch.setattr(uniqueness, "_TANGLE_ROWS", tangle_rows)
    rng = Random(1)
    rows = [
        (seq, *(f"{seq % 7} {seq // 14 + rng.randrange(3)}" for _ in "el"))
        for seq in range(3_000)
    ]
    assert_matches_sequential_resolution(spread, rows)


def test_make_unique_retries_when_replacement_collides(spark):
    long_domain = "@" + "d" * 253
    emails = [
        "a@x",
        "a@x",
        "a_1@x",
        None,
        None,
        "a" + long_domain,
        "a" + long_domain,
        "b" * 300,
        "b" * 300,
    ]
    df = frame(
        spark, "key bigint, email string", [*enumerate(emails), (16, "a" + long_domain)]
    )
    existing = frame(spark, "email string", [("a_1_1@x",)])
    assigned = {
        row.key: row.email
        for row in make_unique(df, "email", "key", existing, ending_from="@").collect()
    }
    assert [assigned[key] for key in (0, 1, 2, 3, 4, 7)] == [
        "a@x",
        "a_1_2@x",
        "a_1@x",
        None,
        None,
        "b" * 300,
    ]
    assert assigned[8] == "b" * 253 + "_8"
    assert len({assigned[key] for key in (5, 6, 16)}) == 3
    assert all(
        assigned[key].endswith(long_domain) and len(assigned[key]) == 255
        for key in (6, 16)
    )


def test_make_columns_unique_applies_conflicts_and_suffix_formats_per_column(spark):
    rows = [(1, "a@x", "a@x"), (2, "a@x", "a@x"), (3, "b@x", "b@x"), (4, None, "c@x")]
    df = frame(spark, "key bigint, login string, email string", rows)
    existing = frame(
        spark, "login string, email string", [("c@x", "b@x"), ("a_2@x", "b_3@x")]
    )
    suffix_formats = {
        "login": SuffixFormat(max_length=4, separator="-"),
        "email": SuffixFormat(ending_from="@"),
    }
    assert sorted(
        map(tuple, make_columns_unique(df, suffix_formats, "key", existing).collect())
    ) == [
        (1, "a@x", "a@x", False, False),
        (2, "a@-2", "a_2@x", True, True),
        (3, "b@x", "b_3_1@x", False, True),
        (4, None, "c@x", False, False),
    ]
