"""Tests for sampling and random key assignment: exact sizes, uniformity and reproducibility for a given seed."""

from collections import Counter
from statistics import correlation, pvariance

import pytest
from pyspark.sql import functions as F

from castline.functions.draws import RandomSampler
from castline.operators import sampling
from castline.operators.sampling import (
    KeyPool,
    exact_sample,
    assign_random_members,
    permute,
    unique_pairs,
)
from castline.plans.seeding import samples
from tests.support import (
    assert_uniform_over,
    assert_proportion,
    to_multiset,
    frame,
    ids,
    read_stored_rows,
)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1_013])
def test_permutation_contains_each_position_once(spark, size):
    permuted_df = permute(spark.range(size), "id", size, RandomSampler(1))
    assert sorted(position for (position,) in permuted_df.collect()) == list(
        range(size)
    )


@pytest.mark.parametrize("size", [60, 2_000])
def test_permutation_correlation_variance_matches_uniform_shuffle(spark, size):
    trials_df = spark.range(400 * size).selectExpr(
        f"id DIV {size} AS trial", f"id % {size} AS place"
    )
    permuted_df = permute(
        trials_df.selectExpr("*", "place AS moved_to"),
        "moved_to",
        size,
        RandomSampler(1).per("trial"),
    )
    correlations = (
        permuted_df.groupBy("trial").agg(F.corr("place", "moved_to")).collect()
    )
    assert (
        0.7 < pvariance([value for _, value in correlations], mu=0) * (size - 1) < 1.35
    )


def test_samples_have_exact_size(spark, sample_dir):
    sampled_rows = samples.sample_exact(spark, sample_dir).collect()
    for name, size in (("streams", 1_000), ("games", 100)):
        sampled_ids = [row.row_id for row in sampled_rows if row.table_name == name]
        assert len(sampled_ids) == len(set(sampled_ids)) == size
        assert_uniform_over(sampled_ids, ids(sample_dir, name))


def test_large_and_small_sample_code_paths_return_same_rows(spread, monkeypatch):
    expected = to_multiset(exact_sample(spread.range(500), "id", 120, RandomSampler(1)))
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)
    assert (
        to_multiset(exact_sample(spread.range(500), "id", 120, RandomSampler(1)))
        == expected
    )
    assert exact_sample(spread.range(50), "id", 120, RandomSampler(1)).count() == 50


def test_shuffle_rows_returns_permutation_uncorrelated_with_ids(spark, sample_dir):
    user_ids, positions = zip(
        *sorted(samples.shuffle_rows(spark, sample_dir).collect()), strict=True
    )
    ranks = list(range(1, len(user_ids) + 1))
    assert list(user_ids) == ids(sample_dir, "users") and sorted(positions) == ranks
    assert abs(correlation(ranks, positions)) < 5 / len(ranks) ** 0.5


def test_random_parent_keys_exist_and_are_independent(spark, sample_dir):
    message_ids, chat_ids, user_ids = zip(
        *sorted(samples.assign_random_parent(spark, sample_dir).collect()), strict=True
    )
    assert list(message_ids) == ids(sample_dir, "messages")
    assert_uniform_over(chat_ids, ids(sample_dir, "chats"))
    assert_uniform_over(user_ids, ids(sample_dir, "users"))
    assert (
        abs(correlation(chat_ids, user_ids, method="ranked"))
        < 5 / len(message_ids) ** 0.5
    )


def test_unique_pairs_exclude_existing_subscriptions(spark, sample_dir):
    subscriptions = read_stored_rows(sample_dir, "subscriptions")
    pairs = [
        tuple(row) for row in samples.sample_unique_pairs(spark, sample_dir).collect()
    ]
    assert (
        len(pairs)
        == len(set(pairs) - {(row.user_id, row.channel_id) for row in subscriptions})
        == len(subscriptions)
    )
    user_ids = ids(sample_dir, "users")
    assert_uniform_over([user for user, _ in pairs], user_ids)
    assert_uniform_over([channel for _, channel in pairs], ids(sample_dir, "channels"))
    assert_proportion(
        len(set(user_ids) - {user for user, _ in pairs}),
        len(user_ids),
        (1 - 1 / len(user_ids)) ** len(pairs),
    )


def test_unique_pairs_returns_all_available_pairs_and_raises_when_exhausted(spark):
    left_pool = KeyPool.consecutive(spark, "a", 30)
    right_pool = KeyPool.consecutive(spark, "b", 20)
    available_pairs = [(a, a % 20 + 1) for a in range(1, 31)]
    existing_pairs = [
        (a, b) for a in range(32) for b in range(1, 21) if (a, b) not in available_pairs
    ]
    existing_df = frame(
        spark, "a bigint, b bigint", existing_pairs + existing_pairs[:50]
    )
    assert to_multiset(
        unique_pairs(left_pool, right_pool, 30, RandomSampler(1), existing_df).drop(
            "pair_no"
        )
    ) == to_multiset(available_pairs)
    with pytest.raises(ValueError, match="Fewer than 31 pairs"):
        unique_pairs(left_pool, right_pool, 31, RandomSampler(1), existing_df)


def test_unique_pairs_supports_key_space_larger_than_64_bits(spark):
    left_pool = KeyPool.consecutive(spark, "a", 10**12)
    right_pool = KeyPool.consecutive(spark, "b", 10**11)
    pairs = unique_pairs(left_pool, right_pool, 1_000, RandomSampler(1)).collect()
    assert len({(row.a, row.b) for row in pairs}) == 1_000
    assert_proportion(sum(row.a > 5 * 10**11 for row in pairs), 1_000, 0.5)


def test_fan_out_fully_populates_channels_in_id_order(spark, sample_dir):
    pairs = samples.fan_out_with_budget(spark, sample_dir).collect()
    channel_ids, sizes = zip(
        *sorted(Counter(row.channel_id for row in pairs).items()), strict=True
    )
    user_ids = ids(sample_dir, "users")
    assert (
        len(set(pairs)) == len(pairs)
        and list(channel_ids) == ids(sample_dir, "channels")[: len(channel_ids)]
    )
    assert all(50 <= size <= len(user_ids) for size in sizes)
    assert (
        sum(sizes[:-1])
        < len(read_stored_rows(sample_dir, "subscriptions"))
        <= sum(sizes)
    )
    assert_uniform_over([row.user_id for row in pairs], user_ids)


@pytest.mark.parametrize(
    ("budget", "expected"), [(0, 0), (10, 10), (11, 15), (1_000, 20)]
)
def test_fan_out_stops_at_budget_or_last_parent(spark, budget, expected):
    parent_pool = KeyPool.consecutive(spark, "parent", 4)
    member_pool = KeyPool.consecutive(spark, "member", 5)
    pairs_df, pair_count = assign_random_members(
        parent_pool, member_pool, 5, 9, budget, RandomSampler(1)
    )
    assert pair_count == expected and sorted(
        row.pair_no for row in pairs_df.collect()
    ) == list(range(1, expected + 1))


@pytest.mark.parametrize(
    "job", [samples.assign_random_parent, samples.fan_out_with_budget]
)
def test_raises_on_insufficient_parent_keys(spark, empty_dir, job):
    with pytest.raises(ValueError, match="_id"):
        job(spark, empty_dir)
