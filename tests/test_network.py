"""Tests comparing graph jobs and set overlap operators with Python reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from math import ceil, sqrt
from random import Random

import pytest

from castline.operators import communities, graphs, overlap, skew
from castline.operators.graphs import breadth_first_search, connected_components
from castline.plans.network.audiences import (
    approx_similar_channels,
    channel_communities,
    core_audience,
)
from castline.plans.network.owners import audience_components, channel_influence_rank
from tests.support import (
    at,
    to_multiset,
    frame,
    ids,
    recorded_jobs,
    read_stored_rows,
    write_tables,
)

EDGES_SCHEMA = "source bigint, target bigint"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, monkeypatch):
    if request.param == "awkward_dir":
        monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 1)
    return request.getfixturevalue(request.param)


def user_links(data_dir):
    users = set(ids(data_dir, "users"))
    owners = {
        row.channel_id: row.user_id
        for row in read_stored_rows(data_dir, "channels")
        if row.user_id in users
    }
    edges = {
        (row.user_id, owners.get(row.channel_id))
        for row in read_stored_rows(data_dir, "subscriptions")
    }
    return (
        users,
        owners,
        {
            (user, owner)
            for user, owner in edges
            if user in users and owner not in (None, user)
        },
    )


def test_influence_matches_twenty_pagerank_iterations(spark, data_dir):
    users, owners, edges = user_links(data_dir)
    out_degree, ranks = Counter(user for user, _ in edges), dict.fromkeys(
        users, 1 / len(users)
    )
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(ranks[user] for user in users if not out_degree[user]) / len(users),
        )
        for user, owner in edges:
            contributions[owner] += ranks[user] / out_degree[user]
        ranks = {user: 0.15 / len(users) + 0.85 * contributions[user] for user in users}
    actual = {
        row[:2]: row.influence
        for row in channel_influence_rank(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {(channel, owner): ranks[owner] for channel, owner in owners.items()}, rel=1e-10
    )


def test_audience_components_match_connected_user_groups(spark, data_dir):
    users, _, edges = user_links(data_dir)
    components = {user: {user} for user in users}
    for user, owner in edges:
        if components[user] is not components[owner]:
            smaller, larger = sorted((components[user], components[owner]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    assert to_multiset(audience_components(spark, data_dir)) == to_multiset(
        (user, min(components[user]), len(components[user])) for user in users
    )


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        frame(spark, EDGES_SCHEMA, [*pairwise(range(2_000)), (-1, -2), (-7, -7)])
    )
    assert to_multiset(components_df) == to_multiset(
        [*((node, 0, 2_000) for node in range(2_000)), (-1, -2, 2), (-2, -2, 2)]
    )


def test_bfs_visits_each_node_in_cycle_once(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_HOPS_PER_REWRITE", 4)
    edges = [*pairwise(range(11)), (10, 0), *((node, 1) for node in range(2, 11))]
    visited_df = breadth_first_search(
        frame(spark, "node bigint", [(0,), (0,)]), frame(spark, EDGES_SCHEMA, edges)
    )
    assert to_multiset(visited_df) == to_multiset(
        [(0, 0, None), *((node, node, node - 1) for node in range(1, 11))]
    )


def test_bfs_recovers_from_shuffle_and_cache_loss_before_each_iteration(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def materialize_after_executor_loss(
        *args, original_materialize=graphs.materialize_counted
    ):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return original_materialize(*args)

    monkeypatch.setattr(graphs, "materialize_counted", materialize_after_executor_loss)
    visited_df = breadth_first_search(
        frame(spark, "node bigint", [(0,)]),
        frame(spark, EDGES_SCHEMA, pairwise(range(3))),
    )
    assert to_multiset(visited_df) == to_multiset([(0, 0, None), (1, 1, 0), (2, 2, 1)])


@pytest.mark.parametrize("least", [3, 6])
def test_core_audience_matches_reference_k_core(spark, data_dir, least):
    edges = {
        (("user", row.user_id), ("channel", row.channel_id))
        for row in read_stored_rows(data_dir, "subscriptions")
    }
    while True:
        degree = Counter(node for edge in edges for node in edge)
        if min(degree.values(), default=least) >= least:
            break
        edges = {edge for edge in edges if all(degree[node] >= least for node in edge)}
    assert to_multiset(
        core_audience(spark, data_dir, least_partners=least)
    ) == to_multiset((*node, count) for node, count in degree.items())


def test_detects_communities_despite_hub_channel(spark, tmp_path):
    rng = Random(2)
    hub_id = 99
    isolated_id = 100
    single_follower_id = 101
    follows = [
        (user, 10 * (user % 3) + offset)
        for user in range(150)
        for offset in rng.sample(range(8), 4)
    ]
    follows += [(user, hub_id) for user in range(150)] + [
        (user, rng.randrange(8)) for user in range(0, 150, 7)
    ]
    follows.append((1, single_follower_id))
    expected = {
        10 * group + member: 10 * group for group in range(3) for member in range(8)
    }
    data_dir = write_tables(
        tmp_path,
        channels=[
            (key, f"channel {key}", None, key)
            for key in (*expected, hub_id, isolated_id, single_follower_id)
        ],
        subscriptions=[
            (key, *pair, at("2024-01-01"), None, None)
            for key, pair in enumerate(follows)
        ],
    )
    rows = channel_communities(spark, data_dir).collect()
    actual = {row.channel_id: row.community_id for row in rows}
    assert actual == expected | {
        hub_id: actual[hub_id],
        isolated_id: isolated_id,
        single_follower_id: 10,
    }
    assert all(
        row.community_size == list(actual.values()).count(row.community_id)
        for row in rows
    )
    assert all(row.converged for row in rows)
    assert not any(
        row.converged
        for row in channel_communities(spark, data_dir, max_iterations=1).collect()
    )


@pytest.mark.parametrize("rivals", [4, 10])
def test_selects_label_with_highest_total_weight_despite_low_per_member_weight(
    spark, monkeypatch, rivals
):
    monkeypatch.setattr(communities, "_MOVING_TENTHS", 10)
    monkeypatch.setattr(communities, "_FIRST_LABELS", 8)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 2)
    pairs = [
        (100 * member + offset, member)
        for member in (1, 2, 3)
        for offset in range(rivals)
    ]
    pairs += [
        (shared_set_id, member) for shared_set_id in (1, 2) for member in (1, 2, 3)
    ]
    labels_df, converged = communities.propagate_labels(
        frame(spark, "set_id bigint, member bigint", pairs), 1
    )
    lowest_peer_labels = {
        set_id: 100 * member + (set_id % 100 == 0) for set_id, member in pairs
    }
    assert (
        dict(labels_df.collect()) == lowest_peer_labels | {1: 2, 2: 1} and not converged
    )


@pytest.mark.parametrize("first_labels", [2, 32])
def test_skipping_stable_sets_and_pruning_labels_preserves_results(
    spark, monkeypatch, first_labels
):
    monkeypatch.setattr(communities, "_FIRST_LABELS", first_labels)
    monkeypatch.setattr(communities, "_RESTING_SETS", 1)
    monkeypatch.setattr(communities, "_RESTING_PER_MOVED", 0)
    rng, num_iterations = Random(3), 4
    sets_by_member = {
        member: {(member + rng.randrange(6)) % 90 for _ in range(3)}
        for member in range(150)
    }
    pairs = [
        (set_id, member)
        for member, set_ids in sets_by_member.items()
        for set_id in set_ids
    ]
    sizes = Counter(set_id for set_id, _ in pairs)
    labels = {
        set_id: set_id for set_id, member in pairs if len(sets_by_member[member]) > 1
    }
    should_update = (
        spark.range(90)
        .selectExpr(
            *(f"pmod(xxhash64({step}, id), 10) < 7" for step in range(num_iterations))
        )
        .collect()
    )
    for step in range(num_iterations):
        votes = {set_id: Counter() for set_id in labels}
        for set_id, member in pairs:
            for other_id in sets_by_member[member] - {set_id}:
                votes[set_id][labels[other_id]] += ceil(
                    10**8 / sqrt(sizes[other_id]) / (len(sets_by_member[member]) - 1)
                )
        for set_id in (set_id for set_id in labels if should_update[set_id][step]):
            labels[set_id] = min(
                (-weight, label != labels[set_id], label)
                for label, weight in votes[set_id].items()
            )[2]
    actual_df, _ = communities.propagate_labels(
        frame(spark, "set_id bigint, member bigint", pairs), num_iterations
    )
    assert dict(actual_df.collect()) == labels


def test_member_weights_are_not_recomputed_for_stable_sets(spark, monkeypatch):
    monkeypatch.setattr(communities, "_RESTING_SETS", 1)
    monkeypatch.setattr(communities, "_RESTING_PER_MOVED", 0)
    original_first_answers = communities._first_answers
    node_counts = []

    def record_node_count(active_sets, weights_df, edges):
        node_counts.append(weights_df.select("node").distinct().count())
        return original_first_answers(active_sets, weights_df, edges)

    monkeypatch.setattr(communities, "_first_answers", record_node_count)
    communities.propagate_labels(
        spark.range(200).selectExpr("id AS set_id", "id DIV 2 AS member"), 3
    )
    assert node_counts[0] == 100 and node_counts[-1] < 75


def test_sample_communities_converge_within_spark_job_limit(spark, sample_dir):
    with recorded_jobs(spark) as jobs:
        assert all(
            row.converged for row in channel_communities(spark, sample_dir).collect()
        )
    assert len(jobs) < 190


def test_bots_following_every_channel_do_not_cause_join_explosion(spark):
    # Generating all channel pairs for a single bot would produce five billion rows.
    session = spark.newSession()
    channels_df = session.range(100_000).selectExpr(
        "id AS channel_id", "'' AS channel_name", "id AS user_id"
    )
    channels_df.createTempView("channels")
    followers_expr = "explode(array(-1, -2, -3, 2 * greatest(channel_id, 1), 2 * greatest(channel_id, 1) + 1)) AS user_id"
    channels_df.selectExpr("channel_id", followers_expr).createTempView("subscriptions")
    assert to_multiset(approx_similar_channels(session, "catalog:")) == to_multiset(
        [(0, 1, 1.0)]
    )
    assert (
        channel_communities(session, "catalog:").filter("converged").count() == 100_000
    )


@pytest.fixture(scope="module")
def sets():
    """Return random sets, each with two high-frequency members, including duplicates and near-duplicates."""
    rng = Random(4)
    member_sets = [
        set(rng.sample(range(40), rng.randint(1, 14)))
        | set(rng.sample([-1, -2, -3], 2))
        for _ in range(60)
    ]
    member_sets += (
        [member_sets[0]] * 20
        + [member_sets[1]] * 2
        + [members ^ {rng.randrange(40)} for members in member_sets[:25]]
    )
    rng.shuffle(member_sets)
    return dict(enumerate(member_sets))


@pytest.fixture
def memberships(spread, sets, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_SIZE", 4)
    return frame(
        spread,
        "set_id bigint, member bigint",
        [(set_id, member) for set_id in sets for member in sets[set_id]],
    )


def pairwise_similarities(sets):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]


@pytest.mark.parametrize("least", [2, 4])
def test_overlapping_sets_match_brute_force(memberships, sets, least):
    actual_df = overlap.find_overlapping_sets(memberships, least)
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairwise_similarities(sets) if pair[2] >= least
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force(memberships, sets, threshold):
    eligible_sets = {
        set_id: members for set_id, members in sets.items() if len(members) >= 4
    }
    actual_df = overlap.find_similar_sets(memberships, threshold, least_size=4)
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairwise_similarities(eligible_sets) if pair[3] >= threshold
    )


def test_member_shared_by_all_sets_generates_no_candidate_pairs(spark):
    # Generating all pairs of sets containing member -1 would produce twenty billion rows.
    memberships_df = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1, id DIV 2)) AS member"
    )
    assert overlap.find_overlapping_sets(memberships_df).count() == 100_000
