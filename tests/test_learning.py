"""Tests that models outperform their baselines on held-out rows without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import log1p
from statistics import fmean

import numpy as np
import pytest

from castline.model import TABLES
from castline.plans.learning.bots import detect_chat_bots
from castline.plans.learning.genres import infer_game_genres
from castline.plans.learning.lapses import predict_subscription_lapse
from castline.plans.learning.recommendations import recommend_channels
from castline.plans.learning.segments import segment_users
from castline.plans.learning.viewers import predict_broadcast_viewers
from castline.sources.database import read_tables
from tests.support import at, to_multiset, ids, read_stored_rows, write_tables

AUGUST, JULY = at("2024-08-01"), at("2024-07-01")


def copy_with_transform(data_dir, output_dir, table_name, transform):
    """Copy the stored tables to `output_dir`, applying `transform` to every row of `table_name`."""
    tables = {table: read_stored_rows(data_dir, table) for table in TABLES}
    return write_tables(
        output_dir,
        **tables | {table_name: [transform(row) for row in tables[table_name]]},
    )


def followed_by_user(data_dir):
    train_follows = defaultdict(set)
    test_follows = defaultdict(set)
    for row in read_stored_rows(data_dir, "subscriptions"):
        (train_follows if row.subscription_date < AUGUST else test_follows)[
            row.user_id
        ].add(row.channel_id)
    return dict(train_follows), test_follows


def validate_suggestions(result_df, train_follows):
    recommendations = defaultdict(list)
    train_channels = set().union(*train_follows.values())
    for row in sorted(result_df.collect()):
        recommendations[row.user_id].append(row)
    assert set(recommendations) <= set(train_follows)
    for user, channels in train_follows.items():
        rows, candidates = recommendations[user], train_channels - channels
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.channel_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        user: {row.channel_id for row in rows} for user, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir, target):
    train_follows, test_follows = followed_by_user(sample_dir)
    recommendations = validate_suggestions(
        recommend_channels(spark, sample_dir, target=target), train_follows
    )
    follower_counts = Counter(
        channel for channels in train_follows.values() for channel in channels
    )
    ranking = sorted(
        follower_counts, key=lambda channel: (-follower_counts[channel], channel)
    )
    ground_truth = {
        user: new_follows
        for user in train_follows
        if (new_follows := test_follows[user] - train_follows[user])
    }

    model_hit_rate = fmean(
        bool(new_follows & recommendations[user])
        for user, new_follows in ground_truth.items()
    )
    baseline_hit_rate = fmean(
        not new_follows.isdisjoint(
            [channel for channel in ranking if channel not in train_follows[user]][:10]
        )
        for user, new_follows in ground_truth.items()
    )
    assert model_hit_rate > 2 * baseline_hit_rate
    assert to_multiset(read_tables(spark, target)["suggestion_quality"]) == to_multiset(
        [(len(ground_truth), model_hit_rate, baseline_hit_rate)]
    )


def test_recommendations_match_brute_force_top_k(spark, small_dir):
    histories = defaultdict(dict)
    transition_counts = Counter()
    for row in sorted(
        read_stored_rows(small_dir, "subscriptions"),
        key=lambda row: (row.subscription_date, row.channel_id),
    ):
        if row.subscription_date < AUGUST:
            histories[row.user_id].setdefault(row.channel_id)
    follower_counts = Counter(
        channel for history in histories.values() for channel in history
    )
    for history in histories.values():
        transition_counts.update([*pairwise(history), *pairwise(reversed(history))])

    def score(history, channel):
        return max(
            transition_counts[followed, channel] / (follower_counts[followed] + 5)
            for followed in history
        ) + follower_counts[channel] / len(histories)

    expected = [
        (user, rank, channel, -negated_score)
        for user, history in histories.items()
        for rank, (negated_score, channel) in enumerate(
            sorted(
                (-score(history, candidate), candidate)
                for candidate in follower_counts.keys() - history
            )[:2],
            1,
        )
    ]
    assert to_multiset(recommend_channels(spark, small_dir, count=2)) == to_multiset(
        expected
    )


def test_recommendations_ignore_held_out_subscriptions(spark, awkward_dir, tmp_path):
    def mask_test_channel(row):
        return row._replace(channel_id=0) if row.subscription_date >= AUGUST else row

    result_df = recommend_channels(spark, awkward_dir)
    validate_suggestions(result_df, followed_by_user(awkward_dir)[0])
    assert to_multiset(result_df) == to_multiset(
        recommend_channels(
            spark,
            copy_with_transform(
                awkward_dir, tmp_path, "subscriptions", mask_test_channel
            ),
        )
    )


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_lapse_model_beats_subscription_age_baseline(spark, sample_dir, target):
    predictions = {
        row.subscription_id: row
        for row in predict_subscription_lapse(
            spark, sample_dir, target=target
        ).collect()
    }
    test_rows = [
        row
        for row in read_stored_rows(sample_dir, "subscriptions")
        if predictions[row.subscription_id].split == "test"
    ]
    labels = [row.subscription_status == "Inactive" for row in test_rows]
    probabilities = [
        predictions[row.subscription_id].lapse_probability for row in test_rows
    ]

    model_auc = area_under_roc(probabilities, labels)
    baseline_auc = area_under_roc(
        [(AUGUST - row.subscription_date).total_seconds() for row in test_rows], labels
    )
    assert model_auc > baseline_auc and fmean(probabilities) == pytest.approx(
        fmean(labels), abs=0.05
    )
    assert read_tables(spark, target)["lapse_quality"].first()[:2] == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_lapse_model_scores_every_row_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    def get_split(row):
        is_labelled = row.subscription_status in ("Active", "Inactive")
        return (
            "unlabelled"
            if not is_labelled
            else "train" if row.subscription_id % 5 else "test"
        )

    def mask_test_label(row):
        return (
            row._replace(subscription_status="Inactive")
            if get_split(row) == "test"
            else row
        )

    predictions, masked_predictions = (
        {
            row[:2]: row.lapse_probability
            for row in predict_subscription_lapse(spark, data_dir).collect()
        }
        for data_dir in (
            awkward_dir,
            copy_with_transform(
                awkward_dir, tmp_path, "subscriptions", mask_test_label
            ),
        )
    )
    assert set(predictions) == {
        (row.subscription_id, get_split(row))
        for row in read_stored_rows(awkward_dir, "subscriptions")
    }
    assert all(
        0 <= probability <= 1 for probability in predictions.values()
    ) and predictions == pytest.approx(masked_predictions)


def test_viewer_model_beats_mean_baseline(spark, sample_dir, target):
    labelled_rows = [
        row
        for row in read_stored_rows(sample_dir, "streams")
        if row.viewers is not None and row.viewers >= 0
    ]
    train_mean = fmean(
        log1p(row.viewers) for row in labelled_rows if row.start_datetime < JULY
    )
    predictions = {
        row.stream_id: row[2]
        for row in predict_broadcast_viewers(spark, sample_dir, target=target).collect()
    }
    test_rows = [row for row in labelled_rows if row.start_datetime >= JULY]

    model_mae = fmean(
        abs(log1p(predictions[row.stream_id]) - log1p(row.viewers)) for row in test_rows
    )
    baseline_mae = fmean(abs(train_mean - log1p(row.viewers)) for row in test_rows)
    assert model_mae < 0.6 * baseline_mae
    assert read_tables(spark, target)["viewer_quality"].first()[:3] == pytest.approx(
        (len(test_rows), model_mae, baseline_mae)
    )


def test_viewer_model_scores_every_held_out_stream_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    def mask_test_label(row):
        return row._replace(viewers=1) if row.start_datetime >= JULY else row

    predictions, masked_predictions = (
        {
            row.stream_id: row.predicted_viewers
            for row in predict_broadcast_viewers(spark, data_dir).collect()
        }
        for data_dir in (
            awkward_dir,
            copy_with_transform(awkward_dir, tmp_path, "streams", mask_test_label),
        )
    )
    assert set(predictions) == {
        row.stream_id
        for row in read_stored_rows(awkward_dir, "streams")
        if row.start_datetime >= JULY
    }
    assert all(
        0 <= viewers < 2**32 for viewers in predictions.values()
    ) and predictions == pytest.approx(masked_predictions)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, target, data):
    data_dir = request.getfixturevalue(data)
    channel_owners = {
        row.channel_id: row.user_id for row in read_stored_rows(data_dir, "channels")
    }
    activity_counts = [
        Counter(row.user_id for row in read_stored_rows(data_dir, name))
        for name in ("messages", "subscriptions")
    ]
    activity_counts.append(
        Counter(
            channel_owners.get(row.channel_id)
            for row in read_stored_rows(data_dir, "streams")
        )
    )
    rows = sorted(segment_users(spark, data_dir, target=target).collect())
    assert [row[:4] for row in rows] == [
        (user, *(counts[user] for counts in activity_counts))
        for user in ids(data_dir, "users")
    ]

    features = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2
    stored_segments = np.array(
        sorted(read_tables(spark, target)["user_segments"].collect())
    )
    assert stored_segments[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(segments), centroids])
    )


@pytest.mark.parametrize("kinds", [1, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, kinds
):
    timestamp = at("2024-01-01")
    # The accounts and chat messages are synthetic.
    data_dir = write_tables(
        tmp_path,
        users=[
            (key, "u", f"{key}@example.com", f"l{key}", "x", timestamp)
            for key in range(300)
        ],
        messages=[
            (10 * user + i, 1, user, "hi", timestamp)
            for user in range(kinds)
            for i in range(user)
        ],
    )
    assert {row[1::3] for row in segment_users(spark, data_dir).collect()} == {
        (count, count) for count in range(kinds)
    }


def test_genre_model_is_accurate_and_imputes_only_missing_genres(
    spark, sample_dir, target
):
    games = {row.game_id: row for row in read_stored_rows(sample_dir, "games")}
    rows = infer_game_genres(spark, sample_dir, target=target).collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert (
        fmean(
            row.predicted_genre == games[row.game_id].genre
            for row in test_rows
            if row.stream_count >= 5
        )
        >= 0.85
    )

    predictions = {row.game_id: row.predicted_genre for row in rows}
    tables = read_tables(spark, target)
    assert to_multiset(tables["games"]) == to_multiset(
        game._replace(genre=game.genre or predictions.get(game_id))
        for game_id, game in games.items()
    )
    accuracy = fmean(
        row.predicted_genre == games[row.game_id].genre for row in test_rows
    )
    assert to_multiset(tables["genre_quality"]) == to_multiset(
        [(len(test_rows), accuracy)]
    )


def test_genre_model_does_not_leak_test_labels(spark, awkward_dir, tmp_path):
    def mask_test_label(game):
        return game if game.game_id % 5 else game._replace(genre="Hidden")

    data_dir = copy_with_transform(awkward_dir, tmp_path, "games", mask_test_label)
    stream_ids = set(ids(data_dir, "streams"))
    game_ids = set(ids(data_dir, "games"))
    valid_links = [
        link
        for link in read_stored_rows(data_dir, "stream_games")
        if link.stream_id in stream_ids and link.game_id in game_ids
    ]
    rows = infer_game_genres(spark, data_dir).collect()
    assert {row.game_id: row.stream_count for row in rows} == Counter(
        link.game_id for link in valid_links
    )
    assert {row.predicted_genre for row in rows} <= {"Unknown", "RPG", "rpg"}


def test_detects_each_bot_type_without_false_positives(spark, tmp_path):
    start, hour = at("2024-01-01"), timedelta(hours=1)
    flood_bot = 501
    repeat_bot = 502
    multi_channel_bot = 503
    # The accounts and chat messages are synthetic.
    messages = [
        (user % 3, user, f"thought {i % 9}", start + i * hour)
        for user in range(500)
        for i in range(10)
    ]
    messages += [
        (1, flood_bot, f"spam {i}", start + timedelta(seconds=i)) for i in range(50)
    ]
    messages += [(1, repeat_bot, "buy now", start + i * hour) for i in range(50)]
    messages += [
        (i, multi_channel_bot, f"hello {i}", start + i * hour) for i in range(50)
    ]
    data_dir = write_tables(
        tmp_path,
        users=[
            (key, "u", f"{key}@example.com", f"l{key}", "x", start)
            for key in range(510)
        ],
        chats=[(key, key, None, None) for key in range(50)],
        messages=[(key, *message) for key, message in enumerate(messages)],
    )
    rows = {row.user_id: row for row in detect_chat_bots(spark, data_dir).collect()}
    assert len(rows) == 503 and all(0 <= row.bot_score <= 1 for row in rows.values())
    assert {user for user, row in rows.items() if row.suspected} == {
        flood_bot,
        repeat_bot,
        multi_channel_bot,
    }
    assert (
        rows[flood_bot].peak_minute_messages,
        rows[repeat_bot].repeated_messages,
        rows[multi_channel_bot].channels,
    ) == (50, 49, 50)
