"""Tests for classifying watched accounts as bots or humans. All chat messages here are synthetic test data."""

from datetime import timedelta
from math import log1p
from statistics import fmean

import pytest

from castline.model import SCHEMAS
from castline.plans.learning.moderation import (
    classify_watched_accounts,
    compute_author_features,
)
from castline.sources.database import read_tables
from tests.support import (
    at,
    to_multiset,
    frame,
    ids,
    largest_shuffle_read,
    recorded_jobs,
    read_stored_rows,
    without_adaptive_execution,
    write_tables,
)

# Ten seconds before daylight saving time starts in the session time zone.
START = at("2024-03-10 01:59:50")

# (seconds since START, chat ID, message text)
SPAM_MESSAGES = [
    (0, 1, "cheap viewers for you 17"),
    (10, 2, "CHEAP VIEWERS, for you! 4"),
    (21, 2, "cheap viewers for you 17"),
    (21, 3, "hi"),
    (3_700, 4, "hi"),
    (3_800, 4, "это совсем другая строка"),
]
LINES = [
    (message_id, chat_id, 1, text, START + timedelta(seconds=offset))
    for message_id, (offset, chat_id, text) in enumerate(SPAM_MESSAGES)
]
LINES += [(9, 1, 2, "", START)]


def test_author_features_match_hand_computed_values(spread):
    assert to_multiset(
        compute_author_features(frame(spread, SCHEMAS["held_messages"], LINES[::-1]))
    ) == to_multiset(
        [
            (
                1,
                6,
                4 / 6,
                3 / 6,
                1 / 6,
                fmean(map(log1p, [10, 11, 0, 100])),
                1 / 2,
                2 / 4,
            ),
            (2, 1, 0.0, 0.0, 0.0, None, None, None),
        ]
    )


def test_message_burst_with_identical_timestamps_is_split_across_tasks(spark):
    messages_df = (
        without_adaptive_execution(spark)
        .range(30_000)
        .selectExpr(
            "id AS message_id",
            "1L AS chat_id",
            "if(id % 3 = 0, 0, id) AS user_id",
            "concat('cheap viewers for you ', id) AS message_text",
            "TIMESTAMP_NTZ '2024-06-01' AS timestamp",
        )
    )
    with recorded_jobs(spark) as jobs:
        spammer_features = min(compute_author_features(messages_df).collect())
    assert (
        tuple(spammer_features) == (0, 10_000, 1, 1, 0.9999, 0, 1, 0)
        and largest_shuffle_read(spark, jobs) < 5_000
    )


def test_detects_held_out_bots_without_label_leakage(
    spark, sample_dir, tmp_path, target
):
    predictions = classify_watched_accounts(spark, sample_dir, target=target).collect()
    tables = {
        name: read_stored_rows(sample_dir, name)
        for name in ("users", "held_messages", "account_reviews")
    }
    watched_ids = {message.user_id for message in tables["held_messages"]} & set(
        ids(sample_dir, "users")
    )
    assert sorted(row.user_id for row in predictions) == sorted(watched_ids)

    holdout = {row.user_id: row for row in predictions if row.split == "test"}
    bot_scores, human_scores = (
        [row.bot_probability for row in holdout.values() if row.verdict == v]
        for v in ("Bot", "Human")
    )
    auc = fmean(
        (bot > human) + (bot == human) / 2
        for bot in bot_scores
        for human in human_scores
    )
    metrics = read_tables(spark, target)["bot_quality"].first()
    assert metrics.model_auc == pytest.approx(auc) and auc > max(
        0.85, metrics.volume_auc
    )

    opposite_verdict = {"Bot": "Human", "Human": "Bot"}
    tables["account_reviews"] = [
        (
            review._replace(verdict=opposite_verdict[review.verdict])
            if review.user_id in holdout
            else review
        )
        for review in tables["account_reviews"]
    ]
    mislabelled_predictions = classify_watched_accounts(
        spark, write_tables(tmp_path / "misjudged", **tables)
    ).collect()
    assert to_multiset(
        (row.user_id, row.bot_probability) for row in mislabelled_predictions
    ) == to_multiset((row.user_id, row.bot_probability) for row in predictions)
    assert (
        fmean(row.disputed for row in mislabelled_predictions if row.split == "test")
        > 0.5
    )
    assert fmean(row.disputed for row in holdout.values()) < 0.1


def test_known_accounts_get_neutral_probability_without_training_labels(
    spark, tmp_path
):
    users = [(1, "u", "u@example.com", "u", "x", START)]
    reviews = [(1, START, "Unsure"), (2, START, "Bot")]
    data_dir = write_tables(
        tmp_path, users=users, held_messages=LINES, account_reviews=reviews
    )
    assert [
        row[:5] for row in classify_watched_accounts(spark, data_dir).collect()
    ] == [(1, "Unsure", "unlabelled", 0.5, False)]
