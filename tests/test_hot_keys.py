"""Tests for skew handling when one key has a third of the rows, with AQE and automatic broadcast joins disabled."""

import pytest

from castline.jobs import JOBS
from castline.model import TABLES
from castline.operators.inserts import conform_to_schema
from tests.support import (
    assert_matches_plain_sql,
    largest_shuffle_read,
    recorded_jobs,
    without_adaptive_execution,
)

ROWS, PARENTS = 30_000, 600


def skewed_foreign_key_sql(seed):
    return f"if(pmod(xxhash64(id, {seed}), 3) = 0, 0, pmod(xxhash64({seed}, id), {PARENTS}))"


def write_skewed_tables(spark, data_dir, user_id_expr, channel_id_expr, users=PARENTS):
    """Write tables whose user and channel foreign keys are generated by the given SQL expressions."""
    timestamp_expr = "TIMESTAMP_NTZ '2024-06-01' + id * INTERVAL 10 SECONDS"
    user_col = f"{user_id_expr} AS user_id"
    channel_col = f"{channel_id_expr} AS channel_id"
    level_col = "if(id % 10 = 0, 'Follower', 'Subscriber') AS subscription_level"
    table_specs = {
        "users": (
            users,
            "id AS user_id",
            "TIMESTAMP_NTZ '2023-01-01' AS registration_date",
        ),
        "channels": (
            PARENTS,
            "id AS channel_id",
            "id AS user_id",
            "'Ulmet and Brisk' AS channel_name",
        ),
        "chats": (PARENTS, "id AS chat_id", "id AS channel_id"),
        "games": (0, "id"),
        "stream_games": (0, "id"),
        "streams": (
            ROWS,
            "id AS stream_id",
            channel_col,
            f"{timestamp_expr} AS start_datetime",
            "id % 90 AS viewers",
        ),
        "messages": (
            ROWS,
            "id AS message_id",
            user_col,
            f"{channel_id_expr} AS chat_id",
            f"{timestamp_expr} AS timestamp",
        ),
        "subscriptions": (
            ROWS,
            "id AS subscription_id",
            user_col,
            channel_col,
            f"{timestamp_expr} AS subscription_date",
            level_col,
        ),
    }
    for name, (num_rows, *columns) in table_specs.items():
        conform_to_schema(
            spark.range(num_rows).selectExpr(*columns), TABLES[name]
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Dataset in which one user and one channel each account for a third of the rows."""
    return write_skewed_tables(
        spark,
        tmp_path_factory.mktemp("hot"),
        skewed_foreign_key_sql(1),
        skewed_foreign_key_sql(2),
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Dataset with a distinct user per row, so pre-aggregating by user does not reduce the channel skew."""
    return write_skewed_tables(
        spark,
        tmp_path_factory.mktemp("crowded"),
        "id",
        skewed_foreign_key_sql(2),
        users=ROWS,
    )


def max_rows_per_task(spark, job_name, data_dir):
    with recorded_jobs(spark) as job_ids:
        JOBS[job_name](without_adaptive_execution(spark), data_dir).write.format(
            "noop"
        ).mode("append").save()
    return largest_shuffle_read(spark, job_ids)


@pytest.mark.parametrize(
    "name",
    [
        "channel_total_viewers",
        "delete_cascade",
        "merge_duplicate_accounts",
        "messages_by_subscription_level",
        "predict_broadcast_viewers",
        "predict_subscription_lapse",
        "purge_dormant_accounts",
        "subscriber_reach",
    ],
)
def test_each_task_reads_less_than_half_of_hot_key_rows(spark, hot_dir, name):
    assert max_rows_per_task(spark, name, hot_dir) < ROWS / 6


@pytest.mark.parametrize(
    "name", ["channel_scorecard", "detect_chat_bots", "top_chatters_per_channel"]
)
def test_each_task_reads_less_than_half_of_hot_chat_authors(spark, crowded_dir, name):
    assert max_rows_per_task(spark, name, crowded_dir) < ROWS / 6


@pytest.mark.parametrize("name", ["channel_scorecard", "top_chatters_per_channel"])
def test_hot_chat_aggregates_match_plain_sql(spark, crowded_dir, name):
    assert_matches_plain_sql(JOBS[name](spark, crowded_dir), JOBS[name], crowded_dir)


def test_chat_history_handles_author_skew_without_losing_rows(spark, tmp_path):
    job_name = "chat_history"
    data_dir = write_skewed_tables(spark, tmp_path, skewed_foreign_key_sql(1), "4")
    assert max_rows_per_task(spark, job_name, data_dir) < ROWS / 6
    assert_matches_plain_sql(JOBS[job_name](spark, data_dir), JOBS[job_name], data_dir)


def test_follower_conversion_handles_renewal_skew_without_double_counting(
    spark, tmp_path
):
    job_name = "follower_conversion"
    data_dir = write_skewed_tables(
        spark, tmp_path, skewed_foreign_key_sql(1), skewed_foreign_key_sql(1)
    )
    assert max_rows_per_task(spark, job_name, data_dir) < ROWS / 6
    assert_matches_plain_sql(JOBS[job_name](spark, data_dir), JOBS[job_name], data_dir)


def test_large_account_export_is_distributed_across_tasks(spark, hot_dir):
    with recorded_jobs(spark) as job_ids:
        JOBS["export_account_data"](
            without_adaptive_execution(spark), hot_dir, document_bytes=20_000
        )
    # The hot account owns a third of the rows in each of three tables.
    assert largest_shuffle_read(spark, job_ids) < ROWS / 3
