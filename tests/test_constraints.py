"""Tests that constraint checks on large tables find every violation with bounded shuffle reads per task."""

import pytest

from castline.model import TABLES
from castline.operators import skew
from castline.operators.constraints import find_added_violations, violations
from castline.operators.inserts import conform_to_schema
from tests.support import to_multiset, largest_shuffle_read, recorded_jobs

ROWS = 20_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", ROWS // 10, raising=False)


def chats(spark, num_rows, chat_id_expr, channel_id_expr):
    df = spark.range(num_rows).selectExpr(
        f"{chat_id_expr} AS chat_id", f"{channel_id_expr} AS channel_id"
    )
    return conform_to_schema(df, TABLES["chats"])


def run_audit(spark, chats_df, channels):
    """Return the constraint violations in `chats_df` and the maximum shuffle records read by any task."""
    with recorded_jobs(spark) as job_ids:
        violation_rows = to_multiset(
            violations(
                {
                    "chats": chats_df,
                    "channels": spark.range(channels).toDF("channel_id"),
                },
                ["chats"],
            )
        )
    return violation_rows, largest_shuffle_read(spark, job_ids)


def test_primary_key_check_bounds_task_size_under_skew(spark):
    chat_id_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id = 3 THEN 1 WHEN id <> 5 THEN id END"
    )
    actual, max_shuffle_read = run_audit(
        spark, chats(spark, ROWS, chat_id_expr, "0"), channels=1
    )
    key_violations = [
        ("chats", "primary_key", *key_and_count)
        for key_and_count in (("0", ROWS // 2), ("1", 2), ("null", 1))
    ]
    assert actual == to_multiset(
        [*key_violations, ("chats", "not_null:chat_id", "null", 1)]
    )
    assert max_shuffle_read < ROWS / 5


def test_foreign_key_check_bounds_task_size_under_skew(spark):
    channel_id_expr = "CASE WHEN id % 4 = 0 THEN -1 WHEN id % 4 = 1 THEN 7 WHEN id = 2 THEN -2 ELSE id END"
    actual, max_shuffle_read = run_audit(
        spark, chats(spark, ROWS, "id", channel_id_expr), channels=ROWS
    )
    assert actual == to_multiset(
        ("chats", "foreign_key:channel_id", *key_and_count)
        for key_and_count in (("-1", ROWS // 4), ("-2", 1))
    )
    assert max_shuffle_read < ROWS / 5


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_reports_only_duplicate_keys_involving_added_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    added_df = chats(spark, 4, "array(5, -1, -1, -2)[int(id)]", "0")
    tables = {
        "chats": chats(spark, ROWS, "id DIV 2", "0").union(added_df),
        "channels": spark.range(1).toDF("channel_id"),
    }
    expected = [("chats", "primary_key", "5", 3), ("chats", "primary_key", "-1", 2)]
    assert to_multiset(
        find_added_violations(tables, {"chats": added_df})
    ) == to_multiset(expected)
