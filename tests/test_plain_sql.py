"""Tests that every job with a plain SQL equivalent returns the same rows as that query."""

import pytest

from castline.jobs import JOBS
from castline.plain_sql import plain_sql
from tests.support import assert_matches_plain_sql

SQL_JOBS = [name for name, job in JOBS.items() if plain_sql(job)]

# Streaming jobs are tested on edge-case data in `test_streaming`, which also splits the input into micro-batches.
SQL_BATCH_JOBS = [name for name in SQL_JOBS if not name.startswith("streaming_")]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_plain_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", SQL_BATCH_JOBS)
def test_matches_sql_on_edge_cases_across_many_partitions(spread, awkward_dir, name):
    assert_matches_plain_sql(JOBS[name](spread, awkward_dir), JOBS[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "archive_old_messages",
        "broadcast_chat_engagement",
        "dump_and_restore_tables",
        "peak_concurrent_broadcasts",
        "subscriber_reach",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_plain_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)
