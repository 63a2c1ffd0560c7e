"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from math import ceil, floor

import pytest

from castline.plans.insights.summaries import (
    approx_channel_chatters,
    approx_message_length_quantiles,
)
from castline.sources.database import read_tables
from tests.support import at, read_stored_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one chat of synthetic messages with too many distinct authors for the sketches to remain exact."""
    messages = [
        (
            key,
            1,
            key % 40_000 * 7,
            "x" * (key * key % 211),
            at(f"2024-0{key % 3 + 1}-01"),
        )
        for key in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        chats=[(1, 1, None, None)],
        messages=messages,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_chatter_counts_are_within_tolerance(spark, data_dir, target):
    channel_by_chat = {
        chat.chat_id: chat.channel_id for chat in read_stored_rows(data_dir, "chats")
    }
    authors = defaultdict(list)
    for message in read_stored_rows(data_dir, "messages"):
        if message.chat_id in channel_by_chat:
            for period in (f"{message.timestamp:%Y-%m}", "all"):
                authors[channel_by_chat[message.chat_id], period].append(
                    message.user_id
                )

    rows = approx_channel_chatters(spark, data_dir, target=target).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(user_ids)) for key, user_ids in authors.items()
    )
    for row in rows:
        assert row.approx_chatters == pytest.approx(
            len(set(authors[row[:2]])), rel=0.05, abs=2
        )
    assert read_tables(spark, target)["chatter_sketches"].count() == sum(
        period != "all" for _, period in authors
    )


def test_approx_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    for message in read_stored_rows(data_dir, "messages"):
        lengths[message.chat_id].append(len(message.message_text))

    rows = approx_message_length_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (chat_id, len(values), max(values)) for chat_id, values in lengths.items()
    )
    for row in rows:
        sorted_lengths = sorted(lengths[row.chat_id])
        count = row.message_count
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (
                estimate
                in sorted_lengths[
                    max(floor((q - 0.005) * count) - 1, 0) : ceil((q + 0.005) * count)
                ]
            )
