"""Tests for command-line argument parsing."""

from datetime import date

from castline.cli import build_parser
from castline.sources.feeds import FeedOptions


def test_parses_options_by_type():
    def parse(*arguments):
        return build_parser().parse_args(arguments)

    assert parse("old_messages", "data", "--as-of", "2025-01-31").as_of == date(
        2025, 1, 31
    )
    assert date.today() <= parse("old_messages", "data", "--as-of", "today").as_of
    assert parse("old_messages", "data").months == 6
    assert parse("user_subscriptions", "data", "--username", "42").username == "42"
    assert parse("table_scan", "data", "--columns", '["chat_id"]').columns == [
        "chat_id"
    ]
    streaming_args = parse(
        "streaming_chat_activity", "data", "--pace", '{"poll_every": "1 minute"}'
    )
    assert streaming_args.pace == FeedOptions(poll_every="1 minute")
