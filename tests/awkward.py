"""A small edge-case dataset: hot keys, orphaned rows, duplicates, ties, nulls and unusual text.

All names, passwords and chat messages are synthetic, and many are deliberately malformed.
"""

from datetime import timedelta
from random import Random

from castline.model import TABLES
from tests.support import at

# The retention cutoff, New York's DST gap and overlap, and year and month boundaries.
ANCHOR_TIMES = [
    at(text)
    for text in (
        "2024-02-29",
        "2024-03-10 02:00",
        "2023-11-05 01:00",
        "2024-01-01",
        "2024-08-01",
    )
]
OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(0),
    timedelta(seconds=29.5),
    timedelta(seconds=30),
] + [
    timedelta(minutes=minutes)
    for minutes in (-90, -30, 1, 5, 10, 30, 31, 60, 61, 120, 480, 1440, 8640, 10080)
]

TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "\\",
    "\\\\n",
    "\\134",
    "a\tb",
    "a\r\nb\n",
    '"q"',
    "GG",
    "gg  gg",
]
TEXTS += [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🔥 ё タ",
    "\N{BYTE ORDER MARK}a\0b\N{LINE SEPARATOR}c\v",
]
NAMES = ["tavlom42", "Tavlom42", "tavlom42 ", "ann", "", "ёж"]
STATUSES = ["Active", "Active", "Inactive", "active", None]
LEVELS = ["Follower", "Follower", "Subscriber", "Subscriber", "None", None]


class EdgeCaseGenerator(Random):
    def ids(self, count):
        """Return distinct ids with gaps, including negative, zero and beyond-32-bit values. The first is always 4."""
        return [
            4,
            -3,
            0,
            2**40 + 1,
            2**40 + 2,
            *self.sample(range(5, 4 * count), count - 5),
        ]

    def skewed(self, ids):
        """Sample an id, returning the first (the hot key) a third of the time and occasionally a nonexistent one."""
        return self.choices([ids[0], self.choice(ids), 999_999], [33, 62, 5])[0]

    def moment(self):
        return self.choice(ANCHOR_TIMES) + self.choice(OFFSETS)

    def end(self, start):
        return self.choice(
            [None, start + self.choice(OFFSETS), start + self.choice(OFFSETS)]
        )

    def holed(self, *values):
        return tuple(None if self.random() < 0.04 else value for value in values)

    def redelivered(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows


def _generate_stored_tables(rng):
    user_ids, channel_ids, chat_ids, game_ids, stream_ids = (
        rng.ids(count) for count in (70, 25, 25, 12, 90)
    )
    channel_names = [
        "Ulmet and Brisk",
        "Korvane Live",
        "Korvane Live",
        "korvane live",
        "Korvane Live ",
    ]
    channel_names += [f"channel {i // 2}" for i in range(20)]
    stream_game_pairs = sorted(
        {(rng.skewed(stream_ids), rng.skewed(game_ids)) for _ in range(200)}
    )
    return {
        "users": [
            (key, rng.choice(NAMES), f"{key}@example.com", f"l{key}", "x", rng.moment())
            for key in user_ids
        ],
        "channels": [
            (
                key,
                name,
                rng.choice([None, *TEXTS]),
                rng.skewed(user_ids[::-1]) if key != 4 else 4,
            )
            for key, name in zip(channel_ids, channel_names, strict=True)
        ],
        "chats": [(4, 4, None, True)]
        + [
            (
                key,
                rng.skewed(channel_ids[:18]),
                rng.choice([None, *TEXTS]),
                rng.choice([None, True, False]),
            )
            for key in chat_ids[1:]
        ],
        "games": [
            (key, rng.choice(NAMES), rng.choice([None, "Unknown", "RPG", "rpg"]))
            for key in game_ids
        ],
        "streams": [
            (
                key,
                rng.skewed(channel_ids[:15]),
                rng.choice(TEXTS),
                start := rng.moment(),
                rng.end(start),
                rng.choice(["Active", "Completed", "active", None]),
                rng.choice([None, -1, 0, 7, 2**31 - 1]),
            )
            for key in stream_ids
        ],
        "messages": [
            (
                key,
                rng.skewed(chat_ids),
                rng.skewed(user_ids[:35]),
                rng.choice(TEXTS),
                rng.moment(),
            )
            for key in rng.ids(600)
        ],
        "subscriptions": [
            (
                key,
                rng.skewed(user_ids[:45]),
                rng.skewed(channel_ids[:20]),
                rng.moment(),
                rng.choice(STATUSES),
                rng.choice(LEVELS),
            )
            for key in rng.ids(400)
        ],
        "stream_games": [
            (*pair, start := rng.moment(), rng.end(start)) for pair in stream_game_pairs
        ],
    }


def _add_dormant_owner(tables):
    """Add a long-inactive user whose channel still has activity from other users."""
    old_time = at("2023-01-01")
    recent_time = at("2024-08-01")
    tables["users"].append((900, "sleeper", "900@example.com", "l900", "x", old_time))
    tables["channels"].append((900, "asleep", None, 900))
    tables["chats"].append((900, 900, None, None))
    tables["streams"].append((900, 900, "last one", old_time, None, None, None))
    tables["stream_games"].append((900, 4, old_time, None))
    tables["messages"] += [
        (9000, 900, 900, "bye", old_time),
        (9001, 900, 4, "hello?", recent_time),
    ]
    tables["subscriptions"] += [
        (9000, 900, 900, old_time, None, None),
        (9001, 4, 900, recent_time, None, None),
    ]


def _generate_incoming_value(rng, field, stored_ids):
    """Generate a usually valid value from a small domain, so keys collide and parent and child rows load together."""
    if field.type == "bigint":
        is_stored = rng.random() < (0.8 if field.parent else 0.04)
        return (
            rng.choice(stored_ids[field.name])
            if is_stored
            else 5000 + rng.randrange(60)
        )
    if field.allowed:
        return rng.choices(
            [*field.allowed, "", field.allowed[0] + " " * 60], [24, 24, 1, 1]
        )[0]
    if field.max_length:
        text = f"l{rng.randrange(-50, 100)}"
        return rng.choices(
            [text, text + " " * 300, "ё" * field.max_length, " " * 300 + text],
            [40, 5, 2, 1],
        )[0]
    return {
        "string": rng.choice(TEXTS),
        "int": 3,
        "boolean": True,
        "timestamp_ntz": rng.moment(),
    }[field.type]


def _generate_load_rows(rng, stored_ids):
    rows = []
    for row_no in rng.ids(500):
        table = rng.choice(list(TABLES.values()))
        values = rng.holed(
            *(
                _generate_incoming_value(rng, field, stored_ids)
                for field in table.fields
            )
        )
        row = {"viewers": 9, "status": "of another table", "user_id": 4} | dict(
            zip(table.columns, values, strict=True)
        )
        omitted = rng.choice(
            [None, [], ["viewers"], [None, "is_private"], ["Viewers", None]]
        )
        row |= {column: None for column in table.defaults if rng.random() < 0.5}
        table_name = rng.choices([table.name, table.name.title()], [40, 1])[0]
        batch_id = rng.skewed(range(1, 300))
        rows.append(
            row
            | {
                "row_no": row_no,
                "batch_id": batch_id,
                "table_name": table_name,
                "omitted": omitted,
            }
        )
    return rows


def _generate_signups(rng):
    def maybe_pad(text):
        return rng.choices([text, text + " " * 300, "x" * 250 + text], [20, 2, 1])[0]

    rows = []
    for key in rng.ids(200):
        texts = (
            "name",
            f"{rng.skewed(range(-9, 60))}@example.com",
            f"l{rng.randrange(90)}",
        )
        rows.append((key, *rng.holed(*map(maybe_pad, texts), "x", rng.moment())))
    return rows


def _generate_message_feed(rng, ids):
    rows = []
    for key in [*range(10_000, 10_600), *ids["message_id"][:20]]:
        chat_id = rng.skewed(ids["chat_id"])
        user_id = rng.skewed(ids["user_id"])
        sent_at = rng.moment()
        rows.append(
            (
                key,
                *rng.holed(chat_id, user_id, rng.choice(TEXTS), sent_at),
                sent_at + rng.choice(OFFSETS),
            )
        )
    for i in range(30):
        sent_at = ANCHOR_TIMES[1] + timedelta(seconds=3 * i)
        rows.append((20_000 + i, 4, 0, rng.choice([None, *TEXTS]), sent_at, sent_at))
    return rows


def _generate_subscription_changes(rng, ids):
    rows = []
    subscription_ids = [*ids["subscription_id"][:80], *range(7000, 7040)]
    for key in rng.ids(300):
        changed_at = rng.moment()
        foreign_keys = (rng.skewed(ids["user_id"]), rng.skewed(ids["channel_id"]))
        state = (
            *foreign_keys,
            rng.choice([changed_at, rng.moment()]),
            rng.choice(STATUSES),
            rng.choice(LEVELS),
        )
        rows.append(
            (
                key,
                changed_at,
                rng.random() < 0.25,
                rng.skewed(subscription_ids),
                *rng.holed(*state),
            )
        )
    return rows


def _generate_backup_rows(rng, tables):
    """Generate a backup with missing rows, duplicates, nulls, altered keys and junk in other tables' columns."""
    rows = []
    for name, table in TABLES.items():
        for row in tables[name] + rng.sample(tables[name], 8):
            values = rng.holed(rng.choices([row[0], row[0] + 1], [9, 1])[0], *row[1:])
            extra_fields = {
                "genre": rng.choice(TEXTS),
                "table_name": rng.choices([name, name.title()], [20, 1])[0],
            }
            rows.append(
                extra_fields
                | dict(zip(table.columns, values, strict=True))
                | {"entry_no": len(rows)}
            )
    return rows


def generate_edge_case_tables(seed):
    """Generate all thirteen tables as lists of rows."""
    rng = EdgeCaseGenerator(seed)
    tables = _generate_stored_tables(rng)
    _add_dormant_owner(tables)
    ids = {
        table.serial_key: [row[0] for row in tables[name]]
        for name, table in TABLES.items()
        if table.serial_key
    }
    return tables | {
        "load_rows": _generate_load_rows(rng, ids),
        "signups": rng.redelivered(_generate_signups(rng)),
        "message_feed": rng.redelivered(_generate_message_feed(rng, ids)),
        "subscription_changes": rng.redelivered(
            _generate_subscription_changes(rng, ids)
        ),
        "backup_rows": _generate_backup_rows(rng, tables),
    }
