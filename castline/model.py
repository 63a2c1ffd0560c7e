"""Table schemas and integrity constraints for the service.

Parquet does not enforce constraints, so they are declared here as metadata. The check, load and delete jobs are
all driven by these declarations, so a constraint added here is enforced everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

# Allowed non-null values for the status and level columns.
STREAM_STATUSES = ("Active", "Completed")
SUBSCRIPTION_STATUSES = ("Active", "Inactive")
SUBSCRIPTION_LEVELS = ("Follower", "Subscriber")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    A foreign key references its `parent` table and has the same name as that table's primary key. Child rows
    block deletion of their parent unless the foreign key has `cascade` set.
    """

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: int | bool | None = None
    unique: bool = False
    parent: str | None = None
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A stored table. A single-column primary key is serial. If `dated_by` is set, data is partitioned by month."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def serial_key(self) -> str | None:
        return self.key[0] if len(self.key) == 1 else None

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def allowed_values(self) -> dict[str, tuple[str, ...]]:
        return {field.name: field.allowed for field in self.fields if field.allowed}

    @property
    def defaults(self) -> dict[str, int | bool]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


USERS = Table(
    "users",
    key=("user_id",),
    fields=(
        Field("user_id", "bigint"),
        Field("username", "string", max_length=255),
        Field("email", "string", max_length=255, unique=True),
        Field("login", "string", max_length=255, unique=True),
        Field("password", "string", max_length=255),
        Field("registration_date", "timestamp_ntz"),
    ),
)

CHANNELS = Table(
    "channels",
    key=("channel_id",),
    fields=(
        Field("channel_id", "bigint"),
        Field("channel_name", "string", max_length=255, unique=True),
        Field("channel_description", "string", required=False),
        Field("user_id", "bigint", unique=True, parent="users", cascade=True),
    ),
)

CHATS = Table(
    "chats",
    key=("chat_id",),
    fields=(
        Field("chat_id", "bigint"),
        Field("channel_id", "bigint", parent="channels"),
        Field("chat_rules", "string", required=False),
        Field("is_private", "boolean", required=False, default=False),
    ),
)

GAMES = Table(
    "games",
    key=("game_id",),
    fields=(
        Field("game_id", "bigint"),
        Field("game_name", "string", max_length=255),
        Field("genre", "string", required=False, max_length=100),
    ),
)

STREAMS = Table(
    "streams",
    key=("stream_id",),
    fields=(
        Field("stream_id", "bigint"),
        Field("channel_id", "bigint", parent="channels"),
        Field("stream_title", "string", max_length=255),
        Field("start_datetime", "timestamp_ntz"),
        Field("end_datetime", "timestamp_ntz", required=False),
        Field(
            "status", "string", required=False, max_length=20, allowed=STREAM_STATUSES
        ),
        Field("viewers", "int", required=False, default=0),
    ),
)

MESSAGES = Table(
    "messages",
    key=("message_id",),
    fields=(
        Field("message_id", "bigint"),
        Field("chat_id", "bigint", parent="chats"),
        Field("user_id", "bigint", parent="users"),
        Field("message_text", "string"),
        Field("timestamp", "timestamp_ntz"),
    ),
    dated_by="timestamp",
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    key=("subscription_id",),
    fields=(
        Field("subscription_id", "bigint"),
        Field("user_id", "bigint", parent="users"),
        Field("channel_id", "bigint", parent="channels"),
        Field("subscription_date", "timestamp_ntz"),
        Field(
            "subscription_status",
            "string",
            required=False,
            max_length=20,
            allowed=SUBSCRIPTION_STATUSES,
        ),
        Field(
            "subscription_level",
            "string",
            required=False,
            max_length=50,
            allowed=SUBSCRIPTION_LEVELS,
        ),
    ),
    dated_by="subscription_date",
)

STREAM_GAMES = Table(
    "stream_games",
    key=("stream_id", "game_id"),
    fields=(
        Field("stream_id", "bigint", parent="streams"),
        Field("game_id", "bigint", parent="games"),
        Field("started_at", "timestamp_ntz"),
        Field("ended_at", "timestamp_ntz", required=False),
    ),
)

# Topological order: every table comes after its parents.
TABLES = {
    table.name: table
    for table in (
        USERS,
        CHANNELS,
        CHATS,
        GAMES,
        STREAMS,
        MESSAGES,
        SUBSCRIPTIONS,
        STREAM_GAMES,
    )
}


def group_tables_by_dependency() -> list[list[Table]]:
    """Group tables by dependency depth. Tables in a group reference only earlier groups and can run concurrently."""
    depth: dict[str, int] = {}
    for table in TABLES.values():
        depth[table.name] = max(
            (depth[field.parent] + 1 for field in table.foreign_keys), default=0
        )
    return [
        [TABLES[name] for name in depth if depth[name] == level]
        for level in sorted(set(depth.values()))
    ]


# The union of all stored tables' columns. Columns with the same name have the same type.
STORED_COLUMNS = {
    field.name: field.type for table in TABLES.values() for field in table.fields
}
_ALL_FIELDS = ", ".join(
    f"{name} {column_type}" for name, column_type in STORED_COLUMNS.items()
)

# Staging tables of unvalidated rows. Each row of `load_rows` targets the table given by its
# `table_name`, and only that table's columns are used.
INCOMING_SCHEMAS = {
    "load_rows": f"row_no bigint, batch_id bigint, table_name string, omitted array<string>, {_ALL_FIELDS}",
    "signups": "request_id bigint, username string, email string, login string, password string, "
    "registration_date timestamp_ntz",
    "message_feed": f"{MESSAGES.schema}, received_at timestamp_ntz",
    "subscription_changes": "change_id bigint, changed_at timestamp_ntz, is_deleted boolean, "
    + SUBSCRIPTIONS.schema,
}

# An earlier snapshot of all stored tables, combined in the same wide layout as `load_rows`.
BACKUP_SCHEMAS = {"backup_rows": f"entry_no bigint, table_name string, {_ALL_FIELDS}"}

# Chat messages held because their author is on a watchlist, and moderator verdicts on those authors.
MODERATION_SCHEMAS = {
    "held_messages": MESSAGES.schema,
    "account_reviews": "user_id bigint, reviewed_at timestamp_ntz, verdict string",
}

SCHEMAS = {name: table.schema for name, table in TABLES.items()}
SCHEMAS |= INCOMING_SCHEMAS | BACKUP_SCHEMAS | MODERATION_SCHEMAS
