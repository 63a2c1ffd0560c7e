"""Row-by-row reference implementation of the load rules in pure Python, used to verify the set-based jobs."""

from collections import Counter, defaultdict
from itertools import count

from castline.model import TABLES, USERS
from tests.support import read_stored_rows


def trim_excess_spaces(text, max_length):
    return (
        text[:max_length]
        if text is not None and not text[max_length:].strip(" ")
        else text
    )


def prepare_row(record):
    """Convert an input record to a dict of its target table's columns, or return None if the table is unknown."""
    if record.table_name not in TABLES:
        return None
    row = {}
    for field in TABLES[record.table_name].fields:
        value = getattr(record, field.name)
        if value is None and field.name in (record.omitted or []):
            value = field.default
        row[field.name] = (
            trim_excess_spaces(value, field.max_length) if field.max_length else value
        )
    return row


def find_row_violations(table, row):
    values = [(field, row[field.name]) for field in table.fields]
    non_null = [(field, value) for field, value in values if value is not None]
    return (
        [
            f"not_null:{field.name}"
            for field, value in values
            if field.required and value is None
        ]
        + [
            f"max_length:{field.name}"
            for field, value in non_null
            if field.max_length and len(value) > field.max_length
        ]
        + [
            f"allowed_values:{field.name}"
            for field, value in non_null
            if field.allowed and value not in field.allowed
        ]
    )


def key_of(table, row):
    return table.name, table.key, tuple(row[column] for column in table.key)


def unique_values(table, row):
    return {(table.name, (column,), (row[column],)) for column in table.unique_columns}


def unique_keys(table, row):
    return {
        key
        for key in {key_of(table, row)} | unique_values(table, row)
        if None not in key[2]
    }


def needs(table, row):
    return {
        (fk.parent, (fk.name,), (row[fk.name],))
        for fk in table.foreign_keys
        if row[fk.name] is not None
    }


def count_stored_unique_keys(data_dir):
    return Counter(
        key
        for name, table in TABLES.items()
        for row in read_stored_rows(data_dir, name)
        for key in unique_keys(table, row._asdict())
    )


def audit(data_dir):
    key_counts = count_stored_unique_keys(data_dir)
    violation_counts = Counter()
    for name, table in TABLES.items():
        for row in (row._asdict() for row in read_stored_rows(data_dir, name)):
            row_key = ",".join(
                "null" if part is None else str(part) for part in key_of(table, row)[2]
            )
            violation_counts.update(
                (name, rule, row_key) for rule in find_row_violations(table, row)
            )
            if key_counts[key_of(table, row)] != 1:
                violation_counts[name, "primary_key", row_key] += 1
            key_violations = [
                ("unique", value)
                for value in unique_values(table, row)
                if key_counts[value] > 1
            ]
            key_violations += [
                ("foreign_key", value)
                for value in needs(table, row)
                if not key_counts[value]
            ]
            violation_counts.update(
                (name, f"{constraint}:{column}", str(value))
                for constraint, (_, (column,), (value,)) in key_violations
            )
    return [
        (*violation, row_count) for violation, row_count in violation_counts.items()
    ]


def batch_load(data_dir):
    """Return the outcome of each batch and the committed rows by table."""
    existing_keys = count_stored_unique_keys(data_dir).keys()
    batches = defaultdict(list)
    for record in sorted(
        read_stored_rows(data_dir, "load_rows"),
        key=lambda record: (record.batch_id, record.row_no),
    ):
        batches[record.batch_id].append(
            (TABLES.get(record.table_name), prepare_row(record))
        )

    outcomes = []
    committed_rows = defaultdict(list)
    valid_batch_keys = set()
    for batch_id, batch in batches.items():
        batch_primary_keys = {key_of(table, row) for table, row in batch if table}
        seen_keys = set()
        invalid_count = sum(table is None for table, _ in batch)
        for table, row in batch:
            if table:
                row_keys = unique_keys(table, row)
                is_orphan = any(
                    parent_key not in existing_keys
                    for parent_key in needs(table, row) - batch_primary_keys
                )
                invalid_count += bool(
                    find_row_violations(table, row)
                    or is_orphan
                    or row_keys & seen_keys
                    or existing_keys & row_keys
                )
                seen_keys |= row_keys
        outcome = (
            "invalid"
            if invalid_count
            else "conflict" if seen_keys & valid_batch_keys else "committed"
        )
        if not invalid_count:
            valid_batch_keys |= seen_keys
        if outcome == "committed":
            for table, row in batch:
                committed_rows[table.name].append(tuple(row.values()))
        outcomes.append(
            (
                batch_id,
                len(batch),
                invalid_count,
                outcome,
                len(batch) * (outcome == "committed"),
            )
        )
    return outcomes, committed_rows


def new_key_load(data_dir):
    """Assign new surrogate keys and return each row's outcome and final keys, plus the committed rows by table."""
    existing_keys = count_stored_unique_keys(data_dir).keys()
    records = sorted(
        read_stored_rows(data_dir, "load_rows"), key=lambda record: record.row_no
    )
    rows = {record.row_no: prepare_row(record) for record in records}
    placeholder_keys = {}
    batches = defaultdict(list)
    for record in records:
        batches[record.batch_id].append(
            (table := TABLES.get(record.table_name), row := rows[record.row_no])
        )
        if table and table.serial_key:
            placeholder_keys.setdefault(
                (record.batch_id, table.name, row[table.serial_key]),
                ("new", record.row_no),
            )
            row[table.serial_key] = "new", record.row_no

    batch_outcomes, valid_batch_keys = {}, set()
    for batch_id, batch in sorted(batches.items()):
        key_counts, is_invalid = Counter(), any(table is None for table, _ in batch)
        for table, row in (entry for entry in batch if entry[0]):
            non_null_fks = [fk for fk in table.foreign_keys if row[fk.name] is not None]
            row |= {
                fk.name: placeholder_keys.get(
                    (batch_id, fk.parent, row[fk.name]), row[fk.name]
                )
                for fk in non_null_fks
            }
            is_invalid |= bool(find_row_violations(table, row))
            is_invalid |= any(
                isinstance(parent_key[2][0], int) and parent_key not in existing_keys
                for parent_key in needs(table, row)
            )
            key_counts.update(unique_keys(table, row))
        is_invalid |= any(
            occurrences > 1 or key in existing_keys
            for key, occurrences in key_counts.items()
        )
        batch_outcomes[batch_id] = (
            "invalid"
            if is_invalid
            else "conflict" if key_counts.keys() & valid_batch_keys else "committed"
        )
        valid_batch_keys |= set() if is_invalid else key_counts.keys()

    committed_records = [
        record for record in records if batch_outcomes[record.batch_id] == "committed"
    ]
    key_sequences = {
        name: count(
            max((row[0] for row in read_stored_rows(data_dir, name)), default=0) + 1
        )
        for name in TABLES
    }
    surrogate_keys = {
        ("new", record.row_no): next(key_sequences[record.table_name])
        for record in committed_records
    }
    final_keys, committed_rows = {}, defaultdict(list)
    for record in committed_records:
        table, row = TABLES[record.table_name], {
            name: surrogate_keys.get(value, value)
            for name, value in rows[record.row_no].items()
        }
        final_keys[record.row_no] = (
            row.get(table.serial_key),
            *(row[fk.name] for fk in table.foreign_keys),
            None,
            None,
        )[:3]
        committed_rows[table.name].append(tuple(row.values()))
    row_outcomes = [
        (
            row.row_no,
            row.table_name,
            batch_outcomes[row.batch_id],
            *final_keys.get(row.row_no, [None] * 3),
        )
        for row in records
    ]
    return row_outcomes, committed_rows


def quarantine_load(data_dir):
    """Return the outcome of each row and the accepted rows by table."""
    parent_keys = set(count_stored_unique_keys(data_dir))
    seen_keys = set(count_stored_unique_keys(data_dir))

    def validate_and_insert(table, row):
        if violations := find_row_violations(table, row):
            return violations[0].partition(":")[0]
        if not needs(table, row) <= parent_keys:
            return "foreign_key"
        for rule, row_keys in (
            ("primary_key", {key_of(table, row)}),
            ("unique", unique_values(table, row)),
        ):
            is_unique = seen_keys.isdisjoint(row_keys)
            seen_keys.update(row_keys)
            if not is_unique:
                return rule
        parent_keys.add(key_of(table, row))
        accepted_rows[table.name].append(tuple(row.values()))
        return "accepted"

    records = sorted(
        read_stored_rows(data_dir, "load_rows"), key=lambda record: record.row_no
    )
    accepted_rows = defaultdict(list)
    outcomes = [
        (record.row_no, record.table_name, "unknown_table")
        for record in records
        if record.table_name not in TABLES
    ]
    for name, table in TABLES.items():
        outcomes += [
            (record.row_no, name, validate_and_insert(table, prepare_row(record)))
            for record in records
            if record.table_name == name
        ]
    return outcomes, accepted_rows


def signups(data_dir):
    """Return the outcome and assigned user ID of each signup request."""
    users = read_stored_rows(data_dir, "users")
    existing_values = {
        value for user in users for value in unique_values(USERS, user._asdict())
    }
    last_user_id = max((user.user_id for user in users), default=0)
    outcomes = []
    for request in sorted(set(read_stored_rows(data_dir, "signups"))):
        row = request._asdict() | {"user_id": 0}
        row |= {
            column: trim_excess_spaces(row[column], max_length)
            for column, max_length in USERS.max_lengths.items()
        }
        if find_row_violations(USERS, row):
            outcomes.append((request.request_id, "invalid", None))
        elif unique_values(USERS, row) & existing_values:
            outcomes.append((request.request_id, "taken", None))
        else:
            existing_values |= unique_values(USERS, row)
            last_user_id += 1
            outcomes.append((request.request_id, "accepted", last_user_id))
    return outcomes
