"""Tests for load jobs: validation results, written output, recovery from interruption and idempotency."""

from pathlib import Path

import pytest

from castline.model import SCHEMAS, TABLES
from castline.plans.loading.batches import (
    BatchLoad,
    resume_interrupted_load,
    validated_load,
)
from castline.plans.loading.dumps import (
    compare_restored,
    dump_and_restore_tables,
    restore_tables,
)
from castline.plans.loading.inserts import insert_ignore_conflicts
from castline.plans.loading.new_keys import load_with_new_keys
from castline.plans.loading.quarantine import load_with_quarantine
from castline.plans.loading.signups import make_values_unique, register_signups
from castline.plans.loading.tables import reset_database, table_reset
from castline.plans.quality.rules import audit_stored_tables
from castline.sources.database import Database, read_tables, working_copy
from tests import row_by_row
from tests.support import at, to_multiset, frame, read_stored_rows, write_tables


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_loaded(spark, target, data_dir, added_rows):
    tables = read_tables(spark, target)
    for name in TABLES:
        assert to_multiset(tables[name]) == to_multiset(
            read_stored_rows(data_dir, name) + added_rows.get(name, [])
        ), name


def test_validated_load_commits_batches_atomically_and_idempotently(
    spark, data_dir, target
):
    outcomes, added_rows = row_by_row.batch_load(data_dir)
    assert {"invalid", "committed"} <= {outcome for *_, outcome, _ in outcomes}
    for _ in range(2):
        assert to_multiset(
            validated_load(spark, data_dir, target=target)
        ) == to_multiset(outcomes)
    assert_loaded(spark, target, data_dir, added_rows)
    invalid_row_numbers = {
        violation.row_no
        for violation in read_tables(spark, target)["load_faults"].collect()
    }
    assert len(invalid_row_numbers) == sum(
        invalid_count for _, _, invalid_count, *_ in outcomes
    )


def test_interrupted_load_publishes_nothing_and_completes_on_resume(
    spark, small_dir, target
):
    _, added_rows = row_by_row.batch_load(small_dir)
    initial_counts = {name: len(read_stored_rows(small_dir, name)) for name in TABLES}
    expected = [
        (
            name,
            count,
            count,
            count + len(added_rows[name]),
            count + len(added_rows[name]),
        )
        for name, count in initial_counts.items()
    ]
    assert to_multiset(
        resume_interrupted_load(spark, small_dir, target=target)
    ) == to_multiset(expected)
    assert_loaded(spark, target, small_dir, added_rows)
    assert (
        len(list(Path(target).glob("loads/*/table_name=users"))) == 1
    ), "the restart wrote the users again"


def test_restart_reuses_persisted_validation_results(
    spark, awkward_dir, target, monkeypatch
):
    outcomes, added_rows = row_by_row.batch_load(awkward_dir)
    incoming_df = read_tables(spark, awkward_dir)["load_rows"]
    interrupted_load = BatchLoad(
        working_copy(spark, awkward_dir, target), incoming_df, "nightly"
    )
    interrupted_load.write(interrupted_load.judge(), list(TABLES)[:-1])

    monkeypatch.delattr("castline.operators.offers.KeyUses.of")
    assert to_multiset(
        BatchLoad(Database(spark, target), incoming_df, "nightly").run()
    ) == to_multiset(outcomes)
    assert_loaded(spark, target, awkward_dir, added_rows)


def test_interrupted_load_is_revalidated_if_tables_changed(spark, tmp_path, target):
    game = {
        "row_no": 1,
        "batch_id": 1,
        "table_name": "games",
        "game_id": 1,
        "game_name": "offered",
    }
    data_dir = write_tables(tmp_path, load_rows=[game])
    incoming_df = read_tables(spark, data_dir)["load_rows"]
    interrupted_load = BatchLoad(
        working_copy(spark, data_dir, target), incoming_df, "nightly"
    )
    interrupted_load.write(interrupted_load.judge(), ["games"])

    Database(spark, target).write(
        games=spark.sql("SELECT 1L AS game_id, 'faster' AS game_name, 'RPG' AS genre")
    )
    assert to_multiset(
        BatchLoad(Database(spark, target), incoming_df, "nightly").run()
    ) == to_multiset([(1, 1, 1, "invalid", 0)])
    assert to_multiset(read_tables(spark, target)["games"]) == to_multiset(
        [(1, "faster", "RPG")]
    )


def test_corrected_catalog_load_is_not_treated_as_rerun(spark, target):
    session = spark.newSession()
    base_row = {"row_no": 1, "batch_id": 1, "table_name": "games", "game_id": 1}
    for name in TABLES:
        frame(session, SCHEMAS[name], []).createTempView(name)
    for column, outcome in (("genre", "invalid"), ("game_name", "committed")):
        frame(
            session, SCHEMAS["load_rows"], [base_row | {column: "Go"}]
        ).createOrReplaceTempView("load_rows")
        assert (
            validated_load(session, "catalog:", target=target).first().outcome
            == outcome
        )
    assert to_multiset(read_tables(spark, target)["games"]) == to_multiset(
        [(1, "Go", None)]
    )


def test_load_with_new_keys_remaps_foreign_keys_and_is_idempotent(
    spark, data_dir, target
):
    expected, added_rows = row_by_row.new_key_load(data_dir)
    assert {"invalid", "committed"} <= {row[2] for row in expected}
    for _ in range(2):
        assert to_multiset(
            load_with_new_keys(spark, data_dir, target=target)
        ) == to_multiset(expected)
    assert_loaded(spark, target, data_dir, added_rows)


def test_quarantines_exactly_the_invalid_rows(spark, data_dir, target):
    outcomes, added_rows = row_by_row.quarantine_load(data_dir)
    for _ in range(2):
        assert to_multiset(
            load_with_quarantine(spark, data_dir, target=target)
        ) == to_multiset(outcomes)
    assert_loaded(spark, target, data_dir, added_rows)

    reasons = {
        row_no: outcome for row_no, _, outcome in outcomes if outcome != "accepted"
    }
    expected = [
        (*row, reasons[row.row_no])
        for row in read_stored_rows(data_dir, "load_rows")
        if row.row_no in reasons
    ]
    quarantined = (
        read_tables(spark, target)["load_quarantine"].drop("load_id").collect()
    )
    assert sorted(map(tuple, quarantined)) == sorted(expected)


def test_signups_are_processed_in_order_and_only_once(spark, data_dir, target):
    expected = row_by_row.signups(data_dir)
    assert to_multiset(register_signups(spark, data_dir, target=target)) == to_multiset(
        expected
    )
    assert (
        register_signups(spark, data_dir, target=target)
        .filter("outcome = 'accepted'")
        .isEmpty()
    )
    expected_ids = [user.user_id for user in read_stored_rows(data_dir, "users")] + [
        user_id for *_, user_id in expected if user_id is not None
    ]
    assert sorted(
        user.user_id for user in read_tables(spark, target)["users"].collect()
    ) == sorted(expected_ids)


def test_only_colliding_logins_and_emails_are_replaced(spark, data_dir):
    requests = sorted(set(read_stored_rows(data_dir, "signups")))
    results = sorted(make_values_unique(spark, data_dir).collect())
    assert [result.request_id for result in results] == [
        request.request_id for request in requests
    ]
    for column in ("login", "email"):
        used_values = {
            getattr(user, column) for user in read_stored_rows(data_dir, "users")
        }
        requested_values = {getattr(request, column) for request in requests}
        for request, result in zip(requests, results, strict=True):
            requested = getattr(request, column)
            assigned = result[column]
            assert result[f"{column}_changed"] is (requested in used_values)
            if requested in used_values:
                assert (
                    assigned not in used_values | requested_values
                    and len(assigned) <= 255
                )
                assert (
                    column == "login"
                    or assigned.endswith("@" + requested.rpartition("@")[2])
                    or requested.endswith(" " * 255)
                )
            else:
                assert assigned == requested
            used_values |= {assigned} - {None}


def test_insert_ignore_conflicts_is_idempotent(spark, awkward_dir, target):
    inserted = (
        insert_ignore_conflicts(spark, awkward_dir, target=target)
        .drop("row_no")
        .collect()
    )
    assert (
        inserted
        and insert_ignore_conflicts(spark, awkward_dir, target=target).isEmpty()
    )
    assert_loaded(spark, target, awkward_dir, {"stream_games": inserted})


def test_dump_and_restore_preserves_all_values(spark, awkward_dir, target):
    expected = []
    for name, table in TABLES.items():
        rows = read_stored_rows(awkward_dir, name)
        for field in table.fields:
            values = [
                value for row in rows if (value := getattr(row, field.name)) is not None
            ]
            char_count = sum(map(len, values)) if field.type == "string" else None
            expected.append(
                (
                    name,
                    field.name,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    char_count,
                    0,
                )
            )
    assert to_multiset(
        dump_and_restore_tables(spark, awkward_dir, target=target)
    ) == to_multiset(expected)
    for name, restored_df in restore_tables(spark, target).items():
        assert to_multiset(restored_df) == to_multiset(
            read_stored_rows(awkward_dir, name)
        )


def test_compare_restored_counts_mismatched_rows(spark):
    original_df = frame(
        spark, "left string, right string", [("a", None), ("b", "b"), ("b", "b")]
    )
    shifted_df = frame(
        spark, "left string, right string", [(None, "a"), ("b", "b"), ("b", "b")]
    )
    assert [
        compare_restored(original_df, restored_df)[1]
        for restored_df in (original_df, shifted_df, original_df.limit(1))
    ] == [0, 1, 2]


def test_reset_handles_missing_tables_and_is_idempotent(spark, tmp_path, target):
    expected = [
        (name, ",".join(table.columns), 0, 0, *[1 if table.serial_key else None] * 2)
        for name, table in TABLES.items()
    ]
    assert to_multiset(
        reset_database(spark, str(tmp_path / "nothing"), target=target)
    ) == to_multiset(expected)
    assert to_multiset(reset_database(spark, target, target=target)) == to_multiset(
        expected
    )
    for name, table in TABLES.items():
        assert read_tables(spark, target)[name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]


def test_table_reset_cascades_only_to_dependent_tables(spark, small_dir, target):
    truncated_tables = {
        row.table_name
        for row in table_reset(spark, small_dir, table="chats", target=target).collect()
    }
    tables = read_tables(spark, target)
    assert (
        truncated_tables
        == {"chats", "messages"}
        == {name for name in TABLES if tables[name].isEmpty()}
    )


def test_audit_detects_every_violation_type(spark, tmp_path):
    timestamp = at("2024-01-01")
    # The accounts are synthetic and deliberately invalid.
    data_dir = write_tables(
        tmp_path,
        users=[
            (1, "a", "e", "l", "x", timestamp),
            (2, None, "e", "L", "x", timestamp),
            (None, "c", None, None, "x", timestamp),
        ],
        channels=[(1, "one", None, 1), (2, "two", None, 1), (3, "three", None, 9)],
        games=[(1, "g", "ё" * 100), (2, "g", "ё" * 101)],
        streams=[
            (1, 1, "t", timestamp, None, "active", None),
            (2, 0, "t", timestamp, None, None, None),
        ],
        stream_games=[
            (1, 1, timestamp, None),
            (1, 1, timestamp, None),
            (1, 7, timestamp, None),
        ],
    )
    expected = row_by_row.audit(data_dir)
    constraint_types = {
        "not_null",
        "max_length",
        "allowed_values",
        "primary_key",
        "unique",
        "foreign_key",
    }
    assert {rule.partition(":")[0] for _, rule, *_ in expected} == constraint_types
    assert to_multiset(audit_stored_tables(spark, data_dir)) == to_multiset(expected)
