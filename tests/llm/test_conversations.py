"""Test conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from castline.llm import conversations
from castline.llm.conversations import EditCosts, repair_conversations
from castline.llm.grammar import (
    TransferMatrix,
    cell_name,
    re_pair,
    compute_transfer_matrices,
)
from tests.llm import plain_repair
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    to_multiset,
    executed_plan,
    frame,
    largest_shuffle_read,
    recorded_jobs,
    without_adaptive_execution,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def run_repair(spark, rows, costs=EditCosts()):
    return repair_conversations(
        with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows)), costs
    )


def chat(rng, conv_id, num_turns):
    """Generate mostly well-formed turns, mixed with every fault type, nulls and duplicate turn numbers."""
    for turn in range(num_turns):
        role = rng.choice(
            [plain_repair.ROLES[turn % 2]] * 8
            + ["user", "system", "asst", "tool", "User", "", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 8
            + [f"So {turn}? \n", f"cut {turn}", "Again!", "é.\xa0", " \t", None]
        )
        yield conv_id, rng.choice([turn] * 12 + [turn - 1, turn + 3, None]), role, text


def assert_matches_reference_repair(repair, rows, costs=EditCosts()):
    by_conversation = defaultdict(list)
    actual_turns = defaultdict(list)
    for conv_id, *turn in rows:
        by_conversation[conv_id].append(turn)
    expected = {
        conv_id: plain_repair.repair(turns, costs)
        for conv_id, turns in by_conversation.items()
    }
    assert to_multiset(repair.report) == to_multiset(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    for row in sorted(repair.turns.collect(), key=lambda row: row.position):
        actual_turns[row.conv_id].append((row.role, row.text))
    assert actual_turns == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), max_size=8))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    def expand(symbol):
        return (
            [symbol]
            if symbol < 3
            else [terminal for child in rules[symbol - 3] for terminal in expand(child)]
        )

    rules, compressed = re_pair(sequences, 3)
    assert [
        [terminal for symbol in sequence for terminal in expand(symbol)]
        for sequence in compressed
    ] == sequences
    assert set(
        Counter(pair for sequence in compressed for pair in pairwise(sequence)).values()
    ) <= {1}


def test_rule_matrix_products_are_reused_across_conversations(monkeypatch):
    def matmul_spy(left, right, original_matmul=TransferMatrix.__matmul__):
        matmul_calls.append(left)
        return original_matmul(left, right)

    matmul_calls = []
    monkeypatch.setattr(TransferMatrix, "__matmul__", matmul_spy)
    sequences = [f"s{'ua' * num_pairs}x{'ua' * 500}$" for num_pairs in range(100)]
    audits = [
        matrix.scripts()[cell_name(0, 0)]
        for matrix in compute_transfer_matrices(sequences, EditCosts().transfer)
    ]
    assert audits == [
        f"{'K- ' * (1 + 2 * num_pairs)}D- {'K- ' * 1_000} " for num_pairs in range(100)
    ]
    assert len(matmul_calls) < sum(map(len, sequences)) / 100


@given(
    st.text("suaoSUAOx", min_size=1, max_size=40),
    st.sampled_from([EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 9, 1, 3)]),
)
def test_transfer_matrix_product_is_associative(symbols, costs):
    (compressed,) = compute_transfer_matrices([symbols], costs.transfer)
    sequential = reduce(TransferMatrix.__matmul__, map(costs.transfer, symbols))
    assert (compressed.outline(), compressed.scripts()) == (
        sequential.outline(),
        sequential.scripts(),
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=3, insert=1, truncated=1)]
)
def test_reference_repair_matches_brute_force_minimum(costs):
    inserted_roles = [
        roles for count in range(3) for roles in product("ua", repeat=count)
    ]
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in inserted_roles
    ]
    for roles, texts in product(
        product(["system", "user", "assistant"], repeat=2),
        product(["a.", "b", ""], repeat=2),
    ):
        turns = list(zip(range(2), roles, texts, strict=True))
        first_choices, second_choices = (
            list(plain_repair.choices(*turn[1:], fault, costs))
            for turn, fault in zip(turns, plain_repair.find_faults(turns), strict=True)
        )
        optimum = min(
            (
                sum(cost for cost, _, _ in script),
                "".join(edits for _, edits, _ in script),
            )
            for script in product(
                insertions, first_choices, insertions, second_choices, insertions
            )
            if plain_repair.has_valid_role_order(
                [turn for _, _, output in script for turn in output]
            )
        )
        assert plain_repair.repair(turns, costs)[0][-2:] == optimum


def test_example_conversation_has_expected_report_and_edits(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (2, "user", "Hi!"),
        (4, "user", "Hey."),
        (5, "user", "So"),
    ]
    repair = run_repair(spark, [(7, *turn) for turn in turns])
    assert to_multiset(repair.report) == to_multiset([(7, 1, 0, 1, 1, 3, 5, "KKDRD")])
    assert sorted(map(tuple, repair.edits.drop("conv_id").collect())) == [
        (0, "K", 0, None, "system", "Be brief."),
        (3, "K", 1, None, "user", "Hi!"),
        (6, "D", 2, "duplicate", "user", "Hi!"),
        (9, "R", 4, None, "assistant", "Hey."),
        (12, "D", 5, "truncated", "user", "So"),
    ]


def test_edge_case_rows_get_minimum_cost_repair(spark):
    rng = Random(1)
    rows = [
        row
        for conv_id in (None, *range(300))
        for row in chat(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [
        *rows[:40],
        (500, None, None, None),
        (501, 0, "user", "x" * 2_000_000 + "?"),
        (501, 1, "assistant", "No."),
    ]
    assert_matches_reference_repair(run_repair(spark, rows), rows)


def test_skewed_conversation_split_into_runs_matches_reference(spread, monkeypatch):
    monkeypatch.setattr(conversations, "RUN_SYMBOLS", 8)
    rng = Random(2)
    costs = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
    rows = [
        row
        for conv_id, num_turns in enumerate([200, 63, 64, *range(1, 24)])
        for row in chat(rng, conv_id, num_turns)
    ]
    assert_matches_reference_repair(run_repair(spread, rows, costs), rows, costs)


def test_each_task_reads_less_than_half_of_a_skewed_conversation(spark):
    turns_df = (
        without_adaptive_execution(spark)
        .range(90_000)
        .selectExpr(
            "if(id < 30000, 0, id DIV 6) AS conv_id",
            "id AS turn",
            "if(id % 2 = 0, 'user', 'assistant') AS role",
            "if(id < 30000, 'Again!', concat('Line ', id, '.')) AS text",
        )
    )
    with recorded_jobs(spark) as jobs:
        repair = repair_conversations(turns_df)
        (report_row,) = repair.report.filter("cost > 0").collect()
        repair.turns.write.format("noop").mode("append").save()
    assert (report_row.duplicate, report_row.cost, report_row.audit) == (
        29_998,
        2 * 29_998,
        "KK" + "D" * 29_998,
    )
    assert largest_shuffle_read(spark, jobs) < 30_000 / 2


def test_report_does_not_read_text_and_diagnosis_is_not_broadcast(spark):
    repair = run_repair(spark, list(chat(Random(3), 1, 20)))
    assert "text#" not in executed_plan(repair.report)
    assert "SortMergeJoin" in executed_plan(repair.edits)


def test_empty_input_returns_no_rows(spark):
    repair = run_repair(spark, [])
    assert repair.report.isEmpty() and repair.turns.isEmpty()
