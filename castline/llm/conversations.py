"""Minimum-cost conversation repair. A valid conversation is an optional system turn followed by user/assistant pairs.

1. Each turn is encoded as a symbol for its role and fault, and each conversation is split into runs of symbols.
2. Identical runs are solved once. Each task compresses its distinct runs into a shared grammar and computes one
   min-plus matrix, with edit scripts, per rule; see `grammar`.
3. A conversation with several runs is solved recursively, treating each run's matrix as a symbol. This gives every
   run's start and end state, so no task has to collect all the turns of a long conversation.
4. The selected edit scripts are joined back to the turns.

Texts are sorted and materialized once. They are shuffled again only if the edits are evaluated, never for the report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import whitespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.llm.grammar import (
    Path,
    TransferMatrix,
    cell_name,
    compute_transfer_matrices,
)
from castline.llm.ragged import slice_by_bytes
from castline.operators.ordering import number_rows
from castline.operators.skew import KeyAggregates
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace, materialize

RUN_SYMBOLS = 2_048

# Approximate bytes of distinct runs per grammar.
_GRAMMAR_BYTES = 2**19

# State machine for valid conversations. Each state maps a role's initial to the next state.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# A turn's symbol is its role's initial (`o` for other roles), uppercased if the turn is truncated. These two special
# symbols mark a turn that must be deleted and the end of a conversation, which transitions back to the start state.
_UNUSABLE, _END = "x", "$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the additional penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )

    def transfer(self, symbol: str) -> TransferMatrix:
        """Build the transfer matrix for one symbol.

        An edit script has an operation initial and a role code for each edit, and ends with a space.
        """
        paths = []
        for start_state in range(len(_TRANSITIONS)):
            best_paths: dict[int, Path] = {}
            for path in sorted(
                self._ways(symbol, start_state),
                key=lambda path: (path.cost, path.script),
            ):
                best_paths.setdefault(path.end, path)
            paths.append(sorted(best_paths.values(), key=lambda path: path.script))
        return TransferMatrix(paths)

    def _ways(self, symbol: str, state: int) -> Iterator[Path]:
        """Yield every path that inserts up to two turns, then consumes `symbol`. More insertions reach no new state."""
        cost = 0
        script = ""
        penalty = self.truncated * symbol.isupper()
        for _ in range(3):
            expected_role = "a" if state == _AFTER_USER else "u"
            if symbol != _END:
                yield Path(state, cost + self.delete, f"{script}D- ")
            elif state in _ACCEPTING_STATES:
                yield Path(_START, cost, f"{script} ")
            if symbol.lower() in _TRANSITIONS[state]:
                yield Path(
                    _TRANSITIONS[state][symbol.lower()], cost + penalty, f"{script}K- "
                )
            if symbol not in (_UNUSABLE, _END):
                yield Path(
                    _TRANSITIONS[state][expected_role],
                    cost + penalty + self.rerole,
                    f"{script}R{expected_role} ",
                )
            state = _TRANSITIONS[state][expected_role]
            cost = cost + self.insert
            script = f"{script}I{expected_role}"


@dataclass(frozen=True)
class RepairResult:
    """The validation report for the conversations and the edits that repair them."""

    report: DataFrame
    """One row per `conv_id`: counts of missing turn numbers (`gaps`), `blank`, `duplicate` and `truncated` turns and
    `illegal` role transitions, plus the repair `cost` and the initials of the edits in order (`audit`)."""

    edits: DataFrame
    """One row per edit: `conv_id`, a `position` sort key, the `edit` initial (Keep, Rerole, Delete or Insert), the
    affected `turn` and its `fault`, if any, and the resulting `role` and `text`."""

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations: `conv_id`, `position`, `role` and `text`. Inserted turns have empty text."""
        return self.edits.filter("edit <> 'D'").select(
            "conv_id", "position", "role", "text"
        )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Materialize the turns with a global row `number`, ordered by `conversation` and then by turn."""
    # Wrap the id in a struct so that null ids still match as join keys.
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return number_rows(keyed_turns, keyed_turns.columns, "number")


def _validate_turns(numbered_turns: DataFrame) -> DataFrame:
    """Materialize each turn's index within its `conversation` (`place`), its role `initial` and its `fault`."""
    hashed_turns = numbered_turns.withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "ending": F.right(F.rtrim("text", F.lit(whitespace)), F.lit(1)),
        }
    ).drop("text")
    fault_expr = """
        CASE WHEN ending = '' THEN 'blank'
             WHEN number > first_use THEN 'duplicate'
             WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'
        END AS fault
    """
    initial_expr = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"
    with Workspace() as workspace:
        duplicates = KeyAggregates.of(
            hashed_turns,
            ["conversation", "role", "digest"],
            "uses",
            "uses > 1",
            first_use="min(number)",
        )
        workspace.adopt(duplicates.table)
        flagged_turns = duplicates.attach(hashed_turns, "left").selectExpr(
            "conversation", "number", "turn", initial_expr, fault_expr
        )
        start_offsets = KeyAggregates.of(
            numbered_turns, "conversation", "size", start="min(number)"
        )
        workspace.adopt(start_offsets.table)
        validated_turns = materialize(
            start_offsets.attach(flagged_turns).selectExpr(
                *flagged_turns.columns, "number - start AS place"
            )
        )
    # Force a sort-merge join: these columns compress so well that Spark's file-size estimate would otherwise
    # lead it to broadcast millions of turns.
    return validated_turns.hint("merge")


def _summarize_faults(validated_turns: DataFrame) -> DataFrame:
    """Return the turn count (`size`) and fault counts for each `conversation`."""
    previous_turns = validated_turns.selectExpr(
        "conversation", "place + 1 AS place", "struct(turn, initial) AS previous"
    )
    distinct_turns_expr = "count_if(turn IS NOT NULL AND NOT turn <=> previous.turn)"
    return (
        validated_turns.join(previous_turns, ["conversation", "place"], "left")
        .groupBy("conversation")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"coalesce(bigint(max(turn)) - min(turn) - {distinct_turns_expr} + 1, 0) AS gaps"
            ),
            *(
                F.expr(f"count_if(fault = '{fault}') AS {fault}")
                for fault in ("blank", "duplicate", "truncated")
            ),
            F.expr(
                f"count_if(concat(previous.initial, initial) NOT IN {_VALID_ROLE_PAIRS}) AS illegal"
            ),
        )
    )


def _solve_patterns(
    patterns: DataFrame, transfer_fn: Callable[[str], TransferMatrix]
) -> DataFrame:
    """Compute the transfer matrix `outline` and per-cell `scripts` and `costs` for each distinct symbol `pattern`."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["pattern"], _GRAMMAR_BYTES)
        ):
            matrices = list(
                compute_transfer_matrices(
                    [pattern.split() for pattern in chunk["pattern"].to_pylist()],
                    transfer_fn,
                )
            )
            scripts = pa.array(
                [matrix.scripts() for matrix in matrices],
                pa.map_(pa.string(), pa.string()),
            )
            costs = pa.array(
                [matrix.costs() for matrix in matrices],
                pa.map_(pa.string(), pa.int64()),
            )
            outlines = pa.array([matrix.outline() for matrix in matrices])
            yield pa.record_batch(
                {
                    "pattern": chunk["pattern"],
                    "outline": outlines,
                    "scripts": scripts,
                    "costs": costs,
                }
            )

    repartitioned = patterns.repartition(
        shuffle_partitions(patterns.sparkSession), "pattern"
    )
    cells_schema = "scripts map<string, string>, costs map<string, bigint>"
    return repartitioned.mapInArrow(
        solve_partition, f"pattern string, outline string, {cells_schema}"
    )


def _explode_edit_steps(runs: DataFrame) -> DataFrame:
    """Explode each run's edit script into one `step` per `place`."""
    steps = runs.selectExpr(
        "conversation", "run", "posexplode(split(script, ' ')) AS (offset, step)"
    )
    return steps.filter("step <> ''").selectExpr(
        "conversation", f"run * {RUN_SYMBOLS} + offset AS place", "step"
    )


def _find_min_cost_scripts(
    symbols: DataFrame, transfer_fn: Callable[[str], TransferMatrix]
) -> DataFrame:
    """Materialize the `script` and `cost` of each `run` on the minimum-cost path through each `conversation`.

    `symbols` has one `symbol` per `place`, with `is_last` marking the final one in each conversation.
    """
    with Workspace() as workspace:
        pattern_expr = F.expr(
            "array_join(sort_array(collect_list(struct(place, symbol))).symbol, ' ') AS pattern"
        )
        by_run = symbols.groupBy(
            "conversation", F.expr(f"place DIV {RUN_SYMBOLS} AS run")
        )
        is_partial = "run > 0 OR NOT is_last"
        runs, num_partial_runs = workspace.counted(
            by_run.agg(pattern_expr, F.expr("max(is_last) AS is_last")), is_partial
        )
        patterns = KeyAggregates.of(runs, "pattern", "uses")
        solutions = workspace.table(
            _solve_patterns(
                workspace.adopt(patterns.table).select("pattern"), transfer_fn
            )
        )
        run_steps = runs.withColumn("step", F.lit(cell_name(_START, _START)))
        if num_partial_runs:
            outlines = patterns.lanes.join(
                runs.filter(is_partial), solutions
            ).selectExpr("conversation", "run AS place", "outline AS symbol", "is_last")
            cells = _explode_edit_steps(
                workspace.adopt(
                    _find_min_cost_scripts(outlines, TransferMatrix.of_outline)
                )
            ).withColumnRenamed("place", "run")
            run_steps = run_steps.filter(f"NOT ({is_partial})").unionByName(
                runs.join(cells, ["conversation", "run"])
            )
        solved_runs = patterns.lanes.join(run_steps, solutions)
        return materialize(
            solved_runs.selectExpr(
                "conversation", "run", "scripts[step] AS script", "costs[step] AS cost"
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Validate rows of `conv_id`, `turn`, `role` and `text`, and find the minimum-cost repair for each conversation.

    Turns are ordered by turn number (nulls first), then role, then text. A turn's fault is the first that applies:
    blank (only whitespace), duplicate (same role and text as an earlier turn, including duplicate rows) or
    truncated (not ending in `.`, `!` or `?`). Blank and duplicate turns are always deleted. Roles are matched by
    their initial, and a repair may delete every turn. Cost ties are broken by the lexicographically smallest `audit`.

    Null text is treated as blank, and turns with a null or unknown role are reassigned or deleted. Rows with a null
    `conv_id` form one conversation. There is no limit on text or conversation length, and empty input produces empty
    output.
    """
    numbered_turns = _number_turns(turns)
    validated_turns = _validate_turns(numbered_turns)
    fault_summary = materialize(_summarize_faults(validated_turns))
    symbol_expr = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{_UNUSABLE}' END"
    symbols = validated_turns.selectExpr(
        "conversation", "place", f"{symbol_expr} AS symbol", "false AS is_last"
    )
    end_markers = fault_summary.selectExpr("conversation", "size", f"'{_END}'", "true")
    runs = _find_min_cost_scripts(symbols.union(end_markers), costs.transfer)

    # Each step contains at most two insertions plus the edit for the turn itself.
    edits = (
        _explode_edit_steps(runs)
        .join(validated_turns, ["conversation", "place"], "left")
        .join(numbered_turns.drop("turn"), ["conversation", "number"], "left")
        .selectExpr("*", "posexplode(regexp_extract_all(step, '..', 0)) AS (nth, code)")
        .selectExpr(
            "conversation",
            "3 * place + nth AS position",
            "left(code, 1) AS edit",
            *(
                f"if(left(code, 1) = 'I', NULL, {name}) AS {name}"
                for name in ("turn", "fault")
            ),
            "CASE right(code, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END AS role",
            "if(left(code, 1) = 'I', '', text) AS text",
        )
    )
    initials_expr = "struct(run, regexp_replace(script, '[^A-Z]+', '') AS initials)"
    audit_expr = (
        f"array_join(sort_array(collect_list({initials_expr})).initials, '') AS audit"
    )
    repair_summary = runs.groupBy("conversation").agg(
        F.expr("sum(cost) AS cost"), F.expr(audit_expr)
    )
    report = fault_summary.drop("size").join(repair_summary, "conversation")
    return RepairResult(
        *(
            df.selectExpr("conversation.conv_id", "* EXCEPT (conversation)")
            for df in (report, edits)
        )
    )
