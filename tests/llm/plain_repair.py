"""Pure-Python reference implementation that repairs a single conversation turn by turn."""

import re
from itertools import pairwise, product

from castline.llm.conversations import EditCosts

ROLES = ("user", "assistant")


def find_faults(turns):
    seen = set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((fault for fault, detected in checks.items() if detected), None)
        seen.add((role, text))


def choices(role, text, fault, costs):
    """Yield `(cost, edit code, output turns)` for each edit allowed on a turn."""
    yield costs.delete, "D", ()
    if fault in (None, "truncated"):
        keep_cost = costs.truncated if fault else 0
        yield keep_cost, "K", ((role, text),)
        yield from (
            (keep_cost + costs.rerole, "R", ((new_role, text),)) for new_role in ROLES
        )


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def has_valid_role_order(turns):
    return re.fullmatch("(s?(ua)+)?", role_initials(turns))


def extend_candidates(candidates, edits):
    """Extend each candidate with each edit, keeping the cheapest valid prefix for each final role initial."""
    extended = (
        (cost + edit_cost, edit_script + edit_code, output + added_turns)
        for (cost, edit_script, output), (edit_cost, edit_code, added_turns) in product(
            candidates, edits
        )
    )
    viable = (
        candidate
        for candidate in extended
        if re.fullmatch("s?(ua)*u?", role_initials(candidate[2]))
    )
    return list(
        {
            role_initials(candidate[2][-1:]): candidate
            for candidate in sorted(viable, reverse=True)
        }.values()
    )


def repair(turns, costs=EditCosts()):
    """Repair a conversation of `(turn, role, text)` rows and return the report and the repaired `(role, text)` turns."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row))
    faults = list(find_faults(turns))
    insertions = [(0, "", ()), *((costs.insert, "I", ((role, ""),)) for role in ROLES)]
    candidates = [(0, "", ())]
    for edits in [
        *(list(choices(*row[1:], fault, costs)) for row, fault in zip(turns, faults)),
        insertions,
    ]:
        candidates = extend_candidates(
            extend_candidates(
                extend_candidates(
                    extend_candidates(candidates, insertions), insertions
                ),
                insertions,
            ),
            edits,
        )
    cost, edit_script, output = min(
        candidate for candidate in candidates if has_valid_role_order(candidate[2])
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        missing_turns,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edit_script,
    ), list(output)
