"""Find minimum-cost paths through a small automaton for many sequences at once, using a shared grammar.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair repeats (Larsson and Moffat,
"Off-line dictionary-based compression", 2000). Every symbol has a min-plus matrix, and a rule's matrix is the product
of those of its two symbols. A repeated substring is therefore evaluated only once across all sequences.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from typing import NamedTuple

# A string or the concatenation of two ropes. A rule's ropes reference those of its symbols without copying.
Rope = str | tuple

_BORDER, _REPLACED = -1, -2


class Path(NamedTuple):
    """The optimal path to state `end`, with its `cost` and the `script` of operations along it."""

    end: int
    cost: int
    script: Rope


@dataclass(frozen=True)
class TransferMatrix:
    """A min-plus matrix with scripts, listing each state's outgoing paths in script order.

    Cost ties are broken by script order. The scripts from each state must be prefix-free, so that concatenated
    scripts sort in the same order as their parts and ropes never need to be read for comparison.
    """

    paths: Sequence[Sequence[Path]]

    def __matmul__(self, other: TransferMatrix) -> TransferMatrix:
        product = []
        for prefixes in self.paths:
            best: dict[int, Path] = {}
            for prefix in prefixes:
                for end, cost, script in other.paths[prefix.end]:
                    if end not in best or prefix.cost + cost < best[end].cost:
                        best.pop(end, None)
                        best[end] = Path(
                            end, prefix.cost + cost, (prefix.script, script)
                        )
            product.append(list(best.values()))
        return TransferMatrix(product)

    def scripts(self) -> Mapping[str, str]:
        """Return each path's flattened script, keyed by `cell_name`."""
        return {
            cell_name(start, path.end): _flatten_rope(path.script)
            for start, paths in enumerate(self.paths)
            for path in paths
        }

    def costs(self) -> Mapping[str, int]:
        """Return each path's cost, keyed by `cell_name`."""
        return {
            cell_name(start, path.end): path.cost
            for start, paths in enumerate(self.paths)
            for path in paths
        }

    def outline(self) -> str:
        """Serialize the matrix without scripts, as bounded-size JSON that is sufficient for multiplication."""
        return json.dumps(
            [[path[:2] for path in paths] for paths in self.paths],
            separators=(",", ":"),
        )

    @classmethod
    def of_outline(cls, serialized: str) -> TransferMatrix:
        """Deserialize the output of `outline`, using each cell's name plus a trailing space as its script."""
        rows = enumerate(json.loads(serialized))
        return cls(
            [
                [Path(end, cost, f"{cell_name(start, end)} ") for end, cost in paths]
                for start, paths in rows
            ]
        )


def cell_name(start: int, end: int) -> str:
    """Return the key for the path between two states."""
    return f"{start}>{end}"


def _flatten_rope(rope: Rope) -> str:
    fragments, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            fragments.append(node)
        else:
            stack += reversed(node)
    return "".join(fragments)


def re_pair(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Return the Re-Pair rules, numbered from `num_terminals`, and the compressed non-empty sequences."""
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    positions: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        positions[pair].add(pos)

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    rules = []
    heap = [(-len(occurrences), pair) for pair, occurrences in positions.items()]
    heapify(heap)
    while heap and heap[0][0] < -1:
        neg_count, pair = heappop(heap)
        if _BORDER in pair:
            continue
        # A pair's count can only decrease after it is pushed, so update stale entries lazily when they are popped.
        if -neg_count > len(positions[pair]):
            heappush(heap, (-len(positions[pair]), pair))
            continue
        new_pairs = set()
        for left in sorted(positions[pair]):
            if left in positions[pair]:
                right = next_pos[left]
                for pos in (prev_pos[left], left, right):
                    positions[pair_at(pos)].remove(pos)
                symbols[left], symbols[right] = num_terminals + len(rules), _REPLACED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    positions[pair_at(pos)].add(pos)
                    new_pairs.add(pair_at(pos))
        rules.append(pair)
        for new_pair in new_pairs:
            heappush(heap, (-len(positions[new_pair]), new_pair))
    runs = groupby(
        (symbol for symbol in symbols if symbol != _REPLACED),
        lambda symbol: symbol == _BORDER,
    )
    return rules, [list(run) for is_separator, run in runs if not is_separator]


def compute_transfer_matrices(
    sequences: Sequence[Sequence[str]],
    get_terminal_matrix: Callable[[str], TransferMatrix],
) -> Iterator[TransferMatrix]:
    """Compute the matrix product for each non-empty sequence, bottom-up over a shared grammar."""
    terminal_ids: dict[str, int] = {}
    encoded = [
        [terminal_ids.setdefault(terminal, len(terminal_ids)) for terminal in sequence]
        for sequence in sequences
    ]
    rules, compressed = re_pair(encoded, len(terminal_ids))
    matrices = list(map(get_terminal_matrix, terminal_ids))
    for left, right in rules:
        matrices.append(matrices[left] @ matrices[right])
    return (
        reduce(TransferMatrix.__matmul__, (matrices[symbol] for symbol in sequence))
        for sequence in compressed
    )
