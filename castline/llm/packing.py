"""Pack documents into training sequences with a dominance reduction followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is a single bin packing problem defined by its length
histogram. The histogram has at most `capacity` entries regardless of the number of pieces. The solution is a short list
of layouts, each shared by many sequences. Spark then ranks all pieces by length and joins each rank to its placement.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.llm.expressions import sanitize_texts
from castline.llm.ragged import RaggedArray, split_text_batches
from castline.llm.token_counts import BytePairEncoder
from castline.operators.ordering import RunningAggregate, number_rows, with_running
from castline.sources.scratch import Workspace, materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class SequenceLayout(NamedTuple):
    """A layout shared by `sequences` sequences, each holding `pieces[length]` pieces of each length."""

    sequences: int
    pieces: Counter[int]


class _UnpackedPieces:
    """A sorted multiset of the piece lengths that remain to be packed."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            self.lengths.remove(length)

    def shortest(self, count: int) -> list[int]:
        return list(
            islice(
                (
                    piece
                    for length in self.lengths
                    for piece in repeat(length, self.counts[length])
                ),
                count,
            )
        )

    def longest_within(self, free_space: int, count: int) -> list[int]:
        candidates = reversed(self.lengths[: bisect_right(self.lengths, free_space)])
        return list(
            islice(
                (
                    piece
                    for length in candidates
                    for piece in repeat(length, self.counts[length])
                ),
                count,
            )
        )

    def best_pair(self, free_space: int) -> tuple[int, int]:
        """Return the two lengths that best fill `free_space`, longer first. Ties favor the longest piece."""
        best = (0, 0)
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low < high or low == high and self.counts[self.lengths[low]] > 1:
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
            else:
                best, low = max(best, pair, key=sum), low + 1
        return best


def _find_dominant_completion(
    unpacked: _UnpackedPieces, free_space: int
) -> list[int] | None:
    """Return up to two pieces that fill `free_space` optimally, or None if no choice is provably dominant.

    One choice dominates another if the other's pieces can be partitioned into groups that each fit within a different
    one of its own. Swapping them never requires an extra sequence, so some optimal packing uses the dominant choice.
    """
    max_pieces = sum(total <= free_space for total in accumulate(unpacked.shortest(3)))
    if not max_pieces:
        return []
    (longest,) = unpacked.longest_within(free_space, 1)
    if max_pieces == 1 or longest == free_space:
        return [longest]
    if max_pieces == 2:
        first, second = unpacked.best_pair(free_space)
        if longest >= first + second:
            return [longest]
        next_lengths = unpacked.lengths[bisect_right(unpacked.lengths, second) :][:2]
        next_pair = [
            length
            for length in next_lengths
            for _ in range(min(unpacked.counts[length], 2))
        ][:2]
        if first == longest and (len(next_pair) < 2 or sum(next_pair) > free_space):
            return [first, second]
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[SequenceLayout], Counter[int]]:
    """Return layouts of up to three pieces that belong to an optimal packing, and the remaining histogram.

    Implements the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
    (1990). Removing pieces preserves dominance, so each layout is repeated until its pieces run out.
    """
    unpacked = _UnpackedPieces(histogram)
    layouts = []
    previous_count = None
    while previous_count != len(layouts):
        previous_count = len(layouts)
        for length in unpacked.lengths[::-1]:
            while unpacked.counts[length]:
                unpacked.add(length, -1)
                completion = _find_dominant_completion(unpacked, capacity - length)
                unpacked.add(length, 1)
                if completion is None:
                    break
                pieces = Counter([length, *completion])
                layouts.append(
                    SequenceLayout(
                        min(
                            unpacked.counts[piece] // count
                            for piece, count in pieces.items()
                        ),
                        pieces,
                    )
                )
                for piece, count in pieces.items():
                    unpacked.add(piece, -count * layouts[-1].sequences)
    return layouts, +unpacked.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    bins: list[tuple[int, SequenceLayout]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, length, key=lambda entry: entry[0])
            is_new = best_index == len(bins)
            free_space, layout = (
                (capacity, SequenceLayout(remaining, Counter()))
                if is_new
                else bins.pop(best_index)
            )
            per_sequence = min(free_space // length, remaining)
            filled = SequenceLayout(
                min(layout.sequences, remaining // per_sequence),
                layout.pieces + Counter({length: per_sequence}),
            )
            insort(
                bins,
                (free_space - per_sequence * length, filled),
                key=lambda entry: entry[0],
            )
            if not is_new and filled.sequences < layout.sequences:
                unchanged = SequenceLayout(
                    layout.sequences - filled.sequences, layout.pieces
                )
                insort(bins, (free_space, unchanged), key=lambda entry: entry[0])
            remaining -= per_sequence * filled.sequences
    return [layout for _, layout in bins]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return layouts that together hold exactly the pieces in `histogram`."""
    fixed_layouts, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_layouts + best_fit_decreasing(remaining, capacity)


def _places(histogram: Mapping[int, int], layouts: list[SequenceLayout]) -> pa.Table:
    """Build the placement table, with one range of piece ranks per layout and length. Ranks increase with length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths,
            accumulate((histogram[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    rows, first_sequence = [], 0
    for num_sequences, pieces in layouts:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + num_sequences * per_sequence,
            )
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def tokenize_into_pieces(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (encoded as little-endian uint32). A null or empty text
    yields one piece containing only `end_id`. Every row yields its own pieces, even with a duplicate or null `doc_id`.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = encoder.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.bounds[1:], end_id).astype("<u4")
            doc_lengths = tokens.lengths + 1
            piece_counts = -(-doc_lengths // capacity)
            pieces = RaggedArray(np.repeat(doc_lengths, piece_counts), piece_counts)
            starts = pieces.places * capacity
            lengths = np.minimum(pieces.values - starts, capacity)
            offsets = pa.array(
                RaggedArray(ids, lengths).bounds * ids.itemsize, pa.int32()
            ).buffers()[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.rows),
                    "piece": pa.array(pieces.places, pa.int32()),
                    "start": starts,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
                    ),
                }
            )

    return sanitize_texts(docs).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, which must be between 1 and `capacity`.

    Sequences are numbered and filled contiguously from 0. These two columns are overwritten if present, and all others
    pass through. Ties are broken by row hash for determinism, and each duplicate row gets its own placement. Empty
    input produces empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with Workspace() as workspace:
        staged = workspace.table(
            input_df.selectExpr(
                "struct(*) AS row",
                "bigint(length) AS length",
                "xxhash64(*) AS tie",
                "monotonically_increasing_id() AS copy",
            )
        )
        length_counts = staged.groupBy(
            F.expr(f"if(length BETWEEN 1 AND {capacity:d}, length, NULL)")
        ).count()
        histogram = dict(length_counts.collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}."
            )
        ranked = number_rows(staged, ["length", "tie", "copy"], "rank", start=0)
    # Safe to broadcast: the size depends only on `capacity` (a few layouts per length, each with few distinct lengths).
    placements = pieces.sparkSession.createDataFrame(
        _places(histogram, plan_layouts(histogram, capacity))
    )
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Return training-ready pieces from `tokenize_into_pieces` with their placements from `pack_pieces`.

    `repeat` numbers rows with the same (or a null) `doc_id` from 0, longest first, so (`doc_id`, `repeat`, `piece`)
    is a unique key. Placements are planned without the token ids, which are shuffled only once.
    """
    # A document's pieces are consecutive, so the id of its first piece identifies the source row.
    pieces = tokenize_into_pieces(docs, encoder, capacity, end_id)
    pieces = materialize(
        pieces.selectExpr(
            "*", "monotonically_increasing_id() - piece AS row", "xxhash64(ids) AS tie"
        )
    )
    sort_keys = pieces.groupBy("row", "doc_id").agg(
        F.expr("-sum(length) AS rank"), F.expr("bit_xor(tie) AS tie")
    )
    numbered = with_running(
        sort_keys,
        ["doc_id"],
        ["rank", "tie", "row"],
        repeat=RunningAggregate("sum", "1", "before"),
    )
    doc_keys = materialize(numbered.selectExpr("row", "struct(doc_id, repeat) AS name"))
    placements = pack_pieces(
        pieces.join(doc_keys, "row").select("name", "piece", "length"), capacity
    )
    return pieces.join(
        placements.join(doc_keys, "name").drop("length"), ["row", "piece"]
    ).select(
        "doc_id",
        "name.repeat",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
