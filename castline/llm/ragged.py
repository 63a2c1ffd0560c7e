"""Arrow batches as NumPy arrays, for the operators that compute inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A task works on about this much text at a time, or on one document if that is longer.
SLICE_BYTES = 3 * 2**20


@dataclass(frozen=True)
class RaggedArray:
    """Sequences of different lengths, laid end to end in `values`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]]) -> RaggedArray:
        return cls(
            np.fromiter(chain.from_iterable(lists), np.int32),
            np.fromiter(map(len, lists), np.int64),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """The UTF-8 bytes of non-null texts, without a copy."""
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.empty(0, np.int64))
        texts = texts.cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
        )

    @classmethod
    def stacked(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def bounds(self) -> np.ndarray:
        """Where each sequence starts, and where the last one ends."""
        return np.concatenate(([0], np.cumsum(self.lengths, dtype=np.int64)))

    @property
    def rows(self) -> np.ndarray:
        """The number of each value's sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The place of each value within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def sums(self) -> np.ndarray:
        return np.diff(
            np.concatenate(([0], np.cumsum(self.values, dtype=np.int64)))[self.bounds]
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The sequences of these numbers, which may repeat."""
        lengths = self.lengths[rows]
        places = np.repeat(self.bounds[rows] - (np.cumsum(lengths) - lengths), lengths)
        places += np.arange(len(places))
        return RaggedArray(self.values[places], lengths)

    def expanded(self, table: RaggedArray) -> RaggedArray:
        """Replace every value by the sequence of that number in `table`."""
        return table.take(self.values).joined(self.lengths)

    def joined(self, counts: np.ndarray) -> RaggedArray:
        """Concatenate consecutive sequences, so many at a time."""
        return RaggedArray(self.values, RaggedArray(self.lengths, counts).sums())

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[keep], RaggedArray(keep, self.lengths).sums())

    def sorted_sets(self) -> RaggedArray:
        """Each sequence in rising order, without repeats."""
        ordered = RaggedArray(self.values.copy(), self.lengths)
        for sequence in ordered:
            sequence.sort()
        return ordered.where(
            (ordered.values != np.roll(ordered.values, 1)) | (ordered.places == 0)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    """Consecutive ranges of non-null texts, each of about `size` bytes or of one text."""
    slice_numbers = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    )
    starts = np.flatnonzero(np.diff(slice_numbers, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their non-null column `text`, which bounds a task's memory."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], size or SLICE_BYTES)
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """The words of each text, as numbers into the array of distinct words that is returned as well."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    numbers = RaggedArray(coded.indices.to_numpy(), pieces.value_lengths().to_numpy())
    return (
        numbers.where(
            pc.binary_length(coded.dictionary).to_numpy()[numbers.values] > 0
        ),
        coded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same on every machine."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
