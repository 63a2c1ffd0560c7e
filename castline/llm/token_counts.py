"""Token counting with vectorized byte-pair encoding (BPE).

BPE repeatedly merges the lowest-ranked pair of adjacent symbols in a pre-token. Here the pre-tokens of a batch's
distinct chunks are stored in one ragged array, and each iteration merges the lowest-ranked pair in all of them at
once. No shuffle is needed: each task encodes the rows it reads.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from castline.llm.expressions import sanitize_texts
from castline.llm.ragged import RaggedArray, split_text_batches

_NO_PAIR = np.iinfo(np.int32).max

# Fast path: a space followed by Latin-1 letters is a single pre-token, so the pre-tokenizer can be skipped.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Covers the UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_PROBE_TEXT = "It's a  Test, naïve É.g. 12345 \n\n x\t!? 漢字  "


def build_byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class BytePairEncoder:
    """Byte-level BPE encoder that matches the `tokenizers` library without post-processing, padding or truncation.

    The tokenizer file is read on the driver, and its lookup tables are serialized to executors with each task. If
    `special_tokens` is false, a string such as `<|endoftext|>` is encoded as ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError(f"{path} is no byte-level BPE tokenizer.")
        vocabulary = model["vocab"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"]
            for token in config["added_tokens"]
            if special_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._size = max([*vocabulary.values(), *self._special_ids.values()]) + 1
        self._pairs = pd.Index(
            [
                vocabulary[left] * self._size + vocabulary[right]
                for left, right in model["merges"]
            ]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in model["merges"]], np.int32
        )

        alphabet = build_byte_alphabet()
        self._letter_ids = {char: vocabulary[char] for char in alphabet}
        self._byte_ids = np.array(list(self._letter_ids.values()), np.int32)
        self._as_last = np.arange(self._size, dtype=np.int32)
        self._as_last[self._byte_ids] = [
            vocabulary[char + (model["end_of_word_suffix"] or "")] for char in alphabet
        ]

        # Two adjacent bytes can end up in the same token only if a merge rule has them on either side of its boundary.
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._bytes = np.zeros(self._size, np.uint8)
        self._can_join = np.zeros((256, 256), bool)
        self._bytes[self._byte_ids] = range(256)
        for left, right in model["merges"]:
            self._can_join[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

        plain_word = self._split(" A")[-1]
        self._keeps_space = len(plain_word) == 2
        self._lowers = plain_word[-1] == vocabulary["a"]
        if (
            self.encode(pa.array([_PROBE_TEXT])).values.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} splits text in a way that is not supported.")

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. Texts must be non-null."""
        chunk_indices, distinct_chunks = _split_into_chunks(texts)
        return chunk_indices.expanded(self._encode_chunks(distinct_chunks))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        chunk_indices, distinct_chunks = _split_into_chunks(texts)
        return RaggedArray(
            self._encode_chunks(distinct_chunks).lengths[chunk_indices.values],
            chunk_indices.lengths,
        ).sums()

    def _split(self, chunk: str) -> list[list[int]]:
        """Pre-tokenize a chunk into lists of unmerged symbol IDs. A special token is a single symbol."""
        pre_tokens = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                pre_tokens.append([self._special_ids[part]])
            else:
                pieces = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += (
                    [self._letter_ids[char] for char in piece] for piece, _ in pieces
                )
        return pre_tokens

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        words = words if self._keeps_space else pc.ascii_ltrim_whitespace(words)
        words = RaggedArray.of_bytes(pc.utf8_lower(words) if self._lowers else words)
        fallback_chunks = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        pre_tokens = RaggedArray.stacked(
            [
                RaggedArray(self._byte_ids[words.values], words.lengths),
                RaggedArray.of_lists(
                    [pre_token for chunk in fallback_chunks for pre_token in chunk]
                ),
            ]
        )
        runs, run_counts = self._runs(pre_tokens)
        pre_token_counts = np.concatenate(
            (
                np.ones(len(words), np.int64),
                np.fromiter(map(len, fallback_chunks), np.int64),
            )
        )
        chunk_order = np.argsort(~is_plain, kind="stable")
        return (
            self._merge(runs)
            .joined(run_counts)
            .joined(pre_token_counts)
            .take(np.argsort(chunk_order))
        )

    def _runs(self, pre_tokens: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split pre-tokens between bytes that no merge rule joins. Return the runs and the run count per pre-token.

        Runs merge independently, so a long unbroken string takes a few iterations instead of one per merge rank.
        """
        symbols = pre_tokens.values.copy()
        ends = pre_tokens.bounds[1:] - 1
        raw_bytes = self._bytes[symbols]
        is_end = ~self._can_join[raw_bytes, np.roll(raw_bytes, -1)]
        is_end[ends], symbols[ends] = True, self._as_last[symbols[ends]]
        return (
            RaggedArray(symbols, np.diff(np.flatnonzero(is_end), prepend=-1)),
            RaggedArray(is_end, pre_tokens.lengths).sums(),
        )

    def _merge(self, runs: RaggedArray) -> RaggedArray:
        """Apply BPE merges to all runs at once. A run leaves the working arrays when it has no mergeable pairs."""
        if not len(runs):
            return runs
        symbols = runs.values.copy()
        lengths = runs.lengths
        run_ids = np.arange(len(runs))
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        # Cache the rank of the pair starting at each symbol, and recompute it only for pairs adjacent to a merge.
        ranks = np.full(len(symbols), _NO_PAIR, np.int32)
        is_stale = ~is_last
        finished_ids, finished_runs = [], []
        while len(run_ids):
            stale_idx = np.flatnonzero(is_stale & ~is_last)
            new_ranks = self._pairs.get_indexer(
                symbols[stale_idx].astype(np.int64) * self._size
                + symbols[stale_idx + 1]
            )
            ranks[stale_idx] = np.where(new_ranks < 0, _NO_PAIR, new_ranks)

            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks != _NO_PAIR
            keep_mask = np.repeat(is_active, lengths)
            finished_ids.append(run_ids[~is_active])
            finished_runs.append(RaggedArray(symbols[~keep_mask], lengths[~is_active]))

            merge_idx = _without_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            ranks[merge_idx], keep_mask[merge_idx + 1] = _NO_PAIR, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_stale = is_stale[keep_idx]
            is_last = is_last[keep_idx]
            run_ids = run_ids[is_active]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        return RaggedArray.stacked(finished_runs).take(
            np.argsort(np.concatenate(finished_ids))
        )


def _without_overlaps(places: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in `aaaa`, by keeping every other consecutive start position from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_starts) & 1 == 0]


def _split_into_chunks(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts at guaranteed pre-token boundaries. Return dictionary indices per text and the distinct chunks.

    Splits occur before a space not followed by whitespace, and between a lowercase letter and a comma or period.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    text_offsets = text_bytes.bounds
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_idx] = np.isin(
        data[space_idx + 1], _WHITESPACE_LEAD_BYTES, invert=True, kind="table"
    )
    punct_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        RaggedArray(
            encoded.indices.to_numpy(), np.diff(np.searchsorted(offsets, text_offsets))
        ),
        encoded.dictionary,
    )


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each (`doc_id`, `text`) row, including duplicates and null IDs.

    Null or empty text has zero bytes and zero tokens. Texts are never truncated, and a special token such as
    `<|endoftext|>` counts as one token. Empty input produces an empty DataFrame.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": encoder.count(batch["text"]),
                }
            )

    return sanitize_texts(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
