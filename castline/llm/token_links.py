"""Token alignment between two tokenizers over a batch of texts.

Neither tokenizer produces tokens that cross the start of a word, so texts are split into chunks at those boundaries.
Each distinct chunk is encoded and aligned once, and the results are then aggregated per text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from castline.llm.ragged import RaggedArray, slice_by_bytes
from castline.llm.token_counts import BytePairEncoder, build_byte_alphabet

# ID pairs are packed into one integer: tokenizer B's ID in this many low bits, and tokenizer A's ID in the high bits.
ID_BITS = 32

# Approximate batch size, in bytes, for encoding distinct chunks.
_ENCODED_BYTES = 2**20

# SentencePiece represents a space as this character, and a single byte as `<0xHH>`.
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_WORD_START = re.compile(rb"[^ ] ")


@dataclass(frozen=True)
class Alignment:
    """Token alignment for a batch. `chunks` holds each text's indices into the other fields, stored per distinct chunk."""

    chunks: RaggedArray
    a_tokens: np.ndarray
    b_tokens: np.ndarray

    links: RaggedArray
    """The packed IDs of each pair of overlapping tokens."""

    groups: pa.Array
    """Token IDs grouped by the boundaries shared by both tokenizers, formatted as `a1,a2|b1;a3|b2,b3`."""

    def per_text(self, chunk_values: np.ndarray) -> np.ndarray:
        return RaggedArray(chunk_values[self.chunks.values], self.chunks.lengths).sums()

    def groups_per_text(self) -> pa.Array:
        return _join_strings(
            self.groups.take(self.chunks.values), self.chunks.bounds, ";"
        )


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece BPE model (B). Both encode text with a leading space added.

    Special token strings are treated as ordinary text. Both files are read on construction.
    """

    def __init__(self, a_path: str, b_path: str):
        self._a = BytePairEncoder(a_path, special_tokens=False)
        char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        vocabulary = Tokenizer.from_file(a_path).get_vocab(with_added_tokens=False)
        self._a_bytes = RaggedArray.of_bytes(
            pa.array(
                bytes(map(char_to_byte.get, token))
                for token in sorted(vocabulary, key=vocabulary.get)
            )
        )

        self._b = SentencePieceProcessor(model_file=b_path)
        pieces = [self._piece_bytes(piece_id) for piece_id in range(len(self._b))]
        self._b_bytes = RaggedArray.of_bytes(pa.array(pieces))
        preserves_spaces = (
            b"".join(pieces[piece_id] for piece_id in self._b.encode("a  b "))
            == b" a  b "
        )
        if not preserves_spaces or any(map(_WORD_START.search, pieces)):
            raise ValueError(f"{b_path} splits text in a way that is not supported.")

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align one or more non-null texts. Texts that are empty or altered by either tokenizer have no chunks."""
        chunk_indices, distinct_chunks = _split_into_chunks(
            pc.binary_join_element_wise("", texts, " ")
        )
        parts = [
            self._align_chunks(distinct_chunks[rows])
            for rows in slice_by_bytes(distinct_chunks, _ENCODED_BYTES)
        ]
        a_counts, b_counts, links, groups = zip(*parts, strict=True)
        a_counts = np.concatenate(a_counts)
        b_counts = np.concatenate(b_counts)
        is_altered = (
            RaggedArray(
                (a_counts == 0)[chunk_indices.values], chunk_indices.lengths
            ).sums()
            > 0
        )
        has_tokens = ~is_altered & (pc.binary_length(texts).to_numpy() > 0)
        chunk_indices = chunk_indices.where(
            np.repeat(has_tokens, chunk_indices.lengths)
        )
        return Alignment(
            chunk_indices,
            a_counts,
            b_counts,
            RaggedArray.stacked(links),
            pa.concat_arrays(groups),
        )

    def _align_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, RaggedArray, pa.Array]:
        """Return the token counts, links and groups of each chunk. Chunks that fail to round-trip get empty results."""
        # Strip each chunk's leading space, since SentencePiece adds it back.
        stripped_chunks = pc.utf8_slice_codeunits(chunks, 1).to_pylist()
        a, b = self._a.encode(chunks), RaggedArray.of_lists(
            self._b.encode(stripped_chunks, num_threads=1)
        )
        is_lossless = _bytes_match_texts(
            a.expanded(self._a_bytes), chunks
        ) & _bytes_match_texts(b.expanded(self._b_bytes), chunks)
        a, b = (ids.where(np.repeat(is_lossless, ids.lengths)) for ids in (a, b))

        # Each span between consecutive token boundaries overlaps one token from each tokenizer, so it defines a link.
        a_ends = np.cumsum(self._a_bytes.lengths[a.values])
        b_ends = np.cumsum(self._b_bytes.lengths[b.values])
        end_counts = np.bincount(np.concatenate((a_ends, b_ends)))
        a_indices, b_indices = (
            np.searchsorted(ends, np.flatnonzero(end_counts))
            for ends in (a_ends, b_ends)
        )
        pairs = a.values[a_indices].astype(np.int64) << ID_BITS | b.values[b_indices]
        links = RaggedArray(pairs, np.diff(np.searchsorted(a_indices, a.bounds)))

        is_group_end = end_counts[end_counts > 0] == 2
        a_groups, b_groups = (
            _join_strings(
                pa.array(ids.values).cast(pa.string()),
                np.append(0, indices[is_group_end] + 1),
                ",",
            )
            for ids, indices in ((a, a_indices), (b, b_indices))
        )
        groups = pc.binary_join_element_wise(a_groups, b_groups, "|")
        return (
            a.lengths,
            b.lengths,
            links,
            _join_strings(groups, links.where(is_group_end).bounds, ";"),
        )


def _join_strings(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings), separator
    )


def _bytes_match_texts(decoded: RaggedArray, texts: pa.Array) -> np.ndarray:
    """Check whether each decoded byte sequence equals the corresponding text."""
    buffers = [None, pa.py_buffer(decoded.bounds), pa.py_buffer(decoded.values)]
    as_binary = pa.Array.from_buffers(pa.large_binary(), len(decoded), buffers)
    return pc.equal(as_binary, texts.cast(pa.large_binary())).to_numpy(
        zero_copy_only=False
    )


def _split_into_chunks(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into dictionary-encoded chunks. Return the chunk indices per text and the distinct chunks.

    A chunk starts at a space that is not preceded by whitespace and is not the last character of its text.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[spaces] = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary[text_bytes.bounds[1:] - 1] = False
    is_boundary[text_bytes.bounds] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        RaggedArray(
            encoded.indices.to_numpy(),
            np.diff(np.searchsorted(chunk_offsets, text_bytes.bounds)),
        ),
        encoded.dictionary,
    )
