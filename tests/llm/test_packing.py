"""Test that sequence packing preserves every token and that dominance reduction preserves optimality."""

from collections import Counter, defaultdict
from functools import cache
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from castline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    plan_layouts,
    reduce_by_dominance,
    tokenize_into_pieces,
)
from castline.llm.queries import sequence_packing
from castline.llm.token_counts import BytePairEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_path
from tests.support import to_multiset, read_stored_rows


@cache
def fewest_sequences(pieces, capacity, rooms=()):
    """Return the minimum sequence count by exhaustive search. `rooms` holds each open sequence's free capacity."""
    if not pieces:
        return len(rooms)
    placements = {
        (*rooms[:i], free_space - pieces[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    }
    return min(
        fewest_sequences(pieces[1:], capacity, tuple(sorted(remaining)))
        for remaining in placements
        if min(remaining) >= 0
    )


def expand_layouts(layouts):
    return [
        sorted(pieces.elements()) for count, pieces in layouts for _ in range(count)
    ]


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_dominance_reduction_preserves_optimality():
    rng, fixed_size_counts = Random(1), Counter()
    for _ in range(1_500):
        pieces = [
            rng.randint(rng.choice([1, 4, 6]), rng.choice([9, 14, 20]))
            for _ in range(rng.randint(1, 9))
        ]
        layouts, remaining = reduce_by_dominance(Counter(pieces), 20)
        fixed_sequences = expand_layouts(layouts)
        fixed_size_counts.update(map(len, fixed_sequences))
        assert Counter(sum(fixed_sequences, [])) + remaining == Counter(pieces) and all(
            sum(sequence) <= 20 for sequence in fixed_sequences
        )
        optimum, remaining_optimum = (
            fewest_sequences(tuple(sorted(lengths, reverse=True)), 20)
            for lengths in (pieces, remaining.elements())
        )
        assert len(fixed_sequences) + remaining_optimum == optimum
    assert min(fixed_size_counts[size] for size in (1, 2, 3)) > 50


def test_batched_best_fit_matches_sequential_best_fit():
    rng = Random(2)
    for _ in range(200):
        pieces, loads = (
            rng.choices(rng.sample(range(1, 51), 8), k=rng.randint(0, 120)),
            [],
        )
        for piece in sorted(pieces, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + piece <= 50), default=0
            )
            loads = [
                *(Counter(loads) - Counter([best_fit_load])).elements(),
                best_fit_load + piece,
            ]
        assert sorted(
            map(sum, expand_layouts(best_fit_decreasing(Counter(pieces), 50)))
        ) == sorted(loads)


def test_plan_stays_compact_for_a_trillion_pieces():
    rng = Random(3)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 2_049)}
    layouts = plan_layouts(histogram, 2_048)
    assert sum(len(layout.pieces) for layout in layouts) < 30_000
    assert 2_048 * sum(layout.sequences for layout in layouts) < 1.02 * sum(
        map(np.prod, histogram.items())
    )


def test_packed_sequences_round_trip_all_documents(spread):
    rng = Random(4)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(rng, rng.randrange(90)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "repeated row")] * 30]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spread, rows), BytePairEncoder(path), 64, end_id=7
        ),
        64,
    )
    assert_gapless(packed_df.collect(), 64)

    tokenizer, actual = Tokenizer.from_file(path), []
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += [
            (doc_id, *chunk.tolist())
            for doc_id, chunk in zip(sequence.doc_ids, chunks, strict=True)
        ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces = spark.range(1, 5).selectExpr(
        "id AS length", "'mine' AS rank", "'mine' AS row", "-1 AS offset"
    )
    packed_rows = pack_pieces(pieces, 5).collect()
    assert assert_gapless(packed_rows, 5) == 2 and {
        (row.rank, row.row) for row in packed_rows
    } == {("mine", "mine")}
    assert pack_pieces(pieces.limit(0), 5).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 3"):
        pack_pieces(pieces, 3)


def test_query_packs_sample_documents_with_low_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    result = sequence_packing(spark, sample_dir)
    rows, expected = result.collect(), []
    for doc in read_stored_rows(sample_dir, "documents"):
        ids = np.array([*tokenizer.encode(doc.text).ids, 0], "<u4")
        chunks = np.split(ids, range(2_048, len(ids), 2_048))
        expected += [
            (doc.doc_id, index, 2_048 * index, len(chunk), crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert (
        assert_gapless(rows, 2_048) <= 1.005 * sum(row.length for row in rows) / 2_048
    )
