"""Test token alignment against a byte-level reference that encodes full texts with the tokenizer libraries."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from castline.llm import alignment
from castline.llm.alignment import ShardingConfig, count_pairs, score_alignments
from castline.llm.perfect_hash import PerfectHash
from castline.llm.queries import ALIGNED_TOKENIZERS, tokenizer_alignment
from castline.llm.token_links import TokenizerPair
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_path
from tests.support import to_multiset, read_stored_rows

PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
FRAGMENTS = [*"aZé漢😀.,'s7 \n\t\xa0\x85\x00\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"]
FRAGMENTS += ["  ", " the", "<|endoftext|>", "<s>", "<0x41>"]


class ReferenceAligner:
    def __init__(self, a_path, b_path):
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True

    def links_and_groups(self, text):
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for piece in map(self.b.id_to_piece, b_ids)
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], []
        a_ids = a_encoding.ids
        a_index_by_byte, b_index_by_byte = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in (a_encoding.tokens, pieces)
        )
        links, groups, previous = [], [], (None, None)
        for (a, b), _ in groupby(zip(a_index_by_byte, b_index_by_byte, strict=True)):
            links.append((a_ids[a], b_ids[b]))
            if a != previous[0] and b != previous[1]:
                groups.append(([], []))
            for side, token_index in enumerate((a, b)):
                if token_index != previous[side]:
                    groups[-1][side].append(str(links[-1][side]))
            previous = a, b
        return links, groups

    def pair_counts(self, texts):
        """Map each token pair to its count and whether that count is the maximum for its B token ID."""
        counts = Counter(
            link for text in texts for link in self.links_and_groups(text)[0]
        )
        max_counts = defaultdict(int)
        for (_, b), count in counts.items():
            max_counts[b] = max(max_counts[b], count)
        return {
            (a, b): (count, count == max_counts[b]) for (a, b), count in counts.items()
        }

    def scored(self, rows, counts):
        for doc_id, text in rows:
            links, groups = self.links_and_groups(text)
            n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
            count_sum, n_best = (
                sum(counts.get(link, (0, 0))[metric] for link in links)
                for metric in (0, 1)
            )
            yield doc_id, n_a, n_b, len(groups), len(
                links
            ), n_best, count_sum, format_groups(groups)


def format_groups(groups):
    return ";".join("|".join(map(",".join, group)) for group in groups)


@pytest.fixture(scope="module")
def libraries():
    return ReferenceAligner(*map(tokenizer_path, ALIGNED_TOKENIZERS))


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(*map(tokenizer_path, ALIGNED_TOKENIZERS))


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {PIECE_SPACE} b",
        generate_prose(rng, 20_000),
        *(generate_prose(rng, 40) for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        *[(99, "The same row. <|endoftext|> </s>")] * 25,
        (None, "No id."),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).choice(2**20, size, replace=False) << 32
    perfect_hash = PerfectHash.of(np.tile(keys, 2))
    assert (
        sorted(perfect_hash.slots(keys))
        == list(range(size))
        == list(range(len(perfect_hash)))
    )
    assert perfect_hash.slots(keys + 1).max(initial=-1) < size
    assert 8 * perfect_hash.words.nbytes <= 4 * size + 256


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_alignment_matches_full_text_alignment(tokenizers, libraries, texts):
    actual = tokenizers.align(pa.array(texts)).groups_per_text().to_pylist()
    assert actual == [
        format_groups(libraries.links_and_groups(text)[1]) for text in texts
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(500, 100, 2),
        ShardingConfig(2_000, broadcast_bytes=0),
    ],
)
def test_counts_and_scores_are_independent_of_sharding(
    spark, tokenizers, libraries, rows, sharding, monkeypatch
):
    monkeypatch.setattr(alignment, "_ALIGNED_BYTES", 1_000)
    monkeypatch.setattr(alignment, "_RETURNED_BYTES", 400)
    docs = documents(spark, rows).coalesce(3)
    expected = libraries.pair_counts(text for _, text in rows)
    counts = count_pairs(docs, tokenizers, sharding)
    assert to_multiset(counts.rows()) == to_multiset(
        (*pair, *stats) for pair, stats in expected.items()
    )
    assert to_multiset(
        score_alignments(docs, tokenizers, counts, sharding)
    ) == to_multiset(libraries.scored(rows, expected))


@pytest.mark.parametrize("counted", [["The weather of the year."], [None], []])
def test_unseen_pairs_score_zero(spark, tokenizers, libraries, rows, counted):
    counts = count_pairs(documents(spark, enumerate(counted)), tokenizers)
    scored_df = score_alignments(documents(spark, rows).coalesce(1), tokenizers, counts)
    assert to_multiset(scored_df) == to_multiset(
        libraries.scored(rows, libraries.pair_counts(counted))
    )
    assert score_alignments(documents(spark, []), tokenizers, counts).isEmpty()


def test_query_aligns_sample_documents(spark, libraries, small_dir):
    rows = [(doc.doc_id, doc.text) for doc in read_stored_rows(small_dir, "documents")]
    expected = libraries.scored(rows, libraries.pair_counts(text for _, text in rows))
    result = tokenizer_alignment(spark, small_dir)
    assert result.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert to_multiset(result) == to_multiset(
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    )
