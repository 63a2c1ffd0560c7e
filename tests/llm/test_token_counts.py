"""Test that vectorized BPE merging produces the same token IDs as the `tokenizers` library."""

from random import Random
from string import ascii_letters, ascii_lowercase, digits
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from castline.llm import ragged
from castline.llm.queries import token_counts
from castline.llm.token_counts import BytePairEncoder, _without_overlaps, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_path
from tests.support import to_multiset, read_stored_rows

FRAGMENTS = [
    *"aaabeEZ019 \n\t\r,.'!=é É ß İ Σ ÿ×漢😀\x00\x1c\x85\u00a0\u0301\u2003\u2028\u3000\ufeff",
    *("'s", "'LL", "  ", " the", "...", "<|endoftext|>", "<|startoftext|>", "<|", "|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return BytePairEncoder(path), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


def test_overlapping_pairs_and_very_long_pre_tokens(encoders):
    letters = "".join(Random(1).choices("abcdefgh", k=20_000))
    assert_same_ids(
        encoders,
        [
            *("a" * size for size in range(12)),
            "=" * 1_001,
            "ab" * 999,
            " " * 700,
            letters,
        ],
    )


@pytest.mark.parametrize(
    "alphabet", [ascii_lowercase, ascii_letters, "漢字文化中国語日本"]
)
def test_long_pre_token_needs_few_merge_iterations(encoders, alphabet):
    text = "".join(Random(1).choices(alphabet, k=100_000))
    assert_same_ids(encoders, [text])
    with patch(
        "castline.llm.token_counts._without_overlaps", wraps=_without_overlaps
    ) as merge_spy:
        encoders[0].count(pa.array([text]))
    assert merge_spy.call_count < 500


@pytest.mark.parametrize("alphabet", ["ACGT", digits])
def test_token_ids_match_reference_for_long_string_with_small_alphabet(
    encoders, alphabet
):
    assert_same_ids(encoders, ["".join(Random(1).choices(alphabet, k=20_000))])


def test_counts_tokens_per_row_for_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 10)
    path = tokenizer_path("byte_bpe_50k.json")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(Random(1), 50_000)]),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    reference = Tokenizer.from_file(path)
    encoder = BytePairEncoder(path)
    assert to_multiset(
        count_tokens(documents(spark, rows).coalesce(2), encoder)
    ) == to_multiset(
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), encoder).isEmpty()


def test_query_counts_tokens_in_sample_documents(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    result_df = token_counts(spark, small_dir)
    expected_counts = [
        (row.doc_id, len(row.text.encode()), len(reference.encode(row.text)))
        for row in read_stored_rows(small_dir, "documents")
    ]
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, row[-1] > 1_024) for row in expected_counts
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="no byte-level BPE"):
        BytePairEncoder(str(tmp_path / "words.json"))
