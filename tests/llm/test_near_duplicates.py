"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

from itertools import combinations
from math import comb
from random import Random

import pytest

from castline.llm import grouping, near_duplicates
from castline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from castline.llm.queries import near_dedup
from castline.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_words,
    generate_prose,
    words,
)
from tests.support import assert_matches_plain_sql, to_multiset


def shingles(text):
    lowercase_words = [word.encode().lower() for word in words(text)]
    return {
        tuple(lowercase_words[start : start + 5])
        for start in range(max(len(lowercase_words) - 4, 1))
    } - {()}


def test_groups_match_all_pairs_comparison(spread, monkeypatch):
    monkeypatch.setattr(grouping, "TILE_ROWS", 8)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 20)
    rng = Random(1)
    short_text, medium_text, long_text, shared_passage = (
        generate_prose(rng, size) for size in (40, 200, 3_000, 120)
    )
    word_sequence = generate_words(rng, 900)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a b c", "A\tB  C", "a b", "a b c d", "É x", "é x", "a " * 5, "a " * 50),
        *[short_text] * 60,
        *(replace_random_words(rng, short_text, rng.randint(1, 2)) for _ in range(25)),
        *(replace_random_words(rng, medium_text, rng.randint(2, 9)) for _ in range(60)),
        long_text,
        *(
            replace_random_words(rng, long_text, rng.randint(80, 105))
            for _ in range(12)
        ),
        *(
            f"{shared_passage} {generate_prose(rng, rng.randint(10, 60))}"
            for _ in range(60)
        ),
        # A chain where only adjacent texts match, then pairs exactly at and just below the Jaccard threshold.
        *(" ".join(word_sequence[start : start + 104]) for start in range(0, 140, 14)),
        *(
            " ".join(word_sequence[start : start + size + 4])
            for start, size in ((300, 400), (300, 300), (750, 101), (750, 75))
        ),
    ]
    rng.shuffle(texts)
    shingles_by_id = {index - 9: shingles(text) for index, text in enumerate(texts)}
    edges = [
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if 4 * len(shingles_by_id[a] & shingles_by_id[b])
        >= 3 * len(shingles_by_id[a] | shingles_by_id[b])
        > 0
    ]
    components = find_connected_components(shingles_by_id, edges)
    assert to_multiset(
        find_near_duplicate_groups(
            documents(spread, zip(shingles_by_id, texts, strict=True))
        )
    ) == to_multiset(
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles_by_id
    )


def test_comparison_count_is_linear_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    def confirmed_spy(pairs, original_confirmed=near_duplicates._confirmed, **kwargs):
        comparison_counts.append(pairs.count())
        return original_confirmed(pairs, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    rng, comparison_counts = Random(2), []
    original_text = generate_prose(rng, 150)
    shared_passage = generate_prose(rng, 300)
    texts = [
        original_text,
        *(replace_random_words(rng, original_text, 3) for _ in range(1_499)),
    ]
    texts += [f"{generate_prose(rng, 60)} {shared_passage}" for _ in range(1_500)]
    assert (
        find_near_duplicate_groups(documents(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 1_501
    )
    assert sum(comparison_counts) < 2 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A B"),
        (3, "a  b"),
        (None, "alone"),
        (4, None),
    ]
    expected = [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (None, 1, 2, False),
        (3, 1, 2, False),
        (None, 1, None, True),
    ]
    docs = documents(spark, rows)
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        [*expected, (4, 0, 4, True)]
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        row for row in docs.collect() if row.doc_id != 3
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [4, 128, 132, 160, 256, 1_000, 100_000])
def test_similarity_estimate_has_negligible_false_negative_rate_at_threshold(
    spark, union
):
    min_overlap = spark.sql(
        f"SELECT {near_duplicates.NearDedupConfig().least_common(str(union))}"
    ).first()[0]
    sample_size = min(union, 128)
    intersection = union * 3 // 4
    false_negatives = sum(
        comb(intersection, overlap) * comb(union - intersection, sample_size - overlap)
        for overlap in range(min_overlap)
    )
    assert false_negatives * 10**7 < comb(union, sample_size)


def test_query_matches_reference_sql(spark, sample_dir):
    result = near_dedup(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_matches_plain_sql(result, near_dedup, sample_dir)
