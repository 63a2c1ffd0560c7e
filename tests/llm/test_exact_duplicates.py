"""Test exact deduplication against a pure Python reference that groups by the full normalized text."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from castline.llm import exact_duplicates, sieve
from castline.llm.exact_duplicates import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from castline.llm.queries import exact_dedup
from castline.operators import skew
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    words,
)
from tests.support import assert_matches_plain_sql, to_multiset


@pytest.fixture(scope="module")
def rows():
    """Return texts that are identical or differ only in length, prefix or suffix. A third duplicate one text."""
    rng = Random(1)
    long_text = generate_prose(rng, 50_000)
    hot_text = generate_prose(rng, 30)
    texts = [generate_prose(rng, rng.randint(1, 6)) for _ in range(200)] + [
        hot_text,
        f" {hot_text}",
        hot_text.replace(" ", "\r\n"),
    ] * 40
    texts += [
        f"{long_text}a",
        f"{long_text}b",
        f"{long_text} a",
        f"a{long_text}",
        "é\xa0e",
        "é e",
        "ée",
        "Ée",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "o n e !"),
        (900, "one!"),
        *[(901, "twice")] * 2,
        (901, "other"),
    ]


def groups(rows):
    """Group rows by text, ignoring whitespace, with the row to keep first in each group."""
    by_content = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        by_content["".join(words(row[1]))].append(row)
    return by_content.values()


@pytest.mark.parametrize("session", ["spark", "spread"])
def test_duplicate_groups_and_kept_rows_match_reference(
    request, session, rows, monkeypatch
):
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 20)
    result = find_exact_duplicate_groups(
        documents(request.getfixturevalue(session), rows)
    )
    assert to_multiset(
        result.select("doc_id", "keep_id", "group_size", "kept", "length")
    ) == to_multiset(
        (doc_id, group[0][0], len(group), rank == 0, "my length")
        for group in groups(rows)
        for rank, (doc_id, _) in enumerate(group)
    )
    assert sorted(result.columns) == sorted(
        {"doc_id", "lang", "source", "keep_id", "group_size", *CONFLICTING_COLUMNS}
    )


def test_dedup_keeps_one_complete_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        group[0] for group in groups(rows)
    )


def test_only_rows_with_matching_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    def materialize_spy(df, original_materialize=exact_duplicates.materialize):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(exact_duplicates, "materialize", materialize_spy)
    docs = documents(spark, enumerate(["abcd", "abce", "xbcd", "abcde", "ab cd"]))
    find_exact_duplicate_groups(docs, ExactDedupConfig(prefix_bytes=2))
    (hashed_df,) = (df for df in materialized_dfs if "digest" in df.columns)
    assert sorted(row.doc_id for row in hashed_df.collect()) == [0, 1, 4]


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_BYTES", 1)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 22000) AS text")
    assert to_multiset(find_exact_duplicate_groups(docs)) == to_multiset(
        (doc_id, doc_id % 22_000, 1 + (doc_id % 22_000 < 8_000), doc_id < 22_000)
        for doc_id in range(30_000)
    )
    assert sorted(row.doc_id for row in drop_exact_duplicates(docs).collect()) == list(
        range(22_000)
    )


def test_dedup_supports_custom_normalizer(spark):
    docs = documents(spark, enumerate(["Tea", "TEA", "t e a", None, ""]))
    assert sorted(
        row.doc_id
        for row in drop_exact_duplicates(docs, ExactDedupConfig(F.lower)).collect()
    ) == [0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicate_groups(docs).isEmpty()
        and drop_exact_duplicates(docs).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_plain_sql(exact_dedup(spark, sample_dir), exact_dedup, sample_dir)
