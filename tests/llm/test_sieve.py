"""Test that the Bloom filter has no false negatives, few false positives and does not shuffle the filtered rows."""

from castline.llm import sieve
from castline.llm.sieve import BloomFilter
from tests.support import executed_plan


def keys(df):
    return [row.key for row in df.collect()]


def test_split_has_no_false_negatives_few_false_positives_and_no_shuffle(spread):
    df = spread.range(60_000).selectExpr("nullif(id, 0) AS key")
    members_df = df.filter("key IS NULL OR key % 3 = 0")
    matched_df, unmatched_df = BloomFilter.of(
        members_df.union(members_df), "key"
    ).split(df)
    matched_keys = keys(matched_df)
    unmatched_keys = keys(unmatched_df)
    assert (
        set(keys(members_df)) <= set(matched_keys)
        and len(matched_keys) - 20_000 < 40_000 / 200
    )
    assert (
        len(matched_keys + unmatched_keys)
        == len({*matched_keys, *unmatched_keys})
        == 60_000
    )
    assert "hashpartitioning" not in executed_plan(matched_df) + executed_plan(
        unmatched_df
    )


def test_bloom_filter_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_BYTES", 2**13)
    pages = BloomFilter.of(spark.range(50_000), "id").table.collect()
    assert sum(len(page["_bits"]) for page in pages) == 2**13


def test_empty_bloom_filter_matches_no_keys(spark):
    df = spark.range(3).toDF("key")
    assert [
        keys(split_df)
        for split_df in BloomFilter.of(df.filter("key > 5"), "key").split(df)
    ] == [[], [0, 1, 2]]
