"""Block-wise SimHash fingerprints of word sequences, using only built-in Spark functions.

Each SimHash bit is a majority vote over the features' hash bits (Charikar, "Similarity estimation techniques from
rounding algorithms", 2002). If every feature contributes to every bit, replacing a fifth of the words flips a fifth of
the bits, which changes every block long enough to be a join key. This module therefore uses sparse projections: each
feature contributes only to one 64-bit block, selected by its hash.

The features are distinct word bigrams. An edit removes at most two and adds at most two, so k edits keep a fingerprint
within a Hamming radius of 4k blocks. A fingerprint has more blocks than the radius it must guarantee, so by the
pigeonhole principle at least one block is unchanged.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

BLOCKS_PER_EDIT = 4

# Blocks with few features collide across many unrelated texts. Require three features, or two totalling this many bytes.
QUORUM_BYTES = 18

# Blocks with more features than this are rare and seldom unchanged by an edit, so they are not used as keys either.
MAX_VOTERS = 5


def word_hashes_sql(words: str) -> str:
    """Build SQL that hashes each of the `words`, storing its byte length (capped at 15) in the lowest byte."""
    return f"transform({words}, word -> shiftleft(xxhash64(word), 8) | least(octet_length(word), 15))"


def ballots(word_hashes: str) -> str:
    """Build SQL for distinct bigram hashes. The high bits select the block; the lowest byte holds both word lengths."""
    next_hash = f"coalesce(get({word_hashes}, place + 1), 0L)"
    return f"array_distinct(transform({word_hashes}, (code, place) -> code ^ shiftleft({next_hash}, 4)))"


def block_bits_sql(max_edits: str) -> str:
    """Build SQL for the minimum number of bits needed to index more blocks than `max_edits` edits can change."""
    return f"length(bin({BLOCKS_PER_EDIT} * {max_edits}))"


def _in_same_block_sql(offset: int) -> str:
    """Build SQL that checks whether the hash `offset` positions away in `sorted` shares the current hash's block."""
    return (
        f"(shiftrightunsigned(get(sorted, place + {offset}) ^ ballot, 64 - bits) <=> 0)"
    )


def _majority_bits_sql(hash_cols: list[str], count_col: str) -> str:
    """Build SQL for the bits set in more than half of `count_col` hashes. Unused `hash_cols` must be 0."""

    def bits_set_in_at_least(count: int) -> str:
        return " | ".join(
            f"({' & '.join(subset)})" for subset in combinations(hash_cols, count)
        )

    cases = (
        f"WHEN {half} THEN {bits_set_in_at_least(half + 1)}"
        for half in range(1, len(hash_cols) // 2 + 1)
    )
    return f"CASE {count_col} DIV 2 {' '.join(cases)} END"


def compute_block_keys(texts: DataFrame) -> DataFrame:
    """Return `item` and `bucket`, a hash of block position and value, for each block within the feature thresholds.

    `texts` must contain `item`, `ballots` (feature hashes), `layouts` (the `block_bits_sql` value of each required
    fingerprint) and `votes` (the number of feature hashes to use). Texts with fewer features are rehashed into
    additional independent hash tables. `other_keys` are passed through unchanged, saving the caller a second scan.
    """
    tables_df = texts.selectExpr(
        "*", "explode(sequence(0, int(ceil(votes / size(ballots))))) AS table"
    )
    rehashed = "if(table = 1, ballots, transform(ballots, ballot -> ballot ^ shiftleft(xxhash64(table, ballot), 8)))"
    # Sorting makes a block's features adjacent, so they can be counted without a groupBy. The outer generators
    # prevent the optimizer from recomputing their arrays to check that they are non-empty.
    exploded_df = (
        tables_df.selectExpr(
            "item",
            "votes - (table - 1) * size(ballots) AS votes_left",
            "if(table > 0, layouts, NULL) AS layouts",
            f"sort_array(if(table > 0, {rehashed}, other_keys)) AS sorted",
        )
        .selectExpr("*", "explode_outer(layouts) AS bits")
        .selectExpr("*", "posexplode_outer(sorted) AS (place, ballot)")
    )
    word_lengths = (
        f"(shiftright(sorted[place + {offset}], {shift}) & 15)"
        for offset in (0, 1)
        for shift in (0, 4)
    )
    has_enough_features = f"{_in_same_block_sql(1)} AND ({_in_same_block_sql(2)} OR {' + '.join(word_lengths)} >= {QUORUM_BYTES})"
    starts_eligible_block = f"place < votes_left AND NOT {_in_same_block_sql(-1)} AND NOT {_in_same_block_sql(MAX_VOTERS)}"
    hash_cols = [f"vote_{offset}" for offset in range(MAX_VOTERS)]
    return (
        exploded_df.filter(
            f"if(bits IS NULL, ballot IS NOT NULL, {has_enough_features} AND {starts_eligible_block})"
        )
        .selectExpr(
            "item",
            "bits",
            "ballot",
            f"{' + '.join(f'int({_in_same_block_sql(offset)})' for offset in range(MAX_VOTERS))} AS voters",
            *(
                f"if({_in_same_block_sql(offset)}, sorted[place + {offset}], 0) AS {name}"
                for offset, name in enumerate(hash_cols)
            ),
        )
        .selectExpr(
            "item",
            f"if(bits IS NULL, ballot, xxhash64(bits, {_majority_bits_sql(hash_cols, 'voters')})) AS bucket",
        )
    )
