"""Exact set overlap and similarity joins over distinct rows of `set_id` and `member`.

A naive self-join on `member` is quadratic for very frequent members. Prefix filtering avoids this without missing
any pairs (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006): two
sets that share t members still share at least one after each drops its t - 1 most frequent members. Only the
rarer members generate candidate pairs; the rest are checked by lookup.

Both operators return `set_a` < `set_b`, `shared` and `jaccard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.operators.ordering import ROW_NUMBER, with_running
from castline.operators.skew import (
    SaltPlan,
    KeyAggregates,
    salted_join,
    add_join_blocks,
)
from castline.session import shuffle_partitions
from castline.sources.scratch import materialize

# Sets that share a member are joined in tiles of roughly this size, each with its own join key.
TILE_SIZE = 256

_JACCARD_SQL = "shared / (size_a + size_b - shared) AS jaccard"


def _with_member_frequency(memberships: DataFrame) -> DataFrame:
    """Add `spread`, the number of sets that contain the row's member."""
    return KeyAggregates.of(memberships, "member", "spread").attach(memberships)


def _generate_candidate_pairs(
    prefixes: DataFrame,
    order_condition: str = "set_a < set_b",
    index_condition: str = "true",
) -> DataFrame:
    """Self-join `prefixes`, returning one row per shared member for each pair that satisfies `order_condition`.

    Set a uses only rows matching `index_condition`. The other columns of each side are suffixed `_a` and `_b`.
    """
    extra_cols = [
        column for column in prefixes.columns if column not in ("set_id", "member")
    ]
    member_stats = KeyAggregates.of(
        prefixes,
        "member",
        "spread",
        "spread > 1 AND listed > 0",
        listed=f"count_if({index_condition})",
    )
    shared_prefixes = materialize(member_stats.attach(prefixes))
    join_keys = ["member", "left_block", "right_block"]

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        renamed = df.selectExpr(
            *join_keys,
            f"set_id AS set_{suffix}",
            *(f"{column} AS {column}_{suffix}" for column in extra_cols),
        )
        # The join output is far larger than its input, so fix the partition count rather than size it by input.
        return renamed.repartition(
            shuffle_partitions(prefixes.sparkSession), *join_keys
        )

    side_a, side_b = add_join_blocks(
        shared_prefixes.filter(index_condition),
        shared_prefixes,
        ("set_id", "set_id"),
        ("listed", "spread"),
        TILE_SIZE,
    )
    return (
        prepare_join_side(side_b, "b")
        .join(prepare_join_side(side_a, "a").hint("merge"), join_keys)
        .filter(order_condition)
    )


def find_overlapping_sets(memberships: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Return all pairs of sets that share at least `min_overlap` members. `min_overlap` must be at least 2."""
    if min_overlap < 2:
        raise ValueError(
            "Pairs that share a single member cannot be found without listing all of them."
        )
    set_stats = KeyAggregates.of(
        _with_member_frequency(memberships),
        "set_id",
        "size",
        f"size >= {min_overlap:d}",
        aside="max(struct(spread, member))",
    )
    prefixes = materialize(
        set_stats.attach(memberships).filter("member <> aside.member")
    )
    # Of the two members excluded from the prefixes, only the less frequent one can be in both sets.
    candidates = materialize(
        _generate_candidate_pairs(prefixes)
        .selectExpr(
            "set_a",
            "set_b",
            "size_a",
            "size_b",
            "least(aside_a, aside_b).member AS member",
            "if(aside_a < aside_b, set_b, set_a) AS set_id",
        )
        .groupBy("set_a", "set_b", "size_a", "size_b", "member", "set_id")
        .agg(F.expr("count(*) AS shared"))
    )
    return (
        salted_join(
            candidates,
            memberships.withColumn("found", F.lit(1)),
            ["member", "set_id"],
            "left",
        )
        .withColumn("shared", F.expr("shared + coalesce(found, 0)"))
        .filter(f"shared >= {min_overlap:d}")
        .selectExpr("set_a", "set_b", "shared", _JACCARD_SQL)
    )


def _find_similar_distinct_sets(memberships: DataFrame, threshold: str) -> DataFrame:
    """Run the similarity join for `find_similar_sets` on memberships that include their set's `size`.

    Set a is the smaller of each pair. A larger fraction of it must overlap, so it is indexed with a shorter prefix.
    Positional filtering uses the ranks of the last common prefix member to bound the remaining overlap (Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008).
    """
    ranked = with_running(
        _with_member_frequency(memberships),
        ["set_id"],
        ["spread", "member"],
        rank=ROW_NUMBER,
    )
    prefixes = ranked.selectExpr(
        "set_id", "member", "size", "size - rank AS later"
    ).filter(f"later + 1 >= {threshold} * size")
    is_indexed = f"(1 + {threshold}) * (later + 1) >= 2 * {threshold} * size"
    meets_threshold = f"shared >= {threshold} * (size_a + size_b - shared)"
    candidates = materialize(
        _generate_candidate_pairs(
            materialize(prefixes),
            "size_a < size_b OR size_a = size_b AND set_a < set_b",
            is_indexed,
        )
        .filter(f"size_a >= {threshold} * size_b")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.expr("count(*) + min(least(later_a, later_b)) AS shared"))
        .filter(meets_threshold)
    )
    candidate_members = salted_join(
        candidates, memberships.selectExpr("set_id AS set_a", "member"), "set_a"
    )
    return (
        SaltPlan.of(candidates, "set_b")
        .join(
            candidate_members,
            memberships.selectExpr("set_id AS set_b", "member"),
            "left_semi",
            also=["member"],
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.expr("count(*) AS shared"))
        .filter(meets_threshold)
        .selectExpr("set_a", "set_b", "shared", _JACCARD_SQL)
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, least_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least `least_size` members each and Jaccard similarity >= `threshold`.

    Identical sets are deduplicated by a 128-bit fingerprint, and only their representative (`original`) is searched.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")
    fingerprint_cols = ["size", "high_bits", "low_bits"]
    fingerprints = materialize(
        memberships.groupBy("set_id")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(1, member)) AS high_bits"),
            F.expr("bit_xor(xxhash64(2, member)) AS low_bits"),
        )
        .filter(f"size >= {least_size:d}")
    )
    representatives = KeyAggregates.of(
        fingerprints, fingerprint_cols, "copies", original="min(set_id)"
    )
    set_mapping = materialize(
        representatives.attach(fingerprints).select("set_id", "size", "original")
    )

    deduplicated = materialize(
        memberships.join(
            set_mapping.filter("set_id = original").drop("original"), "set_id"
        )
    )
    similar_pairs = _find_similar_distinct_sets(deduplicated, f"{threshold!r}BD")
    for set_col in ("set_a", "set_b"):
        equivalent_sets = set_mapping.selectExpr(f"original AS {set_col}", "set_id")
        similar_pairs = (
            similar_pairs.join(equivalent_sets, set_col)
            .drop(set_col)
            .withColumnRenamed("set_id", set_col)
        )
    identical_pairs = _generate_candidate_pairs(
        set_mapping.withColumnRenamed("original", "member")
    )
    return similar_pairs.selectExpr(
        "least(set_a, set_b) AS set_a",
        "greatest(set_a, set_b) AS set_b",
        "shared",
        "jaccard",
    ).union(
        identical_pairs.selectExpr(
            "set_a", "set_b", "size_a AS shared", "1D AS jaccard"
        )
    )
