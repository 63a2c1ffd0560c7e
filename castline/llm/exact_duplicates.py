"""Exact deduplication by progressive refinement: compare length, then prefix hash, then full content hash.

The first scan reduces each text to its length and prefix hash. A row with a unique length or prefix has no duplicates,
so its text is not needed again. The remaining candidates are selected with a `BloomFilter` and fully hashed with
SHA-256. A false positive only costs an extra hash and forms a singleton group. Finding the groups shuffles no text, and
every grouping uses map-side aggregation and a salted join back to the rows, so groups can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.llm.expressions import with_columns_evaluated_once
from castline.llm.sieve import BloomFilter
from castline.operators.ranking import first_per_group
from castline.operators.skew import KeyAggregates
from castline.sources.scratch import Workspace, materialize

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")

# Sort key within a duplicate group. The first row is kept.
_KEEP_PRIORITY = (
    "struct(-characters AS shortness, doc_id IS NULL AS unnamed, doc_id, tie)"
)


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace. Null is treated as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        whitespace,
        F.coalesce(text, F.lit("")),
    )


@dataclass(frozen=True)
class ExactDedupConfig:
    """Text normalisation and the prefix length used to prefilter candidates before the full comparison."""

    normalise: Callable[[Column], Column] = without_spaces
    prefix_bytes: int = 256

    def content(self) -> Column:
        """Return the normalised text as bytes for comparison."""
        return self.normalise(F.col("text")).cast("binary")


def _rows(docs: DataFrame, payload: Column) -> DataFrame:
    """Select `doc_id`, `text`, its length for ranking, `payload` as `doc`, and `name`, a null-safe hash of the id."""
    return docs.select(
        "doc_id",
        F.xxhash64("doc_id").alias("name"),
        F.expr("coalesce(text, '') AS text"),
        F.expr("coalesce(length(text), 0) AS characters"),
        payload.alias("doc"),
    )


def _add_length_and_prefix_hash(rows: DataFrame, config: ExactDedupConfig) -> DataFrame:
    """Replace `text` with the `length` and `prefix` hash of its normalised content."""
    return with_columns_evaluated_once(rows, content=config.content()).selectExpr(
        "* EXCEPT (text, content)",
        "length(content) AS length",
        f"xxhash64(substring(content, 1, {config.prefix_bytes:d})) AS prefix",
    )


def _build_candidate_filter(signatures: DataFrame) -> BloomFilter:
    """Build a Bloom filter on `name` for rows that share both their length and prefix hash with another row."""
    with Workspace() as work:
        candidates = signatures.select("name", "length", "prefix")
        for key in (["length"], ["length", "prefix"]):
            duplicate_keys = KeyAggregates.of(candidates, key, "members", "members > 1")
            work.adopt(duplicate_keys.table)
            candidates = duplicate_keys.lanes.join(
                candidates, duplicate_keys.table, "left_semi"
            )
        return BloomFilter.of(candidates, "name")


def find_exact_duplicate_groups(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Group exact duplicates in rows of `doc_id` and `text`, replacing `text` with `keep_id`, `group_size` and `kept`.

    Each group keeps the row with the most code points before normalisation, breaking ties by the smallest `doc_id`,
    nulls last. Exactly one row per group is kept, even if entire rows are identical. Null text is treated as empty,
    and texts are never truncated. Other columns pass through unless their name collides with a result column. Empty
    input produces empty output.
    """
    rows = _rows(docs.drop(*_RESULT_COLUMNS), F.struct("*").dropFields("text"))
    signatures = materialize(_add_length_and_prefix_hash(rows, config))
    bloom_filter = _build_candidate_filter(signatures)
    (candidates, _), (_, unique) = bloom_filter.split(rows), bloom_filter.split(
        signatures
    )
    digest = F.unhex(F.sha2(config.content(), 256))
    tiebreaker = F.expr(
        "struct(xxhash64(text) AS spacing, monotonically_increasing_id() AS copy)"
    )
    hashed = materialize(
        candidates.withColumns({"digest": digest, "tie": tiebreaker}).drop("text")
    )
    groups = KeyAggregates.of(
        hashed, "digest", "group_size", keeper=f"min({_KEEP_PRIORITY})"
    )
    grouped = groups.attach(hashed).selectExpr(
        "doc.*",
        "keeper.doc_id AS keep_id",
        "group_size",
        f"{_KEEP_PRIORITY} = keeper AS kept",
    )
    return grouped.union(unique.selectExpr("doc.*", "doc_id", "1L", "true"))


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicate_groups`, with all columns. Only candidates are shuffled."""
    rows = _rows(docs, F.struct("*"))
    with Workspace() as work:
        candidates, unique = _build_candidate_filter(
            work.table(_add_length_and_prefix_hash(rows.drop("doc"), config))
        ).split(rows)
    hashed = candidates.withColumns(
        {"digest": F.sha2(config.content(), 256), "tie": F.xxhash64("text")}
    )
    deduplicated = first_per_group(
        hashed.drop("text"), ["digest"], [F.expr(_KEEP_PRIORITY)]
    )
    return unique.select("doc.*").union(deduplicated.select("doc.*"))
