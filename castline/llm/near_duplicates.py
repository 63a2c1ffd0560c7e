"""Near-duplicate detection using bottom-k sketches of word shingles.

1. A single hash function maps each shingle to 64 bits, and a document's sketch is its k smallest hashes. Identical
   shingle sets are deduplicated before the search.
2. An inverted index on the sketch hashes generates candidate pairs. Similar sets share most of their sketches, so each
   sketch is indexed only under its rarest hashes, enough that any match must share one (prefix filtering). Widely
   quoted passages therefore do not inflate the posting lists, and mostly unique documents are not indexed at all.
3. The k smallest hashes across two sketches are a sample of the union, which estimates the Jaccard similarity.
4. Unless that estimate is far below the threshold, the pair is verified against the full sets.

Steps 2 and 3 allow a margin of six standard deviations. They miss a pair exactly at the threshold with probability
below 1e-7, and never miss a pair whose union fits in a sketch. The texts are read twice; the second pass keeps only
the indexed documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from castline.llm.expressions import with_columns_evaluated_once
from castline.llm.grouping import cluster_linked_items
from castline.llm.ragged import (
    RaggedArray,
    hash_strings,
    split_words,
    split_text_batches,
)
from castline.operators.skew import SaltPlan, KeyAggregates, broadcast_if_small
from castline.sources.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    release,
)

NUM_STD_DEVS = 6

_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]

# An odd number near 2^64 divided by the golden ratio, used as a multiplier to mix the hash bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NearDedupConfig:
    """Shingle width, Jaccard similarity threshold and sketch size for near-duplicate detection."""

    shingle_words: int = 5
    least_percent: int = 75
    sketch_size: int = 128

    def least_common(self, union_size: str) -> str:
        """Return SQL for the minimum sketch overlap of two matching sets, given the size of their union."""
        threshold = f"{self.least_percent / 100!r}D"
        sample_size = f"least({self.sketch_size:d}, {union_size})"
        std_dev = f"sqrt({sample_size} * {threshold} * (1 - {threshold}) * (1 - {sample_size} / ({union_size})))"
        return f"greatest(1, ceil({sample_size} * {threshold} - {NUM_STD_DEVS} * {std_dev} - 1e-9))"

    def could_link(self, size: str, other_size: str, common: str) -> str:
        """Return a SQL predicate for whether sets of these sizes can match with a sketch overlap of up to `common`."""
        max_union_size = f"({size} + {other_size}) * 100 / {100 + self.least_percent:d}"
        return (
            f"100 * least({size}, {other_size}) >= {self.least_percent:d} * greatest({size}, {other_size}) "
            f"AND {common} >= {self.least_common(max_union_size)}"
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order. A text under `width` words is one shingle."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(vocabulary)[words.values], np.zeros(width, np.uint64)
    )
    positions = words.places
    words_left = np.repeat(words.lengths, words.lengths) - positions
    shingles = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(positions)] * (words_left > offset)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return (
        RaggedArray(shingles.view(np.int64), words.lengths)
        .where((words_left >= width) | (positions == 0))
        .sorted_sets()
    )


def _build_bottom_k_sketches(
    docs: DataFrame, width: int, count: int | None
) -> DataFrame:
    """Return `doc_id`, `item` (a hash of the full set), the set `size` and its `count` smallest `shingles`.

    If `count` is None, all shingles are returned.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "item": np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(
                        np.int64
                    ),
                    "size": sets.lengths,
                    "shingles": (
                        sets if count is None else sets.where(sets.places < count)
                    ).to_arrow(),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, item bigint, size bigint, shingles array<bigint>",
    )


def _build_inverted_index(
    sketches: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    """Materialize postings that index each set under the rarest hashes it shares with other sets.

    `remaining` counts the set's shared hashes from the current one onward, and `previous` is the next rarer hash.
    `weight` is highest for the sketch that overlaps most with others, which among near-duplicates is the original.
    """
    sketch_hashes = sketches.selectExpr("item", "explode(shingles) AS bucket")
    bucket_stats = KeyAggregates.of(
        sketch_hashes, "bucket", "length", having="length > 1"
    )
    shared_hashes = (
        bucket_stats.lanes.join(sketch_hashes, bucket_stats.table)
        .groupBy("item")
        .agg(
            F.expr("sort_array(collect_list(struct(length, bucket))).bucket AS shared"),
            F.expr("sum(length) AS weight"),
        )
        .join(sketches.select("item", "size"), "item")
    )
    # The union with a matching set lies between these two sizes, and the overlap bound is lowest at one of them.
    bounds = (
        resemblance.least_common(union_size)
        for union_size in ("size", f"size * 100 / {resemblance.least_percent:d}")
    )
    prefix_sql = f"slice(shared, 1, int(greatest(0, size(shared) - least({', '.join(bounds)}) + 1)))"
    postings = materialize(
        shared_hashes.selectExpr(
            "*", f"posexplode({prefix_sql}) AS (place, bucket)"
        ).selectExpr(
            "bucket",
            "item",
            "weight",
            "size",
            "size(shared) - place AS remaining",
            "get(shared, place - 1) AS previous",
        )
    )
    release(bucket_stats.table)
    return postings


def _confirmed(
    pairs: DataFrame, sets: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    """Return the candidate pairs that pass the union-sketch estimate and then the exact Jaccard check."""
    salt_plan = SaltPlan.of(pairs, "source")
    k = resemblance.sketch_size

    def with_shingles(df: DataFrame, shingles_sql: str) -> DataFrame:
        source, target = (
            sets.selectExpr(
                f"item AS {side}",
                f"size AS {side}_size",
                f"{shingles_sql} AS {side}_set",
            )
            for side in ("source", "target")
        )
        joined = salt_plan.join(
            df.select("source", "target").join(target, "target"), source
        )
        return with_columns_evaluated_once(
            joined, common="array_intersect(source_set, target_set)"
        )

    sketch_pairs = with_columns_evaluated_once(
        with_shingles(pairs, f"slice(shingles, 1, {k:d})"),
        last=f"array_max(slice(sort_array(array_union(source_set, target_set)), 1, {k:d}))",
    )
    likely_matches = sketch_pairs.filter(
        resemblance.could_link(
            "source_size", "target_size", "size(filter(common, x -> x <= last))"
        )
    )
    is_match = f"100L * size(common) >= {resemblance.least_percent:d} * (source_size + target_size - size(common))"
    return (
        with_shingles(likely_matches, "shingles")
        .filter(is_match)
        .select("source", "target")
    )


def _filter_cross_group_candidates(
    members: DataFrame, sets: DataFrame, resemblance: NearDedupConfig, work: Workspace
) -> DataFrame:
    """Return the postings of sets that could still match another group, with the largest matchable size as `reach`.

    Sets from different groups can share only shingles that occur in multiple groups, so counting those gives an exact
    upper bound on the overlap. This prunes edited copies and quotations, which sketches cannot distinguish from true
    matches, before any pairs are generated.

    Each cross-group shingle also flips one bit of the set's parity bitmap. The Hamming distance between two bitmaps is
    a lower bound on the number of such shingles in which the sets differ (Sandes, Teodoro and Melo, "Bitmap filter",
    2020).
    """
    member_shingles = sets.join(
        members.select("item", "root").distinct(), "item"
    ).selectExpr("item", "size", "root", "explode(shingles) AS shingle")
    cross_group_shingles = KeyAggregates.of(
        member_shingles,
        "shingle",
        "holders",
        having="low < high",
        low="min(root)",
        high="max(root)",
    )
    work.adopt(cross_group_shingles.table)
    threshold_pct = resemblance.least_percent
    parity_exprs = (
        f"bit_xor(if(pmod(shiftright(shingle, 6), {len(_PARITY_COLUMNS)}) = {word}, shiftleft(1L, int(shingle & 63)), 0)) "
        f"AS {name}"
        for word, name in enumerate(_PARITY_COLUMNS)
    )
    bounds = (
        cross_group_shingles.attach(member_shingles.drop("root"), "left_semi")
        .groupBy("item", "size")
        .agg(F.expr("count(*) AS crossing"), *map(F.expr, parity_exprs))
        .filter(f"100 * crossing >= {threshold_pct:d} * size")
        .selectExpr(
            "item",
            "crossing",
            *_PARITY_COLUMNS,
            f"crossing * {100 + threshold_pct:d} DIV {threshold_pct:d} - size AS reach",
        )
    )
    members = work.table(members.join(bounds, "item"))
    bucket_stats = KeyAggregates.of(members, "bucket", "length", smallest="min(size)")
    work.adopt(bucket_stats.table)
    return (
        bucket_stats.attach(members)
        .filter("reach >= smallest")
        .drop("length", "smallest")
    )


def _is_candidate_pair(resemblance: NearDedupConfig) -> Column:
    """Return a predicate for whether two postings form a candidate pair.

    A pair only needs to pass in the posting list of its rarest shared hash, where `remaining` bounds the overlap.
    """
    threshold_pct = resemblance.least_percent
    hamming_distance = " + ".join(
        f"bit_count(one.{parity} ^ other.{parity})" for parity in _PARITY_COLUMNS
    )
    twice_max_overlap = f"(one.crossing + other.crossing - ({hamming_distance}))"
    return F.expr(
        "one.reach >= other.size AND other.reach >= one.size AND (one.previous = other.previous) IS NOT TRUE "
        f"AND {100 + threshold_pct:d} * {twice_max_overlap} >= {2 * threshold_pct:d} * (one.size + other.size) "
        f"AND {resemblance.could_link('one.size', 'other.size', 'least(one.remaining, other.remaining)')}"
    )


def _cluster_documents(docs: DataFrame, resemblance: NearDedupConfig) -> DataFrame:
    """Materialize `doc_id`, `n_shingles` and `root`, the row's group id, which is null for an empty shingle set."""
    with Workspace() as work:
        doc_sketches = work.table(
            _build_bottom_k_sketches(
                docs, resemblance.shingle_words, resemblance.sketch_size
            )
        )
        doc_items = work.table(doc_sketches.drop("shingles"))
        unique_sketches = work.table(
            doc_sketches.filter("size > 0").dropDuplicates(["item"])
        )
        release(doc_sketches)
        postings = work.adopt(_build_inverted_index(unique_sketches, resemblance))

        indexed_ids, num_indexed = work.counted(
            unique_sketches.join(postings, "item", "left_semi").select(
                F.xxhash64("doc_id").alias("id")
            )
        )
        release(unique_sketches)
        indexed_docs = docs.join(
            broadcast_if_small(indexed_ids, num_indexed),
            F.xxhash64(F.col("doc_id").cast("bigint")) == indexed_ids["id"],
            "left_semi",
        )
        sets = work.table(
            _build_bottom_k_sketches(
                indexed_docs, resemblance.shingle_words, None
            ).dropDuplicates(["item"])
        )

        verify_pairs = partial(_confirmed, sets=sets, resemblance=resemblance)
        prune_candidates = partial(
            _filter_cross_group_candidates,
            sets=sets,
            resemblance=resemblance,
            work=work,
        )
        groups = work.adopt(
            cluster_linked_items(
                postings,
                _is_candidate_pair(resemblance),
                verify_pairs,
                prune_candidates,
            )
        )
        clustered = SaltPlan.of(doc_items, "item").join(
            doc_items, groups.toDF("item", "root"), "left"
        )
        return materialize(
            clustered.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(size > 0, coalesce(root, item), NULL) AS root",
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row of `doc_id` and `text`.

    Documents are compared by their distinct word shingles after ASCII lowercasing; a text shorter than the shingle
    width is one shingle. `component_id` is the smallest `doc_id` in the connected component, and `kept` marks the rows
    with that id. The similarity threshold is inclusive. A text that is null or has no words has an empty shingle set
    and matches nothing.

    Duplicate rows each get a result. A row with a null id is kept only if every id in its group is null.
    Texts are never truncated, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, resemblance)
    group_stats = KeyAggregates.of(
        clustered, "root", "members", having="members > 1", smallest="min(doc_id)"
    )
    labelled = group_stats.attach(clustered, "left").withColumn(
        "component_id", F.coalesce("smallest", "doc_id")
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows whose `doc_id` is kept by `find_near_duplicate_groups`, with all their columns.

    Rows with the same id, including a null id, are all retained if any of them is kept.
    """
    keep_flags = (
        find_near_duplicate_groups(docs, resemblance)
        .groupBy("doc_id")
        .agg(F.expr("max(kept) AS kept"))
    )
    dropped_ids, num_dropped = materialize_counted(
        keep_flags.filter("NOT kept").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(dropped_ids, num_dropped),
        docs["doc_id"].eqNullSafe(dropped_ids["doc_id"]),
        "left_anti",
    )
