"""Cross-tokenizer alignment: count aligned token pairs over a corpus and score each document against those counts.

1. A first pass aligns the documents and counts the linked token id pairs in each partition.
2. The distinct pairs are partitioned into shards of bounded size, each indexed by a minimal perfect hash.
3. The partial counts become dense vectors indexed by hash slot, which are summed with a tree aggregation.
4. A second pass aligns the documents again and looks up their links. Every lookup is verified against the stored key.

Texts are never shuffled. The shards are broadcast if they are small enough; otherwise links are joined to the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.llm.expressions import sanitize_texts
from castline.llm.perfect_hash import PerfectHash
from castline.llm.ragged import RaggedArray, slice_by_bytes, split_text_batches
from castline.llm.token_links import ID_BITS, Alignment, TokenizerPair
from castline.operators.skew import SaltPlan
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace, materialize

# Approximate text bytes per alignment batch and per output batch. Alignment batches are large so most words repeat.
_ALIGNED_BYTES, _RETURNED_BYTES = 8 * 2**20, 2**20

# Estimated size of one pair: its key, its count and its share of the hash function.
_PAIR_BYTES = 17

_B_ID_MASK = 2**ID_BITS - 1
_SIZES_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on how much data each task holds in memory. They do not affect results."""

    shard_pairs: int = 2**18
    leaf_rows: int = 2**19
    """Target number of partial count rows per leaf vector."""

    fan_in: int = 16
    broadcast_bytes: int = 128 * 2**20


@dataclass(frozen=True)
class _Shard:
    """A perfect hash `function`, with its `pairs` and their `counts` ordered by hash slot."""

    function: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_row(cls, row: Mapping[str, bytes]) -> _Shard:
        pairs, counts = (
            np.frombuffer(row.get(name, b""), "<i8") for name in ("pairs", "counts")
        )
        return cls(PerfectHash(np.frombuffer(row["function"], "<u8")), pairs, counts)

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """Return the hash slot of each pair, or -1 if it is not in this shard."""
        slots = self.function.slots(pairs)
        return np.where(self.pairs[slots] == pairs, slots, -1)

    @cached_property
    def is_best(self) -> np.ndarray:
        """Whether each pair has the highest count for its B id. Pairs with the same B id always share a shard."""
        return (
            self.counts
            == pd.Series(self.counts)
            .groupby(self.pairs & _B_ID_MASK)
            .transform("max")
            .to_numpy()
        )


@dataclass(frozen=True)
class PairCounts:
    """Link counts per token id pair, stored in a materialized `table` with one row per non-empty shard."""

    table: DataFrame
    shards: int
    pairs: int

    def rows(self) -> DataFrame:
        """Return `a_id`, `b_id`, `count` and `is_best` for each pair. The best pairs map B's vocabulary to A's."""

        def unpack_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                _Shard.of_row(row) for batch in batches for row in batch.to_pylist()
            ):
                ids = {"a_id": shard.pairs >> ID_BITS, "b_id": shard.pairs & _B_ID_MASK}
                yield pa.record_batch(
                    ids | {"count": shard.counts, "is_best": shard.is_best}
                )

        return self.table.mapInArrow(
            unpack_shards, "a_id bigint, b_id bigint, count bigint, is_best boolean"
        )


def _count_pairs_per_partition(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the partial `count` of each `pair` within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"pair": pa.int64(), "count": pa.int64()}).empty_table()
        for batch in split_text_batches(batches, _ALIGNED_BYTES):
            aligned = tokenizers.align(batch["text"])
            chunk_counts = np.bincount(
                aligned.chunks.values, minlength=len(aligned.links)
            )
            links = pa.table(
                {
                    "pair": aligned.links.values,
                    "count": np.repeat(chunk_counts, aligned.links.lengths),
                }
            )
            summed = (
                pa.concat_tables([totals, links])
                .group_by("pair", use_threads=False)
                .aggregate([("count", "sum")])
            )
            totals = pa.table({"pair": summed["pair"], "count": summed["count_sum"]})
        yield from totals.to_batches()

    return (
        sanitize_texts(docs)
        .mapInArrow(count_partition, "pair bigint, count bigint")
        .filter("count > 0")
    )


def _build_shard_hash(key: tuple[pa.Scalar, ...], distinct: pa.Table) -> pa.Table:
    pairs = distinct["pair"].to_numpy()
    perfect_hash = PerfectHash.of(pairs)
    sorted_pairs = pairs[np.argsort(perfect_hash.slots(pairs))].astype("<i8")
    return pa.table(
        {
            "shard": [key[0]],
            "function": [perfect_hash.words.tobytes()],
            "pairs": [sorted_pairs.tobytes()],
        }
    )


def _build_count_vector_row(key: tuple[pa.Scalar, ...], counts: np.ndarray) -> pa.Table:
    return pa.table({"shard": [key[0]], "node": [key[1]], "counts": [counts.tobytes()]})


def _build_leaf_counts(
    key: tuple[pa.Scalar, ...], counted: pa.Table, hashed: pa.Table
) -> pa.Table:
    shard = _Shard.of_row(hashed.to_pylist()[0])
    slots = shard.slots(counted["pair"].to_numpy())
    counts = np.zeros(len(shard.pairs), "<i8")
    if (slots < 0).any():
        raise RuntimeError("A pair was counted that the hash function does not know.")
    np.add.at(counts, slots, counted["count"].to_numpy())
    return _build_count_vector_row(key, counts)


def _merge_child_counts(key: tuple[pa.Scalar, ...], children: pa.Table) -> pa.Table:
    return _build_count_vector_row(
        key,
        sum(np.frombuffer(child.as_buffer(), "<i8") for child in children["counts"]),
    )


def count_pairs(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    sharding: ShardingConfig = ShardingConfig(),
) -> PairCounts:
    """Count the links in the `text` column. A link is an A token and a B token whose byte ranges overlap.

    Rows are not deduplicated. Texts without tokens (see `score_alignments`) contribute nothing, and empty input
    produces no pairs.
    """
    vector_schema = "shard bigint, node bigint, counts binary"
    node_keys = ["shard", "node"]
    num_partitions = shuffle_partitions(docs.sparkSession)
    with Workspace() as workspace:
        partial_counts, num_rows = workspace.counted(
            _count_pairs_per_partition(docs, tokenizers).withColumn(
                "task", F.spark_partition_id()
            )
        )
        distinct_pairs, num_pairs = workspace.counted(
            partial_counts.select("pair").distinct()
        )
        num_shards = max(1, ceil(num_pairs / sharding.shard_pairs))
        num_nodes = max(1, ceil(num_rows / num_shards / sharding.leaf_rows))
        shard_expr = f"(pair & {_B_ID_MASK}) % {num_shards} AS shard"
        by_shard = (
            distinct_pairs.selectExpr("pair", shard_expr)
            .repartition(num_partitions, "shard")
            .groupBy("shard")
        )
        shard_hashes = workspace.table(
            by_shard.applyInArrow(
                _build_shard_hash, "shard bigint, function binary, pairs binary"
            )
        )

        leaves = partial_counts.selectExpr(
            "pair",
            "count",
            shard_expr,
            f"pmod(xxhash64(task, pair), {num_nodes}) AS node",
        )
        leaf_hashes = shard_hashes.selectExpr(
            "*", f"explode(sequence(0L, {num_nodes - 1})) AS node"
        )
        vectors = (
            leaves.groupBy(node_keys)
            .cogroup(leaf_hashes.groupBy(node_keys))
            .applyInArrow(_build_leaf_counts, vector_schema)
        )
        while num_nodes > 1:
            by_parent = vectors.withColumn(
                "node", F.expr(f"node DIV {sharding.fan_in:d}")
            ).groupBy(node_keys)
            vectors, num_nodes = by_parent.applyInArrow(
                _merge_child_counts, vector_schema
            ), ceil(num_nodes / sharding.fan_in)
        return PairCounts(
            materialize(shard_hashes.join(vectors.drop("node"), "shard")),
            num_shards,
            num_pairs,
        )


def _align_in_batches(
    batch: pa.RecordBatch, aligned: Alignment
) -> Iterator[tuple[dict[str, np.ndarray], Alignment]]:
    """Yield the document ids with their token, group and link counts, and the alignment, for each slice of `batch`."""
    for row_slice in slice_by_bytes(batch["text"], _RETURNED_BYTES):
        sliced = replace(
            aligned,
            chunks=aligned.chunks.take(np.arange(row_slice.start, row_slice.stop)),
        )
        n_a, n_b, n_links = map(
            sliced.per_text, (sliced.a_tokens, sliced.b_tokens, sliced.links.lengths)
        )
        # Each link ends a token on one side, or on both sides if it ends a group.
        sizes = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_a + n_b - n_links,
            "n_links": n_links,
        }
        yield {"doc_id": batch["doc_id"][row_slice]} | sizes, sliced


def _score_map_side(
    docs: DataFrame, tokenizers: TokenizerPair, counts: PairCounts
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        counts.table.toArrow().to_pylist()
    )
    num_shards = counts.shards

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {row["shard"]: _Shard.of_row(row) for row in broadcast_shards.value}
        for batch in split_text_batches(batches, _ALIGNED_BYTES):
            aligned = tokenizers.align(batch["text"])
            link_codes, pairs = pd.factorize(aligned.links.values)
            shard_ids, pair_scores = (pairs & _B_ID_MASK) % num_shards, np.zeros(
                (2, len(pairs)), np.int64
            )
            for shard_id, shard in shards.items():
                pair_indices = np.flatnonzero(shard_ids == shard_id)
                slots = shard.slots(pairs[pair_indices])
                pair_scores[:, pair_indices] = np.where(
                    slots >= 0, (shard.is_best[slots], shard.counts[slots]), 0
                )
            n_best, count_sum = (
                RaggedArray(values[link_codes], aligned.links.lengths).sums()
                for values in pair_scores
            )
            for sizes, sliced in _align_in_batches(batch, aligned):
                scores = {
                    "n_best": sliced.per_text(n_best),
                    "count_sum": sliced.per_text(count_sum),
                }
                yield pa.record_batch(
                    sizes | scores | {"groups": sliced.groups_per_text()}
                )

    return sanitize_texts(docs).mapInArrow(
        score_partition,
        f"{_SIZES_SCHEMA}, n_best bigint, count_sum bigint, groups string",
    )


def _score_with_join(
    docs: DataFrame, tokenizers: TokenizerPair, counts: PairCounts
) -> DataFrame:
    def extract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _ALIGNED_BYTES):
            for sizes, sliced in _align_in_batches(
                batch, tokenizers.align(batch["text"])
            ):
                links = sliced.chunks.expanded(sliced.links).to_arrow()
                yield pa.record_batch(
                    sizes | {"groups": sliced.groups_per_text(), "links": links}
                )

    doc_links = sanitize_texts(docs).mapInArrow(
        extract_links, f"{_SIZES_SCHEMA}, groups string, links array<bigint>"
    )
    doc_links = materialize(
        doc_links.withColumn("row", F.monotonically_increasing_id())
    )
    pair_lookup = materialize(
        counts.rows().selectExpr(
            f"shiftleft(a_id, {ID_BITS}) | b_id AS pair", "count", "is_best"
        )
    )
    doc_pair_counts = (
        doc_links.selectExpr("row", "explode(links) AS pair")
        .groupBy("row", "pair")
        .agg(F.expr("count(*) AS uses"))
    )
    scores = (
        SaltPlan.of_sizes(pair_lookup, "pair", "count")
        .join(doc_pair_counts, pair_lookup)
        .groupBy("row")
        .agg(
            F.expr("sum(if(is_best, uses, 0)) AS n_best"),
            F.expr("sum(uses * count) AS count_sum"),
        )
    )
    scored_docs = doc_links.join(scores, "row", "left").fillna(
        0, ["n_best", "count_sum"]
    )
    return scored_docs.selectExpr("* EXCEPT (row, links, groups)", "groups")


def score_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Align and score every (`doc_id`, `text`) row, including duplicates and rows with a null id.

    `groups` lists the token ids between boundaries shared by both tokenizers, e.g. `a1,a2|b1;a3|b2,b3`. `n_a`,
    `n_b`, `n_groups` and `n_links` count tokens, groups and links. `count_sum` sums the `counts` of the links, and
    `n_best` is the number of links with the highest count for their B id, including ties. `counts` may come from a
    different corpus; missing pairs count as 0.

    A text that is null, empty or cannot be reconstructed from its tokens is treated as having no tokens, and gets
    zero counts and empty `groups`. Texts are never truncated, and empty input produces empty output.
    """
    can_broadcast = counts.pairs * _PAIR_BYTES <= sharding.broadcast_bytes
    return (_score_map_side if can_broadcast else _score_with_join)(
        docs, tokenizers, counts
    )
