"""Mix sources according to target weights, sampling blocks with a fixed number of words.

1. The documents of each source are shuffled, concatenated and split into blocks.
2. The slots of each output shard are randomly allocated to sources. The counts are multinomial, conditioned on each
   source's total: unconditioned counts would miss the targets of small sources and could exceed the epoch limit.
3. A source's slots are numbered across shards and mapped to its blocks by a pseudorandom permutation that changes
   every epoch, so no block is repeated until all have been used.
4. Slots are joined to blocks on source and block index.

Planning uses only document sizes. The text is shuffled just once, in `build_mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castline.defaults import SEED
from castline.functions.draws import RandomSampler
from castline.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    matches,
    with_columns_evaluated_once,
)
from castline.operators.ordering import RunningAggregate, number_rows, with_running
from castline.operators.sampling import permute
from castline.operators.skew import SaltPlan
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace

# Tickets (one per sampled block) are generated in runs of this size, so no single task expands an entire large source.
_TICKETS_PER_RUN = 65_536


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources."""

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    """Weight per source; unlisted sources get 0. A list is assigned round-robin in code point order, nulls last."""

    total_share: float = 1.0
    """Size of the mix as a fraction of the total input word count."""

    most_epochs: float = 3.0
    """Maximum number of epochs per source. Any shortfall is redistributed to the other sources by weight."""

    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = SEED


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document segments to output shards. `row` identifies an input row."""

    sources: DataFrame
    """One row per source, with `source`, `source_size`, `weight` and `target`."""

    documents: DataFrame
    """One row per document, with `row`, `doc_id`, `source`, `size` and `identity`, the join key back to the text."""

    segments: DataFrame
    """One row per segment: `length` words of `row` from `start`, at `offset` in `slot` of `shard`, with its `epoch`."""


def _row_identity() -> Column:
    digest = F.xxhash64("source", F.isnull("source"), "text")
    return F.struct("doc_id", digest.alias("digest")).alias("identity")


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("There must be weights, and none may be negative.")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("number") % len(weights)).cast("int"),
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute target word counts by water-filling: scale up the weights until the capped targets reach the total."""
    totals = doc_sizes.groupBy("source").agg(F.expr("sum(size) AS source_size"))
    sources = number_rows(totals, [F.asc_nulls_last("source")], "number", start=0)
    sources = sources.select(
        "source", "source_size", _weight(config.weights).alias("weight")
    )
    cap = F.col("source_size") * float(config.most_epochs)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * scale > cap
        total_words, capped_words, uncapped_weight, num_capped = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = max(
            scale, (total_words * config.total_share - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _count_slots_per_shard(
    sources: DataFrame, config: MixConfig, sampler: RandomSampler
) -> DataFrame:
    """Return the slot `count` per source and `shard`, by shuffling one ticket per required block into shards."""
    block_size = config.block_words
    quotas = (
        sources.selectExpr("source", "source_size", "bigint(round(target)) AS quota")
        .filter("quota > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_size - 1:d}) DIV {block_size:d}")
        )
        .withColumn(
            "slots",
            F.expr(
                f"quota DIV source_size * blocks + (quota % source_size + {block_size - 1}) DIV {block_size}"
            ),
        )
    )
    runs = quotas.withColumn(
        "run", F.expr(f"explode(sequence(0L, slots - 1, {_TICKETS_PER_RUN}L))")
    )
    tickets = runs.repartition(
        shuffle_partitions(sources.sparkSession), "source", "run"
    ).withColumn(
        "ticket",
        F.expr(f"explode(sequence(run, least(run + {_TICKETS_PER_RUN}, slots) - 1))"),
    )
    sort_keys = [sampler.per("source", "ticket").bits("shard"), "source", "ticket"]
    assignments = number_rows(tickets, sort_keys, "place", start=0).withColumn(
        "shard", F.expr(f"place DIV {config.shard_blocks:d}")
    )
    return assignments.groupBy(
        "shard", "source", "source_size", "quota", "blocks"
    ).count()


def _assign_slots(
    slot_counts: DataFrame, config: MixConfig, sampler: RandomSampler
) -> DataFrame:
    """Assign a source, epoch, block and word count to each `slot` of each `shard`.

    A source's final partial block comes last in each epoch, and its last slot is truncated to the quota.
    """
    block_size = config.block_words
    source_slots = (
        with_running(
            slot_counts,
            ["source"],
            ["shard"],
            earlier=RunningAggregate("sum", "count", "before"),
        )
        .repartition(shuffle_partitions(slot_counts.sparkSession), "shard")
        .withColumn("turn", F.expr("explode(sequence(earlier, earlier + count - 1))"))
        .selectExpr(
            "*",
            "turn DIV blocks AS epoch",
            "turn % blocks AS step",
            f"source_size DIV {block_size:d} AS whole",
        )
        .withColumn("block", F.expr("if(step < whole, step, 0L)"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        sampler.per("source", "turn").bits("slot"), "source", "turn"
    )
    return permute(
        source_slots, "block", "greatest(whole, 1L)", sampler.per("source", "epoch")
    ).select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        F.col("source").alias("slot_source"),
        "epoch",
        F.expr("if(step < whole, block, step) AS slot_block"),
        F.expr(
            f"least({block_size:d}, least(source_size, quota - epoch * source_size) - step * {block_size:d}) AS words"
        ),
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix from rows of `doc_id`, `source` and `text`. Each source supplies its target, rounded to whole words.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled; long texts span multiple
    blocks. Duplicate rows and rows with a null id count as separate documents. The plan depends only on the rows and
    the config. If every source reaches its epoch limit, the mix is smaller than requested. Empty input produces an
    empty mix.
    """
    sampler = RandomSampler(config.seed).within("mix")
    block_size = config.block_words
    with Workspace() as work:
        doc_sizes = work.table(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                "source",
                _row_identity(),
                F.size(matches("text", WORD_PATTERN)).cast("bigint").alias("size"),
            ).withColumn("lot", sampler.per("identity").bits("order"))
        )
        sources = _compute_source_targets(doc_sizes, config)
        doc_offsets = with_running(
            doc_sizes,
            ["source"],
            ["lot", "row"],
            first=RunningAggregate("sum", "size", "before"),
        )
    doc_blocks = doc_offsets.filter("size > 0").withColumn(
        "block",
        F.expr(
            f"explode(sequence(first DIV {block_size:d}, (first + size - 1) DIV {block_size:d}))"
        ),
    )
    # Force a sort-merge join. Spark estimates the size of the slots from the small counts table they are exploded from,
    # and would otherwise broadcast one row per block of the mix.
    slots = _assign_slots(
        _count_slots_per_shard(sources, config, sampler), config, sampler
    ).hint("merge")
    segments = (
        doc_blocks.join(slots, F.expr("source <=> slot_source AND block = slot_block"))
        .withColumn("begin", F.expr(f"greatest(first, block * {block_size:d})"))
        .selectExpr(
            "shard",
            "slot",
            f"begin - block * {block_size:d} AS offset",
            "source",
            "epoch",
            "row",
            "doc_id",
            "begin - first AS start",
            f"least(first + size, block * {block_size:d} + words) - begin AS length",
        )
        .filter("length > 0")
    )
    return MixPlan(
        sources,
        doc_offsets.select("row", "doc_id", "source", "size", "identity"),
        segments,
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for every input row.

    `taken` is the number of words sampled from the row, including repeats.
    """
    sampled_counts = plan.segments.groupBy("row").agg(F.expr("sum(length) AS taken"))
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("key")
    documents = plan.documents.select("row", "doc_id", "size", join_key)
    doc_counts = documents.join(sampled_counts, "row", "left").fillna(0, "taken")
    enriched = SaltPlan.of(documents, "key").join(
        doc_counts, plan.sources.select("*", join_key)
    )
    return enriched.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per epoch in which it is sampled, with `text` reduced to the sampled words.

    Fully sampled texts are unchanged. Other columns pass through; if rows differ only in those columns, an arbitrary
    one is used for all of them.
    """
    by_epoch = plan.segments.groupBy("row", "epoch").agg(
        F.expr(
            "sort_array(collect_list(struct(int(start) AS start, int(length) AS length))) AS spans"
        ),
        F.expr("sum(length) AS taken"),
    )
    doc_spans = by_epoch.join(plan.documents, "row").selectExpr(
        "identity", "if(taken < size, spans, NULL) AS spans"
    )
    # Materialized structs have nullable fields. Match that type, or the join would cast its key and reshuffle the text.
    identity = (
        _row_identity().cast(doc_spans.schema["identity"].dataType).alias("identity")
    )
    joined = (
        docs.select(identity, F.struct("*").alias("doc"))
        .dropDuplicates(["identity"])
        .join(doc_spans, "identity")
    )
    tokenized = with_columns_evaluated_once(
        joined,
        words=F.when(
            F.isnotnull("spans"),
            matches("doc.text", f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        ),
    )
    excerpt_sql = "array_join(flatten(transform(spans, span -> slice(words, span.start + 1, span.length))), '')"
    return tokenized.select(
        F.col("doc")
        .withField("text", F.expr(f"coalesce({excerpt_sql}, doc.text)"))
        .alias("doc")
    ).select("doc.*")
