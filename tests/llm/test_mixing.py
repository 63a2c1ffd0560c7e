"""Test that source mixing meets its targets, upsamples evenly and is deterministic."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from castline.functions.draws import RandomSampler
from castline.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixed_documents,
    count_sampled_words,
)
from castline.llm.queries import source_mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import (
    assert_proportion,
    to_multiset,
    executed_plan,
    read_stored_rows,
)

RECIPE = MixConfig(weights=(1, 2, 3), block_words=16, shard_blocks=100)


def expected_targets(source_sizes):
    """Allocate words by weight, repeatedly capping sources at their epoch limit and redistributing the excess."""
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(result, texts_and_sources):
    source_sizes = Counter()
    sampled_counts = Counter()
    for text, source in texts_and_sources:
        source_sizes[source] += len(words(text))
    targets = expected_targets(source_sizes)
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Each word encodes its document ID and position. One source has most rows; some are too small for their weight."""
    rng = Random(1)
    sources = ["hot"] * 120 + ["B", "a", "é", "\uff5e", "😀", None] * 12 + ["tiny"]
    doc_specs = [
        (doc_id, 900 if doc_id == 5 else rng.randrange(70), source)
        for doc_id, source in enumerate(sources)
    ]
    generated_rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(size)),
            "en",
            source,
        )
        for doc_id, size, source in doc_specs
    ]
    edge_case_rows = [
        (1_000 + index, text, None, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *generated_rows,
        *edge_case_rows,
        generated_rows[125],
        (None, "no id", "en", "a"),
        (2_000, None, "en", "wordless"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), RECIPE)


@pytest.fixture(scope="module")
def segments(mix):
    return mix.segments.collect()


def test_every_source_meets_its_target(mix, rows):
    result = count_sampled_words(mix).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (doc_id, len(words(text))) for doc_id, text, *_ in rows
    )
    assert_meets_targets(result, [(text, source) for _, text, _, source in rows])


def test_slots_are_full_blocks_and_no_word_is_used_twice_in_an_epoch(segments):
    slot_sizes = defaultdict(int)
    source_epoch_by_slot = {}
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == slot_sizes[segment[:2]]
        slot_sizes[segment[:2]] += segment.length
        assert source_epoch_by_slot.setdefault(segment[:2], segment[3:5]) == (
            segment.source,
            segment.epoch,
        )
    assert (
        sorted(slot_sizes) == [divmod(index, 100) for index in range(len(slot_sizes))]
        and max(slot_sizes.values()) == 16
    )
    assert (
        max(
            Counter(
                source_epoch_by_slot[slot]
                for slot in slot_sizes
                if slot_sizes[slot] < 16
            ).values()
        )
        == 1
    )
    sampled_positions = [
        (segment.row, segment.epoch, segment.start + offset)
        for segment in segments
        for offset in range(segment.length)
    ]
    assert len(sampled_positions) == len(set(sampled_positions))


def test_each_slot_holds_one_source_block_and_blocks_are_reshuffled_per_epoch(spark):
    words_by_doc = {
        doc_id: [f"{doc_id}:{position}" for position in range(5 + doc_id)]
        for doc_id in range(40)
    }
    docs = documents(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()],
    )
    plan = mix_sources(docs, replace(RECIPE, total_share=2.5, shard_blocks=7))
    sort_key = RandomSampler(RECIPE.seed).within("mix").per("identity").bits("order")
    stream = [
        word
        for row in plan.documents.orderBy(sort_key).collect()
        for word in words_by_doc[row.doc_id]
    ]
    blocks = [stream[start : start + 16] for start in range(0, len(stream), 16)]
    slots = defaultdict(list)
    for segment in sorted(plan.segments.collect()):
        slots[segment.epoch, segment.shard, segment.slot] += words_by_doc[
            segment.doc_id
        ][segment.start :][: segment.length]
    first_epoch, second_epoch, third_epoch = (
        [block for slot, block in slots.items() if slot[0] == epoch]
        for epoch in range(3)
    )
    partial_block, *third_epoch = sorted(third_epoch, key=len)
    assert (
        sorted(first_epoch) == sorted(second_epoch) == sorted(blocks)
        and blocks != first_epoch != second_epoch
    )
    assert to_multiset(third_epoch) <= to_multiset(blocks) and partial_block in [
        block[: len(partial_block)] for block in blocks if block not in third_epoch
    ]
    assert 16 * len(third_epoch) + len(partial_block) == len(stream) / 2


def test_each_shard_samples_sources_proportionally(segments):
    source_by_slot = {segment[:2]: segment.source for segment in segments}
    counts = Counter((shard, source) for (shard, _), source in source_by_slot.items())
    for source, total in Counter(source_by_slot.values()).items():
        for shard in range(len(source_by_slot) // 100):
            assert_proportion(counts[shard, source], 100, total / len(source_by_slot))
    assert (
        len({counts[shard, "hot"] for shard in range(len(source_by_slot) // 100)}) > 1
    )


def test_mixed_documents_contain_exactly_the_planned_words(spark, mix, segments, rows):
    docs = documents(spark, rows)
    text_by_id = {doc_id: text for doc_id, text, *_ in rows}
    mixed_df = build_mixed_documents(docs, mix)
    expected = [
        (segment.doc_id, word)
        for segment in segments
        for word in words(text_by_id[segment.doc_id])[segment.start :][: segment.length]
    ]
    assert mixed_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, word) for row in mixed_df.collect() for word in words(row.text)
    ) == to_multiset(expected)


def test_mix_is_independent_of_input_order_and_partitioning(spread, segments, rows):
    rerun_segments = mix_sources(
        documents(spread, rows[::-1]).repartition(3), RECIPE
    ).segments.collect()
    assert to_multiset(
        segment[:5] + segment[6:] for segment in rerun_segments
    ) == to_multiset(segment[:5] + segment[6:] for segment in segments)


def test_named_weights_exclude_unlisted_sources_even_if_total_is_not_met(spark):
    docs = documents(spark, [(1, "a b c", "en", None), (2, "d " * 50, "en", "other")])
    counts_df = count_sampled_words(
        mix_sources(docs, replace(RECIPE, weights={None: 2}, most_epochs=2))
    )
    assert to_multiset(counts_df.select("doc_id", "taken")) == to_multiset(
        [(1, 6), (2, 0)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert count_sampled_words(mix_sources(documents(spark, []), RECIPE)).isEmpty()


def test_query_mixes_sample_documents(spark, small_dir):
    result = source_mixing(spark, small_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string>"
    )
    assert_meets_targets(
        result.collect(),
        [(row.text, row.source) for row in read_stored_rows(small_dir, "documents")],
    )


def test_texts_are_shuffled_once(spread):
    docs = documents(
        spread, [(doc_id, f"text number {doc_id}") for doc_id in range(20)]
    )
    plan = (
        build_mixed_documents(docs, mix_sources(docs, RECIPE))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    identity_exchanges = [
        line for line in plan.splitlines() if "Exchange" in line and "identity" in line
    ]
    assert (
        len(identity_exchanges) == 2
    ), "one for the texts and one for what is wanted of them"


def test_slots_are_not_broadcast_even_when_expanded_from_few_rows(spark):
    docs = documents(spark, [(doc_id, "word " * 5_000) for doc_id in range(4)])
    plan = executed_plan(mix_sources(docs, MixConfig(block_words=2)).segments)
    (join,) = (
        line for line in plan.splitlines() if "Join" in line and "slot_block" in line
    )
    assert "SortMergeJoin" in join
