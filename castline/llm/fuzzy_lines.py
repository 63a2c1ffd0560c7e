"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

1. Normalise each line to lowercase words without punctuation, and deduplicate identical lines by a 64-bit hash.
2. Compute SimHash fingerprints for each distinct line, with more blocks than its allowed edits can change, so similar
   lines match in at least one block. Join lines on the blocks that have enough votes; see `simhash`.
3. Short or highly repetitive lines have too few features to fill these blocks. Also join them on word n-grams, at
   least one of which appears unchanged in every similar line.
4. Link lines that share a key if their word-level edit distance is within the threshold. This is the only criterion.
5. Keep only the first occurrence in each connected component.

A link is missed only if none of the matching blocks has enough votes. This affects a few percent of pairs at the
maximum edit distance, and almost none at half that distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.llm import simhash
from castline.llm.expressions import WORD_PATTERN, with_columns_evaluated_once
from castline.llm.grouping import cluster_linked_items
from castline.operators.skew import (
    SALT_BUCKETS_PER_TASK,
    SaltPlan,
    KeyAggregates,
    broadcast_if_small,
    fits_broadcast,
)
from castline.session import shuffle_partitions
from castline.sources.scratch import Workspace, materialize

_WORDS = "split(line, ' ')"
_SORTED_WORD_HASHES = f"sort_array(transform({_WORDS}, word -> xxhash64(word)))"

_MAX_RUN_LENGTH = 4

# A key is hot if it occurs this many times in a 1-in-N sample of lines. This only affects which task handles it.
_HOT_SIGHTINGS, _SCOUT_EVERY = 4, 128

# The sample is small, so each sampling task replaces this many regular tasks.
_TASKS_PER_PROBE = 8

# Each word in a line sets one bit in one of these 64-bit columns, plus another for each repeat occurrence.
_MASKS = [f"mask_{i}" for i in range(16)]

# At this many words, a line's bitmasks are too saturated to filter effectively.
_LONG_LINE_THRESHOLD = 32 * len(_MASKS)

# Skip a pair of lines if they already share one of this many preceding buckets.
_MAX_EARLIER_BUCKETS = 16

_WORD_CHARS = r"\p{L}\p{M}\p{N}"

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_CHARS = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"

# Match words followed by non-alphanumeric separators. The listed characters are a fast path for most text.
_PLAIN_CHAR_PATTERN = f"[ {ascii_lowercase}{digits}ßàáâãäåæçèéêëìíîïñòóôõöøùúûü]"
_SPACED_SCRIPT_PATTERN = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]"
_WORDS_AND_SEPARATOR_PATTERN = f"({_PLAIN_CHAR_PATTERN}+(?:(?=[.,])|{_SPACED_SCRIPT_PATTERN}*)|{_SPACED_SCRIPT_PATTERN}+|[{_WORD_CHARS}]?)(?:[.,] ?|[^{_WORD_CHARS}]*)"


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and recall settings for line deduplication."""

    least_percent: int = 80
    """Minimum edit similarity: the percentage of the longer line's words not inserted, deleted or substituted."""

    least_votes: int = 96
    """Minimum votes per line across its SimHash tables. More votes improve recall for pairs near the threshold."""

    exact_words: int = 19
    """Full recall is guaranteed for lines of up to this many words, at the cost of one key per word."""

    def __post_init__(self) -> None:
        if not 50 <= self.least_percent <= 100:
            raise ValueError("least_percent must be from 50 to 100.")

    def most_edits(self, size: str) -> str:
        """Return SQL for the maximum edit distance allowed when the longer line has `size` words."""
        return f"({size} * {100 - self.least_percent:d}L DIV 100)"

    def longest_like(self, size: str) -> str:
        """Return SQL for the maximum word count of a line similar to one of `size` words."""
        return f"({size} * 100L DIV {self.least_percent:d})"

    @property
    def run_words(self) -> int:
        """N-gram length at which at least one circular n-gram of a line is unchanged by any allowed edits."""
        return min(
            self.least_percent // max(100 - self.least_percent, 1), _MAX_RUN_LENGTH
        )

    def plausible(self) -> Column:
        """Return a prefilter for whether lines `one` and `other` may share enough words. It has no false negatives.

        A bit set for only one line implies at least one word missing from the other.
        """
        max_size = "greatest(one.size, other.size)"
        min_overlap = f"{max_size} - {self.most_edits(max_size)}"
        hamming_distance = " + ".join(
            f"bit_count(one.masks.{mask} ^ other.masks.{mask})" for mask in _MASKS
        )
        # For each line, 2 * (bits only it sets) = Hamming distance + its `marks` - the other line's `marks`.
        overlap_bound = "least(2 * one.size - one.marks + other.marks, 2 * other.size - other.marks + one.marks)"
        return F.expr(
            f"least(one.size, other.size) >= {min_overlap} AND {overlap_bound} - ({hamming_distance}) >= 2 * ({min_overlap})"
        )


def _document_key() -> Column:
    """Build a key that identifies documents and sorts them by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-empty normalised `line` with its hash `item`, count `copies` and `first` position."""
    lines = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=_document_key()
    ).select("document", F.posexplode(F.split("text", "\n")).alias("number", "raw"))
    normalised = with_columns_evaluated_once(
        lines,
        spaced=F.trim(
            F.regexp_replace(F.lower("raw"), _WORDS_AND_SEPARATOR_PATTERN, "$1 ")
        ),
    )
    single_spaced = (
        "if(contains(spaced, '  '), regexp_replace(spaced, ' +', ' '), spaced)"
    )
    return (
        with_columns_evaluated_once(
            normalised.filter("spaced <> ''"), line=single_spaced
        )
        .groupBy(F.xxhash64("line").alias("item"))
        .agg(
            *map(
                F.expr,
                (
                    "first(line) AS line",
                    "count(*) AS copies",
                    "min(struct(document, number)) AS first",
                ),
            )
        )
    )


def compute_line_bucket_keys(lines: DataFrame, likeness: LineDedupConfig) -> DataFrame:
    """Return an (`item`, `bucket`) row for each blocking key of each normalised `line`.

    A line's fingerprints cover both its own maximum edit distance and that of the longest line it could match.
    """
    size = "size(codes)"
    max_match_size = likeness.longest_like("size(codes)")
    ngram_size = likeness.run_words
    min_bits, max_bits = (
        simhash.block_bits_sql(likeness.most_edits(num_words))
        for num_words in (size, max_match_size)
    )
    ngram = ", ".join(
        f"codes[(start + {offset}) % {size}]" for offset in range(ngram_size)
    )
    needs_ngrams = f"{size} >= {ngram_size} AND 2 * size(ballots) - {size} <= {likeness.exact_words:d}"
    hashed = lines.selectExpr("item", f"{simhash.word_hashes_sql(_WORDS)} AS codes")
    return simhash.compute_block_keys(
        hashed.selectExpr("*", f"{simhash.ballots('codes')} AS ballots").selectExpr(
            "item",
            "ballots",
            f"sequence({min_bits}, {max_bits}) AS layouts",
            f"if({max_match_size} > {likeness.exact_words:d}, greatest({likeness.least_votes:d}, size(ballots)), 0) AS votes",
            f"array_distinct(if({needs_ngrams}, transform(codes, (_, start) -> xxhash64({ngram})), array())) AS other_keys",
        )
    )


def _buckets(lines: DataFrame, likeness: LineDedupConfig) -> DataFrame:
    """Return each `item` that shares a key with another, and its `buckets`. Keys are shuffled once and never stored.

    Similar lines share many keys, so bucket ids are derived from their members to merge identical buckets. Members of
    a hot key are not colocated, and use the key itself as their bucket id.
    """
    spark = lines.sparkSession
    # The files are sorted by this hash, so sampling a hash range lets the scan skip the other pages.
    sample = lines.filter(F.col("item") < 2**64 // _SCOUT_EVERY - 2**63 - 1)
    sample = sample.coalesce(ceil(shuffle_partitions(spark) / _TASKS_PER_PROBE))
    key_counts = compute_line_bucket_keys(sample, likeness).groupBy("bucket").count()
    hot_key_counts = key_counts.filter(f"count >= {_HOT_SIGHTINGS}").orderBy(
        F.desc("count")
    )
    hot_keys = pa.array(
        [
            row.bucket
            for row in hot_key_counts.take(
                SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
            )
        ],
        pa.int64(),
    )
    return (
        compute_line_bucket_keys(lines, likeness)
        .join(
            F.broadcast(spark.createDataFrame(pa.table({"hot": hot_keys}))),
            F.expr("bucket = hot"),
            "left",
        )
        .selectExpr("item", "hot", "if(hot IS NULL, bucket, item) AS meeting")
        .selectExpr(
            "item", "coalesce(hot, bit_xor(item) OVER (PARTITION BY meeting)) AS bucket"
        )
        .filter("bucket <> item")
        .repartition("item")
        .groupBy("item")
        .agg(F.expr("collect_set(bucket) AS buckets"))
    )


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Compute the word count (`size`), bitmasks (`masks`) and number of set bits (`marks`) for each `item`."""
    occurrences = with_columns_evaluated_once(
        lines, words=_SORTED_WORD_HASHES
    ).selectExpr("*", "posexplode_outer(words) AS (place, word)")
    # Equal words are adjacent, so number their occurrences by binary search. Only long lines exceed the search range.
    occurrences = occurrences.withColumn("start", F.col("place"))
    for power in reversed(range(_LONG_LINE_THRESHOLD.bit_length())):
        probe_index = f"start - {2**power}"
        occurrences = occurrences.withColumn(
            "start",
            F.expr(f"if(get(words, {probe_index}) = word, {probe_index}, start)"),
        )
    bits = with_columns_evaluated_once(
        occurrences,
        bit=f"int(xxhash64(word, place - start + 1L) & {64 * len(_MASKS) - 1})",
    )
    masks = (
        f"bit_or(if(shiftright(bit, 6) = {i}, shiftleft(1L, bit), 0L)) AS {mask}"
        for i, mask in enumerate(_MASKS)
    )
    popcount = f"{' + '.join(f'bit_count({mask})' for mask in _MASKS)} AS marks"
    sketches = bits.groupBy("item").agg(F.expr("count(*) AS size"), *map(F.expr, masks))
    # A join reads every top-level column in its condition for each pair, but reads struct fields lazily.
    return sketches.selectExpr(
        "item", "size", popcount, f"struct({', '.join(_MASKS)}) AS masks"
    )


def _get_line_features(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines in `items` with their word count (`size`), `masks` and number of set bits (`marks`).

    Long lines also get per-word frequencies in `tally`. No words are shuffled.
    """
    selected = lines.join(items, "item", "left_semi")
    features = selected.join(_build_sketches(selected), "item")
    is_last = "place -> place = size(words) OR words[place - 1] <> get(words, place)"
    entry = "(last, at) -> struct(words[last - 1] AS word, last - coalesce(get(lasts, at - 1), 0) AS count)"
    return (
        features.selectExpr(
            "*",
            f"if(size >= {_LONG_LINE_THRESHOLD}, {_SORTED_WORD_HASHES}, NULL) AS words",
        )
        .selectExpr(
            "*",
            f"if(words IS NULL, NULL, filter(sequence(1, size(words)), {is_last})) AS lasts",
        )
        .selectExpr(*features.columns, f"transform(lasts, {entry}) AS tally")
    )


def _common_affix_length_sql(sign: str, max_words: str) -> str:
    """Return SQL for the common prefix (+) or suffix (-) length of lines `one` and `other`, up to `max_words` words."""
    affixes = (
        f"substring_index({side}.line, ' ', int({sign}(found + step)))"
        for side in ("one", "other")
    )
    steps = f"transform(sequence(length(bin({max_words})) - 1, 0), bit -> shiftleft(1L, bit))"
    search_step = f"(found, step) -> if(found + step <= {max_words} AND {' = '.join(affixes)}, found + step, found)"
    return f"aggregate({steps}, 0L, {search_step})"


def _encode_words_as_chars_sql(side: str) -> str:
    """Return SQL that hashes each word between `head` and `tail` to one of a million characters for `levenshtein`."""
    words = (
        f"slice(split({side}.line, ' '), int(head + 1), int({side}.size - head - tail))"
    )
    code_points = f"transform({words}, word -> concat('000', hex(65536 + pmod(xxhash64(word), 983040))))"
    return f"decode(unhex(array_join({code_points}, '')), 'UTF-32')"


def _confirmed(
    pairs: DataFrame, lines: DataFrame, likeness: LineDedupConfig
) -> DataFrame:
    """Return the (`source`, `target`) pairs within the maximum edit distance."""
    num_pairs = pairs.count()
    # If the pairs reference few lines, filter first to avoid shuffling the rest.
    if 4 * num_pairs <= lines.count() and fits_broadcast(pairs, 2 * num_pairs):
        lines = lines.join(
            F.broadcast(pairs.selectExpr("explode(array(source, target)) AS item")),
            "item",
            "left_semi",
        )
    source_lines, target_lines = (
        lines.selectExpr(
            f"item AS {join_key}", f"struct(line, tally, size, marks, masks) AS {side}"
        )
        for join_key, side in (("source", "one"), ("target", "other"))
    )
    min_size = "least(one.size, other.size)"
    max_size = "greatest(one.size, other.size)"
    max_edits = likeness.most_edits(max_size)
    # Long lines saturate their bitmasks, so compare word frequencies instead.
    frequency_maps = "map_from_entries(one.tally), map_from_entries(other.tally)"
    shared_counts = f"map_zip_with({frequency_maps}, (word, own, rival) -> least(coalesce(own, 0), coalesce(rival, 0)))"
    overlap = (
        f"aggregate(map_values({shared_counts}), 0L, (total, count) -> total + count)"
    )
    has_min_overlap = f"one.tally IS NULL OR other.tally IS NULL OR {overlap} >= {max_size} - {max_edits}"
    is_candidate = likeness.plausible() & F.expr(has_min_overlap)
    candidates = (
        SaltPlan.of(pairs, "source")
        .join(pairs.join(target_lines, "target"), source_lines)
        .filter(is_candidate)
    )
    # The number of positions with different words is an upper bound on the edit distance.
    word_matches = "zip_with(split(one.line, ' '), split(other.line, ' '), (own, rival) -> own <=> rival)"
    candidates = with_columns_evaluated_once(
        candidates, aligned=f"size(array_remove({word_matches}, true)) <= {max_edits}"
    )
    # Edit distance takes quadratic time, so trim the common prefix and suffix, which do not affect it.
    trimmed = with_columns_evaluated_once(
        candidates, head=f"if(aligned, 0, {_common_affix_length_sql('+', min_size)})"
    )
    trimmed = with_columns_evaluated_once(
        trimmed,
        tail=f"if(aligned, 0, {_common_affix_length_sql('-', f'{min_size} - head')})",
    )
    is_within_distance = f"levenshtein({_encode_words_as_chars_sql('one')}, {_encode_words_as_chars_sql('other')}, int({max_edits})) >= 0"
    is_trivial_match = f"aligned OR {max_size} - head - tail <= {max_edits}"
    return trimmed.filter(f"{is_trivial_match} OR {is_within_distance}").select(
        "source", "target"
    )


def _enrich_postings(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the line's size, bitmasks and a bounded list of its `earlier` buckets to each posting."""
    window_spec = f"PARTITION BY item ORDER BY bucket ROWS BETWEEN {_MAX_EARLIER_BUCKETS} PRECEDING AND 1 PRECEDING"
    sketches = lines.select("item", "size", "marks", "masks")
    return postings.selectExpr(
        "*", f"collect_list(bucket) OVER ({window_spec}) AS earlier"
    ).join(sketches, "item")


def _find_near_duplicate_lines(
    lines: DataFrame, likeness: LineDedupConfig, work: Workspace
) -> DataFrame:
    """Return the `first` position of each distinct line that is not the earliest in its cluster."""
    buckets, num_items = work.counted(_buckets(lines, likeness))
    features = work.table(
        _get_line_features(lines, broadcast_if_small(buckets.select("item"), num_items))
    )
    # Among lines that share a passage, the most frequent, then the shortest, is most likely to match the others.
    weights = features.selectExpr("item", "copies + 1 / size AS weight")
    postings = weights.join(buckets, "item").selectExpr(
        "explode(buckets) AS bucket", *weights.columns
    )
    is_new_pair = likeness.plausible() & F.expr(
        "NOT arrays_overlap(one.earlier, other.earlier)"
    )
    verify_pairs = partial(_confirmed, lines=features, likeness=likeness)
    enrich = partial(_enrich_postings, lines=features)
    clusters = work.adopt(
        cluster_linked_items(
            work.table(postings), is_new_pair, verify_pairs, describe=enrich
        )
    )
    clustered = work.table(
        features.join(clusters.toDF("item", "root"), "item").select("root", "first")
    )
    earliest = KeyAggregates.of(clustered, "root", "members", earliest="min(first)")
    work.adopt(earliest.table)
    return earliest.attach(clustered).filter("first <> earliest")


def _find_retained_lines(docs: DataFrame, likeness: LineDedupConfig) -> DataFrame:
    """Materialize the retained line numbers (`staying`) per `document` hash, omitting lines without words."""
    with Workspace() as work:
        lines = work.table(_get_distinct_lines(docs))
        position_cols = ["xxhash64(first.document) AS document", "first.number"]
        duplicates = _find_near_duplicate_lines(lines, likeness, work).selectExpr(
            *position_cols, "first.number AS later"
        )
        retained = F.expr(
            "array_except(collect_list(number), collect_list(later)) AS staying"
        )
        positions = duplicates.union(
            lines.selectExpr(*position_cols, "NULL")
        ).repartition("document")
        return materialize(positions.groupBy("document").agg(retained))


def _clean_documents(docs: DataFrame, likeness: LineDedupConfig) -> DataFrame:
    """Return each row's other columns as `doc`, its deduplicated `text` and the line numbers in `removed_lines`."""
    doc = F.struct("*").withField("text", F.lit("")).alias("doc")
    keyed = docs.select(F.xxhash64(_document_key()).alias("document"), doc, "text")
    joined = keyed.join(_find_retained_lines(docs, likeness), "document", "left")
    with_lines = with_columns_evaluated_once(
        joined, lines=F.split(F.coalesce("text", F.lit("")), "\n")
    )
    line_numbers = "sequence(0, size(lines) - 1)"
    removal_candidates = F.expr(
        f"array_except({line_numbers}, coalesce(staying, array()))"
    )
    flagged = with_columns_evaluated_once(
        with_lines,
        removed_lines=F.filter(
            removal_candidates, lambda i: F.col("lines")[i].rlike(f"[{_WORD_CHARS}]")
        ),
    )
    retained_lines = F.expr(
        f"transform(array_except({line_numbers}, removed_lines), number -> lines[number])"
    )
    text = F.when(
        F.size("removed_lines") > 0, F.array_join(retained_lines, "\n")
    ).otherwise(F.col("text"))
    return flagged.select("doc", text.alias("text"), "removed_lines")


def dedup_lines(
    docs: DataFrame, likeness: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and zero-based `removed_lines` for each row of `doc_id` and `text`.

    Each cluster of similar lines keeps its first occurrence in the document with the smallest `doc_id`. Null ids sort
    last, and texts that share an id are ordered by hash. Rows with the same id and text count as one document, and
    each gets the same result. Lines without a letter or digit are always kept. In scripts without spaces, such as Han,
    each character is a word. Null text stays null, and a text with every line removed becomes empty. Lines are never
    truncated, and empty input produces empty output.
    """
    return _clean_documents(docs, likeness).select(
        "doc.doc_id", "text", "removed_lines"
    )


def drop_duplicate_lines(
    docs: DataFrame, likeness: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, keeping all columns and dropping rows that lose all their words."""
    cleaned = _clean_documents(docs, likeness).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
