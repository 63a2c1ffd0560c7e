"""Detect personal data (PII) with seed regexes and bootstrapped context patterns, using only built-in Spark functions.

The seeds are validated emails, IP addresses, card numbers and phone numbers. Their surrounding words form patterns,
such as `reach me at _`. A pattern's confidence is based on the fraction of its corpus-wide occurrences filled by known
instances. Other identifiers that fill a reliable pattern are accepted and in turn support further patterns
(Riloff and Jones, "Learning dictionaries for information extraction by multi-level bootstrapping", 1999).

Texts are never shuffled. They are scanned twice: once to extract mentions and once to count pattern occurrences.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castline.functions.text import sql_string
from castline.llm.expressions import matches, with_columns_evaluated_once
from castline.operators.skew import SaltPlan, KeyAggregates, fits_broadcast, salted_join
from castline.sources.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# The possessive quantifiers and lookbehinds do not change what matches, but keep the search linear and prevent stack
# overflows on long texts. The card regex already enforces the twelve-digit minimum.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_REGEXES, DISCOVERED_KIND)

# Candidate identifiers: a number with separators, or four or more characters that include a digit, `_` or `@`.
_IDENTIFIER_CHARS = r"\p{L}0-9_@"
_IDENTIFIER_REGEX = (
    rf"(?<![{_IDENTIFIER_CHARS}./-])(?:\(?[0-9][0-9 ().-]{{5,}}[0-9](?![{_IDENTIFIER_CHARS}])"
    rf"|(?=[\p{{L}}./-]*+[0-9_@])[{_IDENTIFIER_CHARS}][{_IDENTIFIER_CHARS}./-]{{2,}}[{_IDENTIFIER_CHARS}])"
)

# A text with none of a kind's characters cannot match it, so that regex is skipped.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
    DISCOVERED_KIND: "0123456789_@",
}

# A pattern is the one to three tokens before a mention, or the two after it. A token is a word or a single symbol.
_TOKEN_REGEX = r"[\p{L}\p{M}\p{N}]+|\S"
_CONTEXT_WINDOWS = (("before", 1), ("before", 2), ("before", 3), ("after", 2))
_CONTEXT_REGEX_SQL = sql_string(
    rf"^(?:\s*+(?:{_TOKEN_REGEX})){{0,{max(width for _, width in _CONTEXT_WINDOWS)}}}"
)

# Confidence scores are integers on this scale so that their sums are deterministic.
_MAX_CONFIDENCE = 1_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and instances during bootstrapping."""

    least_confidence: float = 0.5
    least_support: int = 3
    """Minimum number of distinct known instances per pattern, so that duplicate documents add no support."""

    unknown_weight: float = 0.25
    """Weight of an unknown identifier as evidence against a pattern. An ordinary word has weight 1."""

    least_share: float = 0.2
    """Minimum fraction of an instance's mentions that must fill the pattern. Excludes values like years and prices."""

    iterations: int | None = None
    """Maximum number of bootstrap iterations. None runs until convergence."""


def _is_valid_match() -> Column:
    """Return a predicate that validates a match for its `kind`. Card numbers must pass the Luhn checksum."""
    num_digits = "length(digits)"
    doubled = "if(i % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
    checksum = f"aggregate(transform(split(reverse(digits), ''), (digit, i) -> {doubled}), 0, (sum, n) -> sum + n)"
    return F.expr(f"""CASE kind
            WHEN 'ip' THEN forall(split(value, '[.]'), part -> part RLIKE '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')
            WHEN 'card' THEN if({num_digits} BETWEEN 12 AND 19, {checksum} % 10 = 0, false)
            WHEN 'phone' THEN {num_digits} BETWEEN 9 AND 15
            ELSE true END""")


def _extract_raw_matches(docs: DataFrame) -> DataFrame:
    """Extract all regex matches with their context. Each `row` also gets one placeholder with a null `kind`."""
    regexes = SEED_REGEXES | {DISCOVERED_KIND: _IDENTIFIER_REGEX}
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        row=F.monotonically_increasing_id(),
        signs=F.regexp_replace("text", "[^0-9_@+]+", ""),
    )
    with_matches = with_columns_evaluated_once(
        texts,
        **{
            kind: F.when(
                F.col("signs").rlike(f"[{_PREFILTER_CHARS[kind]}]"),
                matches("text", regex),
            )
            for kind, regex in regexes.items()
        },
    )
    with_gaps = with_columns_evaluated_once(
        with_matches,
        **{
            f"{kind}_gaps": F.when(F.size(kind) > 0, F.split("text", regex))
            for kind, regex in regexes.items()
        },
    )
    match_exprs = (
        f"coalesce(transform({kind}, (value, i) -> named_struct('kind', '{kind}', 'place', i, 'value', value, "
        f"'skipped', length({kind}_gaps[i]), "
        f"'before', reverse(regexp_extract(reverse({kind}_gaps[i]), {_CONTEXT_REGEX_SQL}, 0)), "
        f"'after', regexp_extract({kind}_gaps[i + 1], {_CONTEXT_REGEX_SQL}, 0))), array())"
        for kind in regexes
    )
    return with_gaps.selectExpr(
        "row", "doc_id", f"inline(concat(array(NULL), {', '.join(match_exprs)}))"
    )


def _extract_mentions(raw_matches: DataFrame) -> DataFrame:
    """Return valid seeds and the identifiers that overlap no seed, with `start`, `end`, `instance` and `patterns`."""
    end_offset = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    with_offsets = (
        raw_matches.dropna(subset="kind")
        .repartition("row")
        .withColumn("end", end_offset)
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "is_seed": F.col("kind") != DISCOVERED_KIND,
            }
        )
    )
    valid = with_columns_evaluated_once(
        with_offsets, digits=F.regexp_replace("value", "[^0-9]+", "")
    ).filter(_is_valid_match())
    row_window = Window.partitionBy("row")
    mentions = valid.withColumns(
        {
            "seed_end": F.max(F.when(F.col("is_seed"), F.col("end"))).over(
                row_window.orderBy("start")
            ),
            "seed_start": F.min(F.when(F.col("is_seed"), F.col("start"))).over(
                row_window.orderBy(F.desc("start"))
            ),
        }
    ).filter("is_seed OR (seed_end > start OR seed_start < end) IS NOT TRUE")
    tokenized = with_columns_evaluated_once(
        mentions,
        **{
            f"{side}_tokens": matches(F.lower(side), _TOKEN_REGEX)
            for side in ("before", "after")
        },
    )
    pattern_exprs = (
        f"if(size({side}_tokens) >= {width}, named_struct('side', '{side}', 'phrase', "
        f"xxhash64(slice({side}_tokens, {-width if side == 'before' else 1}, {width}))), NULL)"
        for side, width in _CONTEXT_WINDOWS
    )
    return tokenized.selectExpr(
        "row",
        "kind",
        "start",
        "end",
        "value",
        "is_seed",
        "xxhash64(lower(value)) AS instance",
        f"array_compact(array({', '.join(pattern_exprs)})) AS patterns",
    )


def _count_phrases(
    docs: DataFrame, candidates: DataFrame, num_candidates: int
) -> DataFrame:
    """Count corpus-wide `occurrences` per `phrase`, filtering to `candidates` if they are small enough to broadcast."""
    tokenized = with_columns_evaluated_once(
        docs.select("text"), tokens=matches(F.lower("text"), _TOKEN_REGEX)
    )
    phrase_exprs = (
        f"if(i >= {width - 1}, xxhash64({', '.join(f'tokens[i - {lag}]' for lag in reversed(range(width)))}), NULL)"
        for width in sorted({width for _, width in _CONTEXT_WINDOWS})
    )
    phrases = tokenized.selectExpr(
        "tokens", "posexplode(tokens) AS (i, token)"
    ).selectExpr(f"explode(array({', '.join(phrase_exprs)})) AS phrase")
    if fits_broadcast(candidates, num_candidates):
        phrases = phrases.join(
            F.broadcast(candidates.select("phrase")), "phrase", "left_semi"
        )
    return phrases.groupBy("phrase").agg(F.expr("count(*) AS occurrences"))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, int]:
    """Return the materialized edges between instances and potentially reliable patterns, and the edge count.

    `fills` is the number of times the instance occurs with the pattern.
    """
    pattern_key = ["side", "phrase"]
    with Workspace() as workspace:
        cooccurrences = mentions.selectExpr("instance", "inline(patterns)").groupBy(
            "instance", *pattern_key
        )
        edges = workspace.table(cooccurrences.agg(F.expr("count(*) AS fills")))
        supported = KeyAggregates.of(
            edges,
            pattern_key,
            "instances",
            f"instances >= {config.least_support:d}",
            filled="sum(fills)",
        )
        candidates = workspace.adopt(supported.table)
        # `filled / occurrences` is an upper bound on a pattern's confidence, even if all its identifiers become known.
        viable_patterns = candidates.join(
            _count_phrases(docs, candidates, candidates.count()), "phrase"
        ).filter(f"filled >= {config.least_confidence!r}D * occurrences")
        instances = mentions.groupBy("instance").agg(
            F.expr("count(*) AS mentions"), F.expr("max(is_seed) AS is_seed")
        )
        viable_edges = workspace.table(supported.lanes.join(edges, viable_patterns))
        return materialize_counted(salted_join(viable_edges, instances, "instance"))


def _filter_reliable_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the confidence and support thresholds, given each edge's instance `score`."""
    known = "sum(if(score > 0, fills, 0))"
    unknown = f"{config.unknown_weight!r}D * sum(if(score = 0, fills, 0))"
    confidence = f"floor(sum(fills * score) / ({known} + {unknown} + greatest(max(occurrences - filled), 0) + 1))"
    return (
        scored_edges.groupBy("side", "phrase")
        .agg(
            F.expr(f"{confidence} AS confidence"),
            F.expr("count_if(score > 0) AS support"),
        )
        .filter(
            f"confidence >= {config.least_confidence * _MAX_CONFIDENCE!r}D AND support >= {config.least_support:d}"
        )
    )


def _discover_identifiers(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `instance` and `confidence` for the identifiers matched by reliable patterns.

    Each instance keeps its highest confidence across iterations. Scores are bounded integers, so the loop converges.
    """
    graph, num_edges = _build_pattern_graph(docs, mentions, config)
    discovered = mentions.limit(0).selectExpr("instance", "0L AS confidence")
    previous_total = 0
    if num_edges:
        by_instance = SaltPlan.of(graph, "instance")
        by_pattern = SaltPlan.of(graph, ["side", "phrase"])
        candidate_edges = graph.filter(
            f"NOT is_seed AND fills >= {config.least_share!r}D * mentions"
        )
        score = F.expr(f"if(is_seed, {_MAX_CONFIDENCE}, coalesce(confidence, 0))")
        for _ in islice(count(), config.iterations):
            previous = discovered
            reliable = _filter_reliable_patterns(
                by_instance.join(graph, previous, "left").withColumn("score", score),
                config,
            )
            grouped_scores = (
                by_pattern.join(candidate_edges, reliable)
                .select(previous.columns)
                .union(previous)
                .groupBy("instance")
            )
            discovered, metrics = materialize_with_metrics(
                grouped_scores.agg(F.expr("max(confidence) AS confidence")),
                total="coalesce(sum(confidence), 0)",
            )
            release(previous)
            if metrics["total"] == previous_total:
                break
            previous_total = metrics["total"]
        else:
            log.warning(
                "The bootstrap was stopped after %d steps, before it had settled.",
                config.iterations,
            )
    release(graph)
    return discovered.withColumn("confidence", F.col("confidence") / _MAX_CONFIDENCE)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII in `text` and return `doc_id` and `spans` for every row, including duplicates and null ids.

    A span has `kind`, `start`, `end` (in code points, exclusive), `value` and `confidence`, which is 1 for a seed.
    Spans are sorted by start, then in `PII_KINDS` order. The seeds of each kind are its leftmost non-overlapping
    matches, minus any that fail validation. Seeds of different kinds may overlap; discovered spans overlap no others.

    A null or empty text has no spans. Texts are not truncated, and empty input produces empty output.
    """
    raw_matches = materialize(_extract_raw_matches(docs))
    mentions = materialize(_extract_mentions(raw_matches))
    candidate_spans = mentions.drop("patterns")
    scored_spans = salted_join(
        candidate_spans,
        _discover_identifiers(docs, mentions, config),
        "instance",
        "left",
    )
    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    span = F.struct(
        "kind",
        "start",
        "end",
        "value",
        F.expr("if(is_seed, 1D, confidence) AS confidence"),
    ).alias("span")
    spans = (
        scored_spans.filter("is_seed OR confidence IS NOT NULL")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", rank, span)))["span"].alias(
                "spans"
            )
        )
    )
    return (
        raw_matches.filter("kind IS NULL")
        .join(spans, "row", "left")
        .selectExpr("doc_id", "coalesce(spans, array()) AS spans")
    )
