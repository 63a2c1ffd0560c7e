"""Quality filters that compare each document with a per-language reference, using only built-in Spark functions.

Each document has two histograms: one of character classes and one of its language's most common words. A language's
reference is the median of its documents' histograms, which is robust even if a third of the corpus is low quality.
Lists, all-caps text, code and gibberish have a high Jensen-Shannon distance from the reference.

Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    matches,
    with_columns_evaluated_once,
)
from castline.operators.ranking import top_per_group
from castline.operators.skew import broadcast_if_small
from castline.sources.scratch import Workspace, materialize, materialize_counted

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
# Digits are grouped with punctuation. If they had their own class, a single date would make a short text an outlier.
_RARE_CHAR_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "marks": r"[.,;:?'\"()\p{N}\p{Pd}\p{Pi}\p{Pf}、。，]",
}

# Character class frequencies in typical prose. Used as a fallback for languages with too few reference documents.
_PROSE_CHAR_DISTRIBUTION = {
    "letters": 0.79,
    "spaces": 0.155,
    "capitals": 0.022,
    "marks": 0.031,
    "others": 0.002,
}

# Frequencies are quantized to this many bins to bound the number of distinct values an exact median must count.
_FREQUENCY_BINS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filters."""

    least_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30

    most_character_distance: float = 0.17
    most_word_distance: float = 0.25
    """Both distance thresholds apply to long texts. Shorter texts get extra tolerance for sampling noise."""

    guard_characters: int = 100
    guard_words: int = 30
    """Minimum sample sizes. Histograms with fewer characters or words are too noisy and are not compared."""

    common_words: int = 20
    least_reference_documents: int = 10


def _extract_terms(text_col: str) -> Column:
    """Extract lowercased runs of letters, so that words adjacent to punctuation are still counted."""
    return matches(F.lower(text_col), r"[\p{L}\p{M}]+")


def _build_common_vocabulary(docs: DataFrame, vocab_size: int) -> DataFrame:
    """Find each language's top words by document frequency.

    Returns `lang`, the comma-separated `vocabulary` and `longest`, the maximum word length in bytes.
    """
    terms = F.array_distinct(_extract_terms("text"))
    doc_terms = docs.dropna(subset="lang").select(
        "lang", F.explode(terms).alias("word")
    )
    top_words = top_per_group(
        doc_terms.groupBy("lang", "word").count(),
        ["lang"],
        [F.desc("count"), "word"],
        vocab_size,
    )
    return top_words.groupBy("lang").agg(
        F.expr("array_join(sort_array(collect_list(word)), ',') AS vocabulary"),
        F.expr("max(octet_length(word)) AS longest"),
    )


def _with_base_metrics(docs: DataFrame, window_size: int) -> DataFrame:
    # Projections containing a lambda are interpreted rather than code-generated, so lambdas get separate projections.
    hashed = with_columns_evaluated_once(
        with_columns_evaluated_once(docs, words=matches("text", WORD_PATTERN)),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        windows="transform(words, word -> xxhash64(word))",
    )
    # Build n-gram hashes by doubling: two window hashes combine into one for a window up to twice as wide.
    width = 1
    while step := min(width, window_size - width):
        front, back = (
            f"slice(windows, {start}, greatest(size(windows) - {step}, 0))"
            for start in (1, 1 + step)
        )
        sliced = with_columns_evaluated_once(hashed, front=front, back=back).drop(
            "windows"
        )
        hashed = with_columns_evaluated_once(
            sliced, windows="zip_with(front, back, (one, next) -> xxhash64(one, next))"
        )
        hashed = hashed.drop("front", "back")
        width = width + step
    with_counts = with_columns_evaluated_once(
        hashed,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        has_repeats="size(array_distinct(windows)) < size(windows)",
    )
    # Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    with_sorted_windows = with_columns_evaluated_once(
        with_counts,
        ordered="sort_array(transform(if(has_repeats, windows, array()), "
        "(code, start) -> named_struct('code', code, 'start', start)))",
    )
    with_repeats = with_columns_evaluated_once(
        with_sorted_windows,
        starts="sort_array(filter(ordered, (one, i) -> "
        "one.code = get(ordered, i - 1).code OR one.code = get(ordered, i + 1).code).start)",
    )
    newly_covered = f"transform(starts, (start, i) -> least({window_size:d}, start - get(starts, i - 1)))"
    return with_repeats.withColumn(
        "n_repeat_words", F.expr(f"aggregate({newly_covered}, 0L, (sum, n) -> sum + n)")
    )


def _profile_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute base metrics and the `characters` and `common` histograms for documents joined to their `vocabulary`."""
    tokenized = with_columns_evaluated_once(
        _with_base_metrics(docs, rules.repeat_window),
        size=F.length("text"),
        # The ASCII regex is several times faster, so it runs first to shrink the input to the Unicode regex.
        rarer=F.regexp_replace(
            F.regexp_replace("text", f"[{ascii_lowercase} ]+", ""),
            f"{WHITESPACE_PATTERN}|{_LOWERCASE_PATTERN}",
            "",
        ),
        terms=_extract_terms("text"),
    )
    encoded = with_columns_evaluated_once(
        tokenized,
        coded="transform(terms, term -> if(octet_length(term) <= longest, find_in_set(term, vocabulary), 0))",
    )
    with_counts = with_columns_evaluated_once(
        encoded,
        **{
            name: F.regexp_count("rarer", F.lit(pattern))
            for name, pattern in _RARE_CHAR_CLASSES.items()
        },
        n_symbols=F.regexp_count("rarer", F.lit(_SYMBOL_PATTERN)).cast("bigint"),
        letters="word_chars - length(rarer)",
        spaces="size - word_chars",
        codes="array_remove(coded, 0)",
    ).withColumn("others", F.expr(f"length(rarer) - {' - '.join(_RARE_CHAR_CLASSES)}"))
    word_counts = (
        f"size(codes) - size(array_remove(codes, {index + 1}))"
        for index in range(rules.common_words)
    )
    word_histogram = f"array({', '.join(word_counts)}, size(coded) - size(codes))"
    return with_counts.selectExpr(
        "doc_id",
        "lang",
        "digest",
        *BASE_METRICS,
        f"n_words < {rules.least_words:d} OR 100 * n_repeat_words > {rules.most_repeat_percent:d} * n_words "
        "AS base_failed",
        f"if(size >= {rules.guard_characters:d}, array({', '.join(_PROSE_CHAR_DISTRIBUTION)}), NULL) AS characters",
        f"if(size(coded) >= {rules.guard_words:d} AND vocabulary IS NOT NULL, {word_histogram}, NULL) AS common",
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (sum, value) -> sum + value)"


def _compute_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return `lang`, `usual_characters` and `usual_common`: median frequencies of documents passing the base rules."""
    valid_profiles = with_columns_evaluated_once(
        profiles.filter("lang IS NOT NULL AND NOT base_failed"),
        all_characters=_array_sum_sql("characters"),
        all_common=_array_sum_sql("common"),
    )

    def compute_medians(histogram: str, num_bins: int) -> Column:
        frequencies = (
            f"round({_FREQUENCY_BINS} * try_divide(get({histogram}, {i}), all_{histogram}))"
            for i in range(num_bins)
        )
        medians = f"array_compact(array({', '.join(f'median({frequency})' for frequency in frequencies)}))"
        return F.expr(
            f"if(count({histogram}) >= {rules.least_reference_documents:d}, {medians}, NULL) AS usual_{histogram}"
        )

    return valid_profiles.groupBy("lang").agg(
        compute_medians("characters", len(_PROSE_CHAR_DISTRIBUTION)),
        compute_medians("common", rules.common_words + 1),
    )


def _with_js_distance(
    profiles: DataFrame, counts: str, reference: str, threshold: float, prefix: str
) -> DataFrame:
    """Add `<prefix>_distance` (Jensen-Shannon distance, 0 to 1) and the outlier flag `<prefix>_odd`."""
    with_totals = with_columns_evaluated_once(
        profiles,
        own_total=_array_sum_sql(counts),
        usual_total=_array_sum_sql(reference),
    )
    p = "try_divide(own, own_total)"
    q = "try_divide(other, usual_total)"
    kl_terms = (
        f"if({prob} = 0, 0, {prob} / 2 * log2(2 * {prob} / ({p} + {q})))"
        for prob in (p, q)
    )
    divergence = _array_sum_sql(
        f"zip_with({counts}, {reference}, (own, other) -> {' + '.join(kl_terms)})"
    )
    # A sample of size n from the reference diverges by about (bins - 1) / (8 n ln 2) bits. Allow three times that.
    tolerance = f"try_divide({3 / (8 * log(2))!r}D * (size({counts}) - 1), own_total)"
    return (
        with_columns_evaluated_once(with_totals, divergence=f"abs({divergence})")
        .withColumn(f"{prefix}_distance", F.sqrt("divergence"))
        .withColumn(
            f"{prefix}_odd",
            F.expr(f"coalesce(divergence > {threshold**2!r}D + {tolerance}, false)"),
        )
        .drop("own_total", "usual_total", "divergence")
    )


def _row_digest() -> Column:
    """Hash the columns that determine a row's result. Including `doc_id` avoids join key skew from duplicate texts."""
    return F.xxhash64("doc_id", "lang", F.isnull("lang"), "text")


def _compute_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        "doc_id",
        "lang",
        _row_digest().alias("digest"),
        F.expr("coalesce(text, '') AS text"),
    )
    with Workspace() as workspace:
        vocabularies, num_languages = workspace.counted(
            _build_common_vocabulary(texts, rules.common_words)
        )
        vocabularies = broadcast_if_small(
            vocabularies, num_languages, row_bytes=32 * rules.common_words
        )
        profiles = materialize(
            _profile_documents(texts.join(vocabularies, "lang", "left"), rules)
        )
    references, num_languages = materialize_counted(
        _compute_reference_distributions(profiles, rules)
    )
    scored = profiles.join(
        broadcast_if_small(references, num_languages, 32 * rules.common_words),
        "lang",
        "left",
    )
    prose_fallback = f"array({', '.join(f'{frequency}D' for frequency in _PROSE_CHAR_DISTRIBUTION.values())})"
    scored = _with_js_distance(
        scored,
        "characters",
        f"coalesce(usual_characters, {prose_fallback})",
        rules.most_character_distance,
        "character",
    )
    scored = _with_js_distance(
        scored, "common", "usual_common", rules.most_word_distance, "word"
    )
    return scored.withColumn(
        "kept", F.expr("NOT (base_failed OR character_odd OR word_odd)")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flags for each (`doc_id`, `text`, `lang`) row, including duplicates and null ids.

    Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines that contain a word and
      duplicate an earlier line) and `n_repeat_words` (words within any window that occurs more than once);
    - `base_failed`, true if the text is too short (including null or empty) or too repetitive;
    - `kept`, true if it passes the base rules and neither histogram is too far from its reference;
    - `character_distance` and `word_distance`, which are null below the minimum sample sizes.

    For a null or rare language, the word check is skipped and characters are compared with a generic prose
    distribution. Vocabulary ties are broken alphabetically. Texts are not truncated. Empty input produces empty output.
    """
    results = _compute_quality_flags(docs, rules)
    return results.select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all input columns."""
    rejected, num_rejected = materialize_counted(
        _compute_quality_flags(docs, rules).filter("NOT kept").select("digest")
    )
    return docs.join(
        broadcast_if_small(rejected, num_rejected),
        _row_digest() == rejected["digest"],
        "left_anti",
    )
