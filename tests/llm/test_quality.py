"""Test quality metrics against a pure-Python reference, and filtering on synthetic prose and junk text."""

import re
from collections import Counter
from math import log2, sqrt
from random import Random
from statistics import median

import pytest

from castline.llm.quality import QualityRules, evaluate_quality, keep_good_documents
from castline.llm.queries import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    words,
)
from tests.support import to_multiset, read_stored_rows

OTHER_COMMON_WORDS = "der die und den von zu das mit sich des für auf ist im nicht dem ein eine als auch".split()


def base_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


@pytest.fixture(scope="module")
def corpus():
    """Return document rows labeled `good` (keep), `junk` (drop) or `odd` (edge case)."""
    rng = Random(1)
    eight_gram = " ".join(generate_words(rng, 8))
    hundred_words = generate_words(rng, 100)
    rows_by_category = {
        "good": [
            *(
                (generate_prose(rng, rng.choice([25, 60, 300, 600])), "en")
                for _ in range(70)
            ),
            *((generate_prose(rng, 400, OTHER_COMMON_WORDS), "de") for _ in range(20)),
            (generate_prose(rng, 60_000), "en"),
            (generate_prose(rng, 200, OTHER_COMMON_WORDS), None),
            (generate_prose(rng, 200, ["tá", "agus"]), "ga"),
            (
                generate_prose(rng, 50)
                + " Founded in 1987, it had 12,400 members by 2021.",
                "en",
            ),
        ],
        "junk": [
            *[(generate_prose(rng, 200).upper(), "en")] * 35,
            (" | ".join(generate_words(rng, 200)), "en"),
            (generate_prose(rng, 200).replace(" ", "### "), None),
            (" ".join(str(rng.randrange(10**6)) for _ in range(200)), "en"),
            (generate_prose(rng, 400, generate_words(rng, 500)), "en"),
            (generate_prose(rng, 400), "de"),
        ],
        "odd": [
            *((text, "en") for text in EDGE_CASE_TEXTS),
            *(("a " * size, "en") for size in (7, 8, 9, 19, 20, 50_000)),
            (f"{eight_gram} x {eight_gram} y\n \n \nz\nz\nz \nz\r\n#*$%&|<>@", "en"),
            (" ".join(hundred_words[:85] + hundred_words[:15]), "en"),
            (" ".join(hundred_words[:84] + hundred_words[:16]), "en"),
        ],
    }
    rows = [
        (category, *row) for category, rows in rows_by_category.items() for row in rows
    ]
    return [
        (doc_id, text, lang, category)
        for doc_id, (category, text, lang) in enumerate(rows)
    ] + [(None, rows[0][1], "en", "good")] * 2


@pytest.fixture(scope="module")
def verdicts(spark, corpus):
    return evaluate_quality(documents(spark, corpus)).collect()


def test_base_metrics_match_reference(verdicts, corpus):
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(
        (doc_id, *base_measures(text)) for doc_id, text, *_ in corpus
    )
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_keeps_prose_and_drops_junk_when_a_third_of_a_language_is_junk(
    verdicts, corpus
):
    verdict_by_id = {row.doc_id: (row.base_failed, row.kept) for row in verdicts}
    assert [
        doc_id
        for doc_id, *_, category in corpus
        if category != "odd" and verdict_by_id[doc_id] != (False, category == "good")
    ] == []


def word_shares(text):
    counts = Counter(
        word if word in OTHER_COMMON_WORDS else None
        for word in re.findall(r"\w+", text.lower())
    )
    return [counts[word] / counts.total() for word in (*OTHER_COMMON_WORDS, None)]


def character_shares(text):
    char_classes = [
        str.islower,
        str.isspace,
        str.isupper,
        lambda char: char in ".,;:?'\"()-0123456789",
        bool,
    ]
    counts = Counter(
        next(char_class for char_class in char_classes if char_class(char))
        for char in text
    )
    return [counts[char_class] / len(text) for char_class in char_classes]


@pytest.mark.parametrize(
    ("distance", "shares", "language"),
    [
        ("word_distance", word_shares, "de"),
        ("character_distance", character_shares, "en"),
    ],
)
def test_distance_is_jensen_shannon_from_median_distribution(
    verdicts, corpus, distance, shares, language
):
    def entropy(distribution):
        return -sum(p * log2(p) for p in distribution if p)

    distributions = {
        doc_id: shares(text)
        for doc_id, text, lang, _ in corpus
        if lang == language and not base_measures(text)[-1]
    }
    medians = [
        median(column)
        for column in zip(
            *(
                distributions[doc_id]
                for doc_id, *_ in corpus
                if doc_id in distributions
            ),
            strict=True,
        )
    ]
    baseline = [p / sum(medians) for p in medians]
    for row in (row for row in verdicts if row.doc_id in distributions):
        mixture = [
            (p + q) / 2
            for p, q in zip(distributions[row.doc_id], baseline, strict=True)
        ]
        expected = sqrt(
            entropy(mixture)
            - (entropy(distributions[row.doc_id]) + entropy(baseline)) / 2
        )
        assert row[distance] == pytest.approx(expected, abs=1e-3)


def test_counts_common_words_adjacent_to_punctuation(spark):
    rng = Random(2)
    texts = [generate_prose(rng, 200).replace(".", "") for _ in range(12)]
    variants = [texts[0].replace(" ", separator) for separator in (", ", ". ", "'")]
    quality_df = evaluate_quality(documents(spark, enumerate(texts + variants)))
    distances = dict(quality_df.select("doc_id", "word_distance").collect())
    assert [distances[doc_id] for doc_id in (12, 13, 14)] == pytest.approx(
        [distances[0]] * 3
    )


def test_breaks_common_word_ties_alphabetically(spark):
    texts = [
        "aa " * aa_count + "bb " * bb_count + "cc " * 20
        for aa_count, bb_count in [(10, 10)] * 10 + [(19, 1)]
    ]
    quality_df = evaluate_quality(
        documents(spark, enumerate([*texts, "aa " * 10 + "bb " * 29 + "cc"])),
        QualityRules(common_words=1, most_repeat_percent=100),
    )
    distances = dict(quality_df.select("doc_id", "word_distance").collect())
    assert distances[10] > 0.1 and distances[11] == pytest.approx(0, abs=1e-6)


def test_skips_distance_checks_for_short_texts_and_unknown_languages(verdicts, corpus):
    languages = {doc_id: lang for doc_id, _, lang, _ in corpus}
    assert all(
        row.word_distance is None
        for row in verdicts
        if row.n_words < 30 or languages[row.doc_id] in (None, "ga")
    )
    assert all(
        row.character_distance is None for row in verdicts if row.word_chars < 40
    )


def test_filter_returns_passing_rows_unchanged(spread, verdicts, corpus, native):
    docs_df = documents(spread, corpus)
    passing_ids = {row.doc_id for row in verdicts if row.kept}
    assert to_multiset(keep_good_documents(docs_df)) == to_multiset(
        row for row in docs_df.collect() if row.doc_id in passing_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_query_agrees_with_sample_labels(spark, sample_dir):
    result_df = quality_rules(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    assert all(
        rows_by_id[doc.doc_id][1:7] == base_measures(doc.text)
        for doc in read_stored_rows(sample_dir, "documents")
    )
    confusion_matrix = Counter(
        (label.quality, rows_by_id[label.doc_id].kept)
        for label in read_stored_rows(sample_dir, "labels")
        if not rows_by_id[label.doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
