"""Test seed detection against reference regexes, and context-based identifier discovery. All PII is synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from castline.llm.personal_data import BootstrapConfig, find_personal_data
from castline.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_prose
from tests.support import to_multiset, read_stored_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"ab.-_+@ ()\n09é😀٣",
    *(
        "a@b.c",
        "x.y@mail.example.org",
        "1.2.3.4",
        "255.256",
        "0000255.",
        "10.0.0.",
        "+1 (555) 010-0199",
        "+44",
    ),
    *(
        "4111111111111111",
        "4111-1111 1111-1111",
        "4111111111111112",
        "000000",
        "99999999999999999999",
    ),
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_identifiers(result_df):
    return {
        span.value
        for row in result_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seed_spans_equal_validated_regex_matches(spread):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2_000)),
    ]
    rows = [
        *enumerate(texts),
        (None, "a@b.c"),
        (-1, "1.1.1.1"),
        (-1, "1.1.1.1"),
        (-1, "nothing"),
    ]
    actual = find_personal_data(documents(spread, rows)).collect()
    assert to_multiset(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind in PII_PATTERNS))
        for row in actual
    ) == to_multiset((doc_id, find_seed_spans(text)) for doc_id, text in rows)


def test_handles_long_matches_and_high_match_counts(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "7" * 200_000 + ".",
        "a@b.c 1.1.1.1, " * 10_000,
    ]
    span_counts_df = find_personal_data(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert to_multiset(span_counts_df) == to_multiset(
        [(0, 0), (1, 0), (2, 1), (3, 0), (4, 20_000)]
    )


@pytest.fixture(scope="module")
def notes():
    """Return document rows and the identifiers expected after one bootstrap iteration.

    Seed emails yield the pattern `reach me at`. The handles it matches yield `ping`, which finds `stranger_1`.
    No other context should yield a pattern.
    """
    rng = Random(2)
    names = generate_words(rng, 40)
    sentences = [
        *(f"Reach me at {name}@example.org" for name in names[:20]),
        *(f"reach me at {name}_77" for name in names[20:28]),
        *(f"Ping {name}_77" for name in names[20:28]),
        "reach me at 555 010 0199",
        "ping stranger_1",
        *(f"the {name}@example.org" for name in names[28:34]),
        "the B2000",
        *["copied lonely@example.org"] * 10,
        "copied thing_9",
        "reach me at 2024",
        *["in 2024"] * 10,
    ]
    texts = [
        f"{generate_prose(rng, 30)} {sentence} {generate_prose(rng, 30)}"
        for sentence in sentences
    ]
    return list(enumerate(texts)), {f"{name}_77" for name in names[20:28]} | {
        "555 010 0199"
    }


def test_bootstrap_discovers_identifiers_and_patterns_iteratively(
    spread, notes, native
):
    rows, first_iteration_identifiers = notes
    result_df = find_personal_data(documents(spread, rows))
    assert collect_identifiers(result_df) == first_iteration_identifiers | {
        "stranger_1"
    }
    assert all(
        rows[row.doc_id][1][span.start : span.end] == span.value
        for row in result_df.collect()
        for span in row.spans
    )


def test_single_iteration_stops_early_and_logs_non_convergence(spark, notes, caplog):
    rows, first_iteration_identifiers = notes
    assert (
        collect_identifiers(
            find_personal_data(documents(spark, rows), BootstrapConfig(iterations=1))
        )
        == first_iteration_identifiers
    )
    assert "before it had settled" in caplog.text


def reference_bootstrap(mentions):
    """Return the confidence of each discovered handle, given `(words before, value, words after)` tuples."""
    pattern_matches = defaultdict(Counter)
    ngram_counts = Counter()
    mention_counts = Counter(value for _, value, _ in mentions)
    for before, value, after in mentions:
        tokens = [*before, *re.findall(r"[a-z0-9]+|\S", value), *after]
        ngram_counts.update(
            tuple(tokens[end - n : end])
            for n in (1, 2, 3)
            for end in range(n, len(tokens) + 1)
        )
        for pattern in [
            *(("before", *before[-size:]) for size in (1, 2, 3)),
            ("after", *after[:2]),
        ]:
            pattern_matches[pattern][value] += 1
    scores, previous_scores = (
        Counter({value: 1_000 for value in mention_counts if "@" in value}),
        None,
    )
    while scores != previous_scores:
        previous_scores = scores.copy()
        for (_, *phrase), match_counts in pattern_matches.items():
            known_values = [value for value in match_counts if previous_scores[value]]
            unknown_count = match_counts.total() - sum(
                match_counts[value] for value in known_values
            )
            weight = ngram_counts[tuple(phrase)] - 0.75 * unknown_count + 1
            confidence = (
                sum(
                    match_counts[value] * previous_scores[value]
                    for value in known_values
                )
                // weight
            )
            if confidence >= 500 and len(known_values) >= 3:
                scores |= {
                    value: confidence
                    for value in match_counts
                    if match_counts[value] >= 0.2 * mention_counts[value]
                }
    return {value: score / 1_000 for value, score in scores.items() if "@" not in value}


def test_confidence_matches_reference_bootstrap_over_many_iterations(spark):
    # Each cue shares most of its handles with the previous one, so the last is seven iterations from the seeds.
    rng, mentions = Random(3), []
    values = [
        *(f"user{n}@example.org" for n in range(6)),
        *(f"handle_{n}" for n in range(6, 50)),
    ]
    for step in range(7):
        cue = f"{'abcdefg'[step]}{'long' * 40}"
        for value in (
            values[6 * step : 6 * step + 6] * 4 + values[6 * step + 6 : 6 * step + 12]
        ):
            mentions.append(
                ([*generate_words(rng, 3), cue], value, generate_words(rng, 3))
            )
    mentions.append((["a", "b", f"z{'long' * 40}"], "handle_99", ["c", "d"]))
    texts = [
        f"{' '.join(before)}{' ' * 200}{value} {' '.join(after)}"
        for before, value, after in mentions
    ]
    spans = (
        span
        for row in find_personal_data(documents(spark, enumerate(texts))).collect()
        for span in row.spans
    )
    actual = {
        span.value: span.confidence for span in spans if span.kind == "identifier"
    }
    assert actual == reference_bootstrap(mentions) and set(actual) == set(values[6:48])


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_returns_seed_spans_for_sample_documents(spark, sample_dir):
    def build_expected_row(doc):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_seed_spans(doc.text)
        )
        return (
            doc.doc_id,
            *(serialized_spans.count(kind) for kind in PII_PATTERNS),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = personal_data_spans(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string>"
    )
    assert to_multiset(result_df) == to_multiset(
        map(build_expected_row, read_stored_rows(sample_dir, "documents"))
    )
