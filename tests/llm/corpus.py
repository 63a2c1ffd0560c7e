"""Helpers for building small test corpora. All text is synthetic."""

import os
import re
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket common count digest doc document epoch id identity item kept kind length line lines number offset place
    rank root row rule score site size spans start target toxic trust value vector verdict weight words _index _slice
""".split()

COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu an el im or us".split()

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "a\u00a0b\u2003c\x1fd\x85e",
    "😀 漢字 e\u0301 İß\x00",
    "x" * 30_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: Random, count, common_words=COMMON_WORDS):
    """Generate sentences in which about a third of the words come from `common_words`."""
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    sampled_words = [
        rng.choices(common_words, weights)[0] if rng.random() < 0.33 else word
        for word in generate_words(rng, count)
    ]
    sentences = (
        " ".join(sampled_words[start : start + 12]) for start in range(0, count, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: Random, text, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(parts)), num_edits),
        generate_words(rng, num_edits),
        strict=True,
    ):
        parts[index] = word
    return " ".join(parts)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text[, lang[, source]])` tuples and add the `CONFLICTING_COLUMNS`."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(DOCUMENTS.names, row, strict=False))
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
