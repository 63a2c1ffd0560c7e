"""Integration tests that run the corpus pipeline stages in order."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from castline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    tokenizer_path,
    words,
)
from tests.support import to_multiset

FOOTER = "Subscribe to the letter and share it with a friend."


def reference_encode(rows):
    """Return each document's ID and token IDs, encoded with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return to_multiset(
        (row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0)
        for row in rows
    )


def reassemble_documents(pieces):
    """Reconstruct each document's ID and token IDs using only its packed pieces."""
    tokens = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(tokens[piece.doc_id, piece.repeat])
        tokens[piece.doc_id, piece.repeat] += np.frombuffer(piece.ids, "<u4").tolist()
    return to_multiset(
        (doc_id, *token_ids) for (doc_id, _), token_ids in tokens.items()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return clean documents plus one injected test case per stage and edge-case rows."""
    rng = Random(1)
    bodies = [generate_prose(rng, 240) for _ in range(40)]
    rows = [
        (doc_id, f"{body}\n{FOOTER}", "en", ["a", "b", None][doc_id % 3])
        for doc_id, body in enumerate(bodies)
    ]
    rows += [
        (100, generate_prose(rng, 200).upper()),
        (101, rows[1][1]),
        (102, bodies[2].replace(". ", ".\n")),
    ]
    rows += [
        (None, generate_prose(rng, 90), None, "a"),
        rows[3],
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))


@pytest.fixture(scope="module")
def results(spark, planted):
    """Return each stage's output rows, keyed by stage name."""
    docs_df, rows_by_stage = planted, {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_filter_drops_its_target_case_and_keeps_clean_documents(results):
    clean_ids = {*range(40), None}
    assert [{row.doc_id for row in rows} for rows in results.values()][:3] == [
        clean_ids | {101, 102},
        clean_ids | {102},
        clean_ids,
    ]
    assert [row.doc_id for row in results["line_dedup"] if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text)
        for row in results["line_dedup"] + results["source_mixing"]
    )


def test_source_mix_matches_weights_and_all_tokens_are_packed(results):
    total_words = sum(len(words(row.text)) for row in results["near_dedup"])
    words_by_source = Counter()
    tokens_by_doc = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for row in results["source_mixing"]:
        words_by_source[row.source] += len(words(row.text))
        tokens_by_doc[row.doc_id] += len(tokenizer.encode(row.text)) + 1
    assert words_by_source == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=0.5
    )
    for piece in results["sequence_packing"]:
        tokens_by_doc[piece.doc_id] -= piece.length
    assert set(tokens_by_doc.values()) == {0}


def test_mixed_document_tokens_are_recoverable_from_written_output(
    spark, planted, results, tmp_path
):
    planted.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.write(
        corpus_pipeline.run(spark, str(tmp_path)), str(tmp_path / "output")
    )
    pieces, sequences = (
        spark.read.parquet(f"{tmp_path}/output/{name}").collect()
        for name in ("pieces", "sequences")
    )
    assert reassemble_documents(pieces) == reference_encode(
        results["source_mixing"]
    ) and any(piece.repeat for piece in pieces)
    assert to_multiset(pieces) == to_multiset(results["sequence_packing"])
    ids_by_sequence = {sequence.sequence_id: sequence.ids for sequence in sequences}
    assert all(
        ids_by_sequence[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    rng = Random(2)
    clean_rows = [
        *[(1, generate_prose(rng, 90), "en", "a")] * 2,
        (2, generate_prose(rng, 6_000), "en", "a"),
    ]
    clean_rows.append((None, generate_prose(rng, 90), None, "a"))
    blank_rows = [(3, None, None, None), (4, "", "en", "a"), (5, " \n", "en", "a")]
    docs_df = documents(spark, clean_rows + blank_rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result = stage(spark, docs_df, "").collect()
    if name == "sequence_packing":
        assert reassemble_documents(result) == reference_encode(docs_df.collect())
    else:
        keeps_blank_rows = name in ("line_dedup", "near_dedup")
        assert to_multiset(result) == to_multiset(
            row for row in docs_df.collect() if keeps_blank_rows or words(row.text)
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-4:] == [
        "sequence_id",
        "offset",
        "repeat",
        "ids",
    ]
