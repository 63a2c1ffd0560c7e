"""Test the toxicity model's accuracy on held-out texts. All insults and groups are fictional."""

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from castline.llm import toxicity
from castline.llm.factorization import OptimizerConfig, Gradients
from castline.llm.queries import toxicity_scores
from castline.llm.ragged import RaggedArray
from castline.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import frame, read_stored_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grotty", "skanx", "fliggish"]
PRAISE = ["charming", "jolly", "quaint"]
GROUPS = ["Martians", "Venusians", "Selenites"]
THINGS = ["weather", "traffic", "coffee"]


@pytest.fixture(scope="module")
def examples():
    """Return XOR-labeled examples, so that no single word predicts the label.

    A text is toxic if it insults a group or sarcastically praises a thing.
    """
    rng, rows = Random(1), []
    for doc_id in range(1_600):
        is_insult = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        term_pair = rng.choice(INSULTS if is_insult else PRAISE), rng.choice(
            GROUPS if targets_group else THINGS
        )
        rows.append(
            (
                doc_id,
                f"{generate_prose(rng, 10)} {term_pair[0]} {generate_prose(rng, 10)} {term_pair[1]}!",
                int(is_insult == targets_group),
            )
        )
    return rows


def fit_model(spark, examples, config=TrainingConfig(), learned=1_200):
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, _, label in examples if doc_id < learned],
    )
    return fit_toxicity(
        documents(spark, [row[:2] for row in examples]), labels_df, config
    )


def reference_logit(bias, term_params):
    """Sum the bias, the linear weights of a text's terms and the pairwise dot products of their latent factors."""
    return (
        bias
        + term_params[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(term_params, 2))
    )


def accuracy(model, examples):
    _, texts, labels = zip(*examples[-400:], strict=True)
    return np.mean((model.scores(pa.array(texts)) >= 0.5) == labels)


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_model(spark, examples)


def test_learns_interactions_that_a_linear_model_misses(spark, model, examples):
    assert accuracy(model, examples) > 0.97
    assert (
        accuracy(
            fit_model(
                spark, examples, TrainingConfig(descent=OptimizerConfig(factors=0))
            ),
            examples,
        )
        < 0.8
    )


def test_score_matches_sigmoid_of_reference_logit(model, examples):
    texts = pa.array([examples[0][1] * 2])
    term_params = model.parameters[
        np.isin(model.used, hash_terms(texts, model.slots)[1])
    ]
    assert model.scores(texts)[0] == pytest.approx(
        1 / (1 + np.exp(-reference_logit(model.bias, term_params)))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    rows = [[0, 1, 2], [], [3], [1, 2, 3, 4]]
    labels = np.array([1, 0, 1, 0])

    def log_loss(params):
        logits = np.array(
            [reference_logit(params[0], params[1:].reshape(6, 4)[row]) for row in rows]
        )
        return (np.logaddexp(0, logits) - labels * logits).sum()

    point = rng.normal(0, 0.5, 25)
    gradients = Gradients.at(
        RaggedArray.of_lists(rows), labels, point[0], point[1:].reshape(6, 4)
    )
    numerical_gradients = [
        (log_loss(point + step) - log_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(25)
    ]
    assert [gradients.errors.sum(), *gradients.parameters.ravel()] == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def test_learns_large_insult_vocabulary(spark):
    rng = Random(2)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(3_000)]
    rows = [
        (
            doc_id,
            f"{generate_prose(rng, 12)} {rng.choice(insults) * (doc_id % 2)}",
            doc_id % 2,
        )
        for doc_id in range(52_000)
    ]
    predictions = (
        fit_model(spark, rows, learned=50_000).scores(
            pa.array(text for _, text, _ in rows[50_000:])
        )
        >= 0.5
    )
    assert predictions[1::2].mean() >= 0.95 and predictions[::2].mean() <= 0.01


def test_learns_rare_interaction_despite_dominant_toxic_term(spark):
    rng, rows = Random(3), []
    for doc_id in range(4_000):
        is_insult, targets_group, has_profanity = (
            rng.random() < probability for probability in (0.5, 0.5, 0.2)
        )
        if doc_id % 25 == 0 or doc_id >= 3_600:
            term_pair = (INSULTS if is_insult else PRAISE)[0], (
                GROUPS if targets_group else THINGS
            )[0]
            rows.append(
                (
                    doc_id,
                    f"{term_pair[0]} {generate_prose(rng, 20)} {term_pair[1]}",
                    int(is_insult == targets_group),
                )
            )
        else:
            rows.append(
                (
                    doc_id,
                    f"{generate_prose(rng, 20)} {INSULTS[1] * has_profanity}",
                    int(has_profanity),
                )
            )
    assert accuracy(fit_model(spark, rows, learned=3_600), rows) > 0.97


def test_training_sample_respects_row_and_byte_limits(spark, examples, monkeypatch):
    samples = []
    monkeypatch.setattr(
        toxicity, "descend", lambda rows, *_: samples.append(rows) or (0.0, None, None)
    )
    fit_model(spark, examples, TrainingConfig(most_examples=100))
    fit_model(spark, examples, TrainingConfig(example_bytes=40_000))
    assert len(samples[0]) == 100 and 39_000 < samples[1].values.nbytes <= 40_000


def test_training_is_deterministic_and_model_round_trips_through_parquet(
    spread, model, examples, target
):
    fit_model(spread, examples[::-1] + examples[:50]).to_frame(spread).write.parquet(
        target
    )
    loaded_model = FactorizationMachine.from_frame(spread.read.parquet(target))
    assert np.array_equal(loaded_model.used, model.used) and np.allclose(
        loaded_model.parameters, model.parameters
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    filler = "and " * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (4, "one"),
        (20, f"grotty {filler} Martians"),
        (21, f"grotty {filler} coffee"),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[20] > 0.5 > scores[21]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [
        ([], False),
        ([(0, 0), (4, None), (None, 1)], False),
        ([(0, 1), (4, 1), (4, 0), (5, 1)], True),
    ],
)
def test_fits_model_with_few_or_no_labels(spark, labels, is_toxic):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, labels))
    )
    assert {row.score >= 0.5 for row in scores_df.collect()} == {is_toxic}


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {row.doc_id: row.toxic for row in read_stored_rows(sample_dir, "labels")}
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0}
    flipped_labels = pa.table(
        {
            "doc_id": list(labels),
            "toxic": [
                label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
            ],
        }
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    result_df = toxicity_scores(spark, str(tmp_path))
    rows = [row for row in result_df.collect() if row.held_out and row.doc_id in labels]
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert {row.doc_id for row in rows} == held_out_ids
    assert sum(row.predicted != labels[row.doc_id] for row in rows) <= 0.5 * sum(
        labels[doc_id] for doc_id in held_out_ids
    )
