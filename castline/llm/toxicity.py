"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a short latent vector, and each pair of terms in a text adds the dot product of their vectors
to the score. This captures interactions that a linear model cannot, such as an insult and a group name that are toxic
together but not individually.

Feature hashing maps every term to a slot in a fixed-size table, so no term is out of vocabulary. Spark converts a
bounded sample of the labelled texts into sparse feature rows, the model is fitted to them (see `factorization`), and
texts are then scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import SEED
from castline.functions.draws import RandomSampler
from castline.llm.expressions import sanitize_texts
from castline.llm.factorization import OptimizerConfig, sigmoid, descend, compute_logits
from castline.llm.ragged import (
    RaggedArray,
    hash_strings,
    split_words,
    split_text_batches,
)
from castline.sources.scratch import Workspace

# Lengths of the word prefixes used as additional terms, so that different forms of a word share parameters.
STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and limits on the training sample."""

    slots: int = 2**20
    most_examples: int = 50_000

    example_bytes: int = 2**27
    """Memory budget for the sample, at four bytes per distinct term per example. Longer texts mean fewer examples."""

    descent: OptimizerConfig = OptimizerConfig()
    seed: int = SEED


def hash_terms(texts: pa.Array, num_slots: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the word indices per text and a lookup table of hash slots for each lowercased word and its stems."""
    word_indices, vocabulary = split_words(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " ")
    )
    vocabulary = pc.utf8_lower(vocabulary)
    stem_hashes = [
        ~hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length))
        for length in STEM_LENGTHS
    ]
    return word_indices, (
        np.column_stack([hash_strings(vocabulary), *stem_hashes]) % np.uint64(num_slots)
    ).astype(np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """A sparse model with a `bias` and `slots` hash slots. Only `used` slots store `parameters`; the rest are zero."""

    slots: int
    bias: float
    used: np.ndarray
    parameters: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        word_indices, slots = hash_terms(texts, self.slots)
        param_indices = pd.Index(self.used).get_indexer(slots.ravel()).astype(np.int32)
        word_features = RaggedArray(
            param_indices, np.full(len(slots), slots.shape[1])
        ).where(param_indices >= 0)
        return sigmoid(
            compute_logits(
                word_indices.expanded(word_features).sorted_sets(),
                self.bias,
                self.parameters,
            )[0]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be saved as a table."""
        row = (self.slots, self.bias, self.used.tolist(), self.parameters.T.tolist())
        return spark.createDataFrame(
            [row],
            "slots int, bias double, used array<int>, parameters array<array<double>>",
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> FactorizationMachine:
        num_slots, bias, used_slots, parameters = model_df.first()
        return cls(
            num_slots,
            bias,
            np.array(used_slots, np.int64),
            np.array(parameters, float).T,
        )


def _collect_training_rows(
    examples: DataFrame, config: TrainingConfig
) -> tuple[RaggedArray, np.ndarray]:
    """Collect `terms` and labels in ascending order of the sampling key `lot`, up to the row and memory limits."""
    sizes = (
        examples.select("lot", "size")
        .orderBy("lot")
        .limit(config.most_examples)
        .toArrow()
        .sort_by("lot")
    )
    sample_keys = sizes["lot"].to_numpy()[
        4 * np.cumsum(sizes["size"].to_numpy()) <= config.example_bytes
    ]
    if not len(sample_keys):
        return RaggedArray.of_lists([]), np.empty(0)
    sample = (
        examples.filter(F.col("lot") <= int(sample_keys[-1])).orderBy("lot").toArrow()
    )
    return (
        RaggedArray(
            pc.list_flatten(sample["terms"]).to_numpy(), sample["size"].to_numpy()
        ),
        sample["toxic"].to_numpy(),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit the model to `text` from `docs` and `toxic` (0 or 1) from `labels`, joined on `doc_id`.

    Whole texts are sampled by hash, up to the limits in `config`. Null IDs and labels are ignored, IDs with conflicting
    labels are treated as toxic, and rows are deduplicated. With no examples, the model scores every text 0.25; with a
    single class, it always predicts that class. Training is deterministic for the same input rows.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            word_indices, slots = hash_terms(batch["text"], config.slots)
            terms = RaggedArray(
                slots[word_indices.values].ravel(),
                word_indices.lengths * slots.shape[1],
            ).sorted_sets()
            passthrough_cols = {name: batch[name] for name in ("lot", "toxic")}
            yield pa.record_batch(
                passthrough_cols | {"size": terms.lengths, "terms": terms.to_arrow()}
            )

    sampler = RandomSampler(config.seed).within("toxicity")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    sampled_labels = doc_labels.orderBy(
        sampler.per("doc_id").bits("sample"), "doc_id"
    ).limit(config.most_examples)
    texts = (
        sanitize_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("lot", sampler.per("doc_id", "text").bits("order"))
    )
    examples = texts.mapInArrow(
        extract_features, "lot bigint, toxic boolean, size bigint, terms array<int>"
    )
    with Workspace() as workspace:
        features, is_toxic = _collect_training_rows(
            workspace.table(examples.dropDuplicates(["lot"])), config
        )
    if not len(features):
        return FactorizationMachine(
            config.slots, -float(np.log(3)), np.empty(0, np.int64), np.empty((0, 1))
        )
    fitted_params = descend(
        features, is_toxic, config.descent, np.random.default_rng(config.seed)
    )
    return FactorizationMachine(config.slots, *fitted_params)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row, including duplicates and null IDs.

    The score depends only on `text`, which is never truncated. Null or empty texts are scored from the bias alone.
    Empty input produces an empty result.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return sanitize_texts(docs).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )
