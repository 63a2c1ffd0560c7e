"""Train a factorization machine on sparse rows (Rendle, "Factorization machines", 2010).

Each row is the set of hashed feature indices for a text's terms. Every feature has a row in `parameters`: its linear
weight followed by its latent factors. A step updates only the features in its batch, regardless of the table size.

Training uses dual averaging (Xiao, "Dual averaging methods for regularized stochastic learning and online
optimization", 2010). A feature's parameters stay at zero until its cumulative gradient exceeds the noise expected at
its document frequency. A rare insult can thus be learned from a few texts without overfitting on a million harmless
words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pandas as pd

from castline.llm.ragged import RaggedArray

# All-zero factors have zero gradient. Small random perturbations, which decay during training, break the symmetry.
_NUDGE, _NUDGES = 0.02, 4_099


@dataclass(frozen=True)
class OptimizerConfig:
    """Training hyperparameters. Penalties are measured in standard deviations of the gradient noise."""

    factors: int = 8
    batch_rows: int = 64
    passes: tuple[int, int] = (3, 30)
    terms_visited: int = 2**24
    """Target number of terms to process. Determines the epoch count, within the bounds of `passes`."""

    weight_rate: float = 0.5
    factor_rate: float = 0.05
    weight_penalty: float = 1.0
    factor_penalty: float = 2.0

    least_error: float = 0.5
    """Extra weight threshold, as a fraction of one text's error. Terms seen in only one text rarely exceed it."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_logits(
    rows: RaggedArray, bias: float, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit, including all pairwise interactions, and its factor sums. Runs in linear time."""
    unary_terms = (
        parameters[:, 0]
        - np.einsum("ij,ij->i", parameters[:, 1:], parameters[:, 1:]) / 2
    )
    rows = rows.where(parameters.any(axis=1)[rows.values])
    row_ids = rows.rows
    columns = (unary_terms, *parameters.T[1:])
    sums = np.column_stack(
        [np.bincount(row_ids, column[rows.values], len(rows)) for column in columns]
    )
    return bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2, sums[:, 1:]


@dataclass(frozen=True)
class Gradients:
    """Logistic loss gradients for a batch. The bias gradient is the sum of `errors`."""

    errors: np.ndarray
    parameters: np.ndarray

    squares: np.ndarray
    """Per-feature sums of squared row contributions to the weight gradient and to the factor gradients."""

    @classmethod
    def at(
        cls, rows: RaggedArray, labels: np.ndarray, bias: float, parameters: np.ndarray
    ) -> Gradients:
        logits, factor_sums = compute_logits(rows, bias, parameters)
        errors = sigmoid(logits) - labels
        factor_terms = errors[:, None] * factor_sums

        def sum_by_feature(*columns: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(
                    rows.values, np.repeat(column, rows.lengths), len(parameters)
                )
                for column in columns
            ]
            return np.array(sums, parameters.dtype).T

        gradients = sum_by_feature(errors, *factor_terms.T)
        gradients[:, 1:] -= gradients[:, :1] * parameters[:, 1:]
        return cls(
            errors, gradients, sum_by_feature(errors**2, (factor_terms**2).sum(axis=1))
        )


class _DualAveragingState:
    """Cumulative gradients per feature, from which the parameters are computed on demand."""

    def __init__(
        self,
        doc_freqs: np.ndarray,
        epochs: int,
        descent: OptimizerConfig,
        rng: np.random.Generator,
    ):
        self._descent, self._all_passes = descent, epochs
        self._holder_roots = np.sqrt(doc_freqs, dtype=np.float32)
        self._sums = np.zeros((len(doc_freqs), 1 + descent.factors), np.float32)
        self._squares = np.zeros((len(doc_freqs), 2), np.float32)
        self._nudges = _NUDGE * rng.standard_normal(
            (_NUDGES, descent.factors), np.float32
        )
        self._passes = self._summed_error = 0.0

    def add(
        self, features: np.ndarray, gradients: Gradients, batch_fraction: float
    ) -> None:
        self._sums[features] += gradients.parameters
        self._squares[features] += gradients.squares
        self._passes += batch_fraction
        self._summed_error += batch_fraction * sqrt(np.mean(gradients.errors**2))

    def parameters(self, features: np.ndarray) -> np.ndarray:
        parameters = np.zeros((len(features), 1 + self._descent.factors), np.float32)
        parameters[:, 0] = self._weights(features)
        # Rarer features occur in too few texts for their gradient to exceed the factor penalty.
        is_frequent = self._holder_roots[features] > self._descent.factor_penalty
        parameters[is_frequent, 1:] = self._factors(features[is_frequent])
        return parameters

    def _weights(self, features: np.ndarray) -> np.ndarray:
        descent = self._descent
        grad_sum = self._sums[features, 0]
        # Noise grows with the square root of the texts seen in the first epoch, then linearly as they repeat.
        noise = (
            self._holder_roots[features]
            * self._summed_error
            / sqrt(min(self._passes, 1) or 1)
        )
        threshold = descent.weight_penalty * noise + descent.least_error * max(
            self._passes, 1
        )
        return (
            descent.weight_rate
            * (np.clip(grad_sum, -threshold, threshold) - grad_sum)
            / np.sqrt(self._squares[features, 0] + 1)
        )

    def _factors(self, features: np.ndarray) -> np.ndarray:
        descent = self._descent
        grad_sum = self._sums[features, 1:]
        progress = self._passes / self._all_passes
        squares = (
            np.einsum("ij,ij->i", grad_sum, grad_sum),
            self._squares[features, 1],
        )
        grad_norm, noise = (np.sqrt(square) + 1e-12 for square in squares)
        # Warm up the penalty from half strength so interacting terms can reinforce each other before it fully applies.
        penalty = (
            descent.factor_penalty * min(0.5 + progress, 1) * sqrt(max(self._passes, 1))
        )
        scale = -descent.factor_rate * np.maximum(1 / noise - penalty / grad_norm, 0)
        return (
            scale[:, None] * grad_sum
            + max(0.9 - progress, 0) * self._nudges[features % _NUDGES]
        )


def descend(
    rows: RaggedArray,
    labels: np.ndarray,
    descent: OptimizerConfig,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the model and return the bias, nonzero feature indices and their parameters. Requires at least one row."""
    doc_freqs = np.zeros(rows.values.max(initial=-1) + 1)
    num_batches = ceil(len(rows) / descent.batch_rows)
    np.add.at(doc_freqs, rows.values, 1.0)
    epochs = int(
        np.clip(descent.terms_visited // max(len(rows.values), 1), *descent.passes)
    )
    state = _DualAveragingState(doc_freqs, epochs, descent, rng)
    bias = log((labels.sum() + 1) / (len(rows) - labels.sum() + 1))
    bias_squares = 1.0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), num_batches):
            batch_rows = rows.take(batch)
            local_ids, features = pd.factorize(batch_rows.values)
            gradients = Gradients.at(
                RaggedArray(local_ids, batch_rows.lengths),
                labels[batch],
                bias,
                state.parameters(features),
            )
            state.add(features, gradients, len(batch) / len(rows))
            bias_squares += gradients.errors.sum() ** 2
            bias -= descent.weight_rate * gradients.errors.sum() / sqrt(bias_squares)
    features = np.flatnonzero(doc_freqs)
    parameters = state.parameters(features)
    is_nonzero = parameters.any(axis=1)
    return float(bias), features[is_nonzero], parameters[is_nonzero].astype(float)
