"""A factorization machine (Rendle, 2010) for binary classification on sparse rows.

Each feature has a weight and a short vector of latent factors. The log odds of a row are the sum of
a bias, its feature weights and the inner products of the factors of every feature pair. This models
pairwise interactions, even for features that never co-occurred in training. The terms of the inner
product alternate in sign (Blondel et al., 2016). Otherwise, the interaction between an insult and
an identity term could never exceed the average of the insult-insult and identity-identity ones.
"""

from typing import NamedTuple, Self

import numpy as np

from marketspark.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Initial standard deviation of factors, norm below which their penalty tapers off, and step scale.
_FIRST_FACTORS = 0.01
_SMALL_FACTORS = 0.1
_FACTOR_UNIT = 0.5
# Adam epsilon: gradients below this produce smaller updates than large gradients do.
_LEAKY_SLOPE = 0.1


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = expand_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.features[positions], self.values[positions]
        )


class TrainingConfig(NamedTuple):
    """Training hyperparameters. A ``rank`` of 0 disables interactions, giving a linear model.

    ``factor_penalty`` regularizes a feature's factors as a group, more strongly for frequent
    features, so that only interactions stronger than noise remain. ``dropout`` is the fraction of
    values zeroed at each step, which keeps predictions from relying on a single feature.
    """

    rank: int = 8
    steps: int = 500
    rows_per_step: int = 128
    learning_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 0.5
    dropout: float = 0.2
    seed: int = 0


class FactorizationMachine(NamedTuple):
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> Self:
        """Return the gradient of the summed logistic loss with respect to every parameter."""
        log_odds, row_indices, other_sums = self._forward(rows)
        errors = probability(log_odds) - labels
        entry_grads = errors[row_indices] * rows.values
        n_features = len(self.weights)
        weight_grads = np.bincount(rows.features, entry_grads, n_features)
        factor_grads = [
            np.bincount(rows.features, entry_grads * other_sum, n_features)
            for other_sum in other_sums
        ]
        return FactorizationMachine(
            errors.sum(keepdims=True),
            weight_grads,
            np.reshape(factor_grads, self.factors.shape),
        )

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Run the forward pass in linear time, pairing each feature with the sum of the others."""
        row_indices = offsets_to_row_indices(rows.offsets)
        n_rows = len(rows.offsets) - 1
        contributions = self.weights[rows.features] * rows.values
        other_sums = []
        for dim, factor in enumerate(self.factors):
            terms = factor[rows.features] * rows.values
            other_sums.append(
                (np.bincount(row_indices, terms, n_rows)[row_indices] - terms)
                * (-1) ** dim
            )
            contributions += terms * other_sums[-1] / 2
        return (
            self.bias + np.bincount(row_indices, contributions, n_rows),
            row_indices,
            other_sums,
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the regularized loss on random mini-batches with Adam (Kingma and Ba, 2015).

    ``prior_scales`` holds the expected magnitude of each feature's weight.
    """
    rng = np.random.default_rng(config.seed)
    n_rows = len(labels)
    bias = np.log([(labels.sum() + 1) / (n_rows - labels.sum() + 1)])
    factors = rng.normal(0, _FIRST_FACTORS, (config.rank, len(prior_scales)))
    model = FactorizationMachine(bias, np.zeros(len(prior_scales)), factors)
    optimizers = [
        _AdamOptimizer(values, scale)
        for values, scale in zip(model, (1.0, prior_scales, _FACTOR_UNIT))
    ]
    feature_norms = np.sqrt(
        np.bincount(rows.features, rows.values**2, len(prior_scales))
    )

    for step in range(config.steps if n_rows else 0):
        batch_indices = rng.choice(
            n_rows, min(n_rows, config.rows_per_step), replace=False
        )
        batch = rows.take(batch_indices)
        batch.values[rng.random(len(batch.values)) < config.dropout] = 0
        factor_norms = np.linalg.norm(model.factors, axis=0) + _SMALL_FACTORS
        penalties = (
            0,
            config.weight_penalty / prior_scales**2,
            config.factor_penalty * feature_norms / factor_norms,
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for optimizer, grad, penalty in zip(
            optimizers, model.gradient(batch, labels[batch_indices]), penalties
        ):
            optimizer.descend(
                grad * (n_rows / len(batch_indices)) + penalty * optimizer.values,
                learning_rate,
            )
    return model


class _AdamOptimizer:
    """Updates ``values`` in place by about ``learning_rate * scale``, however large the gradient."""

    def __init__(self, values: np.ndarray, scale: float | np.ndarray):
        self.values, self._unit = values, scale
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, grad: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (grad * self._unit - self._mean) / min(self._steps, 10)
        self._square += ((grad * self._unit) ** 2 - self._square) / min(
            self._steps, 100
        )
        self.values -= (
            learning_rate
            * self._unit
            * self._mean
            / (np.sqrt(self._square) + _LEAKY_SLOPE)
        )
