"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from skytally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_BATCH_ROWS = 128
_LEARNING_RATE = 1.0
_FACTOR_INIT_SCALE = 0.2
# Regularization strengths for the bias, weights and factors. They are relative to the summed loss, not the mean, so
# that a larger training set can support more features.
_PENALTIES = (0.0, 0.3, 0.8)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix, stored as row ``lengths`` and concatenated ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.columns[entry_indices].astype(np.intp),
            self.values[entry_indices],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            lengths_to_parent_indices(self.lengths), entry_values, len(self.lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear model plus pairwise interactions, each weighted by the dot product of two ``factors`` columns."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and, per factor and entry, the sum of the scaled factors of the row's other entries."""
        scaled_factors = self.factors.take(rows.columns, axis=1) * rows.values
        other_sums = (
            np.repeat(
                [rows.row_sums(factor) for factor in scaled_factors],
                rows.lengths,
                axis=1,
            )
            - scaled_factors
        )
        contributions = (
            self.weights[rows.columns] * rows.values
            + (scaled_factors * other_sums).sum(axis=0) / 2
        )
        return self.bias + rows.row_sums(contributions), other_sums

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        logits, other_sums = self._forward(rows)
        errors = (logistic(logits) - labels) / len(labels)
        entry_grads = np.repeat(errors, rows.lengths) * rows.values
        grads = np.array(
            [
                np.bincount(rows.columns, entry_grads * scale, len(self.weights))
                for scale in (1, *other_sums)
            ]
        )
        return [errors.sum(keepdims=True), grads[0], grads[1:]]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise log loss with mini-batch AdaGrad, shrinking each feature's weight and factors towards zero.

        The factors are initialized after a third of the steps, so that interactions fit only what the linear terms
        cannot. Unless both classes are present, the model predicts the smoothed class prior.
        """
        rng = np.random.default_rng(seed)
        n_positive = labels.sum()
        bias = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        model = cls(bias, np.zeros(n_features), np.zeros((rank, n_features)))
        if n_positive in (0, len(labels)):
            return model
        parameters = np.atleast_2d(model.bias, model.weights, model.factors)
        penalties = np.array(_PENALTIES) / len(labels)
        accumulators = [np.full(param.shape[1], 1e-2) for param in parameters]
        for step in range(steps):
            if step == steps // 3:
                model.factors[:] = rng.normal(
                    0, _FACTOR_INIT_SCALE, model.factors.shape
                )
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            gradients = np.atleast_2d(*model.gradients(rows.take(batch), labels[batch]))
            for param, gradient, accumulator, penalty in zip(
                parameters, gradients, accumulators, penalties, strict=True
            ):
                accumulator += np.square(gradient).sum(axis=0)
                learning_rates = _LEARNING_RATE / np.sqrt(accumulator)
                param -= learning_rates * gradient
                param *= np.maximum(
                    0,
                    1
                    - learning_rates
                    * penalty
                    / (np.linalg.norm(param, axis=0) + 1e-12),
                )
        return model
