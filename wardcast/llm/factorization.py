"""A second-order factorisation machine for sparse rows (Rendle, 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardcast.llm.arrays import Ragged, concat_ranges


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: ``features`` holds each row's feature indices and ``amounts`` their values."""

    features: Ragged
    amounts: np.ndarray

    @classmethod
    def side_by_side(cls, *blocks: "SparseRows") -> "SparseRows":
        order = np.argsort(
            np.concatenate([block.features.rows for block in blocks]), kind="stable"
        )
        feature_indices = np.concatenate([block.features.values for block in blocks])[
            order
        ]
        feature_values = np.concatenate([block.amounts for block in blocks])[order]
        return cls(
            Ragged.of_lengths(
                feature_indices, sum(block.features.lengths for block in blocks)
            ),
            feature_values,
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.features.lengths[rows]
        indices = concat_ranges(self.features.offsets[rows], lengths)
        return SparseRows(
            Ragged.of_lengths(self.features.values[indices], lengths),
            self.amounts[indices],
        )


@dataclass
class FactorizationMachine:
    """A binary classifier with linear weights in row 0 of ``weights`` and latent factors in the remaining rows.

    The interaction weight of two features is the dot product of their factors. For each factor, the sum over all pairs
    equals (square of the sum - sum of the squares) / 2, so scoring a row is linear in its number of features.
    """

    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int = 4,
        steps: int = 600,
        batch_size: int = 64,
        learning_rate: float = 0.05,
    ) -> "FactorizationMachine":
        """Minimise logistic loss with AdaGrad, using a fixed seed. ``penalties`` holds each feature's L2 penalty."""
        rng = np.random.default_rng(0)
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            np.zeros((rank + 1, len(penalties))),
        )
        if not len(labels):
            return model
        seen_features = np.unique(rows.features.values)
        model.weights[1:, seen_features] = rng.normal(
            0, 0.01, (rank, len(seen_features))
        )
        # Initialise the accumulator above zero so that rare features do not take a full-size step.
        squared_gradient_sum = np.ones(model.weights.shape)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            gradient = (
                model.gradient(rows.take(batch_indices), labels[batch_indices])
                + batch_size * penalties * model.weights
            )
            squared_gradient_sum += gradient**2
            model.weights -= learning_rate * gradient / np.sqrt(squared_gradient_sum)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed logistic loss with respect to ``weights``."""
        probabilities, factor_terms, factor_sums = self._forward(rows)
        features = rows.features
        error = (probabilities - labels)[features.rows] * rows.amounts
        partials = [
            error,
            *(
                error * (total[features.rows] - term)
                for term, total in zip(factor_terms, factor_sums, strict=True)
            ),
        ]
        return np.stack(
            [
                np.bincount(features.values, partial, self.weights.shape[1])
                for partial in partials
            ]
        )

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        products = self.weights.take(rows.features.values, axis=1) * rows.amounts
        linear, *factor_sums = map(rows.features.reduce, products)
        interactions = (
            np.square(factor_sums).sum(axis=0)
            - rows.features.reduce(np.square(products[1:]).sum(axis=0))
        ) / 2
        return (
            np.exp(-np.logaddexp(0, -(self.bias + linear + interactions))),
            products[1:],
            factor_sums,
        )
