"""A factorisation machine for binary classification of sparse rows (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. The interaction between two
features is the dot product of their vectors. The sum over all pairs equals half the difference
between the square of the sum and the sum of the squares, so scoring a row takes time linear in its
number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stashlens.llm.training import sigmoid

_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.2


class SparseRow(NamedTuple):
    """Unique feature indices and their values. A row must have at least one feature."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` row per feature: its linear weight, then its latent factors.

    The bias is represented as the weight of a feature present in every input row.
    """

    parameters: np.ndarray

    def logit(self, row: SparseRow) -> float:
        terms = self.parameters[row.features] * row.values[:, None].astype(np.float64)
        sums = terms.sum(axis=0)
        return float(
            sums[0] + (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum()) / 2
        )

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        features: int,
        rank: int,
        epochs: int,
    ) -> FactorisationMachine:
        """Minimise weighted log loss with AdaGrad. Training is deterministic."""
        rng = np.random.RandomState(0)
        model = cls(rng.normal(0, 0.02, (features, 1 + rank)).astype(np.float32))
        # A non-zero initial accumulator keeps rare features from taking full-size steps.
        squared_grad_sums = np.ones_like(model.parameters)
        num_batches = -(-len(rows) // _BATCH_SIZE)
        for _ in range(max(epochs, _MIN_STEPS // num_batches) if rows else 0):
            for batch in np.array_split(rng.permutation(len(rows)), num_batches):
                batch_rows = [rows[n] for n in batch]
                feature_ids, grad = model.gradient(
                    batch_rows, labels[batch], sample_weights[batch]
                )
                squared_grad_sums[feature_ids] += np.square(grad)
                model.parameters[feature_ids] -= (
                    _LEARNING_RATE * grad / np.sqrt(squared_grad_sums[feature_ids])
                )
        return model

    def gradient(
        self, rows: Sequence[SparseRow], labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices in ``rows`` and the log loss gradient for their parameters."""
        features, values = map(np.concatenate, zip(*rows, strict=True))
        lengths = np.array([len(row.features) for row in rows])
        terms = self.parameters[features] * values[:, None]
        sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
        logits = np.array([self.logit(row) for row in rows])
        errors = (sample_weights * (sigmoid(logits) - labels)).astype(terms.dtype)
        grads = np.repeat(sums, lengths, axis=0) - terms
        grads[:, 0] = 1
        grads *= (np.repeat(errors, lengths) * values)[:, None]
        feature_ids, inverse = np.unique(features, return_inverse=True)
        return feature_ids, np.stack(
            [np.bincount(inverse, column) for column in grads.T], axis=1
        )
