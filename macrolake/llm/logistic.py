"""Logistic regression on hashed feature sets, fitted on bounded samples."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

FEATURE_SLOTS = 1 << 22
# A feature must occur in this many rows before it is tested for selection.
_MIN_ROWS = 3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class Linear:
    """A linear model of the log-odds over a small number of dense features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, ridge: float, centre: float = 0
    ) -> Self:
        """Fit a logistic regression by damped Newton steps, shrinking weights towards `centre`."""
        design = np.column_stack([inputs, np.ones(len(inputs))])
        prior = np.append(np.full(inputs.shape[1], centre), 0.0)

        def loss(coefs: np.ndarray) -> float:
            margins = np.where(labels, -1, 1) * (design @ coefs)
            return (
                np.logaddexp(0, margins).sum()
                + ridge / 2 * np.square(coefs - prior).sum()
            )

        coefs = prior
        for _ in range(50):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (probs - labels) + ridge * (coefs - prior)
            scaled = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + ridge * np.eye(len(coefs)), gradient
            )
            if gradient @ step < 1e-3:
                break
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step
        return cls(coefs[:-1], coefs[-1])

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.bias


class FeatureSets:
    """Sparse binary features, built from rows of distinct hash slots packed as uint32."""

    def __init__(self, packed: Sequence[bytes]):
        self.count = len(packed)
        self.slots = np.frombuffer(b"".join(packed), "<u4")
        self.rows = np.repeat(np.arange(self.count), [len(row) // 4 for row in packed])

    def indicators(self, selected_slots: np.ndarray) -> np.ndarray:
        """Return a row-by-slot indicator matrix for `selected_slots`, which must be sorted."""
        is_selected = np.zeros(FEATURE_SLOTS, bool)
        is_selected[selected_slots] = True
        matches = np.flatnonzero(is_selected.take(self.slots))
        matrix = np.zeros((self.count, len(selected_slots)), bool)
        matrix[
            self.rows[matches], np.searchsorted(selected_slots, self.slots[matches])
        ] = True
        return matrix

    def informative(self, labels: np.ndarray, limit: int) -> np.ndarray:
        """Select up to `limit` slots significantly associated with the labels, using a G-test."""
        row_counts = np.bincount(self.slots)
        tested = np.flatnonzero(row_counts >= _MIN_ROWS)
        pos_counts = np.bincount(
            self.slots[labels[self.rows]], minlength=len(row_counts)
        )[tested]
        row_counts = row_counts[tested]
        n_pos = labels.sum()

        def log_lik(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
            counts = successes, total - successes
            return sum(
                n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in counts
            )

        gain = log_lik(pos_counts, row_counts) + log_lik(
            n_pos - pos_counts, self.count - row_counts
        )
        gain -= log_lik(n_pos, self.count)
        best = np.argsort(-gain, kind="stable")[:limit]
        return np.sort(tested[best[gain[best] > np.log(max(len(tested), 2))]])


@dataclass(frozen=True)
class SetClassifier:
    """Logistic regression on selected features, calibrated by Platt scaling on held-out rows."""

    slots: np.ndarray
    model: Linear

    @classmethod
    def fit(
        cls,
        training: tuple[FeatureSets, np.ndarray],
        held_out: tuple[FeatureSets, np.ndarray],
        max_features: int,
    ) -> Self:
        (features, labels), (val_features, val_labels) = training, held_out
        slots = features.informative(labels, max_features)
        model = Linear.fit(features.indicators(slots), labels, ridge=0.3)
        scores = model.log_odds(val_features.indicators(slots))
        calibrator = Linear.fit(scores[:, None], val_labels, ridge=2, centre=1)
        slope = calibrator.weights[0]
        return cls(
            slots, Linear(slope * model.weights, slope * model.bias + calibrator.bias)
        )

    def log_odds(self, features: FeatureSets) -> np.ndarray:
        return self.model.log_odds(features.indicators(self.slots))
