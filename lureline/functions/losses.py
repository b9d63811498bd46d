"""Loss functions for model training, evaluated on an array of margins that share one label."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LogisticLoss:
    """Cross-entropy against a target probability. Both fields are indexed by label."""

    weights: tuple[float, float] = (1.0, 1.0)
    targets: tuple[float, float] = (0.0, 1.0)

    def __call__(
        self, margins: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row loss and its first and second derivatives with respect to the margin."""
        weight = self.weights[label]
        target = self.targets[label]
        # Use the less likely class's probability so tiny losses stay precise when the classes are well separated.
        odds = np.exp(-np.abs(margins))
        min_prob = odds / (1 + odds)
        error = (margins > 0) - target
        losses = np.log1p(odds) + error * margins
        gradients = error + np.where(margins > 0, -min_prob, min_prob)
        return weight * losses, weight * gradients, weight * min_prob * (1 - min_prob)


@dataclass(frozen=True)
class SquaredHingeLoss:
    """Squared hinge loss, ``max(1 - y * margin, 0) ** 2`` for ``y`` in {-1, 1}. Weights are indexed by label."""

    weights: tuple[float, float]

    def __call__(
        self, margins: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row loss and its first and second derivatives with respect to the margin."""
        weight, sign = self.weights[label], 2 * label - 1
        slack = np.maximum(1 - sign * margins, 0)
        return weight * slack**2, -2 * weight * sign * slack, 2 * weight * (slack > 0)
