"""Probability calibration of classifier margins (Platt scaling)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Sigmoid:
    """The logistic function ``1 / (1 + exp(-slope * margin - intercept))``."""

    slope: float
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.slope * margins - self.intercept))

    def fitted(
        self, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Sigmoid":
        """Fit a new sigmoid to 0/1 labels, using the current parameters as a weak prior.

        The prior keeps the parameters finite for separable data and leaves them unchanged for empty input.
        """
        features = np.column_stack([self.slope * margins, np.ones(len(margins))])
        prior = np.array([1.0, self.intercept])
        precision = np.diag([1.0, 0.25])

        def loss(candidate: np.ndarray) -> float:
            log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ candidate))
            return (
                weights @ log_loss
                + (candidate - prior) @ precision @ (candidate - prior) / 2
            )

        params = prior
        for _ in range(_NEWTON_STEPS):
            probs = Sigmoid(1.0)(features @ params)
            gradient = features.T @ (weights * (probs - labels)) + precision @ (
                params - prior
            )
            step = np.linalg.solve(
                (features.T * weights * probs * (1 - probs)) @ features + precision,
                gradient,
            )
            while np.abs(step).max() > 1e-9 and loss(params - step) > loss(params):
                step /= 2
            if np.abs(step).max() <= 1e-9:
                break
            params = params - step
        return Sigmoid(float(self.slope * params[0]), float(params[1]))

    def calibrated(self, sample_df: DataFrame, class_counts: np.ndarray) -> "Sigmoid":
        """Fit to the ``margin`` and ``label`` of a bounded sample, reweighted to the true class distribution."""
        sample_table = sample_df.select("margin", "label").toArrow().sort_by("margin")
        margins, labels = (column.to_numpy() for column in sample_table.columns)
        class_priors = class_counts / max(class_counts.sum(), 1)
        sample_counts = np.bincount(labels, minlength=2)
        return self.fitted(
            margins, labels, len(labels) * class_priors[labels] / sample_counts[labels]
        )
