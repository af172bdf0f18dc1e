"""Calibrate raw scores to probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 100


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling model. The positive-class probability is `sigmoid(slope * score + intercept)`."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Calibration":
        """Fit on held-out scores, given the positive and negative example counts for each score.

        Label smoothing keeps the coefficients finite even if the classes are separable or one is missing.
        With no examples, the model always predicts 0.5.
        """
        weights = positives + negatives
        if not weights.sum():
            return cls()
        targets = positives * (positives.sum() + 1) / (
            positives.sum() + 2
        ) + negatives / (negatives.sum() + 2)
        mean, std = scores.mean(), scores.std() or 1.0
        design = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
        coef = np.zeros(2)
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design @ coef)
            hessian = design.T @ (
                design * (weights * probs * (1 - probs))[:, None]
            ) + _L2_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, design.T @ (targets - weights * probs) - _L2_PENALTY * coef
            )
            coef += step / max(1.0, np.abs(step).max())
        return cls(float(coef[0] / std), float(coef[1] - coef[0] * mean / std))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for an array of scores."""
        return sigmoid(self.slope * scores + self.intercept)

    def sql(self, score: str) -> str:
        """Return SQL for the calibrated probability of a score."""
        return (
            f"0.5D + 0.5D * tanh(({self.slope}D * ({score}) + {self.intercept}D) / 2)"
        )
