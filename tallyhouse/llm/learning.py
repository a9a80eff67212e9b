"""Linear classifiers and bounded sampling of their training data."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps margins (positive for correct predictions) to the loss and its first two derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Keeps the intercept finite when all labels are the same, and 0 when the training set is empty.
_INTERCEPT_PENALTY = 1e-3
_TOLERANCE = 1e-7


def bounded_sample(df: DataFrame, limit: int, *key_cols: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_cols``, prefiltering to limit data transfer."""
    sample_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 1)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash <= fraction * 2.0**63).orderBy(sample_hash).limit(limit)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first two derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _weighted_gram_matrix(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the rows' outer products, in batches to avoid a full copy."""
    gram = np.zeros((rows.shape[1],) * 2)
    active_indices = np.flatnonzero(weights > _TOLERANCE)
    for batch in np.array_split(active_indices, len(active_indices) // 2048 + 1):
        scaled = rows[batch] * np.sqrt(weights[batch, None])
        gram += scaled.T @ scaled
    return gram


@dataclass(frozen=True)
class Linear:
    """Linear binary classifier that scores feature rows. A positive margin predicts true."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        loss: Loss = logistic,
        penalty: float = 1.0,
    ) -> "Linear":
        """Minimize the total loss plus an L2 penalty, taking damped Newton steps until convergence."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        design_matrix *= np.where(labels, 1.0, -1.0)[:, None]
        ridge = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

        def cost(weights: np.ndarray) -> float:
            return loss(design_matrix @ weights)[0].sum() + ridge @ weights**2 / 2

        weights = np.zeros(len(ridge))
        while True:
            _, slope, curvature = loss(design_matrix @ weights)
            gradient = slope @ design_matrix + ridge * weights
            step = np.linalg.solve(
                _weighted_gram_matrix(design_matrix, curvature) + np.diag(ridge),
                gradient,
            )
            previous_cost = cost(weights)
            while cost(weights - step) > previous_cost - 1e-4 * gradient @ step:
                step /= 2
            weights = weights - step
            if not gradient @ step > _TOLERANCE * (1 + previous_cost):
                return cls(weights[:-1], float(weights[-1]))
