"""The small dense steps of linear regression, which run inside tasks.

A factor is the triangle R of a QR decomposition of examples whose last column is the target. It
has at most one row per column, yet gives any weights the same squared error as all the examples
do. Stacking factors and decomposing again merges them. Unlike sums of products, this does not
square the condition number, which matters because most price features are nearly collinear.
"""

from __future__ import annotations

import numpy as np

CONVERGED = "converged"
DIVERGED = "diverged"
LIMIT = "limit"

# Directions this much weaker than the strongest are rounding noise and not information.
_RANK_CUTOFF = 1e-12


def compute_factor(rows: np.ndarray) -> np.ndarray:
    """The factor of examples, or of stacked factors."""
    return np.linalg.qr(rows, mode="r")


def solve_ridge(factor: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Weights with the least squared error plus `penalty` times their squared length.

    Examples that overflowed give NaN weights, so that one symbol cannot fail the others' task.
    """
    n_features = factor.shape[1] - 1
    stacked = np.vstack([factor, np.sqrt(penalty) * np.eye(n_features, n_features + 1)])
    if not np.isfinite(stacked).all():
        return np.full(n_features, np.nan)
    features, target = stacked[:, :-1], stacked[:, -1]
    scale = np.abs(features).max(axis=0)
    scale[scale == 0] = 1
    return np.linalg.lstsq(features / scale, target, rcond=_RANK_CUTOFF)[0] / scale


def rmse(factor: np.ndarray, n_examples: int, weights: np.ndarray) -> float:
    """The root mean squared error of weights on the examples behind a factor."""
    return float(
        np.linalg.norm(factor[:, :-1] @ weights - factor[:, -1]) / np.sqrt(n_examples)
    )


def run_gradient_descent(
    factor: np.ndarray,
    n_examples: int,
    step: float,
    tolerance: float,
    max_length: float,
    max_iterations: int,
) -> tuple[str, int, np.ndarray | None]:
    """Full-batch gradient descent from zero: its status, iteration count and weights."""
    moments = factor[:, :-1].T @ factor / n_examples
    curvature, pull = moments[:, :-1], moments[:, -1]
    weights = np.zeros(len(pull))
    for iteration in range(1, max_iterations + 1):
        move = step / np.sqrt(iteration) * (curvature @ weights - pull)
        weights = weights - move
        length = np.linalg.norm(weights)
        if not length <= max_length:
            return DIVERGED, iteration, None
        if iteration > 1 and np.linalg.norm(move) < tolerance * max(length, 1):
            return CONVERGED, iteration, weights
    return LIMIT, max_iterations, weights
