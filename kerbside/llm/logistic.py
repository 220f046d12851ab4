"""Logistic regression for training sets of bounded size."""

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise the logistic loss plus ``ridge / 2`` times their squared distance from ``prior``.

    ``targets`` are probabilities and ``counts`` are per-row sample weights. The loss is strictly convex and is
    minimised by Newton's method with a backtracking line search.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"logistic regression did not settle in {_MAX_STEPS} steps")


def fit_hashed_logistic(
    hashes: np.ndarray,
    buckets: int,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float,
    intercept: float,
) -> np.ndarray:
    """Fit one weight per column and hash bucket, like ``fit_logistic`` but with a fixed ``intercept``.

    Each row has exactly one bucket per column, so a clipped Newton step can update all of a column's weights at once.
    """
    weights = np.zeros((hashes.shape[1], buckets))
    log_odds = np.full(len(hashes), intercept)
    for _ in range(_MAX_STEPS):
        for column_weights, column in zip(weights, hashes.T):
            predicted = sigmoid(log_odds)
            gradient = (
                np.bincount(column, counts * (predicted - targets), buckets)
                + ridge * column_weights
            )
            step = (
                gradient
                / (
                    np.bincount(column, counts * predicted * (1 - predicted), buckets)
                    + ridge
                )
            ).clip(-1, 1)
            column_weights -= step
            log_odds -= step[column]
    return weights
