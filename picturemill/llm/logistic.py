"""Logistic regression on a small table of counts."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights with the damped Newton method.

    Row ``i`` represents ``counts[i]`` samples, of which the fraction ``targets[i]`` are positive.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - loss(weights) <= 1e-12 * (1 + previous_loss):
            return weights
