"""Gradient descent for the small convex models in this package."""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray], dim: int, n_steps: int
) -> np.ndarray:
    """Minimise an objective with Rprop (Riedmiller and Braun, 1993), starting from zero weights.

    Each weight has its own step size, so rare and frequent features are learned equally fast.
    """
    weights = np.zeros(dim)
    prev_signs = np.zeros(dim)
    step_sizes = np.full(dim, 0.5)
    for _ in range(n_steps):
        signs = np.sign(gradient(weights))
        sign_product = signs * prev_signs
        step_sizes *= np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0)
        prev_signs = np.where(sign_product < 0, 0.0, signs)
        weights -= step_sizes * prev_signs
    return weights


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression to targets in [0, 1], using ``counts`` as sample weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            counts * (sigmoid(features @ weights) - targets)
        ) @ features + l2_penalty * weights

    return minimise(gradient, features.shape[1], n_steps=400)
