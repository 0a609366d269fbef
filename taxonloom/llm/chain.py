"""Exact forward-backward inference for binary linear-chain conditional random fields (CRFs).

A tag sequence's score is the sum of the ``emission_scores`` of the tokens tagged 1, plus
``transition_score`` for each adjacent pair tagged 1. With two tags, a message is a single odds
ratio, and each token updates it by a linear fractional transformation x -> (ax + b) / (cx + d).
These compose like matrices, so a parallel prefix scan processes all texts in a batch in a
logarithmic number of array operations, however long any one text is.
"""

import numpy as np

_MAX_LOG_ODDS = 40.0


def compute_marginals(
    emission_scores: np.ndarray, transition_score: float, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(tag[t] = 1) and P(tag[t - 1] = tag[t] = 1) for each token t.

    ``has_prev`` is false for the first token of every text.
    """
    odds = np.exp(np.clip(emission_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(has_prev, np.exp(transition_score), 1.0)
    ones = np.ones(len(odds))
    alpha = _solve_recurrence(odds * transitions, odds, ones, ones)
    beta = _solve_recurrence(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones, ones
    )[::-1]
    unary = alpha * beta / odds
    prev_alpha = np.roll(alpha, 1)
    pairwise = prev_alpha * beta * transitions
    return unary / (1 + unary), has_prev * pairwise / (1 + prev_alpha + beta + pairwise)


def _solve_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Solve x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + d[t]), with an initial value of 0."""
    if len(a) < 2:
        return b / d
    a0, b0, c0, d0 = (m[:-1:2] for m in (a, b, c, d))
    a1, b1, c1, d1 = (m[1::2] for m in (a, b, c, d))
    scale = 1 / (c1 * b0 + d1 * d0)
    composed = (a1 * a0 + b1 * c0, a1 * b0 + b1 * d0, c1 * a0 + d1 * c0)
    x = np.zeros(len(a) + 1)
    x[2::2] = _solve_recurrence(*(m * scale for m in composed), np.ones(len(scale)))
    x[1::2] = (a[::2] * x[:-1:2] + b[::2]) / (c[::2] * x[:-1:2] + d[::2])
    return x[1:]
