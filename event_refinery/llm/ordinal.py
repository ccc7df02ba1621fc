"""Cumulative-link ordinal regression (proportional odds; McCullagh, 1980) on a sparse sample.

A single weight vector gives each row a latent score. Ordered thresholds divide that scale into grades: the
probability of a grade above ``k`` is the logistic function of the score minus threshold ``k``.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: parallel ``row``, ``column`` and ``value`` arrays."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def log_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of zero-based ``grades``, and its gradients w.r.t. scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    # Express the difference of two logistic values as a product to avoid catastrophic cancellation.
    gap = -np.expm1(lower - upper)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap)
    grad_lower = logistic(lower) + (1 - gap) / gap
    grad_upper = -logistic(-upper) - (1 - gap) / gap
    grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints)) + np.bincount(
        grades + 1, grad_upper, len(cutpoints)
    )
    return loss.sum(), -(grad_lower + grad_upper), grad_cutpoints[1:-1]


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, prior_stds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit MAP weights and thresholds, with normal priors on the weights whose standard deviations are ``prior_stds``.

    Every grade from 0 to the maximum must appear in ``grades``.
    """
    num_features = features.shape[1]
    features_t = features.transposed()
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / max(1, len(grades))
    if not len(cumulative_probs):
        return np.zeros(num_features), cumulative_probs

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterized as log increments, which keeps them ordered.
        return params[:num_features] * prior_stds, np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        loss, grad_scores, grad_thresholds = log_loss(
            features.times(weights), thresholds, grades
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        scaled_weights = params[:num_features]
        return loss + scaled_weights @ scaled_weights / 2, np.append(
            features_t.times(grad_scores) * prior_stds + scaled_weights, grad_increments
        )

    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    return unpack_params(
        minimize(
            objective,
            np.concatenate(
                [np.zeros(num_features), logits[:1], np.log(np.diff(logits))]
            ),
        )
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective``, which returns a value and its gradient, using L-BFGS starting from ``params``."""
    (value, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(1, np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= 1e-8 * max(1, abs(value)):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
            scale = step @ grad_delta / (grad_delta @ grad_delta)
    return params
