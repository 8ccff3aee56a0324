"""Logistic regression on a sparse feature matrix that fits in memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def sigmoid(logits):
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise log loss plus the L2 term ``penalty * ||weights||^2 / 2``.

    The feature matrix is in coordinate format: each listed (row, column) holds ``scales[column]``, and all
    other entries are zero.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = (
            np.bincount(row_indices, (weights * scales)[col_indices], len(labels))
            + bias
        )
        errors = sigmoid(logits) - labels
        loss = (
            np.sum(np.logaddexp(0.0, logits) - labels * logits)
            + penalty * weights @ weights / 2
        )
        weight_gradient = (
            np.bincount(col_indices, errors[row_indices], len(scales)) * scales
            + penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    solution = _minimise_lbfgs(objective, np.zeros(len(scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        loss_decrease = loss - trial[0]
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if loss_decrease <= _TOLERANCE * max(loss, 1.0) or step @ gradient_delta <= 0:
            break
        history.append((step, gradient_delta))
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
