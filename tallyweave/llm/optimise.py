"""L-BFGS optimiser for the small classifiers, which are trained on samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    ridge: float,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a convex loss plus a ridge penalty with L-BFGS, starting from zero weights.

    ``loss_fn`` returns the loss and its gradient.
    """

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss_fn(weights)
        return value + ridge * _dot(weights, weights) / 2, gradient + ridge * weights

    weights, history = np.zeros(n_weights), deque(maxlen=10)
    value, gradient = evaluate_objective(weights)
    for _ in range(max_iter):
        if np.abs(gradient).max(initial=0) < 1e-3:
            break
        direction = _descent_direction(gradient, history)
        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            new_value, new_gradient = evaluate_objective(weights + step)
            if new_value <= value + 1e-4 * _dot(step, gradient):
                break
        history.append((step, new_gradient - gradient))
        weights, value, gradient = weights + step, new_value, new_gradient
    return weights


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without ``a @ b``, whose threading costs more than it saves here."""
    return (a * b).sum()


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction
