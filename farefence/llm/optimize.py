"""Numerical helpers for fitting linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 300,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Minimize a smooth objective using L-BFGS with backtracking line search.

    ``objective`` must return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_newton_step(gradient, history)
        next_value, next_gradient = objective(x + step)
        while not next_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return x
            next_value, next_gradient = objective(x + step)
        if value - next_value <= tolerance * abs(value):
            return x + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
