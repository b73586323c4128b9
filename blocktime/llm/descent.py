"""Gradient descent for small linear models with bounded training set sizes."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    steps: int = 600,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, clipping parameters at ``lower_bound``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / steps) * direction, lower_bound
        )
    return params
