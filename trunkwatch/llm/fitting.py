"""Gradient descent utilities for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero with linear learning rate decay and return the final weights.

    The gradient is summed over examples. Adam's epsilon is set to the scale of one example's gradient, so
    weights supported by few examples update more slowly than weights supported by many.
    """
    weights, first_moment, second_moment = (
        np.zeros(shape, np.float32) for _ in range(3)
    )
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights


def sum_by_index(index: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """Sum each of ``columns`` grouped by ``index``, returning a ``size``-row matrix with group i in row i."""
    return np.stack([np.bincount(index, column, size) for column in columns], 1)
