"""L-BFGS minimisation of a smooth convex objective, where each evaluation is a full pass over the data."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
# The fraction of the expected decrease that a step must achieve (Armijo condition), and the relative expected
# decrease below which the optimiser stops.
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-5


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient differences, using the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_evals: int,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS (Nocedal, 1980), starting from `x`, and return the best point found.

    `objective` returns a value and its gradient, and is called at most `max_evals` times.
    """
    value, gradient = objective(x)
    history = deque(maxlen=_HISTORY_SIZE)
    step = _search_direction(gradient, history)
    for _ in range(max_evals - 1):
        if (expected_decrease := -gradient @ step) <= _TOLERANCE * abs(value):
            break
        new_value, new_gradient = objective(x + step)
        if value - new_value < _SUFFICIENT_DECREASE * expected_decrease:
            step = step / 4
            continue
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        x = x + step
        value = new_value
        gradient = new_gradient
        step = _search_direction(gradient, history)
    return x
