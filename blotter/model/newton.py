"""Newton's method for low-dimensional logistic losses, where it needs far fewer passes than gradient descent."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from blotter.model.network import sigmoid

# Convergence is quadratic, so after a step this small the remaining error is near machine precision.
_STEP_TOLERANCE = 1e-6
_MAX_EVALUATIONS = 500
# Relative tolerance for floating-point error caused by summation order.
_LOSS_TOLERANCE = 1e-12


class TaylorExpansion(NamedTuple):
    """The value, gradient and Hessian of a function at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def logistic_expansion(
    params: np.ndarray, design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> TaylorExpansion:
    """Compute the weighted sum of log losses for the logits `design @ params`, with its gradient and Hessian."""
    logits = design @ params
    scores = sigmoid(logits)
    weighted_design = design * np.sqrt(weights * scores * (1 - scores))[:, None]
    loss = weights @ np.logaddexp(0, np.where(labels == 1, -logits, logits))
    return TaylorExpansion(
        loss,
        (weights * (scores - labels)) @ design,
        weighted_design.T @ weighted_design,
    )


def minimize(
    objective: Callable[[np.ndarray], TaylorExpansion], initial_params: np.ndarray
) -> np.ndarray:
    """Return the minimizer of a strictly convex function using Newton's method with backtracking line search."""
    params = initial_params
    current = objective(initial_params)
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        step = np.linalg.solve(current.hessian, current.gradient)
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(params))):
            return params - step
        candidate = objective(params - step_size * step)
        if candidate.value <= current.value + _LOSS_TOLERANCE * abs(current.value):
            params = params - step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(
        f"Newton's method did not converge in {_MAX_EVALUATIONS} evaluations"
    )
