"""Newton's method for smooth, low-dimensional objectives where every evaluation is a Spark job.

Evaluating many points in one job costs little more than evaluating one. Each job therefore batches several step
lengths, along with the finite-difference points needed for the gradient and Hessian at each.
"""

import warnings
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

STEP_LENGTHS = (2.0, 1.0, 0.4, 0.1, 0.01)
MAX_ITERATIONS = 60
FINITE_DIFFERENCE_STEP = 1e-3
TOLERANCE = 1e-4

Objective = Callable[[np.ndarray], np.ndarray]


class OptimizerState(NamedTuple):
    """The best point so far, with its objective value, gradient and Hessian."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    """The Hessian, made positive definite."""
    converged: bool = False


def minimise(objective: Objective, initial_points: np.ndarray) -> OptimizerState:
    """Run Newton's method from the best of ``initial_points``. ``objective`` evaluates one point per input row."""
    result = _run_newton_descent(
        objective,
        _evaluate_best_point(
            objective, initial_points[[np.nanargmin(objective(initial_points))]]
        ),
    )
    if not result.converged:
        warnings.warn(
            "The fit did not converge; its estimates may be off", stacklevel=2
        )
    return result


def _run_newton_descent(objective: Objective, state: OptimizerState) -> OptimizerState:
    for _ in range(MAX_ITERATIONS):
        step = -np.linalg.solve(state.curvature, state.gradient)
        step_norm = np.abs(step / _parameter_scale(state.point)).max()
        predicted_decrease = -state.gradient @ step
        if step_norm < TOLERANCE or predicted_decrease < TOLERANCE**2:
            return state._replace(converged=True)
        candidate = _evaluate_best_point(
            objective,
            state.point + np.outer(STEP_LENGTHS, step / max(1.0, step_norm / 2)),
        )
        if not candidate.value < state.value:
            return state._replace(
                converged=bool(
                    predicted_decrease < 1e-10 * abs(state.value) + TOLERANCE
                )
            )
        state = candidate
    return state


def _parameter_scale(point: np.ndarray) -> np.ndarray:
    return np.maximum(np.abs(point), 0.25)


def _evaluate_best_point(objective: Objective, points: np.ndarray) -> OptimizerState:
    """Select the point with the lowest objective and estimate its gradient and Hessian by central differences."""
    n_params = points.shape[1]
    axes = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    directions = np.vstack([axes, *[axes[i] + axes[j] for i, j in pairs]])
    stencil = np.vstack([np.zeros(n_params), directions, -directions])
    stencil_points = (
        points[:, None]
        + stencil * FINITE_DIFFERENCE_STEP * _parameter_scale(points)[:, None]
    )
    values = objective(stencil_points.reshape(-1, n_params)).reshape(len(points), -1)

    best_idx = np.nanargmin(values[:, 0])
    spacing = FINITE_DIFFERENCE_STEP * _parameter_scale(points[best_idx])
    f_centre = values[best_idx, 0]
    f_plus, f_minus = values[best_idx, 1:].reshape(2, -1)
    second_diffs = f_plus + f_minus - 2 * f_centre
    hessian = np.diag(second_diffs[:n_params])
    for (i, j), pair_diff in zip(pairs, second_diffs[n_params:]):
        hessian[i, j] = hessian[j, i] = (
            pair_diff - second_diffs[i] - second_diffs[j]
        ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(spacing, spacing))
    curvature = (eigenvectors * np.maximum(np.abs(eigenvalues), 1e-8)) @ eigenvectors.T
    return OptimizerState(
        points[best_idx],
        float(f_centre),
        (f_plus - f_minus)[:n_params] / (2 * spacing),
        curvature,
    )
