"""Cross-validated lasso. All fits and scores are derived from per-fold moments computed in a single pass."""

import warnings
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tallyloom.models.linear import LinearModel
from tallyloom.models.moments import Moments, compute_moments_by_part

N_PENALTIES = 100
MIN_PENALTY_RATIO = 1e-3
MAX_SWEEPS = 20_000
TOLERANCE = 1e-9


class LassoFit(NamedTuple):
    """The model at the selected penalty, and the mean validation MSE of every candidate penalty."""

    model: LinearModel
    penalty: float
    errors: list[tuple[float, float]]
    converged: bool


def fit_lasso(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fold: Column,
    max_sweeps: int = MAX_SWEEPS,
) -> LassoFit:
    """Minimise half the mean squared error plus an L1 penalty on the slopes.

    The candidate penalties decrease geometrically from the smallest that zeroes all slopes to a thousandth of
    that value. The final model is fitted on all rows using the penalty with the lowest mean validation MSE.
    """
    folds = [
        moments
        for _, moments in sorted(
            compute_moments_by_part(df, [*features, target], fold).items()
        )
    ]
    if len(folds) < 2:
        raise ValueError("Cross-validation needs rows in at least two folds")
    pooled = reduce(add, folds)
    train_moments = [reduce(add, folds[:i] + folds[i + 1 :]) for i in range(len(folds))]
    penalties = (
        np.abs(pooled.scatter[:-1, -1]).max()
        / pooled.n
        * np.geomspace(1, MIN_PENALTY_RATIO, N_PENALTIES)
    )

    (*fold_paths, path), converged = _coordinate_descent(
        [*train_moments, pooled], penalties, max_sweeps
    )
    if not converged:
        warnings.warn(
            f"The lasso did not converge in {max_sweeps} sweeps; its slopes may be off",
            stacklevel=2,
        )
    cv_errors = np.mean(
        [
            _compute_validation_mse(*args)
            for args in zip(fold_paths, train_moments, folds)
        ],
        axis=0,
    )
    best_idx = int(cv_errors.argmin())
    scores = list(zip(penalties.tolist(), cv_errors.tolist()))
    return LassoFit(
        LinearModel.with_slopes(pooled, path[best_idx]),
        float(penalties[best_idx]),
        scores,
        converged,
    )


def _coordinate_descent(
    samples: Sequence[Moments], penalties: np.ndarray, max_sweeps: int
) -> tuple[np.ndarray, bool]:
    """Solve all lasso problems together. Return the slopes by (sample, penalty, feature) and whether they converged."""
    covariances = np.stack([sample.scatter / sample.n for sample in samples])
    gram = covariances[:, :-1, :-1]
    target_cov = covariances[:, None, :-1, -1]
    slopes = np.zeros((len(samples), len(penalties), gram.shape[1]))
    for _ in range(max_sweeps):
        max_update = 0.0
        for j in range(gram.shape[1]):
            variance = gram[:, None, j, j]
            old_slopes = slopes[:, :, j].copy()
            residual_cov = (
                target_cov[:, :, j]
                - np.einsum("spf,sf->sp", slopes, gram[:, j])
                + variance * old_slopes
            )
            soft_thresholded = residual_cov - np.clip(
                residual_cov, -penalties, penalties
            )
            slopes[:, :, j] = soft_thresholded / np.where(
                variance > 0, variance, np.inf
            )
            max_update = max(
                max_update,
                (np.abs(slopes[:, :, j] - old_slopes) * np.sqrt(variance)).max(),
            )
        if max_update <= TOLERANCE * np.sqrt(covariances[-1, -1, -1]):
            return slopes, True
    return slopes, False


def _compute_validation_mse(
    path: np.ndarray, train: Moments, validation: Moments
) -> np.ndarray:
    residual_coefs = np.column_stack([-path, np.ones(len(path))])
    bias = residual_coefs @ (validation.mean - train.mean)
    return (
        np.einsum("pi,ij,pj->p", residual_coefs, validation.scatter, residual_coefs)
        / validation.n
        + bias**2
    )
