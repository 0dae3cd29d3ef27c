"""Variance inflation factors (VIFs) and principal components, both computed from one correlation matrix."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.models.moments import Moments, compute_moments
from tallyloom.sources.local import local_table

MAX_VIF = 15.0

# A column whose fraction of unexplained variance is below this is treated as linearly dependent on the others.
COLLINEARITY_TOLERANCE = 1e-12


def compute_vifs(moments: Moments) -> dict[str, float]:
    """Return ``1 / (1 - R2)`` for each column regressed on the others; infinite if it is collinear or constant."""
    return {
        name: _compute_vif(moments.correlation, i)
        for i, name in enumerate(moments.names)
    }


def find_independent_columns(moments: Moments) -> list[str]:
    """Return, in order, the columns that are neither constant nor linearly dependent on earlier columns."""
    independent: list[str] = []
    for name in moments.names:
        if (
            _compute_vif(
                moments.select([*independent, name]).correlation, len(independent)
            )
            < math.inf
        ):
            independent.append(name)
    return independent


def require_independent(moments: Moments) -> None:
    """Raise a ``ValueError`` if a column is constant or exactly collinear with others."""
    if redundant := sorted(set(moments.names) - set(find_independent_columns(moments))):
        raise ValueError(
            f"The features {redundant} are constant or exactly collinear with others"
        )


class EliminationStep(NamedTuple):
    """The VIFs of the remaining features, and the feature to drop next, if any."""

    factors: dict[str, float]
    dropped: str | None


def eliminate_collinear(
    moments: Moments, max_vif: float = MAX_VIF
) -> Iterator[EliminationStep]:
    """Repeatedly drop the feature with the highest VIF (the first on ties) until none exceeds ``max_vif``.

    Constant features are excluded up front. No step needs another pass over the data.
    """
    remaining = moments.varying
    while remaining:
        vifs = compute_vifs(moments.select(remaining))
        highest_vif = max(vifs.values())
        worst_feature = next(
            name for name, vif in vifs.items() if vif >= highest_vif * (1 - 1e-9)
        )
        yield EliminationStep(vifs, worst_feature if highest_vif > max_vif else None)
        if highest_vif <= max_vif:
            return
        remaining.remove(worst_feature)


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run PCA on standardised complete rows. Return explained variance and loading per component and varying column."""
    moments = compute_moments(df, columns)
    names = moments.varying
    eigenvalues, eigenvectors = np.linalg.eigh(moments.select(names).correlation)
    rows = []
    for component_no, (eigenvalue, vector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
    ):
        variance, loadings = max(eigenvalue, 0.0), vector * np.sign(
            vector[np.abs(vector).argmax()]
        )
        rows += [
            (component_no, name, variance, variance / len(names), x)
            for name, x in zip(names, loadings)
        ]
    schema = "component_no int, feature string, eigenvalue double, explained_share double, loading double"
    return local_table(df.sparkSession, rows, schema)


def _compute_vif(correlation: np.ndarray, column_idx: int) -> float:
    others = np.delete(np.arange(len(correlation)), column_idx)
    cross_corr = correlation[others, column_idx]
    betas = np.linalg.lstsq(
        correlation[np.ix_(others, others)],
        cross_corr,
        rcond=COLLINEARITY_TOLERANCE / 100,
    )[0]
    residual_variance = float(correlation[column_idx, column_idx] - cross_corr @ betas)
    return (
        1 / residual_variance
        if residual_variance >= COLLINEARITY_TOLERANCE
        else math.inf
    )
