"""Linear mixed models, estimated by restricted maximum likelihood (Bates et al., 2015)."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.models.grouped import GroupedDesign, WeightedScenario
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.newton import minimise

# Candidate starting values for the random-effect standard deviations, relative to the noise.
INITIAL_SCALES = (0.03, 0.2, 1.0, 4.0, 20.0)


class MixedFit(NamedTuple):
    """Parameter estimates of a fitted mixed model."""

    fixed: dict[str, float]
    """Fixed effects by term; 0 for a constant or collinear feature."""
    random: DataFrame
    """Random effects per group and ``term``: the conditional mean ``beta`` and its ``std_error``."""
    covariance: list[list[float]]
    """Covariance matrix of the random effects: the intercept first, then the random slopes."""
    noise_variance: float
    converged: bool


def fit_mixed(
    df: DataFrame, group: str, fixed: Sequence[str], random: Sequence[str], target: str
) -> MixedFit:
    """Fit fixed effects for ``fixed``, plus a random intercept and random slopes for ``random`` per group.

    Random effects are jointly normal with mean 0 and an unstructured covariance. The fixed effects and the noise
    variance are profiled out, so only the Cholesky factor of that covariance is optimised.
    """
    design = GroupedDesign.summarise(df, group, fixed, random, target)
    n_random = len(design.random)
    dof = max(design.moments.n - len(design.fixed), 1)
    tril = np.tril_indices(n_random)
    # Floor the residual sum of squares, since a perfect fit would make the likelihood infinite.
    min_rss = 1e-14 * design.moments.products[-1, -1] + 1e-300

    def profile_deviance(
        points: np.ndarray,
    ) -> tuple[np.ndarray, list[WeightedScenario]]:
        factors = np.zeros((len(points), n_random, n_random))
        factors[:, tril[0], tril[1]] = points
        log_dets, products = design.integrate_groups(factors)
        xx = products[:, :-1, :-1]
        xy = products[:, :-1, -1]
        xx_inv = np.linalg.pinv(xx, hermitian=True)
        betas = np.einsum("kij,kj->ki", xx_inv, xy)
        variances = (
            np.maximum(products[:, -1, -1] - (betas * xy).sum(axis=1), min_rss) / dof
        )
        deviances = log_dets + np.linalg.slogdet(xx)[1] + dof * np.log(variances)
        scenario_params = zip(
            factors, variances, betas, xx_inv * variances[:, None, None]
        )
        return deviances, [WeightedScenario(1.0, *params) for params in scenario_params]

    initial_points = [
        np.diag([a, *[b] * (n_random - 1)])[tril]
        for a, b in product(INITIAL_SCALES, repeat=2)
    ]
    optimum = minimise(
        lambda points: profile_deviance(points)[0], np.unique(initial_points, axis=0)
    )
    _, (best,) = profile_deviance(optimum.point[None])
    return MixedFit(
        fixed=dict.fromkeys([INTERCEPT, *fixed], 0.0)
        | dict(zip(design.fixed, best.beta.tolist())),
        random=design.group_effects([best]),
        covariance=(best.noise_variance * best.factor @ best.factor.T).tolist(),
        noise_variance=float(best.noise_variance),
        converged=optimum.converged,
    )
