"""Hierarchical Bayesian linear regression without MCMC.

MCMC would need thousands of passes over the groups. Here the coefficients, shared and per group, have
normal priors and are integrated out exactly. That leaves a few scale parameters; their posterior mode is found
with Newton's method and they are then marginalised by importance sampling, evaluating all draws in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col
from tallyloom.models.grouped import GroupedDesign, WeightedScenario
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.mixed import INITIAL_SCALES
from tallyloom.models.newton import minimise
from tallyloom.operators.joins import lookup

# The proposal is a Student t with these degrees of freedom, so that its tails cover the posterior's.
PROPOSAL_DEGREES_OF_FREEDOM = 6
# The log-noise grid is narrowed until half of its points have a log density within GRID_HALF_WIDTH of the maximum.
GRID_POINTS = 61
GRID_HALF_WIDTH = 25


class Normal(NamedTuple):
    """A normal distribution."""

    mean: float
    std: float


@dataclass(frozen=True)
class Priors:
    """Normal priors on the shared coefficients by term, and half-normal prior scales for the standard deviations."""

    coefficients: Mapping[str, Normal]
    group_scale: float = 1.0
    noise_scale: float = 1.0


class Posterior(NamedTuple):
    """Posterior summary of the model's parameters."""

    shared: dict[str, Normal]
    """Mean and standard deviation of each shared coefficient."""
    by_group: DataFrame | None
    """Per group and ``term``: the mean deviation from the shared coefficient, ``beta``, and its ``std_error``."""
    group_spreads: dict[str, float]
    noise: float
    effective_draws: float
    """Effective sample size of the importance-weighted draws."""
    converged: bool


class PosteriorUpdate(NamedTuple):
    """Posterior of a model with an explicit prior on every coefficient. See ``Posterior`` for the first two fields."""

    shared: dict[str, Normal]
    by_group: DataFrame
    noise: float | None
    n_rows: int


def fit_bayesian(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    random_slopes: Sequence[str] | None,
    target: str,
    priors: Priors,
    draws: int = 200,
    seed: int = 0,
) -> Posterior:
    """Fit shared coefficients for ``features``, with a random intercept and ``random_slopes`` per group.

    If ``random_slopes`` is None, the groups share all coefficients. Constant or collinear features get coefficient 0.
    """
    design = GroupedDesign.summarise(df, group, features, random_slopes or [], target)
    n_random = 0 if random_slopes is None else len(design.random)

    def evaluate_posterior(
        points: np.ndarray,
    ) -> tuple[np.ndarray, list[WeightedScenario]]:
        return _log_posterior(design, priors, points)

    log_target_std = np.log(
        np.sqrt(design.moments.scatter[-1, -1] / design.moments.n) or 1.0
    )
    initial_points = [
        [*[np.log(r)] * n_random, log_target_std - shift]
        for r, shift in product(INITIAL_SCALES, np.arange(0, 4, 0.5))
    ]
    mode = minimise(
        lambda points: -evaluate_posterior(points)[0], np.unique(initial_points, axis=0)
    )

    rng = np.random.default_rng(seed)
    n_dims = len(mode.point)
    n_pairs = (draws + 1) // 2
    offsets = rng.standard_normal((n_pairs, n_dims))
    offsets /= np.sqrt(
        rng.chisquare(PROPOSAL_DEGREES_OF_FREEDOM, (n_pairs, 1))
        / PROPOSAL_DEGREES_OF_FREEDOM
    )
    offsets = np.vstack([offsets, -offsets])
    points = mode.point + offsets @ np.linalg.cholesky(np.linalg.inv(mode.curvature)).T
    log_densities, scenarios = evaluate_posterior(points)
    log_weights = log_densities + (PROPOSAL_DEGREES_OF_FREEDOM + n_dims) / 2 * np.log1p(
        (offsets**2).sum(axis=1) / PROPOSAL_DEGREES_OF_FREEDOM
    )
    weights = np.exp(log_weights - log_weights.max())
    weights /= weights.sum()
    scenarios = [
        scenario._replace(weight=weight) for scenario, weight in zip(scenarios, weights)
    ]

    return Posterior(
        shared=dict.fromkeys([INTERCEPT, *features], Normal(0.0, 0.0))
        | _compute_shared_posterior(design, scenarios),
        by_group=design.group_effects(scenarios) if n_random else None,
        group_spreads=dict(
            zip(
                design.random,
                (weights @ np.exp(points[:, :-1] + points[:, -1:])).tolist(),
            )
        ),
        noise=float(weights @ np.exp(points[:, -1])),
        effective_draws=float(1 / (weights**2).sum()),
        converged=mode.converged,
    )


def fit_from_priors(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    target: str,
    priors: Priors,
    intercept_priors: DataFrame,
) -> PosteriorUpdate:
    """Fit shared coefficients and one intercept per group, using the per-group priors in ``intercept_priors``.

    Each intercept prior has a mean (``centre``) and a standard deviation (``width``). Only the noise remains, and it is
    integrated over a grid. Parameters not informed by the data keep their priors. Raises ``ValueError`` if any row
    belongs to a group without a prior.
    """
    joined_df = lookup(df, intercept_priors, [group])
    n_rows, n_unmatched = joined_df.agg(
        F.count("*"), F.count_if(F.col("width").isNull())
    ).first()
    if n_unmatched:
        raise ValueError(
            f"{n_unmatched} rows belong to a {group} whose intercept has no prior"
        )
    term = F.lit(INTERCEPT).alias("term")
    prior_mean = F.col("centre")
    prior_std = F.col("width")
    if not n_rows:
        prior_df = intercept_priors.select(
            col(group), term, prior_mean.alias("beta"), prior_std.alias("std_error")
        )
        return PosteriorUpdate(dict(priors.coefficients), prior_df, None, 0)

    # Non-centred parameterisation: intercept = centre + width * z for standard normal z, i.e. a random slope on width.
    centred_df = joined_df.withColumn(target, col(target) - prior_mean)
    design = GroupedDesign.summarise(
        centred_df, group, features, ["width"], target, prune=False
    )
    low, high = np.log(priors.noise_scale) + np.array([-10.0, 3.0])
    while True:
        noise = np.exp(grid := np.linspace(low, high, GRID_POINTS))
        factors = np.diag([0.0, 1.0]) / noise[:, None, None]
        log_evidence, scenarios = _log_marginal_likelihood(
            design, priors, factors, noise
        )
        log_densities = log_evidence + _log_scale_half_normal_logpdf(
            noise / priors.noise_scale
        )
        high_density_idx = np.flatnonzero(
            log_densities > log_densities.max() - GRID_HALF_WIDTH
        )
        if 2 * (high_density_idx[-1] - high_density_idx[0]) > GRID_POINTS:
            break
        low = grid[max(high_density_idx[0] - 1, 0)]
        high = grid[min(high_density_idx[-1] + 1, GRID_POINTS - 1)]
    weights = np.exp(log_densities - log_densities.max())
    weights /= weights.sum()
    scenarios = [
        scenario._replace(weight=weight) for scenario, weight in zip(scenarios, weights)
    ]

    effects_df = intercept_priors.join(
        design.group_effects(scenarios).filter(F.col("term") == "width"), group, "left"
    )
    mean = prior_mean + prior_std * F.zeroifnull("beta")
    std = prior_std * F.coalesce("std_error", F.lit(1.0))
    by_group = effects_df.select(
        col(group), term, mean.alias("beta"), std.alias("std_error")
    )
    return PosteriorUpdate(
        _compute_shared_posterior(design, scenarios),
        by_group,
        float(weights @ noise),
        n_rows,
    )


def _compute_shared_posterior(
    design: GroupedDesign, scenarios: Sequence[WeightedScenario]
) -> dict[str, Normal]:
    means = sum(s.weight * s.beta for s in scenarios)
    variances = sum(
        s.weight * (np.diag(s.beta_covariance) + (s.beta - means) ** 2)
        for s in scenarios
    )
    return dict(
        zip(design.fixed, map(Normal, means.tolist(), np.sqrt(variances).tolist()))
    )


def _log_scale_half_normal_logpdf(scaled: np.ndarray) -> np.ndarray:
    return np.log(scaled) - scaled**2 / 2


def _log_posterior(
    design: GroupedDesign, priors: Priors, points: np.ndarray
) -> tuple[np.ndarray, list[WeightedScenario]]:
    """Return the unnormalised log posterior of the scales, and the coefficients' conditional normal posterior.

    Each point holds the log ratios of the group standard deviations to the noise, followed by the log of the noise.
    """
    ratios = np.exp(points[:, :-1])
    noise = np.exp(points[:, -1])
    factors = np.zeros((len(points), len(design.random), len(design.random)))
    if ratios.size:
        factors = ratios[:, :, None] * np.eye(len(design.random))
    log_evidence, scenarios = _log_marginal_likelihood(design, priors, factors, noise)
    scaled = np.column_stack(
        [ratios * noise[:, None] / priors.group_scale, noise / priors.noise_scale]
    )
    return log_evidence + _log_scale_half_normal_logpdf(scaled).sum(axis=1), scenarios


def _log_marginal_likelihood(
    design: GroupedDesign, priors: Priors, factors: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, list[WeightedScenario]]:
    """Return the log likelihood marginalised over all coefficients, and their posterior, per factor and noise pair."""
    if factors.any():
        log_dets, products = design.integrate_groups(factors)
    else:
        log_dets = np.zeros(len(noise))
        products = design.moments.products[None]
    products = products / noise[:, None, None] ** 2

    prior_means, prior_stds = np.array(
        [priors.coefficients[term] for term in design.fixed]
    ).T
    precisions = products[:, :-1, :-1] + np.diag(prior_stds**-2.0)
    information_vectors = products[:, :-1, -1] + prior_means / prior_stds**2
    covariances = np.linalg.inv(precisions)
    betas = np.einsum("kij,kj->ki", covariances, information_vectors)
    quadratic_term = products[:, -1, -1] - (betas * information_vectors).sum(axis=1)
    log_evidence = (
        -design.moments.n * np.log(noise)
        - (log_dets + np.linalg.slogdet(precisions)[1] + quadratic_term) / 2
    )
    return log_evidence, [
        WeightedScenario(1.0, *params)
        for params in zip(factors, noise**2, betas, covariances)
    ]
