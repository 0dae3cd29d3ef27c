"""Tests comparing mixed and Bayesian models with dense-matrix reference solutions on a small panel."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyloom.models.bayesian import Normal, Priors, fit_bayesian
from tallyloom.models.mixed import fit_mixed
from tallyloom.models.newton import minimise
from tests.support import to_pandas


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Return a highly unbalanced panel of 20 groups with random intercepts and random slopes on ``z``."""
    rng = np.random.default_rng(0)
    group = np.repeat(np.arange(20), [1, 2, 60, *[8] * 17])
    x, z = rng.normal(size=(2, len(group)))
    effects = rng.normal(size=(20, 2)) * [1.0, 0.6]
    y = (
        2
        + 0.5 * x
        + effects[group, 0]
        + effects[group, 1] * z
        + 0.4 * rng.normal(size=len(group))
    )
    return pd.DataFrame({"g": group, "x": x, "z": z, "flat": 0.0, "y": y})


def reference_dense_fit(x, z, y, same_group, covariance, noise_variance):
    """Return the REML log-likelihood, fixed effects and ``inv(V) @ residuals`` using the full covariance matrix V."""
    v = same_group * (z @ covariance @ z.T) + noise_variance * np.eye(len(y))
    information = x.T @ np.linalg.solve(v, x)
    beta = np.linalg.solve(information, x.T @ np.linalg.solve(v, y))
    weighted_resid = np.linalg.solve(v, y - x @ beta)
    log_det_sum = np.linalg.slogdet(v)[1] + np.linalg.slogdet(information)[1]
    return -(log_det_sum + (y - x @ beta) @ weighted_resid) / 2, beta, weighted_resid


def design(panel: pd.DataFrame, *features: str) -> np.ndarray:
    return panel.assign(one=1.0)[["one", *features]].to_numpy()


def test_newton_minimises_rosenbrock_function():
    result = minimise(
        lambda p: (1 - p[:, 0]) ** 2 + 10 * (p[:, 1] - p[:, 0] ** 2) ** 2,
        np.array([[-1.0, 1.0]]),
    )
    assert result.converged
    np.testing.assert_allclose(result.point, [1, 1], atol=1e-3)


def test_mixed_model_maximises_restricted_likelihood(spark, panel, many_partitions):
    fit = fit_mixed(spark.createDataFrame(panel), "g", ["x", "flat"], ["z"], "y")
    z = design(panel, "z")
    groups = panel["g"].to_numpy()
    inputs = design(panel, "x"), z, panel["y"].to_numpy(), groups[:, None] == groups
    loglik, beta, weighted_resid = reference_dense_fit(
        *inputs, np.array(fit.covariance), fit.noise_variance
    )

    assert fit.converged
    assert list(fit.fixed.values()) == pytest.approx([*beta, 0.0])
    for a, b, c, d in product([-0.003, 0, 0.003], repeat=4):
        assert (
            reference_dense_fit(
                *inputs,
                fit.covariance + np.array([[a, b], [b, c]]),
                fit.noise_variance + d
            )[0]
            <= loglik + 1e-9
        )
    conditional_means = pd.DataFrame(z * weighted_resid[:, None]).groupby(
        groups
    ).sum() @ np.array(fit.covariance)
    np.testing.assert_allclose(
        to_pandas(fit.random, "g", "term")["beta"].unstack(),
        conditional_means,
        atol=1e-8,
    )


def test_mixed_model_converges_with_zero_between_group_variance(spark):
    pdf = pd.DataFrame(
        {
            "g": np.repeat(range(10), 4),
            "z": [0.0, 1, 2, 3] * 10,
            "y": [1.0, -1, -1, 1] * 10,
        }
    )
    fit = fit_mixed(spark.createDataFrame(pdf), "g", [], ["z"], "y")
    assert fit.converged and np.abs(fit.covariance).max() < 1e-6


def test_bayesian_posterior_matches_grid_approximation(spark, panel):
    priors = Priors(
        {"intercept": Normal(0.0, 2.0), "x": Normal(1.0, 0.1)}, group_scale=0.7
    )
    posterior = fit_bayesian(
        spark.createDataFrame(panel), "g", ["x"], [], "y", priors, draws=2000
    )

    group_dummies = pd.get_dummies(panel["g"]).to_numpy(float)
    x = np.column_stack([design(panel, "x"), group_dummies])
    y = panel["y"].to_numpy()
    prior_mean = np.append([0.0, 1.0], np.zeros(20))
    grid_results = []
    for group_sd, noise_sd in product(
        np.linspace(0.1, 2.6, 30), np.linspace(0.6, 1.7, 30)
    ):
        prior_cov = np.diag(np.append([2.0, 0.1], np.full(20, group_sd)) ** 2)
        v = x @ prior_cov @ x.T + noise_sd**2 * np.eye(len(y))
        gain = np.linalg.solve(v, x @ prior_cov).T
        quad_form = (
            (y - x @ prior_mean) @ np.linalg.solve(v, y - x @ prior_mean)
            + (group_sd / 0.7) ** 2
            + noise_sd**2
        )
        means = prior_mean + gain @ (y - x @ prior_mean)
        grid_results.append(
            (
                -(np.linalg.slogdet(v)[1] + quad_form) / 2,
                means,
                np.diag(prior_cov - gain @ x @ prior_cov),
                group_sd,
            )
        )
    log_densities, means, variances, group_sds = map(np.array, zip(*grid_results))
    weights = (
        np.exp(log_densities - log_densities.max())
        / np.exp(log_densities - log_densities.max()).sum()
    )
    assert (
        weights.reshape(30, 30)[1:-1, 1:-1].sum() > 0.9999
    ), "the grid must cover the posterior"
    expected = np.column_stack(
        [
            weights @ means,
            np.sqrt(weights @ (variances + means**2) - (weights @ means) ** 2),
        ]
    )

    actual = np.vstack(
        [
            list(posterior.shared.values()),
            to_pandas(posterior.by_group, "g")[["beta", "std_error"]],
        ]
    )
    np.testing.assert_allclose(actual, expected, atol=0.005)
    assert posterior.group_spreads["intercept"] == pytest.approx(
        weights @ group_sds, rel=0.02
    )
    assert posterior.converged and posterior.effective_draws > 1000


def test_vague_priors_without_group_effects_match_ols(spark, panel):
    priors = Priors(dict.fromkeys(["intercept", "x"], Normal(0.0, 1e3)))
    posterior = fit_bayesian(
        spark.createDataFrame(panel), "g", ["x"], None, "y", priors
    )
    expected = np.linalg.lstsq(design(panel, "x"), panel["y"])[0]
    assert posterior.by_group is None
    np.testing.assert_allclose(
        [normal.mean for normal in posterior.shared.values()], expected, rtol=1e-6
    )
