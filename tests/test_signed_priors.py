"""Check posteriors under bounded priors against grid approximation and rejection sampling."""

import numpy as np
import pytest

from tallyloom.models.priors import NoisePrior, Prior
from tallyloom.models.separate_posteriors import Posterior, truncated_normal_moments
from tallyloom.plans.marketing.by_market import mix_model_signed_priors
from tallyloom.plans.marketing.inputs import MixProject
from tests.support import to_pandas, collect_as_map, run_reference_sql

# Each entry is (prior, log density, grid range).
SLOPE_PRIORS = [
    (Prior("half_normal", 0.5, "positive"), lambda b: -2 * b**2, (0, 1.5)),
    (Prior("half_normal", 0.5, "negative"), lambda b: -2 * b**2, (-2, 0)),
    (
        Prior("normal", 0.3, "positive", centre=0.4),
        lambda b: -((b - 0.4) ** 2) / 0.18,
        (0, 1.5),
    ),
    (Prior("exponential", 0.1, "negative"), lambda b: 10 * b, (-2, 0)),
    (Prior("uniform", 0.1, centre=-0.1), lambda b: 0 * b, (-0.2, 0)),
    (Prior("normal", 2), lambda b: -(b**2) / 8, (-2, 1.5)),
]
NOISE_DENSITIES = {
    "half_normal": lambda s: -(s**2) / 2,
    "exponential": lambda s: -s,
    "half_cauchy": lambda s: -np.log1p(s**2),
}


def posterior(
    x: np.ndarray, y: np.ndarray, priors: list[Prior], noise_prior: NoisePrior
) -> tuple[np.ndarray, np.ndarray]:
    xy = np.column_stack([x, y])
    solver = Posterior(*np.array([prior.density() for prior in priors]).T, noise_prior)
    means, stddevs, _ = solver.moments((xy.T @ xy)[None], np.array([len(y)]))
    return means[0], stddevs[0]


@pytest.mark.parametrize("noise", NOISE_DENSITIES)
@pytest.mark.parametrize(("prior", "log_density", "extent"), SLOPE_PRIORS)
def test_posterior_matches_grid_approximation(prior, log_density, extent, noise):
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(14), rng.normal(1, 1, 14)])
    y = x @ [1, -0.25] + rng.normal(0, 0.4, 14)
    midpoints = (np.arange(150) + 0.5) / 150
    a, b, s = np.meshgrid(
        -2 + 5 * midpoints,
        extent[0] + np.ptp(extent) * midpoints,
        0.1 + 2 * midpoints[::2],
        sparse=True,
    )
    rss = sum((value - a - b * row[1]) ** 2 for row, value in zip(x, y))
    weights = np.exp(
        -14 * np.log(s)
        - rss / (2 * s**2)
        - a**2 / 50
        + log_density(b)
        + NOISE_DENSITIES[noise](s)
    )
    means = np.array([(weights * term).sum() for term in (a, b)]) / weights.sum()
    stddevs = np.sqrt(
        np.array([(weights * term**2).sum() for term in (a, b)]) / weights.sum()
        - means**2
    )
    actual = posterior(x, y, [Prior("normal", 5), prior], NoisePrior(noise))
    assert (np.abs(np.subtract(actual, [means, stddevs])) < 0.02 * stddevs).all()


def test_truncated_normal_moments_are_accurate_in_far_tail():
    mean, variance = truncated_normal_moments(
        np.array([-1e6, 0.0]), np.ones(2), 0.0, np.inf
    )
    np.testing.assert_allclose(
        [mean, variance],
        [[1e-6, (2 / np.pi) ** 0.5], [1e-12, 1 - 2 / np.pi]],
        rtol=1e-5,
    )


def test_sign_constraints_hold_for_negative_media_effect_and_exact_fit():
    x = np.column_stack(
        [np.ones(500), np.sin(np.arange(500)), np.zeros(500), np.full(500, 9.0)]
    )
    priors = [Prior("normal", 5), *[Prior("half_normal", 1, "positive")] * 3]
    for y in (5 - 3 * x[:, 1], np.full(500, 5.0), np.zeros(500)):
        means, stddevs = posterior(x, y, priors, NoisePrior(scale=5))
        assert (
            np.isfinite([means, stddevs]).all()
            and (means[1:] >= 0).all()
            and means[1] < 0.01
        )
        assert (means[2], stddevs[2]) == pytest.approx(
            ((2 / np.pi) ** 0.5, (1 - 2 / np.pi) ** 0.5)
        )


def test_rejects_invalid_priors():
    for args in (
        ("half_normal", 1),
        ("uniform", 1, "positive", -3),
        ("normal", 0),
        ("gamma", 1),
    ):
        with pytest.raises(ValueError):
            Prior(*args)


def rejection_sample_posterior(
    x: np.ndarray, y: np.ndarray, priors, rng: np.random.Generator
) -> np.ndarray:
    """Draw exact posterior samples under normal priors and reject those that violate a sign constraint."""
    prior_means = priors["centre"].to_numpy()
    precision = np.diag(priors["scale"] ** -2.0)
    signs = priors["sign"]
    sigma_grid = np.geomspace(0.01, 3, 400)
    conditionals = []
    log_weights = []
    for s in sigma_grid:
        covariance = np.linalg.inv(x.T @ x / s**2 + precision)
        mean = covariance @ (x.T @ y / s**2 + precision @ prior_means)
        loss = (
            ((y - x @ mean) ** 2).sum() / s**2
            + (mean - prior_means) @ precision @ (mean - prior_means)
            + (s / 5) ** 2
        )
        conditionals.append((mean, covariance))
        log_weights.append(
            (1 - len(y)) * np.log(s) + (np.linalg.slogdet(covariance)[1] - loss) / 2
        )
    weights = np.exp(log_weights - np.max(log_weights))
    draw_counts = rng.multinomial(200_000, weights / weights.sum())
    draws = np.vstack(
        [
            rng.multivariate_normal(*params, n, method="cholesky")
            for params, n in zip(conditionals, draw_counts)
            if n
        ]
    )
    return draws[
        (
            draws * signs.map({"any": 0, "positive": 1, "negative": -1}).to_numpy() >= 0
        ).all(axis=1)
    ]


def test_market_posteriors_match_rejection_sampling(spark, config):
    actual = to_pandas(mix_model_signed_priors(spark, config), "market", "term")
    project = MixProject(spark, config)
    stage = project.stage("market_models")
    drivers = project.roles.drivers
    keys = project.roles.keys
    priors = to_pandas(stage["priors"], "term").loc[["global_intercept", *drivers]]
    inputs = (
        to_pandas(run_reference_sql(config.data_dir, "panel_gap_fill"), *keys)[drivers]
        .fillna(0)
        .clip(lower=0)
    )
    inputs = np.log1p(inputs).assign(holiday=inputs["holiday"], global_intercept=1.0)[
        priors.index
    ]
    sales = to_pandas(run_reference_sql(config.data_dir, "current_weeks"), *keys)[
        "pos_qty"
    ]
    row_counts = (sales > 0).groupby("market").sum()
    n_compared = 0
    assert (
        collect_as_map(stage["too_short"], "market", "n_rows")
        == row_counts[row_counts < 26].to_dict()
    )
    assert (
        actual["n_rows"].groupby("market").first().to_dict()
        == row_counts[row_counts >= 26].to_dict()
    )

    predictions = to_pandas(stage["predictions"], *keys)["y_pred"]
    for market in row_counts.index[row_counts >= 26]:
        estimates = actual.loc[market].loc[priors.index]
        has_sales = sales[market] > 0
        x = inputs.loc[market][has_sales].to_numpy()
        assert (estimates["beta"][list(project.roles.media)] >= 0).all() and estimates[
            "beta"
        ]["price"] <= 0
        np.testing.assert_allclose(predictions[market], np.expm1(x @ estimates["beta"]))
        if (
            len(
                draws := rejection_sample_posterior(
                    x,
                    np.log1p(sales[market][has_sales].to_numpy()),
                    priors,
                    np.random.default_rng(0),
                )
            )
            > 3000
        ):
            errors = estimates[["beta", "beta_sd"]] - np.transpose(
                [draws.mean(axis=0), draws.std(axis=0)]
            )
            assert (errors.abs().max(axis=1) < 0.08 * draws.std(axis=0)).all()
            n_compared += 1
    assert n_compared >= 3
