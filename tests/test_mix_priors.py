"""Tests for Bayesian sales models on a synthetic panel with known effects, and for passing priors between runs."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyloom.marketing.priors import extract_shared_priors
from tallyloom.plans.marketing import study
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.plans.marketing.models import mix_bayesian_model
from tallyloom.plans.marketing.refresh import mix_model_from_priors
from tallyloom.project import Config
from tallyloom.session import run_concurrently
from tests.support import (
    assert_same_rows,
    to_pandas,
    collect_as_map,
    query,
    get_sample_dir,
    run_reference_sql,
)
from tests.test_marketing import DRIVERS

TRUE_EFFECTS = pd.Series([0.05, 0.02, 0.03, 0.01, -1.5, 0.6, 0.7, 0.2], DRIVERS)


def logged(drivers: pd.DataFrame) -> pd.DataFrame:
    return np.log1p(drivers[DRIVERS].astype(float)).assign(holiday=drivers["holiday"])


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Return a 12-market, 80-week panel. 3% of price and coverage values are missing, and one market has no prices."""
    rng, n = np.random.default_rng(0), 12 * 80
    market = np.arange(n) // 80
    pdf = pd.DataFrame(rng.lognormal(4, 0.3, (n, 8)), columns=DRIVERS)
    # As in real data, price and coverage stay constant for several weeks. Imputing from adjacent weeks relies on this.
    pdf[["price", "coverage"]] = (
        pdf[["price", "coverage"]].groupby(np.arange(n) // 8).transform("first")
    )
    pdf["holiday"] = (rng.random(n) < 0.1).astype("int32")
    units = np.expm1(
        7
        + rng.normal(0, 0.3, 12)[market]
        + logged(pdf) @ TRUE_EFFECTS
        + rng.normal(0, 0.05, n)
    )
    pdf[["price", "coverage"]] = pdf[["price", "coverage"]].mask(
        rng.random((n, 2)) < 0.03
    )
    weeks = np.tile(pd.date_range("2022-01-02", periods=80, freq="7D").date, 12)
    keys = {
        "row_id": np.arange(n),
        "market": [f"m{i}" for i in market],
        "week_start": weeks,
    }
    return pdf.assign(
        **keys,
        price=pdf["price"].mask(market == 11),
        pos_qty=units,
        sales_dollars=3 * units,
    )


def write_panel_project(panel: pd.DataFrame, data_dir: Path) -> Config:
    data_dir.mkdir()
    panel.to_parquet(data_dir / "mix_panel.parquet")
    for name in ("mix_coefs", "market_coefs", "media_spend"):
        shutil.copy(f"{get_sample_dir()}/{name}.parquet", data_dir)
    return Config(str(data_dir), str(data_dir / "work"))


def test_recovers_true_effects_with_missing_values_and_passes_priors_to_next_run(
    spark, panel, tmp_path
):
    config = write_panel_project(panel, tmp_path / "data")
    shared_betas = to_pandas(
        mix_bayesian_model(spark, config).where("effect = 'shared'"), "term"
    )["beta"]
    np.testing.assert_allclose(shared_betas[DRIVERS], TRUE_EFFECTS, atol=0.03)
    first_run = MixProject(spark, config).stage("hierarchical_model")
    assert first_run.notes["n_unfillable"] == 80
    expected_priors = first_run["next_priors"].toArrow()

    next_run_settings = {
        "models": {
            "hierarchical": {"priors": {"source": "sheet", "sheet": "hierarchical"}}
        }
    }
    mix_bayesian_model(
        spark, replace(config, overrides={"marketing_mix": next_run_settings})
    )
    actual_priors = MixProject(spark, config).stage("hierarchical_model")["priors"]
    assert_same_rows(actual_priors, expected_priors)
    assert collect_as_map(actual_priors, "term", "centre")[
        "global_intercept"
    ] == pytest.approx(7, abs=0.4)


def test_holdout_sales_do_not_leak_into_transform_selection_or_coefficients(
    spark, panel, tmp_path, monkeypatch
):
    for plan_name in ("mix_data_analysis", "mix_feature_engineering"):
        monkeypatch.setattr(study, plan_name, lambda *_: None)
    perturbed = panel.assign(
        pos_qty=panel["pos_qty"].mask(
            panel.index % 80 >= 64, 1e3 * panel["radio"].shift(2)
        )
    )
    projects = [
        MixProject(spark, write_panel_project(p, tmp_path / f"{i}"))
        for i, p in enumerate([panel, perturbed])
    ]
    results = run_concurrently(
        spark,
        [
            lambda p=p: study.mix_study_end_to_end(spark, p.config).first()
            for p in projects
        ],
    )
    assert results[0].test_wmape < 30 < results[1].test_wmape
    for stage, name in (("transformations", "choices"), ("study_model", "posterior")):
        assert_same_rows(*(project.stage(stage)[name] for project in projects))


def reference_posterior(
    x: np.ndarray, y: np.ndarray, prior_means: np.ndarray, prior_sds: np.ndarray
) -> np.ndarray:
    """Return posterior means and standard deviations, using one-hot markets and a fine grid over the noise scale."""
    grid_results, residual = [], y - x @ prior_means
    for noise_sd in np.geomspace(0.01, 30, 3000):
        precision = x.T @ x / noise_sd**2 + np.diag(prior_sds**-2.0)
        gradient = x.T @ residual / noise_sd**2
        shift = np.linalg.solve(precision, gradient)
        deviance = (
            residual @ residual / noise_sd**2
            - gradient @ shift
            + np.linalg.slogdet(precision)[1]
            + (noise_sd / 5) ** 2
        )
        grid_results.append(
            (
                -deviance / 2 - (len(y) - 1) * np.log(noise_sd),
                prior_means + shift,
                np.diag(np.linalg.inv(precision)),
            )
        )
    log_densities, means, variances = map(np.array, zip(*grid_results))
    weights = (
        np.exp(log_densities - log_densities.max())
        / np.exp(log_densities - log_densities.max()).sum()
    )
    return np.column_stack(
        [
            weights @ means,
            np.sqrt(weights @ (variances + (means - weights @ means) ** 2)),
        ]
    )


@pytest.mark.parametrize(
    "year", [2023, 2100], ids=["both with rows", "second without rows"]
)
def test_both_refresh_runs_match_reference_posterior(spark, config, year):
    config = replace(
        config,
        overrides={"marketing_mix": {"refresh": {"newer_from": f"{year}-01-01"}}},
    )
    actual = to_pandas(mix_model_from_priors(spark, config), "run_no", "term")
    weeks = to_pandas(
        run_reference_sql(config.data_dir, "current_weeks"), "market", "week_start"
    )
    imputed = to_pandas(
        run_reference_sql(config.data_dir, "panel_gap_fill"), "market", "week_start"
    )
    is_valid = (weeks["pos_qty"] > 0) & (imputed[DRIVERS] >= 0).all(axis=1)
    market_dummies = pd.get_dummies(
        weeks.index.to_frame()["market"].map("intercept_market['{}']".format),
        dtype=float,
    )
    x = (
        logged(imputed[is_valid])
        .join(market_dummies)
        .assign(global_intercept=1.0)
        .sort_index(axis=1)
    )
    y = np.log1p(weeks["pos_qty"][is_valid])
    is_newer = np.array([week.year >= year for _, week in x.index])

    input_betas = to_pandas(
        query(config.data_dir, "FROM mix_coefs UNION ALL FROM market_coefs"), "term"
    )["beta"]
    prior_means = input_betas.where(np.isfinite).reindex(x.columns).fillna(0)
    prior_sds = np.where(x.columns.isin(DRIVERS), 1, 5)
    for run_no, mask in ((1, ~is_newer), (2, is_newer)):
        run = actual.loc[run_no]
        assert list(run.index) == list(x.columns) and set(run["n_rows"]) == {mask.sum()}
        np.testing.assert_array_equal(
            run[["prior_centre", "prior_width"]],
            np.column_stack([prior_means, prior_sds]),
        )
        expected = reference_posterior(
            x[mask].to_numpy(float),
            y[mask].to_numpy(),
            prior_means.to_numpy(),
            prior_sds,
        )
        assert (
            np.abs(run[["beta", "beta_sd"]] - expected) < 0.001 * expected[:, 1:]
        ).all(axis=None)
        prior_means = run["beta"]
    project = MixProject(spark, config)
    assert (
        collect_as_map(project.priors("refresh_3"), "term", "centre")
        == prior_means.to_dict()
    )
    assert project.stage("refresh_1")["metrics"].first().n_rows == (~is_newer).sum()


def test_rejects_priors_without_global_intercept(spark, table, data):
    priors_df = table(
        [(name, 0.0, 1.0) for name in ("intercept", *DRIVERS)],
        "term string, centre double, width double",
    )
    with pytest.raises(ValueError, match="global_intercept"):
        extract_shared_priors(priors_df, MixProject(spark, data).roles)
