"""Tests for marketing-mix models and jobs. Results expressible in SQL are checked in ``test_stated_results``."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.marketing.baselines import Baseline, resolve_baselines
from tallyloom.marketing.modelling import MixModel
from tallyloom.marketing.settings import ModelSettings, PriorSettings
from tallyloom.plans.marketing import attribution, exploration, features, models
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.plans.marketing.study import mix_study_end_to_end
from tallyloom.project import Config
from tests.support import to_pandas, collect_as_map, get_sample_dir, run_reference_sql
from tests.test_hierarchical_models import reference_dense_fit, design

DRIVERS = [
    "tv",
    "radio",
    "paid_search",
    "social",
    "price",
    "rival_price",
    "coverage",
    "holiday",
]


def reference_lasso(
    x: np.ndarray, y: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lasso intercept and slopes for each penalty, fitted by proximal gradient descent."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xty = centred.T @ y / len(y)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    slopes = np.zeros((len(penalties), x.shape[1]))
    for _ in range(20_000):
        updated = slopes - step_size * (slopes @ gram - xty)
        slopes = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties[:, None], 0
        )
    return y.mean() - slopes @ x.mean(axis=0), slopes


def reference_lasso_cv(x: np.ndarray, y: np.ndarray) -> tuple[float, float, np.ndarray]:
    penalties = (
        np.abs((x - x.mean(axis=0)).T @ y).max() / len(y) * np.logspace(0, -3, 100)
    )
    fold_mses = []
    for fold in np.array_split(np.arange(len(y)), 5):
        intercepts, slopes = reference_lasso(
            np.delete(x, fold, axis=0), np.delete(y, fold), penalties
        )
        fold_mses.append(
            ((y[fold, None] - intercepts - x[fold] @ slopes.T) ** 2).mean(axis=0)
        )
    penalty = penalties[np.mean(fold_mses, axis=0).argmin()]
    (intercept,), (slopes,) = reference_lasso(x, y, np.array([penalty]))
    return penalty, intercept, slopes


@pytest.fixture(scope="module")
def scaled_weeks(data) -> pd.DataFrame:
    weeks = to_pandas(run_reference_sql(data, "current_weeks"), "week_start", "market")[
        [*DRIVERS, "pos_qty"]
    ].fillna(0)
    return weeks.assign(
        **{
            name: (x - x.min()) / (x.max() - x.min())
            for name, x in weeks[DRIVERS].items()
        }
    )


def test_model_run_matches_cross_validated_lasso_on_train_split(spark, config):
    matrix = to_pandas(
        run_reference_sql(config.data_dir, "mix_model_matrix"), "week_start", "market"
    )
    train = matrix[matrix["data_split"] == "train"]
    penalty, intercept, slopes = reference_lasso_cv(
        train[DRIVERS].to_numpy(), train["target"].to_numpy()
    )

    actual = to_pandas(models.mix_model_run(spark, config), "week_start", "market")
    np.testing.assert_allclose(actual["penalty"], penalty)
    np.testing.assert_allclose(
        actual["y_pred"], np.expm1(intercept + matrix[DRIVERS] @ slopes), rtol=1e-6
    )
    np.testing.assert_allclose(actual["pos_qty"], np.expm1(matrix["target"]), atol=1e-9)
    metrics = to_pandas(
        MixProject(spark, config).stage("loglog_model")["metrics"], "data_split"
    )
    assert metrics["n_rows"].to_dict() == {
        "full": len(matrix),
        "test": len(matrix) - len(train),
        "train": len(train),
    }
    n = metrics["n_rows"]
    np.testing.assert_allclose(
        1 - metrics["adjusted_r2"], (1 - metrics["r2"]) * (n - 1) / (n - 9)
    )


def test_semilog_lasso(spark, data, scaled_weeks):
    target = np.log1p(
        scaled_weeks["pos_qty"].where(scaled_weeks["pos_qty"] > -1, 0)
    ).to_numpy()
    penalty, intercept, slopes = reference_lasso_cv(
        scaled_weeks[DRIVERS].to_numpy(), target
    )
    actual = to_pandas(models.semilog_lasso_coefficients(spark, data), "term").loc[
        ["global_intercept", *DRIVERS]
    ]
    np.testing.assert_allclose(actual["beta"], [intercept, *slopes], atol=1e-6)
    np.testing.assert_allclose(
        actual[["penalty", "n_rows"]], [[penalty, len(target)]] * 9
    )


def test_mixed_effects_match_dense_reference(spark, config, scaled_weeks):
    effects = to_pandas(
        models.mix_mixed_effects_model(spark, config), "effect", "market", "term"
    )["beta"]
    metadata = MixProject(spark, config).stage("mixed_model").notes
    markets = scaled_weeks.index.get_level_values("market").to_numpy()
    z = design(scaled_weeks, "tv")
    target = np.log(
        scaled_weeks["pos_qty"].where(scaled_weeks["pos_qty"] > 0, 1)
    ).to_numpy()
    covariance = np.array(metadata["covariance"])
    same_market = markets[:, None] == markets
    x = design(scaled_weeks, *DRIVERS[1:])
    _, beta, weighted_resid = reference_dense_fit(
        x, z, target, same_market, covariance, metadata["noise_variance"]
    )

    assert metadata["converged"]
    np.testing.assert_allclose(
        effects["fixed", ""][["intercept", *DRIVERS[1:]]], beta, atol=1e-6
    )
    expected = (
        pd.DataFrame(z * weighted_resid[:, None]).groupby(markets).sum() @ covariance
    )
    np.testing.assert_allclose(effects["random"].unstack(), expected, atol=1e-6)


def test_bayesian_coefficients_can_replace_input_coefficients(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    posterior = to_pandas(
        models.mix_bayesian_model(spark, config), "effect", "market", "term"
    )
    stage = MixProject(spark, config).stage("hierarchical_model")
    assert (
        posterior.loc[("shared", "", "price"), "ci_high"]
        < 0
        < posterior.loc[("shared", "", "tv"), "ci_low"]
    )
    assert collect_as_map(stage["metrics"], "data_split", "r2")["test"] > 0.5
    assert set(collect_as_map(stage["next_priors"], "term", "centre")) == {
        "global_intercept",
        *DRIVERS,
    }

    table_names = {
        "shared_coefficients": "coefficients",
        "market_coefficients": "market_coefficients",
    }
    datasets = {
        key: {"uri": f"{stage.folder}/{name}.parquet"}
        for key, name in table_names.items()
    }
    scoring_config = replace(
        config, overrides={"data_catalog": {"datasets": {"raw": datasets}}}
    )
    predicted = to_pandas(
        attribution.predict_from_coefficients(spark, scoring_config),
        "market",
        "week_start",
    )
    expected = to_pandas(stage["predictions_full"], "market", "week_start")
    # The model imputes missing drivers from a neighbouring week, whereas the attribution plans fill them with 0.
    complete_idx = (
        to_pandas(
            run_reference_sql(config.data_dir, "current_weeks"), "market", "week_start"
        )
        .dropna(subset=DRIVERS)
        .index
    )
    assert np.isclose(
        predicted["predicted_units"][complete_idx], expected["y_pred"][complete_idx] + 1
    ).all()


def test_bayesian_fit_with_random_split_and_mixed_model_priors(spark):
    project = MixProject(spark, get_sample_dir())
    priors = PriorSettings("mixed", positive=["price"])
    settings = ModelSettings(
        "bayesian",
        "semilog",
        "random",
        scale_range=(0, 1),
        sold_weeks_only=True,
        priors=priors,
    )
    model = MixModel.fit(project.weeks(), project.roles, settings)
    assert model.details["priors"].where("term = 'price'").first() == (
        "price",
        0.0,
        1.0,
    )
    assert model.notes["converged"] and model.coefficients.shared["price"] < 0


def test_end_to_end_study_is_consistent_across_stages(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    media = to_pandas(mix_study_end_to_end(spark, config), "channel")
    project = MixProject(spark, config)
    weekly = to_pandas(project.stage("study_attribution")["by_date"])
    predicted = to_pandas(
        project.stage("study_model")["predictions_full"], "market", "week_start"
    )["y_pred"]
    np.testing.assert_allclose(
        weekly.groupby(["market", "week_start"])["units"].sum(), predicted + 1
    )
    np.testing.assert_allclose(
        media["sales"], weekly.groupby("term")["dollars"].sum()[media.index]
    )
    expected_media = to_pandas(
        run_reference_sql(config.data_dir, "mix_attribution_run"), "channel"
    )
    np.testing.assert_allclose(media["spend"], expected_media["spend"])
    assert (media["test_wmape"] < 20).all() and (media["roi"] > 0).all()
    assert project.stage("study_attribution")["response_curves"].count() == 120
    assert "outlier_weeks" in project.stage("exploration").names

    weeks = to_pandas(
        run_reference_sql(config.data_dir, "current_weeks"), "market", "week_start"
    )
    n_with_sales = (weeks["pos_qty"][predicted.index] > 0).sum()
    assert (
        collect_as_map(project.stage("study_model")["metrics"], "data_split", "n_rows")[
            "full"
        ]
        == n_with_sales
        < len(predicted)
    )
    timelines = to_pandas(
        project.stage("exploration")["timelines"], "column_name", "market", "week_start"
    )
    np.testing.assert_allclose(
        timelines.loc["tv", ["value", "pos_qty"]], weeks[["tv", "pos_qty"]]
    )
    for name, frequency in (("by_quarter", "Q"), ("by_year", "Y")):
        actual = to_pandas(
            project.stage("study_attribution")[name], "market", "period_label", "term"
        )
        periods = pd.to_datetime(weekly["week_start"]).dt.to_period(frequency)
        expected = weekly.groupby(["market", periods, "term"])[
            ["units", "dollars"]
        ].sum()
        np.testing.assert_allclose(
            actual[["units", "dollars"]].fillna(0), expected, atol=1e-6
        )


def test_resolve_baselines_handles_all_action_types(table):
    actions = {
        "a": " MODE ",
        "b": "-0.5",
        "c": "  ",
        "d": "As Is",
        "e": "1e3",
        "f": "median",
    }
    inputs = table(
        [(value,) * 7 for value in (5.0, 5.0, 2.0, 2.0)],
        ", ".join(f"{name} double" for name in "abcdefg"),
    )
    rules = [
        (9, "a", "max"),
        *[(rule_no, *rule) for rule_no, rule in enumerate(actions.items())],
    ]
    assert resolve_baselines(
        inputs,
        table(rules, "rule_no int, term string, baseline_action string"),
        "abcdefg",
    ) == {
        "a": Baseline("mode", 2.0),
        "b": Baseline("number", -0.5),
        "c": Baseline("blank", 0.0),
        "d": Baseline("as is"),
        "e": Baseline("invalid"),
        "f": Baseline("median", 3.5),
        "g": Baseline("unlisted"),
    }


def test_warns_on_invalid_baseline_actions(spark, data, tmp_path):
    pq.write_table(
        pa.table({"rule_no": [1], "term": ["tv"], "baseline_action": ["lowest"]}),
        tmp_path / "r.parquet",
    )
    overrides = {
        "data_catalog": {
            "datasets": {"raw": {"baseline_rules": {"uri": f"{tmp_path}/r.parquet"}}}
        }
    }
    with pytest.warns(UserWarning, match=r"\['tv'\] are invalid"):
        result = to_pandas(
            attribution.attribution_with_baseline(
                spark, Config(data, overrides=overrides)
            )
        )
    assert set(result["term"]) == {"baseline"} and np.allclose(result["pct_units"], 1)


@pytest.mark.parametrize(
    ("plan", "settings", "message"),
    [
        (
            exploration.mix_data_analysis,
            {"roles": {"target": "units"}},
            r"lacks the columns \['units'\]",
        ),
        (
            features.mix_feature_engineering,
            {"features": {"curve_rates": {"tv": None}}},
            "No curve rate .* 'tv'",
        ),
        (
            models.mix_model_run,
            {"models": {"loglog": {"split": "yearly"}}},
            "Unknown split 'yearly'",
        ),
    ],
)
def test_rejects_invalid_settings(spark, data, plan, settings, message):
    with pytest.raises(ValueError, match=message):
        plan(spark, Config(data, overrides={"marketing_mix": settings}))


def test_all_media_windows_share_one_shuffle(spark, data, capsys):
    features.s_curve_features(spark, data).explain()
    plan = capsys.readouterr().out
    # One shuffle selects the current weekly records and the other partitions by market.
    assert plan.count("Exchange hashpartitioning") == 2 and "promo_type" not in plan
