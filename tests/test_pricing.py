"""End-to-end tests for the pricing jobs, the job runner and the CLI."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tallyloom import cli
from tallyloom.models.trees import PooledBoosting
from tallyloom.plans.pricing.experiment import price_model_experiment, tree_shap_values
from tallyloom.project import Config, Project
from tallyloom.session import run_concurrently
from tests.support import assert_same_rows, to_pandas, query, run_reference_sql
from tests.test_sparse import indicators


@pytest.fixture(scope="module")
def project(spark, data, tmp_path_factory) -> Project:
    return Project(spark, Config(data, str(tmp_path_factory.mktemp("pricing"))))


def test_cli_reports_unknown_job(spark, data, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "typo", "--data", data])
    assert capsys.readouterr().err.startswith("tallyloom: Unknown job 'typo'")


def test_cli_lists_resources_and_runs_plan(spark, data, tmp_path, capsys):
    cli.main(["plans"])
    cli.main(["jobs", "--data", data])
    cli.main(["datasets", "--data", data])
    stdout = capsys.readouterr().out
    assert all(
        line in stdout
        for line in (
            "\nroi_by_period: Set",
            "\nmodel-gen: train-model",
            "\nraw/orders: ",
        )
    )
    cli.main(
        [
            "plan",
            "order_rule_checks",
            "--data",
            data,
            "--output",
            f"{tmp_path}/rules.parquet",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rules.parquet"),
        run_reference_sql(data, "order_rule_checks"),
    )


@pytest.fixture(scope="module")
def boosted(spark, data, tmp_path_factory):
    """Return a small-ensemble experiment's report, SHAP values from a separate fit, and the experiment config."""
    config = Config(
        data,
        overrides={
            "tuning_catalog": {"price_boosting": {"grid": {"n_estimators": [8]}}}
        },
    )
    run_config = replace(config, work_dir=str(tmp_path_factory.mktemp("experiment")))
    tasks = [
        lambda: price_model_experiment(spark, run_config),
        lambda: to_pandas(tree_shap_values(spark, config)),
    ]
    _, shap_values = run_concurrently(spark, tasks)
    return (
        Project(spark, run_config).report("price_experiment"),
        shap_values,
        run_config,
    )


def test_both_experiment_models_beat_mean_baseline(boosted):
    report, *_ = boosted
    comparison = to_pandas(report["comparison"], "model_name", "data_split")
    predictions = to_pandas(report["predictions"], "model_name", "data_split")
    expected_mae = (
        (predictions["yhat"] - predictions["unit_price"])
        .abs()
        .groupby(level=[0, 1])
        .mean()
    )
    np.testing.assert_allclose(comparison["mae"], expected_mae)
    assert (
        len(comparison) == 4
        and (comparison["mae"] < 0.6 * comparison["baseline_mae"]).all()
    )
    assert to_pandas(report["importances"])["importance"].sum() == pytest.approx(1)
    assert report["grid_scores"].first().cv_rmse > 0


def test_shap_values_sum_to_boosted_prediction(boosted):
    report, shap, _ = boosted
    predictions = to_pandas(
        report["predictions"].where("model_name = 'boosted'"), "row_id"
    )["yhat"]
    by_row = shap.groupby("row_id")
    np.testing.assert_allclose(
        by_row["contribution"].sum() + by_row["base_value"].first(), predictions
    )
    importances = (
        shap.assign(size=shap["contribution"].abs())
        .groupby("place")[["size", "importance"]]
        .mean()
    )
    np.testing.assert_allclose(importances["size"], importances["importance"])
    assert importances["importance"].is_monotonic_decreasing


def test_shap_reuses_saved_boosted_model_without_refitting(spark, boosted, monkeypatch):
    report, _, run_config = boosted
    monkeypatch.delattr(PooledBoosting, "fit")
    actual = (
        to_pandas(tree_shap_values(spark, run_config))
        .groupby("row_id")["prediction"]
        .first()
    )
    expected = to_pandas(
        report["predictions"].where("model_name = 'boosted'"), "row_id"
    )["yhat"]
    np.testing.assert_allclose(actual, expected)
    assert report.notes["grid"]["max_bins"] == [64]
