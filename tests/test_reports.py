"""Tests for exploration against a class label, auxiliary report tables and summaries of empty tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.features.numeric import OutlierTreatment
from tallyloom.models.lasso import fit_lasso
from tallyloom.models.logistic import LogisticModel
from tallyloom.operators import association, profiling
from tallyloom.plans.orders.preparation import outlier_capping
from tallyloom.plans.orders.quality import data_discovery_report
from tallyloom.plans.passengers.exploration import survival_exploration_report
from tallyloom.plans.ratings.series import ratings_time_series_report
from tallyloom.project import Config, Project, load
from tallyloom.sources import filesystem
from tests.support import (
    assert_same_rows,
    to_pandas,
    collect_as_map,
    query,
    get_sample_dir,
    run_reference_sql,
)


def test_survival_report_ranks_sex_first_by_gain_and_importance(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    result = to_pandas(survival_exploration_report(spark, config), "feature")
    gains = to_pandas(
        run_reference_sql(config.data_dir, "class_feature_scores"), "feature"
    ).drop(columns="place")
    np.testing.assert_allclose(result[gains.columns], gains, atol=1e-8)
    assert result["adjusted_gain"].idxmax() == result["importance"].idxmax() == "sex"
    assert result["importance"].sum() == pytest.approx(1)

    passengers = to_pandas(
        query(config.data_dir, "FROM passenger_list WHERE survived IN (0, 1)")
    )
    passengers = passengers.replace([np.inf, -np.inf], np.nan)
    assert (
        result["n_missing"].to_dict() == passengers[result.index].isna().sum().to_dict()
    )
    correlations = passengers.corr(numeric_only=True)["survived"].reindex(result.index)
    np.testing.assert_allclose(result["correlation"], correlations)
    report = Project(spark, config).report("survival")
    medians = to_pandas(report["boxes"], "column_name", "class_value").loc[
        "fare", "median"
    ]
    np.testing.assert_allclose(medians, passengers.groupby("survived")["fare"].median())
    counts = to_pandas(
        report["class_level_counts"], "column_name", "survived", "level_value"
    ).loc["sex", "n_rows"]
    assert list(counts) == list(passengers.groupby(["survived", "sex"]).size())


def test_adjusted_gain_is_near_zero_for_random_label(spark):
    passengers = load(spark, get_sample_dir("sf0.01"), "raw/passengers")
    df = passengers.withColumn(
        "coin", F.when(F.hash("passenger_id") > 0, "heads").otherwise("tails")
    )
    gains = to_pandas(
        association.adjusted_gains(df, ["age", "sex", "cabin", "ticket"], "coin", True),
        "column_name",
    )
    assert (
        gains.loc["ticket", "information_gain"] > 0.3
        and gains["adjusted_gain"].abs().max() < 0.02
    )


def test_discovery_report_lists_skus_missing_from_product_master(spark, config):
    data_discovery_report(spark, config)
    sql = """
        SELECT sku, count(*) AS order_rows FROM order_ledger ANTI JOIN product_master USING (sku)
        WHERE sku <> 'NA' GROUP BY sku"""
    assert_same_rows(
        Project(spark, config).report("data_discovery")["unlisted_skus"],
        query(config.data_dir, sql),
    )


def test_series_report_stores_date_range_per_series(spark, config):
    days = ratings_time_series_report(spark, config).toArrow()
    sql = """
        SELECT scope, channel, min(air_date) AS first_date, max(air_date) AS last_date,
            last_date - first_date + 1 AS n_days, n_days - count(mean_tvr) AS n_empty_days
        FROM days GROUP BY scope, channel"""
    assert_same_rows(
        Project(spark, config).report("ratings_series")["spans"],
        query(config.data_dir, sql, days=days),
    )


def test_saved_outlier_bounds_are_correct_and_survive_failed_overwrite(
    spark, config, monkeypatch
):
    outlier_capping(spark, config)
    artifact = Project(spark, config).artifact("order_outlier_bounds")
    saved = artifact.load(OutlierTreatment)
    margins = to_pandas(
        query(config.data_dir, "SELECT gp FROM order_ledger WHERE isfinite(gp)")
    )["gp"]
    np.testing.assert_allclose(
        saved.bounds["gp"], margins.mean() + margins.std() * np.array([-3, 3])
    )

    def raise_os_error(*_):
        raise OSError("staged crash")

    modified = replace(saved, bounds={})
    monkeypatch.setattr(modified, "save", lambda path: None)
    monkeypatch.setattr(filesystem, "_move", raise_os_error)
    with pytest.raises(OSError, match="staged crash"):
        artifact.save(modified)
    assert artifact.load(OutlierTreatment).bounds == saved.bounds


def test_summaries_include_every_column_for_empty_input(table):
    empty = table([], "level string, x double, y int")
    assert association.information_value(empty, ["level"], "y").collect() == [
        ("level", 0, 0, 0.0)
    ]
    assert association.compute_correlation_ratio(empty, ["level"], "x").collect() == [
        ("level", 0, 0.0)
    ]
    assert association.compute_target_correlations(empty, ["x"], "y").collect() == [
        ("x", 0, None)
    ]
    assert collect_as_map(
        profiling.numeric_profile(empty, ["x"]), "column_name", "n_values"
    ) == {"x": 0}
    assert collect_as_map(
        profiling.rank_by_normality(empty, ["x"]), "column_name", "n_values"
    ) == {"x": 0}
    assert collect_as_map(
        profiling.categorical_profile(empty, ["level"]), "column_name", "n_categories"
    ) == {"level": 0}


def test_tied_modes_are_returned_as_separate_rows(table):
    df = table(zip(["a", "a", "b", "b", "c", None, None, None]), "level string")
    assert collect_as_map(
        profiling.find_mode_rows(df, ["level"]), "level_value", "n_rows"
    ) == {"a": 2, "b": 2}


def test_fit_warns_when_not_converged(spark):
    a = F.sin("id")
    b = F.sin("id") + F.cos(F.col("id") * 7.7) / 9
    df = spark.range(200).withColumns(
        {"a": a, "b": b, "y": (b > F.cos(F.col("id") * 3.1)).cast("int")}
    )
    with pytest.warns(UserWarning, match="did not converge in 2 sweeps"):
        assert not fit_lasso(
            df, ["a", "b"], "y", F.col("id") % 2, max_sweeps=2
        ).converged
    with pytest.warns(UserWarning, match="did not converge in 2 steps"):
        model = LogisticModel.fit(df, ["a", "b"], "y", max_iterations=2)
    with pytest.raises(ValueError, match="did not converge"):
        model.inference_table(spark)
