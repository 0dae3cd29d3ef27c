"""Tests comparing OLS, collinearity diagnostics and logistic regression with in-memory reference solutions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.models.collinearity import eliminate_collinear
from tallyloom.models.linear import LinearModel, inference_table
from tallyloom.models.logistic import LogisticModel
from tallyloom.models.moments import compute_moments
from tallyloom.plans.housing import FEATURES, TARGET_COL, exploration, models
from tallyloom.plans.passengers import models as passenger_models
from tallyloom.project import Project
from tests.support import to_pandas, collect_as_map, query

COMPLETE_PASSENGERS_SQL = """
    SELECT passenger_id, survived, 1.0::DOUBLE AS intercept, age, relatives::DOUBLE AS relatives, fare,
        (sex = 'male')::DOUBLE AS male, (travel_class = 'second')::DOUBLE AS second,
        (travel_class = 'third')::DOUBLE AS third
    FROM passenger_list WHERE survived IN (0, 1)
"""


def complete(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[np.isfinite(pdf).all(axis=1)]


@pytest.fixture(scope="module")
def blocks(data) -> pd.DataFrame:
    return to_pandas(
        query(data, "SELECT * EXCLUDE (ocean_proximity) FROM housing_blocks"), "row_id"
    )


@pytest.fixture(scope="module")
def passengers(data) -> pd.DataFrame:
    return complete(to_pandas(query(data, COMPLETE_PASSENGERS_SQL), "passenger_id"))


def reference_logit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(
            x.T @ (x * (probability * (1 - probability))[:, None])
        )
        beta += covariance @ x.T @ (y - probability)
    return beta, np.sqrt(np.diag(covariance))


def test_ols_recovers_coefficients_from_noiseless_data(table):
    df = table(
        [(a, b, a + 2 * b + 3) for a, b in [(1, 1), (1, 2), (2, 2), (2, 3)]],
        "a int, b int, y int",
    )
    model = LinearModel.fit(df, ["a", "b"], "y")
    assert [model.intercept, *model.betas.values()] == pytest.approx([3, 1, 2])
    assert model.transform(
        table([(3, 5)], "a int, b int")
    ).first().yhat == pytest.approx(16)
    no_intercept_model = LinearModel.fit(df, ["b"], "y", intercept=False)
    assert (
        no_intercept_model.intercept,
        no_intercept_model.betas["b"],
    ) == pytest.approx((0, 73 / 18))


def test_moments_are_numerically_stable_with_large_offset(spark):
    columns = {
        "far": 1e9 + F.sin("id"),
        "near": F.cos("id") + F.sin("id"),
        "constant": F.lit(0.1),
    }
    df = spark.range(0, 5000, numPartitions=7).withColumns(columns)
    moments = compute_moments(df, list(columns))
    np.testing.assert_allclose(
        moments.scatter / 4999,
        np.cov(to_pandas(df)[list(columns)].T),
        rtol=1e-6,
        atol=1e-20,
    )
    assert moments.varying == ["far", "near"]


def test_collinear_features_are_fitted_but_rejected_for_inference(spark):
    a, b = F.sin("id"), F.cos("id")
    df = spark.range(50).withColumns(
        {"a": a, "b": b, "sum": a + b, "flat": F.lit(2.0), "y": 3 * a + 1}
    )
    moments = compute_moments(df, ["a", "b", "sum", "flat", "y"])
    predictions = LinearModel.least_squares(moments).transform(df)
    assert (
        predictions.agg(F.max(F.abs(predictions.yhat - predictions.y))).first()[0]
        < 1e-9
    )
    with pytest.raises(
        ValueError, match=r"\['flat', 'sum'\] are constant or exactly collinear"
    ):
        inference_table(spark, moments)
    first_step, last_step = eliminate_collinear(
        moments.select(["a", "b", "sum", "flat"])
    )
    assert (
        first_step == (dict.fromkeys(["a", "b", "sum"], math.inf), "a")
        and last_step.dropped is None
    )


def test_t_test_matches_closed_form_for_two_degrees_of_freedom(spark, table):
    df = table([(0.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "x double, y double")
    slope = (
        inference_table(spark, compute_moments(df, ["x", "y"]))
        .where("term = 'x'")
        .first()
    )
    assert slope.p_value == pytest.approx(
        1 - slope.t_value / math.sqrt(2 + slope.t_value**2)
    )
    assert slope.ci_high == pytest.approx(slope.beta + 4.30265273 * slope.std_error)


def test_housing_coefficient_table(spark, data, blocks):
    pdf = complete(blocks)
    x = pdf[FEATURES].assign(intercept=1.0)
    betas, (rss,), *_ = np.linalg.lstsq(x, pdf[TARGET_COL])
    actual = to_pandas(models.ols_coefficient_table(spark, data), "term").loc[x.columns]
    np.testing.assert_allclose(actual["beta"], betas, rtol=1e-7)
    np.testing.assert_allclose(
        actual["std_error"] ** 2,
        np.diag(np.linalg.inv(x.T @ x)) * rss / (len(x) - 9),
        1e-7,
    )
    np.testing.assert_allclose(
        actual["vif"][FEATURES], np.diag(np.linalg.inv(pdf[FEATURES].corr())), rtol=1e-7
    )

    contributions = to_pandas(
        models.linear_shap_values(spark, data), "row_id", "feature"
    )
    expected = (pdf[FEATURES] - pdf[FEATURES].mean()) * betas[:-1]
    np.testing.assert_allclose(
        contributions["contribution"].unstack()[FEATURES], expected, rtol=1e-6
    )
    np.testing.assert_allclose(
        contributions["importance"].unstack()[FEATURES].mean(),
        expected.abs().mean(),
        1e-6,
    )


def test_each_elimination_step_drops_highest_vif_feature(spark, data, blocks):
    remaining = complete(blocks[FEATURES])
    for _, step in to_pandas(
        exploration.vif_elimination(spark, data), "feature"
    ).groupby("round_no"):
        vifs = pd.Series(
            np.diag(np.linalg.inv(remaining.corr())), remaining.columns
        ).sort_index()
        np.testing.assert_allclose(step["vif"], vifs, rtol=1e-7)
        assert list(step.index[step["dropped"]]) == (
            [vifs.idxmax()] if vifs.max() > 15 else []
        )
        remaining = remaining.drop(columns=step.index[step["dropped"]])
    assert len(remaining.columns) < len(FEATURES) and vifs.max() <= 15


def test_principal_components_are_orthonormal_eigenvectors(spark, data, blocks):
    actual = to_pandas(
        exploration.principal_components(spark, data), "feature", "component_no"
    )
    vectors = actual["loading"].unstack().loc[FEATURES]
    eigenvalues = actual["eigenvalue"].unstack().iloc[0]
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(8), atol=1e-9)
    np.testing.assert_allclose(
        complete(blocks[FEATURES]).corr() @ vectors, vectors * eigenvalues, atol=1e-9
    )
    assert eigenvalues.is_monotonic_decreasing


def test_regression_report_fits_model_on_train_split(spark, config, blocks):
    scored = to_pandas(models.regression_model_report(spark, config), "row_id")
    pdf = complete(blocks)
    is_train = scored["data_split"] == "train"
    x = pdf[FEATURES].assign(intercept=1.0)
    assert (~is_train).sum() == math.ceil(33 * len(pdf) / 100)
    expected = (
        pdf[TARGET_COL] - x @ np.linalg.lstsq(x[is_train], pdf[TARGET_COL][is_train])[0]
    )
    np.testing.assert_allclose(scored["residual"], expected, atol=1e-3)
    report = Project(spark, config).report("house_value_regression")
    assert collect_as_map(report["metrics"], "data_split", "mae")[
        "test"
    ] == pytest.approx(expected[~is_train].abs().mean())
    assert all(
        to_pandas(report[name])["n_rows"].sum() == len(pdf)
        for name in ("deciles", "residual_histogram")
    )


def test_logit_coefficient_table(spark, data, passengers):
    x = passengers.drop(columns="survived")
    betas, std_errors = reference_logit(x.to_numpy(), passengers["survived"].to_numpy())
    actual = to_pandas(
        passenger_models.logit_coefficient_table(spark, data), "term"
    ).loc[x.columns]
    np.testing.assert_allclose(
        actual[["beta", "std_error"]].T, [betas, std_errors], rtol=1e-6
    )
    np.testing.assert_allclose(
        actual["p_value"],
        [math.erfc(abs(z) / 2**0.5) for z in betas / std_errors],
        atol=1e-7,
    )


def test_classification_report_fits_model_on_train_split(spark, config, passengers):
    scored = to_pandas(
        passenger_models.classification_model_report(spark, config), "passenger_id"
    )
    is_train = scored["data_split"] == "train"
    x = passengers.drop(columns="survived")
    betas, _ = reference_logit(
        x[is_train].to_numpy(), passengers["survived"][is_train].to_numpy()
    )
    assert (~is_train).sum() == math.ceil(33 * len(x) / 100)
    np.testing.assert_allclose(
        scored["probability"], 1 / (1 + np.exp(-x @ betas)), atol=1e-7
    )
    matrix = Project(spark, config).report("survival_classification")[
        "confusion_matrix"
    ]
    expected = scored.groupby(["data_split", "survived", "predicted"]).size()
    assert (
        to_pandas(matrix, "data_split", "actual", "predicted")["n_rows"].to_dict()
        == expected.to_dict()
    )


def test_logit_requires_two_classes(spark):
    with pytest.raises(ValueError, match="only one class"):
        LogisticModel.fit(spark.range(9).withColumn("y", F.lit(1)), ["id"], "y")


@pytest.mark.parametrize(
    "label", ["id > 20", "flag = 1 OR id % 3 = 0"], ids=["wholly", "in one level"]
)
@pytest.mark.filterwarnings("ignore:The logistic fit did not converge")
def test_logit_inference_rejects_complete_or_quasi_complete_separation(spark, label):
    df = spark.range(60).withColumn("flag", (F.col("id") % 2).cast("double"))
    model = LogisticModel.fit(
        df.withColumn("y", F.expr(label).cast("int")), ["id", "flag"], "y"
    )
    with pytest.raises(ValueError, match="no finite optimum"):
        model.inference_table(spark)
