"""Tests for TableForest, a random forest stored as a table."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tallyloom.models.table_forest import TableForest
from tallyloom.models.trees import random_forest, build_training_set
from tallyloom.plans.housing import models as housing
from tallyloom.project import Config, Project
from tests.support import to_pandas


@pytest.fixture(scope="module")
def grid(spark):
    """Training set with unique feature vectors and cardinality low enough that each value gets its own bin."""
    a, b, c = (F.col("id") % n for n in (7, 11, 13))
    return build_training_set(
        spark.range(1001).withColumn("y", a * b + c + F.sin("id")),
        F.array(a, b, c),
        "y",
        ["id"],
    )[0]


def predictions(model, df) -> np.ndarray:
    return to_pandas(model.transform(df).select("id", "prediction"), "id")[
        "prediction"
    ].to_numpy()


@pytest.mark.parametrize(("max_depth", "min_leaf"), [(1, 1), (7, 5)])
def test_single_tree_without_sampling_matches_spark_ml(grid, max_depth, min_leaf):
    expected = random_forest(max_depth, 3, 1, min_leaf).setBootstrap(False).fit(grid)
    actual = TableForest.fit(
        grid, max_depth, 3, 1, min_leaf, subtree_rows=300, resample=False
    )
    np.testing.assert_allclose(predictions(actual, grid), predictions(expected, grid))
    np.testing.assert_allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


@pytest.fixture(scope="module")
def scored_project(spark, data, tmp_path_factory) -> Project:
    """Project with a persisted TableForest model and a scored housing test set."""
    forest_study = {
        "n_trials": 1,
        "ranges": {"max_features": [8, 8], "n_estimators": [5, 5]},
        "table_above_mib": 0,
    }
    studies = {
        "forest": forest_study,
        "boosting": {"n_trials": 1, "ranges": {"max_depth": [1, 1]}},
    }
    config = Config(
        data,
        str(tmp_path_factory.mktemp("forest")),
        overrides={"tuning_catalog": {"studies": studies}},
    )
    housing.score_housing_model(spark, config)
    return Project(spark, config)


def test_persisted_table_forest_reproduces_best_trial_score(scored_project):
    artifact = scored_project.artifact("tuning/house_value_forest")
    report = scored_project.report("housing_scores")
    assert isinstance(artifact.load(PipelineModel).stages[-1], TableForest)
    r2 = to_pandas(report["metrics"], "model_name", "data_split").loc[
        ("forest", "train"), "r2"
    ]
    assert r2 == pytest.approx(artifact.notes()["best_trial"]["r2"])
    yhat = to_pandas(
        scored_project.catalog.load("score/housing/output"), "model_name"
    ).loc["forest", "yhat"]
    assert (
        len(yhat) == scored_project.catalog.n_rows("test/housing/target")
        and np.isfinite(yhat).all()
    )
    np.testing.assert_allclose(
        to_pandas(report["importances"]).groupby("model_name")["importance"].sum(),
        [1, 1],
    )


def test_table_forest_prediction_is_identical_when_permuted_value_is_unchanged(
    scored_project,
):
    permutations = to_pandas(
        housing.shuffle_blocks(scored_project), "model_name", "feature", "row_id"
    ).loc["forest"]
    proximity = to_pandas(
        scored_project.catalog.load("test/housing/features"), "row_id"
    )["ocean_proximity"]
    permuted = permutations.loc["ocean_proximity"]
    unchanged = permuted[
        proximity[permuted["donor_id"]].to_numpy()
        == proximity[permuted.index].to_numpy()
    ]
    assert (
        len(unchanged)
        and unchanged["yhat_shuffled"].equals(unchanged["yhat"])
        and len(permutations) == 9 * len(permuted)
    )
    assert (
        permutations["importance"].groupby("feature").first().idxmax()
        == "median_income"
    )
