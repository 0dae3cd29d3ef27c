"""Tests for hyperparameter tuning, automatic model selection and Tree SHAP values."""

import math
import weakref
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from tallyloom.models.tree_shap import build_contribution_table, with_contributions
from tallyloom.models.trees import (
    PooledBoosting,
    boosted_trees,
    random_forest,
    build_training_set,
)
from tallyloom.plans.housing import models as housing
from tallyloom.plans.passengers.models import (
    automl_prep_data,
    automl_score_passengers,
    class_shapley_importances,
    score_passengers,
)
from tallyloom.project import Config, Project
from tests.support import assert_same_rows, to_pandas, query, get_sample_dir


@pytest.fixture(scope="module")
def waves(spark):
    """Return a synthetic sinusoidal training set, its row count and a test set."""
    a, b, c = (F.sin(F.col("id") * k) for k in (1, 2.3, 3.7))
    examples = spark.range(1500).withColumn(
        "y", a * b + c + F.sin(F.col("id") * 91.7) / 5
    )
    df, _ = build_training_set(examples, F.array(a, b, c), "y", ["id"])
    return df.where("id < 1000"), 1000, df.where("id >= 1000")


def test_automl_prep_imputes_from_train_split(spark, data):
    prepared = to_pandas(automl_prep_data(spark, data), "passenger_id")
    raw = to_pandas(
        query(data, "FROM passenger_list WHERE survived IS NOT NULL"), "passenger_id"
    )
    raw = raw.replace([math.inf, -math.inf], math.nan)
    is_train = prepared["data_split"] == "train"
    assert is_train.sum() == 3 * len(raw) // 4
    for name in prepared.columns[2:]:
        train = raw[name][is_train]
        assert prepared[name].equals(
            raw[name].fillna(
                train.mode().min() if train.dtype == object else train.median()
            )
        )


@pytest.mark.parametrize(
    "score", [score_passengers, housing.score_blocks, housing.shuffle_blocks]
)
def test_scoring_without_saved_model_raises_clear_error(spark, config, score):
    with pytest.raises(FileNotFoundError, match="run the job that writes it first"):
        score(Project(spark, config))


@pytest.fixture(scope="module")
def stored_winners(spark, data, tmp_path_factory):
    """Return a project with both tuned house-value models saved, and their predictions."""
    config = Config(data, str(tmp_path_factory.mktemp("housing")))
    studies = {
        name: {"n_trials": 2, "ranges": {"max_depth": [3, 5]}}
        for name in ("forest", "boosting")
    }
    project = Project(
        spark, replace(config, overrides={"tuning_catalog": {"studies": studies}})
    )
    scored = to_pandas(
        housing.score_housing_model(spark, project.config), "model_name", "row_id"
    )
    return project, scored


def test_income_has_highest_permutation_importance_in_saved_housing_models(
    stored_winners,
):
    project, scored = stored_winners
    result = to_pandas(
        housing.shuffle_blocks(project), "model_name", "feature", "row_id"
    )
    proximity = to_pandas(project.catalog.load("test/housing/features"), "row_id")[
        "ocean_proximity"
    ]
    for (name, feature), group in result.groupby(["model_name", "feature"]):
        expected = scored.loc[name].dropna()
        np.testing.assert_allclose(group[["actual", "yhat"]], expected)
        assert sorted(group["donor_id"]) == list(expected.index)
        mse_increase = group.eval(
            "(yhat_shuffled - actual) ** 2 - (yhat - actual) ** 2"
        ).mean()
        np.testing.assert_allclose(group["importance"], mse_increase)
        if feature == "ocean_proximity":
            unchanged = group[
                proximity[group["donor_id"]].to_numpy()
                == proximity[expected.index].to_numpy()
            ]
            assert len(unchanged) and unchanged["yhat_shuffled"].equals(
                unchanged["yhat"]
            )
    importances = (
        result["importance"].groupby(["model_name", "feature"]).first().unstack()
    )
    assert importances.shape == (2, 9) and set(importances.idxmax(axis=1)) == {
        "median_income"
    }


def test_saved_housing_models_match_best_trial_and_beat_mean_baseline(stored_winners):
    project, scored = stored_winners
    report = project.report("housing_scores")
    target = to_pandas(project.catalog.load("train/housing/target"))
    metrics = to_pandas(report["metrics"], "model_name", "data_split")
    mean = target.where(np.isfinite).iloc[:, 1].mean()
    for name, study_name in housing.MODEL_TO_STUDY.items():
        preds = scored.loc[name]
        notes = project.artifact(f"tuning/house_value_{study_name}").notes()
        assert (
            len(preds) == project.catalog.n_rows("test/housing/target")
            and np.isfinite(preds["yhat"]).all()
        )
        assert metrics.loc[(name, "train"), "r2"] == pytest.approx(
            notes["best_trial"]["r2"]
        )
        assert metrics.loc[(name, "test"), "mae"] == pytest.approx(
            (preds["yhat"] - preds["actual"]).abs().mean()
        )
        assert (
            metrics.loc[(name, "test"), "mae"] < (preds["actual"] - mean).abs().mean()
        )
    np.testing.assert_allclose(
        to_pandas(report["importances"]).groupby("model_name")["importance"].sum(),
        [1, 1],
    )
    assert set(to_pandas(report["relative_error_density"])["model_name"]) == {
        "forest",
        "boosted",
    }


def test_tree_size_is_limited_only_by_hyperparameters(spark):
    noise_df = spark.range(12_000).withColumn("y", F.hash("id"))
    df, _ = build_training_set(
        noise_df, F.array(*[F.col("id") % n for n in (2, 3, 5, 7, 11, 13)]), "y", ["id"]
    )
    assert (
        random_forest(max_depth=22, max_features=6, n_estimators=1)
        .fit(df)
        .totalNumNodes
        > 2 * 2000
    )


def test_best_regression_model_generalizes_to_test_set(spark):
    leaderboard = to_pandas(
        housing.automl_regression_leaderboard(spark, get_sample_dir("sf0.01")), "place"
    )
    assert (
        leaderboard["cv_r2"].is_monotonic_decreasing
        and leaderboard.loc[1, "test_r2"] > 0.6
    )


def test_pooled_boosting_matches_unpooled_boosting(spark):
    a, b = F.col("id") % 7, F.floor(F.sqrt("id")) % 5
    df = spark.range(600).withColumns({"a": a, "b": b, "y": a * b + F.sin("id")})
    params = {"max_depth": 3, "learning_rate": 0.5, "n_estimators": 3}
    train_df, _ = build_training_set(df, F.array("a", "b"), "y", ["id"])
    unpooled = (
        boosted_trees(**params)
        .setMinInstancesPerNode(40)
        .fit(train_df)
        .transform(train_df)
    )
    pooled = PooledBoosting.fit(df, ["a", "b"], "y", min_leaf=40, **params).transform(
        df
    )
    assert_same_rows(
        pooled.select("id", "prediction"), unpooled.select("id", "prediction")
    )


def test_boosted_classifier_shap_values_are_in_log_odds(spark):
    shap = to_pandas(class_shapley_importances(spark, get_sample_dir("sf0.01")))
    by_id = shap.groupby("passenger_id")
    by_feature = shap.assign(size=shap["contribution"].abs()).groupby("feature")
    passengers = to_pandas(
        automl_prep_data(spark, get_sample_dir("sf0.01")), "passenger_id"
    ).join(by_id["log_odds"].first())
    train = passengers.query("data_split == 'train'")
    importances = by_feature.mean()
    reconstructed_log_odds = by_id["contribution"].sum() + by_id["base_value"].first()
    np.testing.assert_allclose(
        reconstructed_log_odds, passengers["log_odds"], atol=1e-9
    )
    np.testing.assert_allclose(shap["base_value"], train["log_odds"].mean())
    np.testing.assert_allclose(importances["shapley_importance"], importances["size"])
    assert len(importances) == 7 and importances[
        "model_importance"
    ].sum() == pytest.approx(1)
    assert importances["shapley_importance"].idxmax() == "sex"

    def log_loss(probabilities) -> float:
        return -np.log(
            probabilities.where(train["survived"] == 1, 1 - probabilities)
        ).mean()

    baseline_rates = train.groupby(["sex", "travel_class"])["survived"].transform(
        "mean"
    )
    assert log_loss(1 / (1 + np.exp(-train["log_odds"]))) < log_loss(baseline_rates)


def expected_prediction(
    nodes: dict, tree: int, node_id: int, row: np.ndarray, subset: set[int]
) -> float:
    """Return a tree's expected prediction given a feature subset, weighting other features' splits by row count."""
    node = nodes[tree, node_id]
    if node.leftChild < 0:
        return node.prediction
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    left_fraction = nodes[tree, node.leftChild].rawCount / node.rawCount
    left_weight = (
        float(row[feature] <= threshold) if feature in subset else left_fraction
    )
    left, right = (
        expected_prediction(nodes, tree, child, row, subset)
        for child in (node.leftChild, node.rightChild)
    )
    return left_weight * left + (1 - left_weight) * right


@pytest.mark.parametrize("averaged", [False, True], ids=["boosted", "forest"])
def test_tree_shap_matches_brute_force_shapley_values(spark, tmp_path, averaged):
    a, b, c = (F.sin(F.col("id") * k) for k in (1, 2.3, 3.7))
    columns = {"a": a, "b": b, "c": c, "y": a * b + c}
    df, _ = build_training_set(
        spark.range(200).withColumns(columns),
        F.array(a, b, c),
        "y",
        ["id"],
        keep=["a", "b", "c"],
    )
    model = (random_forest(4, 2, 3) if averaged else boosted_trees(4, 0.5, 3)).fit(df)
    model.save(str(tmp_path / "model"))
    nodes = {
        (tree, node.id): node
        for tree, node in spark.read.parquet(f"{tmp_path}/model/data").collect()
    }
    weights = np.array(model.treeWeights) / (3 if averaged else 1)

    def predict(row: np.ndarray, subset: set[int]) -> float:
        return sum(
            weight * expected_prediction(nodes, tree, 0, row, subset)
            for tree, weight in enumerate(weights)
        )

    shap_df = with_contributions(model, df.where("id < 6"))
    result = to_pandas(
        build_contribution_table(shap_df, ["a", "b", "c"], ["id"]), "id", "feature"
    )
    predictions = to_pandas(
        model.transform(df.where("id < 6")).select("id", "prediction"), "id"
    )["prediction"]
    np.testing.assert_allclose(result["prediction"].groupby("id").first(), predictions)
    for _, group in result.groupby("id"):
        row = group["feature_value"].to_numpy()
        for feature, contribution in enumerate(group["contribution"]):
            subsets = [
                set(s)
                for size in range(3)
                for s in combinations({0, 1, 2} - {feature}, size)
            ]
            marginals = [
                (predict(row, s | {feature}) - predict(row, s)) / math.comb(2, len(s))
                for s in subsets
            ]
            assert contribution == pytest.approx(sum(marginals) / 3)
