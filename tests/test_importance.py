"""Tests for permutation importance and multilabel metrics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.evaluation.multilabel import multilabel_metrics
from tallyloom.evaluation.permutation import (
    log_loss,
    permutation_importances,
    permute_features,
    predict_with_permutations,
)
from tallyloom.models.linear import LinearModel
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    strong, weak, noise, error = (F.sin(F.col("id") * k) for k in (1, 2.3, 3.7, 91.7))
    text = F.when(F.col("id") % 5 > 0, F.col("id").cast("string"))
    columns = {
        "strong": strong,
        "weak": weak,
        "noise": noise,
        "text": text,
        "y": 3 * strong + weak + error / 5,
    }
    return spark.range(4000).withColumns(columns)


def test_feature_permutation_is_random_and_independent_of_partitioning(
    rows, many_partitions
):
    permuted_df = permute_features(rows, "id", ["text", "weak"])
    original = to_pandas(rows, "id")
    assert_same_rows(
        permuted_df,
        permute_features(rows.repartition(5, F.hash("id")), "id", ["text", "weak"]),
    )
    actual = to_pandas(permuted_df, "feature", "id")
    for name in ("text", "weak"):
        donor_ids = actual.loc[name, "donor_id"]
        assert sorted(donor_ids) == list(original.index)
        assert actual.loc[name, original.columns].equals(
            original.assign(**{name: original[name][donor_ids].to_numpy()})
        )
    correlations = np.corrcoef(
        [original.index, *actual["donor_id"].unstack().to_numpy()]
    )
    np.testing.assert_allclose(correlations, np.eye(3), atol=0.06)


def test_noise_feature_has_near_zero_importance_in_saved_model(rows, tmp_path):
    features = ["strong", "weak", "noise"]
    LinearModel.fit(rows.where("id < 1000"), features, "y").save(
        str(tmp_path / "model")
    )
    models = {"linear": LinearModel.load(str(tmp_path / "model"))}
    predictions = predict_with_permutations(
        rows.where("id >= 1000"), models, "id", features, "y", F.col("yhat")
    )
    actual = to_pandas(permutation_importances(predictions), "place")
    # Permuting a feature increases the MSE by twice its term's variance, and a sine wave has variance 1/2.
    assert list(actual["feature"]) == features and list(
        actual["importance"]
    ) == pytest.approx([9, 1, 0], 0.07, 1e-4)


def test_classifier_importance_with_log_loss(table):
    schema = "model_name string, feature string, actual double, yhat double, yhat_shuffled double"
    predictions = table([("m", "x", 1.0, 0.8, 0.4), ("m", "x", 0.0, 0.5, 0.75)], schema)
    assert permutation_importances(
        predictions, log_loss
    ).first().importance == pytest.approx(np.log(2))


def test_multilabel_metrics_match_hand_computed_values(table):
    def make_labels_df(*label_sets: str):
        return table(
            [
                (case, label)
                for case, labels in enumerate(label_sets)
                for label in labels
            ],
            "case int, label string",
        )

    metrics = multilabel_metrics(
        make_labels_df("aab", "c", "a", ""),
        make_labels_df("ab", "a", "", "d"),
        [],
        "case",
        "label",
    ).first()
    assert tuple(metrics) == pytest.approx(
        (4, 1 / 4, 1 / 4, 1 / 4, 1 / 4, 2 / 4, (1 / 2 + 1) / 4, (2 / 2 + 1) / 4)
    )
