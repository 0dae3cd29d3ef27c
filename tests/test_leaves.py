"""Tests for summing over the leaves of tree ensembles."""

import numpy as np
from pyspark.sql import functions as F

from tallyloom.models import leaves
from tallyloom.models.tree_shap import with_contributions
from tallyloom.models.trees import boosted_trees, build_training_set
from tests.support import to_pandas


def test_shap_values_from_lookup_tables_match_per_leaf_evaluation(spark, monkeypatch):
    a, b, c, d = (F.sin(F.col("id") * k) for k in (1, 2.3, 3.7, 5.9))
    train_df, _ = build_training_set(
        spark.range(400).withColumn("y", a * b + c * d + a),
        F.array(a, b, c, d),
        "y",
        ["id"],
    )
    model = boosted_trees(3, 0.5, 6).fit(train_df)

    def compute_contributions() -> np.ndarray:
        return np.stack(
            to_pandas(
                with_contributions(model, train_df).select("id", "contributions"), "id"
            )["contributions"]
        )

    with monkeypatch.context() as patch:
        patch.setattr(leaves, "_cases", None)
        expected = compute_contributions()
    for max_entries in (0, 1500):
        monkeypatch.setattr(leaves, "MAX_TABLE_ENTRIES", max_entries)
        np.testing.assert_allclose(compute_contributions(), expected, atol=1e-12)
