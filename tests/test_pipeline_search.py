"""Tests for pipeline search in imbalanced classification."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tallyloom.features.encoding import HashedOneHot
from tallyloom.models.trees import FeatureVectorAssembler, build_training_set

PARAM_GRIDS = {"logistic": {"regParam": [0.1, 1.0], "maxIter": [3]}}


def test_sparse_one_hot_vectors_match_dense_vectors(spark):
    level = F.when(F.col("id") % 9 > 0, F.col("id") % 40).cast("string")
    df = spark.range(300).withColumns({"level": level, "y": F.col("id") % 2})
    one_hot = HashedOneHot.fit(df, ["level"])
    values = FeatureVectorAssembler(["id"]).values()
    dense_df, _ = build_training_set(
        one_hot.transform(df), values, "y", ["id"], partition_rows=100
    )
    sparse_df, _ = build_training_set(
        df, values, "y", ["id"], partition_rows=100, one_hot=one_hot
    )
    for actual, expected in zip(sparse_df.collect(), dense_df.collect(), strict=True):
        assert actual.id == expected.id and list(actual.features.toArray()) == list(
            expected.features
        )
        assert len(actual.features.indices) == (actual.id > 0) + (actual.id % 9 > 0)
