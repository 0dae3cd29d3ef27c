"""Tests for gradient boosting on blocks of binned rows."""

import re

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyloom.features.binning import Binning
from tallyloom.models import boosting
from tallyloom.models.trees import PooledBoosting, boosted_trees, build_training_set
from tallyloom.operators.partitioning import repartition_by_id
from tallyloom.sources.scratch import checkpoint
from tests.support import assert_same_rows

FEATURES = ["a", "b", "c"]
SETTINGS = {"max_depth": 3, "learning_rate": 0.3, "n_estimators": 12}


@pytest.fixture(scope="module")
def rows(spark):
    a, b, c = (F.col("id") % n for n in (7, 11, 13))
    return spark.range(2500).withColumns(
        {"a": a, "b": b, "c": c, "y": a * b + 3 * c + F.sin("id")}
    )


@pytest.mark.parametrize(
    ("partition_rows", "direct_tasks", "gamma"), [(10_000, 200, 0.0), (400, 1, 8.0)]
)
def test_trees_match_spark_ml_regardless_of_partitioning(
    rows, monkeypatch, partition_rows, direct_tasks, gamma
):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 150)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 10)
    monkeypatch.setattr(boosting, "MAX_DIRECT_TASKS", direct_tasks)
    train_df, _ = build_training_set(
        rows, F.array(*FEATURES), "y", ["id"], keep=FEATURES
    )
    expected = (
        boosted_trees(**SETTINGS, gamma=gamma).setMinInstancesPerNode(60).fit(train_df)
    )
    actual = PooledBoosting.fit(
        rows, FEATURES, "y", 60, partition_rows=partition_rows, gamma=gamma, **SETTINGS
    )
    assert actual.transform(train_df).columns == [*train_df.columns, "prediction"]
    assert_same_rows(
        *(
            model.transform(train_df).select("id", "prediction")
            for model in (actual, expected)
        )
    )
    np.testing.assert_allclose(
        actual.ensemble.featureImportances.toArray(),
        expected.featureImportances.toArray(),
    )


def test_reloaded_model_gives_same_predictions_without_shuffle_or_join(rows, tmp_path):
    model = PooledBoosting.fit(rows, FEATURES, "y", **SETTINGS | {"n_estimators": 2})
    model.save(str(tmp_path / "model"))
    scored_df = PooledBoosting.load(str(tmp_path / "model")).transform(rows)
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert sorted(scored_df.collect()) == sorted(model.transform(rows).collect())


def test_predicts_constant_label_exactly(rows):
    model = PooledBoosting.fit(
        rows.withColumn("y", F.lit(2.5)),
        FEATURES,
        "y",
        **SETTINGS | {"n_estimators": 2},
    )
    assert {row.prediction for row in model.transform(rows).collect()} == {2.5}


def test_trees_match_spark_ml_with_sampled_split_thresholds(spark):
    a, b, c = (F.sin(F.col("id") * k) for k in (1, 2.37, 3.711))
    df = spark.range(40_000).withColumns(
        {"a": a, "b": b, "c": c, "y": a * b + F.exp(3 * c)}
    )
    actual = PooledBoosting.fit(
        df, FEATURES, "y", max_bins=64, **SETTINGS | {"n_estimators": 4}
    )
    bin_cols = actual.binning.outputs
    agg_df = (
        actual.binning.transform(df)
        .groupBy(*bin_cols)
        .agg(F.avg("y").alias("label"), F.count("*").alias("weight"))
    )
    agg_df = checkpoint(
        repartition_by_id(agg_df, bin_cols, 1).withColumn(
            "features", array_to_vector(F.array(*bin_cols))
        )
    )
    expected = (
        boosted_trees(max_bins=64, **SETTINGS | {"n_estimators": 4})
        .setWeightCol("weight")
        .fit(agg_df)
    )
    assert agg_df.count() > 10_000
    assert_same_rows(
        *(
            model.transform(agg_df).select(*bin_cols, "prediction")
            for model in (actual.ensemble, expected)
        )
    )


def test_codegen_for_many_bins_stays_below_jit_method_size_limit(spark):
    df = spark.range(5).withColumns(
        {name: F.sin(F.col("id") + i) for i, name in enumerate("abcdef")}
    )
    binned_df = Binning(
        dict.fromkeys("abcdef", [k / 64 for k in range(1, 64)])
    ).transform(df)
    code = spark._jvm.PythonSQLUtils.explainString(
        binned_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    "cuts", [[], [-2.5, 0.0, 0.0, 1.0, 1.0, 7.0], [-5e-324, 1 - 2**-53]]
)
def test_bin_index_counts_cuts_strictly_below_finite_value(table, cuts):
    values = [
        -1e308,
        -2.5,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1 - 2**-53,
        1.0,
        1 + 2**-52,
        7.0,
        1e308,
    ]
    df = table(
        list(enumerate([*values, None, np.nan, np.inf, -np.inf])),
        "no int, `x.y` double",
    )
    actual = [
        row["x.y_bin"] for row in sorted(Binning({"x.y": cuts}).transform(df).collect())
    ]
    assert (
        actual
        == [1 + sum(cut < value for cut in cuts) for value in values] + [None] * 4
    )


def test_parallel_fits_share_available_cores(spark, rows, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    original_grow, task_counts = boosting._grow, []

    def record_task_count(residuals, *args):
        task_counts.append(residuals._stored[-1].getNumPartitions())
        return original_grow(residuals, *args)

    monkeypatch.setattr(boosting, "_grow", record_task_count)
    train_df = checkpoint(
        rows.select(
            *FEATURES, F.col("y").alias("label"), F.lit(1).alias("weight")
        ).repartition(4)
    )
    fit_args = train_df, FEATURES, [range(12)] * 3, 2, 0.3, 1
    single_fit, parallel_fit = (
        boosting.BinnedBoosting.fit(*fit_args, parallel_fits=n_fits)
        for n_fits in (1, 2)
    )
    assert task_counts == [4, 2]
    np.testing.assert_allclose(parallel_fit.trees[0][1], single_fit.trees[0][1])
