"""Tests for feature transformers: fitting, transforming new data, saving and loading."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tallyloom.features.binning import Binning
from tallyloom.features.encoding import HashedOneHot, OneHot, TargetEncoding
from tallyloom.features.numeric import Imputation, OutlierTreatment, Ratios, Scaling
from tallyloom.features.selection import select_by_model
from tallyloom.features.step import FunctionEstimator
from tallyloom.operators import joins
from tallyloom.plans.housing.exploration import (
    feature_selection_by_model,
    house_value_key_drivers,
)
from tallyloom.plans.housing.preparation import (
    housing_feature_prep,
    supervised_binning,
    with_income_band,
)
from tallyloom.project import Config, Project
from tests.support import assert_same_rows, to_pandas, collect_as_map, run_reference_sql

SCHEMA = "x double, level string, y double"


@pytest.fixture
def train(table):
    return table(
        [
            (1.0, "b", 1.0),
            (2.0, "b", 3.0),
            (4.0, "a", 5.0),
            (9.0, "a", 7.0),
            (math.inf, None, 9.0),
        ],
        SCHEMA,
    )


@pytest.fixture
def new(table):
    return table([(None, None, 0.0), (17.0, "unseen", 0.0), (5.0, "b", 0.0)], SCHEMA)


def values(df, col_name: str) -> list:
    return [row[col_name] for row in df.collect()]


def test_imputation_uses_fitted_median_and_smallest_mode(train, new):
    assert Imputation.fit(train, ["x"], ["level"]).transform(new).first() == (
        3.0,
        "a",
        0.0,
    )


def test_scaling_does_not_clip_and_is_invertible(train, new):
    scaler = Scaling.min_max(train, ["x"], -1, 1)
    assert values(scaler.transform(new), "x") == [None, 3.0, 0.0]
    assert values(scaler.inverse_transform(scaler.transform(new)), "x") == [
        None,
        17.0,
        5.0,
    ]
    assert values(Scaling.standard(new, ["y"]).transform(new), "y") == [0.0] * 3


@pytest.mark.parametrize(
    ("action", "expected"),
    [("cap", [None, 10.5, 5.0]), ("replace", [None, 4.0, 5.0]), ("drop", [None, 5.0])],
)
def test_outlier_actions(train, new, action, expected):
    assert (
        values(OutlierTreatment.fit(train, ["x"], "iqr", action).transform(new), "x")
        == expected
    )


def test_one_hot_encodes_unseen_levels_as_zeros(train, new):
    encoder = OneHot.fit(train, ["level"])
    assert collect_as_map(encoder.names, "position", "feature") == {
        0: "level_a",
        1: "level_b",
    }
    assert values(encoder.transform(new), "indicators") == [[0, 0], [0, 0], [0, 1]]


def test_rare_and_unseen_levels_are_hashed_instead_of_dropped(spark):
    level = F.when(F.col("id") < 100, "common").otherwise(F.col("id").cast("string"))
    df = spark.range(700).select("id", level.alias("level"))
    encoder = HashedOneHot.fit(
        df.where("id < 600"), ["level"], own_levels=1, hashed_levels=8
    )
    indicators = np.array(values(encoder.transform(df).orderBy("id"), "indicators"))
    assert encoder.sources == ["level"] * 9
    assert (
        (indicators.sum(axis=1) == 1).all()
        and indicators[:100, 0].all()
        and indicators[100:, 1:].any(axis=0).all()
    )


def test_housing_pipeline_handles_high_cardinality_and_new_rows_after_reload(
    spark, table, tmp_path
):
    rows = [(i, *[float(i + 1)] * 9, f"zone{i}") for i in range(2001)]
    schema = Project(spark, str(tmp_path)).catalog.dataset("raw/housing").schema
    table(rows, schema).write.parquet(f"{tmp_path}/housing_blocks.parquet")
    config = Config(str(tmp_path), f"{tmp_path}/work")
    features = collect_as_map(
        housing_feature_prep(spark, config).where("row_id = 7"),
        "feature",
        "feature_value",
    )
    assert len(features) == 12 + 2001 and [
        name for name, value in features.items() if value == 1
    ] == ["ocean_proximity_zone7"]

    loaded_model = (
        Project(spark, config).artifact("housing_features").load(PipelineModel)
    )
    new_row = loaded_model.transform(
        with_income_band(table([(0, None, *[8.0] * 8, "unseen")], schema))
    ).first()
    assert (new_row.east_km, new_row.north_km) == pytest.approx(
        (0, features["north_km"])
    ) and new_row.indicators == [0] * 2001


def test_ratios_inverse_transform_restores_input(train):
    ratios = Ratios({"r": ("x", "y")})
    assert_same_rows(ratios.inverse_transform(ratios.transform(train)), train)


def test_target_encoding_matches_across_inline_broadcast_and_shuffle_lookups(
    spark, monkeypatch
):
    levels = [
        F.nullif(F.col("id") % n, F.lit(0)).cast("string").alias(f"by_{n}")
        for n in (3, 70)
    ]
    df = spark.range(100).select("id", *levels, F.sin("id").alias("y"))
    inline_encoder = TargetEncoding.fit(df, ["by_3", "by_70"], "y")
    assert list(inline_encoder.inline) == ["by_3", "by_70"]
    join_encoder = replace(inline_encoder, inline={})
    assert_same_rows(join_encoder.transform(df), inline_encoder.transform(df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    assert_same_rows(join_encoder.transform(df), inline_encoder.transform(df))


def test_target_encoding_broadcasts_levels_up_to_size_limit(spark, monkeypatch, capsys):
    level = F.nullif(F.col("id") % 40 + 10, F.lit(10)).cast("string")
    df = spark.range(100).select("id", level.alias("level"), F.sin("id").alias("y"))
    inline_encoder = TargetEncoding.fit(df, ["level"], "y")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", 1000)
    encoded_df = replace(inline_encoder, inline={}).transform(df)
    encoded_df.explain()
    assert "limit=18" in capsys.readouterr().out
    assert_same_rows(encoded_df, inline_encoder.transform(df))


def test_reloaded_pipeline_matches_fitted_pipeline(train, new, tmp_path):
    stages = [
        FunctionEstimator(TargetEncoding.fit, ["level"], "y"),
        FunctionEstimator(Imputation.fit, ["x"]),
        Ratios({"r": ("x", "y")}),
    ]
    model = Pipeline(stages=stages).fit(train)
    model.save(str(tmp_path / "pipeline"))
    result_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(new)
    assert_same_rows(result_df, model.transform(new))
    assert values(result_df, "level") == pytest.approx(
        [5.0, 5.0, 5 - 3 / (1 + math.exp(-1))]
    )


def within_bin_sum_of_squares(target: pd.Series, bins) -> float:
    return ((target - target.groupby(bins).transform("mean")) ** 2).sum()


def test_supervised_cuts_minimize_within_bin_sum_of_squares(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": np.repeat(np.arange(10.0), 20)})
    pdf["y"] = np.repeat(rng.normal(size=10), 20) + rng.normal(size=200)
    cuts = Binning.supervised(
        spark.createDataFrame(pdf), ["x"], "y", max_bins=3, min_share=0.2
    ).cuts["x"]
    valid_cuts = [
        pair for pair in combinations(range(9), 2) if min(np.diff([-1, *pair, 9])) >= 2
    ]
    assert tuple(cuts) == min(
        valid_cuts,
        key=lambda pair: within_bin_sum_of_squares(
            pdf["y"], np.searchsorted(pair, pdf["x"])
        ),
    )


def test_supervised_housing_bins_are_contiguous_and_no_worse_than_quartiles(
    spark, data
):
    result = to_pandas(supervised_binning(spark, data), "feature", "bin_no")
    pairs = to_pandas(run_reference_sql(data, "block_values")).dropna()
    for feature, bins in result.groupby("feature"):
        feature_pdf = pairs[pairs["column_name"] == feature]
        cuts = bins["upper_edge"].to_numpy()[:-1]
        target_by_bin = feature_pdf["y"].groupby(
            np.searchsorted(cuts, feature_pdf["v"])
        )
        assert bins["lower_edge"].tolist()[1:] == list(cuts) and len(bins) <= 8
        assert bins["n_rows"].tolist() == target_by_bin.count().tolist() and bins[
            "n_rows"
        ].min() >= 0.05 * len(feature_pdf)
        np.testing.assert_allclose(bins["mean_target"], target_by_bin.mean())
        quartile_bins = np.searchsorted(
            feature_pdf["v"].quantile([0.25, 0.5, 0.75]), feature_pdf["v"]
        )
        assert within_bin_sum_of_squares(
            feature_pdf["y"], target_by_bin.ngroup()
        ) <= within_bin_sum_of_squares(feature_pdf["y"], quartile_bins)


def test_random_forest_ranks_income_first(spark, data):
    ranking = to_pandas(feature_selection_by_model(spark, data), "place")
    assert ranking.loc[1, "feature"] == "median_income"
    assert (
        ranking["importance"].sum() == pytest.approx(1)
        and ranking["importance"].is_monotonic_decreasing
    )
    assert (ranking["selected"] == (ranking["importance"] >= 1 / 8)).all()


def test_all_key_driver_scores_rank_income_first(spark, data):
    scores = to_pandas(house_value_key_drivers(spark, data), "column_name")
    assert set(scores.drop(columns="kind").idxmax()) == {"median_income"}
    assert (
        scores.loc["ocean_proximity", "kind"] == "text"
        and 0 < scores.loc["ocean_proximity", "association"] < 1
    )
    assert (scores.loc["ocean_proximity", ["adjusted_gain", "importance"]] > 0).all()


def test_select_by_model_supports_classification(spark):
    df = spark.range(300).withColumns(
        {"signal": F.sin("id"), "noise": F.cos(F.col("id") * 7.7)}
    )
    labelled_df = df.withColumn("label", (F.col("signal") > 0).cast("int"))
    ranking_df = select_by_model(
        labelled_df, ["noise", "signal"], "label", ["id"], classes=True
    )
    assert collect_as_map(ranking_df, "feature", "selected") == {
        "signal": True,
        "noise": False,
    }
