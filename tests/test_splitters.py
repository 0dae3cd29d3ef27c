"""Check splitters against their definitions and cross-validation against ordinary least squares."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.evaluation.validation import validate, validate_linear
from tallyloom.models.fixed_effects import FixedEffects
from tallyloom.models.linear import LinearModel
from tallyloom.operators.splitters import (
    PART,
    Split,
    CrossValidationSplits,
    k_fold,
    leave_one_group_out,
    build_rolling_origin_splits,
)
from tallyloom.plans.housing import FEATURES, TARGET_COL
from tallyloom.plans.housing.validation import housing_cross_validation
from tallyloom.project import Project
from tallyloom.sources.local import ResultTooLargeError
from tests.support import assert_same_rows, to_pandas, query, track_rows_read


@pytest.fixture(scope="module")
def shops(spark):
    """Build skewed data: one shop has a third of the rows, many have a single row, and some rows have a null shop."""
    row_id = F.col("id")
    shop = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id > 900, row_id)
        .when(row_id % 11 > 0, row_id % 7)
    )
    x, noise = (F.hash(row_id, F.lit(salt)) / 2**31 for salt in (1, 2))
    columns = {
        "shop": shop,
        "x": x + F.zeroifnull(shop % 5),
        "area": F.zeroifnull(shop) * 0.1,
    }
    return (
        spark.range(1003)
        .withColumns(columns)
        .withColumn("y", 2 * F.col("x") - F.zeroifnull(shop % 5) * 9 + noise)
    )


def ids(splits: CrossValidationSplits) -> list[tuple[list[int], ...]]:
    return [
        tuple(sorted(row.id for row in df.collect()) for df in train_test_pair)
        for train_test_pair in splits
    ]


def test_folds_are_balanced_per_stratum_and_independent_of_partitioning(
    shops, many_partitions
):
    def assign_folds(df, seed: int) -> pd.DataFrame:
        return to_pandas(k_fold(df, ["id"], 4, F.col("shop"), seed).test_rows(), "id")

    actual = assign_folds(shops, 0)
    counts = pd.crosstab(actual["split_no"], actual["shop"].fillna(-2))
    assert list(actual.index) == list(range(1003)) and list(counts.sum(axis=1)) == [
        251,
        251,
        251,
        250,
    ]
    assert (counts.max() - counts.min()).max() == 1
    assert actual.equals(assign_folds(shops.repartition(7, F.hash("id")), 0))
    assert (actual["split_no"] == assign_folds(shops, 1)["split_no"]).mean() < 0.35


@pytest.mark.parametrize(("gap", "window"), [(0, None), (2, 7), (5, 5)])
def test_rolling_origin_trains_only_on_past_data(table, gap, window):
    ages = [age for age in range(30) if age % 7 != 3] * 2
    rows = [
        (row_id, date(2024, 3, 10) - timedelta(age)) for row_id, age in enumerate(ages)
    ]
    splits = build_rolling_origin_splits(
        table([*rows, (-1, None)], "id long, day date"), F.col("day"), 3, 5, gap, window
    )

    def get_ids_by_age(min_age: int, n_days: int) -> list[int]:
        return [
            row_id
            for row_id, age in enumerate(ages)
            if min_age <= age < min_age + n_days
        ]

    expected = [
        (get_ids_by_age(offset + 5 + gap, window or 99), get_ids_by_age(offset, 5))
        for offset in (10, 5, 0)
    ]
    assert ids(splits) == expected
    assert splits.sizes().first() == (
        1,
        "2024-02-25/2024-02-29",
        *map(len, expected[0]),
    )


def test_each_group_is_left_out_once(table):
    df = table(enumerate(["b", None, "", "b", 'é"']), "id long, zone string")
    splits = leave_one_group_out(df, F.col("zone"))
    assert ids(splits) == [
        ([0, 1, 3, 4], [2]),
        ([1, 2, 4], [0, 3]),
        ([0, 1, 2, 3], [4]),
    ]


def test_rejects_invalid_splits(shops, table):
    with pytest.raises(ValueError, match="Two or more"):
        k_fold(shops, ["id"], 1)
    with pytest.raises(ResultTooLargeError):
        leave_one_group_out(shops, F.col("id"))
    with pytest.raises(ValueError, match="No row has a day"):
        build_rolling_origin_splits(table([], "day date"), F.col("day"), 2, 7)
    with pytest.raises(ValueError, match="that they train on"):
        CrossValidationSplits(
            shops.withColumn(PART, F.lit(0)), [Split("all", [0], [0])]
        )


def test_linear_validation_scans_input_at_most_twice_for_arbitrary_splits(shops):
    df, rows_read = track_rows_read(shops, "id")
    overlapping = [
        Split("late", [0, 1], [2, 3]),
        Split("odd", [0, 2, 7], [1, 3]),
        Split("none", [0], []),
    ]
    splits = CrossValidationSplits(
        df.withColumn(PART, F.nullif(F.col("id") % 6, F.lit(5))), overlapping
    )
    actual = validate_linear(splits, ["x", "area"], "y").predictions.toArrow()
    assert rows_read.value <= 2 * 1003
    expected_df = validate(
        splits, partial(LinearModel.fit, features=["x", "area"], target="y")
    ).predictions
    assert_same_rows(actual, expected_df.select(*actual.column_names))


def test_fixed_effects_match_dummy_variable_regression(shops):
    model = FixedEffects.fit(shops.where("id < 950"), "shop", ["x", "area"], "y")
    actual = to_pandas(
        model.transform(shops.withColumn("group_mean", F.lit("clash"))), "id"
    )
    train_pdf = actual.query("id < 950").dropna(subset="shop")
    design = np.column_stack(
        [train_pdf["x"], pd.get_dummies(train_pdf["shop"])]
    ).astype(float)
    betas = np.linalg.lstsq(design, train_pdf["y"])[0]
    assert model.betas == pytest.approx({"x": betas[0], "area": 0}) and betas[
        0
    ] == pytest.approx(2, abs=0.1)
    np.testing.assert_allclose(train_pdf["yhat"], design @ betas, atol=1e-9)
    assert actual["yhat"].notna().equals(actual["shop"].isin(train_pdf["shop"]))


def test_housing_predictions_are_out_of_fold_for_each_scheme(spark, config):
    metrics = to_pandas(housing_cross_validation(spark, config), "scheme", "split_no")
    blocks = to_pandas(query(config.data_dir, "FROM housing_blocks"), "row_id")
    blocks = blocks[np.isfinite(blocks[[*FEATURES, TARGET_COL]]).all(axis=1)]
    design = np.column_stack(
        [np.ones(len(blocks)), blocks[FEATURES] / blocks[FEATURES].std()]
    )
    actual = to_pandas(
        Project(spark, config).report("house_value_validation")["predictions"],
        "scheme",
        "row_id",
    )
    assert actual.loc["blocks"].index.equals(blocks.index) and actual.loc[
        "squares"
    ].index.equals(blocks.index)
    assert actual.loc["zones"].index.equals(blocks["ocean_proximity"].dropna().index)
    grid_cells = [blocks["east_km"] // 10, blocks["north_km"] // 10]
    assert actual.loc["squares"].groupby(grid_cells)["split_no"].nunique().max() == 1

    for split_key, group in actual.groupby(["scheme", "split_no"]):
        held_out = blocks.index.isin(group.index.get_level_values("row_id"))
        expected = (
            design[held_out]
            @ np.linalg.lstsq(design[~held_out], blocks[TARGET_COL][~held_out])[0]
        )
        np.testing.assert_allclose(group["yhat"], expected, rtol=1e-6)
        expected_metrics = (
            (~held_out).sum(),
            held_out.sum(),
            np.abs(expected - group[TARGET_COL]).mean(),
        )
        assert list(
            metrics.loc[split_key, ["n_train", "n_test", "mae"]]
        ) == pytest.approx(expected_metrics)
