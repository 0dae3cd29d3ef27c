"""Test key-driver tables built from shared joint counts against row-based operators."""

import pytest
from pyspark.sql import functions as F

from tallyloom.exploration import key_driver_scores, key_driver_tables
from tallyloom.features.selection import RandomForestConfig, driver_importances
from tallyloom.functions.columns import categorical_columns, numeric_columns
from tallyloom.operators import association, distributions, profiling
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.crosstabs import Crosstabs
from tallyloom.project import load
from tallyloom.session import run_concurrently
from tallyloom.sources.reports import Report
from tests.support import assert_same_rows, collect_as_map, track_rows_read


@pytest.mark.parametrize(
    ("target", "classes"), [("age", False), ("travel_class", True)]
)
def test_key_driver_tables_scan_input_three_times(
    spark, data, tmp_path, target, classes
):
    df = load(spark, data, "raw/passengers").drop("full_name", "ticket")
    # Both targets have missing values, and one feature is entirely null.
    cols_with_nulls = {
        "travel_class": F.nullif("travel_class", F.lit("second")),
        "unknown": F.lit(None).cast("double"),
    }
    df, id_cols = df.withColumns(cols_with_nulls), ["passenger_id"]
    tracked_df, rows_read = track_rows_read(df, *id_cols)
    profile = ValueCountProfile(tracked_df.drop(*id_cols), target=target)
    report = Report.write(
        spark, str(tmp_path), key_driver_tables(tracked_df, profile, id_cols, classes)
    )
    assert rows_read.value == 3 * df.count()

    numeric = numeric_columns(df, [*id_cols, target])
    categorical = categorical_columns(df, [target])
    expected = {
        "information_gains": lambda: association.adjusted_gains(
            df, numeric + categorical, target, classes
        )
    }
    if classes:
        expected["boxes"] = lambda: distributions.compute_class_boxplot_stats(
            df, numeric, target
        )
        expected["class_level_counts"] = lambda: profiling.compute_level_counts(
            df, categorical, [target]
        ).dropna()
    else:
        expected["boxes"] = lambda: distributions.compute_boxplot_stats(
            df, categorical, target
        )
        expected["scatter_grids"] = lambda: distributions.compute_scatter_grid(
            df, numeric, target
        )
        expected["associations"] = lambda: key_driver_scores(df.drop(*id_cols), target)
    assert set(report.names) == {*expected, "model_importances"}
    run_concurrently(
        spark,
        [
            lambda name=name: assert_same_rows(report[name], expected[name]())
            for name in expected
        ],
    )
    importances = collect_as_map(report["model_importances"], "feature", "importance")
    assert set(importances) == {*numeric, *categorical} and sum(
        importances.values()
    ) == pytest.approx(1)


def test_random_forest_uses_only_labelled_rows_and_respects_config(table):
    # The label is determined by `kind` and nearly independent of `size`. Unlabelled rows have a much larger `size`.
    labelled_rows = [(i, i % 7, "abc"[i % 3], 0.1 if i % 3 else 0.7) for i in range(70)]
    df = table(
        labelled_rows + [(-i, 1000, "d", None) for i in range(1, 99)],
        "id int, size int, kind string, y float",
    )
    profile = ValueCountProfile(df, target="y")
    size_stats = profile.among_labelled()["size"]
    assert (size_stats.n_labelled, size_stats.labelled_median, size_stats.x_high) == (
        70,
        3,
        6,
    )
    assert size_stats.cuts == [0, 1, 2, 2, 3, 4, 4, 5, 6]

    def compute_kind_importance(forest_config: RandomForestConfig) -> float:
        return collect_as_map(
            driver_importances(df, profile, ["id"], True, forest_config),
            "feature",
            "importance",
        )["kind"]

    assert compute_kind_importance(RandomForestConfig(n_trees=3, max_depth=3)) > 0.9
    assert (
        compute_kind_importance(
            RandomForestConfig(n_trees=3, max_depth=3, own_levels=0, hashed_levels=1)
        )
        == 0
    )


def test_empty_input_has_zero_information_gain(table):
    crosstabs = Crosstabs(
        ValueCountProfile(table([], "x double, t string, y double"), target="y"),
        ["x", "t"],
        classes=False,
    )
    assert collect_as_map(
        crosstabs.adjusted_gains(), "column_name", "information_gain"
    ) == {"x": 0, "t": 0}
    assert crosstabs.scatter_grids().isEmpty() and crosstabs.boxes().isEmpty()
