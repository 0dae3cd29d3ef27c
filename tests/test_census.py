"""Test report tables built from shared value counts, and wide correlation tables, against row-based operators."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.exploration import (
    exploration_tables,
    health_tables,
    key_driver_scores,
    segment_tables,
)
from tallyloom.functions.columns import categorical_columns
from tallyloom.functions.missing import nullify_missing
from tallyloom.operators import (
    association,
    distributions,
    health,
    joins,
    partitioning,
    profiling,
)
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.outliers import find_zscore_outliers
from tallyloom.operators.reshape import unpivot_numeric
from tallyloom.project import load
from tallyloom.session import run_concurrently
from tallyloom.sources.reports import Report
from tests.support import (
    assert_same_rows,
    to_pandas,
    collect_as_map,
    count_shuffled_rows,
    track_rows_read,
)

IDS = ["airing_id", "air_date"]
MEASURES = ["duration", "tvr", "reach", "user_rating"]


def assert_report_tables(report: Report, spark, expected: dict) -> None:
    expected_tables = run_concurrently(
        spark, [lambda build=build: build().toArrow() for build in expected.values()]
    )
    for name, expected_table in zip(expected, expected_tables):
        assert_same_rows(report[name], expected_table)


def test_full_report_scans_input_at_most_five_times(spark, data, tmp_path):
    airings_df = load(spark, data, "raw/ratings")
    tracked_df, rows_read = track_rows_read(airings_df, "airing_id")
    report = Report.write(
        spark, str(tmp_path), exploration_tables(tracked_df, "tvr", IDS)
    )
    features_df = airings_df.drop(*IDS)
    assert len(report.names) == 12 and 0 < rows_read.value <= 5 * airings_df.count()
    expected = {
        "health": lambda: health.summarize_data_quality(airings_df),
        "variables": lambda: profiling.summarize_columns(airings_df),
        "missing_values": lambda: health.missing_values(airings_df),
        "outliers": lambda: health.count_outliers(airings_df),
        "numeric_profile": lambda: profiling.numeric_profile(airings_df, MEASURES),
        "densities": lambda: distributions.compute_density_curves(airings_df, MEASURES),
        "normality": lambda: profiling.rank_by_normality(airings_df, MEASURES),
        "top_levels": lambda: profiling.top_levels(
            features_df, categorical_columns(features_df)
        ),
        "key_drivers": lambda: key_driver_scores(features_df, "tvr"),
    }
    assert_report_tables(report, spark, expected)


def test_segment_tables_match_reference_results(spark, data, tmp_path):
    airings_df = load(spark, data, "raw/ratings").drop("airing_id")
    by = ["channel"]
    keys = ["channel", "column_name"]
    report = Report.write(spark, str(tmp_path), segment_tables(airings_df, by, "tvr"))
    df = nullify_missing(airings_df, ["NA"], by)
    n_outliers = F.count("*").alias("n_outliers")
    expected = {
        "outliers": lambda: find_zscore_outliers(df, MEASURES, by, by)
        .groupBy(*keys)
        .agg(n_outliers),
        "numeric_profile": lambda: profiling.numeric_profile(df, MEASURES, by),
        "densities": lambda: distributions.estimate_kernel_density(
            unpivot_numeric(df, MEASURES, by), keys, "value", 25
        ),
        "normality": lambda: profiling.normality(df, MEASURES, by),
        "top_levels": lambda: profiling.top_levels(
            df, categorical_columns(df, by), by=by
        ),
        "key_drivers": lambda: key_driver_scores(df, "tvr", by),
    }
    assert_report_tables(report, spark, expected)

    missing_counts = to_pandas(report["missing_values"], *keys)["n_missing"]
    quality = to_pandas(report["health"], "channel")
    pairs = to_pandas(
        report["correlation_and_covariance"], "channel", "column_a", "column_b"
    )
    for name, group in to_pandas(df).set_index("channel").groupby("channel"):
        assert missing_counts[name].to_dict() == group.isna().sum().to_dict()
        assert tuple(quality.loc[name]) == pytest.approx(
            (len(group), group.isna().mean(axis=None), group.duplicated().mean())
        )
        covariances = (
            group[MEASURES].cov(min_periods=2).unstack()[pairs.loc[name].index]
        )
        np.testing.assert_allclose(
            pairs.loc[name, "covariance"], covariances, atol=1e-9
        )


def test_value_counts_shuffle_small_segments_once(spark):
    measures = [f"rand({i}) AS x{i}" for i in range(5)]
    profile = ValueCountProfile(
        spark.range(2000).selectExpr("id % 100 AS segment", *measures),
        ["segment"],
        target="x0",
    )
    assert count_shuffled_rows(profile._count_values("x0")) == 2000


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
@pytest.mark.parametrize("large", ["a", None])
def test_large_segments_stay_distributed_without_losing_rows(
    spark, table, monkeypatch, large, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(partitioning, "GATHERED_CELLS", 100)
    segments = [large] * 400 + [
        None if large else "a",
        "",
        "NA",
        *map(str, range(97)),
    ] * 2
    df = table(
        [(name, i % 5 or None) for i, name in enumerate(segments)],
        "segment string, x int",
    )
    small_groups_df, large_groups_df = partitioning.split_by_group_size(df, ["segment"])
    assert [row.segment for row in large_groups_df.collect()] == [large] * 400
    assert small_groups_df.rdd.getNumPartitions() == 12
    assert_same_rows(small_groups_df.union(large_groups_df), df)
    profile_df = ValueCountProfile(df, ["segment"]).numeric_profile(["x"])
    assert_same_rows(profile_df, profiling.numeric_profile(df, ["x"], ["segment"]))


def test_segmented_profile_of_empty_input_returns_empty_tables(table):
    profile = ValueCountProfile(
        table([], "segment string, x double"), ["segment"], target="x"
    )
    assert profile.missing_values().isEmpty() and profile.densities(["x"]).isEmpty()


def test_kernel_density_shuffles_bins_but_not_grid_points(spark, many_partitions):
    df = spark.range(2000).selectExpr("nullif(id % 100, 0) AS segment", "rand(0) AS x")
    assert (
        count_shuffled_rows(
            distributions.estimate_kernel_density(df, ["segment"], "x", 50)
        )
        <= 2 * 2000 + 100
    )


@pytest.mark.parametrize("by", [[], ["segment"]])
def test_kernel_density_keeps_zero_density_grid_points(table, by):
    df = table(
        [(None, 0.0)] * 999 + [(None, 1.0), (None, None)], "segment string, x double"
    )
    curve = collect_as_map(
        distributions.estimate_kernel_density(df, by, "x", 5), "x", "density"
    )
    assert {x: density > 0 for x, density in curve.items()} == {
        0: True,
        0.25: True,
        0.5: False,
        0.75: True,
        1: True,
    }


def test_profile_of_empty_input_reports_all_columns(table):
    profile = ValueCountProfile(table([], "x double, t string"))
    assert collect_as_map(profile.missing_values(), "column_name", "n_missing") == {
        "x": 0,
        "t": 0,
    }
    assert health_tables(profile)["health"]().collect() == [(0, 2, 1, None, None, 0)]


def test_profile_detects_duplicate_columns_with_different_missing_markers(table):
    rows = [
        ("a", "a", "b", 0.0, -0.0),
        ("b", "b", "a", np.nan, None),
        ("NA", None, None, 2.0, 2.0),
    ] * 2
    rows = table(
        rows, "t string, t_copy string, t_shuffled string, x double, x_copy double"
    )
    tables = health_tables(ValueCountProfile(rows, markers=["NA"]))
    duplicates = collect_as_map(
        tables["duplicate_columns"]().dropna(), "column_name", "duplicate_of"
    )
    assert duplicates == {"t_copy": "t", "x_copy": "x"}
    assert tables["health"]().collect() == [(6, 5, 2, 1 / 3, 0.5, 2)]


def test_wide_correlation_table_uses_pairwise_complete_observations(spark):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.normal(size=(500, 60)) @ rng.normal(size=(60, 60))
    wide_pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.2, np.nan, values)
    ).add_prefix("c")
    actual = association.compute_pairwise_correlations(
        spark.createDataFrame(pa.Table.from_pandas(wide_pdf)), list(wide_pdf)
    )
    assert "Generate" not in actual._jdf.queryExecution().executedPlan().toString()
    actual = to_pandas(actual, "column_a", "column_b")
    not_null = wide_pdf.notna().astype(int)
    for name, expected in {
        "n_pairs": not_null.T @ not_null,
        "covariance": wide_pdf.cov(),
        "correlation": wide_pdf.corr(),
    }.items():
        np.testing.assert_allclose(
            actual[name], expected.stack()[actual.index], atol=1e-8
        )


def test_matrix_correlations_match_row_based_correlations(spark, data, monkeypatch):
    airings_df = load(spark, data, "raw/ratings")
    row_based_df = association.compute_pairwise_correlations(
        airings_df, MEASURES, by=["channel"]
    )
    monkeypatch.setattr(association, "MAX_PAIRS_AS_ROWS", 0)
    assert_same_rows(
        association.compute_pairwise_correlations(airings_df, MEASURES, by=["channel"]),
        row_based_df,
    )
