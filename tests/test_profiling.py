"""Tests that check approximate or non-unique profiling results against exact computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.exploration import exploration_tables
from tallyloom.operators import cleaning, distributions, health
from tallyloom.operators.association import (
    compute_correlation_ratio,
    compute_pairwise_correlations,
)
from tallyloom.operators.fingerprint import compare_versions
from tallyloom.operators.profiling import numeric_profile
from tallyloom.operators.views import ViewSpec
from tallyloom.plans.housing.exploration import density_curves
from tallyloom.plans.orders import profile
from tallyloom.plans.predictions.evaluation import (
    error_density_by_feature,
    percentage_error_density,
    residual_density,
)
from tallyloom.plans.ratings.exploration import (
    explore_filtered_means,
    ratings_fingerprint,
)
from tallyloom.project import Project
from tests.support import (
    assert_same_rows,
    to_pandas,
    collect_as_map,
    get_sample_dir,
    run_reference_sql,
)


def assert_density_matches(curve, values) -> None:
    values = values[np.isfinite(values)].to_numpy()
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.tau**0.5
    )
    np.testing.assert_allclose(curve["x"], grid, atol=1e-9)
    np.testing.assert_allclose(curve["density"], exact, atol=0.001 * exact.max())


def test_housing_densities(spark, data):
    curves = to_pandas(density_curves(spark, data), "column_name", "point_no")
    for name, values in to_pandas(run_reference_sql(data, "block_values")).groupby(
        "column_name"
    )["v"]:
        assert_density_matches(curves.loc[name], values)


def test_error_densities(spark, data):
    preds = to_pandas(run_reference_sql(data, "judged_cases")).query(
        "task != 'multiclass'"
    )
    preds = preds.assign(
        outcome=preds["flag"].where(preds["task"] == "regression", preds["cell"])
    )
    positive_actuals = preds.query("task == 'regression' and actuals > 0")
    plans = [
        (
            error_density_by_feature,
            preds,
            ["task", "model_name", "outcome"],
            "unit_cost",
        ),
        (
            residual_density,
            preds.query("task == 'regression'").eval("ae = abs(miss)"),
            ["model_name", "band"],
            "ae",
        ),
        (
            percentage_error_density,
            positive_actuals.eval("ape = abs(miss) / actuals"),
            ["model_name", "band"],
            "ape",
        ),
    ]
    for plan, pdf, keys, measure in plans:
        curves = to_pandas(plan(spark, data), *keys, "point_no")
        groups = {
            key: group
            for key, group in pdf.groupby(keys)[measure]
            if group[np.isfinite(group)].nunique() > 1
        }
        assert len(curves) == 200 * len(groups)
        for key, values in groups.items():
            assert_density_matches(curves.loc[key], values)


def test_density_is_accurate_with_extreme_outliers(spark):
    values = (
        F.when(F.col("id") == 0, -4e5).when(F.col("id") == 1, 1e6).otherwise(F.randn(0))
    )
    df = spark.range(20_000).select(F.lit("g").alias("g"), values.alias("v"))
    assert_density_matches(
        to_pandas(distributions.estimate_kernel_density(df, ["g"], "v"), "point_no"),
        to_pandas(df)["v"],
    )


def test_variable_summary_counts_are_exact(spark, data):
    ledger = run_reference_sql(data, "ledger_lines")
    summary = profile.variable_summary(spark, data).collect()
    assert len(summary) == ledger.num_columns
    for name, data_type, n_values, n_unique, sample in summary:
        values = ledger[name].drop_null().to_pylist()
        assert (n_values, n_unique) == (len(values), len(set(values)))
        assert {"string": str, "double": float, "int": int, "bigint": int}[data_type](
            sample
        ) in values


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    by_unit = to_pandas(run_reference_sql(data, "ledger_lines")).groupby(
        "business_unit"
    )
    estimates = to_pandas(
        profile.distinct_counts_approx(spark, data), "business_unit", "column_name"
    )
    exact = by_unit.nunique().stack().sort_index()
    assert (
        estimates["n_values"].tolist() == by_unit.count().stack().sort_index().tolist()
    )
    assert (abs(estimates["approx_unique"].to_numpy() - exact) <= 0.03 * exact).all()


def test_approx_percentiles_are_within_rank_tolerance(spark, data):
    ledger = to_pandas(run_reference_sql(data, "ledger_lines"))
    for unit, name, percent, n_values, value in profile.percentile_table_approx(
        spark, data
    ).collect():
        values = (
            ledger.loc[ledger["business_unit"] == unit, name]
            .dropna()
            .sort_values()
            .to_numpy()
        )
        assert n_values == len(values)
        assert (
            np.abs(np.flatnonzero(values == value) + 1 - n_values * percent / 100).min()
            <= 0.001 * n_values + 1
        )


def test_numeric_profile_matches_with_and_without_small_groups(spark):
    df = spark.range(300).select(
        F.when(F.col("id") % 5 > 0, F.col("id") % 3).alias("g"), F.sin("id").alias("x")
    )
    assert_same_rows(
        *[
            numeric_profile(df, ["x"], ["g"], small_groups=enabled)
            for enabled in (True, False)
        ]
    )


def test_columns_are_duplicates_only_if_equal_in_every_row(table):
    rows = [
        (1.0, 1.0, 2.0, 1, 1.0),
        (2.0, 2.0, 1.0, 2, 2.0),
        (None, math.nan, None, None, math.inf),
    ]
    result = health.find_duplicate_columns(
        table(rows, "a double, same double, turned double, whole int, again double")
    )
    assert result == {"same": "a", "again": "a"}


def test_fingerprint_depends_on_content_but_not_row_order(table):
    schema = "a string, b string, x double"
    rows = [("p", None, math.nan), ("ab", "c", 1.0), ("ab", "c", 1.0)]
    versions = {
        "original": rows,
        "reversed": rows[::-1],
        "null moved": [(None, "p", math.nan), *rows[1:]],
        "null as empty": [("p", "", math.nan), *rows[1:]],
        "boundary moved": [rows[0], *[("a", "bc", 1.0)] * 2],
        "other copies": [rows[0], *rows[:2]],
    }
    result = compare_versions(
        {name: table(records, schema) for name, records in versions.items()}, "original"
    )
    assert {row.variant for row in result.where("same_as_original").collect()} == {
        "original",
        "reversed",
    }
    assert result.select("fingerprint").distinct().count() == 5


def test_fingerprint_changes_with_source_data(spark, data):
    before, rerun, after = (
        ratings_fingerprint(spark, path).first()
        for path in [get_sample_dir()] * 2 + [data]
    )
    assert before == rerun and before.fingerprint != after.fingerprint


def test_correlation_ratio_edge_cases(table):
    df = table(
        [("a", "x", None, 1.0), ("b", "x", None, 3.0)],
        "all string, one string, no string, y double",
    )
    result = collect_as_map(
        compute_correlation_ratio(df, ["all", "one", "no"], "y"), "column_name", "eta"
    )
    assert result == {"all": 1.0, "one": 0.0, "no": 0.0}


def test_correlations_between_two_lists_of_columns(table):
    df = table(
        [(1.0, 6.0, 5.0), (2.0, 4.0, 5.0), (3.0, 2.0, None)],
        "x double, y double, flat double",
    )
    result = compute_pairwise_correlations(df, ["x"], ["y", "flat"]).select(
        "column_b", "n_pairs", "covariance", "is_high"
    )
    assert sorted(result.collect()) == [("flat", 2, 0.0, False), ("y", 3, -2.0, True)]


def test_histogram_bins_are_shared_by_all_groups(table):
    df = table(
        [("a", 0.0), ("a", 1.0), ("b", 10.0), ("b", math.nan)], "g string, x double"
    )
    result = sorted(distributions.histogram(df, ["g"], "x", bins=2).collect())
    assert result == [("a", 1, 0.0, 5.0, 2), ("b", 2, 5.0, 10.0, 1)]


def test_exploration_supports_arbitrary_tables(spark, config):
    df = spark.range(60).select(
        "id", F.sin("id").alias("tv.local"), (F.col("id") * 2.0).alias("net sales")
    )
    report = Project(spark, config).write_report(
        "any", exploration_tables(df, "net sales", ids=["id"])
    )
    assert report["health"].first().n_rows == 60
    assert collect_as_map(report["key_drivers"], "column_name", "association")[
        "net sales"
    ] == pytest.approx(1)
    assert report["top_levels"].isEmpty()


def test_view_combines_conditions_with_or(table):
    df = table(
        [(1, "a", "x", 1.0), (1, "b", "y", 2.0), (1, "b", "x", 4.0)],
        "day int, p string, q string, v double",
    )
    view = ViewSpec(
        "day", {"v": "sum"}, conditions={"p": ["a"], "q": ["y"]}, combiner="OR"
    )
    assert view.run(df).collect() == [(1, 2, 3.0)]


def test_view_uses_predicate_pushdown_and_column_pruning(spark, data, capsys):
    explore_filtered_means(spark, data).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(genre" in plan and "title" not in plan


def test_deduplicate_by_key_keeps_one_intact_row_per_key(table):
    schema = "key string, no int, x string, y string"
    df = table([("k", 1, None, "a"), ("k", 2, "b", None), (None, 3, "c", "c")], schema)
    deduped = {
        keep: set(cleaning.deduplicate_by_key(df, ["key"], "no", keep).collect())
        for keep in ("first", "last")
    }
    assert deduped["first"] == {("k", 1, None, "a"), (None, 3, "c", "c")}
    assert deduped["last"] == {("k", 2, "b", None), (None, 3, "c", "c")}


def test_normalize_column_names_rejects_collisions(table):
    with pytest.raises(ValueError, match="unit_price"):
        cleaning.normalize_column_names(table([], "UnitPrice int, `unit price` int"))
