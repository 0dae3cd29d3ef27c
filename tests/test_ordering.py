"""Tests for row indexes, running totals and quantiles against brute force, with groups spanning many partitions."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import ordering, quantiles
from tallyloom.operators.ordering import with_running_totals, with_row_index
from tests.support import to_pandas

FRACTIONS = [
    Fraction(0),
    Fraction(1, 1000),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(9, 10),
    Fraction(1),
]


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with a hot key covering about half the rows, a null key and many rare keys."""
    rng = np.random.default_rng(0)
    groups = rng.choice(
        ["hot"] * 200 + [None] * 40 + [f"g{i}" for i in range(160)], 3000
    )
    return pd.DataFrame(
        {"id": np.arange(3000), "g": groups, "x": rng.normal(size=3000).round(2)}
    )


def test_row_index_is_contiguous_and_follows_sort_order(spark, skewed, many_partitions):
    indexed_df, n_rows = with_row_index(
        spark.createDataFrame(skewed), [F.desc("x"), "id"], "position"
    )
    expected = skewed.sort_values(["x", "id"], ascending=[False, True])["id"].tolist()
    assert n_rows == len(skewed)
    assert to_pandas(indexed_df, "position")["id"].to_dict() == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(("by", "slice_rows"), [(["g"], 1), ([], 1), (["g"], 10_000)])
def test_running_totals_accumulate_across_slices(
    spark, skewed, many_partitions, monkeypatch, by, slice_rows
):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", slice_rows)
    totals = to_pandas(
        with_running_totals(spark.createDataFrame(skewed), by, F.col("id"), ["x"]), "id"
    )
    groups = skewed.groupby(skewed["g"].fillna("") if by else np.zeros(len(skewed)))[
        "x"
    ]
    np.testing.assert_allclose(
        totals["x_before"], groups.cumsum() - skewed["x"], atol=1e-9
    )
    np.testing.assert_allclose(totals["x_total"], groups.transform("sum"), atol=1e-9)


def test_group_quantiles_match_numpy(spark, skewed, many_partitions, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
    probabilities = {f"q{i}": fraction for i, fraction in enumerate(FRACTIONS)}
    result = quantiles.compute_group_quantiles(
        spark.createDataFrame(skewed), ["g"], "x", probabilities
    ).fillna("", "g")
    expected = (
        skewed.fillna("")
        .groupby("g")["x"]
        .quantile([float(f) for f in FRACTIONS])
        .unstack()
    )
    np.testing.assert_allclose(to_pandas(result, "g"), expected, atol=1e-12)


@pytest.mark.parametrize("interpolate", [True, False])
def test_column_quantiles_converge_on_pathological_distributions(
    spark, monkeypatch, interpolate
):
    monkeypatch.setattr(quantiles, "RESOLVE_ROWS", 5)
    monkeypatch.setattr(quantiles, "PARTS", 64)
    rng, n = np.random.default_rng(1), 2001
    columns = {
        "far_from_zero": 1e12 + rng.random(n),
        "all_magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "mostly_zero": np.where(rng.random(n) < 0.7, 0.0, rng.normal(size=n)),
        "adjacent": 1 + rng.integers(0, 4, n) * np.finfo(float).eps,
        "holes": np.where(
            rng.random(n) < 0.5, rng.choice([math.nan, math.inf], n), rng.random(n)
        ),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "empty", F.lit(math.nan)
    )
    result = quantiles.compute_column_quantiles(df, df.columns, FRACTIONS, interpolate)
    assert list(result) == list(columns)
    for name, values in columns.items():
        method = "linear" if interpolate else "lower"
        expected = np.quantile(
            values[np.isfinite(values)], [float(f) for f in FRACTIONS], method=method
        )
        np.testing.assert_allclose(
            result[name], expected, rtol=1e-12 if interpolate else 0, err_msg=name
        )


def test_quantiles_and_row_index_handle_empty_input(table):
    empty_df = table([], "g string, x double")
    assert quantiles.compute_column_medians(empty_df, ["x"]) == {"x": None}
    assert quantiles.compute_group_quantiles(
        empty_df, ["g"], "x", quantiles.QUARTILES
    ).isEmpty()
    assert with_row_index(empty_df, ["x"], "position")[1] == 0
