"""Tests for univariate feature selection and monotonic weight-of-evidence (WoE) binning."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.features.monotone import (
    TREND_SIGNS,
    Bin,
    MonotoneWoeBinning,
    pool_adjacent_violators,
)
from tallyloom.plans.passengers.exploration import (
    feature_selection_by_test,
    monotone_woe_binning,
)
from tallyloom.project import Project
from tests.support import to_pandas, query


def load_labelled_passengers(data_dir: str) -> pd.DataFrame:
    return to_pandas(
        query(data_dir, "FROM passenger_list WHERE survived IN (0, 1)")
    ).replace([np.inf, -np.inf], np.nan)


def chi_square(levels: pd.Series, classes: pd.Series) -> tuple[float, int]:
    observed = pd.crosstab(levels, classes).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum(), math.prod(
        size - 1 for size in observed.shape
    )


def variance_ratio(values: pd.Series, groups: pd.Series) -> tuple[float, int]:
    means = values.groupby(groups).transform("mean")
    dof = len(values) - groups.nunique()
    return ((means - values.mean()) ** 2).sum() / (groups.nunique() - 1) / (
        ((values - means) ** 2).sum() / dof
    ), dof


def test_passenger_statistics_match_reference_formulas(spark, data):
    results = to_pandas(feature_selection_by_test(spark, data), "feature")
    passengers = load_labelled_passengers(data)
    assert (
        list(results.index[results["test_name"] == "f"]) == ["age", "fare", "relatives"]
        and len(results) == 9
    )
    for name, result in results.iterrows():
        non_null = passengers.dropna(subset=name)
        expected = (variance_ratio if result["test_name"] == "f" else chi_square)(
            non_null[name], non_null["survived"]
        )
        assert tuple(result[["n_rows", "statistic", "dof"]]) == pytest.approx(
            (len(non_null), *expected)
        )
    assert results.loc["sex", "selected"] and not results.loc["full_name", "selected"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=7,
    )
)
def test_pool_adjacent_violators_matches_exhaustive_search(counts):
    def merge_bins(cuts: tuple) -> list[Bin]:
        spans = pairwise([0, *cuts, len(counts)])
        return [
            Bin(start, stop - 1, *map(sum, zip(*counts[start:stop])))
            for start, stop in spans
        ]

    def squared_error(bins: list[Bin]) -> Fraction:
        return sum(
            b.n_negative * b.rate**2 + b.n_positive * (1 - b.rate) ** 2 for b in bins
        )

    candidates = [
        merge_bins(cuts)
        for size in range(len(counts))
        for cuts in combinations(range(1, len(counts)), size)
    ]
    for sign in TREND_SIGNS.values():
        monotonic = [
            bins
            for bins in candidates
            if all(sign * a.rate < sign * b.rate for a, b in pairwise(bins))
        ]
        assert pool_adjacent_violators(candidates[-1], sign) == min(
            monotonic, key=squared_error
        )


def test_scorecard_bins_are_monotonic_and_reproduced_by_saved_transformer(
    spark, config
):
    result = to_pandas(monotone_woe_binning(spark, config), "feature", "bin_no")
    project = Project(spark, config)
    binning = project.artifact("survival_scorecard_bins").load(MonotoneWoeBinning)
    binned = to_pandas(
        binning.transform(
            project.catalog.load("raw/passengers").where("survived IN (0, 1)")
        )
    )
    assert to_pandas(binning.summary(spark), "feature", "bin_no").equals(result)
    for name, group in result.groupby("feature"):
        bins = binned.replace([np.inf, -np.inf], np.nan).groupby(f"{name}_bin")
        counts = pd.crosstab(binned[f"{name}_bin"], binned["survived"])
        np.testing.assert_array_equal(group[["n_negative", "n_positive"]], counts)
        np.testing.assert_array_equal(
            group[["min_value", "max_value"]], bins[name].agg(["min", "max"])
        )
        proportions = counts.where(counts > 0) / counts.sum()
        np.testing.assert_allclose(
            group["woe"], np.log(proportions[0] / proportions[1])
        )
        np.testing.assert_allclose(group["woe"].fillna(0), bins[f"{name}_woe"].first())
        assert (
            TREND_SIGNS[group["direction"].iloc[0]]
            * group.query("bin_no > 0")["woe"].dropna().diff().iloc[1:]
            < 0
        ).all()


def test_binning_defaults_to_rising_on_ties_and_respects_explicit_direction(table):
    df = table(
        [(x, x, None, y) for x, y in [(1, 0), (2, 1), (3, 0)] * 4],
        "tied int, given int, empty double, y int",
    )
    binning = MonotoneWoeBinning.fit(
        df, ["tied", "given", "empty"], "y", directions={"given": "falling"}
    )
    assert (
        binning.cuts == {"tied": [1], "given": [2], "empty": []}
        and binning.directions["tied"] == "rising"
    )
