"""Tests for stratified group folds and grouped cross-validation."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators.folds import (
    allocate_groups_to_folds,
    split_by_group,
    with_group_folds,
)
from tallyloom.plans.passengers.models import grouped_cross_validation
from tallyloom.project import Project
from tests.support import to_pandas
from tests.test_selection import load_labelled_passengers

CLASS_COUNT_STRATEGY = st.tuples(st.integers(0, 12), st.integers(0, 12)).filter(any)


@pytest.fixture(scope="module")
def families(spark):
    """Return skewed data: one group holds a tenth of the rows, about a seventh have no group, and one class is rare."""
    row_id = F.col("id")
    family = F.when(row_id < 1000, -1).when(row_id % 7 > 0, F.floor(F.pow(row_id, 0.8)))
    label = F.when(row_id % 50 == 0, "rare").when(
        F.pmod(F.hash(F.coalesce(family, row_id)), F.lit(3)) == 0, "yes"
    )
    return spark.range(10_000).withColumns({"family": family, "label": label})


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        CLASS_COUNT_STRATEGY, st.sampled_from([1, 1, 2, 3, 7, 50, 10**9]), min_size=1
    ),
    st.integers(2, 7),
)
def test_fold_imbalance_is_at_most_twice_largest_group_size(groups, n_folds):
    quotas = allocate_groups_to_folds(
        [dict(enumerate(class_counts)) for class_counts in groups],
        list(groups.values()),
        [1] * n_folds,
        seed=0,
    )
    counts = quotas.T @ np.array(list(groups))
    assert list(quotas.sum(axis=1)) == list(groups.values()) and quotas.min() >= 0
    assert np.abs(counts - counts.mean(axis=0)).max() <= 2 * max(map(sum, groups))


def test_folds_balance_skewed_groups_regardless_of_partitioning(
    families, many_partitions
):
    def assign_folds(df, seed: int) -> pd.DataFrame:
        return to_pandas(
            with_group_folds(df, ["id"], F.col("family"), "label", [1] * 5, seed), "id"
        )

    result = assign_folds(families, 0)
    counts = pd.crosstab(result["fold"], result["label"].fillna("none"))
    assert (
        result.groupby("family")["fold"].nunique().max() == 1
        and (counts.max() - counts.min()).max() <= 1
    )
    assert result.equals(assign_folds(families.repartition(7, F.hash("id")), 0))
    assert (result["fold"] == assign_folds(families, 1)["fold"]).mean() < 0.35


def test_group_split_is_stratified_by_class(families):
    result = to_pandas(
        split_by_group(families, ["id"], F.col("family"), "label", test_share=0.3)
    )
    assert result.groupby("family")["data_split"].nunique().max() == 1
    test_fractions = (
        (result["data_split"] == "test").groupby(result["label"].fillna("none")).mean()
    )
    np.testing.assert_allclose(test_fractions, 0.3, atol=0.005)


def test_cross_validation_returns_out_of_fold_predictions(spark, config):
    result = to_pandas(grouped_cross_validation(spark, config), "passenger_id")
    passengers = (
        load_labelled_passengers(config.data_dir).set_index("passenger_id").sort_index()
    )
    ticketed = result[~result["ticket"].str.strip(" ").isin(["", "-", "NA"])]
    assert (
        result["ticket"].equals(passengers["ticket"])
        and ticketed.groupby("ticket")["fold"].nunique().max() == 1
    )

    complete_cases = passengers.dropna(
        subset=["age", "relatives", "fare", "sex", "travel_class"]
    )
    indicators = [
        complete_cases["sex"] == "male",
        complete_cases["travel_class"] == "second",
        complete_cases["travel_class"] == "third",
    ]
    x = np.column_stack(
        [
            np.ones(len(complete_cases)),
            complete_cases[["age", "relatives", "fare"]],
            *indicators,
        ]
    )
    y = complete_cases["survived"]
    assert result["probability"].dropna().index.equals(complete_cases.index)
    for fold, fold_pdf in result.loc[complete_cases.index].groupby("fold"):
        train_mask = (result.loc[complete_cases.index, "fold"] != fold).to_numpy()
        betas = np.zeros(x.shape[1])
        for _ in range(15):
            probs = 1 / (1 + np.exp(-x @ betas))
            betas += np.linalg.solve(
                x.T * (train_mask * probs * (1 - probs)) @ x,
                x.T @ (train_mask * (y - probs)),
            )
        np.testing.assert_allclose(
            fold_pdf["probability"], probs[~train_mask], atol=1e-6
        )

    report = Project(spark, config).report("survival_grouped_validation")
    sizes = to_pandas(report["fold_sizes"], "fold", "survived")
    metrics = to_pandas(report["metrics"])
    assert list(sizes["n_rows"]) == list(result.groupby(["fold", "survived"]).size())
    is_correct = (result["probability"].dropna() > 0.5) == y
    expected = [*is_correct.groupby(result["fold"]).mean(), is_correct.mean()]
    assert list(metrics.sort_values("fold")["accuracy"]) == pytest.approx(expected)
