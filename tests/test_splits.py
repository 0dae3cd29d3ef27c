"""Check that samples and splits have exact sizes and are independent of partitioning and row order."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import splits
from tallyloom.plans.housing.preparation import housing_train_test_split
from tallyloom.plans.orders.preparation import sample_by_fraction
from tallyloom.project import Project
from tests.support import assert_same_rows, to_pandas, query


def assert_stratified(pdf, stratum_col: str, test_fraction: Fraction) -> None:
    is_test = pdf["data_split"] == "test"
    assert is_test.sum() == math.ceil(len(pdf) * test_fraction)
    for _, group in is_test.groupby(pdf[stratum_col].fillna(-1)):
        assert (
            math.floor(len(group) * test_fraction)
            <= group.sum()
            <= math.ceil(len(group) * test_fraction)
        )


@pytest.mark.parametrize(
    "max_thresholds", [200, 2], ids=["by thresholds", "by sorting"]
)
def test_stratified_split_is_exact_and_independent_of_partitioning(
    spark, monkeypatch, max_thresholds
):
    monkeypatch.setattr(splits, "MAX_THRESHOLDS", max_thresholds)
    df = spark.range(1003).withColumn(
        "s", F.when(F.col("id") % 3 > 0, F.floor(F.log2("id")))
    )
    first_df, second_df = (
        splits.random_split(input_df, ["id"], 0.33, seed=5, stratum=F.col("s"))
        for input_df in (df, df.repartition(3).sortWithinPartitions(F.desc("id")))
    )
    assert_stratified(to_pandas(first_df), "s", Fraction(33, 100))
    assert_same_rows(first_df, second_df)


def test_exceeding_max_thresholds_reassigns_at_most_one_row_per_stratum(spark):
    stratum = F.least(F.floor(F.col("id") / 13), F.lit(splits.MAX_THRESHOLDS))
    ids_before, ids_after = (
        set(
            to_pandas(
                splits.random_split(spark.range(n), ["id"], 0.2, 0, stratum).where(
                    "data_split = 'test'"
                )
            )["id"]
        )
        for n in (13 * splits.MAX_THRESHOLDS, 13 * splits.MAX_THRESHOLDS + 1)
    )
    changed_strata = [row_id // 13 for row_id in ids_before ^ ids_after]
    assert len(ids_after) == len(ids_before) + 1 and len(changed_strata) == len(
        set(changed_strata)
    )


@pytest.mark.parametrize(("n_rows", "n_drawn"), [(0, 0), (4, 0), (25, 2), (35, 4)])
def test_sample_size_is_rounded_half_to_even(spark, n_rows, n_drawn):
    assert (
        splits.sample_exact(spark.range(n_rows), ["id"], 0.1, seed=0).count() == n_drawn
    )


def test_samples_are_uniform_and_differ_by_seed(spark):
    first_ids, second_ids = (
        set(
            to_pandas(splits.sample_exact(spark.range(40_000), ["id"], 0.1, seed))["id"]
        )
        for seed in (0, 1)
    )
    assert all(
        900 < sum(row_id // 10_000 == quartile for row_id in first_ids) < 1100
        for quartile in range(4)
    )
    assert 300 < len(first_ids & second_ids) < 500


def test_sequential_split_produces_contiguous_folds(spark):
    rows = (
        splits.sequential_split(spark.range(11), ["id"], 0.2, folds=3)
        .orderBy("id")
        .collect()
    )
    assert [row.fold for row in rows] == [0, 0, 0, 1, 1, 1, 2, 2, None, None, None]
    assert [row.data_split for row in rows] == ["train"] * 8 + ["test"] * 3


def test_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_split(spark.range(3), ["id"], 20, seed=0)


def test_order_sample_preserves_row_values(spark, data):
    sample = sample_by_fraction(spark, data).toArrow()
    ledger_sql = "SELECT row_id, customername, sku, unit_price FROM order_ledger"
    assert sample.num_rows == round(query(data, ledger_sql).num_rows / 10)
    assert_same_rows(
        sample,
        query(data, f"{ledger_sql} SEMI JOIN drawn USING (row_id)", drawn=sample),
    )


def test_housing_split_is_stratified_and_saved(spark, config):
    split = housing_train_test_split(spark, config).toArrow()
    assert_stratified(to_pandas(split), "income_cat", Fraction(1, 5))
    income_cat_sql = """
        SELECT row_id, if(isfinite(median_income) AND median_income > 0, least(ceil(median_income / 1.5), 5), NULL)::INT
            AS income_cat
        FROM housing_blocks
    """
    assert_same_rows(
        split.drop_columns("data_split"), query(config.data_dir, income_cat_sql)
    )
    catalog = Project(spark, config).catalog
    blocks_sql = (
        "SELECT * EXCLUDE (data_split) FROM housing_blocks JOIN split USING (row_id)"
    )
    for name in ("train", "test"):
        expected = query(
            config.data_dir, f"{blocks_sql} WHERE data_split = '{name}'", split=split
        )
        assert_same_rows(
            catalog.load(f"{name}/housing/features"),
            expected.drop_columns("median_house_value"),
        )
        assert_same_rows(
            catalog.load(f"{name}/housing/target"),
            expected.select(["row_id", "median_house_value"]),
        )
