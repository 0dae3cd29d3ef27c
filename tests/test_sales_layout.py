"""Tests for the storage layout of the sales data and its train/test splits."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from tallyloom.project import Project

ROWS_PER_BUCKET = 150


@pytest.mark.parametrize("n_rows", [0, 1000])
@pytest.mark.parametrize("key", ["cleaned/orders", "train/sales/target"])
def test_row_count_is_read_from_parquet_footers(
    spark, config, monkeypatch, key, n_rows
):
    catalog = Project(spark, config).catalog
    count_queries = []
    with pytest.raises(FileNotFoundError):
        catalog.n_rows(key)
    saved_df = catalog.save(
        spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS row_id"), key
    )
    count = type(saved_df).count
    monkeypatch.setattr(
        type(saved_df),
        "count",
        lambda df: count_queries.append(df.groupBy().count()) or count(df),
    )
    assert catalog.n_rows(key) == n_rows
    assert (
        "PushedAggregation: [COUNT(*)]"
        in count_queries[0]._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize(
    "key",
    ["cleaned/orders", "cleaned/sales", "train/sales/features", "test/sales/features"],
)
def test_high_cardinality_sku_column_is_dictionary_encoded(spark, config, key):
    df = spark.range(0, 80_000, 1, 1).selectExpr(
        "id AS row_id", "sha2(string(id div 4), 256) AS sku"
    )
    (file,) = Project(spark, config).catalog.save(df, key, n_buckets=1).inputFiles()
    row_group = pq.read_metadata(file).row_group(0)
    row_id = row_group.column(0)
    sku = row_group.column(1)
    assert sku.has_dictionary_page and "PLAIN" not in sku.encodings
    assert not row_id.has_dictionary_page
