"""Tests for conditional, deterministic and compressed repartitioning."""

from pyspark.sql import functions as F

from tallyloom.features.selection import select_by_model
from tallyloom.operators import partitioning
from tests.support import assert_same_rows


def test_repartitions_only_when_partitions_are_few_and_large(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_PARTITION_ROWS", 10)
    oversized = spark.range(0, 100, 1, 1)
    small = spark.range(0, 5, 1, 1)
    balanced = spark.range(0, 100, 1, 6)
    assert (
        partitioning.repartition_if_underparallelized(
            oversized, ["id"]
        ).rdd.getNumPartitions()
        == 10
    )
    assert partitioning.repartition_if_underparallelized(small, ["id"]) is small
    assert partitioning.repartition_if_underparallelized(balanced, ["id"]) is balanced


def test_repartition_by_id_is_independent_of_input_partitioning(spark):
    inputs = spark.range(100), spark.range(100).repartition(3).sortWithinPartitions(
        F.desc("id")
    )
    first, second = (
        partitioning.repartition_by_id(df, ["id"], 50_000).collect() for df in inputs
    )
    assert first == second


def test_importances_are_independent_of_core_count(spark, monkeypatch):
    a, b = F.sin("id"), F.cos(F.col("id") * 7.7)
    df = spark.range(80_000).withColumns({"a": a, "b": b, "y": a * b + a})
    rankings = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        rankings.append(
            select_by_model(df.repartition(cores), ["a", "b"], "y", ["id"]).collect()
        )
    assert rankings[0] == rankings[1]


def test_compressed_repartition_matches_builtin_rows_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "PACKING_BYTES", 1)
    df = spark.range(0, 25_000, 1, 2).selectExpr(
        "nullif(id % 900, 0) AS key",
        "elt(int(id % 3) + 1, 'é', '', NULL) AS text",
        "date_add(DATE '2022-01-01', int(id % 5)) AS day",
        "timestamp_seconds(id % 4) AS moment",
        "CASE id % 4 WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') WHEN 2 THEN 0.1D END AS amount",
    )
    results = partitioning.repartition_compressed(df, 5, ["key"]), df.repartition(
        5, "key"
    )
    assert_same_rows(
        *(result.withColumn("partition", F.spark_partition_id()) for result in results)
    )
    assert (
        partitioning.repartition_compressed(df.filter("key < 0"), 5, ["key"]).collect()
        == []
    )
