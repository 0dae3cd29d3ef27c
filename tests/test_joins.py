"""Tests for lookup joins, join cardinality validation and join key profiling."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import joins
from tallyloom.operators.keys import profile_join, compute_table_sizes
from tests.support import assert_same_rows, collect_as_map


@pytest.fixture
def facts(table):
    keys = ["hot"] * 50 + [None] * 20 + ["unlisted"] * 10 + [f"k{i}" for i in range(20)]
    return table(enumerate(keys), "id int, key string")


@pytest.fixture
def dimension(table):
    return table(
        [("hot", 1), (None, 2), *[(f"k{i}", i) for i in range(10, 30)]],
        "key string, value int",
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
@pytest.mark.parametrize(
    ("how", "null_safe"), [("left", True), ("left", False), ("inner", False)]
)
def test_lookup_matches_plain_join_for_each_strategy(
    facts, dimension, monkeypatch, broadcast_bytes, how, null_safe
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    condition = (
        facts.key.eqNullSafe(dimension.key) if null_safe else facts.key == dimension.key
    )
    expected = facts.join(dimension, condition, how).drop(dimension.key)
    assert_same_rows(joins.lookup(facts, dimension, ["key"], how, null_safe), expected)


def test_lookup_uses_sort_merge_join_above_broadcast_threshold(
    facts, dimension, monkeypatch, capsys
):
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", joins.measure_table_bytes(dimension) - 1
    )
    joins.lookup(facts, dimension, ["key"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize("hot_bytes", [0, 600])
def test_hot_key_broadcast_respects_byte_limit(
    facts, dimension, monkeypatch, capsys, hot_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 30)
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", hot_bytes)
    joined_df = joins.lookup(facts, dimension, ["key"])
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == bool(hot_bytes)
    assert_same_rows(
        joined_df, facts.join(dimension, "key", "left").select("id", "key", "value")
    )


def test_measure_table_bytes_accounts_for_long_strings(table):
    assert (
        joins.measure_table_bytes(table([("é" * 5000,), (None,)], "text string"))
        > 10_000
    )


def test_group_aggregates_are_joined_to_every_row(facts):
    sizes = joins.with_group_aggregates(facts, ["key"], {"size": F.count("*")})
    assert collect_as_map(sizes.filter("id < 71"), "key", "size") == {
        "hot": 50,
        None: 20,
        "unlisted": 10,
    }


def test_many_to_one_join_rejects_duplicate_keys(facts, dimension):
    assert joins.join_many_to_one(facts, dimension, ["key"]).count() == 60
    with pytest.raises(ValueError, match="not many-to-one"):
        joins.join_many_to_one(dimension, facts, ["key"])


def test_profile_join_handles_composite_keys_with_different_names_and_types(table):
    left_df = table([(1, "x"), (1, "x"), (2, "x"), (3, None)], "n int, s string")
    right_df = table([("1", "x"), ("1", "x"), ("2", "y")], "number string, text string")
    with pytest.warns(UserWarning, match="int in table A but string in table B"):
        profile = profile_join(left_df, right_df, ["n", "s"], ["number", "text"])
    assert collect_as_map(profile, "merge_kind", "merged_rows") == {
        "inner": 4,
        "left": 6,
        "right": 5,
        "outer": 7,
    }
    assert profile.first()[1:8] == (1, 1, 1, 3, True, False, False)
    with pytest.raises(ValueError, match="Table B lacks"):
        profile_join(left_df, right_df, ["n"])


def test_compute_table_sizes(facts, dimension):
    assert sorted(
        compute_table_sizes({"a": facts, "b": dimension.drop("value")}).collect()
    ) == [("a", 100, 2), ("b", 22, 1)]


def test_many_to_one_join_derives_hot_key_count_from_byte_limit(
    facts, dimension, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(
        joins, "MAX_HOT_BYTES", joins.measure_table_bytes(dimension) // 2
    )
    assert joins.compute_lookup_sizes(dimension)["n_hot"] == 9
    joined_df = joins.join_many_to_one(facts, dimension, ["key"])
    joined_df.explain()
    assert "limit=9" in capsys.readouterr().out
    assert_same_rows(
        joined_df, facts.join(dimension, "key").select("id", "key", "value")
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 500, 0])
def test_selective_lookup_matches_inner_join_for_each_strategy(
    facts, dimension, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = facts.union(facts)
    actual = joins.selective_lookup(
        df, dimension, ["key"], joins.measure_table_bytes(dimension)
    )
    assert_same_rows(actual, df.join(dimension, "key").select("id", "key", "value"))


def test_bloom_filter_has_no_false_negatives_across_key_types(spark):
    int_keys_df = spark.range(50).selectExpr("int(id) AS id")
    assert_same_rows(
        joins.prefilter_with_bloom_filter(int_keys_df, spark.range(50), ["id"]),
        int_keys_df,
    )
