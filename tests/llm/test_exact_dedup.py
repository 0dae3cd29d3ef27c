"""Tests for exact deduplication and its Bloom filter."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import exact_dedup
from tallyloom.llm.exact_dedup import (
    FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tallyloom.llm.queries import exact_copies, get_reference_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, row_multiset, lower_ascii
from tests.support import assert_same_rows, query, get_sample_dir


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: one text in a third of the rows, then groups of 1, 3, 5, ... rows, then unique texts."""
    row_id = F.col("id")
    text = (
        F.when(row_id < 10_000, -1)
        .when(row_id < 10_400, F.floor(F.sqrt(row_id - 10_000)))
        .otherwise(row_id)
    )
    return spark.range(30_000).select(
        row_id.alias("doc_id"), text.cast("string").alias("text")
    )


def test_duplicates_match_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        exact_copies(spark, sample_dir),
        query(sample_dir, get_reference_sql("exact_copies")),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(skewed):
    unique, candidates = split_duplicate_candidates(
        skewed.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    candidate_ids = {row.doc_id for row in candidates.collect()}
    assert candidate_ids >= set(range(10_400)) - {10_000}
    assert len(candidate_ids) - 10_400 < 0.02 * 19_600
    assert unique.count() + len(candidate_ids) == 30_000


def count_shuffle_records(plan) -> int:
    """Count the shuffle records written by all exchanges in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_records(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_records = sum(
        count_shuffle_records(children.apply(i)) for i in range(children.size())
    )
    return child_records + (metric.get().value() if metric.isDefined() else 0)


def test_bloom_filter_build_shuffles_far_fewer_records_than_input_rows(
    spark, monkeypatch
):
    shuffle_counts = []

    def materialize_spy(df):
        df.collect()
        shuffle_counts.append(
            count_shuffle_records(df._jdf.queryExecution().executedPlan())
        )
        return df

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    split_duplicate_candidates(spark.range(250_000, numPartitions=32), keys=["id"])
    # In both exchanges, each of the 32 tasks writes one record for each of the four ranges.
    assert shuffle_counts == [2 * 32 * 4]


@pytest.mark.parametrize("filter_words", [1, FILTER_WORDS])
def test_duplicate_groups_are_exact_for_any_filter_size(skewed, filter_words):
    result = find_exact_duplicates(skewed, filter_words)
    expected = {
        (9_999, 10_000),
        *((10_000 + (n + 1) ** 2 - 1, 2 * n + 1) for n in range(20)),
    }
    expected |= {(doc_id, 1) for doc_id in range(10_400, 30_000)}
    assert row_multiset(result, "keep_id", "group_size") == {
        (keep_id, size): size for keep_id, size in expected
    }


def test_handles_edge_case_rows(odd_docs):
    result = find_exact_duplicates(odd_docs)
    unique = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 7, None, 9, -(2**63))]
    duplicates = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    assert row_multiset(result, "doc_id", "keep_id", "group_size", "kept") == Counter(
        unique + duplicates
    )
    digests = [
        (row[0], hashlib.sha256(lower_ascii(row[1]).encode()).hexdigest())
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert row_multiset(result, "doc_id", "text_sha256") == Counter(digests)


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert row_multiset(deduplicated) == Counter(
        row for row in row_multiset(odd_docs) if row[0] not in (1, 5)
    )


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
