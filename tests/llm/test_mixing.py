"""Test source mixing against an iterative reference implementation of the target sizes."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tallyloom.llm.queries import MIX_CONFIG
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    generate_text,
    words,
)
from tests.support import to_pandas

SOURCES = ["hot"] * 9 + [
    "Zebra",
    "apple",
    "apple",
    "émigré",
    "\U0001f600",
    "Ａ",
    None,
    None,
]
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 41), "en", SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(900)
]


def reference_capped_targets(sizes: Counter) -> dict:
    """Cap each target at twice its source size, redistributing the excess until no target exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * per_weight > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in weights.items()
            }
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def count_words_by(rows, key_index: int) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key_index]] += len(words(row[1]))
    return totals


@pytest.fixture(scope="module")
def plan(table):
    return plan_mix(table(ROWS, DOCUMENT_SCHEMA), MIX_CONFIG).collect()


def test_each_source_is_sampled_to_its_target(plan):
    sizes = count_words_by(ROWS, 3)
    for source, target in reference_capped_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert max(epochs) <= 2 and max(epochs) - min(epochs) <= 1
        assert sum(not value.is_integer() for value in epochs) <= 1
    assert {row.doc_id: row.size for row in plan} == dict(count_words_by(ROWS, 0))


def test_document_allocations_match_sequential_reference(table, plan):
    sort_keys = dict(
        table(ROWS, DOCUMENT_SCHEMA)
        .select("doc_id", F.xxhash64(F.lit(MIX_CONFIG.seed), "doc_id", "text"))
        .collect()
    )
    expected = dict.fromkeys(sort_keys, 0)
    for source, target in reference_capped_targets(count_words_by(ROWS, 3)).items():
        budget = int(target + 0.5)
        doc_cycle = cycle(
            sorted(
                (row for row in ROWS if row[3] == source),
                key=lambda row: sort_keys[row[0]],
            )
        )
        while budget:
            doc_id, text, *_ = next(doc_cycle)
            allocated = min(budget, len(words(text)))
            expected[doc_id], budget = expected[doc_id] + allocated, budget - allocated
    assert {row.doc_id: row.taken for row in plan} == expected


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    table, plan, many_partitions
):
    mixed = mix_documents(
        table(ROWS[::-1], DOCUMENT_SCHEMA).repartition(5), MIX_CONFIG
    ).collect()
    assert +count_words_by(mixed, 0) == {
        row.doc_id: row.taken for row in plan if row.taken
    }
    assert all(ROWS[row.doc_id][1].startswith(row.text) for row in mixed)


def test_named_weights_respect_max_epochs_when_budget_exceeds_sources(table):
    config = MixConfig({"apple": 1, None: 5, "absent": 9}, total_share=1, max_epochs=3)
    allocated = (
        to_pandas(plan_mix(table(ROWS, DOCUMENT_SCHEMA), config))
        .fillna("null")
        .groupby("source")["taken"]
        .sum()
    )
    sizes = count_words_by(ROWS, 3)
    assert allocated[allocated > 0].to_dict() == {
        "apple": 3 * sizes["apple"],
        "null": 3 * sizes[None],
    }


def test_edge_case_rows(odd_docs):
    plan_rows = plan_mix(odd_docs, MIX_CONFIG).collect()
    mixed_df = mix_documents(odd_docs, MIX_CONFIG)
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (row[0], len(words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        reference_capped_targets(count_words_by(EDGE_CASE_DOCUMENTS, 3))
    )
    assert mixed_df.columns == odd_docs.columns
    assert count_words_by(mixed_df.collect(), 0).total() == sum(
        row.taken for row in plan_rows
    )


def test_duplicate_rows_split_remaining_budget_evenly(table):
    duplicates_df = table([(1, "a b c d e f g h", "en", "web")] * 3, DOCUMENT_SCHEMA)
    assert row_multiset(mix_documents(duplicates_df, MIX_CONFIG), "text") == {
        ("a b c d e f g h",): 3,
        ("a b c d",): 3,
    }


def test_empty_table(no_docs):
    assert mix_documents(no_docs, MIX_CONFIG).count() == 0
