"""Test each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyloom.llm.queries import read_table
from tallyloom.sources.scratch import materialize
from tests.llm.corpus import lower_ascii, words
from tests.support import get_sample_dir


def collect_stage_results(spark, docs) -> list[list]:
    """Collect each stage's output rows, asserting that every stage but the last preserves the schema."""
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, get_sample_dir()))
        results.append(docs.collect())
    return results


def test_every_stage_takes_effect(spark, table):
    docs = read_table(spark, get_sample_dir(), "documents")
    longest = docs.orderBy(docs.n_chars.desc()).first()
    extra_texts = {1000: "12 34 ?!", 1001: longest.text + " postscript"}
    rows = [
        (doc_id, text, longest.lang, "src0", len(text))
        for doc_id, text in extra_texts.items()
    ]
    lang_filtered, exact_deduped, near_deduped, mixed, chunks = collect_stage_results(
        spark, docs.union(table(rows, docs.schema.toDDL()))
    )

    assert (
        1000 not in {row.doc_id for row in lang_filtered}
        and len(lang_filtered) >= 0.99 * 201
    )
    assert sorted(lower_ascii(row.text) for row in exact_deduped) == sorted(
        {lower_ascii(row.text) for row in lang_filtered}
    )
    assert set(near_deduped) < set(exact_deduped) and 1001 in {
        row.doc_id for row in set(exact_deduped) - set(near_deduped)
    }
    assert len(near_deduped) > 0.95 * len(exact_deduped)
    n_words = [
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=10)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_edge_case_rows(spark, odd_docs):
    *_, chunks = collect_stage_results(spark, odd_docs)
    assert {chunk.doc_id for chunk in chunks} == {4, 6, 7, 8, None, -(2**63)}


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
