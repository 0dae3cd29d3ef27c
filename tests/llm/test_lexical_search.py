"""Tests for tiled ranking against a brute-force reference that scores every document for every query."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.lexical_search import TilingConfig, rank_documents
from tallyloom.llm.queries import ranked_documents, get_reference_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    lower_ascii,
    generate_text,
)
from tests.support import assert_same_rows, query, get_sample_dir

TEXTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def reference_ranking(docs: list[tuple], queries: list[tuple], top_k: int) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    terms_by_query = defaultdict(set)
    ranking = Counter()
    for item_id, text in queries:
        terms_by_query[item_id].update(terms(text))

    def score_bm25(query_terms: set[str], counts: Counter) -> int:
        length_norm = 50 + 50 * counts.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            w * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term, w in idf.items()
        )

    for item_id, query_terms in terms_by_query.items():
        hits = sorted(
            (-score_bm25(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in term_freqs
        )[:top_k]
        ranking.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits, 1)
            if neg_score
        )
    return ranking


def test_sample_ranking_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        ranked_documents(spark, sample_dir),
        query(sample_dir, get_reference_sql("ranked_documents")),
    )


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block_bytes=1500, items=3, terms=7, documents=11)],
)
def test_tie_breaking_is_independent_of_tiling(table, many_partitions, tiling):
    # A third of the documents are identical, and those with the smallest IDs come last.
    docs = [
        (1000 - i, generate_text(i if i % 3 else 0, 10 + i % 3 * (i % 17)))
        for i in range(240)
    ]
    queries = [(i, generate_text(i, 12)) for i in range(14)]
    result = rank_documents(
        table(docs, TEXTS).repartition(3), table(queries, ITEMS), top_k=5, tiling=tiling
    )
    assert row_multiset(result) == reference_ranking(docs, queries, 5)


def test_handles_edge_case_documents_and_queries(table, odd_docs):
    queries = [
        (1, None),
        (2, " ?! "),
        (3, "unheard"),
        (4, "ÉTÉ 😀, PARIS_et"),
        (5, "the same row"),
        (5, "ROW 46"),
        (None, "no id, one"),
        (6, LONG_TEXT),
    ]
    queries_df = table(queries, ITEMS).withColumns(
        {name: F.lit(name) for name in ("doc_id", "term", "terms", "block")}
    )
    assert row_multiset(rank_documents(odd_docs, queries_df)) == reference_ranking(
        EDGE_CASE_DOCUMENTS, queries, 50
    )


def test_handles_empty_inputs(table, odd_docs, no_docs):
    for docs, queries in (
        (no_docs, [(1, "one")]),
        (odd_docs.filter("doc_id IN (1, 2, 3)"), [(1, "one")]),
        (odd_docs, []),
    ):
        result = rank_documents(docs, table(queries, ITEMS))
        assert result.dtypes == [
            ("item_id", "bigint"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]
        assert result.isEmpty()
