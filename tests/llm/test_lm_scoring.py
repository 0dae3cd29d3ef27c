"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import lm_scoring
from tallyloom.llm.lm_scoring import score_by_cross_entropy
from tallyloom.llm.queries import cross_entropy_scores
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, lower_ascii
from tests.support import query, get_sample_dir


def reference_scores(rows, weights) -> list[tuple]:
    """Compute scores with English as the target. Each n-gram's context is also counted, under a key ending in None."""

    def extract_ngrams(text):
        tokens = (
            ["<start>"] * len(weights)
            + re.findall(r"[.,;:!?]|[^.,;:!?\x20\x09-\x0D]+", lower_ascii(text))
            + [""]
        )
        ends = range(len(weights) + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - order : end]) for order in range(1, len(weights) + 1)]
            for end in ends
        ]

    counts_by_doc = [
        Counter(
            key
            for ngrams in extract_ngrams(row[1])
            for ngram in ngrams
            for key in (ngram, (*ngram[:-1], None))
        )
        for row in rows
    ]
    background, target = Counter(), Counter()
    for row, counts in zip(rows, counts_by_doc):
        counts.update(ngrams[0][0].encode()[-4:] for ngrams in extract_ngrams(row[1]))
        background.update(counts)
        target.update(counts if row[2] == "en" else {})

    def estimate_prob(ngrams, model, held_out, doc_counts):
        token = (
            ngrams[0]
            if background[ngrams[0]] > doc_counts[ngrams[0]]
            else ngrams[0][0].encode()[-4:]
        )
        leave_one_out_count = max(background[token] - doc_counts[token], 1)
        counts = [
            (
                leave_one_out_count
                if model is background
                else model[token] - held_out[token]
            )
        ]
        counts += [model[ngram] - held_out[ngram] for ngram in ngrams[1:]]
        prob = leave_one_out_count / (background[(None,)] - doc_counts[(None,)])
        for ngram, count, weight in zip(ngrams, counts, (1, *weights[1:])):
            if (
                context_count := model[(*ngram[:-1], None)]
                - held_out[(*ngram[:-1], None)]
            ):
                prob = weight * count / context_count + (1 - weight) * prob
        return prob

    scores = []
    for row, counts in zip(rows, counts_by_doc):
        ngrams_by_token = extract_ngrams(row[1])
        target_probs, background_probs = (
            np.array(
                [
                    estimate_prob(ngrams, model, held_out, counts)
                    for ngrams in ngrams_by_token
                ]
            )
            for model, held_out in (
                (target, counts if row[2] == "en" else Counter()),
                (background, counts),
            )
        )
        cross_entropies = -np.log2(
            [
                weights[0] * target_probs + (1 - weights[0]) * background_probs,
                background_probs,
            ]
        ).mean(axis=1)
        n_unknown = sum(
            background[ngrams[0]] == counts[ngrams[0]] for ngrams in ngrams_by_token
        )
        scores.append(
            (
                row[0],
                len(ngrams_by_token),
                n_unknown,
                *cross_entropies,
                cross_entropies[0] - cross_entropies[1],
            )
        )
    return scores


def assert_scores(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[0]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [x for row in actual for x in row[3:]] == pytest.approx(
        [x for row in expected for x in row[3:]], abs=1e-4
    )


@pytest.mark.parametrize(
    "weights, block_bytes", [((0.9, 0.3), 10**7), ((0.8, 0.5, 0.2), 20_000)]
)
def test_scores_match_brute_force_for_any_block_size(
    table, sample_documents, weights, block_bytes
):
    rows = [
        (row["doc_id"], row["text"], row["lang"], None)
        for row in sample_documents[:120]
    ]
    result = score_by_cross_entropy(
        table(rows, DOCUMENT_SCHEMA), F.col("lang") == "en", weights, block_bytes
    )
    assert_scores(result, reference_scores(rows, weights))


def test_high_quality_documents_score_lower_than_low_quality(spark):
    sample_dir = get_sample_dir("sf0.01")
    pairwise_accuracy_sql = """
        WITH scored AS (SELECT score, quality FROM scores JOIN labels USING (doc_id))
        SELECT avg((good.score < junk.score)::INT) FROM scored good JOIN scored junk ON good.quality > junk.quality"""
    assert (
        query(
            sample_dir,
            pairwise_accuracy_sql,
            scores=cross_entropy_scores(spark, sample_dir).toArrow(),
        )[0][0].as_py()
        > 0.8
    )


def test_gibberish_and_padded_documents_score_worse_than_high_quality(table):
    labelled_sql = "SELECT doc_id, text, quality = 1 FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    rows = [
        tuple(row.values())
        for row in query(get_sample_dir("sf0.01"), labelled_sql).to_pylist()
    ]
    rng = random.Random(0)
    letters = string.ascii_lowercase

    def make_gibberish(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(4, 12))) for _ in range(n_words)
        )

    # Synthetic documents: pure gibberish, and high-quality texts padded with 19 random words per original word.
    padded = [
        f"{text} {make_gibberish(19 * len(text.split()))}"
        for _, text, is_good in rows[:40]
        if is_good
    ]
    rows += [
        (-1 - i, text, False)
        for i, text in enumerate([make_gibberish(500), make_gibberish(30), *padded])
    ]
    docs = table(rows, "doc_id long, text string, is_good boolean")
    scores = dict(
        score_by_cross_entropy(docs, F.col("is_good"))
        .select("doc_id", "score")
        .collect()
    )
    good_scores = [scores[doc_id] for doc_id, _, is_good in rows if is_good]
    assert padded and min(
        score for doc_id, score in scores.items() if doc_id < 0
    ) > np.quantile(good_scores, 0.99)


def test_heavily_duplicated_row_does_not_skew_blocks(spark, table, monkeypatch):
    rows = [
        (i, f"text {i % 17} of {i % 5}.", "en" if i % 2 else "fr", None)
        for i in range(400)
    ]
    rows += [rows[1]] * 200
    rows_in_small_blocks = spark.sparkContext.accumulator(0)
    original_count_grams = lm_scoring._count_grams

    def count_grams_spy(block, *args):
        rows_in_small_blocks.add(len(block) if len(block) < 120 else 0)
        return original_count_grams(block, *args)

    monkeypatch.setattr(lm_scoring, "_count_grams", count_grams_spy)
    result = score_by_cross_entropy(
        table(rows, DOCUMENT_SCHEMA), F.col("lang") == "en", block_bytes=3000
    )
    assert_scores(result, reference_scores(rows, (0.9, 0.3)))
    assert rows_in_small_blocks.value == len(rows)


def test_handles_edge_case_rows(odd_docs):
    result = score_by_cross_entropy(odd_docs, F.col("lang") == "en", block_bytes=50_000)
    assert_scores(result, reference_scores(EDGE_CASE_DOCUMENTS, (0.9, 0.3)))


def test_handles_single_document_with_empty_target_set(table):
    result = score_by_cross_entropy(
        table([(1, "a b a", "fr", None)], DOCUMENT_SCHEMA), F.lit(False)
    )
    assert_scores(result, [(1, 4, 4, 0, 0, 0)])


def test_handles_empty_input(no_docs):
    assert score_by_cross_entropy(no_docs, F.lit(True)).count() == 0
