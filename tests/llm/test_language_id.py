"""Tests for byte-level GRU gradients and language identification on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm.byte_gru import PAD_BYTE, ByteGru, split_into_windows
from tallyloom.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    filter_by_language_score,
    train_language_identifier,
)
from tallyloom.llm.queries import predicted_languages
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, row_multiset
from tests.support import get_sample_dir


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(
            weights.astype(float)
            for weights in ByteGru.untrained(3, 4, rng).parameters()
        )
    )
    windows = split_into_windows([b"abc" * 21, "é".encode(), b"cab ba"])[0]
    labels = np.array([2, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            network.label_positions(windows)[:, labels, range(3)][windows != PAD_BYTE]
        ).mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        if weights is network.inputs:
            perturbation[:, :, PAD_BYTE] = 0
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_probabilities_match_reference_forward_pass():
    network = ByteGru.untrained(3, 4, np.random.default_rng(1))
    text = "Grüße aus der Stadt, ".encode() * 7

    def softsign(x: np.ndarray) -> np.ndarray:
        return x / (1 + np.abs(x))

    def run_gru(direction: int, sequence: bytes):
        state = np.zeros(4)
        for byte in sequence:
            input_proj = network.inputs[direction][:, byte]
            hidden_proj = network.recurrent[direction] @ state
            update, reset = np.split(
                (1 + softsign(input_proj[:8] + hidden_proj[:8])) / 2, 2
            )
            state = (1 - update) * state + update * softsign(
                input_proj[8:] + reset * hidden_proj[8:]
            )
            yield network.outputs[direction] @ state

    windows = [text[start : start + 64] for start in range(0, len(text), 64)]
    logits = [
        a + b
        for window in windows
        for a, b in zip(run_gru(0, window), reversed(list(run_gru(1, window[::-1]))))
    ]
    probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        network.label_texts([text])[0], probs.mean(axis=0), atol=1e-6
    )


def test_training_samples_from_entire_text(table, monkeypatch):
    def get_training_examples(**kwargs) -> list[list[bytes]]:
        with monkeypatch.context() as patch:
            patch.setattr(ByteGru, "train", lambda by_language, *_: by_language)
            return train_language_identifier(docs, example_bytes=12, **kwargs).network

    text = "".join(f"{i:06}" for i in range(3001))
    docs = table([(1, text, "long", None), (2, "é", "short", None)], DOCUMENT_SCHEMA)
    assert [b"".join(examples).decode() for examples in get_training_examples()] == [
        text,
        "é",
    ]
    sampled, _ = get_training_examples(max_examples=101)
    assert len(sampled) == 100 and {
        int(excerpt[:6]) // 601 for excerpt in sampled
    } == set(range(5))


def test_ties_resolve_to_first_language(table):
    network = ByteGru.untrained(2, 4, np.random.default_rng(0))
    network.outputs[:] = 0
    result = identify_languages(
        table([(1, "words", None, None)], DOCUMENT_SCHEMA),
        LanguageIdentifier(("de", "en"), network),
    )
    assert result.collect() == [(1, "de", 0.5)]


def test_prediction_uses_all_bytes_and_is_independent_of_batch():
    # The two classes have the same bytes and differ only in their order.
    network = ByteGru.train(
        [[b"abcd " * 40], [b"dcba " * 40]],
        hidden=8,
        steps=250,
        batch_windows=64,
        seed=0,
    )
    mixed_text = b"abcd " * 10_000 + b"dcba " * 30_000
    batch_probs = network.label_texts([b"abcd", b"", mixed_text])
    np.testing.assert_allclose(batch_probs[1:], [[0, 0], [0.25, 0.75]], atol=0.05)
    np.testing.assert_allclose(
        batch_probs[2], network.label_texts([mixed_text])[0], atol=1e-6
    )


def test_held_out_accuracy(spark, sample_documents):
    languages = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = predicted_languages(spark, get_sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in languages
    }
    assert all(0 < row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_handles_edge_case_rows(odd_docs):
    identifier = train_language_identifier(odd_docs, steps=40)
    expected = [
        (doc_id, "und" if doc_id in (1, 2, 3, 9) else lang)
        for doc_id, _, lang, _ in EDGE_CASE_DOCUMENTS
    ]
    assert row_multiset(
        identify_languages(odd_docs, identifier), "doc_id", "lang_pred"
    ) == Counter(expected)
    expected_retained = {
        row: n
        for row, n in row_multiset(odd_docs).items()
        if row[0] not in (1, 2, 3, 9)
    }
    assert (
        row_multiset(filter_by_language_score(odd_docs, identifier))
        == expected_retained
    )


def test_handles_empty_training_set(table, no_docs):
    identifier = train_language_identifier(no_docs)
    docs = table([(1, "words", None, None), (2, "123", None, None)], DOCUMENT_SCHEMA)
    assert identify_languages(no_docs, identifier).count() == 0
    assert set(row_multiset(identify_languages(docs, identifier))) == {
        (1, "und", 0),
        (2, "und", 0),
    }
    assert set(row_multiset(filter_by_language_score(docs, identifier), "doc_id")) == {
        (1,)
    }
