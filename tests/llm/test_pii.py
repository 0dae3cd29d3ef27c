"""Test base PII spans against reference regexes, and the spans added by weak supervision. All PII here is synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    propose_spans,
    redact,
    select_spans,
    train_span_model,
)
from tallyloom.llm.pii_labelers import (
    by_known_affix,
    by_other_notation,
    by_usual_layout,
    find_candidates,
)
from tallyloom.llm.queries import personal_data
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, row_multiset
from tests.support import collect_as_map, get_sample_dir


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.+- ()é09", "1.2", "0255.", "256", "b.c", "000000", "+1 ", "٣"]
EXPECTED_REDACTIONS = {
    "😀 Write to ann.lee@mail.example.org today": "😀 Write to [email] today",
    "from 203.0.113.7 not 203.0.113.700": "from [ip] not 203.0.113.700",
    "4111 1111 1111 1111, +1 (603) 555-0100": "[card], [phone]",
    "please call (603) 555-0142 tonight": "please call [phone] tonight",
    "contact joe [at] example [dot] com for more": "contact [email] for more",
    "my social security number is 123-45-6789.": "my social security number is [ssn].",
    "Dear Maria Garcia, thank you": "Dear [name], thank you",
    "who lives at 42 Maple Street now": "who lives at [address] now",
    "mistyped credit card 4111-1111-1111-1112 here": "mistyped credit card [card] here",
}
NON_PII_TEXTS = [
    "tracking 4111111111111112 is on its way",
    "the figure 5353681299978556 means nothing",
    "released on 2024-03-15, costs 12 500 000 euros",
    "The Pacific Ocean lies west of New York",
    "Erin Erin Erin Erin",
    "isbn 978-3-16-148410-0",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 +000000000000")
def test_base_spans_match_reference_regexes(text):
    assert [
        (s.kind, s.start, s.end) for s in find_candidates(text) if s.passes_check
    ] == reference_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    text = " x ".join(
        [
            "a" * 300_000 + "@",
            "7" * 300_000,
            "1-" * 100_000,
            "Ab " * 3_000,
            "0" * 9_000 + "1.2.3.4 [at]",
        ]
    )
    assert [span.kind for span in find_candidates(text) if span.passes_check] == ["ip"]


def test_sample_yields_exactly_the_base_spans(spark, sample_documents):
    expected = []
    for row in sample_documents:
        spans = reference_spans(row["text"])
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(kind_counts[kind] for kind in REFERENCE_RULES),
                digest,
                serialized,
            )
        )
    assert row_multiset(personal_data(spark, get_sample_dir("sf0.01"))) == Counter(
        expected
    )


def test_classifier_detects_additional_spans_without_false_positives(table):
    expected = EXPECTED_REDACTIONS | {text: text for text in NON_PII_TEXTS}
    docs = table(
        [(doc_id, text, None, None) for doc_id, text in enumerate(expected)],
        DOCUMENT_SCHEMA,
    )
    result_df = docs.join(detect_pii(docs), "doc_id")
    assert (
        collect_as_map(
            result_df.withColumn("redacted", redact(F.col("text"), F.col("spans"))),
            "text",
            "redacted",
        )
        == expected
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.85, 0.75, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 4)) < expected, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    np.testing.assert_allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        expected,
        atol=0.015,
    )


def test_edge_case_rows(odd_docs):
    result_df = detect_pii(odd_docs).select("doc_id", F.size("spans"))
    assert row_multiset(result_df) == Counter(
        (row[0], 0) for row in EDGE_CASE_DOCUMENTS
    )


def test_empty_table(no_docs):
    assert detect_pii(no_docs).count() == 0


def test_labelers_vote_on_spans_of_any_length():
    (email,), (number,) = (
        list(find_candidates(text))
        for text in ("a.b" * 10**5 + "@example.org", "12" * 10**5)
    )
    assert (
        by_usual_layout(email),
        by_known_affix(email),
        by_other_notation(number),
    ) == (1, 1, -1)


def test_added_spans_match_reference_em_and_logistic_regression(table):
    templates = [
        "Dear Maria Garcia,",
        "call (555) 010-{:04}",
        "order 20 300 {:03}",
        "The City is",
        "a{}@example.org",
    ]
    texts = [template.format(i) for i in range(30) for template in templates]
    proposed_df = propose_spans(
        table(
            [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        )
    )
    spans = proposed_df.select("doc_id", F.inline("candidates")).collect()
    votes = np.array([span.votes for span in spans])
    reliabilities = 0.8
    for _ in range(300):
        probs = [reliabilities, 1 - reliabilities]
        pos_likelihoods, neg_likelihoods = (
            np.select([votes == label, votes == -label], probs, 1) for label in (1, -1)
        )
        soft_labels = pos_likelihoods.prod(axis=1) / (
            pos_likelihoods.prod(axis=1) + neg_likelihoods.prod(axis=1)
        )
        correct_votes = soft_labels @ (votes > 0) + (1 - soft_labels) @ (votes < 0)
        reliabilities = ((correct_votes + 16) / ((votes != 0).sum(axis=0) + 20)).clip(
            0.55, 0.97
        )
    feature_ids = sorted({feature_id for span in spans for feature_id in span.features})
    x = np.array(
        [
            [span.features.count(feature_id) for feature_id in feature_ids]
            for span in spans
        ]
    )
    weights = np.zeros(len(feature_ids))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probs * (1 - probs)) @ x + 0.1 * np.eye(len(feature_ids))
        weights -= np.linalg.solve(hessian, x.T @ (probs - soft_labels) + 0.1 * weights)

    model = train_span_model(proposed_df)
    np.testing.assert_allclose(
        list(model.reliabilities.values()), reliabilities, atol=1e-5
    )
    added_df = (
        select_spans(proposed_df, model)
        .select("doc_id", F.inline("spans"))
        .filter("NOT is_base")
    )
    expected = Counter(
        span[:4] for span, prob in zip(spans, probs) if prob >= 0.6 and not span.is_base
    )
    assert (
        len(expected) == 60
        and row_multiset(added_df, "doc_id", "kind", "start", "end") == expected
    )
