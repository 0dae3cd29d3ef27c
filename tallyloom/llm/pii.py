"""Detect PII using weak supervision, without hand-labelled spans.

A single scan extracts candidate spans and collects votes from regex, gazetteer and context labelers.
Expectation-maximisation estimates each labeler's reliability from the corpus-wide counts of each vote combination.
The resulting probabilistic labels train a logistic span classifier, which also uses span shape and context features
and makes the final decision on each candidate. Base spans, the validated matches of the base patterns, are always kept.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.functions.columns import constant
from tallyloom.llm.batches import iter_byte_chunks
from tallyloom.llm.pii_labelers import LABELERS, Candidate, find_candidates
from tallyloom.llm.training import bounded_sample, optimize_with_adam
from tallyloom.sources.scratch import materialize

_NUM_HASHED_FEATURES = 4096
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int16()),
        }
    )
)

# The prior gives each labeler pseudo-counts of 16 correct votes out of 20. Reliability is clipped so that a labeler
# stays better than chance but can never outvote all the others on its own.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.97)


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's accuracy on non-abstaining votes, and the span classifier's weight for each hashed feature."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def detect_pii(
    docs: DataFrame, min_probability: float = 0.6, max_examples: int = 20_000
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row of ``docs``, including duplicates.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``is_base`` and the classifier's
    ``probability``. Spans are sorted by start, then by ``KINDS`` order. They may overlap, but a non-base span never
    overlaps a base span. Empty text has no spans. The classifier is fitted on at most ``max_examples`` candidates.
    """
    doc_candidates = materialize(propose_spans(docs))
    return select_spans(
        doc_candidates, train_span_model(doc_candidates, max_examples), min_probability
    )


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the document's ``candidates``, each with its labeler votes and features."""
    return docs.select(
        "doc_id",
        F.arrow_udf(_propose, from_arrow_type(_CANDIDATES_TYPE))("text").alias(
            "candidates"
        ),
    )


def train_span_model(
    doc_candidates: DataFrame, max_examples: int = 20_000
) -> SpanModel:
    """Estimate reliabilities from all candidates, then fit the classifier on a sample balanced by kind and votes."""
    candidates = doc_candidates.select("doc_id", F.inline("candidates"))
    # Safe to collect: one row per vote combination, so at most 3 ** len(LABELERS) rows.
    vote_counts = candidates.groupBy("votes").count().toArrow()
    reliabilities = estimate_reliabilities(
        _to_matrix(vote_counts["votes"], len(LABELERS)), vote_counts["count"].to_numpy()
    )

    sample = bounded_sample(
        candidates,
        max_examples,
        ["doc_id", "start", "features"],
        balance=["kind", "votes"],
    )
    sample = sample.select("votes", "features").toArrow()
    weights = np.zeros(_NUM_HASHED_FEATURES)
    if len(sample):
        labels = posterior(_to_matrix(sample["votes"], len(LABELERS)), reliabilities)
        weights = _fit_classifier(
            _to_matrix(sample["features"], len(sample["features"][0])), labels
        )
    return SpanModel(
        {
            labeler.__name__: value
            for labeler, value in zip(LABELERS, reliabilities.tolist())
        },
        weights,
    )


def select_spans(
    doc_candidates: DataFrame, model: SpanModel, min_probability: float = 0.6
) -> DataFrame:
    """Keep all base spans and any other candidates that ``model`` scores at or above ``min_probability``."""
    weights = constant(model.weights.round(4).tolist(), "array<double>")

    def score_span(span: Column) -> Column:
        log_odds = F.aggregate(
            span["features"], F.lit(0.0), lambda acc, index: acc + weights[index]
        )
        fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        ]
        return F.struct(*fields, (1 / (1 + F.exp(-log_odds))).alias("probability"))

    spans = F.filter(
        F.transform("candidates", score_span),
        lambda s: s["is_base"] | (s["probability"] >= min_probability),
    )
    return doc_candidates.select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, such as ``[email]``."""

    def replace_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = F.concat(
            acc["text"], preceding_text, F.lit("["), span["kind"], F.lit("]")
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        replace_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over vote combinations and their counts.

    Assumes that labeler errors are independent and that a candidate's prior probability of being PII is 0.5.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        pii_prob = posterior(votes, reliabilities)[:, None]
        n_correct = counts @ (pii_prob * (votes > 0) + (1 - pii_prob) * (votes < 0))
        updated = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(updated - reliabilities).max() < tolerance:
            return updated
        reliabilities = updated


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit ridge logistic regression on probabilistic labels. Each row of ``features`` lists active feature indices."""
    weights = np.zeros(_NUM_HASHED_FEATURES)

    def compute_gradients() -> list[np.ndarray]:
        errors = np.repeat(
            _sigmoid(weights[features].sum(axis=1)) - labels, features.shape[1]
        )
        return [
            np.bincount(features.ravel(), errors, _NUM_HASHED_FEATURES)
            + l2_penalty * weights
        ]

    optimize_with_adam([weights], compute_gradients, steps=200, rate=0.1)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, width)
    )


def _propose(texts: pa.Array) -> pa.Array:
    chunks = []
    for chunk in iter_byte_chunks(texts):
        spans_per_text = (
            find_candidates(text.decode(errors="replace")) for text in chunk
        )
        chunks.append(
            pa.array(
                [list(map(_describe, spans)) for spans in spans_per_text],
                _CANDIDATES_TYPE,
            )
        )
    return pa.chunked_array(chunks, _CANDIDATES_TYPE).combine_chunks()


def _describe(span: Candidate) -> tuple:
    votes = [labeler(span) for labeler in LABELERS]
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", span.text))
    span_features = [(), ("shape", shape), ("length", len(span.text).bit_length())]
    span_features += [
        ("previous word", span.words_before[-1:]),
        ("next character", span.document[span.end : span.end + 1]),
    ]
    features = [*((span.kind, feature) for feature in span_features), *enumerate(votes)]
    feature_indices = [
        zlib.crc32(repr(feature).encode()) % _NUM_HASHED_FEATURES
        for feature in features
    ]
    return (
        span.kind,
        span.start,
        span.end,
        bool(span.passes_check),
        votes,
        feature_indices,
    )
