"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of excerpts. Inference classifies every byte of every text without a
shuffle, and a document's probabilities are the mean of its per-byte probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import iter_byte_chunks
from tallyloom.llm.byte_gru import ByteGru
from tallyloom.llm.training import bounded_sample

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language of each class. Without training data, these are ``None`` and empty."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, the most likely language, and ``score``, its probability.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
        Ties go to the language that sorts first by code point.
        """
        return F.arrow_udf(
            lambda texts: self._predict(texts), "lang_pred string, score double"
        )(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network and len(texts):
            probabilities[:, 1:] = np.concatenate(
                [self.network.label_texts(chunk) for chunk in iter_byte_chunks(texts)]
            )
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            probabilities *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
        )


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = 16_000,
    example_bytes: int = 256,
    hidden: int = 8,
    steps: int = 250,
    batch_windows: int = 64,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``. Rows without a language or text are ignored.

    Texts are split into excerpts of ``example_bytes``, and up to ``max_examples`` are sampled, roughly balanced across
    languages. Within a language, excerpts are sampled uniformly.
    ``hidden`` is the hidden state size per direction; increase it and ``steps`` for more than a few languages.
    """
    sample = bounded_sample(
        _split_into_excerpts(docs, example_bytes),
        max_examples,
        ["doc_id", "start"],
        balance=["lang"],
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in sample.toArrow().to_pylist():
        excerpts.setdefault(row["lang"], []).append(row["excerpt"])
    if not excerpts:
        return LanguageIdentifier((), None)
    languages = tuple(sorted(excerpts))
    by_language = [sorted(excerpts[language]) for language in languages]
    return LanguageIdentifier(
        languages, ByteGru.train(by_language, hidden, steps, batch_windows, seed)
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, including duplicate rows."""
    return docs.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose predicted language scores at least ``min_score``.

    An untrained identifier can't score texts, so it drops only those without letters.
    """
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(identifier.predict("text")["score"] >= min_score)


def _split_into_excerpts(docs: DataFrame, n_bytes: int) -> DataFrame:
    texts = docs.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("binary")
    )
    labelled = texts.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    with_offsets = labelled.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(n_bytes)))
    )
    return with_offsets.select(
        "doc_id",
        "lang",
        "start",
        F.substring("text", F.col("start"), n_bytes).alias("excerpt"),
    )
