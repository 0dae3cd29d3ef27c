"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words and its word-shape bigrams, which distinguish all-caps text, symbol noise, lists and
repeated words from prose in any language. The latent space comes from a truncated SVD of the labelled examples'
TF-IDF matrix. The example embeddings are broadcast and each batch of documents is multiplied against all of them
within its partition, so the neighbour search is exact and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import iter_byte_chunks, hash_words
from tallyloom.llm.training import bounded_sample

# Number of hash buckets for word terms and shape terms.
_WORD_TERMS, _SHAPE_TERMS = 2048, 1021
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS

# A word shape is a bitmask: one bit per byte class, one for any other byte, and one for repeating the previous word.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
)
_OTHER_BYTE, _REPEATED_WORD, _SHAPES = 16, 32, 64


@dataclass(frozen=True)
class QualityModel:
    """The projection from term weights into the latent space, and the examples' normalized embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return an L2-normalized embedding for each text, or a zero vector for a text without words."""
        return _normalize_in_place(np.sqrt(term_counts(texts)) @ self.projection)

    def vote(
        self, texts: list[bytes], n_neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return np.zeros(len(texts))
        # Round to float32 so that identical examples tie regardless of floating-point summation order.
        cosines = (self.embed(texts) @ self.examples.T).astype(np.float32)
        kth = max(len(self.labels) - n_neighbours, 0)
        threshold = np.partition(cosines, kth, axis=1)[:, kth, None]
        rows, neighbours = np.nonzero(cosines >= threshold.clip(min=1e-6))
        weights = cosines[rows, neighbours].astype(float) ** sharpness
        weighted_sum, total_weight = (
            np.bincount(rows, votes, len(texts))
            for votes in (weights * self.labels[neighbours], weights)
        )
        return weighted_sum / np.where(total_weight > 0, total_weight, 1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, which bounds the data collected and broadcast.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and labels without a matching document are
    ignored. Multiple labels for an id are averaged. If an id has multiple texts, the last in code point order is used.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sampled_labels = bounded_sample(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        ["doc_id"],
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    term_weights_udf = F.arrow_udf(_compute_term_weights, "array<float>")
    sample = (
        texts.select("doc_id", "quality", term_weights_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )

    weights = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    idf = 1 + np.log(
        (1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)), dtype=np.float32
    )
    projection = idf[:, None] * _randomized_svd_components(
        _normalize_in_place(weights * idf), dimensions, seed
    )
    embeddings = _normalize_in_place((weights @ projection).astype(float))
    return QualityModel(
        projection.astype(float), embeddings, sample["quality"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15, sharpness: float = 4.0
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 (poor) to 1 (good) for every row of ``docs``, including duplicates.

    The ``n_neighbours`` most similar examples vote, including any ties at the cutoff. Each vote is weighted by cosine
    similarity raised to the power ``sharpness``. A text with no similar examples, such as one without words, scores 0.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            model_broadcast.value.vote(chunk, n_neighbours, sharpness)
            for chunk in iter_byte_chunks(texts)
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return docs.select(
        "doc_id", F.arrow_udf(score_batch, "double")("text").alias("score")
    )


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Return the document-term count matrix for the texts."""
    hashes_per_text = [hash_words(text.lower().split()) for text in texts]
    word_hashes = np.concatenate(hashes_per_text)
    text_idx = np.repeat(
        np.arange(len(texts)), [len(hashes) for hashes in hashes_per_text]
    )
    has_previous = np.diff(text_idx, prepend=-1) == 0
    shapes = _compute_word_shapes(b" ".join(texts)) + _REPEATED_WORD * (
        has_previous & (word_hashes == np.roll(word_hashes, 1))
    )
    shape_bigrams = has_previous * np.roll(shapes, 1) * _SHAPES + shapes
    terms = np.stack(
        [
            (word_hashes % _WORD_TERMS).astype(np.int64),
            _WORD_TERMS + shape_bigrams % _SHAPE_TERMS,
        ]
    )
    return np.bincount(
        (text_idx * _NUM_TERMS + terms).ravel(), minlength=len(texts) * _NUM_TERMS
    ).reshape(-1, _NUM_TERMS)


def _compute_word_shapes(text: bytes) -> np.ndarray:
    class_lookup = np.full(256, _OTHER_BYTE, np.uint8)
    class_lookup[list(string.whitespace.encode())] = 0
    for bit_index, class_bytes in enumerate(_BYTE_CLASSES):
        class_lookup[list(class_bytes)] = 1 << bit_index
    byte_flags = np.frombuffer(
        (b" " + text).translate(class_lookup.tobytes()), np.uint8
    )
    word_boundaries = np.flatnonzero((byte_flags[:-1] == 0) & (byte_flags[1:] != 0))
    return np.bitwise_or.reduceat(byte_flags, word_boundaries).astype(np.int64)


def _compute_term_weights(texts: pa.Array) -> pa.Array:
    rows = [
        row
        for chunk in iter_byte_chunks(texts)
        for row in np.sqrt(term_counts(chunk), dtype=np.float32)
    ]
    return pa.array(rows, pa.list_(pa.float32()))


def _randomized_svd_components(
    matrix: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return the top right singular vectors as columns, computed by randomized subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal(
        (len(matrix), 2 * dimensions), matrix.dtype
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix @ np.linalg.qr(matrix.T @ basis).Q).Q
    return np.linalg.svd(basis.T @ matrix, full_matrices=False).Vh[:dimensions].T


def _normalize_in_place(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the non-zero rows in place."""
    vectors /= np.sqrt(np.vecdot(vectors, vectors)).clip(min=1e-12)[:, None]
    return vectors
