"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are built: a target model on the target documents and a background model on the whole corpus. Both
use the same order, interpolation and vocabulary (all tokens in the corpus). A document's score is its mean per-token
loss under the target model minus that under the background model.

Neither model is pruned, broadcast or collected. Documents are partitioned into blocks, and n-grams, as 64-bit hashes,
into shards. Each block sends its distinct n-grams and their counts to the shards, each shard aggregates the counts
and responds with the totals, and the block is scored from the responses. Even an n-gram that makes up a third of the
corpus is therefore shuffled only once per block. Duplicate rows that would skew one block are spread over all blocks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.llm.batches import (
    iter_byte_chunks,
    combine_hashes,
    hash_words,
    find_run_boundaries,
)
from tallyloom.llm.texts import text_or_empty
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

# Scoring a block uses about 15 times its text size in memory.
BLOCK_BYTES = 10 * 1024**2

_PUNCTUATION = [b".", b",", b";", b":", b"!", b"?"]
# Appended to every text. It is whitespace, so it can't collide with a word.
_END_TOKEN = b"\n"
_SUFFIX_BYTES = 4
_BYTES_PER_ROW = 32
_MODELS = ("target", "background")

# Most n-grams are rare, so counts are encoded as one byte. This sentinel means "read the next value from ``large``".
_LARGE_COUNT_THRESHOLD = 127
_COUNTS_TYPE = "struct<small: array<byte>, large: array<long>>"
_RESPONSES_SCHEMA = (
    f"block int, shard int, width int, target {_COUNTS_TYPE}, background {_COUNTS_TYPE}"
)
_REQUESTS_SCHEMA = f"{_RESPONSES_SCHEMA}, grams array<long>"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_unknown long, target_bits double, background_bits double, score double"


def score_by_cross_entropy(
    docs: DataFrame,
    is_target: Column,
    weights: Sequence[float] = (0.9, 0.3),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a ``score`` for each row of ``docs``. Lower scores mean the text is more similar to the target.

    Tokens are ASCII-lowercased words, punctuation marks and an end token; an empty text has only the end token.
    ``target_bits`` and ``background_bits`` are the mean per-token losses, and ``score`` is their difference.
    ``weights`` has one entry per n-gram order. From order 2 up, it is that order's interpolation weight against the
    lower orders. The first entry is the weight of the target counts in the target model, with the remainder going to
    the background model. This bounds how much a single token can add to a score.

    Scoring is leave-one-out: a document's own counts are excluded. Those of duplicate texts and rows are not, so
    deduplicate first for the most discriminative scores. A null ``is_target`` is treated as false. If there are no
    target documents, the target model falls back to the corpus unigram frequencies.

    The ``n_unknown`` tokens that occur in no other row back off to their suffixes, which both models also count;
    background suffix counts are floored at one. An unseen word that resembles the target vocabulary therefore has a
    low loss, while gibberish is penalized as much as any word absent from the target.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError(
            f"Each n-gram length needs a weight of at least 0 and below 1, not {weights}"
        )
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), target_flag
    )
    texts = texts.withColumn("key", F.hash("doc_id", "text"))

    with_token_counts = texts.withColumn(
        "tokens", F.arrow_udf(_count_tokens, "long")("text")
    )
    size_aggs = {
        "n_bytes": F.sum(F.octet_length("text") + _BYTES_PER_ROW),
        "target_tokens": F.sum(F.when(F.col("is_target"), F.col("tokens"))),
        "tokens": F.sum("tokens"),
    }
    sizes = materialize(
        with_token_counts.groupBy("key").agg(
            F.count("*").alias("n_rows"), *alias_columns(size_aggs)
        )
    )
    n_bytes, *n_tokens = (
        total or 0 for total in sizes.agg(*map(F.sum, size_aggs)).first()
    )
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))

    skewed_keys = sizes.filter(
        (F.col("n_rows") > 1) & (F.col("n_bytes") > block_bytes // 4)
    ).select("key")
    with_blocks = _rekey_skewed_rows(texts, skewed_keys).withColumn(
        "block", F.pmod("key", F.lit(n_blocks))
    )
    blocks = with_blocks.drop("key").groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _count_grams(block, len(weights), n_blocks), _REQUESTS_SCHEMA
    )
    responses = requests.groupBy("shard", "width").applyInArrow(
        _aggregate_ngram_counts, _RESPONSES_SCHEMA
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, totals: _score(block, totals, weights, n_tokens), _SCORES_SCHEMA
    )


def tokenize(text: bytes) -> list[bytes]:
    """Split a text into lowercased words and punctuation marks, followed by the end token."""
    for mark in _PUNCTUATION:
        text = text.replace(mark, b" " + mark + b" ")
    return [*text.lower().split(), _END_TOKEN]


@dataclass(frozen=True)
class _Tokens:
    """Token hashes and suffix hashes (``endings``) for a block, concatenated across its documents."""

    hashes: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Tokens":
        parts = []
        for chunk in iter_byte_chunks(block["text"]):
            tokenized = pa.array(list(map(tokenize, chunk)), pa.list_(pa.binary()))
            encoded = tokenized.flatten().dictionary_encode()
            words, word_ids = (
                encoded.dictionary.to_numpy(zero_copy_only=False),
                encoded.indices.to_numpy(),
            )
            suffix_hashes = hash_words(word[-_SUFFIX_BYTES:] for word in words)
            parts.append(
                (
                    hash_words(words)[word_ids],
                    suffix_hashes[word_ids],
                    np.diff(tokenized.offsets).astype(np.int64),
                )
            )
        return cls(*map(np.concatenate, zip(*parts)))

    def spread(self, per_document: np.ndarray) -> np.ndarray:
        return np.repeat(per_document, self.lengths)

    def sums(self, per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_token, np.cumsum(self.lengths) - self.lengths, dtype=float
        )

    def previous(self, per_token: np.ndarray, at_start: np.ndarray | int) -> np.ndarray:
        shifted = np.roll(per_token, 1)
        shifted[np.cumsum(self.lengths) - self.lengths] = at_start
        return shifted

    def grams(self, order: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the hashes of the n-grams ending at each token. Suffixes come first, as width 0."""
        yield 0, self.endings
        ngrams = self.hashes
        for width in range(1, order + 1):
            if width > 1:
                ngrams = combine_hashes(
                    self.previous(ngrams, at_start=width), self.hashes
                )
            yield width, ngrams


def _rekey_skewed_rows(texts: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Give each row with a skewed ``key`` its own key. These rows are materialized so retries see the same keys."""
    if skewed_keys.isEmpty():
        return texts
    skewed_rows, other_rows = (
        lookup(texts, skewed_keys, ["key"], how) for how in ("left_semi", "left_anti")
    )
    return other_rows.unionByName(
        materialize(
            skewed_rows.withColumn("key", F.hash(F.monotonically_increasing_id()))
        )
    )


def _count_tokens(texts: pa.Array) -> pa.Array:
    return pa.array(
        [len(tokenize(text)) for chunk in iter_byte_chunks(texts) for text in chunk],
        pa.int64(),
    )


def _count_grams(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Count a block's distinct n-grams, returning them sorted by hash in one row per shard and width."""
    tokens, requests = _Tokens.of(block), []
    in_target = tokens.spread(block["is_target"].to_numpy())
    for width, ngrams in tokens.grams(order):
        distinct, background_counts = np.unique(ngrams, return_counts=True)
        target_ngrams, counts = np.unique(ngrams[in_target], return_counts=True)
        target_counts = np.zeros(len(distinct), np.int32)
        target_counts[np.searchsorted(distinct, target_ngrams)] = counts
        shards = ((distinct >> 32) * n_shards >> 32).astype(np.int32)
        bounds = find_run_boundaries(shards)
        key_columns = np.broadcast_arrays(
            np.int32(block["block"][0].as_py()), shards[bounds[:-1]], np.int32(width)
        )
        columns = [
            *map(np.array, key_columns),
            _pack_counts(target_counts, bounds),
            _pack_counts(background_counts, bounds),
        ]
        columns.append(pa.ListArray.from_arrays(bounds, distinct.view(np.int64)))
        requests.append(
            pa.table(columns, ["block", "shard", "width", *_MODELS, "grams"])
        )
    return pa.concat_tables(requests)


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return the same rows with corpus-wide counts. The n-grams are omitted because position identifies them."""
    ngrams = requests["grams"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(ngrams.value_lengths())])
    _, ngram_ids = np.unique(ngrams.flatten().to_numpy(), return_inverse=True)
    responses = requests.select(["block", "shard", "width"])
    for model in _MODELS:
        totals = np.bincount(ngram_ids, _unpack_counts(requests[model]))
        responses = responses.append_column(
            model, _pack_counts(totals[ngram_ids], bounds)
        )
    return responses


def _score(
    block: pa.Table,
    responses: pa.Table,
    weights: Sequence[float],
    n_tokens: Sequence[int],
) -> pa.Table:
    tokens = _Tokens.of(block)
    model_masks = block["is_target"].to_numpy(), np.ones(len(block), bool)
    corpus_sizes = [
        (total - tokens.lengths * mask).astype(np.float32)
        for total, mask in zip(n_tokens, model_masks)
    ]
    context_counts = [tokens.spread(size) for size in corpus_sizes]
    counts_by_width = (
        _leave_one_out_counts(
            tokens,
            ngrams,
            responses.filter(responses["width"].to_numpy() == width),
            model_masks,
        )
        for width, ngrams in tokens.grams(len(weights))
    )
    suffix_counts, counts = next(counts_by_width), next(counts_by_width)
    is_unknown = counts[1] == 0
    n_documents = [count[np.cumsum(tokens.lengths) - 1] for count in counts]
    effective_counts = [
        np.where(is_unknown, suffix_count, count)
        for suffix_count, count in zip(
            (suffix_counts[0], suffix_counts[1].clip(min=1)), counts
        )
    ]
    probabilities = [
        effective_counts[1] / context_counts[1].clip(min=1) for _ in _MODELS
    ]
    for weight in (1, *weights[1:]):
        for probability, count, context_count in zip(
            probabilities, effective_counts, context_counts
        ):
            probability += (
                weight
                * (count / context_count.clip(min=1) - probability)
                * (context_count > 0)
            )
        context_counts = [
            tokens.previous(count, at_start)
            for count, at_start in zip(counts, n_documents)
        ]
        effective_counts = counts = next(counts_by_width, None)
    probabilities[0] += (1 - weights[0]) * (probabilities[1] - probabilities[0])

    losses = [-np.log2(probability) for probability in probabilities]
    means = [
        tokens.sums(bits) / tokens.lengths for bits in (*losses, losses[0] - losses[1])
    ]
    columns = [
        block["doc_id"],
        tokens.lengths,
        tokens.sums(is_unknown).astype(np.int64),
        *means,
    ]
    return pa.table(
        columns,
        ["doc_id", "n_tokens", "n_unknown", "target_bits", "background_bits", "score"],
    )


def _leave_one_out_counts(
    tokens: _Tokens,
    ngrams: np.ndarray,
    responses: pa.Table,
    model_masks: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """For each model, count the occurrences of each token's n-gram outside the token's own document."""
    order = np.argsort(ngrams, kind="stable")
    doc_indices = tokens.spread(np.arange(len(tokens.lengths), dtype=np.int32))[order]
    per_ngram, per_document = (
        np.diff(find_run_boundaries(ngrams[order], *extra_keys)).astype(np.int32)
        for extra_keys in ([], [doc_indices])
    )
    in_doc_counts = np.repeat(per_document, per_document)
    sorted_responses = responses.sort_by("shard")
    counts = [np.empty(len(ngrams), np.float32) for _ in _MODELS]
    for count, model, mask in zip(counts, _MODELS, model_masks):
        count[order] = (
            np.repeat(_unpack_counts(sorted_responses[model]), per_ngram)
            - in_doc_counts * mask[doc_indices]
        )
    return counts


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    small_lists = pa.ListArray.from_arrays(
        bounds, np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.int8)
    )
    large_lists = pa.ListArray.from_arrays(
        np.searchsorted(large_indices, bounds), counts[large_indices].astype(np.int64)
    )
    return pa.StructArray.from_arrays([small_lists, large_lists], ["small", "large"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = (
        lists.flatten().to_numpy() for lists in packed.combine_chunks().flatten()
    )
    counts = small.astype(np.int64)
    counts[small == _LARGE_COUNT_THRESHOLD] = large
    return counts
