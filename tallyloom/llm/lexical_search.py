"""Rank all documents against many query items with integer BM25, computed as dense matrix products.

Items are split into blocks of bounded size, and each block is broadcast so the documents are never shuffled. The
first pass reduces each text to its length and its frequencies of the block's terms, which also yields the corpus
statistics. The second multiplies item-by-term tiles with term-by-document tiles. An item tile has columns only for
its own terms, processed in chunks small enough to keep every sum below 2^53, where doubles are exact. Only each
task's top-k hits are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import iter_byte_chunks
from tallyloom.llm.texts import lower_ascii, text_or_empty
from tallyloom.operators.joins import estimate_row_bytes
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reshape import union_all
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize

# A term is a run of characters other than ASCII whitespace, control characters and punctuation.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MAX_IMPACT = 10**6
# A document's term ids and counts are packed as int32 pairs, so the JVM only passes them through as opaque bytes.
_POSTINGS_SCHEMA = "doc_id long, length long, pairs binary"
_TERM_COUNT_DTYPE = np.dtype([("term", "<i4"), ("count", "<i4")])
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``saturation`` is ``k1`` in tenths and ``length_share`` is ``b`` in percent."""

    saturation: int = 20
    length_share: int = 50


@dataclass(frozen=True)
class TilingConfig:
    """Block and tile sizes. These settings do not affect the result."""

    block_bytes: int = 16 * 1024**2
    """Target size of a broadcast block of items; a block may exceed it by less than one item."""
    items: int = 256
    terms: int = 2048
    documents: int = 1024


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 50,
    bm25: Bm25Params = Bm25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``top_k`` documents that best match the ``text`` of each ``item_id`` in ``items``.

    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. Terms are compared after ASCII
    lowercasing. Given ``N`` documents with terms, ``L`` terms in total, document length ``n``, term frequency ``tf``
    and document frequency ``df``, each distinct term of the item contributes, with every division rounded down::

        1000 * ln((2 N + 2) / (2 df + 1))   times   10^9 tf / (1000 tf + saturation * m)
        m = 100 - length_share + length_share * n * N / L

    Ties are broken by ascending ``doc_id``, nulls last. Duplicate rows in ``docs`` count as separate documents. Rows
    of ``items`` with the same id, including null, have their terms merged. Null and empty texts match nothing.
    """
    if top_k < 1:
        raise ValueError(f"top_k must be at least 1, not {top_k}")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rankings = [
        _rank_block(texts, block, top_k, bm25, tiling)
        for block in _iter_item_blocks(items, tiling.block_bytes)
    ]
    return union_all(
        rankings or [_ranked(local_table(docs.sparkSession, [], _HITS_SCHEMA), top_k)]
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield each ``item_id`` with its distinct ``terms``, one block at a time."""
    terms = F.explode(
        F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_TERM_PATTERN), 0)
    ).alias("term")
    item_terms = items.select(F.col("item_id").cast("long"), terms).groupBy("item_id")
    item_terms = item_terms.agg(F.collect_set("term").alias("terms"))
    with_sizes = with_running_totals(
        item_terms.withColumn("bytes", estimate_row_bytes(item_terms)),
        [],
        F.col("item_id"),
        ["bytes"],
    )
    blocks = materialize(
        with_sizes.withColumn("block", F.floor(F.col("bytes_before") / block_bytes))
    )
    for (block,) in blocks.select("block").distinct().collect():
        yield blocks.filter(F.col("block") == block).select(
            "item_id", "terms"
        ).toArrow()


def _rank_block(
    texts: DataFrame,
    block: pa.Table,
    top_k: int,
    bm25: Bm25Params,
    tiling: TilingConfig,
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    terms = block["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    vocabulary = sc.broadcast(encoded.dictionary)
    postings = materialize(
        texts.mapInArrow(partial(_build_postings, vocabulary), _POSTINGS_SCHEMA)
    )
    n_documents, n_terms = postings.agg(F.count("*"), F.sum("length")).first()

    weights = np.zeros(len(encoded.dictionary))
    doc_freqs = postings.mapInArrow(
        partial(_count_document_frequencies, len(weights)), "term long, count long"
    ).groupBy("term")
    doc_freqs = doc_freqs.agg(F.sum("count").alias("count")).toArrow()
    weights[doc_freqs["term"].to_numpy()] = [
        _weight(n_documents, doc_freq) for doc_freq in doc_freqs["count"].to_pylist()
    ]
    term_ids = encoded.indices.to_numpy()
    entries = terms.value_parent_indices().to_numpy(), term_ids, weights[term_ids]
    queries = sc.broadcast(
        (
            block["item_id"].combine_chunks(),
            *(array[entries[2] > 0] for array in entries),
        )
    )

    scorer = _Bm25Scorer(n_documents, n_terms, top_k, bm25, tiling)
    ranking = materialize(
        _ranked(
            postings.mapInArrow(partial(scorer.best_of_task, queries), _HITS_SCHEMA),
            top_k,
        )
    )
    for broadcast in (vocabulary, queries):
        broadcast.unpersist()
    return ranking


def _weight(n_documents: int, doc_freq: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))


def _ranked(hits: DataFrame, top_k: int) -> DataFrame:
    """Merge per-task hits into each item's top k. A salted first stage keeps an item's hits from skewing one task."""
    salt = F.pmod(
        F.xxhash64("doc_id"),
        F.lit(math.isqrt(get_shuffle_partitions(hits.sparkSession))),
    )
    for keys in (["item_id", salt], ["item_id"]):
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        hits = hits.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return hits.select("item_id", "rank", "doc_id", "score")


def _build_postings(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with terms, yield its length and the ids and counts of its in-vocabulary terms."""
    vocab_size = len(vocabulary.value)
    for batch in batches:
        ids = batch["doc_id"]
        for chunk in iter_byte_chunks(batch["text"]):
            normalized = pa.array(
                [text.translate(_BYTE_NORMALIZATION_TABLE) for text in chunk],
                pa.binary(),
            ).view(pa.string())
            tokenized = pc.ascii_split_whitespace(normalized)
            words = tokenized.flatten()
            doc_indices = tokenized.value_parent_indices().to_numpy()
            lengths = np.bincount(
                doc_indices[pc.binary_length(words).to_numpy() > 0],
                minlength=len(chunk),
            )
            term_ids = pc.index_in(words, vocabulary.value).fill_null(-1).to_numpy()
            flat_indices, counts = np.unique(
                (doc_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
            )
            pairs = np.rec.fromarrays(
                [flat_indices % vocab_size, counts], _TERM_COUNT_DTYPE
            ).tobytes()
            bounds = _TERM_COUNT_DTYPE.itemsize * np.searchsorted(
                flat_indices, np.arange(len(chunk) + 1) * vocab_size
            )
            packed = pa.array(
                [pairs[start:stop] for start, stop in pairwise(bounds.tolist())],
                pa.binary(),
            )
            postings = pa.record_batch(
                {"doc_id": ids[: len(chunk)], "length": lengths, "pairs": packed}
            )
            ids = ids[len(chunk) :]
            yield postings.filter(lengths > 0)


def _unpack_postings(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the (term, count) pairs of all documents and the row index of each pair."""
    sizes = pc.binary_length(docs["pairs"]).to_numpy() // _TERM_COUNT_DTYPE.itemsize
    return np.frombuffer(
        b"".join(docs["pairs"].tolist()), _TERM_COUNT_DTYPE
    ), np.repeat(np.arange(len(docs)), sizes)


def _count_document_frequencies(
    n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents in a partition that contain each term."""
    counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        counts += np.bincount(_unpack_postings(batch)[0]["term"], minlength=n_terms)
    yield pa.record_batch({"term": np.flatnonzero(counts), "count": counts[counts > 0]})


@dataclass(frozen=True)
class _SparseTermMatrix:
    """A sparse item-by-term or document-by-term matrix in COO format. ``owners`` holds the row indices."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_owners: int

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per term in ``vocabulary``, which must be sorted."""
        columns = np.full(vocabulary[-1] + 2, -1)
        columns[vocabulary] = np.arange(len(vocabulary))
        columns = columns.take(self.terms, mode="clip")
        in_vocab = columns >= 0
        tile = np.zeros((self.n_owners, len(vocabulary)))
        tile[self.owners[in_vocab], columns[in_vocab]] = self.values[in_vocab]
        return tile


class _ItemTile:
    """A tile of items and the running top-k documents for each."""

    def __init__(
        self, ids: pa.Array, weights: _SparseTermMatrix, max_terms: int, top_k: int
    ):
        self._ids = ids
        self._weights = weights
        self._top_k = top_k
        term_ids = np.unique(weights.terms)
        chunk_size = min(
            max_terms, (2**53 - 1) // int(weights.values.max() * _MAX_IMPACT)
        )
        self._vocabularies = np.split(
            term_ids, range(chunk_size, len(term_ids), chunk_size)
        )
        self._least_scores = np.ones(len(ids), np.int64)
        self._leaders = pa.table(
            dict.fromkeys(["item", "doc_id", "score"], np.zeros(0, np.int64))
        )

    def meet(self, doc_ids: pa.Array, impacts: _SparseTermMatrix) -> None:
        """Score a tile of documents and update each item's top k. Ties at the cutoff are broken by ``doc_id``."""
        scores = sum(
            (self._weights.dense(vocab) @ impacts.dense(vocab).T).astype(np.int64)
            for vocab in self._vocabularies
        )
        kth = max(len(doc_ids) - self._top_k, 0)
        thresholds = np.maximum(
            self._least_scores, np.partition(scores, kth, axis=1)[:, kth]
        )
        item_indices, doc_indices = np.nonzero(scores >= thresholds[:, None])
        candidates = pa.table(
            {
                "item": item_indices,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[item_indices, doc_indices],
            }
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        merged = pa.concat_tables([self._leaders, candidates]).sort_by(sort_keys)
        item_indices = merged["item"].to_numpy()
        ranks = np.arange(1, len(item_indices) + 1) - np.searchsorted(
            item_indices, item_indices
        )
        self._least_scores[item_indices[ranks == self._top_k]] = merged[
            "score"
        ].to_numpy()[ranks == self._top_k]
        self._leaders = merged.filter(ranks <= self._top_k)

    def hits(self) -> list[pa.RecordBatch]:
        return self._leaders.set_column(
            0, "item_id", self._ids.take(self._leaders["item"])
        ).to_batches()


@dataclass(frozen=True)
class _Bm25Scorer:
    n_documents: int
    n_terms: int
    top_k: int
    bm25: Bm25Params
    tiling: TilingConfig

    def best_of_task(
        self, queries: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tiles = list(self._item_tiles(*queries.value))
        for batch in batches:
            for start in range(0, len(batch), self.tiling.documents):
                docs = batch.slice(start, self.tiling.documents)
                impacts = self._impacts(docs)
                for tile in tiles:
                    tile.meet(docs["doc_id"], impacts)
        for tile in tiles:
            yield from tile.hits()

    def _item_tiles(
        self,
        ids: pa.Array,
        item_indices: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[_ItemTile]:
        for start in range(0, len(ids), self.tiling.items):
            tile_ids = ids.slice(start, self.tiling.items)
            span = slice(*np.searchsorted(item_indices, [start, start + len(tile_ids)]))
            if span.start < span.stop:
                tile_weights = _SparseTermMatrix(
                    item_indices[span] - start,
                    term_ids[span],
                    weights[span],
                    len(tile_ids),
                )
                yield _ItemTile(tile_ids, tile_weights, self.tiling.terms, self.top_k)

    def _impacts(self, docs: pa.RecordBatch) -> _SparseTermMatrix:
        b, (pairs, doc_indices) = self.bm25.length_share, _unpack_postings(docs)
        # Use Python integers because document length times corpus size may overflow 64 bits.
        norms = np.array(
            [
                100 - b + b * n * self.n_documents // self.n_terms
                for n in docs["length"].tolist()
            ]
        )
        counts = pairs["count"].astype(np.int64)
        impacts = (
            1000
            * _MAX_IMPACT
            * counts
            // (1000 * counts + self.bm25.saturation * norms[doc_indices])
        )
        return _SparseTermMatrix(doc_indices, pairs["term"], impacts, len(docs))
