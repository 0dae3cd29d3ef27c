"""Near-duplicate text detection using SimHash with pigeonhole blocking.

If two fingerprints differ in at most ``k`` bits, at most ``k`` of the blocks they are split into can differ. Each
distinct fingerprint is therefore assigned to one bucket per combination of matching blocks, and the Hamming distance
is checked within each bucket, with no false negatives. Larger corpora use more blocks, which keeps buckets small
without changing the result.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import iter_byte_chunks
from tallyloom.llm.bucket_join import (
    SLICE_ROWS,
    UnionFind,
    Tiles,
    bucket_sizes,
    compare_within_buckets,
)
from tallyloom.llm.components import connected_components
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Roughly the point at which comparing unrelated rows in a bucket costs more than shuffling additional buckets.
_MAX_RANDOM_COLLISIONS_PER_BUCKET = 128


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Texts with no words get fingerprint zero and are matched like any other.
    Rows that share an id are treated as one document with multiple fingerprints. A row with a null id adds no edges
    and gets the component of an identical fingerprint, or null if there is none.
    """
    simhash_udf = F.arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(
            F.col("doc_id").cast("long"), simhash_udf("text").alias("fingerprint")
        )
    )
    # Collapse all rows with the same fingerprint into a single graph node.
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_rows")
    )
    nodes = materialize(nodes.dropna(subset="node"))

    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, slice_rows)
    )
    matched = nodes.join(components, "node", "left").filter(
        (F.col("n_rows") > 1) | F.col("component_id").isNotNull()
    )
    mapping = materialize(
        matched.select(
            "fingerprint", F.coalesce("component_id", "node").alias("component_id")
        )
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return lookup(fingerprints, mapping, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each component and all rows with a null id."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return lookup(docs, duplicate_ids, ["doc_id"], "left_anti")


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int,
    slice_rows: int = SLICE_ROWS,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` has one ``node`` per ``fingerprint``. By default, ``n_blocks`` is chosen from its row count.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    masks = block_masks(
        n_blocks or choose_num_blocks(nodes.count(), max_distance), max_distance
    )
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = nodes.select(
        "node", "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    members_with_size = lookup(
        members, materialize(bucket_sizes(members, more_than=slice_rows)), ["bucket"]
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return compare_within_buckets(
        members_with_size, verify, "node long, neighbour long", slice_rows
    )


def choose_num_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the smallest number of blocks that keeps the expected random collisions per bucket within the limit."""
    for n_blocks in range(max_distance + 1, 64):
        if n_fingerprints <= _MAX_RANDOM_COLLISIONS_PER_BUCKET * 2 ** (
            64 * (1 - max_distance / n_blocks)
        ):
            return n_blocks
    return 64


def block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a bitmask, as a signed long, for each combination of all but ``max_distance`` blocks."""
    blocks = [
        2**stop - 2**start
        for start, stop in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = [
        _compute_fingerprint(text, shingle_words)
        for chunk in iter_byte_chunks(texts)
        for text in chunk
    ]
    return pa.array(np.frombuffer(b"".join(packed), np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the shingle hashes. A text with fewer than ``shingle_words`` is one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _verify_candidate_pairs(tiles: Tiles, max_distance: int) -> pa.RecordBatch:
    fingerprints = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    union_find = UnionFind(tiles.rows["node"].to_numpy())
    # Vectorised across all tiles: each iteration compares every row with its next candidate.
    rows = np.arange(len(fingerprints))
    candidates = tiles.first
    while (is_active := candidates < tiles.stop[rows]).any():
        rows = rows[is_active]
        candidates = candidates[is_active]
        is_match = (
            np.bitwise_count(fingerprints[rows] ^ fingerprints[candidates])
            <= max_distance
        )
        union_find.link(rows[is_match], candidates[is_match])
        candidates = candidates + 1
    roots = union_find.smallest_connected()
    return pa.record_batch({"node": union_find.nodes, "neighbour": roots}).filter(
        union_find.nodes != roots
    )
