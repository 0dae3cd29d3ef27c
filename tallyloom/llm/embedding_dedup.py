"""Near-duplicate detection for embeddings using spherical-cap filters.

Exact duplicates are first collapsed into one weighted node; a Bloom filter lets the other vectors skip that shuffle.
Each node is centred on the centroid of its label or cluster and list-decoded to all filters that it passes. Only ids
are shuffled to find the filters with more than one node. Near duplicates collide in dozens of filters, so filters with
the same first and last node, which mostly hold the same nodes, are merged into one bucket. Vectors are shuffled only to
those buckets, where cosine similarity is computed in double precision. A pair is counted in its first shared bucket.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import combine_hashes
from tallyloom.llm.bucket_join import (
    SLICE_ROWS,
    UnionFind,
    Tiles,
    bucket_sizes,
    compare_within_buckets,
)
from tallyloom.llm.cells import Cells
from tallyloom.llm.centring import CentredFilters, compute_space_centroids
from tallyloom.llm.components import connected_components
from tallyloom.llm.exact_dedup import split_duplicate_candidates
from tallyloom.llm.filter_buckets import (
    hashes_to_addresses,
    filter_id,
    choose_num_shards,
    assign_shared_buckets,
)
from tallyloom.llm.product_codes import l2_normalize_rows
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

SAMPLE_ROWS = 4096

_VECTOR_COLUMNS = ("label", "embedding")
# Smaller spaces can't cause enough filter collisions to be worth partitioning into cells.
_MIN_VECTORS_TO_PARTITION = 1000
_DECODE_BATCH_SIZE = 4096
# Rows are verified in blocks of 64, so each row maps to one bit of a uint64 mask.
_ROW_BITMASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-6,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity is at least
    ``min_cosine``. There are no false positives, and a pair exactly at the threshold is missed with a probability of
    about ``miss_rate``, at any table size. ``component_id`` is the smallest id in the row's connected component, and
    the row with that id is marked ``kept``.

    Up to ``sample_rows`` vectors are sampled to detect dense clusters, which then get their own filters. This only
    reduces comparisons: every row is indexed, and the false-negative rate doesn't depend on the sample.

    A row is never linked if its id or label is null, or its vector is null, empty, zero, or contains a null, NaN or
    infinity. Vectors of different dimensions are never linked. Duplicate rows link to each other, and different
    vectors with the same id share their links. ``embeddings`` is scanned several times, so pass a materialized table.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    distinct_vectors, rows = _deduplicate_vectors(
        embeddings.select(F.col("vec_id").cast("long"), *_VECTOR_COLUMNS)
    )
    rows = materialize(rows.select("vec_id", "node", "weight"))

    design_fn = partial(
        CentredFilters.design, min_cosine=min_cosine, miss_rate=miss_rate, seed=seed
    )
    buckets = assign_shared_buckets(
        _assign_filters(
            distinct_vectors.select("node", "embedding", _space_key()),
            design_fn,
            sample_rows,
        )
    )
    members = _assign_vectors_to_buckets(
        distinct_vectors, materialize(buckets), slice_rows
    )
    verify_fn = partial(_verify_candidate_pairs, min_cosine=min_cosine)
    edges = materialize(
        compare_within_buckets(
            members, verify_fn, "node long, neighbour long, n_near long", slice_rows
        )
    )

    match_counts = edges.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    node_results = materialize(
        match_counts.join(connected_components(edges), "node", "left")
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return lookup(rows, node_results, ["node"]).select(
        "vec_id",
        (
            F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce("n_near", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _space_key() -> Column:
    """Return the blocking key shared by comparable vectors: those with the same label and dimension."""
    return F.xxhash64("label", F.size("embedding")).alias("space")


def _is_valid_vector() -> Column:
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    non_zero = F.exists("embedding", lambda value: value != 0)
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & non_zero


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors and all input rows, each with its ``node`` and that node's ``weight``.

    ``weight`` is the node's row count. Invalid rows have a null ``node``.
    """
    unique, candidates = split_duplicate_candidates(vectors, keys=_VECTOR_COLUMNS)
    duplicate_groups = candidates.filter(_is_valid_vector()).groupBy(*_VECTOR_COLUMNS)
    duplicate_groups = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
    )
    singletons = unique.withColumns(
        {"node": F.when(_is_valid_vector(), F.col("vec_id")), "weight": F.lit(1)}
    )
    keyed_candidates = candidates.withColumn(
        "label", F.when(F.col("vec_id").isNotNull(), F.col("label"))
    )
    unique_nodes = unique.filter(_is_valid_vector()).select(
        *_VECTOR_COLUMNS, F.col("vec_id").alias("node"), F.lit(1).alias("weight")
    )
    return unique_nodes.unionByName(duplicate_groups), singletons.unionByName(
        lookup(keyed_candidates, duplicate_groups, _VECTOR_COLUMNS)
    )


def _assign_filters(
    nodes: DataFrame, design_fn: Callable[[int, int], CentredFilters], sample_rows: int
) -> DataFrame:
    """Return a (``node``, ``filter``) row for every filter that a node passes. Filter ids are salted per cell.

    Dimensions that round up to the same power of two share a filter design, so a high-dimensional outlier adds no
    cost for the other vectors.
    """
    centroids = materialize(
        compute_space_centroids(nodes).withColumn(
            "design", F.ceil(F.log2(F.size("centre")))
        )
    )
    stats = (
        centroids.groupBy("design")
        .agg(F.max(F.size("centre")), F.max("n_vectors"), F.sum("n_vectors"))
        .collect()
    )
    designs = {
        key: design_fn(dimension, max_vectors)
        for key, dimension, max_vectors, _ in stats
    }
    n_shards = choose_num_shards(
        sum(n_nodes * designs[key].filters.n_codes for key, *_, n_nodes in stats)
    )
    with_centroids = lookup(nodes, centroids, ["space"], "inner")
    n_partitionable = sum(
        n_nodes
        for *_, max_vectors, n_nodes in stats
        if max_vectors >= _MIN_VECTORS_TO_PARTITION
    )
    link_distance = max(
        (filters.link_distance for filters in designs.values()), default=0.0
    )
    cells = Cells.around_clusters(
        _sample_vectors_by_space(with_centroids, n_partitionable, sample_rows),
        link_distance,
    )
    decode_fn = partial(
        _decode_filters, designs=designs, cells=cells, n_shards=n_shards
    )
    return materialize(
        with_centroids.mapInArrow(decode_fn, "node long, shard int, slot int")
    ).select("node", filter_id())


def _sample_vectors_by_space(
    nodes: DataFrame, n_nodes: int, sample_rows: int
) -> dict[int, np.ndarray]:
    """Uniformly sample unit vectors from the large spaces, keyed by space. ``n_nodes`` bounds their total size."""
    if not (n_nodes and sample_rows):
        return {}
    # Undersample slightly so that the hash, not the limit, determines which rows are selected.
    is_sampled = (
        F.pmod(F.xxhash64("embedding"), F.lit(2**52))
        < 0.9 * 2**52 * sample_rows / n_nodes
    )
    sample = nodes.filter(
        is_sampled & (F.col("n_vectors") >= _MIN_VECTORS_TO_PARTITION)
    ).select("space", "embedding")
    spaces, vectors = (
        column.combine_chunks()
        for column in sample.limit(sample_rows).toArrow().columns
    )
    return {
        space: l2_normalize_rows(
            _to_padded_matrix(vectors.filter(spaces.to_numpy() == space))
        )
        for space in set(spaces.tolist())
    }


def _assign_vectors_to_buckets(
    classes: DataFrame, buckets: DataFrame, slice_rows: int
) -> DataFrame:
    """Explode each vector to one row per bucket of its node, listing the node's preceding buckets in ``earlier``."""
    large_buckets = bucket_sizes(
        buckets.select(F.explode("buckets").alias("bucket")), more_than=slice_rows
    )
    members = classes.join(buckets, "node").select(
        "*", F.posexplode("buckets").alias("place", "bucket")
    )
    earlier = F.slice("buckets", 1, F.col("place")).alias("earlier")
    members = members.select(
        "node", "weight", "embedding", _space_key(), "bucket", earlier
    )
    return lookup(members, materialize(large_buckets), ["bucket"])


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _decode_filters(
    batches: Iterator[pa.RecordBatch],
    designs: Mapping[int, CentredFilters],
    cells: Cells,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    for batch, (key, filters) in (
        (batch, design) for batch in batches for design in designs.items()
    ):
        design_batch = batch.filter(batch["design"].to_numpy() == key)
        for start in range(0, len(design_batch), _DECODE_BATCH_SIZE):
            chunk = design_batch.slice(start, _DECODE_BATCH_SIZE)
            spaces = chunk["space"].to_numpy()
            vectors = l2_normalize_rows(_to_padded_matrix(chunk["embedding"]))
            members, cell_ids, centroids = cells.place(
                spaces, vectors, _to_padded_matrix(chunk["centre"])
            )
            filter_hits = np.hstack(list(filters.decode(vectors[members], centroids)))
            # Sort so that a node's filter hits are contiguous and its id is stored only once.
            rows, filter_ids = filter_hits[:, np.argsort(filter_hits[0], kind="stable")]
            hashes = combine_hashes(
                (spaces[members] ^ cell_ids).view(np.uint64)[rows],
                filter_ids.astype(np.uint64),
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"].take(members[rows]),
                    **hashes_to_addresses(hashes, n_shards),
                }
            )


def _make_cosine_fn(embeddings: pa.ListArray) -> Callable[[slice, slice], np.ndarray]:
    """Return a function computing cosine similarities between two row ranges. Mixed dimensions are padded per range."""
    if not np.ptp(embeddings.value_lengths()):
        vectors = l2_normalize_rows(_to_padded_matrix(embeddings))
        return lambda left, right: vectors[left] @ vectors[right].T

    def compute_padded_cosines(left: slice, right: slice) -> np.ndarray:
        left_vectors, right_vectors = (
            l2_normalize_rows(_to_padded_matrix(embeddings[rows]))
            for rows in (left, right)
        )
        return (
            left_vectors[:, : right_vectors.shape[1]]
            @ right_vectors[:, : left_vectors.shape[1]].T
        )

    return compute_padded_cosines


def _verify_candidate_pairs(tiles: Tiles, min_cosine: float) -> pa.RecordBatch:
    """Return the smallest connected ``neighbour`` and the matching row count for each node matched in these tiles."""
    cosine_fn = _make_cosine_fn(tiles.rows["embedding"])
    weights = tiles.rows["weight"].to_numpy()
    offsets = tiles.rows["earlier"].offsets.to_numpy()
    earlier = tiles.rows["earlier"].values.to_numpy()
    spaces = tiles.rows["space"].to_numpy()
    union_find = UnionFind(tiles.rows["node"].to_numpy())
    n_near = np.zeros(len(weights), np.int64)
    for left, right in _iter_comparison_blocks(tiles):
        is_match = cosine_fn(left, right) >= min_cosine
        is_match &= np.arange(right.start, right.stop) >= tiles.first[left, None]
        if is_match.any():
            is_match &= (spaces[left, None] == spaces[right]) & ~_shares_earlier_bucket(
                offsets, earlier, left, right
            )
            left_rows, right_rows = np.nonzero(is_match)
            left_rows = left_rows + left.start
            right_rows = right_rows + right.start
            np.add.at(n_near, left_rows, weights[right_rows])
            np.add.at(n_near, right_rows, weights[left_rows])
            union_find.link(left_rows, right_rows)
    totals = np.bincount(union_find.node_of_row, n_near).astype(np.int64)
    edges = pa.record_batch(
        {
            "node": union_find.nodes,
            "neighbour": union_find.smallest_connected(),
            "n_near": totals,
        }
    )
    return edges.filter(totals > 0)


def _iter_comparison_blocks(tiles: Tiles) -> Iterator[tuple[slice, slice]]:
    """Yield blocks of at most 64 rows, each paired with the range covering all of its comparison candidates."""
    for start, stop in pairwise(tiles.bounds.tolist()):
        for row in range(start, stop, len(_ROW_BITMASKS)):
            if tiles.first[row] < stop:
                yield slice(row, min(row + len(_ROW_BITMASKS), stop)), slice(
                    tiles.first[row], stop
                )


def _shares_earlier_bucket(
    offsets: np.ndarray, earlier: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share an earlier bucket."""
    left_offsets, right_offsets = (
        offsets[rows.start : rows.stop + 1] for rows in (left, right)
    )
    left_buckets, inverse = np.unique(
        earlier[left_offsets[0] : left_offsets[-1]], return_inverse=True
    )
    left_bits = _ROW_BITMASKS[: len(left_offsets) - 1]
    shared_masks = np.zeros(len(right_offsets) - 1, np.uint64)
    if len(left_buckets) and len(
        right_buckets := earlier[right_offsets[0] : right_offsets[-1]]
    ):
        bucket_masks = np.zeros(len(left_buckets), np.uint64)
        np.bitwise_or.at(
            bucket_masks, inverse, np.repeat(left_bits, np.diff(left_offsets))
        )
        positions = np.searchsorted(left_buckets, right_buckets).clip(
            max=len(left_buckets) - 1
        )
        non_empty = np.flatnonzero(np.diff(right_offsets))
        shared_masks[non_empty] = np.bitwise_or.reduceat(
            bucket_masks[positions] * (left_buckets[positions] == right_buckets),
            right_offsets[non_empty] - right_offsets[0],
        )
    return (left_bits[:, None] & shared_masks) != 0
