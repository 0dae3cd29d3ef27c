"""Bucketed self-join for near-duplicate search that never materializes candidate pairs as rows.

Each bucket is split into slices of about ``SLICE_ROWS`` rows to handle skew. Every slice, and every pair of slices
in a bucket, forms a *tile*, and tiles are hash-partitioned evenly. Each pair in a bucket belongs to exactly one tile,
a task holds only a few tiles in memory at a time, and matches are emitted as a spanning forest instead of as pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import find_run_boundaries

SLICE_ROWS = 4096

_TILE_KEYS = ("bucket", "low_slice", "high_slice")


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Row ``i`` must be compared with the rows in ``[first[i], stop[i])``."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Tiles":
        bounds = _find_tile_boundaries(rows)
        slice_ids, low, high = (
            rows[name].to_numpy() for name in ("slice", "low_slice", "high_slice")
        )
        stop = np.repeat(bounds[1:], np.diff(bounds))
        slice_bounds = find_run_boundaries(stop, slice_ids)
        next_slice_start = np.repeat(slice_bounds[1:], np.diff(slice_bounds))
        return cls(
            rows,
            bounds,
            np.where(low == high, np.arange(1, len(rows) + 1), next_slice_start),
            stop,
        )


class UnionFind:
    """Disjoint sets over the nodes of a batch, merged incrementally from pairs of row indices."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest_connected(self) -> np.ndarray:
        """Return the smallest node in the connected component of each of ``nodes``."""
        return self.nodes[self._roots]


def bucket_sizes(members: DataFrame, more_than: int) -> DataFrame:
    """Return ``bucket`` and its row count ``bucket_rows`` for buckets whose size exceeds ``more_than``."""
    return (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_rows"))
        .filter(F.col("bucket_rows") > more_than)
    )


def compare_within_buckets(
    members: DataFrame,
    compare_fn: Callable[[Tiles], pa.RecordBatch],
    schema: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``compare_fn`` to all tiles and return the combined results.

    ``members`` must have the long columns ``node``, ``bucket`` and ``bucket_rows``, plus any that ``compare_fn``
    reads. A null ``bucket_rows`` means the bucket fits in one slice.
    """
    n_slices = F.ceil(F.coalesce("bucket_rows", F.lit(1)) / slice_rows).cast("int")
    sliced = members.withColumn(
        "slice", F.pmod(F.xxhash64("node"), n_slices).cast("int")
    )
    paired = sliced.withColumn(
        "other_slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    tile_cols = {
        "low_slice": F.least("slice", "other_slice"),
        "high_slice": F.greatest("slice", "other_slice"),
    }
    tiled = paired.withColumns(tile_cols).drop("other_slice", "bucket_rows")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            yield compare_fn(Tiles.of(rows))

    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "slice")
        .mapInArrow(compare_tiles, schema)
    )


def _find_tile_boundaries(rows: pa.RecordBatch) -> np.ndarray:
    return find_run_boundaries(*(rows[name].to_numpy() for name in _TILE_KEYS))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on tile boundaries, buffering each batch's last tile until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = int(_find_tile_boundaries(rows)[-2])
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered
