"""Find the filters that contain more than one node, shuffling only a few bytes per posting.

A posting records that a node passes a filter. Most filters have a single posting, so a plain aggregation would
shuffle a wide row for each one. Instead, a filter id encodes a shard and a slot within that shard. Each task sends
one array of slots per shard, with only the minimum and maximum node of each filter, so even a filter that contains
a third of all nodes causes no skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import find_run_boundaries
from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

POSTINGS_BATCH_SIZE = 2**20

_POSTINGS_PER_SHARD = 2**19
_NUM_SLOTS = 2**31


def choose_num_shards(n_postings: int) -> int:
    """Return a shard count large enough that each shard fits in one task and slot collisions are rare."""
    return max(1, math.ceil(n_postings / _POSTINGS_PER_SHARD))


def hashes_to_addresses(hashes: np.ndarray, n_shards: int) -> dict[str, np.ndarray]:
    """Map unsigned filter hashes to ``shard`` and ``slot``. Collisions only produce extra candidates."""
    shards, slots = np.divmod(hashes % (n_shards * _NUM_SLOTS), _NUM_SLOTS)
    return {"shard": shards.astype(np.int32), "slot": slots.astype(np.int32)}


def filter_id() -> Column:
    """Combine the ``shard`` and ``slot`` columns into a single filter id."""
    return (F.col("shard").cast("long") * _NUM_SLOTS + F.col("slot")).alias("filter")


def assign_shared_buckets(
    passes: DataFrame, passes_at_once: int = POSTINGS_BATCH_SIZE
) -> DataFrame:
    """Return each ``node`` with its sorted ``buckets``. Nodes that share a ``filter`` in ``passes`` share a bucket.

    Filters with the same minimum and maximum node are merged into one bucket, and nodes that share no filter are
    omitted. ``passes`` is scanned twice, so pass a materialized DataFrame.
    """
    packed = passes.mapInArrow(
        lambda batches: map(_pack_by_shard, _coalesce_batches(batches, passes_at_once)),
        "shard int, slots array<int>, nodes array<long>",
    )
    filters = packed.groupBy("shard").applyInArrow(
        _find_shared_filters, "filter long, first long, last long"
    )
    buckets = materialize(
        filters.select("filter", F.xxhash64("first", "last").alias("bucket"))
    )
    shared_postings = lookup(passes, buckets, ["filter"], "inner")
    return shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def _summarize_filters(
    filters: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct filters, their minimum and maximum nodes, and whether each has multiple postings."""
    order = np.argsort(filters)
    filters, nodes = filters[order], nodes[order]
    bounds = find_run_boundaries(filters)
    min_nodes, max_nodes = (
        ufunc.reduceat(nodes, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    return filters[bounds[:-1]], min_nodes, max_nodes, np.diff(bounds) > 1


def _pack_by_shard(passes: pa.RecordBatch) -> pa.RecordBatch:
    """Pack postings into one row per shard, at most two per filter, sorted by node for better compression."""
    filters, min_nodes, max_nodes, is_shared = _summarize_filters(
        passes["filter"].to_numpy(), passes["node"].to_numpy()
    )
    shards, slots = np.array(
        np.divmod(np.append(filters, filters[is_shared]), _NUM_SLOTS), np.int32
    )
    nodes = np.append(min_nodes, max_nodes[is_shared])
    order = np.lexsort((nodes, shards))
    bounds = find_run_boundaries(shards[order])
    list_arrays = [
        pa.ListArray.from_arrays(bounds, values[order]) for values in (slots, nodes)
    ]
    return pa.record_batch(
        [shards[order[bounds[:-1]]], *list_arrays], ["shard", "slots", "nodes"]
    )


def _find_shared_filters(parcels: pa.Table) -> pa.Table:
    slots, nodes = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("slots", "nodes")
    )
    slots, min_nodes, max_nodes, is_shared = _summarize_filters(slots, nodes)
    filters = parcels["shard"][0].as_py() * _NUM_SLOTS + slots.astype(np.int64)
    return pa.table({"filter": filters, "first": min_nodes, "last": max_nodes}).filter(
        is_shared
    )
