"""Random forest regression with nodes stored in a DataFrame, since the size of deep trees scales with row count.

As in PLANET (Panda et al., 2009), each tree's large nodes (its *top tree*) are split level by level using histograms
aggregated by Spark. The rows of each smaller node are then shuffled to a single task, which grows its *subtree*.
Only the top trees are held on the driver. At prediction time, rows are routed through the top trees and shuffled to
their subtrees. Rows are always shuffled as bin indices, in one compressed payload per row block and subtree.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.models.binned_trees import (
    LEAF,
    TreeGrowthParams,
    TreeSplits,
    histogram,
    gain_tolerance,
)
from tallyloom.operators.partitioning import spread
from tallyloom.operators.quantiles import (
    compute_column_quantiles,
    equal_frequency_fractions,
)
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint, materialize

SUBTREE_ROWS = 200_000
BLOCK_ROWS = 100_000

_NODE_KEYS = ["tree", "node"]
_PACKED_BLOCK_SCHEMA = "tree bigint, node bigint, block bigint, data binary"
_SUBTREE_SCHEMA = "tree bigint, node bigint, data binary, gains array<double>"
# Sentinel block ID that sorts a subtree before the row blocks it scores.
_NO_BLOCK = -1

Batches = Iterator[pa.RecordBatch]
TopTrees = list[list[list[int]]]


@dataclass(eq=False)
class TableForest(FittedStep):
    """Random forest that adds ``prediction``, the mean of its trees' predictions for the ``features`` vector."""

    cuts: list[list[float]]
    """Bin edges for each feature."""
    trunks: TopTrees
    """Top trees: the ``TreeSplits`` of each tree's large nodes, stored as lists."""
    subtrees: DataFrame
    """One row per top-tree leaf (``tree``, ``node``), with its subtree's splits and values serialized in ``data``."""
    importances: list[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_depth: int,
        max_features: int,
        n_estimators: int,
        min_leaf: int = 1,
        max_bins: int = 32,
        seed: int = 0,
        subtree_rows: int = SUBTREE_ROWS,
        resample: bool = True,
    ) -> "TableForest":
        """Fit a forest like ``random_forest``, with different random draws, on the output of ``build_training_set``.

        ``subtree_rows`` caps the rows a task holds for one tree; it does not limit tree size. If ``resample`` is
        false, bootstrapping is disabled and every tree uses each row once.
        """
        spark = train_df.sparkSession
        bin_edges = _compute_bin_edges(train_df, max_bins)
        params = TreeGrowthParams(
            len(bin_edges),
            max_bins,
            max_depth,
            min(max_features, len(bin_edges)),
            min_leaf,
        )

        def pack_blocks(batches: Batches) -> Batches:
            return (
                pa.record_batch({"data": [_serialize_arrays(*block)]})
                for block in _iter_binned_blocks(batches, bin_edges)
            )

        indexed_df = train_df.select(
            vector_to_array(F.col("features")), F.monotonically_increasing_id(), "label"
        )
        blocks_df = checkpoint(
            indexed_df.toDF("entries", "row", "label").mapInArrow(
                pack_blocks, "data binary"
            )
        )
        bootstrap = _PoissonBootstrap(n_estimators, seed % 2**64, resample)
        top_trees, depths, leaf_values, gains = _grow_top_trees(
            blocks_df, train_df.count(), params, bootstrap, subtree_rows
        )
        leaves = [
            (*key, _serialize_arrays([LEAF], [0], [value]), [])
            for key, value in leaf_values.items()
        ]
        fitted_df = _grow_subtrees(blocks_df, top_trees, depths, params, bootstrap)
        subtrees_df = materialize(
            fitted_df.union(local_table(spark, leaves, _SUBTREE_SCHEMA))
        )

        gains_df = (
            subtrees_df.select("tree", F.posexplode("gains"))
            .groupBy("tree", "pos")
            .sum("col")
        )
        for tree, feature, gain in gains_df.collect():
            gains[tree, feature] += gain
        return cls(
            bin_edges,
            top_trees,
            subtrees_df.drop("gains"),
            _normalize(sum(map(_normalize, gains))).tolist(),
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's normalized gain, averaged over the trees, as in ``pyspark.ml``."""
        return DenseVector(self.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = self.cuts
        top_trees = _to_tree_splits(self.trunks)

        def route_to_subtrees(batches: Batches) -> Batches:
            for bins, row_ids in _iter_binned_blocks(batches, bin_edges):
                for tree, top_tree in enumerate(top_trees):
                    groups = _group_rows_by_node(top_tree.leaves_of(bins))
                    data = {
                        node: _serialize_arrays(
                            bins[idx], np.diff(row_ids[idx], prepend=0)
                        )
                        for node, idx in groups
                    }
                    yield _build_packed_batch(tree, row_ids[0], data)

        indexed_df = materialize(
            dataset.withColumn("_row", F.monotonically_increasing_id())
        )
        features_df = indexed_df.select(
            vector_to_array(F.col("features")).alias("entries"), "_row"
        )
        subtrees_df = self.subtrees.withColumn("block", F.lit(_NO_BLOCK))
        colocated_df = spread(
            features_df.mapInArrow(route_to_subtrees, _PACKED_BLOCK_SCHEMA).unionByName(
                subtrees_df
            ),
            _NODE_KEYS,
        )
        scored_df = colocated_df.sortWithinPartitions(*_NODE_KEYS, "block").mapInArrow(
            _predict_subtrees, _PACKED_BLOCK_SCHEMA
        )
        means_df = (
            spread(scored_df, ["block"])
            .groupBy("block")
            .applyInArrow(_average_tree_predictions, "_row bigint, prediction double")
        )
        return indexed_df.join(means_df.hint("merge"), "_row").drop("_row")


class _PoissonBootstrap:
    """Poisson bootstrap weights per tree and row, derived from a hash so that every pass gets the same sample."""

    def __init__(self, n_trees: int, seed: int, resample: bool):
        self.n_trees, self.seed = n_trees, seed
        cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
        self._times = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
            np.uint8
        )
        if not resample:
            self._times[:] = 1

    def draws(self, blocks: Batches, trees: Sequence[int]) -> Iterator[tuple]:
        """Yield the block ID, tree ID and sampled rows' bins, labels and weights for each stored block and tree."""
        for data in (data for batch in blocks for data in batch["data"]):
            bins, row_ids, labels = _deserialize_arrays(data.as_py())
            for tree in trees:
                # Hash the row IDs with the SplitMix64 finalizer.
                bits = row_ids.astype(np.uint64) + np.random.SeedSequence(
                    [self.seed, tree]
                ).generate_state(1, "uint64")
                bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
                weights = self._times[
                    ((bits ^ (bits >> 27)) * 0x94D049BB133111EB) >> 48
                ]
                sampled = np.flatnonzero(weights)
                yield row_ids[0], tree, bins.take(sampled, axis=0), labels[
                    sampled
                ], weights[sampled]


def _compute_bin_edges(df: DataFrame, max_bins: int) -> list[list[float]]:
    """Compute exact quantile edges per feature, adding the minimum as an edge if ties leave a bin unused."""
    if (first_row := df.select("features").first()) is None:
        raise ValueError("A forest needs at least one row")
    names = [f"x{i}" for i in range(len(first_row.features))]
    features_df = df.select(vector_to_array(F.col("features")).alias("entries"))
    wide_df = features_df.select(
        *[F.col("entries")[i].alias(name) for i, name in enumerate(names)]
    )
    quantiles = compute_column_quantiles(
        wide_df, names, equal_frequency_fractions(max_bins), interpolate=False
    )
    minimums = wide_df.agg(*map(F.min, names)).first()
    return [
        sorted({minimum, *quantiles.get(name, [])})[1 - max_bins :]
        for name, minimum in zip(names, minimums)
    ]


def _grow_top_trees(
    blocks_df: DataFrame,
    n_rows: int,
    params: TreeGrowthParams,
    bootstrap: _PoissonBootstrap,
    subtree_rows: int,
) -> tuple[
    TopTrees, dict[tuple[int, int], int], dict[tuple[int, int], float], np.ndarray
]:
    """Split the large nodes of all trees, using one pass per level.

    Returns the top trees, the depths of subtree roots still to be grown, the values of final leaves (both keyed by
    tree and node), and the gains by tree and feature.
    """
    top_trees, depths, leaf_values = (
        [[[LEAF], [0]] for _ in range(bootstrap.n_trees)],
        {},
        {},
    )
    rng = np.random.default_rng(bootstrap.seed)
    gains = np.zeros((bootstrap.n_trees, params.width))
    sizes = {(tree, 0): n_rows for tree in range(bootstrap.n_trees)}
    for depth in range(params.max_depth + 1):
        depths |= {key: depth for key, size in sizes.items() if size <= subtree_rows}
        large_nodes, sizes = [key for key in sizes if key not in depths], {}
        if not large_nodes:
            break
        candidates = params.tried_features(rng, len(large_nodes))
        cells, weights, label_sums = _compute_histograms(
            blocks_df,
            _to_tree_splits(top_trees),
            large_nodes,
            candidates,
            params.n_bins,
            bootstrap,
        )
        gain, last_bin, left_size, _ = (
            stat.reshape(candidates.shape)
            for stat in params.best_splits(cells, weights, label_sums)
        )
        size, total = (
            np.bincount(cells // params.n_bins, stat)[:: candidates.shape[1]]
            for stat in (weights, label_sums)
        )
        for i, (tree, node) in enumerate(large_nodes):
            best, mean, (features, last_bins) = (
                (i, gain[i].argmax()),
                total[i] / size[i],
                top_trees[tree],
            )
            if depth == params.max_depth or gain[best] <= gain_tolerance(size[i], mean):
                leaf_values[tree, node] = float(mean)
                continue
            features[node], last_bins[node] = int(candidates[best]), int(last_bin[best])
            gains[tree, candidates[best]] += gain[best]
            sizes |= {
                (tree, len(features)): left_size[best],
                (tree, len(features) + 1): size[i] - left_size[best],
            }
            features += [LEAF, LEAF]
            last_bins += [0, 0]
    return top_trees, depths, leaf_values, gains


def _compute_histograms(
    blocks_df: DataFrame,
    top_trees: Sequence[TreeSplits],
    nodes: Sequence[tuple[int, int]],
    candidates: np.ndarray,
    n_bins: int,
    bootstrap: _PoissonBootstrap,
) -> list[np.ndarray]:
    """Aggregate a ``histogram`` over all rows for each node in ``nodes`` and each of its candidate features."""
    node_slots = {tree: np.full(len(top_trees[tree].feature), -1) for tree, _ in nodes}
    for i, (tree, node) in enumerate(nodes):
        node_slots[tree][node] = i

    def compute_partial_histograms(batches: Batches) -> Batches:
        for _, tree, bins, labels, weights in bootstrap.draws(
            batches, list(node_slots)
        ):
            slots = node_slots[tree][top_trees[tree].leaves_of(bins)]
            if not len(idx := np.flatnonzero(slots >= 0)):
                continue
            slots, weights, weighted_labels = (
                slots[idx],
                weights[idx].astype(float),
                weights[idx] * labels[idx],
            )
            for i, features in enumerate(candidates.T):
                cells = (slots * candidates.shape[1] + i) * n_bins + bins[
                    idx, features[slots]
                ]
                yield pa.record_batch(
                    list(
                        histogram(
                            cells, candidates.size * n_bins, weights, weighted_labels
                        )
                    ),
                    ["cell", "n", "sum"],
                )

    sums_df = (
        blocks_df.mapInArrow(
            compute_partial_histograms, "cell bigint, n double, sum double"
        )
        .groupBy("cell")
        .sum("n", "sum")
    )
    return [column.to_numpy() for column in sums_df.toArrow().sort_by("cell").columns]


def _grow_subtrees(
    blocks_df: DataFrame,
    top_trees: TopTrees,
    depths: dict[tuple[int, int], int],
    params: TreeGrowthParams,
    bootstrap: _PoissonBootstrap,
) -> DataFrame:
    splits = _to_tree_splits(top_trees)

    def route_to_subtrees(batches: Batches) -> Batches:
        for block, tree, bins, labels, weights in bootstrap.draws(
            batches, range(len(splits))
        ):
            groups = [
                (node, idx)
                for node, idx in _group_rows_by_node(splits[tree].leaves_of(bins))
                if (tree, node) in depths
            ]
            if groups:
                yield _build_packed_batch(
                    tree,
                    block,
                    {
                        node: _serialize_arrays(bins[idx], labels[idx], weights[idx])
                        for node, idx in groups
                    },
                )

    def grow_subtree(parcels: pa.Table) -> pa.Table:
        tree, node = (parcels[key][0].as_py() for key in _NODE_KEYS)
        arrays = map(
            np.concatenate,
            zip(
                *map(_deserialize_arrays, parcels.sort_by("block")["data"].to_pylist())
            ),
        )
        rng = np.random.default_rng([bootstrap.seed, tree, node + 1])
        subtree_splits, values, gains = params.subtree(*arrays, depths[tree, node], rng)
        return pa.table(
            {
                "tree": [tree],
                "node": [node],
                "data": [_serialize_arrays(*subtree_splits, values)],
                "gains": [gains],
            }
        )

    return (
        spread(
            blocks_df.mapInArrow(route_to_subtrees, _PACKED_BLOCK_SCHEMA), _NODE_KEYS
        )
        .groupBy(*_NODE_KEYS)
        .applyInArrow(grow_subtree, _SUBTREE_SCHEMA)
    )


def _predict_subtrees(batches: Batches) -> Batches:
    """Replace each block's bins with subtree predictions. Blocks are streamed, so a subtree can score any number."""
    subtree_key = None
    for batch in batches:
        predictions = []
        for row in batch.to_pylist():
            if row["block"] == _NO_BLOCK:
                subtree_key, (*splits, values) = (
                    row["tree"],
                    row["node"],
                ), _deserialize_arrays(row["data"])
            elif subtree_key == (row["tree"], row["node"]):
                bins, id_deltas = _deserialize_arrays(row["data"])
                predictions.append(
                    row
                    | {
                        "data": _serialize_arrays(
                            id_deltas, values[TreeSplits(*splits).leaves_of(bins)]
                        )
                    }
                )
        if predictions:
            yield pa.RecordBatch.from_pylist(predictions)


def _average_tree_predictions(parcels: pa.Table) -> pa.Table:
    """Average predictions per row, summing in tree order so that identical features give identical results."""
    predictions = [
        (np.cumsum(id_deltas), values)
        for id_deltas, values in map(
            _deserialize_arrays, parcels.sort_by("tree")["data"].to_pylist()
        )
    ]
    unique_ids = np.sort(
        pa.chunked_array([row_ids for row_ids, _ in predictions]).unique().to_numpy()
    )
    total, count = np.zeros((2, len(unique_ids)))
    for row_ids, values in predictions:
        idx = np.searchsorted(unique_ids, row_ids)
        total[idx] += values
        count[idx] += 1
    return pa.table({"_row": unique_ids, "prediction": total / count})


def _iter_binned_blocks(
    batches: Batches, bin_edges: Sequence[Sequence[float]]
) -> Iterator[list[np.ndarray]]:
    """Yield column arrays in blocks of about ``BLOCK_ROWS`` rows, with the first (the features) as bin indices."""
    chunks, bin_dtype = [], np.min_scalar_type(max(map(len, bin_edges)))
    for batch in filter(len, batches):
        features = batch[0].flatten().to_numpy().reshape(len(batch), len(bin_edges))
        bins = np.column_stack(
            [
                np.searchsorted(*feature).astype(bin_dtype)
                for feature in zip(bin_edges, features.T)
            ]
        )
        chunks.append([bins, *(np.array(column) for column in batch.columns[1:])])
        if sum(len(chunk[0]) for chunk in chunks) >= BLOCK_ROWS:
            yield list(map(np.concatenate, zip(*chunks)))
            chunks = []
    if chunks:
        yield list(map(np.concatenate, zip(*chunks)))


def _group_rows_by_node(nodes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct node with the indices of its rows."""
    sizes = np.bincount(nodes)
    order = np.argsort(nodes.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return [
        (node, idx)
        for node, idx in enumerate(np.split(order, np.cumsum(sizes)))
        if len(idx)
    ]


def _build_packed_batch(
    tree: int, block: int, data: dict[int, bytes]
) -> pa.RecordBatch:
    rows = [
        {"tree": tree, "node": node, "block": int(block), "data": payload}
        for node, payload in data.items()
    ]
    return pa.RecordBatch.from_pylist(rows)


def _to_tree_splits(top_trees: TopTrees) -> list[TreeSplits]:
    return [TreeSplits(*map(np.array, top_tree)) for top_tree in top_trees]


def _normalize(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


def _serialize_arrays(*arrays: np.ndarray | Sequence[float]) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, np.asfortranarray(array))
    return buffer.tell().to_bytes(8, "little") + pa.compress(
        buffer.getvalue(), "zstd", asbytes=True
    )


def _deserialize_arrays(data: bytes) -> list[np.ndarray]:
    size = int.from_bytes(data[:8], "little")
    arrays = []
    buffer = io.BytesIO(pa.decompress(data[8:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        arrays.append(np.ascontiguousarray(np.load(buffer)))
    return arrays
