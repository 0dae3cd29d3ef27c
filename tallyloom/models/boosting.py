"""Gradient boosting of shallow regression trees on binned features (Friedman, 2001).

The training rows and their running predictions stay on the executors as columnar blocks. One Spark job per tree
level aggregates their histograms, and only the histograms are collected to the driver. Trees are built with the same
rules as ``GBTRegressor``, which would cache several new objects per row for every tree.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import cols
from tallyloom.models.binned_trees import LEAF
from tallyloom.models.leaves import Leaf, Node, sum_over_leaves, extract_leaves
from tallyloom.sources.scratch import get_scratch_dir

BLOCK_ROWS = 50_000
# Intervals, in trees, for updating the cached predictions and for checkpointing to truncate the lineage.
TREES_PER_UPDATE = 5
CHECKPOINT_TREES = 50
# Above this many tasks, histograms are partially aggregated on the executors before reaching the driver.
MAX_DIRECT_TASKS = 200

# Bin indices by (feature, row), followed by the per-row weights, labels and predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# The fields of each ``Node``, with parents before their children.
Tree = Sequence[Sequence[float]]


@dataclass(eq=False)
class BinnedBoosting(FittedStep):
    """Adds ``prediction``, the weighted sum of the tree outputs for the bin indices in ``features``."""

    trees: list[tuple[float, Tree]]
    importances: list[float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        bins: Sequence[str],
        thresholds: Sequence[Sequence[float]],
        max_depth: int,
        learning_rate: float,
        n_estimators: int,
        gamma: float = 0.0,
        min_weight: float = 0.0,
        parallel_fits: int = 1,
    ) -> "BinnedBoosting":
        """Fit the ensemble described in ``boosted_trees`` to ``label`` on materialised rows with integer ``weight``.

        The ``bins`` columns hold small zero-based integers, and each is split only at its ``thresholds``. Every leaf
        has a total weight of at least ``min_weight``. Cores are divided evenly among ``parallel_fits`` concurrent fits.
        """
        trees, total_gains = [], np.zeros(len(bins))
        with closing(_DistributedResiduals(rows, bins, parallel_fits)) as residuals:
            is_edge = np.array(
                [
                    np.isin(np.arange(residuals.n_bins), np.floor(splits))
                    for splits in thresholds
                ]
            )
            for tree_idx in range(n_estimators):
                # The first tree fits the label. Later trees fit the gradient, which is twice the residual.
                slope, tree_weight = (
                    (2.0, learning_rate / 2) if tree_idx else (1.0, 1.0)
                )
                nodes, tree_gains = _grow(
                    residuals, is_edge, slope, max_depth, gamma, min_weight
                )
                trees.append((tree_weight, list(map(tuple, nodes))))
                residuals.subtract(*trees[-1])
                total_gains += tree_gains
        return cls(trees, (total_gains / (total_gains.sum() or 1.0)).tolist())

    @property
    def numFeatures(self) -> int:
        """The length of ``features``, as in ``pyspark.ml``."""
        return len(self.importances)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total gain across all trees, as in ``pyspark.ml``."""
        return DenseVector(self.importances)

    def leaves(self) -> list[Leaf]:
        """Return the leaves of all trees."""
        return [
            leaf
            for weight, tree in self.trees
            for leaf in extract_leaves([Node(*node) for node in tree], weight)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction",
            sum_over_leaves(dataset, self.leaves(), _leaf_prediction, 1)[0],
        )


class _DistributedResiduals:
    """Caches the training rows on the executors and tracks their residuals under the current ensemble."""

    def __init__(self, rows: DataFrame, bins: Sequence[str], parallel_fits: int):
        get_scratch_dir(rows.sparkSession)
        rows = rows.select(*cols(bins), "weight", "label")
        max_bin_indices = rows.agg(*map(F.max, cols(bins))).first()
        if None in max_bin_indices:
            raise ValueError(
                "Boosting needs at least one row, and a bin for each of its features"
            )
        self.n_bins = max(max_bin_indices) + 1
        # Use one task per core across all concurrent fits: passes are so short that task overhead would dominate.
        n_tasks = max(
            1, rows.sparkSession.sparkContext.defaultParallelism // parallel_fits
        )
        blocks = rows.rdd.mapPartitions(_iter_blocks).coalesce(n_tasks)
        self._stored = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._recent = []
        self._n_trees = 0

    def histograms(self, nodes: Sequence[Node], first: int, slope: float) -> np.ndarray:
        """Return the scaled residuals' weight, sum and sum of squares by node (from ``first`` on), feature and bin."""
        pending_trees = self._recent
        tree = list(map(tuple, nodes))
        shape = (len(nodes), self.n_bins)

        def aggregate_partition(blocks: Iterator[Block]) -> list[np.ndarray]:
            return [
                sum(
                    _compute_histograms(
                        _update_predictions(block, pending_trees), tree, slope, shape
                    )[first:]
                    for block in blocks
                )
            ]

        sums = self._stored[-1].mapPartitions(aggregate_partition)
        return (
            sum(sums.collect())
            if sums.getNumPartitions() <= MAX_DIRECT_TASKS
            else sums.treeReduce(np.add)
        )

    def subtract(self, tree_weight: float, tree: Tree) -> None:
        """Subtract a fitted tree's weighted predictions from the residuals."""
        pending_trees = self._recent = [*self._recent, (tree_weight, tree)]
        self._n_trees += 1
        if len(self._stored) > 1:
            self._stored.pop(0).unpersist()
        if self._n_trees % TREES_PER_UPDATE == 0:
            blocks = (
                self._stored[-1]
                .map(lambda block: _update_predictions(block, pending_trees))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            if self._n_trees % CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            self._stored.append(blocks)
            self._recent = []

    def close(self) -> None:
        """Unpersist the cached blocks."""
        for blocks in self._stored:
            blocks.unpersist()


def _grow(
    residuals: _DistributedResiduals,
    is_edge: np.ndarray,
    slope: float,
    max_depth: int,
    gamma: float,
    min_weight: float,
) -> tuple[list[Node], np.ndarray]:
    """Grow one tree level by level, and return its nodes and the squared error reduction per feature."""
    nodes = [Node(0.0, 0.0)]
    level_start = 0
    feature_gains = np.zeros(len(is_edge))
    for depth in range(max(max_depth, 1)):
        level = enumerate(residuals.histograms(nodes, level_start, slope), level_start)
        level_start = len(nodes)
        for node_idx, histogram in level:
            left = histogram.cumsum(axis=1)
            right, parent = left[:, -1:] - left, left[0, -1]
            if not depth:
                nodes[node_idx] = _make_leaf(parent)
            gain = _variance(parent)
            for child in (left, right):
                gain = gain - child[..., 0] / parent[0] * _variance(child)
            smaller_weight = np.minimum(left[..., 0], right[..., 0])
            gain[
                ~is_edge
                | (smaller_weight <= 0)
                | (smaller_weight < min_weight)
                | (gain < gamma)
            ] = 0
            best_split = feature, split_bin = divmod(int(gain.argmax()), gain.shape[1])
            if depth < max_depth and gain[best_split] > 0:
                nodes[node_idx] = Node(
                    *nodes[node_idx][:2], feature, split_bin, len(nodes), len(nodes) + 1
                )
                nodes += [_make_leaf(left[best_split]), _make_leaf(right[best_split])]
                feature_gains[feature] += gain[best_split] * parent[0]
        if level_start == len(nodes):
            break
    return nodes, feature_gains


def _make_leaf(stats: np.ndarray) -> Node:
    return Node(float(stats[1] / stats[0]), float(stats[0]))


def _variance(stats: np.ndarray) -> np.ndarray:
    weight = np.maximum(stats[..., 0], 1)
    weighted_sum = stats[..., 1]
    sum_squares = stats[..., 2]
    return (sum_squares - weighted_sum * weighted_sum / weight) / weight


def _iter_blocks(rows: Iterator[Row]) -> Iterator[Block]:
    while batch := list(map(tuple, islice(rows, BLOCK_ROWS))):
        *bins, weight, label = columns = np.ascontiguousarray(np.array(batch, float).T)
        if not np.isfinite(columns).all():
            raise ValueError(
                "Boosting needs a finite label and a bin for each feature in every row"
            )
        yield np.array(bins).astype(
            np.min_scalar_type(int(np.max(bins)))
        ), weight, label, np.zeros(len(batch))


def _find_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. For shallow trees, vectorised comparisons are faster than per-row traversal."""
    node_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
    for i, (_, _, feature, split_bin, left, _) in enumerate(tree):
        if feature != LEAF:
            node_indices += (node_indices == i) * (
                (bins[feature] > split_bin) + node_indices.dtype.type(left - i)
            )
    return node_indices.astype(np.intp)


def _update_predictions(block: Block, trees: Sequence[tuple[float, Tree]]) -> Block:
    bins, weight, label, prediction = block
    for tree_weight, tree in trees:
        prediction = (
            prediction
            + np.array([node[0] * tree_weight for node in tree])[
                _find_leaf_indices(tree, bins)
            ]
        )
    return bins, weight, label, prediction


def _compute_histograms(
    block: Block, tree: Tree, slope: float, shape: tuple[int, int]
) -> np.ndarray:
    bins, weight, label, prediction = block
    target = slope * (label - prediction)
    node_offsets = _find_leaf_indices(tree, bins) * shape[1]
    # Pack the sum and sum-of-squares terms into complex numbers to accumulate both in one pass.
    terms = np.empty(len(target), complex)
    histograms = np.empty((shape[0], len(bins), shape[1], 3))
    terms.real = weighted_target = weight * target
    terms.imag = weighted_target * target
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        totals = np.zeros(shape[0] * shape[1], complex)
        np.add.at(totals, flat_indices, terms)
        histograms[:, feature, :, 0] = np.bincount(
            flat_indices, weight, len(totals)
        ).reshape(shape)
        histograms[:, feature, :, 1:] = totals.view(float).reshape(*shape, 2)
    return histograms


def _leaf_prediction(leaf: Leaf, met: np.ndarray) -> dict[int, np.ndarray]:
    return {0: leaf.value * met.prod(axis=0)}
