"""Executor-side routines for regression trees on binned features: find splits, grow subtrees and assign rows to leaves.

``bins`` is always a matrix of bin indices with shape (rows, features).
"""

from typing import NamedTuple

import numpy as np

LEAF = -1


class TreeSplits(NamedTuple):
    """A tree's nodes in breadth-first order. Rows whose bin for ``feature`` is at most ``last_bin`` go left."""

    feature: np.ndarray
    last_bin: np.ndarray

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        left_child = 2 * np.cumsum(self.feature != LEAF) - 1
        flat_bins = bins.ravel()
        n_features = bins.shape[1]
        leaves = np.zeros(len(bins), np.intp)
        node = np.zeros(len(bins), np.intp)
        row_offset = np.arange(len(bins)) * n_features
        while len(node):
            feature = self.feature[node]
            if (is_leaf := feature == LEAF).any():
                leaves[row_offset[is_leaf] // n_features] = node[is_leaf]
                active = np.flatnonzero(~is_leaf)
                node = node[active]
                row_offset = row_offset[active]
                feature = feature[active]
            node = left_child[node] + (
                flat_bins[row_offset + feature] > self.last_bin[node]
            )
        return leaves


class TreeGrowthParams(NamedTuple):
    """Hyperparameters for growing a tree on ``width`` features."""

    width: int
    n_bins: int
    max_depth: int
    max_features: int
    min_leaf: int

    def tried_features(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        """Sample candidate features for each node, without replacement."""
        return rng.random((n_nodes, self.width)).argsort(axis=1)[:, : self.max_features]

    def best_splits(
        self, cells: np.ndarray, weight: np.ndarray, label_sum: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each histogram's best split: squared error reduction, last left bin, left weight and left label sum.

        ``cells`` are the non-empty ``histogram * n_bins + bin`` indices in ascending order; ``label_sum`` is per cell.
        """
        hist_idx = cells // self.n_bins
        starts = np.flatnonzero(np.diff(hist_idx, prepend=-1))
        total_weight = np.add.reduceat(weight, starts)
        total_label_sum = np.add.reduceat(label_sum, starts)
        mean = total_label_sum / total_weight

        def cumsum_by_histogram(values: np.ndarray) -> np.ndarray:
            sums = np.cumsum(values)
            return sums - (sums[starts] - values[starts])[hist_idx]

        left_weight = cumsum_by_histogram(weight)
        left_residual = cumsum_by_histogram(label_sum - weight * mean[hist_idx])
        parent_weight = total_weight[hist_idx]
        right_weight = parent_weight - left_weight
        gain = (
            left_residual**2
            * parent_weight
            / np.maximum(left_weight * right_weight, 1)
            * (np.minimum(left_weight, right_weight) >= self.min_leaf)
        )
        best_gain = np.maximum.reduceat(gain, starts)
        best_idx = np.minimum.reduceat(
            np.where(gain < best_gain[hist_idx], len(gain), np.arange(len(gain))),
            starts,
        )
        return (
            best_gain,
            cells[best_idx] % self.n_bins,
            left_weight[best_idx],
            left_residual[best_idx] + left_weight[best_idx] * mean,
        )

    def subtree(
        self,
        bins: np.ndarray,
        label: np.ndarray,
        weight: np.ndarray,
        depth: int,
        rng: np.random.Generator,
    ) -> tuple[TreeSplits, np.ndarray, np.ndarray]:
        """Grow the subtree rooted at a node at ``depth``. Return its splits, leaf values and total gain per feature."""
        flat_bins = bins.ravel()
        row_offset = np.arange(len(bins)) * self.width
        weight = weight.astype(float)
        node = np.zeros(len(bins), np.intp)
        n_nodes = 1
        levels = []
        feature_gains = np.zeros(self.width)
        while n_nodes:
            node_weight = np.bincount(node, weight)
            mean = np.bincount(node, weight * label) / node_weight
            feature = np.full(n_nodes, LEAF, np.int32)
            last_bin = np.zeros(n_nodes, bins.dtype)
            best_gain = gain_tolerance(node_weight, mean)
            if depth + len(levels) < self.max_depth:
                weighted_residual = weight * (label - mean[node])
                cell_offset = node * self.n_bins
                for candidate in np.ascontiguousarray(
                    self.tried_features(rng, n_nodes).T
                ):
                    cells = cell_offset + flat_bins[row_offset + candidate[node]]
                    gain, split_bin, *_ = self.best_splits(
                        *histogram(
                            cells, n_nodes * self.n_bins, weight, weighted_residual
                        )
                    )
                    improved = np.flatnonzero(gain > best_gain)
                    best_gain[improved], feature[improved], last_bin[improved] = (
                        gain[improved],
                        candidate[improved],
                        split_bin[improved],
                    )
            is_split = feature != LEAF
            levels.append((feature, last_bin, np.where(is_split, 0.0, mean)))
            feature_gains += np.bincount(
                feature[is_split], best_gain[is_split], self.width
            )
            active = np.flatnonzero(is_split[node])
            node = node[active]
            row_offset = row_offset[active]
            label = label[active]
            weight = weight[active]
            node = (2 * np.cumsum(is_split) - 2)[node] + (
                flat_bins[row_offset + feature[node]] > last_bin[node]
            )
            n_nodes = 2 * int(is_split.sum())
        feature, last_bin, values = map(np.concatenate, zip(*levels))
        return TreeSplits(feature, last_bin), values, feature_gains


def gain_tolerance(
    weight: np.ndarray | float, mean: np.ndarray | float
) -> np.ndarray | float:
    """Return the gain that floating-point error alone could produce in a node whose labels are all equal."""
    return weight * (1e-12 * mean) ** 2


def histogram(
    cells: np.ndarray, n_cells: int, weight: np.ndarray, weighted_label: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cells occupied by positive-weight rows, in ascending order, with their weight and label sums."""
    if n_cells <= len(cells):
        cell_weights = np.bincount(cells, weight)
        occupied = np.flatnonzero(cell_weights)
        return (
            occupied,
            cell_weights[occupied],
            np.bincount(cells, weighted_label)[occupied],
        )
    is_occupied = np.zeros(n_cells, bool)
    cell_to_idx = np.empty(n_cells, np.int32)
    is_occupied[cells] = True
    occupied = np.flatnonzero(is_occupied)
    cell_to_idx[occupied] = np.arange(len(occupied))
    compact_idx = cell_to_idx[cells].astype(np.intp)
    return (
        occupied,
        np.bincount(compact_idx, weight),
        np.bincount(compact_idx, weighted_label),
    )
