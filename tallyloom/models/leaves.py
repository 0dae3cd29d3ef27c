"""Flatten a tree ensemble into a list of leaves and sum their contributions for batches of rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.models.binned_trees import LEAF

# Size limits for the lookup tables sent to the executors. Leaves that don't fit are evaluated individually.
MAX_TABLE_FEATURES = 3
MAX_TABLE_ENTRIES = 6_000_000


class Node(NamedTuple):
    """A tree node with the total ``weight`` of its training rows. Rows with ``feature`` <= ``threshold`` go left."""

    value: float
    weight: float
    feature: int = LEAF
    threshold: float = 0.0
    left: int = LEAF
    right: int = LEAF


class SplitCondition(NamedTuple):
    """The condition ``low < feature <= high``; ``share`` is the weighted fraction of rows that took those branches."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's contribution to the prediction of matching rows, and its conditions keyed by feature index."""

    value: float
    conditions: dict[int, SplitCondition]


LeafContributionFn = Callable[[Leaf, np.ndarray], dict[int, np.ndarray]]


def extract_leaves(
    nodes: Sequence[Node] | Mapping[int, Node], tree_weight: float
) -> list[Leaf]:
    """Return the leaves of the tree rooted at node 0, with their values multiplied by ``tree_weight``."""

    def traverse(
        node: Node, conditions: Mapping[int, SplitCondition]
    ) -> Iterator[Leaf]:
        if node.feature == LEAF:
            yield Leaf(tree_weight * node.value, dict(sorted(conditions.items())))
            return
        low, high, share = conditions.get(node.feature, SplitCondition())
        child_bounds = {
            node.left: (low, min(high, node.threshold)),
            node.right: (max(low, node.threshold), high),
        }
        for child, bounds in child_bounds.items():
            child_condition = SplitCondition(
                *bounds, share * nodes[child].weight / node.weight
            )
            yield from traverse(
                nodes[child], {**conditions, node.feature: child_condition}
            )

    return list(traverse(nodes[0], {}))


def sum_over_leaves(
    df: DataFrame,
    leaves: Sequence[Leaf],
    contribution_fn: LeafContributionFn,
    n_sums: int,
) -> Column:
    """Return an array of ``n_sums`` summed leaf contributions for ``features``, a vector or an array of doubles.

    ``contribution_fn`` takes a leaf and a binary matrix whose columns are patterns of satisfied conditions. It returns
    the leaf's contribution for each pattern, keyed by output index. Leaves that split on the same few features are
    pre-aggregated, so each row costs one lookup per feature set, regardless of the number of trees.
    """
    edges, tables, fallback_leaves = _build_lookup_tables(leaves, contribution_fn)

    @F.arrow_udf("array<double>")
    def sum_contributions(values: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            values.flatten().to_numpy().reshape(len(values), -1).T
        )
        bins = {
            feature: np.searchsorted(thresholds, columns[feature])
            for feature, thresholds in edges.items()
        }
        sums = np.zeros((n_sums, len(values)))
        for features, (output_indices, table) in tables.items():
            cells = np.ravel_multi_index(
                [bins[feature] for feature in features], table.shape[:-1]
            )
            for i, entries in zip(
                output_indices,
                table.reshape(-1, len(output_indices)).take(cells, axis=0).T,
            ):
                sums[i] += entries
        for leaf in fallback_leaves:
            condition_mask, pattern_ids = _cases(leaf, columns)
            for i, contributions in contribution_fn(leaf, condition_mask).items():
                sums[i] += contributions[pattern_ids]
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * n_sums, sums.T.ravel()
        )

    is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
    return sum_contributions(
        vector_to_array(F.col("features")) if is_vector else F.col("features")
    )


def _cases(leaf: Leaf, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary matrix of the leaf's satisfied conditions per pattern, and each row's pattern index."""
    pattern_ids = np.zeros(columns.shape[1], dtype=np.intp)
    n_conditions = len(leaf.conditions)
    for bit, (feature, (low, high, _)) in enumerate(leaf.conditions.items()):
        pattern_ids += ((columns[feature] > low) & (columns[feature] <= high)) * (
            1 << bit
        )
    if 1 << n_conditions <= len(pattern_ids):
        patterns = np.arange(1 << n_conditions)
    else:
        patterns, pattern_ids = np.unique(pattern_ids, return_inverse=True)
    return (patterns >> np.arange(n_conditions)[:, None]) & 1, pattern_ids


def _build_lookup_tables(
    leaves: Sequence[Leaf], contribution_fn: LeafContributionFn
) -> tuple[dict[int, np.ndarray], dict, list[Leaf]]:
    """Call ``_build_lookup_table`` for each feature set that fits within the size limits.

    Returns the bin edges by feature, the tables by feature set, and the leaves not covered by any table.
    """
    groups = defaultdict(list)
    bounds = defaultdict(set)
    for leaf in leaves:
        groups[tuple(leaf.conditions)].append(leaf)
        for feature, (low, high, _) in leaf.conditions.items():
            bounds[feature] |= {low, high}
    edges, tables, fallback_leaves, budget = {}, {}, [], MAX_TABLE_ENTRIES
    for features, group_leaves in sorted(
        groups.items(), key=lambda group: -len(group[1])
    ):
        size = len(features) * math.prod(
            len(bounds[feature]) + 1 for feature in features
        )
        if 0 < len(features) <= MAX_TABLE_FEATURES and size <= budget:
            edges |= {
                feature: np.array(sorted(bounds[feature])) for feature in features
            }
            tables[features], budget = (
                _build_lookup_table(
                    group_leaves,
                    [edges[feature] for feature in features],
                    contribution_fn,
                ),
                budget - size,
            )
        else:
            fallback_leaves += group_leaves
    return edges, tables, fallback_leaves


def _build_lookup_table(
    leaves: Sequence[Leaf],
    edges: Sequence[np.ndarray],
    contribution_fn: LeafContributionFn,
) -> tuple[list[int], np.ndarray]:
    """Return the output indices and summed contributions, binned by ``edges``, of leaves that share a feature set.

    Along each feature, a condition is false, then true, then false. Only the deltas at these boundaries are written,
    and cumulative sums fill in the rest of the table.
    """
    n_features = len(edges)
    condition_mask = np.indices([3] * n_features).reshape(n_features, -1) % 2
    output_indices = list(contribution_fn(leaves[0], condition_mask))
    table = np.zeros([*(len(splits) + 1 for splits in edges), len(output_indices)])
    for leaf in leaves:
        deltas = np.column_stack(
            list(contribution_fn(leaf, condition_mask).values())
        ).reshape(*[3] * n_features, -1)
        for axis in range(n_features):
            deltas = np.diff(deltas, axis=axis, prepend=0)
        starts = [
            [0, *splits.searchsorted(bounds[:2]) + 1]
            for splits, bounds in zip(edges, leaf.conditions.values())
        ]
        np.add.at(table, np.ix_(*starts), deltas)
    for axis in range(n_features):
        table = table.cumsum(axis)
    return output_indices, table
