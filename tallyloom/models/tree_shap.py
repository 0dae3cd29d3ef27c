"""Exact SHAP values for tree ensemble predictions (Lundberg et al., 2020).

A feature outside the coalition follows both branches of a split, weighted by each branch's training rows. A leaf's
contribution is then a product with one factor per feature on its path, and the Shapley values of a product reduce
to simple integrals (Owen, 1972). They depend only on which of the leaf's conditions a row satisfies.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, total
from tallyloom.models.boosting import BinnedBoosting
from tallyloom.models.leaves import Leaf, Node, sum_over_leaves, extract_leaves
from tallyloom.models.trees import load_tree_nodes
from tallyloom.operators.reshape import stack

TreeEnsemble = (
    BinnedBoosting
    | GBTClassificationModel
    | GBTRegressionModel
    | RandomForestRegressionModel
)


def with_contributions(model: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """Add ``base_value`` and the SHAP array ``contributions``, which together sum to the prediction for ``features``.

    For a boosted classifier, values are in the log odds of class 1.
    """
    leaves = _extract_ensemble_leaves(rows.sparkSession, model)
    n_features = model.numFeatures
    base_value = sum(
        leaf.value * math.prod(c.share for c in leaf.conditions.values())
        for leaf in leaves
    )
    points, weights = np.polynomial.legendre.leggauss(
        max(len(leaf.conditions) for leaf in leaves) // 2 + 1
    )
    leaf_shap_fn = partial(
        _compute_leaf_shap_values, (points[:, None, None] + 1) / 2, weights / 2
    )
    contributions = sum_over_leaves(rows, leaves, leaf_shap_fn, n_features)
    return rows.withColumns(
        {"base_value": F.lit(base_value), "contributions": contributions}
    )


def build_contribution_table(
    shap_df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``with_contributions`` to one row per input row and feature, with the feature's value.

    ``importance`` is the feature's mean absolute contribution, and ``place`` is its rank by importance.
    """
    contributions = {name: F.col("contributions")[i] for i, name in enumerate(features)}
    importances = dict(
        zip(
            features,
            shap_df.agg(
                *[F.avg(F.abs(value)) for value in contributions.values()]
            ).first(),
        )
    )
    ranking = sorted(features, key=lambda name: (-(importances[name] or 0.0), name))
    feature_rows = [
        {
            "feature": name,
            "feature_value": col(name).cast("double"),
            "contribution": value,
            "base_value": F.col("base_value"),
            "prediction": F.col("base_value") + total(contributions.values()),
            "importance": importances[name],
            "place": ranking.index(name) + 1,
        }
        for name, value in contributions.items()
    ]
    return stack(shap_df, keep, feature_rows)


def aggregate_contributions_by_source(
    shap_df: DataFrame, sources: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``with_contributions`` to one row per input row and source ``feature``.

    ``sources`` names the source feature of each vector element. Elements with the same source, such as one-hot
    indicators, are summed into its ``contribution``.
    """
    source_indices = {
        name: [i for i, source in enumerate(sources) if source == name]
        for name in sources
    }
    sums = {
        name: total(F.col("contributions")[i] for i in indices)
        for name, indices in source_indices.items()
    }
    return stack(
        shap_df,
        keep,
        [{"feature": name, "contribution": value} for name, value in sums.items()],
    )


def _extract_ensemble_leaves(spark: SparkSession, model: TreeEnsemble) -> list[Leaf]:
    if isinstance(model, BinnedBoosting):
        return model.leaves()
    trees = defaultdict(dict)
    for (tree_id, node_id), node in load_tree_nodes(spark, model).items():
        trees[tree_id][node_id] = _parse_node(node)
    # The tree outputs of Spark's boosted classifier sum to half the log odds.
    factor = 2 if isinstance(model, GBTClassificationModel) else 1
    divisor = model.getNumTrees if isinstance(model, RandomForestRegressionModel) else 1
    weights = enumerate(model.treeWeights)
    return [
        leaf
        for tree_id, weight in weights
        for leaf in extract_leaves(trees[tree_id], factor * weight / divisor)
    ]


def _parse_node(row: Row) -> Node:
    value = row.prediction
    weight = row.impurityStats[0]
    if row.leftChild < 0:
        return Node(value, weight)
    (threshold,) = row.split.leftCategoriesOrThreshold
    return Node(
        value, weight, row.split.featureIndex, threshold, row.leftChild, row.rightChild
    )


def _compute_leaf_shap_values(
    t: np.ndarray, weights: np.ndarray, leaf: Leaf, met: np.ndarray
) -> dict[int, np.ndarray]:
    """Compute a leaf's SHAP values by feature for each pattern of satisfied conditions in ``met``.

    ``t`` and ``weights`` are the quadrature points and weights.
    """
    cover_fractions = np.array(
        [condition.share for condition in leaf.conditions.values()]
    )[:, None]
    factors = t * met + (1 - t) * cover_fractions
    integrals = np.tensordot(
        weights, factors.prod(axis=1, keepdims=True) / factors, axes=1
    )
    return dict(zip(leaf.conditions, leaf.value * (met - cover_fractions) * integrals))
