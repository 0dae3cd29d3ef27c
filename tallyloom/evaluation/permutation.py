"""Permutation feature importance: the increase in any model's loss when one raw column is permuted (Breiman, 2001).

A permutation takes two distributed sorts. Rows are indexed by id, each column's values are indexed by a seeded hash
of column name and id, and the two are joined on that index. It is therefore global and independent of partitioning.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.evaluation.classification import MIN_PROBABILITY
from tallyloom.functions.columns import col, cols, constant
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import random_sort_key
from tallyloom.sources.scratch import materialize

Loss = Callable[[Column, Column], Column]


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row squared error of a numeric prediction."""
    return (predicted - actual) ** 2


def log_loss(actual: Column, probability: Column) -> Column:
    """Return the per-row log loss, given the predicted probability of class 1."""
    return -F.log(
        F.greatest(
            F.when(actual == 1, probability).otherwise(1 - probability),
            F.lit(MIN_PROBABILITY),
        )
    )


def permute_features(
    df: DataFrame, row_id: str, features: Sequence[str], seed: int = 0
) -> DataFrame:
    """Copy each row once per ``feature``, replacing that feature's value, even if missing, with that of ``donor_id``.

    ``df`` should be materialized. For each feature, the donors are a uniformly random permutation of the unique
    ``row_id``.
    """
    indexed_df, n_rows = with_row_index(df, [col(row_id)], "_place")
    is_permuted = {name: F.col("feature") == name for name in features}
    donor_values = F.struct(
        *[F.when(cond, col(name)).alias(name) for name, cond in is_permuted.items()]
    )
    exploded_df = df.withColumn(
        "feature", F.explode(constant(list(features), "array<string>"))
    )
    exploded_df = exploded_df.select(
        "feature", col(row_id).alias("donor_id"), donor_values.alias("_gift")
    )
    donors_df, _ = with_row_index(
        exploded_df,
        ["feature", random_sort_key(["feature", "donor_id"], seed), "donor_id"],
        "_place",
    )
    joined_df = indexed_df.join(
        donors_df.withColumn("_place", F.col("_place") % max(n_rows, 1)), "_place"
    )
    permuted_cols = {
        name: F.when(cond, F.col("_gift")[name]).otherwise(col(name))
        for name, cond in is_permuted.items()
    }
    return joined_df.withColumns(permuted_cols).drop("_place", "_gift")


def predict_with_permutations(
    df: DataFrame,
    models: Mapping[str, Transformer],
    row_id: str,
    features: Sequence[str],
    target: str,
    prediction: Column,
    seed: int = 0,
) -> DataFrame:
    """Return ``actual``, baseline ``yhat`` and permuted ``yhat_shuffled`` per ``model_name``, ``feature`` and row.

    A model is any transformer of raw rows, so derived features are recomputed from the permuted value.
    ``prediction`` extracts the model's output. All models use the same permutations, so their results are comparable.
    """
    df = df.withColumn("_actual", col(target).cast("double"))
    baseline_cols = {}
    for name, model in models.items():
        baseline_cols[name] = f"_yhat_{len(baseline_cols)}"
        scored_df = model.transform(df.withColumn("_raw", F.struct(*cols(df.columns))))
        df = scored_df.select("_raw.*", prediction.alias(baseline_cols[name]))
    permuted_df = materialize(permute_features(materialize(df), row_id, features, seed))

    def score_permuted(name: str) -> DataFrame:
        baseline = F.col("_actual").alias("actual"), F.col(baseline_cols[name]).alias(
            "yhat"
        )
        scored_df = models[name].transform(permuted_df)
        return scored_df.select(
            "feature",
            col(row_id),
            "donor_id",
            *baseline,
            prediction.alias("yhat_shuffled"),
        )

    return union_with_source_label(
        {name: score_permuted(name) for name in models}, "model_name"
    )


def permutation_importances(
    predictions: DataFrame, loss: Loss = squared_error
) -> DataFrame:
    """Compute the mean loss increase, its ``std_error`` and its rank (``place``) per model and feature.

    ``predictions`` is the output of ``predict_with_permutations``.
    """
    delta = loss(F.col("actual"), F.col("yhat_shuffled")) - loss(
        F.col("actual"), F.col("yhat")
    )
    agg_exprs = F.avg(delta).alias("importance"), (
        F.stddev_samp(delta) / F.sqrt(F.count(delta))
    ).alias("std_error")
    rank = F.row_number().over(
        Window.partitionBy("model_name").orderBy(F.desc("importance"), "feature")
    )
    return (
        predictions.groupBy("model_name", "feature")
        .agg(*agg_exprs)
        .withColumn("place", rank)
    )
