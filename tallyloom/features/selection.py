"""Feature ranking and selection against a target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.features.encoding import HashedOneHot
from tallyloom.features.numeric import Imputation
from tallyloom.functions.columns import (
    categorical_columns,
    col,
    cols,
    constant,
    numeric_columns,
)
from tallyloom.functions.missing import all_finite, nullify_missing
from tallyloom.models.trees import (
    FeatureVectorAssembler,
    compute_feature_importances,
    build_training_set,
)
from tallyloom.operators.association import (
    information_gain,
    compute_target_correlations,
)
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.profiling import top_levels_from_counts, with_rank
from tallyloom.sources.local import collect_bounded

# Maximum number of classes that ``pyspark.ml`` tree classifiers infer from the labels.
MAX_CLASSES = 100


@dataclass(frozen=True)
class RandomForestConfig:
    """Hyperparameters of the random forest used to compute feature importances."""

    n_trees: int = 20
    max_depth: int = 6
    feature_share: float = 0.75
    """Fraction of the features considered at each split."""
    own_levels: int = 8
    hashed_levels: int = 16
    """Number of hash buckets per categorical column for levels outside its ``own_levels`` most frequent."""
    seed: int = 0

    def fit(self, train_df: DataFrame, classes: bool) -> Model:
        """Fit a random forest on a DataFrame from ``build_training_set``."""
        estimator_cls = RandomForestClassifier if classes else RandomForestRegressor
        subset_strategy = str(float(self.feature_share))
        params = {
            "numTrees": self.n_trees,
            "maxDepth": self.max_depth,
            "featureSubsetStrategy": subset_strategy,
        }
        return estimator_cls(**params, seed=self.seed).fit(train_df)


def select_by_score(
    df: DataFrame, features: Sequence[str], target: str, keep: int
) -> DataFrame:
    """Compute each numeric feature's correlation and information gain, marking the top ``keep`` gains ``selected``."""
    correlations_df = compute_target_correlations(df, features, target).toDF(
        "feature", "n_rows", "correlation"
    )
    gains_df = information_gain(df, features, target).withColumnRenamed(
        "column_name", "feature"
    )
    scores_df = correlations_df.join(gains_df, "feature", "left").fillna(
        0.0, "information_gain"
    )
    # Round so that floating-point noise does not determine the order of tied gains.
    ranked_df = with_rank(
        scores_df, [F.round("information_gain", 12).desc(), F.asc("feature")]
    )
    return ranked_df.withColumn("selected", F.col("place") <= keep)


def select_by_model(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    id_columns: Sequence[str],
    classes: bool = False,
    forest: RandomForestConfig = RandomForestConfig(),
) -> DataFrame:
    """Rank numeric features by random forest importance, marking those at or above the mean ``selected``.

    The forest is fitted on all complete rows. If ``classes`` is true, the target must hold zero-based class indices.
    """
    complete_df = df.filter(all_finite([*features, target]))
    train_df, n_rows = build_training_set(
        complete_df, F.array(*cols(features)), target, id_columns
    )
    model = forest.fit(train_df, classes)
    ranked_df = compute_feature_importances(
        df.sparkSession, model, features
    ).withColumn("n_rows", F.lit(n_rows).cast("bigint"))
    is_selected = F.col("importance") >= 1 / len(features)
    return ranked_df.select(
        "feature", "n_rows", "importance", "place", is_selected.alias("selected")
    )


def driver_importances(
    df: DataFrame,
    profile: ValueCountProfile,
    id_columns: Sequence[str],
    classes: bool,
    forest: RandomForestConfig = RandomForestConfig(),
) -> DataFrame:
    """Compute the importance of every numeric and categorical column with one random forest on all labelled rows.

    Missing numeric values are imputed with the median. A categorical column's importance is the sum over its
    indicators. The target, medians and levels come from the ``profile`` of ``df``, so only one more scan is needed.
    """
    target = profile.target
    column_stats = profile.among_labelled()
    labelled_df = nullify_missing(df).filter(col(target).isNotNull())
    numeric = numeric_columns(df, [*id_columns, target])
    categorical = categorical_columns(df, [*id_columns, target])
    if classes:
        class_rows = collect_bounded(
            profile.labelled_levels([target]), MAX_CLASSES, "classes"
        )
        class_names = sorted(row.level_value for row in class_rows)
        labels = constant(class_names, "array<string>").cast(
            f"array<{column_stats[target].data_type}>"
        )
        labelled_df = labelled_df.withColumn(
            target, F.array_position(labels, col(target)) - 1
        )
    top_levels_df = top_levels_from_counts(
        profile.labelled_levels(categorical), ["column_name"], forest.own_levels + 1
    )
    encoder = HashedOneHot.of_leaders(
        top_levels_df, categorical, forest.own_levels, forest.hashed_levels
    )
    encoded_df = encoder.transform(
        Imputation(
            {name: column_stats[name].labelled_median for name in numeric}, {}
        ).transform(labelled_df)
    )
    train_df, _ = build_training_set(
        encoded_df,
        FeatureVectorAssembler(numeric).values(),
        target,
        id_columns,
        n_rows=column_stats[target].n_labelled,
    )
    return compute_feature_importances(
        df.sparkSession, forest.fit(train_df, classes), [*numeric, *encoder.sources]
    )
