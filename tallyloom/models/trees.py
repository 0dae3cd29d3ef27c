"""Tree ensembles from ``pyspark.ml`` and reproducible training sets for fitting them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.features.binning import Binning
from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import col, cols
from tallyloom.models.boosting import BinnedBoosting
from tallyloom.operators.partitioning import TRAINING_ROWS, repartition_by_id
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint, materialize, new_temp_path

# Default for ``max_bins``. Spark's trees split a feature only at the edges of its quantile bins.
DEFAULT_BINS = 32
# JVM memory per fitted tree node, including its split and statistics.
BYTES_PER_NODE = 150


@dataclass(eq=False)
class FeatureVectorAssembler(FittedStep):
    """Assembles the ``features`` vector from the ``numeric`` columns (nulls as 0) followed by ``indicators``."""

    numeric: list[str]

    def values(self) -> Column:
        """Return the feature values as an array column."""
        return F.concat(
            F.array(*map(F.zeroifnull, cols(self.numeric))).cast("array<double>"),
            "indicators",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(self.values()))


def build_training_set(
    df: DataFrame,
    features: Column,
    label: str,
    id_columns: Sequence[str],
    keep: Sequence[str] = (),
    partition_rows: int = TRAINING_ROWS,
    n_rows: int | None = None,
    one_hot: Transformer | None = None,
) -> tuple[DataFrame, int]:
    """Return a checkpointed training set and its row count, which is computed unless ``n_rows`` is given.

    The result contains ``id_columns``, ``keep``, the ``features`` array as a vector, and ``label``. Bootstrap samples
    depend on row placement, so rows are repartitioned by ID to be independent of the storage layout.
    If ``features`` needs indicators from the row-wise transformer ``one_hot``, they are added after that shuffle,
    and the vectors are stored in sparse form.
    """
    n_rows = df.count() if n_rows is None else n_rows
    model_columns = features.cast("array<double>").alias("features"), col(label).cast(
        "double"
    ).alias("label")
    columns = [*cols([*id_columns, *keep]), *model_columns]
    vector = array_to_vector(F.col("features"))
    if one_hot is None:
        train_df = repartition_by_id(
            df.select(*columns), id_columns, n_rows, partition_rows
        )
        return checkpoint(train_df.withColumn("features", vector)), n_rows
    (n_features,) = one_hot.transform(df).select(F.size(features)).first() or (0,)
    train_df = one_hot.transform(
        repartition_by_id(df, id_columns, n_rows, partition_rows)
    ).select(*columns)
    train_df = train_df.select(
        "*", vector.alias("_dense", metadata={"ml_attr": {"num_attrs": n_features}})
    ).drop("features")
    assembler = VectorAssembler(inputCols=["_dense"], outputCol="features")
    return checkpoint(assembler.transform(train_df).drop("_dense")), n_rows


def random_forest(
    max_depth: int,
    max_features: int,
    n_estimators: int,
    min_leaf: int = 1,
    max_bins: int = DEFAULT_BINS,
    seed: int = 0,
) -> RandomForestRegressor:
    """Create a random forest regressor with ``n_estimators`` trees and ``max_features`` candidate features per split.

    The fitted model must fit in one JVM, so on very large tables limit its size with ``min_leaf``, the minimum
    number of rows per leaf.
    """
    return RandomForestRegressor(
        maxDepth=max_depth,
        featureSubsetStrategy=str(max_features),
        numTrees=n_estimators,
        minInstancesPerNode=min_leaf,
        maxBins=max_bins,
        # Cache each row's node ID to avoid traversing deep trees from the root at every level.
        cacheNodeIds=True,
        seed=seed,
    )


def boosted_trees(
    max_depth: int,
    learning_rate: float,
    n_estimators: int,
    gamma: float = 0.0,
    max_bins: int = DEFAULT_BINS,
    seed: int = 0,
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor that scales each tree's fitted residual by ``learning_rate``.

    ``gamma`` is the minimum gain required to split a node.
    """
    return GBTRegressor(
        maxDepth=max_depth,
        # Spark fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=learning_rate / 2,
        maxIter=n_estimators,
        minInfoGain=gamma,
        maxBins=max_bins,
        seed=seed,
    )


def estimate_ensemble_bytes(estimator: Estimator, n_rows: int) -> int:
    """Estimate an upper bound on the memory used by a forest or boosted ensemble fitted on ``n_rows`` rows."""
    n_trees = estimator.getOrDefault(
        "numTrees" if estimator.hasParam("numTrees") else "maxIter"
    )
    n_leaves = min(
        2 ** estimator.getMaxDepth(),
        max(1, n_rows // estimator.getMinInstancesPerNode()),
    )
    return n_trees * 2 * n_leaves * BYTES_PER_NODE


class PooledBoosting(Transformer):
    """Boosted trees on a few quantile-binned features with no missing values. Adds ``prediction``.

    Trees split only on bins, so rows with the same combination of bins (a *cell*) are indistinguishable.
    Training takes one pass per level of every tree, so it runs on aggregated cells. Prediction needs no shuffle.
    """

    def __init__(self, binning: Binning, ensemble: BinnedBoosting | Model):
        super().__init__()
        self.binning, self.ensemble = binning, ensemble

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        min_leaf: int = 1,
        max_bins: int = DEFAULT_BINS,
        partition_rows: int = TRAINING_ROWS,
        seed: int = 0,
        **settings: float,
    ) -> "PooledBoosting":
        """Fit ``boosted_trees`` with at least ``min_leaf`` rows per leaf on ``max_bins`` bins per feature.

        With squared error loss, training on cell means weighted by row count gives the same trees as the raw rows.
        """
        binning = Binning.equal_frequency(df, features, max_bins)
        cells = binning.transform(df).groupBy(*cols(binning.outputs))
        cells = materialize(
            cells.agg(F.avg(col(label)).alias("label"), F.count("*").alias("weight"))
        )
        n_cells, n_rows = cells.agg(F.count("*"), F.sum("weight")).first()
        train_df = repartition_by_id(cells, binning.outputs, n_cells, partition_rows)
        train_df = checkpoint(
            train_df.withColumn(
                "features", array_to_vector(_to_double_array(binning.outputs))
            )
        )
        thresholds = _find_split_candidates(train_df, max_bins, seed)
        min_weight = min(min_leaf - 0.5, 0.49 * n_rows)
        return cls(
            binning,
            BinnedBoosting.fit(
                train_df, binning.outputs, thresholds, min_weight=min_weight, **settings
            ),
        )

    def save(self, path: str) -> None:
        """Save the binning step and the ensemble as one ``PipelineModel``."""
        PipelineModel([self.binning, self.ensemble]).save(path)

    @classmethod
    def load(cls, path: str) -> "PooledBoosting":
        """Load a model written by ``save``."""
        return cls(*PipelineModel.load(path).stages)

    def per_cell(
        self, df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``df`` with the columns that ``transform_fn`` computes from each row's binned ``features``."""
        bins = _to_double_array(self.binning.outputs)
        features = (
            bins if isinstance(self.ensemble, BinnedBoosting) else array_to_vector(bins)
        )
        binned_df = (
            self.binning.transform(df)
            .withColumnRenamed("features", "_features")
            .withColumn("features", features)
        )
        return (
            transform_fn(binned_df)
            .drop("features", *self.binning.outputs)
            .withColumnRenamed("_features", "features")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.per_cell(dataset, self.ensemble.transform)


def _to_double_array(columns: Sequence[str]) -> Column:
    return F.array(*cols(columns)).cast("array<double>")


def _find_split_candidates(
    df: DataFrame, max_bins: int, seed: int
) -> list[list[float]]:
    """Return Spark's candidate split thresholds per feature for weighted rows, so the fitted model matches Spark's.

    They are computed from a seeded sample by an internal JVM API that PySpark doesn't expose.
    """
    jvm = df.sparkSession._jvm

    def get_scala_object(name: str) -> Any:
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    estimator = jvm.org.apache.spark.ml.regression.GBTRegressor().setWeightCol("weight")
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        estimator, df._jdf, jvm.scala.Option.empty()
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(max_bins)
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy, 1, "all"
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def load_tree_nodes(spark: SparkSession, model: Model) -> dict[tuple[int, int], Row]:
    """Save an ensemble and read its nodes back from Parquet, keyed by tree ID and node ID. Root nodes have ID 0."""
    model_path = new_temp_path(spark)
    model.save(model_path)
    return {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }


def compute_feature_importances(
    spark: SparkSession, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return each feature's fraction of a tree model's gain and its rank (``place``) by descending importance.

    ``features`` names each element of the feature vector. Importances with the same name are summed.
    """
    totals = dict.fromkeys(features, 0.0)
    for name, importance in zip(features, model.featureImportances.toArray().tolist()):
        totals[name] += importance
    ranking = sorted(totals.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    return local_table(spark, rows, "feature string, importance double, place int")
