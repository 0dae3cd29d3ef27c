"""Train/test splitting and feature engineering for the housing dataset."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.features.binning import Binning, EqualWidthBinning
from tallyloom.features.encoding import OneHot
from tallyloom.features.numeric import Imputation, Ratios, Scaling
from tallyloom.features.step import FunctionEstimator
from tallyloom.functions.missing import number
from tallyloom.models.trees import FeatureVectorAssembler
from tallyloom.operators.joins import lookup
from tallyloom.operators.reshape import stack
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN, in_split, random_split
from tallyloom.plans.housing import FEATURES, TARGET_COL
from tallyloom.project import Project, Source, load
from tallyloom.sources.local import local_table

INCOME_BIN_EDGES = [1.5, 3.0, 4.5, 6.0]
RATIO_FEATURES = {
    "rooms_per_household": ("total_rooms", "households"),
    "population_per_household": ("population", "households"),
    "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
}
IMPUTED_COLS = [*FEATURES, "income_cat"]
SCALED_COLS = [*IMPUTED_COLS, *RATIO_FEATURES]


def with_income_band(blocks: DataFrame) -> DataFrame:
    """Add ``income_cat``, the income band from 1 to 5, or null if the income is not a positive number."""
    income_band = Binning({"median_income": INCOME_BIN_EDGES}).bin_of("median_income")
    return blocks.withColumn(
        "income_cat", F.when(number("median_income") > 0, income_band)
    )


def fit_feature_pipeline(blocks: DataFrame) -> PipelineModel:
    """Fit the imputation, ratio, scaling and one-hot encoding pipeline. ``blocks`` must include ``income_cat``."""
    stages = [
        FunctionEstimator(Imputation.fit, IMPUTED_COLS),
        Ratios(RATIO_FEATURES),
        FunctionEstimator(Scaling.standard, SCALED_COLS),
        FunctionEstimator(OneHot.fit, ["ocean_proximity"]),
    ]
    return Pipeline(stages=stages).fit(blocks)


def get_feature_names(pipeline: PipelineModel) -> DataFrame:
    """Return the ``feature`` name for each ``position`` in the feature vector."""
    one_hot_df = pipeline.stages[-1].names.withColumn(
        "position", F.col("position") + len(SCALED_COLS)
    )
    return local_table(
        one_hot_df.sparkSession,
        enumerate(SCALED_COLS),
        "position bigint, feature string",
    ).union(one_hot_df)


def housing_train_test_split(spark: SparkSession, source: Source) -> DataFrame:
    """Create an 80/20 train/test split stratified by income band and save the features and targets as CSV."""
    catalog = Project(spark, source).catalog
    blocks = with_income_band(catalog.load("raw/housing"))
    split_df = random_split(
        blocks, ["row_id"], test_share=0.2, seed=42, stratum=F.col("income_cat")
    )
    datasets = {}
    for name in (TRAIN, TEST):
        subset_df = split_df.filter(in_split(name))
        datasets[f"{name}/housing/features"] = subset_df.drop(TARGET_COL, SPLIT_COLUMN)
        datasets[f"{name}/housing/target"] = subset_df.select("row_id", TARGET_COL)
    catalog.save_all(datasets)
    return split_df.select("row_id", "income_cat", SPLIT_COLUMN)


def housing_feature_prep(spark: SparkSession, source: Source) -> DataFrame:
    """Return imputed, standardised and one-hot encoded features, with one row per block and feature.

    Saves the fitted pipeline as the ``housing_features`` artifact for use on new data.
    """
    project = Project(spark, source)
    blocks = with_income_band(project.catalog.load("raw/housing"))
    pipeline = fit_feature_pipeline(blocks)
    project.artifact("housing_features").save(pipeline)
    explode_expr = F.posexplode(FeatureVectorAssembler(SCALED_COLS).values()).alias(
        "position", "feature_value"
    )
    features_df = pipeline.transform(blocks).select("row_id", explode_expr)
    return lookup(features_df, get_feature_names(pipeline), ["position"]).select(
        "row_id", "feature", "feature_value"
    )


def unsupervised_binning(spark: SparkSession, source: Source) -> DataFrame:
    """Discretise income, population and age into ten equal-width bins and ten equal-frequency bins."""
    blocks = load(spark, source, "raw/housing")
    columns = ["median_income", "population", "median_age"]
    equal_width = EqualWidthBinning.fit(blocks, columns)
    equal_frequency = Binning.equal_frequency(blocks, columns)
    row_exprs = [
        {
            "feature": name,
            "width_bin": equal_width.bin_of(name),
            "frequency_bin": equal_frequency.bin_of(name),
        }
        for name in columns
    ]
    return stack(blocks, ["row_id"], row_exprs)


def supervised_binning(spark: SparkSession, source: Source) -> DataFrame:
    """Discretise income, age and easting into up to eight bins that minimise within-bin variance of house value."""
    blocks = load(spark, source, "raw/housing")
    binning = Binning.supervised(
        blocks,
        ["median_income", "median_age", "east_km"],
        TARGET_COL,
        max_bins=8,
        min_share=0.05,
    )
    return binning.summary(blocks, TARGET_COL)
