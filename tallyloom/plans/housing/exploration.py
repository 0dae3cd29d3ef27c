"""Distributions and associations of the housing columns. Uses finite values only; blocks are not deduplicated."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.exploration import key_driver_tables
from tallyloom.features.selection import (
    RandomForestConfig,
    select_by_model,
    select_by_score,
)
from tallyloom.models import collinearity
from tallyloom.models.moments import compute_moments
from tallyloom.operators import association, distributions, profiling
from tallyloom.operators.census import ValueCountProfile
from tallyloom.plans.housing import FEATURES, TARGET_COL
from tallyloom.project import Project, Source, load
from tallyloom.sources.local import local_table


def density_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each numeric column's smoothed density at 200 points across its range."""
    return distributions.compute_density_curves(
        _load_housing(spark, source), [*FEATURES, TARGET_COL]
    )


def normality_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the numeric columns from most to least normally distributed, to show which need a transformation."""
    return profiling.rank_by_normality(
        _load_housing(spark, source), [*FEATURES, TARGET_COL]
    )


def correlation_table(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise covariance and correlation of the numeric columns, flagging absolute correlations above 0.6."""
    return association.compute_pairwise_correlations(
        _load_housing(spark, source), [*FEATURES, TARGET_COL]
    )


def bivariate_scatter_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 20 by 20 histogram of each feature against house value, as a scalable alternative to a scatter plot."""
    return distributions.compute_scatter_grid(
        _load_housing(spark, source), FEATURES, TARGET_COL
    )


def feature_selection_by_score(spark: SparkSession, source: Source) -> DataFrame:
    """Select the top four features by mutual information with house value, and also report their correlations."""
    return select_by_score(_load_housing(spark, source), FEATURES, TARGET_COL, keep=4)


def feature_selection_by_model(spark: SparkSession, source: Source) -> DataFrame:
    """Select the features with above-average importance in a random forest that predicts house value."""
    project = Project(spark, source)
    return select_by_model(
        project.catalog.load("raw/housing"),
        FEATURES,
        TARGET_COL,
        ["row_id"],
        forest=_build_importance_forest(project),
    )


def house_value_key_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each column's association with house value, information gain and random forest importance.

    Also writes the ``house_value_key_drivers`` report, which includes scatter grids and box plots against house value.
    """
    project = Project(spark, source)
    housing_df = project.catalog.load("raw/housing")
    forest_config = _build_importance_forest(project)
    tables = key_driver_tables(
        housing_df,
        ValueCountProfile(housing_df.drop("row_id"), target=TARGET_COL),
        ["row_id"],
        forest=forest_config,
    )
    report = project.write_report(
        "house_value_key_drivers", tables, {"forest": asdict(forest_config)}
    )
    importances = report["model_importances"].select(
        F.col("feature").alias("column_name"), "importance"
    )
    scores = report["associations"].filter(F.col("column_name") != TARGET_COL)
    return scores.join(report["information_gains"], "column_name", "left").join(
        importances, "column_name", "left"
    )


def vif_elimination(spark: SparkSession, source: Source) -> DataFrame:
    """Iteratively drop the most collinear feature until no variance inflation factor exceeds 15; report each step."""
    steps = collinearity.eliminate_collinear(
        compute_moments(_load_housing(spark, source), FEATURES)
    )
    rows = [
        (step_no, feature, vif, feature == step.dropped)
        for step_no, step in enumerate(steps, start=1)
        for feature, vif in step.factors.items()
    ]
    return local_table(
        spark, rows, "round_no int, feature string, vif double, dropped boolean"
    )


def principal_components(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the principal components of the standardised features and their explained variance."""
    return collinearity.principal_components(_load_housing(spark, source), FEATURES)


def _build_importance_forest(project: Project) -> RandomForestConfig:
    return RandomForestConfig(
        **project.config.section("tuning_catalog")["importance_forest"]
    )


def _load_housing(spark: SparkSession, source: Source) -> DataFrame:
    return load(spark, source, "raw/housing")
