"""Feature relevance analysis for survival. Only passengers labelled 0 or 1 are used for fitting."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.exploration import (
    feature_tables,
    health_tables,
    interaction_tables,
    key_driver_tables,
)
from tallyloom.features.binning import WoeBinning
from tallyloom.features.monotone import MonotoneWoeBinning
from tallyloom.features.selection import RandomForestConfig
from tallyloom.features.significance import select_by_test
from tallyloom.functions.columns import numeric_columns
from tallyloom.operators import association
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.distributions import compute_class_histograms
from tallyloom.operators.profiling import with_rank
from tallyloom.plans.passengers import LABEL_COL
from tallyloom.project import Project, Source, load

CATEGORICAL_COLS = ["travel_class", "sex", "relatives", "cabin", "embarked", "ticket"]
NUMERIC_COLS = ["age", "fare"]


def information_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the information value (IV) of each categorical feature with respect to survival."""
    return association.information_value(
        load(spark, source, "raw/passengers"), CATEGORICAL_COLS, LABEL_COL
    )


def weight_of_evidence_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the information values by level, with its share of each class and its weight of evidence (WoE)."""
    return association.compute_weight_of_evidence(
        load(spark, source, "raw/passengers"), CATEGORICAL_COLS, LABEL_COL
    )


def class_feature_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank numeric and categorical features by chance-adjusted information gain for survival, in bits."""
    features = [*NUMERIC_COLS, "relatives", "travel_class", "sex", "cabin", "embarked"]
    labelled_df = load(spark, source, "raw/passengers").filter(
        F.col(LABEL_COL).isin(0, 1)
    )
    gains = association.adjusted_gains(labelled_df, features, LABEL_COL, classes=True)
    return with_rank(
        gains.withColumnRenamed("column_name", "feature"),
        [F.desc("adjusted_gain"), F.asc("feature")],
    )


def feature_selection_by_test(
    spark: SparkSession, source: Source, fdr_level: float = 0.05
) -> DataFrame:
    """Test each feature against survival and select the significant ones at a false discovery rate of ``fdr_level``.

    Numeric features use the ANOVA F-test, and string features use Pearson's chi-square test on their raw values.
    """
    labelled_df = load(spark, source, "raw/passengers").filter(
        F.col(LABEL_COL).isin(0, 1)
    )
    return select_by_test(
        labelled_df,
        labelled_df.drop("passenger_id", LABEL_COL).columns,
        LABEL_COL,
        level=fdr_level,
    )


def survival_exploration_report(
    spark: SparkSession,
    source: Source,
    target: str = LABEL_COL,
    is_classification: bool = True,
) -> DataFrame:
    """Write the full ``survival`` report for a target, and return each feature's missing count and key-driver scores.

    ``is_classification`` treats the target as categorical rather than numeric. ``correlation`` is null for strings.
    """
    project = Project(spark, source)
    id_cols = ["passenger_id"]
    labelled_df = (
        project.catalog.table("raw/passengers")
        .filter(F.col(LABEL_COL).isin(0, 1))
        .drop("full_name", "ticket")
    )
    profile = ValueCountProfile(labelled_df.drop(*id_cols), target=target)
    features_df = labelled_df.drop(*id_cols, target)
    forest_config = RandomForestConfig(
        **project.config.section("tuning_catalog")["importance_forest"]
    )
    tables = {
        **key_driver_tables(
            labelled_df, profile, id_cols, is_classification, forest_config
        ),
        **health_tables(profile),
        **feature_tables(profile, [target]),
        **interaction_tables(features_df),
    }
    report = project.write_report(
        "survival",
        tables,
        {
            "target": target,
            "classes": is_classification,
            "forest": asdict(forest_config),
        },
    )
    correlations = profile.associations(numeric_columns(features_df)).withColumnRenamed(
        "association", "correlation"
    )
    importances = report["model_importances"].select(
        F.col("feature").alias("column_name"), "importance"
    )
    feature_type = F.when(
        F.col("column_name").isin(numeric_columns(features_df)), "numeric"
    ).otherwise("text")
    return (
        report["information_gains"]
        .join(importances, "column_name")
        .join(report["missing_values"], "column_name")
        .join(correlations, "column_name", "left")
        .withColumns({"feature": F.col("column_name"), "kind": feature_type})
        .select(
            "feature",
            "kind",
            "n_missing",
            "correlation",
            "information_gain",
            "adjusted_gain",
            "importance",
        )
    )


def woe_binning(spark: SparkSession, source: Source) -> DataFrame:
    """Return the age and fare deciles and their weights of evidence for all passengers, including unlabelled ones."""
    passengers = load(spark, source, "raw/passengers")
    binning = WoeBinning.fit(passengers, NUMERIC_COLS, LABEL_COL)
    return binning.transform(passengers.select("passenger_id", *NUMERIC_COLS)).drop(
        *NUMERIC_COLS
    )


def monotone_woe_binning(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the deciles of age, relatives and fare until the survival rate is monotonic; return one row per bin.

    The fitted bins and weights are saved as the ``survival_scorecard_bins`` artifact.
    """
    project = Project(spark, source)
    binning = MonotoneWoeBinning.fit(
        project.catalog.load("raw/passengers"), [*NUMERIC_COLS, "relatives"], LABEL_COL
    )
    project.artifact("survival_scorecard_bins").save(binning)
    return binning.summary(spark)


def class_overlap_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute age and fare histograms with the same 20 bins for both classes, to show where the classes overlap."""
    return compute_class_histograms(
        load(spark, source, "raw/passengers"), NUMERIC_COLS, LABEL_COL
    )
