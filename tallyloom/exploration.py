"""Sections of an exploratory data analysis report for any DataFrame. Each is a set of tables for ``Report.write``.

All univariate tables share the single scan of a ``ValueCountProfile``, and all feature-vs-target tables share that of
``Crosstabs``. Only tables that need whole rows rescan the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.features.selection import RandomForestConfig, driver_importances
from tallyloom.functions.aggregates import mean, pearson, sample_std
from tallyloom.functions.columns import categorical_columns, col, numeric_columns
from tallyloom.functions.missing import MISSING_MARKERS, nullify_missing, number
from tallyloom.models.collinearity import principal_components
from tallyloom.operators import association, health
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.crosstabs import Crosstabs
from tallyloom.operators.joins import lookup
from tallyloom.operators.outliers import ZSCORE_THRESHOLD
from tallyloom.operators.quantiles import (
    MEDIAN,
    quantile_from_cumulative_counts,
    compute_cumulative_value_counts,
)
from tallyloom.operators.reshape import unpivot_numeric, union_with_source_label
from tallyloom.session import run_concurrently
from tallyloom.sources.reports import Tables
from tallyloom.sources.scratch import checkpoint


def health_tables(profile: ValueCountProfile) -> Tables:
    """Build data quality tables: overall metrics, and per-column summaries, missing values, duplicates and outliers."""
    df, markers = profile.df, profile.markers
    duplicate_of = health.find_duplicate_columns(df, markers, profile.checksums())
    return {
        "health": lambda: health.summarize_data_quality(
            df, markers, duplicate_of, profile.gaps()
        ),
        "outliers": profile.outliers,
        "variables": profile.variables,
        "missing_values": profile.missing_values,
        "duplicate_columns": lambda: health.duplicate_columns(df, duplicate_of),
    }


def feature_tables(
    profile: ValueCountProfile, exclude: Sequence[str] = (), points: int = 200
) -> Tables:
    """Build statistics, density curves and normality tables for numeric columns, and top levels for the others."""
    features_df = profile.df.drop(*profile.by, *exclude)
    numeric_cols = numeric_columns(features_df)
    return {
        "numeric_profile": lambda: profile.numeric_profile(numeric_cols),
        "densities": lambda: profile.densities(numeric_cols, points),
        "normality": lambda: profile.normality(numeric_cols),
        "top_levels": lambda: profile.top_levels(categorical_columns(features_df)),
    }


def interaction_tables(df: DataFrame) -> Tables:
    """Build pairwise correlation and covariance of numeric columns, and principal components of the complete rows."""
    numeric_cols = numeric_columns(df)
    if len(numeric_cols) < 2:
        return {}
    return {
        "correlation_and_covariance": lambda: association.compute_pairwise_correlations(
            df, numeric_cols
        ),
        "principal_components": lambda: principal_components(df, numeric_cols),
    }


def key_driver_scores(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Score each column's ``association`` with a numeric target: correlation, or correlation ratio if categorical."""
    corr_df = association.compute_target_correlations(
        df, numeric_columns(df, by), target, by
    )
    eta_df = association.compute_correlation_ratio(
        df, categorical_columns(df, by), target, unlabelled_in_total=False, by=by
    )
    scores = {
        "numeric": corr_df.select(
            *by, "column_name", F.col("correlation").alias("association")
        ),
        "text": eta_df.select(*by, "column_name", F.col("eta").alias("association")),
    }
    return union_with_source_label(scores, "kind")


def key_driver_tables(
    df: DataFrame,
    profile: ValueCountProfile,
    ids: Sequence[str],
    is_classification: bool = False,
    forest: RandomForestConfig = RandomForestConfig(),
) -> Tables:
    """Build a key driver analysis: scores for numeric and categorical features, and feature-vs-target plot data.

    ``profile`` is the profile of ``df``, with or without the ``ids``, and specifies the target, which is numeric or,
    with ``is_classification``, a class label. Class labels get ``associations`` only if they are numeric. The data is
    scanned twice more, once for the random forest.
    """
    columns = df.drop(*ids).columns
    crosstabs = Crosstabs(
        profile, [name for name in columns if name != profile.target], is_classification
    )
    tables = {
        "model_importances": lambda: driver_importances(
            df, profile, ids, is_classification, forest
        ),
        "information_gains": crosstabs.adjusted_gains,
        "boxes": crosstabs.boxes,
    }
    if profile.target in numeric_columns(df):
        tables["associations"] = lambda: profile.associations(columns)
    if is_classification:
        return tables | {"class_level_counts": crosstabs.class_level_counts}
    return tables | {"scatter_grids": crosstabs.scatter_grids}


def exploration_tables(df: DataFrame, target: str, ids: Sequence[str] = ()) -> Tables:
    """Build data quality, feature, interaction and key driver tables. The ``ids`` are only checked for data quality."""
    profile = ValueCountProfile(df, markers=MISSING_MARKERS, target=target)
    features_df = df.drop(*ids)
    return {
        **health_tables(profile),
        **feature_tables(profile, ids),
        **interaction_tables(features_df),
        "key_drivers": lambda: profile.associations(features_df.columns),
    }


def segment_tables(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    markers: Sequence[str] = MISSING_MARKERS,
) -> Tables:
    """Build data quality, feature, interaction and key driver tables independently for each segment.

    A segment is a combination of raw values of the ``by`` columns. Segment sizes may be heavily skewed.
    """
    profile = ValueCountProfile(
        nullify_missing(df, markers, exclude=by), by, target=target
    )
    n_outliers = (F.col("below_sigma") + F.col("above_sigma")).alias("n_outliers")
    return {
        "health": lambda: health.compute_row_quality(df, markers, by, profile.gaps()),
        "missing_values": profile.missing_values,
        "outliers": lambda: profile.outliers()
        .select(*by, "column_name", n_outliers)
        .filter(F.col("n_outliers") > 0),
        **feature_tables(profile, points=25),
        "correlation_and_covariance": lambda: association.compute_pairwise_correlations(
            df, numeric_columns(df, by), by=by
        ),
        "key_drivers": lambda: profile.associations(df.drop(*by).columns),
    }


def segment_summary(
    df: DataFrame, segment: str, columns: Sequence[str], target: str
) -> DataFrame:
    """Summarize each numeric column per non-null segment.

    Returns the row, missing and outlier counts, mean, standard deviation, median and correlation with the target.
    """
    valid_df = df.filter(col(segment).isNotNull()).withColumn("_target", number(target))
    long_df = unpivot_numeric(valid_df, columns, [segment, "_target"])
    keys = [segment, "column_name"]
    value = F.col("value")
    stats_df = long_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_missing"),
        mean(value).alias("mean"),
        sample_std(value).alias("std"),
        pearson(value, F.col("_target")).alias(f"corr_{target}"),
    )
    moments_df, counts_df = run_concurrently(
        df.sparkSession,
        [
            lambda: checkpoint(stats_df),
            lambda: compute_cumulative_value_counts(long_df, keys, "value"),
        ],
    )
    n_outliers = F.sum(
        F.when(
            F.abs(value - F.col("mean")) > ZSCORE_THRESHOLD * F.col("std"), F.col("n")
        )
    )
    medians = lookup(counts_df, moments_df.select(*keys, "mean", "std"), keys).groupBy(
        *keys
    )
    medians = medians.agg(
        quantile_from_cumulative_counts("value", MEDIAN).alias("median"),
        n_outliers.alias("n_outliers"),
    )
    summary_df = moments_df.join(medians, keys, "left").fillna(0, "n_outliers")
    return summary_df.select(
        *keys,
        "n_rows",
        "n_missing",
        "mean",
        "std",
        "median",
        "n_outliers",
        f"corr_{target}",
    )
