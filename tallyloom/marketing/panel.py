"""Prepare the raw weekly panel for analysis: deduplicate restated weeks, fill gaps and profile the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    categorical_columns,
    col,
    numeric_columns,
    require_columns,
)
from tallyloom.functions.missing import nullify_missing, number
from tallyloom.marketing.settings import ColumnRoles
from tallyloom.operators.association import compute_target_correlations
from tallyloom.operators.cleaning import deduplicate_by_key
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.outliers import find_zscore_outliers
from tallyloom.operators.profiling import (
    categorical_profile,
    find_mode_rows,
    numeric_profile,
)
from tallyloom.operators.reshape import unpivot_numeric, union_overall_and_grouped
from tallyloom.operators.series import fill_gaps
from tallyloom.sources.reports import Tables


def current_weeks(raw_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Keep the latest version of each group and week, replacing NaN and infinities with null.

    After deduplication, a group's size is bounded by the number of calendar weeks, however often they were restated.
    """
    require_columns(
        raw_df, [*roles.keys, roles.version, roles.target, *roles.drivers], "The panel"
    )
    return nullify_missing(
        deduplicate_by_key(raw_df, roles.keys, roles.version, keep="last")
    )


def filled_weeks(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Backfill gaps in the value columns within each group, then forward-fill any that remain."""
    values_df = weeks.drop(roles.version)
    return fill_gaps(
        values_df,
        roles.series,
        [name for name in values_df.columns if name not in roles.keys],
    )


def fill_driver_gaps(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Fill gaps in the driver columns only, so that sales are never imputed."""
    return fill_gaps(weeks, roles.series, roles.drivers)


def log_transform_drivers(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Build the inputs of an unscaled log-log model: ``ln(1 + value)``, treating missing and negative values as 0."""
    clipped_values = {
        name: F.greatest(number(name), F.lit(0.0)) for name in roles.drivers
    }
    return weeks.withColumns(
        clipped_values
        | {name: F.log1p(clipped_values[name]) for name in roles.continuous}
    )


def with_trends(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add 1-based row numbers: ``trend`` over all rows by version, and ``<group>_trend`` within each group by time."""
    group_trend = F.row_number().over(roles.series.ordered).cast("bigint")
    indexed_df, _ = with_row_index(
        weeks.withColumn(f"{roles.group}_trend", group_trend), [roles.version], "trend"
    )
    return indexed_df.withColumn("trend", F.col("trend") + 1)


def measures(weeks: DataFrame, roles: ColumnRoles) -> list[str]:
    """Return the numeric column names, excluding the key and version columns."""
    return numeric_columns(weeks, [*roles.keys, roles.version])


def profile_panel(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute the ``numeric_profile`` of every measure, overall and per group."""
    overall = numeric_profile(weeks, measures(weeks, roles), time=roles.time)
    grouped = numeric_profile(
        weeks, measures(weeks, roles), [roles.group], roles.time, small_groups=True
    )
    return union_overall_and_grouped(overall, grouped, roles.group)


def compute_panel_correlations(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Correlate the target with each of the other measures, overall and per group."""
    feature_cols = measures(weeks.drop(roles.target), roles)
    overall, grouped = (
        compute_target_correlations(weeks, feature_cols, roles.target, by)
        for by in ([], [roles.group])
    )
    return union_overall_and_grouped(overall, grouped, roles.group)


def outlier_weeks(weeks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Find weeks in which a measure is more than three standard deviations from the overall or group mean."""
    overall, grouped = (
        find_zscore_outliers(weeks, measures(weeks, roles), roles.keys, by)
        for by in ([], [roles.group])
    )
    outliers = union_overall_and_grouped(overall, grouped, roles.group)
    return outliers.select(
        "scope", col(roles.group), "column_name", col(roles.time), "observed", "z"
    )


def build_exploration_tables(weeks: DataFrame, roles: ColumnRoles) -> Tables:
    """Build report tables of profiles, correlations, outlier weeks and each measure's time series with the target."""
    feature_cols = measures(weeks.drop(roles.target), roles)
    categorical_cols = categorical_columns(weeks, roles.keys)
    return {
        "numeric_profile": lambda: profile_panel(weeks, roles),
        "categorical_profile": lambda: categorical_profile(
            weeks, categorical_cols, roles.time, list_modes=False
        ),
        "modes": lambda: find_mode_rows(weeks, categorical_cols),
        "correlations": lambda: compute_panel_correlations(weeks, roles),
        "outlier_weeks": lambda: outlier_weeks(weeks, roles),
        "timelines": lambda: unpivot_numeric(
            weeks, feature_cols, [*roles.keys, roles.target]
        ),
    }
