"""Exploratory data analysis of the panel. All plans use the latest version of each weekly record."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.columns import cols
from tallyloom.marketing import panel
from tallyloom.operators.series import with_seasonality
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.scratch import materialize


def mix_data_analysis(
    spark: SparkSession, source: Source, weeks: DataFrame | None = None
) -> DataFrame:
    """Compute seasonality and trend indexes for each market and week, and save the panel's profile.

    The ``exploration`` stage contains the enriched panel, profiles, correlations, outlier weeks and timelines.
    Pass ``weeks`` to reuse a deduplicated panel that is already materialized.
    """
    project = MixProject(spark, source)
    roles, weeks = project.roles, (
        materialize(project.weeks()) if weeks is None else weeks
    )
    tables = {
        "panel": lambda: panel.with_trends(
            with_seasonality(weeks, roles.time, roles.target), roles
        ),
        **panel.build_exploration_tables(weeks, roles),
    }
    derived_cols = [
        "s_index_weekly",
        "s_index_monthly",
        "trend",
        f"{roles.group}_trend",
    ]
    return project.write_stage("exploration", tables)["panel"].select(
        *cols([*roles.keys, *derived_cols])
    )


def numeric_profile_by_market(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each measure overall and per market: missing values, zeros, moments, exact percentiles, date coverage."""
    project = MixProject(spark, source)
    return panel.profile_panel(_materialize_measures(project), project.roles)


def market_target_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each measure with units sold, overall and per market, without imputing missing values."""
    project = MixProject(spark, source)
    return panel.compute_panel_correlations(project.weeks(), project.roles)


def zscore_outlier_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weeks in which a measure is a z-score outlier, either across the panel or within its market."""
    project = MixProject(spark, source)
    return panel.outlier_weeks(_materialize_measures(project), project.roles)


def _materialize_measures(project: MixProject) -> DataFrame:
    weeks, roles = project.weeks(), project.roles
    return materialize(
        weeks.select(*cols([*roles.keys, *panel.measures(weeks, roles)]))
    )
