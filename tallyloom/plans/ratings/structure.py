"""Seasonal decomposition and stationarity analysis of each channel's daily rating series."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols
from tallyloom.models.decomposition import (
    SeasonalLoess,
    decompose,
    compute_component_strengths,
)
from tallyloom.models.stationarity import detect_level_shifts, run_unit_root_tests
from tallyloom.operators.partitioning import spread
from tallyloom.operators.series import SeriesSpec, interpolate_missing_days, resample
from tallyloom.project import Project, Source
from tallyloom.sources.scratch import materialize


def ratings_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each channel's daily rating into trend, time-varying weekly seasonality and remainder.

    Off-air days are interpolated and flagged with ``is_filled``. The ``ratings_decomposition`` report also contains
    each channel's trend and seasonal strength, and the channels whose series are too short to decompose.
    """
    project = Project(spark, source)
    settings = project.config.section("forecasts")["structure"]
    series_spec, daily_df, short_series = _load_series(project, settings)
    components = materialize(
        decompose(
            daily_df,
            series_spec,
            SeasonalLoess(settings["season_length"], **settings["smoothing"]),
        )
    )
    tables = {
        "parts": components,
        "strengths": compute_component_strengths(components, series_spec),
        "too_short": short_series,
    }
    return project.write_report("ratings_decomposition", tables, settings)["parts"]


def ratings_level_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect level shifts in each channel's weekday-adjusted rating and test each series for a unit root.

    Return one row per channel and constant-level segment. The test result is repeated on every row of a channel.
    """
    project = Project(spark, source)
    settings = project.config.section("forecasts")["structure"]
    series_spec, daily_df, _ = _load_series(project, settings)
    segments = detect_level_shifts(
        daily_df, series_spec, settings["season_length"], **settings["shifts"]
    )
    return segments.join(
        run_unit_root_tests(daily_df, series_spec, lags=settings["season_length"]),
        list(series_spec.keys),
    )


def _load_series(
    project: Project, settings: Mapping[str, Any]
) -> tuple[SeriesSpec, DataFrame, DataFrame]:
    """Return the series spec, gap-filled daily rows for series with enough values, and ``n_values`` for the rest."""
    series_spec = SeriesSpec(settings["identifiers"], settings["time"])
    airings = project.catalog.table("raw/ratings").dropna(subset=list(series_spec.keys))
    daily_df = materialize(resample(airings, series_spec, settings["target"]))
    daily_with_counts = spread(daily_df, series_spec.keys).withColumn(
        "n_values", F.count("*").over(series_spec.whole)
    )
    has_enough_values = F.col("n_values") >= max(
        settings["min_values"], 2 * settings["season_length"]
    )
    short_series = (
        daily_df.groupBy(*cols(series_spec.keys))
        .agg(F.count("*").alias("n_values"))
        .filter(~has_enough_values)
    )
    return (
        series_spec,
        interpolate_missing_days(
            daily_with_counts.filter(has_enough_values), series_spec
        ),
        short_series,
    )
