"""Time series analysis and forecasting of each channel's daily mean rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.models.smoothing import (
    HOLT,
    HOLT_WINTERS,
    SIMPLE_EXPONENTIAL,
    SMOOTHING_PARAMS,
    SmoothingMethods,
    candidates,
    forecast_holdout,
)
from tallyloom.operators.reshape import stack
from tallyloom.operators.series import (
    SeriesSpec,
    autocorrelation,
    resample,
    insert_missing_days,
    with_rolling_statistics,
)
from tallyloom.plans.ratings import RATING_COL
from tallyloom.project import Project, Source, load
from tallyloom.sources.scratch import materialize

CHANNEL_SERIES = SeriesSpec(["channel"], "air_date")

HOLDOUT_DAYS = 14
MIN_DAYS = 28
ERROR_METRICS = ["rmse", "mae", "mape"]


def ratings_time_series_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the overall and per-channel daily rating series, including off-air days, with 7-day rolling statistics.

    The ``ratings_series`` report also contains each series' date range and number of days without airings.
    """
    project = Project(spark, source)
    series_spec = SeriesSpec(["scope", "channel"], "air_date")
    scopes = [
        {"scope": "overall", "channel": ""},
        {"scope": "channel", "channel": F.col("channel")},
    ]
    airings = stack(
        project.catalog.table("raw/ratings"), ["air_date", RATING_COL], scopes
    ).dropna(subset="channel")
    daily_df = with_rolling_statistics(
        insert_missing_days(resample(airings, series_spec, RATING_COL), series_spec),
        series_spec,
        steps=7,
    )
    daily_df = materialize(
        daily_df.withColumnsRenamed({"n_rows": "n_airings", "value": "mean_tvr"})
    )
    date_ranges = daily_df.groupBy(*series_spec.keys).agg(
        F.min("air_date").alias("first_date"),
        F.max("air_date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.count_if(F.col("n_airings") == 0).alias("n_empty_days"),
    )
    return project.write_report(
        "ratings_series", {"days": daily_df, "spans": date_ranges}
    )["days"]


def ratings_autocorrelation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's rating autocorrelation up to lag 14. Peaks at 7 and 14 indicate weekly seasonality."""
    return autocorrelation(
        _load_daily_ratings(spark, source), CHANNEL_SERIES, max_lag=14
    )


def simple_smoothing_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate simple exponential smoothing with the best alpha on each channel's last 14 days."""
    forecasts = _run_holdout_forecasts(spark, source, {"simple": SIMPLE_EXPONENTIAL})
    keys = ["channel", "alpha", "forecast"]
    return regression_metrics(forecasts, keys, "actual", "forecast").select(
        *keys, *ERROR_METRICS
    )


def holt_winters_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each channel's last 14 days using a damped trend, with and without weekly seasonality.

    The ``ratings_forecast`` report contains the fitted smoothing parameters and error metrics per channel and method.
    """
    forecasts = materialize(
        _run_holdout_forecasts(
            spark, source, {"holt": HOLT, "holt_winters": HOLT_WINTERS}
        )
    )
    keys = ["channel", "method", *SMOOTHING_PARAMS]
    metrics = regression_metrics(forecasts, keys, "actual", "forecast").select(
        *keys, *ERROR_METRICS
    )
    Project(spark, source).write_report("ratings_forecast", {"fits": metrics})
    return forecasts.drop("is_best", *SMOOTHING_PARAMS)


def forecast_model_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest every configured trend and seasonality combination on each channel's last 14 days and flag the best.

    The ``forecast_selection`` report contains each candidate's smoothing parameters and error metrics, the selected
    model per channel, and that model's forecast for the 14 days after the series ends.
    """
    project = Project(spark, source)
    methods = candidates(**project.config.section("forecasts")["ratings"])
    forecasts = forecast_holdout(
        _load_daily_ratings(spark, source),
        CHANNEL_SERIES,
        methods,
        HOLDOUT_DAYS,
        MIN_DAYS,
        HOLDOUT_DAYS,
    )
    method_parts = F.split("method", " ")
    method_cols = {
        "trend_type": method_parts[0],
        "season_type": method_parts[1],
        "season_length": method_parts[2].cast("int"),
    }
    forecasts = materialize(forecasts.withColumns(method_cols))
    keys = ["channel", *method_cols]
    holdout_df = forecasts.filter(F.col("actual").isNotNull())
    future_df = forecasts.filter(F.col("actual").isNull())
    tables = {
        "fits": regression_metrics(
            holdout_df, [*keys, *SMOOTHING_PARAMS], "actual", "forecast"
        ).select(*keys, *SMOOTHING_PARAMS, *ERROR_METRICS),
        "choices": future_df.select(*keys, *SMOOTHING_PARAMS).distinct(),
        "ahead": future_df.select("channel", "air_date", "forecast"),
    }
    project.write_report("forecast_selection", tables)
    return holdout_df.select(*keys, "air_date", "actual", "forecast", "is_best")


def _load_daily_ratings(spark: SparkSession, source: Source) -> DataFrame:
    return resample(
        load(spark, source, "raw/ratings").filter(F.col("channel").isNotNull()),
        CHANNEL_SERIES,
        RATING_COL,
    )


def _run_holdout_forecasts(
    spark: SparkSession, source: Source, methods: SmoothingMethods
) -> DataFrame:
    return forecast_holdout(
        _load_daily_ratings(spark, source),
        CHANNEL_SERIES,
        methods,
        HOLDOUT_DAYS,
        MIN_DAYS,
    )
