"""Per-market sales forecasts."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.functions.columns import col, cols
from tallyloom.models.arima import SeasonalArima, forecast_from_drivers
from tallyloom.operators.series import fill_gaps
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.scratch import materialize


def market_driver_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each market's last quarter of weeks with sales, using seasonal ARIMA with planned drivers as regressors.

    ``baseline`` is the mean of sales before that quarter. The ``forecast`` stage contains each market's ARIMA orders,
    coefficients, scales and error metrics.
    """
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.config.section("forecasts")["markets"]
    model = SeasonalArima(**settings["model"])
    group_col = col(project.roles.group)
    weeks = fill_gaps(project.weeks(), roles.series, settings["drivers"])
    models_df = materialize(
        forecast_from_drivers(weeks, roles.series, **settings | {"model": model})
    )
    forecasts = models_df.select(group_col, "baseline", F.inline("forecasts"))
    arima_order_cols = [
        F.lit(list(getattr(model, name))).alias(name)
        for name in ("order", "seasonal_order")
    ]
    metrics_df = regression_metrics(forecasts, [roles.group], "actual", "forecast")
    tables = {
        "coefficients": models_df.select(
            group_col,
            *arima_order_cols,
            F.explode("coefficients").alias("term", "coefficient")
        ),
        "scales": models_df.select(group_col, "unit", "usual_error"),
        "errors": metrics_df.select(group_col, "rmse", "mape", "mae"),
    }
    project.write_stage("forecast", tables, settings | {"model": asdict(model)})
    return forecasts.select(*cols(roles.keys), "actual", "baseline", "forecast")
