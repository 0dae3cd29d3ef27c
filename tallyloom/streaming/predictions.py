"""Streaming error metrics for model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.evaluation.diagnostics import RESIDUAL_BAND_LABELS, residual_band
from tallyloom.evaluation.regression import error_metric_exprs
from tallyloom.functions.missing import all_finite
from tallyloom.streaming.runner import StreamRun


def track_errors(run: StreamRun, predictions: DataFrame) -> DataFrame:
    """Upsert error metrics and large-residual counts per regression model and day into ``daily_errors``.

    The state store holds one small row per model and day, so no watermark is needed and late data is always counted.
    """
    value_cols = ("actuals", "prediction")
    keys = ["model_name", "scored_date"]
    is_valid = (
        (F.col("task") == "regression")
        & all_finite(value_cols)
        & F.col("scored_at").isNotNull()
    )
    metrics = error_metric_exprs(*map(F.col, value_cols))
    band = residual_band(*value_cols)
    over_label, under_label, _ = RESIDUAL_BAND_LABELS
    grouped = (
        predictions.filter(is_valid)
        .withColumn("scored_date", F.col("scored_at").cast("date"))
        .groupBy(*keys)
    )
    daily_errors = grouped.agg(
        *[metrics[name].alias(name) for name in ("n_rows", "rmse", "wmape")],
        F.count_if(band == over_label).alias("n_over"),
        F.count_if(band == under_label).alias("n_under"),
    )
    return run.upsert(daily_errors, "daily_errors", keys)
