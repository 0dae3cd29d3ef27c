"""Evaluation metrics for regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_squared_deviations
from tallyloom.functions.columns import col, alias_columns
from tallyloom.functions.missing import all_finite
from tallyloom.operators.joins import join_on_keys
from tallyloom.operators.quantiles import MEDIAN, compute_group_quantiles
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN

FULL_SPLIT = "full"


def error_metric_exprs(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions by metric name. ``mape`` skips zero actuals; it and ``wmape`` are percentages."""
    error = predicted - actual
    return {
        "n_rows": F.count("*"),
        "mse": F.avg(error * error),
        "rmse": F.sqrt(F.avg(error * error)),
        "mae": F.avg(F.abs(error)),
        "mape": 100 * F.avg(F.abs(F.try_divide(error, actual))),
        "wmape": 100 * F.try_divide(F.sum(F.abs(error)), F.sum(F.abs(actual))),
        "r2": 1 - F.try_divide(F.sum(error * error), sum_squared_deviations(actual)),
    }


def regression_metrics(
    df: DataFrame,
    by: Sequence[str],
    actual: str,
    predicted: str,
    median: bool = False,
    n_features: int | None = None,
) -> DataFrame:
    """Compute the metrics in ``error_metric_exprs`` per group, over rows where both values are finite.

    ``median`` adds the exact ``median_ae`` at the cost of a sort, and ``n_features`` adds ``adjusted_r2``.
    """
    valid_df = df.filter(all_finite([actual, predicted]))
    y_true = col(actual).cast("double")
    y_pred = col(predicted).cast("double")
    metrics_df = valid_df.groupBy(*by).agg(
        *alias_columns(error_metric_exprs(y_true, y_pred))
    )
    if median:
        errors_df = valid_df.withColumn("_error", F.abs(y_pred - y_true))
        medians_df = compute_group_quantiles(
            errors_df, by, "_error", {"median_ae": MEDIAN}
        )
        metrics_df = join_on_keys(metrics_df, medians_df, by, "left", null_safe=True)
    if n_features is not None:
        n = F.col("n_rows")
        dof_correction = F.when(
            n > n_features + 1, F.try_divide(n - 1, n - n_features - 1)
        )
        metrics_df = metrics_df.withColumn(
            "adjusted_r2", 1 - (1 - F.col("r2")) * dof_correction
        )
    return metrics_df


def with_full_split(df: DataFrame) -> DataFrame:
    """Return every row with ``data_split`` set to 'full', plus the train and test rows with their original split."""
    splits = F.when(
        F.col(SPLIT_COLUMN).isin(TRAIN, TEST), F.array(SPLIT_COLUMN, F.lit(FULL_SPLIT))
    ).otherwise(F.array(F.lit(FULL_SPLIT)))
    return df.withColumn(SPLIT_COLUMN, F.explode(splits))
