"""Model diagnostics: residual analysis, outcome indices and gains tables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, total
from tallyloom.functions.missing import all_finite
from tallyloom.functions.numeric import rounded_ratio
from tallyloom.operators.distributions import estimate_kernel_density
from tallyloom.operators.joins import with_group_totals
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reshape import stack

TOLERANCE = 0.3
RESIDUAL_BAND_LABELS = ("OverPrediction", "UnderPrediction", "Others")
RESIDUAL_FLAG_LABELS = ("over predict", "under predict", "good")


def residual_band(
    actual: str,
    predicted: str,
    tolerance: float = TOLERANCE,
    min_actual: float | None = None,
    labels: Sequence[str] = RESIDUAL_BAND_LABELS,
) -> Column:
    """Label a prediction as too high, too low or acceptable, using a tolerance relative to the actual value.

    Rows whose actual value is at most ``min_actual`` are always acceptable, as their relative errors are uninformative.
    """
    y_true = col(actual)
    y_pred = col(predicted)
    margin = Decimal(str(tolerance))
    is_eligible = F.lit(True) if min_actual is None else y_true > min_actual
    is_over = y_pred > y_true * float(1 + margin)
    is_under = y_pred < y_true * float(1 - margin)
    return (
        F.when(is_eligible & is_over, labels[0])
        .when(is_eligible & is_under, labels[1])
        .otherwise(labels[2])
    )


def band_summary(
    df: DataFrame,
    by: Sequence[str],
    actual: str,
    predicted: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the row count, row share, and mean absolute and relative error per group and ``residual_band``."""
    abs_error = F.abs(col(predicted) - col(actual))
    by_band = df.filter(all_finite([actual, predicted])).groupBy(
        *by, residual_band(actual, predicted, tolerance).alias("band")
    )
    summary_df = by_band.agg(
        F.count("*").alias("n_rows"),
        F.avg(abs_error).alias("mean_ae"),
        F.avg(F.when(col(actual) > 0, F.try_divide(abs_error, col(actual)))).alias(
            "mean_ape"
        ),
    )
    row_share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
    return summary_df.select(
        *by, "band", "n_rows", row_share.alias("row_share"), "mean_ae", "mean_ape"
    )


def error_density(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str, relative: bool
) -> DataFrame:
    """Estimate the density of absolute errors, or relative errors of positive actuals, per group and residual band."""
    abs_error = F.abs(col(predicted) - col(actual))
    error = (
        F.when(col(actual) > 0, F.try_divide(abs_error, col(actual)))
        if relative
        else abs_error
    )
    error_cols = {"band": residual_band(actual, predicted), "_error": error}
    return estimate_kernel_density(
        df.filter(all_finite([actual, predicted])).withColumns(error_cols),
        [*by, "band"],
        "_error",
    )


def outcome_index(
    df: DataFrame,
    by: Sequence[str],
    feature: str,
    outcome: Column,
    labels: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Compute how over-represented each non-null feature level is in each outcome; 100 means its overall share.

    Returns one row per group, level and label in ``labels``, with the label in ``output_col``. ``index_value`` is
    rounded half to even using exact arithmetic, and is null for an outcome that never occurs in the group.
    """
    count_cols = [f"_n_{i}" for i in range(len(labels))]
    levels = (
        df.filter(col(feature).isNotNull())
        .withColumn("_outcome", outcome)
        .groupBy(*by, col(feature))
    )
    levels = levels.agg(
        *[
            F.count_if(F.col("_outcome") == label).alias(c)
            for label, c in zip(labels, count_cols)
        ]
    )
    levels = with_group_totals(levels, by, {f"{c}_total": F.sum(c) for c in count_cols})

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(17, 0)")

    level_count = to_decimal(total(F.col(c) for c in count_cols))
    scaled_group_count = to_decimal(
        100 * total(F.col(f"{c}_total") for c in count_cols)
    )
    rows = [
        {
            output_col: label,
            "n_rows": F.col(c),
            "_above": to_decimal(F.col(c)) * scaled_group_count,
            "_below": to_decimal(F.col(f"{c}_total")) * level_count,
        }
        for label, c in zip(labels, count_cols)
    ]
    index_value = rounded_ratio(F.col("_above"), F.col("_below"))
    return (
        stack(levels, [*by, feature], rows)
        .withColumn("index_value", index_value)
        .drop("_above", "_below")
    )


def gains_table(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute mean actual and prediction, lift and cumulative gain per group and ``decile`` of descending prediction.

    Tied predictions share a decile, so some deciles may be empty.
    """
    n = F.col("n")
    actual_sum = F.col("amount")
    score = F.col("_score")
    scores = df.filter(all_finite([actual, predicted])).groupBy(
        *by, col(predicted).alias("_score")
    )
    scores = scores.agg(
        F.count("*").alias("n"), F.sum(col(actual).cast("double")).alias("amount")
    )
    decile = (1 + F.expr("10 * n_before div n_total")).cast("int")
    deciles = with_running_totals(scores, by, -score, ["n"]).groupBy(
        *by, decile.alias("decile")
    )
    deciles = deciles.agg(
        F.sum(n).alias("n"),
        F.sum(actual_sum).alias("amount"),
        F.sum(n * score).alias("_score"),
    )

    running_window = Window.partitionBy(*by).orderBy("decile")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deciles.select(
        *by,
        "decile",
        n.alias("n_rows"),
        (score / n).alias("mean_prediction"),
        (actual_sum / n).alias("mean_actual"),
        F.try_divide(
            actual_sum / n,
            F.sum(actual_sum).over(group_window) / F.sum(n).over(group_window),
        ).alias("lift"),
        F.try_divide(
            F.sum(actual_sum).over(running_window), F.sum(actual_sum).over(group_window)
        ).alias("cumulative_gain"),
    )
