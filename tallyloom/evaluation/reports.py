"""Model evaluation report tables, built from scored rows with a ``data_split`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.evaluation.classification import (
    THRESHOLD,
    binary_metrics,
    confusion_matrix,
    threshold_curves,
)
from tallyloom.evaluation.diagnostics import gains_table
from tallyloom.evaluation.regression import regression_metrics
from tallyloom.functions.columns import col
from tallyloom.operators.distributions import histogram
from tallyloom.operators.splits import SPLIT_COLUMN
from tallyloom.sources.reports import Tables


def regression_tables(scored_df: DataFrame, actual: str, predicted: str) -> Tables:
    """Build error metrics, actual vs. predicted by decile, and a residual histogram for each split."""
    residuals_df = scored_df.withColumn("residual", col(actual) - col(predicted))
    return {
        "metrics": regression_metrics(scored_df, [SPLIT_COLUMN], actual, predicted),
        "deciles": lambda: gains_table(scored_df, [SPLIT_COLUMN], actual, predicted),
        "residual_histogram": lambda: histogram(
            residuals_df, [SPLIT_COLUMN], "residual"
        ),
    }


def classification_tables(
    scored_df: DataFrame, actual: str, probability: str, threshold: float = THRESHOLD
) -> Tables:
    """Build threshold and ranking metrics, a confusion matrix, ROC and PR curves, and a gains table for each split."""
    predicted_df = scored_df.withColumn(
        "_called", F.when(col(probability) > threshold, 1).otherwise(0)
    )
    return {
        "metrics": lambda: binary_metrics(
            scored_df, [SPLIT_COLUMN], actual, probability, threshold
        ),
        "confusion_matrix": confusion_matrix(
            predicted_df, [SPLIT_COLUMN], actual, "_called"
        ),
        "curves": threshold_curves(scored_df, [SPLIT_COLUMN], actual, probability),
        "gains": lambda: gains_table(scored_df, [SPLIT_COLUMN], actual, probability),
    }
