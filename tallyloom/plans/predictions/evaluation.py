"""Metrics and error analysis per logged model. Rows with a null or non-finite actual or prediction are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation import classification, diagnostics
from tallyloom.evaluation.regression import regression_metrics, with_full_split
from tallyloom.functions.missing import all_finite
from tallyloom.operators.distributions import estimate_kernel_density
from tallyloom.operators.splits import SPLIT_COLUMN
from tallyloom.project import Source, load

MODEL_COL = "model_name"
OUTCOME_COLS = ("actuals", "prediction")

# Relative error is not meaningful for prices at or below this threshold.
MIN_ACTUAL_PRICE = 100


def regression_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the price models' regression metrics on the train split, test split and full dataset."""
    group_cols = [MODEL_COL, SPLIT_COLUMN]
    metrics = regression_metrics(
        with_full_split(_cases(spark, source, "regression")),
        group_cols,
        *OUTCOME_COLS,
        median=True
    )
    return metrics.select(
        *group_cols, "n_rows", "mse", "rmse", "mae", "median_ae", "mape", "wmape", "r2"
    )


def classification_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the binary classifiers per split, using ranking metrics and metrics at a 0.5 threshold."""
    predictions = _cases(spark, source, "binary").filter(
        F.col(SPLIT_COLUMN).isNotNull()
    )
    return classification.binary_metrics(
        predictions, [MODEL_COL, SPLIT_COLUMN], *OUTCOME_COLS
    )


def roc_pr_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each binary classifier's ROC and precision-recall curves per split, for threshold selection."""
    predictions = _cases(spark, source, "binary").filter(
        F.col(SPLIT_COLUMN).isNotNull()
    )
    return classification.threshold_curves(
        predictions, [MODEL_COL, SPLIT_COLUMN], *OUTCOME_COLS
    )


def multiclass_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the multiclass models per split: accuracy, class-averaged metrics and chance-corrected agreement."""
    predictions = _cases(spark, source, "multiclass").filter(
        F.col(SPLIT_COLUMN).isNotNull()
    )
    return classification.class_metrics(
        predictions, [MODEL_COL, SPLIT_COLUMN], *OUTCOME_COLS
    )


def multiclass_confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each multiclass model's confusion matrix per split."""
    predictions = _cases(spark, source, "multiclass").filter(
        F.col(SPLIT_COLUMN).isNotNull()
    )
    return classification.confusion_matrix(
        predictions, [MODEL_COL, SPLIT_COLUMN], *OUTCOME_COLS
    )


def gains_and_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative gains and lift by prediction decile for each binary and regression model."""
    return diagnostics.gains_table(
        _cases(spark, source, "binary", "regression"),
        ["task", MODEL_COL],
        *OUTCOME_COLS
    )


def residual_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each price model's row count and error size by band: over 30% high, over 30% low, or within 30%."""
    return diagnostics.band_summary(
        _cases(spark, source, "regression"), [MODEL_COL], *OUTCOME_COLS
    )


def residual_density(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the density of each price model's absolute errors within each of the three residual bands."""
    return diagnostics.error_density(
        _cases(spark, source, "regression"), [MODEL_COL], *OUTCOME_COLS, relative=False
    )


def percentage_error_density(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the density of each price model's errors relative to the actual price, within each residual band."""
    return diagnostics.error_density(
        _cases(spark, source, "regression"), [MODEL_COL], *OUTCOME_COLS, relative=True
    )


def residual_index_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's over- and under-prediction index per price model; 100 is the baseline."""
    predictions = _cases(spark, source, "regression")
    return diagnostics.outcome_index(
        predictions,
        [MODEL_COL],
        "segment",
        _price_residual_flag(),
        diagnostics.RESIDUAL_FLAG_LABELS,
        "flag",
    )


def confusion_index_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's frequency index per binary classifier and confusion matrix cell; 100 is the baseline."""
    predictions = _cases(spark, source, "binary").filter(
        classification.is_valid_binary_row(*OUTCOME_COLS)
    )
    cell = classification.confusion_cell(*OUTCOME_COLS)
    return diagnostics.outcome_index(
        predictions,
        [MODEL_COL],
        "segment",
        cell,
        classification.CONFUSION_CELLS,
        "cell",
    )


def error_density_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the density of unit cost per model and outcome (residual band or confusion matrix cell)."""
    cell = F.when(
        F.col("actuals").isin(0, 1), classification.confusion_cell(*OUTCOME_COLS)
    )
    outcome = F.when(F.col("task") == "regression", _price_residual_flag()).otherwise(
        cell
    )
    predictions = (
        _cases(spark, source, "binary", "regression")
        .withColumn("outcome", outcome)
        .dropna(subset="outcome")
    )
    return estimate_kernel_density(
        predictions, ["task", MODEL_COL, "outcome"], "unit_cost"
    )


def _cases(spark: SparkSession, source: Source, *tasks: str) -> DataFrame:
    return load(spark, source, "raw/predictions").filter(
        F.col("task").isin(*tasks) & all_finite(OUTCOME_COLS)
    )


def _price_residual_flag() -> Column:
    return diagnostics.residual_band(
        *OUTCOME_COLS,
        min_actual=MIN_ACTUAL_PRICE,
        labels=diagnostics.RESIDUAL_FLAG_LABELS
    )
