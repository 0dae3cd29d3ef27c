"""Evaluation metrics for predicted classes and class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import col, cols, alias_columns
from tallyloom.functions.missing import all_finite
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reshape import stack

THRESHOLD = 0.5
CONFUSION_CELLS = ("TP", "FP", "FN", "TN")
MIN_PROBABILITY = 1e-15


def is_valid_binary_row(actual: str, probability: str) -> Column:
    """Return true for rows with a label of 0 or 1 and a probability in [0, 1]."""
    return col(actual).isin(0, 1) & col(probability).between(0, 1)


def confusion_cell(
    actual: str, probability: str, threshold: float = THRESHOLD
) -> Column:
    """Label each row 'TP', 'FP', 'FN' or 'TN'. The positive class is 1 and is predicted above ``threshold``."""
    is_positive = col(actual) == 1
    tp_or_fp = F.when(is_positive, "TP").otherwise("FP")
    fn_or_tn = F.when(is_positive, "FN").otherwise("TN")
    return F.when(col(probability) > threshold, tp_or_fp).otherwise(fn_or_tn)


def confusion_matrix(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Return ``n_rows`` per group and observed pair of ``actual`` and ``predicted`` classes."""
    class_cols = col(actual).alias("actual"), col(predicted).alias("predicted")
    return (
        df.filter(all_finite([actual, predicted]))
        .groupBy(*by, *class_cols)
        .agg(F.count("*").alias("n_rows"))
    )


def binary_metrics(
    df: DataFrame,
    by: Sequence[str],
    actual: str,
    probability: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, threshold metrics, log loss, and exact ROC AUC and average precision per group.

    Rows are pre-aggregated by distinct probability, which also handles ties; only those counts are sorted.
    """
    score, n_pos, n_neg = cols(["_score", "ones", "zeros"])
    counts_df = _count_classes(
        df, by, actual, probability, col(probability).alias("_score")
    )
    ranked_df = with_running_totals(counts_df, by, -score, ["ones", "zeros"])

    def clipped_neg_log(p: Column) -> Column:
        return -F.log(F.greatest(p, F.lit(MIN_PROBABILITY)))

    tp, fp, fn, tn = _confusion_counts(score > threshold)
    positives, negatives = F.sum(n_pos), F.sum(n_neg)
    cum_pos = F.col("ones_before") + n_pos
    cum_neg = F.col("zeros_before") + n_neg
    concordant_pairs = F.sum(n_neg * (F.col("ones_before") + n_pos / 2))
    metrics = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": (tp + tn) / (positives + negatives),
        "balanced_accuracy": (F.try_divide(tp, positives) + F.try_divide(tn, negatives))
        / 2,
        "precision_score": F.try_divide(tp, tp + fp),
        "recall_score": F.try_divide(tp, positives),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "log_loss": F.sum(
            n_pos * clipped_neg_log(score) + n_neg * clipped_neg_log(1 - score)
        )
        / (positives + negatives),
        "roc_auc": F.try_divide(concordant_pairs, positives.cast("double") * negatives),
        "average_precision": F.try_divide(
            F.sum(n_pos * (cum_pos / (cum_pos + cum_neg))), positives
        ),
    }
    return ranked_df.groupBy(*by).agg(*alias_columns(metrics))


def threshold_curves(
    df: DataFrame, by: Sequence[str], actual: str, probability: str, steps: int = 100
) -> DataFrame:
    """Compute confusion counts and ROC and PR curve points per group and evenly spaced ``threshold``."""
    nearest_step = F.rint(col(probability) * steps)
    # The number of thresholds that lie strictly below the probability.
    n_thresholds_below = (
        nearest_step + (col(probability) > nearest_step / steps).cast("int")
    ).alias("_score")
    counts_df = _count_classes(df, by, actual, probability, n_thresholds_below)
    by_step = counts_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    ).groupBy(*by, "step")
    tp, fp, fn, tn = _confusion_counts(F.col("_score") > F.col("step"))
    metrics = {
        "threshold": F.col("step") / steps,
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
    }
    metrics |= {
        "false_positive_rate": F.try_divide(fp, fp + tn),
        "recall_score": F.try_divide(tp, tp + fn),
        "precision_score": F.try_divide(tp, tp + fp),
    }
    return by_step.agg(*alias_columns(metrics)).drop("step")


def _count_classes(
    df: DataFrame, by: Sequence[str], actual: str, probability: str, score: Column
) -> DataFrame:
    grouped = df.filter(is_valid_binary_row(actual, probability)).groupBy(*by, score)
    return grouped.agg(
        F.count_if(col(actual) == 1).alias("ones"),
        F.count_if(col(actual) == 0).alias("zeros"),
    )


def _confusion_counts(pred_pos: Column) -> list[Column]:
    return [
        sum_or_zero(F.when(cond, F.col(name)))
        for cond in (pred_pos, ~pred_pos)
        for name in ("ones", "zeros")
    ]


def class_metrics(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute accuracy, macro and weighted precision, recall and F1, and the adjusted Rand index per group.

    Accuracy equals micro-averaged precision, recall and F1. A class that is never predicted, or has no support,
    scores 0.
    """

    def count_pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    n, zero = F.col("n_rows"), F.lit(0).cast("bigint")
    n_correct = F.when(F.col("actual") == F.col("predicted"), n).otherwise(zero)
    true_row = {
        "code": F.col("actual").cast("double"),
        "truths": n,
        "calls": zero,
        "hits": n_correct,
        "pairs": count_pairs(n),
    }
    pred_row = {
        "code": F.col("predicted").cast("double"),
        "truths": zero,
        "calls": n,
        "hits": zero,
        "pairs": 0.0,
    }
    class_counts = stack(
        confusion_matrix(df, by, actual, predicted), by, [true_row, pred_row]
    ).groupBy(*by, "code")
    class_counts = class_counts.agg(
        *[F.sum(name).alias(name) for name in ("truths", "calls", "hits", "pairs")]
    )

    support, n_pred, tp = cols(["truths", "calls", "hits"])
    per_class = {
        "precision": F.zeroifnull(F.try_divide(tp, n_pred)),
        "recall": F.zeroifnull(F.try_divide(tp, support)),
        "f1": 2 * tp / (support + n_pred),
    }
    n_rows = F.sum(support)
    total_pairs = count_pairs(n_rows)
    true_pairs = F.sum(count_pairs(support))
    pred_pairs = F.sum(count_pairs(n_pred))
    adjusted_rand = F.try_divide(
        2 * (F.sum("pairs") * total_pairs - true_pairs * pred_pairs),
        true_pairs * (total_pairs - pred_pairs)
        + pred_pairs * (total_pairs - true_pairs),
    )
    return class_counts.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        (F.sum(tp) / n_rows).alias("accuracy"),
        *[F.avg(metric).alias(f"{name}_macro") for name, metric in per_class.items()],
        *[
            (F.sum(support * metric) / n_rows).alias(f"{name}_weighted")
            for name, metric in per_class.items()
        ],
        F.coalesce(adjusted_rand, F.lit(1.0)).alias("adjusted_rand"),
    )
