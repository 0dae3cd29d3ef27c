"""Evaluation metrics for multilabel classification.

Label sets are given in long format, one row per sample and label. They are never collected into arrays, so they can
be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.operators.reshape import union_with_source_label


def multilabel_metrics(
    true_df: DataFrame, pred_df: DataFrame, by: Sequence[str], id_col: str, label: str
) -> DataFrame:
    """Compute the sample count ``n_cases``, subset (exact match) ``accuracy``, precision, recall and F1 per group.

    The ``_samples`` metrics are averaged over samples, ``f1_micro`` uses the total counts, and ``f1_macro`` and
    ``f1_weighted`` are averaged over labels, the latter weighted by support. Division by zero gives 0. Samples and
    labels from either DataFrame are included, even null ones, and duplicate rows count once.
    """
    keys = cols([*by, id_col, label])
    pairs = union_with_source_label(
        {"truths": true_df.select(*keys), "calls": pred_df.select(*keys)}, "_side"
    ).groupBy(*keys)
    pairs = pairs.agg(
        *[
            F.max((F.col("_side") == side).cast("int")).alias(side)
            for side in ("truths", "calls")
        ]
    )
    n_true, n_pred, tp, is_sample = cols(["truths", "calls", "hits", "is_case"])
    counts_df = pairs.groupingSets(
        [cols([*by, id_col]), cols([*by, label])], *keys
    ).agg(
        (F.grouping(col(label)) == 1).alias("is_case"),
        F.sum(n_true).alias("truths"),
        F.sum(n_pred).alias("calls"),
        F.sum(n_true * n_pred).alias("hits"),
    )
    f1 = 2 * tp / (n_true + n_pred)
    return counts_df.groupBy(*cols(by)).agg(
        F.count_if(is_sample).alias("n_cases"),
        F.avg(F.when(is_sample, (2 * tp == n_true + n_pred).cast("int"))).alias(
            "accuracy"
        ),
        F.avg(F.when(is_sample, _divide_or_zero(tp, n_pred))).alias(
            "precision_samples"
        ),
        F.avg(F.when(is_sample, _divide_or_zero(tp, n_true))).alias("recall_samples"),
        F.avg(F.when(is_sample, f1)).alias("f1_samples"),
        (2 * F.sum(tp) / F.sum(n_true + n_pred)).alias("f1_micro"),
        F.avg(F.when(~is_sample, f1)).alias("f1_macro"),
        _divide_or_zero(
            F.sum(F.when(~is_sample, n_true * f1)), F.sum(F.when(~is_sample, n_true))
        ).alias("f1_weighted"),
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
