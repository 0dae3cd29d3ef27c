"""Cross-validated predictions for held-out rows, using any splitter."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import constant, total
from tallyloom.functions.missing import number
from tallyloom.models.linear import LinearModel
from tallyloom.models.moments import Moments, compute_moments_by_part
from tallyloom.operators.reshape import union_all
from tallyloom.operators.splitters import PART, SPLIT_NO, CrossValidationSplits
from tallyloom.session import run_concurrently


class ValidationResult(NamedTuple):
    """The fitted model of each split, and the test rows of all splits, scored by the model of their ``split_no``."""

    models: Sequence[Transformer]
    predictions: DataFrame


def validate(
    splits: CrossValidationSplits, fit: Callable[[DataFrame], Transformer]
) -> ValidationResult:
    """Fit a model or pipeline on each split's training rows and score its test rows. The fits run concurrently."""
    train_dfs, test_dfs = zip(*splits)
    models = run_concurrently(
        splits.rows.sparkSession, [partial(fit, train_df) for train_df in train_dfs]
    )
    scored_dfs = (model.transform(test_df) for model, test_df in zip(models, test_dfs))
    return ValidationResult(
        models,
        union_all(
            df.withColumn(SPLIT_NO, F.lit(i)) for i, df in enumerate(scored_dfs, 1)
        ),
    )


def validate_linear(
    splits: CrossValidationSplits, features: Sequence[str], target: str
) -> ValidationResult:
    """Cross-validate least squares like ``validate``, in one pass for all fits and one for all ``yhat`` predictions."""
    columns = [*features, target]
    moments_by_part = compute_moments_by_part(splits.rows, columns, F.col(PART))

    def fit(parts: Sequence[int]) -> LinearModel:
        moments = [
            moments_by_part[part] for part in parts if part in moments_by_part
        ] or [Moments.zeros(columns, 0)]
        return LinearModel.least_squares(reduce(add, moments))

    models = [fit(split.train) for split in splits.splits]
    betas = constant(
        [[model.intercept, *model.betas.values()] for model in models],
        "array<array<double>>",
    )
    split_betas = F.element_at(betas, F.col(SPLIT_NO))
    yhat = split_betas[0] + total(
        split_betas[i] * number(name) for i, name in enumerate(features, 1)
    )
    return ValidationResult(models, splits.test_rows().withColumn("yhat", yhat))
