"""Unpenalised logistic regression with a coefficient summary table."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.missing import all_finite
from tallyloom.models.collinearity import find_independent_columns, compute_vifs
from tallyloom.models.linear import INTERCEPT, LinearModel
from tallyloom.models.moments import compute_moments
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint

MAX_ITERATIONS = 25
# At log odds of this magnitude, the less likely class has a probability of about one in a billion.
SATURATED_LOG_ODDS = 20


@dataclass(eq=False)
class LogisticModel(LinearModel):
    """A linear model of the log odds of class 1. ``contributions`` are also on the log-odds scale.

    Adds ``probability``, the probability of class 1, and ``predicted``: 1 if that exceeds ``threshold``.
    """

    std_errors: dict[str, float]
    """Standard errors by term; empty if the fit did not reach a maximum of the likelihood."""
    inflation: dict[str, float]
    threshold: float = 0.5
    converged: bool = True
    separated: bool = False
    """Whether class separation was detected: the fit has no standard errors and some probabilities are saturated."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        intercept: bool = True,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "LogisticModel":
        """Maximise the likelihood of the complete rows labelled 0 or 1 with Newton's method.

        Constant or collinear features get a coefficient of 0. Warns if the fit does not converge.
        """
        valid_df = df.filter(col(label).isin(0, 1) & all_finite(features))
        moments = compute_moments(valid_df, [*features, label])
        if label not in moments.varying:
            raise ValueError(f"The training rows hold only one class of {label!r}")
        selected = find_independent_columns(moments.select(features))
        vector = array_to_vector(F.array(*cols(selected)).cast("array<double>")).alias(
            "features"
        )
        glm = GeneralizedLinearRegression(
            family="binomial", fitIntercept=intercept, maxIter=max_iterations
        )
        fitted = glm.setTol(1e-8).fit(
            checkpoint(
                valid_df.select(vector, col(label).cast("double").alias("label"))
            )
        )

        std_errors = {}
        converged = fitted.summary.numIterations < max_iterations
        if not converged:
            warnings.warn(
                f"The logistic fit did not converge in {max_iterations} steps",
                stacklevel=2,
            )
        else:
            try:
                std_errors = dict(
                    zip(
                        [*selected, INTERCEPT], fitted.summary.coefficientStandardErrors
                    )
                )
            except UnsupportedOperationException:
                # Spark provides no standard errors when the information matrix is singular.
                std_errors = {}
        betas = dict.fromkeys(features, 0.0) | dict(
            zip(selected, fitted.coefficients.toArray().tolist())
        )
        means = dict(zip(features, moments.mean.tolist()))
        vifs = compute_vifs(moments.select(features))
        model = cls(
            fitted.intercept,
            betas,
            means,
            moments.n,
            std_errors,
            vifs,
            converged=converged,
        )
        model.separated = (
            not std_errors
            and not valid_df.filter(
                F.abs(model.prediction()) > SATURATED_LOG_ODDS
            ).isEmpty()
        )
        return model

    def inference_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's coefficient, standard error, two-sided z test and variance inflation factor."""
        if redundant := [
            name for name, vif in self.inflation.items() if vif == math.inf
        ]:
            raise ValueError(
                f"The features {redundant} are constant or exactly collinear with others"
            )
        if self.separated:
            raise ValueError(
                "The likelihood has no finite optimum: the features separate the classes"
            )
        if not self.std_errors:
            raise ValueError(
                "The fit did not converge, so it has no standard errors; raise max_iterations"
            )
        rows = []
        for term, beta in {INTERCEPT: self.intercept, **self.betas}.items():
            if std_error := self.std_errors.get(term):
                z = beta / std_error
                rows.append(
                    (
                        term,
                        beta,
                        std_error,
                        z,
                        math.erfc(abs(z) / math.sqrt(2)),
                        self.inflation.get(term),
                    )
                )
        schema = "term string, beta double, std_error double, z_value double, p_value double, vif double"
        return local_table(spark, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "probability", 1 / (1 + F.exp(-self.prediction()))
        )
        return scored_df.withColumn(
            "predicted", (F.col("probability") > self.threshold).cast("int")
        )
