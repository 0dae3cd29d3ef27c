"""Ordinary least squares from moments computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import col, total
from tallyloom.models.collinearity import (
    COLLINEARITY_TOLERANCE,
    require_independent,
    compute_vifs,
)
from tallyloom.models.moments import Moments, compute_moments
from tallyloom.operators.reshape import stack
from tallyloom.sources.local import local_table

INTERCEPT = "intercept"


@dataclass(eq=False)
class LinearModel(FittedStep):
    """Adds ``yhat``: the intercept plus the dot product of the coefficients and the features."""

    intercept: float
    betas: dict[str, float]
    means: dict[str, float]
    """Each feature's mean over the training rows."""
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], target: str, intercept: bool = True
    ) -> "LinearModel":
        """Fit by least squares on the rows where the features and the target are finite."""
        return cls.least_squares(compute_moments(df, [*features, target]), intercept)

    @classmethod
    def least_squares(cls, moments: Moments, intercept: bool = True) -> "LinearModel":
        """Regress the last column on the others. Collinear features share their effect; constant ones get slope 0."""
        moments.require_rows()
        cross_products = moments.scatter if intercept else moments.products[1:, 1:]
        norms = np.sqrt(np.diag(cross_products)[:-1])
        norms[norms == 0] = 1
        scaled_gram = cross_products[:-1, :-1] / np.outer(norms, norms)
        slopes = (
            np.linalg.lstsq(
                scaled_gram,
                cross_products[:-1, -1] / norms,
                rcond=COLLINEARITY_TOLERANCE,
            )[0]
            / norms
        )
        return cls.with_slopes(moments, slopes, intercept)

    @classmethod
    def with_slopes(
        cls, moments: Moments, slopes: np.ndarray, intercept: bool = True
    ) -> "LinearModel":
        """Build a model of the last column from the given slopes and their least-squares intercept."""
        features = moments.names[:-1]
        means = moments.mean[:-1]
        constant = float(moments.mean[-1] - means @ slopes) if intercept else 0.0
        return cls(
            constant,
            dict(zip(features, slopes.tolist())),
            dict(zip(features, means.tolist())),
            moments.n,
        )

    def prediction(self) -> Column:
        """Return a column expression for the fitted value."""
        return self.intercept + total(
            beta * col(name) for name, beta in self.betas.items()
        )

    def coefficients(
        self, spark: SparkSession, intercept_name: str = INTERCEPT
    ) -> DataFrame:
        """Return one row per ``term`` with its coefficient, ``beta``."""
        return local_table(
            spark,
            [(intercept_name, self.intercept), *self.betas.items()],
            "term string, beta double",
        )

    def importances(self, df: DataFrame) -> DataFrame:
        """Return one row per ``feature`` with its ``importance``, the mean absolute contribution over ``df``."""
        importances_df = df.agg(
            *[F.avg(F.abs(self._contribution(name))).alias(name) for name in self.betas]
        )
        return stack(
            importances_df,
            [],
            [{"feature": name, "importance": col(name)} for name in self.betas],
        )

    def contributions(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the Shapley value, ``beta * (x - mean)``, and the feature's ``importance`` per row and feature."""
        rows = [
            {
                "feature": name,
                "contribution": self._contribution(name),
                "importance": importance or 0.0,
            }
            for name, importance in self.importances(df).collect()
        ]
        return stack(df, id_cols, rows)

    def _contribution(self, name: str) -> Column:
        return self.betas[name] * (col(name) - self.means[name])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("yhat", self.prediction())


def inference_table(
    spark: SparkSession, moments: Moments, confidence: float = 0.95
) -> DataFrame:
    """Return OLS coefficients for the last column, with standard errors, t tests, confidence intervals and VIFs."""
    features = moments.select(moments.names[:-1])
    require_independent(features)
    dof = moments.n - len(moments.names)
    if dof < 1:
        raise ValueError(
            f"{moments.n} rows leave no degree of freedom for {len(moments.names)} terms"
        )

    model = LinearModel.least_squares(moments)
    betas = np.array([model.intercept, *model.betas.values()])
    residual_coefs = np.append(-betas[1:], 1.0)
    variance = max(residual_coefs @ moments.scatter @ residual_coefs, 0.0) / dof
    norms = np.sqrt(np.diag(features.scatter))
    inverse = np.linalg.inv(features.correlation) / np.outer(norms, norms)
    std_errors = np.sqrt(
        variance
        * np.append(
            1 / moments.n + features.mean @ inverse @ features.mean, np.diag(inverse)
        )
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        t_values = betas / std_errors

    # Commons Math is bundled with Spark.
    t_dist = getattr(spark._jvm, "org.apache.commons.math3.distribution.TDistribution")(
        float(dof)
    )
    t_critical = t_dist.inverseCumulativeProbability((1 + confidence) / 2)
    vifs = {INTERCEPT: None, **compute_vifs(features)}
    p_values = [2 * t_dist.cumulativeProbability(-abs(t)) for t in t_values.tolist()]
    ci_bounds = betas - t_critical * std_errors, betas + t_critical * std_errors
    rows = zip(vifs, betas, std_errors, t_values, p_values, *ci_bounds, vifs.values())
    return local_table(
        spark,
        rows,
        "term string, beta double, std_error double, t_value double, p_value double, ci_low double, "
        "ci_high double, vif double",
    )
