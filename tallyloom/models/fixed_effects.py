"""Fixed-effects least squares with shared slopes and one intercept per group, for any number of groups.

Slopes are fitted on data demeaned within each group (Frisch and Waugh, 1933), so the groups need no one-hot
encoding. The intercepts are derived from the group means and remain in a DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.functions.aggregates import mean
from tallyloom.functions.columns import col, cols, total
from tallyloom.functions.missing import all_finite, number
from tallyloom.models.linear import LinearModel
from tallyloom.models.moments import compute_moments
from tallyloom.operators.joins import lookup, measure_table_bytes
from tallyloom.sources.scratch import materialize


@dataclass(eq=False)
class FixedEffects(FittedStep):
    """Adds ``yhat`` and ``group_mean``, the group's mean target in training. Both are null for unseen groups."""

    group: str
    betas: dict[str, float]
    groups: DataFrame
    """One row per group, with its key, ``group_intercept`` and ``group_mean``."""
    table_bytes: int

    @classmethod
    def fit(
        cls, df: DataFrame, group: str, features: Sequence[str], target: str
    ) -> "FixedEffects":
        """Fit on rows with a non-null group and finite values. Features constant within every group get a slope of 0."""
        names = [*features, target]
        valid_df = df.select(*cols([group, *names])).filter(
            col(group).isNotNull() & all_finite(names)
        )
        mean_exprs = [
            mean(col(name).cast("double")).alias(f"_mean_{i}")
            for i, name in enumerate(names)
        ]
        means_df = materialize(valid_df.groupBy(col(group)).agg(*mean_exprs))
        means = dict(zip(names, cols(means_df.columns[1:])))
        table_bytes = measure_table_bytes(means_df)

        centred_df = lookup(
            valid_df, means_df, [group], "inner", table_bytes=table_bytes
        )
        centred_df = centred_df.withColumns(
            {name: col(name) - group_mean for name, group_mean in means.items()}
        )
        betas = LinearModel.least_squares(compute_moments(centred_df, names)).betas
        intercept = means[target] - total(
            beta * means[name] for name, beta in betas.items()
        )
        groups_df = means_df.select(
            col(group),
            intercept.alias("group_intercept"),
            means[target].alias("group_mean"),
        )
        return cls(group, betas, groups_df, table_bytes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.drop("group_intercept", "group_mean")
        df = lookup(df, self.groups, [self.group], table_bytes=self.table_bytes)
        yhat = F.col("group_intercept") + total(
            beta * number(name) for name, beta in self.betas.items()
        )
        return df.withColumn("yhat", yhat).drop("group_intercept")
