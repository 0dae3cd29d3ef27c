"""Feature-versus-target report statistics, computed in a single pass over the data.

Using the deciles and ranges from a ``ValueCountProfile``, one pass counts rows by feature, feature bin or level, and
target bin or class. Information gains, scatter grids, box plots and level counts are aggregated from these counts.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import categorical_columns, col, cols, numeric_columns
from tallyloom.functions.missing import nullify_missing, number
from tallyloom.functions.numeric import count_cuts_below, equal_width_bin
from tallyloom.operators.association import adjusted_gains_from_counts
from tallyloom.operators.census import ValueCountProfile
from tallyloom.operators.distributions import boxplot_stats_from_counts
from tallyloom.operators.profiling import with_row_shares
from tallyloom.operators.reshape import stack
from tallyloom.sources.scratch import materialize


class Crosstabs:
    """Joint counts of each feature and the target of an ungrouped profile, and the statistics derived from them.

    The target is categorical if ``classes`` is true and numeric otherwise. Rows without a target are excluded. Each
    method returns the same result as the corresponding operator in ``association``, ``distributions`` or ``profiling``.
    """

    def __init__(
        self, profile: ValueCountProfile, features: Sequence[str], classes: bool
    ):
        features_df = profile.df.select(*cols(features))
        self._numeric = numeric_columns(features_df)
        self._categorical = categorical_columns(features_df)
        if not (self._numeric or self._categorical):
            raise ValueError(f"None of {list(features)} is numeric or categorical")
        self._target = profile.target
        self._classes = classes
        self._known = profile.among_labelled()
        labelled_df = nullify_missing(profile.df).filter(
            col(profile.target).isNotNull()
        )
        labelled_df = labelled_df.withColumn(
            "_y", self._level(profile.target, binned=not classes)
        )
        unpivoted_df = stack(
            labelled_df, ["_y"], map(self._cell, [*self._numeric, *self._categorical])
        ).withColumnRenamed("_y", "y")
        self._counts = materialize(
            unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("n"))
        )

    def adjusted_gains(self) -> DataFrame:
        """Return each feature's ``information_gain`` about the target in bits, and its chance-adjusted gain."""
        return adjusted_gains_from_counts(
            self._summed("x", "y"), [*self._numeric, *self._categorical]
        )

    def scatter_grids(self) -> DataFrame:
        """Count rows per non-empty grid cell for each numeric feature against a numeric target."""
        return (
            self._summed("x_cell", "y_cell")
            .dropna()
            .toDF("feature", "x_cell", "y_cell", "n_rows")
        )

    def boxes(self) -> DataFrame:
        """Return box plot statistics of each numeric feature by class, or of a numeric target by categorical level."""
        group_col, output_col = (
            ("y", "class_value") if self._classes else ("x", "level_value")
        )
        counts = (
            self._summed(group_col, "_value")
            .dropna()
            .withColumnRenamed(group_col, output_col)
        )
        return boxplot_stats_from_counts(counts, ["column_name", output_col])

    def class_level_counts(self) -> DataFrame:
        """Return ``n_rows`` and the within-class ``row_share`` per class, categorical feature and non-null level."""
        counts = (
            self._summed("y", "x")
            .filter(F.col("column_name").isin(self._categorical))
            .dropna()
        )
        label = F.col("y").cast(self._known[self._target].data_type)
        counts = counts.select(label, "column_name", "x", "n").toDF(
            "_class", "column_name", "level_value", "n_rows"
        )
        return with_row_shares(counts, ["_class", "column_name"]).withColumnRenamed(
            "_class", self._target
        )

    def _cell(self, name: str, grid_size: int = 20) -> dict[str, Any]:
        """Build the grouping expressions for one feature. The exact ``_value`` is kept only if box plots need it."""
        is_numeric = name in self._numeric
        stats = self._known[name]
        x_cell, y_cell, value = (
            F.lit(None).cast(dtype) for dtype in ("int", "int", "double")
        )
        if is_numeric == self._classes:
            value = number(name if is_numeric else self._target)
        elif is_numeric and stats.x_low is not None:
            x_cell = equal_width_bin(number(name), stats.x_low, stats.x_high, grid_size)
            y_cell = equal_width_bin(
                number(self._target), stats.y_low, stats.y_high, grid_size
            )
        level = self._level(name, binned=is_numeric)
        return {
            "column_name": name,
            "x": level,
            "x_cell": x_cell,
            "y_cell": y_cell,
            "_value": value,
        }

    def _level(self, name: str, binned: bool) -> Column:
        return (
            count_cuts_below(number(name), self._known[name].cuts or [])
            if binned
            else col(name)
        ).cast("string")

    def _summed(self, *keys: str) -> DataFrame:
        return self._counts.groupBy("column_name", *keys).agg(F.sum("n").alias("n"))
