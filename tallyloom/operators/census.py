"""Per-column report statistics, computed in a single pass over the data.

The pass computes the value counts of every column, along with the target's moments for each value. Summary statistics,
exact percentiles, outliers, densities, top levels and associations are then derived from those counts alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import (
    mean,
    sum_squared_deviations,
    sum_or_zero,
    has_multiple_values,
)
from tallyloom.functions.columns import (
    FLOAT_TYPES,
    categorical_columns,
    col,
    cols,
    columns_of_type,
    constant,
    alias_columns,
    numeric_columns,
    text_columns,
)
from tallyloom.functions.missing import finite_or_null, number
from tallyloom.functions.numeric import clamp
from tallyloom.operators.distributions import estimate_weighted_density
from tallyloom.operators.joins import join_on_keys, lookup
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.outliers import IQR_MULTIPLIER, ZSCORE_THRESHOLD
from tallyloom.operators.partitioning import split_by_group_size
from tallyloom.operators.profiling import (
    PROFILE_QUANTILES,
    top_levels_from_counts,
    with_jarque_bera,
    with_rank,
)
from tallyloom.operators.quantiles import (
    MEDIAN,
    equal_frequency_fractions,
    quantile_from_cumulative_counts,
)
from tallyloom.operators.reshape import ensure_row_per_column, stack, union_all
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import checkpoint, materialize

_INFINITY_COUNT_COLUMNS = ["negative_infinite", "positive_infinite"]
_COUNT_COLUMNS = [
    "n_rows",
    "n_values",
    "n_unique",
    "n_marked",
    "n_zero",
    "n_labelled",
    *_INFINITY_COUNT_COLUMNS,
]


class ValueCountProfile:
    """Value counts of a DataFrame, grouped by ``by``, and the statistics derived from them.

    Each method returns the same result as the corresponding operator in ``profiling``, ``health`` or ``distributions``
    without rescanning ``df``. Strings in ``markers`` are kept as values but also counted as missing.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        markers: Sequence[str] = (),
        target: str | None = None,
    ):
        self.df = df
        self.by = list(by)
        self.markers = markers
        self.target = target
        self._keys = [*by, "column_name"]
        self._described = df.drop(*by)
        self._counts = materialize(self._count_values(target)).withColumn(
            "value", finite_or_null(F.col("number"))
        )
        self._numbers = self._counts.filter(F.col("value").isNotNull()).select(
            *cols(self._keys), "value", "n"
        )
        moments, quantiles = run_concurrently(
            df.sparkSession, [self._moments, self._quantiles]
        )
        summary = join_on_keys(moments, quantiles, self._keys, "left", null_safe=True)
        self._summary = checkpoint(
            summary
            if by
            else ensure_row_per_column(summary, df.columns, _COUNT_COLUMNS)
        )

    def variables(self) -> DataFrame:
        """Return each column's data type, value count, distinct count and a sample value."""
        return self._summary.select(
            *cols(self._keys), self._data_type(), "n_values", "n_unique", "sample_value"
        )

    def missing_values(self) -> DataFrame:
        """Return each column's missing count and, if ungrouped, its missing share and rank (``place``)."""
        n_missing = _total_missing_count()
        metrics = {"n_missing": n_missing} | (
            {} if self.by else {"missing_share": F.try_divide(n_missing, "n_rows")}
        )
        return self._ranked(
            self._summary.select(*cols(self._keys), *alias_columns(metrics)),
            F.desc("n_missing"),
        )

    def gaps(self) -> DataFrame:
        """Return each group's row count (``n_rows``) and missing cell count across all columns (``n_missing``)."""
        aggs = {"n_rows": F.max("n_rows"), "n_missing": F.sum(_total_missing_count())}
        return self._summary.groupBy(*cols(self.by)).agg(*alias_columns(aggs))

    def checksums(self) -> list[int | None]:
        """Return one checksum per column. Columns with the same type and value counts have equal checksums."""
        checksum_by_column = dict(
            self._summary.groupBy("column_name").agg(F.sum("checksum")).collect()
        )
        return [checksum_by_column.get(name) for name in self._described.columns]

    def numeric_profile(self, columns: Sequence[str]) -> DataFrame:
        """Return counts, moments and exact percentiles for each numeric column."""
        n_missing = F.col("n_rows") - F.col("n_values")
        quality_cols = (
            n_missing.alias("n_missing"),
            "n_zero",
            F.try_divide(n_missing, "n_rows").alias("missing_share"),
        )
        stat_cols = "mean", "std", "minimum", *PROFILE_QUANTILES, "maximum"
        return _filter_by_column_name(self._summary, columns).select(
            *cols(self._keys), "n_values", *quality_cols, *stat_cols
        )

    def normality(self, columns: Sequence[str]) -> DataFrame:
        """Return skewness, kurtosis and Jarque-Bera per numeric column, ranked by the latter (``place``) if ungrouped."""
        shape_stats = _filter_by_column_name(self._summary, columns).select(
            *cols(self._keys), "n_values", "skewness", "excess_kurtosis"
        )
        return self._ranked(
            with_jarque_bera(shape_stats), F.asc_nulls_last("jarque_bera")
        )

    def outliers(self) -> DataFrame:
        """Count three-sigma outliers, IQR outliers and infinite values in each numeric column."""
        value, mean_value, q1, q3 = cols(["value", "mean", "p25", "p75"])
        conditions = {
            "below_sigma": value < mean_value - ZSCORE_THRESHOLD * F.col("std"),
            "above_sigma": value > mean_value + ZSCORE_THRESHOLD * F.col("std"),
            "below_iqr": value < q1 - IQR_MULTIPLIER * (q3 - q1),
            "above_iqr": value > q3 + IQR_MULTIPLIER * (q3 - q1),
        }
        summary = _filter_by_column_name(
            self._summary, numeric_columns(self._described)
        )
        joined_df = self._beside(
            self._numbers, summary.select(*cols(self._keys), mean_value, "std", q1, q3)
        )
        counts = joined_df.groupBy(*cols(self._keys)).agg(
            *[_rows(condition).alias(name) for name, condition in conditions.items()]
        )
        result_df = join_on_keys(
            summary, counts, self._keys, "left", null_safe=True
        ).fillna(0, list(conditions))
        return result_df.select(
            *cols(self._keys),
            F.col("n_values").alias("n_finite"),
            *conditions,
            *_INFINITY_COUNT_COLUMNS
        )

    def densities(self, columns: Sequence[str], n_points: int = 200) -> DataFrame:
        """Estimate the kernel density of each non-constant numeric column at evenly spaced points."""
        stat_cols = {
            "n": F.col("n_values"),
            "low": F.col("minimum"),
            "high": F.col("maximum"),
            "std": F.col("std"),
        }
        group_stats = _filter_by_column_name(self._summary, columns).select(
            *cols(self._keys), *alias_columns(stat_cols)
        )
        return estimate_weighted_density(
            self._numbers.toDF(*self._keys, "_value", "_weight"),
            group_stats,
            self._keys,
            n_points,
        )

    def top_levels(self, columns: Sequence[str], k: int = 10) -> DataFrame:
        """Return the ``k`` most frequent levels of each categorical column."""
        levels = (
            _filter_by_column_name(self._counts, columns)
            .filter(F.col("text").isNotNull())
            .select(*cols(self._keys), "text", "n")
        )
        return top_levels_from_counts(
            levels.toDF(*self._keys, "level_value", "n_rows"), self._keys, k
        )

    def associations(self, columns: Sequence[str]) -> DataFrame:
        """Return each column's association with the target: correlation if numeric, correlation ratio if categorical."""
        selected_df = self._described.select(*cols(columns))
        is_numeric = F.col("column_name").isin(numeric_columns(selected_df))
        score = (
            F.when(is_numeric, F.col("correlation"))
            .otherwise(F.zeroifnull("eta"))
            .alias("association")
        )
        summary = _filter_by_column_name(
            self._summary,
            [*numeric_columns(selected_df), *categorical_columns(selected_df)],
        )
        return summary.select(
            F.when(is_numeric, "numeric").otherwise("text").alias("kind"),
            *cols(self._keys),
            score
        )

    def among_labelled(self) -> dict[str, Row]:
        """Return per-column statistics over the ``n_labelled`` rows that have a target. Requires an ungrouped profile.

        In addition to ``data_type``, numeric columns have a ``labelled_median``, decile boundaries (``cuts``), a value
        range (``x_low`` to ``x_high``), and the target's range where the column is present (``y_low`` to ``y_high``).
        """
        if self.by or not self.target:
            raise ValueError("This takes a census with a target and without groups")
        stat_cols = (
            "n_labelled",
            "labelled_median",
            "cuts",
            "x_low",
            "x_high",
            "y_low",
            "y_high",
        )
        rows = self._summary.select(
            "column_name", self._data_type(), *stat_cols
        ).collect()
        return {row.column_name: row for row in rows}

    def labelled_levels(self, columns: Sequence[str]) -> DataFrame:
        """Count labelled rows (``n_rows``) per column and non-null ``level_value``, cast to string."""
        level = F.coalesce("text", F.col("value").cast("string"))
        levels = _filter_by_column_name(self._counts, columns).filter(
            level.isNotNull() & (F.col("y_n") > 0)
        )
        return levels.select(
            *cols(self._keys), level.alias("level_value"), F.col("y_n").alias("n_rows")
        )

    def _data_type(self) -> Column:
        return constant(dict(self.df.dtypes), "map<string, string>")[
            F.col("column_name")
        ].alias("data_type")

    def _count_values(self, target: str | None) -> DataFrame:
        numeric_cols = numeric_columns(self._described)
        float_cols = columns_of_type(self._described, FLOAT_TYPES)
        unpivot_exprs = [
            {
                "column_name": name,
                "number": (col(name) if name in numeric_cols else F.lit(None)).cast(
                    "double"
                ),
                "text": (F.lit(None) if name in float_cols else col(name)).cast(
                    "string"
                ),
            }
            for name in self._described.columns
        ]
        # Small groups have few repeated values, so shuffling their rows is much cheaper than shuffling their counts.
        subsets = split_by_group_size(self.df, self.by) if self.by else [self.df]
        y = F.col("_target")
        labelled_dfs = [
            subset.withColumn("_target", _target_as_numeric(self.df, target))
            for subset in subsets
        ]
        unpivoted_dfs = [
            stack(df, [*self.by, "_target"], unpivot_exprs) for df in labelled_dfs
        ]
        aggs = {
            "n": F.count("*"),
            "y_n": F.count(y),
            "y_mean": mean(y),
            "y_within": sum_squared_deviations(y),
        }
        aggs |= {"y_low": F.min(y), "y_high": F.max(y)}
        return union_all(
            df.groupBy(*cols(self._keys), "number", "text").agg(*alias_columns(aggs))
            for df in unpivoted_dfs
        )

    def _moments(self) -> DataFrame:
        """Compute moments per group and column. Means are computed first to keep the deviations numerically stable."""
        value, text, n, y_n, y_mean = cols(["value", "text", "n", "y_n", "y_mean"])
        is_present = value.isNotNull() | text.isNotNull()
        is_missing_marker = F.col("column_name").isin(
            text_columns(self._described)
        ) & text.isin(list(self.markers))
        paired_x = F.when(y_n > 0, value)
        paired_y = F.when(is_present, y_mean)
        first_pass_aggs = {
            "n_rows": F.sum(n),
            "n_values": _rows(is_present),
            "n_unique": F.count_if(is_present),
            "n_marked": _rows(is_missing_marker),
            "checksum": F.sum(
                F.when(
                    is_present & ~is_missing_marker, n * (F.hash(value, text) % 65521)
                )
            ),
            "n_zero": _rows(value == 0),
            "negative_infinite": _rows(F.col("number") == -math.inf),
            "positive_infinite": _rows(F.col("number") == math.inf),
            "sample_value": F.coalesce(F.max(text), F.max(value).cast("string")),
            "minimum": F.min(value),
            "maximum": F.max(value),
            "mean": _weighted_mean(value, n),
            "x_centre": _weighted_mean(paired_x, y_n),
            "y_centre": _weighted_mean(paired_y, y_n),
            "n_labelled": F.sum(y_n),
            "x_low": F.min(paired_x),
            "x_high": F.max(paired_x),
            "y_low": F.min(F.when(is_present, F.col("y_low"))),
            "y_high": F.max(F.when(is_present, F.col("y_high"))),
        }
        totals = checkpoint(
            self._counts.groupBy(*cols(self._keys)).agg(*alias_columns(first_pass_aggs))
        )

        n_values = _rows(is_present)
        dx = paired_x - F.col("x_centre")
        dy = paired_y - F.col("y_centre")
        m2, m3, m4 = (
            F.try_divide(F.sum(n * (value - F.col("mean")) ** power), n_values)
            for power in (2, 3, 4)
        )
        ss_between = F.sum(y_n * dy * dy)
        ss_total = ss_between + F.sum(F.when(is_present, F.col("y_within")))
        second_pass_aggs = {
            "std": F.sqrt(F.try_divide(m2 * n_values, n_values - 1)),
            "skewness": F.try_divide(m3, m2**1.5),
            "excess_kurtosis": F.try_divide(m4, m2**2) - 3,
            "correlation": clamp(
                F.try_divide(
                    F.sum(y_n * dx * dy), F.sqrt(F.sum(y_n * dx * dx) * ss_total)
                ),
                -1.0,
                1.0,
            ),
            "eta": F.sqrt(F.try_divide(ss_between, ss_total)),
        }
        counts_with_means = self._beside(
            self._counts,
            totals.select(*cols(self._keys), "mean", "x_centre", "y_centre"),
        )
        moment_stats = checkpoint(
            counts_with_means.groupBy(*cols(self._keys)).agg(
                *alias_columns(second_pass_aggs)
            )
        )
        return join_on_keys(totals, moment_stats, self._keys, "inner", null_safe=True)

    def _quantiles(self) -> DataFrame:
        numeric_counts = self._counts.filter(F.col("value").isNotNull()).select(
            *cols(self._keys), "value", "n", "y_n"
        )
        cumulative_counts = with_running_totals(
            numeric_counts, self._keys, F.col("value"), ["n", "y_n"]
        ).groupBy(*cols(self._keys))
        quantiles = {
            name: quantile_from_cumulative_counts("value", fraction)
            for name, fraction in PROFILE_QUANTILES.items()
        }
        if self.target and not self.by:
            deciles = [
                quantile_from_cumulative_counts(
                    "value", fraction, "y_n", interpolate=False
                )
                for fraction in equal_frequency_fractions(10)
            ]
            quantiles["cuts"] = F.array_compact(F.array(*deciles))
            quantiles["labelled_median"] = quantile_from_cumulative_counts(
                "value", MEDIAN, "y_n"
            )
        return checkpoint(cumulative_counts.agg(*alias_columns(quantiles)))

    def _beside(self, counts: DataFrame, stats: DataFrame) -> DataFrame:
        return lookup(counts, stats, self._keys, null_safe=True)

    def _ranked(self, column_stats: DataFrame, order_by: Column) -> DataFrame:
        return (
            column_stats
            if self.by
            else with_rank(column_stats, [order_by, F.asc("column_name")])
        )


def _target_as_numeric(df: DataFrame, target: str | None) -> Column:
    """Return the target as a number. A non-numeric target is 0 where non-null, so it is counted but has no association."""
    if target in numeric_columns(df):
        return number(target)
    return F.when(col(target).isNotNull() if target else F.lit(False), 0.0)


def _total_missing_count() -> Column:
    return F.col("n_rows") - F.col("n_values") + F.col("n_marked")


def _filter_by_column_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(F.col("column_name").isin(list(columns)))


def _rows(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("n")))


def _weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean. A constant column returns its exact value, so its deviations are exactly 0."""
    average = F.sum(weight * value) / F.sum(F.when(value.isNotNull(), weight))
    return F.when(has_multiple_values(value), average).otherwise(F.min(value))
