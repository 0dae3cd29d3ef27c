"""Aggregations for distribution plots: histograms, density curves, cross-tabulations, box plots and scatter grids."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import col, cols, alias_columns
from tallyloom.functions.missing import number
from tallyloom.functions.numeric import equal_width_bin
from tallyloom.operators.joins import lookup, with_group_aggregates, with_group_totals
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.outliers import IQR_MULTIPLIER
from tallyloom.operators.quantiles import QUARTILES, quantile_from_cumulative_counts
from tallyloom.operators.reshape import (
    unpivot_categorical,
    unpivot_numeric,
    stack,
    union_all,
)
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint

# Values are binned at 1/32 of the bandwidth. The kernel is truncated at 9 bandwidths, where it is 3e-18 of its peak.
CELLS_PER_BANDWIDTH = 32
KERNEL_RADIUS = 9


def estimate_kernel_density(
    df: DataFrame, by: Sequence[str], value_col: str, n_points: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid over its range, using Scott's rule.

    Nearby values are binned at their mean before the shuffle, and each bin contributes only to grid points within
    the kernel radius. The error stays well below 1% of the peak density. Constant groups produce no rows.
    """
    v = F.col("_value")
    values = df.select(
        *by, number(value_col).alias("_value"), F.lit(1).alias("_weight")
    ).filter(v.isNotNull())
    aggs = {"n": F.count(v), "low": F.min(v), "high": F.max(v), "std": F.stddev_samp(v)}
    return estimate_weighted_density(
        values, checkpoint(values.groupBy(*by).agg(*alias_columns(aggs))), by, n_points
    )


def estimate_weighted_density(
    values: DataFrame, group_stats: DataFrame, by: Sequence[str], n_points: int
) -> DataFrame:
    """Compute the KDE of ``_value`` weighted by ``_weight``, given each group's ``n``, ``low``, ``high`` and ``std``."""
    v, weight, low, high, bandwidth = cols(
        ["_value", "_weight", "low", "high", "bandwidth"]
    )
    groups = group_stats.withColumn(
        "bandwidth", F.col("std") * F.pow("n", -0.2)
    ).filter((low < high) & (bandwidth > 0))
    group_cols = [*by, "n", "low", "high", "bandwidth"]
    binned_df = (
        lookup(values, groups, by, "inner", null_safe=True)
        .groupBy(*group_cols, F.floor((v - low) / bandwidth * CELLS_PER_BANDWIDTH))
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * (v - low)) / F.sum(weight)).alias("offset"),
        )
    )
    # Even a huge group has few bins. Co-locating them in one partition avoids shuffling their per-point contributions.
    # An extra row per group has a null offset: it spans the whole grid and adds no mass, so no point is omitted.
    binned_df = union_all(
        [binned_df.select(*group_cols, "weight", "offset"), groups.select(*group_cols)]
    ).repartition(*by, "n")

    step = (high - low) / (n_points - 1)
    offset = F.col("offset")
    point_no = F.col("point_no")
    first_point = F.greatest(
        F.floor((offset - KERNEL_RADIUS * bandwidth) / step), F.lit(0)
    ).cast("int")
    last_point = F.least(
        F.ceil((offset + KERNEL_RADIUS * bandwidth) / step), F.lit(n_points - 1)
    ).cast("int")
    distance = (point_no * step - offset) / bandwidth
    kernel_sums = binned_df.withColumn(
        "point_no", F.explode(F.sequence(first_point, last_point))
    ).groupBy(*group_cols, "point_no")
    kernel_sums = kernel_sums.agg(
        F.sum(F.col("weight") * F.exp(-distance * distance / 2)).alias("mass")
    )

    density = F.coalesce("mass", F.lit(0.0)) / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    x = low + point_no * (high - low) / (n_points - 1)
    return kernel_sums.select(*by, "point_no", x.alias("x"), density.alias("density"))


def compute_density_curves(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Apply ``estimate_kernel_density`` to each numeric column."""
    return estimate_kernel_density(
        unpivot_numeric(df, columns), ["column_name"], "value", n_points
    )


def histogram(
    df: DataFrame, by: Sequence[str], value_col: str, bins: int = 20
) -> DataFrame:
    """Compute each group's histogram using ``bins`` equal-width bins over the global range, omitting empty bins."""
    v, low, high = cols(["_value", "low", "high"])
    values = df.select(*by, number(value_col).alias("_value")).filter(v.isNotNull())
    values_with_range = with_group_aggregates(
        values, [], {"low": F.min(v), "high": F.max(v)}
    )
    counts = values_with_range.groupBy(
        *by, low, high, equal_width_bin(v, low, high, bins).alias("cell")
    ).count()
    bin_idx = F.col("cell")
    width = (high - low) / bins
    edges = (low + bin_idx * width).alias("lower_edge"), (
        low + (bin_idx + 1) * width
    ).alias("upper_edge")
    return counts.select(
        *by, (bin_idx + 1).alias("bin_no"), *edges, F.col("count").alias("n_rows")
    )


def compute_class_histograms(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 20
) -> DataFrame:
    """Compute each feature's histogram for classes 0 and 1 on shared bins, including empty bins.

    ``class_role`` marks each class as 'majority' or 'minority'. Class 0 is the majority on a tie.
    """
    labelled_df = df.filter(col(label).isin(0, 1)).withColumn(
        label, col(label).cast("int")
    )
    range_aggs = [F.array(F.min(number(name)), F.max(number(name))) for name in columns]
    is_positive_majority, *ranges = labelled_df.agg(
        2 * F.sum(col(label)) > F.count("*"), *range_aggs
    ).first()
    bin_exprs = [
        {
            "feature": name,
            "cell": equal_width_bin(number(name), low or 0.0, high or 0.0, bins),
        }
        for name, (low, high) in zip(columns, ranges)
    ]
    count_rows = (
        stack(labelled_df, [label], bin_exprs)
        .groupBy("feature", col(label), "cell")
        .count()
        .collect()
    )
    counts = {
        (feature, class_value, bin_idx): n
        for feature, class_value, bin_idx, n in count_rows
    }
    histogram_rows = [
        (
            name,
            class_value,
            bin_idx + 1,
            (
                "majority"
                if class_value == int(bool(is_positive_majority))
                else "minority"
            ),
            None if low is None else low + bin_idx * (high - low) / bins,
            counts.get((name, class_value, bin_idx), 0),
        )
        for name, (low, high) in zip(columns, ranges)
        for class_value in (0, 1)
        for bin_idx in range(bins)
    ]
    schema = f"feature string, `{label}` int, bin_no int, class_role string, lower_edge double, n_rows bigint"
    return local_table(df.sparkSession, histogram_rows, schema)


def count_category_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cross-tabulate each pair of categorical columns, with each count's share within the first column's level."""
    pairs = [
        {
            "column_a": a,
            "column_b": b,
            "level_a": col(a).cast("string"),
            "level_b": col(b).cast("string"),
        }
        for a, b in combinations(columns, 2)
    ]
    level_a_keys = ["column_a", "column_b", "level_a"]
    counts = (
        stack(df, [], pairs)
        .dropna()
        .groupBy(*level_a_keys, "level_b")
        .agg(F.count("*").alias("n_rows"))
    )
    counts = with_group_totals(counts, level_a_keys, {"_rows": F.sum("n_rows")})
    return counts.withColumn("share_within_a", F.col("n_rows") / F.col("_rows")).drop(
        "_rows"
    )


def compute_boxplot_stats(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of ``value_col`` per categorical column and level."""
    values = unpivot_categorical(
        df.withColumn("_value", number(value_col)), columns, ["_value"]
    )
    return _boxplot_stats_from_values(values.dropna(), ["column_name", "level_value"])


def compute_class_boxplot_stats(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the same statistics as ``compute_boxplot_stats`` per numeric column and class."""
    values = unpivot_numeric(df, columns, [label]).toDF(
        "class_value", "column_name", "_value"
    )
    return _boxplot_stats_from_values(values.dropna(), ["column_name", "class_value"])


def _boxplot_stats_from_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return boxplot_stats_from_counts(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("n")), keys
    )


def boxplot_stats_from_counts(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per group from the row count ``n`` of each group and non-null ``_value``."""
    value, n = F.col("_value"), F.col("n")
    quartiles = {
        name: quantile_from_cumulative_counts("_value", fraction)
        for name, fraction in QUARTILES.items()
    }
    counts = with_group_aggregates(
        with_running_totals(value_counts, keys, value, ["n"]), keys, quartiles
    )
    q1, q3 = F.col("q1"), F.col("q3")
    is_inlier = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    return counts.groupBy(*keys).agg(
        F.sum(n).alias("n_rows"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        sum_or_zero(F.when(~is_inlier, n)).alias("n_outliers"),
    )


def compute_scatter_grid(
    df: DataFrame, columns: Sequence[str], target: str, cells: int = 20
) -> DataFrame:
    """Compute a 2D histogram of each feature against the target over their ranges, omitting empty cells."""
    x, y = F.col("value"), F.col("_target")
    points = unpivot_numeric(
        df.withColumn("_target", number(target)), columns, ["_target"], "feature"
    ).dropna()
    range_aggs = {
        "x_low": F.min(x),
        "x_high": F.max(x),
        "y_low": F.min(y),
        "y_high": F.max(y),
    }
    x_low, x_high, y_low, y_high = cols(range_aggs)
    grid = with_group_aggregates(points, ["feature"], range_aggs).groupBy(
        "feature",
        equal_width_bin(x, x_low, x_high, cells).alias("x_cell"),
        equal_width_bin(y, y_low, y_high, cells).alias("y_cell"),
    )
    return grid.agg(F.count("*").alias("n_rows"))
