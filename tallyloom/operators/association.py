"""Measures of association between columns, using pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import mean, pair_count, pearson, sum_or_zero
from tallyloom.functions.columns import (
    col,
    cols,
    constant,
    alias_columns,
    numeric_columns,
)
from tallyloom.functions.missing import nullify_missing, number
from tallyloom.functions.numeric import count_cuts_below
from tallyloom.operators.pairwise import pairs_by_matrix_products
from tallyloom.operators.quantiles import (
    compute_column_quantiles,
    equal_frequency_fractions,
    compute_series_quantiles,
)
from tallyloom.operators.reshape import (
    ensure_row_per_column,
    unpivot_categorical,
    unpivot_numeric,
    unpivot_to_indexed_series,
    stack,
    union_all,
)
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint

HIGH_CORRELATION_THRESHOLD = 0.6
# Up to this many pairs, exploding to one row per pair in the JVM is faster than matrix multiplication.
MAX_PAIRS_AS_ROWS = 64


def compute_pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    other_columns: Sequence[str] | None = None,
    high: float = HIGH_CORRELATION_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the sample covariance and correlation per group and column pair.

    Uses all pairs within ``columns``, or their Cartesian product with ``other_columns`` if given.
    """
    pairs = list(
        combinations(sorted(columns), 2)
        if other_columns is None
        else product(columns, other_columns)
    )
    if not pairs:
        raise ValueError("A correlation table needs at least two numeric columns")
    names = sorted({name for pair in pairs for name in pair})
    positions = [(names.index(a), names.index(b)) for a, b in pairs]
    compute_stats = (
        _explode_column_pairs
        if len(pairs) <= MAX_PAIRS_AS_ROWS
        else pairs_by_matrix_products
    )
    stats_df = compute_stats(df, names, positions, by)
    name_array = constant(names, "array<string>")
    abs_correlation = F.abs("correlation")
    return stats_df.select(
        *cols(by),
        name_array[F.col("a")].alias("column_a"),
        name_array[F.col("b")].alias("column_b"),
        "n_pairs",
        "covariance",
        "correlation",
        abs_correlation.alias("abs_correlation"),
        F.coalesce(abs_correlation > high, F.lit(False)).alias("is_high"),
    )


def _explode_column_pairs(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[tuple[int, int]],
    by: Sequence[str],
) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    aggregations = {
        "n_pairs": pair_count(x, y),
        "covariance": F.covar_samp(x, y),
        "correlation": pearson(x, y),
    }
    return (
        df.select(*cols(by), F.array(*map(number, columns)).alias("row"))
        .select(
            "*",
            F.inline(
                constant(
                    [{"a": a, "b": b} for a, b in positions],
                    "array<struct<a int, b int>>",
                )
            ),
        )
        .withColumns({"x": F.expr("row[a]"), "y": F.expr("row[b]")})
        .groupBy(*cols(by), "a", "b")
        .agg(*alias_columns(aggregations))
    )


def compute_target_correlations(
    df: DataFrame, columns: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and the ``correlation`` with the target for each group and column."""
    long_df = unpivot_numeric(
        df.withColumn("_target", number(target)), columns, [*by, "_target"]
    )
    x, y = F.col("value"), F.col("_target")
    aggregations = pair_count(x, y).alias("n_pairs"), pearson(x, y).alias("correlation")
    correlations_df = long_df.groupBy(*by, "column_name").agg(*aggregations)
    return (
        correlations_df
        if by
        else ensure_row_per_column(correlations_df, columns, ["n_pairs"])
    )


def compute_correlation_ratio(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    unlabelled_in_total: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_levels`` and the correlation ratio ``eta`` for each group and categorical column.

    ``eta`` is the square root of the between-level sum of squares over the total sum of squares. Rows with a null
    level are excluded from the former; ``unlabelled_in_total`` controls whether they count toward the latter.
    """
    input_df = df.withColumn("_target", number(target))
    # Center the target first so that variance can be computed from plain sums without losing precision.
    deviation = F.col("_target") - (
        input_df.agg(mean(F.col("_target"))).first()[0] or 0.0
    )
    sums = {
        "n": F.count(deviation),
        "s": F.sum(deviation),
        "ss": F.sum(deviation * deviation),
    }
    levels_df = (
        unpivot_categorical(input_df, columns, [*by, "_target"])
        .groupBy(*by, "column_name", "level_value")
        .agg(*alias_columns(sums))
    )

    n, s, ss = cols(sums)
    is_valid = F.col("level_value").isNotNull() & (n > 0)
    in_total = F.lit(True) if unlabelled_in_total else is_valid
    grand_mean = F.sum(F.when(is_valid, s)) / F.sum(F.when(is_valid, n))
    ss_between = F.sum(F.when(is_valid, s * s / n)) - grand_mean * F.sum(
        F.when(is_valid, s)
    )
    sum_n, sum_s, sum_ss = (F.sum(F.when(in_total, stat)) for stat in (n, s, ss))
    ss_total = sum_ss - 2 * grand_mean * sum_s + sum_n * grand_mean**2
    explains_variance = (F.count_if(is_valid) > 1) & (ss_between > 1e-12 * sum_ss)
    eta = F.when(
        explains_variance,
        F.sqrt(F.least(F.try_divide(ss_between, ss_total), F.lit(1.0))),
    ).otherwise(0.0)
    ratios_df = levels_df.groupBy(*by, "column_name").agg(
        F.count_if(is_valid).alias("n_levels"), eta.alias("eta")
    )
    return (
        ratios_df
        if by
        else ensure_row_per_column(ratios_df, columns, ["n_levels", "eta"])
    )


def compute_weight_of_evidence(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the share of each class and their log ratio (``woe``) per ``feature`` and ``level_value``.

    Null is treated as a level. Only rows labeled 0 or 1 are used. ``woe`` is null if a level lacks either class.
    """
    labeled_df = df.filter(col(label).isin(0, 1)).withColumn(
        "_positive", col(label) == 1
    )
    negatives = F.count_if(~F.col("_positive"))
    positives = F.count_if("_positive")
    total_negatives, total_positives = labeled_df.agg(negatives, positives).first()
    grouped = unpivot_categorical(
        labeled_df, columns, ["_positive"], "feature"
    ).groupBy("feature", "level_value")
    shares_df = grouped.agg(
        (negatives / max(total_negatives, 1)).alias("negative_share"),
        (positives / max(total_positives, 1)).alias("positive_share"),
    )
    return shares_df.withColumn(
        "woe", F.log(F.try_divide("negative_share", "positive_share"))
    )


def information_value(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each categorical feature's information value for a 0/1 label, excluding null levels."""
    woe = F.when(F.col("level_value").isNotNull(), F.col("woe"))
    # Placeholder rows with a null level don't affect the metrics, but keep each feature if no rows are labeled.
    placeholder_df = local_table(
        df.sparkSession, zip(columns), "feature string"
    ).coalesce(1)
    grouped = union_all(
        [compute_weight_of_evidence(df, columns, label), placeholder_df]
    ).groupBy("feature")
    return grouped.agg(
        F.count("level_value").alias("n_levels"),
        F.count(woe).alias("n_levels_used"),
        sum_or_zero((F.col("negative_share") - F.col("positive_share")) * woe).alias(
            "information_value"
        ),
    )


def information_gain(
    df: DataFrame, columns: Sequence[str], target: str, bins: int = 10
) -> DataFrame:
    """Compute the mutual information, in bits, between each numeric column and the target after quantile binning.

    Columns that are never non-null in the same row as the target are omitted.
    """
    labeled_df = df.withColumn("_target", number(target)).filter(
        F.col("_target").isNotNull()
    )
    pairs_df = unpivot_to_indexed_series(labeled_df, columns, ["_target"]).toDF(
        "y", "column_no", "x"
    )
    # Bin the target separately for each column, using only the rows where both are non-null.
    series_ids = {"x": 2 * F.col("column_no"), "y": 2 * F.col("column_no") + 1}
    series_df = stack(
        pairs_df,
        [],
        [{"series": idx, "value": F.col(axis)} for axis, idx in series_ids.items()],
    )
    quantiles = compute_series_quantiles(
        series_df, equal_frequency_fractions(bins), interpolate=False
    )
    bin_edges = constant(
        [quantiles.get(idx) for idx in range(2 * len(columns))], "array<array<double>>"
    )
    bin_columns = [
        count_cuts_below(
            F.col(axis), [bin_edges[idx][k] for k in range(bins - 1)]
        ).alias(axis)
        for axis, idx in series_ids.items()
    ]
    gains_df = _compute_mutual_information(
        pairs_df.groupBy("column_no", *bin_columns).count(), "column_no"
    )
    name_array = constant(list(columns), "array<string>")
    return gains_df.select(
        name_array[F.col("column_no")].alias("column_name"), "information_gain"
    )


def adjusted_gains(
    df: DataFrame, columns: Sequence[str], target: str, classes: bool, bins: int = 10
) -> DataFrame:
    """Compute the raw and chance-adjusted ``information_gain`` about the target, in bits, for columns of any type.

    Numeric columns are quantile-binned, as is the target unless ``classes`` is true. Null is treated as a level.
    High-cardinality columns show a gain even for a random target, so ``adjusted_gain`` subtracts the exact
    expected gain over all permutations of the target (Vinh, Epps and Bailey, 2010).
    """
    labeled_df = nullify_missing(df).filter(col(target).isNotNull())
    columns_to_bin = numeric_columns(labeled_df.select(*cols(columns))) + (
        [] if classes else [target]
    )
    bin_edges = compute_column_quantiles(
        labeled_df, columns_to_bin, equal_frequency_fractions(bins), interpolate=False
    )
    binned_df = labeled_df.withColumns(
        {
            name: count_cuts_below(number(name), bin_edges.get(name, []))
            for name in columns_to_bin
        }
    )
    long_df = unpivot_categorical(binned_df, columns, [target]).toDF(
        "y", "column_name", "x"
    )
    return adjusted_gains_from_counts(
        long_df.groupBy("column_name", "x", "y").agg(F.count("*").alias("n")), columns
    )


def adjusted_gains_from_counts(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``adjusted_gains`` from row counts ``n`` per ``column_name``, level ``x`` and class ``y``."""
    # Wrap levels in an array to distinguish a null level from a grouping-set subtotal.
    counts_df = checkpoint(
        cells.select(
            "column_name", F.array("x").alias("x"), "y", F.col("n").alias("count")
        )
    )

    def count_levels_by_size(axis: str) -> DataFrame:
        marginals_df = counts_df.groupBy("column_name", axis).agg(
            F.sum("count").alias(f"{axis}_rows")
        )
        return marginals_df.groupBy("column_name", f"{axis}_rows").agg(
            F.count("*").alias(f"{axis}_levels")
        )

    # Levels of equal size have the same expected gain, and n rows yield fewer than sqrt(2 n) distinct sizes.
    n_rows = (counts_df.agg(F.sum("count")).first()[0] or 0) // max(len(columns), 1)
    expected_mi = F.arrow_udf(
        lambda x, y: _expected_mutual_information(x, y, n_rows), "double"
    )("x_rows", "y_rows")
    expected_gains = (
        count_levels_by_size("x")
        .join(count_levels_by_size("y"), "column_name")
        .withColumn("bits", expected_mi)
        .groupBy("column_name")
    )
    expected_gains = expected_gains.agg(
        F.sum(F.col("x_levels") * F.col("y_levels") * F.col("bits")).alias("bits")
    )
    gains_df = _compute_mutual_information(counts_df, "column_name").join(
        expected_gains, "column_name"
    )
    gains_df = gains_df.withColumn(
        "adjusted_gain", F.col("information_gain") - F.col("bits")
    ).drop("bits")
    return ensure_row_per_column(
        gains_df, columns, ["information_gain", "adjusted_gain"]
    )


def _expected_mutual_information(
    level_counts: pa.Array, class_counts: pa.Array, n: int
) -> pa.Array:
    """Compute the expected mutual information term for each pair of level and class counts under random permutation."""
    expected_mi = []
    for a, b in zip(level_counts.to_pylist(), class_counts.to_pylist()):
        # The joint count is hypergeometric. Beyond this radius of the mean, probabilities are negligible in float64.
        expected_count = a * b / n
        radius = 12 * (expected_count**0.5 + 2)
        k = np.arange(
            max(0, a + b - n, int(expected_count - radius)),
            min(a, b, int(expected_count + radius)) + 1,
            dtype=float,
        )
        pmf_ratios = (a - k[:-1]) * (b - k[:-1]) / (k[1:] * (n - a - b + k[1:]))
        log_weights = np.append(0.0, np.log(pmf_ratios).cumsum())
        mi_terms = k / n * np.log2(np.maximum(k, 1) / expected_count)
        expected_mi.append(
            np.average(mi_terms, weights=np.exp(log_weights - log_weights.max()))
        )
    return pa.array(expected_mi, pa.float64())


def _compute_mutual_information(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute H(x) + H(y) - H(x, y) per key from the joint, marginal and total counts."""
    grouped = counts_df.groupingSets(
        [[key, "x", "y"], [key, "x"], [key, "y"], [key]], key, "x", "y"
    )
    n = F.col("n")
    sign = F.when(F.col("x").isNull() == F.col("y").isNull(), 1).otherwise(-1)
    mutual_info = F.greatest(F.sum(sign * n * F.log2(n)) / F.max(n), F.lit(0.0))
    return (
        grouped.agg(F.sum("count").alias("n"))
        .groupBy(key)
        .agg(mutual_info.alias("information_gain"))
    )
