"""Per-column outlier detection. Bounds are fitted on finite values only."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import mean, sample_std
from tallyloom.functions.missing import number
from tallyloom.operators.joins import with_group_aggregates
from tallyloom.operators.quantiles import compute_column_quantiles
from tallyloom.operators.reshape import stack

Bounds = dict[str, tuple[float, float]]

ZSCORE_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5


def sigma_bounds(
    df: DataFrame, columns: Sequence[str], sigmas: float = ZSCORE_THRESHOLD
) -> Bounds:
    """Return the mean +/- ``sigmas`` sample standard deviations for each column with at least two values."""
    moments = [
        F.array(mean(number(name)), sample_std(number(name))) for name in columns
    ]
    stats = zip(columns, df.agg(*moments).first()) if columns else ()
    return {
        name: (m - sigmas * std, m + sigmas * std)
        for name, (m, std) in stats
        if std is not None
    }


def percentile_bounds(
    df: DataFrame, columns: Sequence[str], low: float = 0.01, high: float = 0.99
) -> Bounds:
    """Return the exact, linearly interpolated ``low`` and ``high`` quantiles of each column with at least one value."""
    fractions = [Fraction(str(low)), Fraction(str(high))]
    quantiles = compute_column_quantiles(df, columns, fractions)
    return {name: (lower, upper) for name, (lower, upper) in quantiles.items()}


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], fence: float = IQR_MULTIPLIER
) -> Bounds:
    """Return Tukey's fences for each column: ``Q1 - fence * IQR`` and ``Q3 + fence * IQR``."""
    quartiles = percentile_bounds(df, columns, 0.25, 0.75)
    return {
        name: (q1 - fence * (q3 - q1), q3 + fence * (q3 - q1))
        for name, (q1, q3) in quartiles.items()
    }


def find_zscore_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str],
    by: Sequence[str] = (),
    sigmas: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Find values more than ``sigmas`` standard deviations from their group's mean.

    Returns one row per outlier, with the source row's ``keep_cols`` plus ``column_name``, ``observed`` and ``z``.
    """
    moments, scores = {}, []
    for i, name in enumerate(columns):
        value = number(name)
        moments |= {f"_mean_{i}": F.avg(value), f"_std_{i}": sample_std(value)}
        z = F.try_divide(value - F.col(f"_mean_{i}"), f"_std_{i}")
        scores.append({"column_name": name, "observed": value, "z": z})
    return stack(with_group_aggregates(df, by, moments), keep_cols, scores).filter(
        F.abs("z") > sigmas
    )
