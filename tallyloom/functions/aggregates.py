"""Aggregate expressions that handle constant columns exactly.

Merging partial aggregates introduces floating-point error into the variance, so constant columns are
detected by comparing the minimum with the maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import clamp


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Return the mean of the non-null values, with no rounding error for a constant column."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return F.stddev_samp(value) * has_multiple_values(value).cast("double")


def sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean; exactly 0 for a constant column."""
    return F.var_pop(value) * F.count(value) * has_multiple_values(value).cast("double")


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    correlation = F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    )
    return F.when(
        has_multiple_values(paired_x) & has_multiple_values(paired_y),
        clamp(correlation, -1.0, 1.0),
    )


def sum_or_zero(value: Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
