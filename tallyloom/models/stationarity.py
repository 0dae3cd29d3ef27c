"""Level shift (changepoint) detection and unit root tests for many daily series.

Both take the output of ``interpolate_missing_days``, where series length is bounded by the date range.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.operators.series import SeriesSpec, apply_per_series

# Asymptotic 5% critical value of the Dickey-Fuller statistic with an intercept.
ADF_CRITICAL_VALUE = -2.86

# Differences below this fraction of a series' values, or of its total cost, are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11


def detect_level_shifts(
    days: DataFrame,
    series: SeriesSpec,
    season_length: int = 7,
    min_days: int = 7,
    penalty: float = 2.0,
) -> DataFrame:
    """Split each series into constant-level segments: ``segment_no``, ``first_date``, ``last_date`` and ``mean_level``.

    Values are seasonally adjusted by centring each day of the season on the series mean. Changepoints then exactly
    minimise the within-segment sum of squares plus, per changepoint, ``penalty * ln(n)`` times the variance of the
    ``n`` values. Segments span at least ``min_days``. Ties are broken by fewer changepoints, then by earlier ones.
    """
    time_col, keys = series.time, cols(series.keys)
    season_window = Window.partitionBy(
        *keys, F.pmod(F.unix_date(col(time_col)), F.lit(season_length))
    )
    adjusted = (
        F.col("value")
        - F.avg("value").over(season_window)
        + F.avg("value").over(Window.partitionBy(*keys))
    )

    def segment_series(table: pa.Table) -> dict:
        values = table["adjusted"].to_numpy()
        tolerance = _ROUNDING_TOLERANCE * np.abs(table["value"].to_numpy()).max()
        split_penalty = penalty * math.log(len(values)) * values.var()
        bounds = np.array(
            find_segment_boundaries(values, min_days, split_penalty)
            if np.ptp(values) > tolerance
            else [0, len(values)]
        )
        return {
            "segment_no": np.arange(1, len(bounds), dtype=np.int32),
            "first_date": table[time_col].take(bounds[:-1]),
            "last_date": table[time_col].take(bounds[1:] - 1),
            "mean_level": [values[start:end].mean() for start, end in pairwise(bounds)],
        }

    schema = "segment_no int, first_date date, last_date date, mean_level double"
    return apply_per_series(
        days.withColumn("adjusted", adjusted), series, segment_series, schema
    )


def find_segment_boundaries(
    values: np.ndarray, min_length: int, split_penalty: float
) -> list[int]:
    """Return the start indices of the optimal segments, followed by ``len(values)``.

    Uses backward dynamic programming over suffixes with PELT pruning (Killick, Fearnhead and Eckley, 2012). A
    dominated endpoint is pruned only once the endpoint that dominates it is at least ``min_length`` from the start.
    """
    n, centred = len(values), values - values.mean()
    prefix_sums = np.append(0.0, centred.cumsum())
    tolerance = _ROUNDING_TOLERANCE * (centred @ centred)
    costs = np.zeros(n + 1)
    n_segments = np.zeros(n + 1, int)
    next_bound = np.full(n + 1, n)
    ends = np.array([n])
    dominated_by = np.full(n + 1, -1)
    for start in range(n - min_length, -1, -1):
        if start + 2 * min_length <= n:
            ends = np.append(
                start + min_length, ends[dominated_by[ends] < start + min_length]
            )
        total_costs = costs[ends] - (prefix_sums[ends] - prefix_sums[start]) ** 2 / (
            ends - start
        )
        best_ends = ends[total_costs <= total_costs.min() + tolerance]
        next_bound[start] = best_ends[n_segments[best_ends].argmin()]
        costs[start], n_segments[start] = (
            total_costs.min() + split_penalty,
            n_segments[next_bound[start]] + 1,
        )
        dominated_by[
            ends[(total_costs > costs[start] + tolerance) & (dominated_by[ends] < 0)]
        ] = start
    bounds = [0]
    while bounds[-1] < n:
        bounds.append(int(next_bound[bounds[-1]]))
    return bounds


def run_unit_root_tests(
    days: DataFrame, series: SeriesSpec, lags: int = 7
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, returning ``adf_statistic`` and ``is_stationary``.

    First differences are regressed on an intercept, the lagged level and ``lags`` lagged differences; the statistic
    is the t-statistic of the lagged level. Both columns are null if the regressors are collinear or the fit is exact.
    """

    def run_adf_test(table: pa.Table) -> dict:
        return {
            "adf_statistic": pa.array(
                [compute_adf_statistic(table["value"].to_numpy(), lags)], pa.float64()
            )
        }

    adf_df = apply_per_series(days, series, run_adf_test, "adf_statistic double")
    return adf_df.withColumn(
        "is_stationary", F.col("adf_statistic") < ADF_CRITICAL_VALUE
    )


def compute_adf_statistic(values: np.ndarray, lags: int) -> float | None:
    """Compute the ADF statistic for one series, or return None if it is undefined. See ``run_unit_root_tests``."""
    if (dof := len(values) - 2 * lags - 3) < 1:
        return None
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)
    matrix = np.column_stack([diffs[:, :-1], values[lags:-1], diffs[:, -1]])
    # R's diagonal gives each column's residual norm given the earlier columns; its last two rows give the t-statistic.
    r_factor = np.linalg.qr(matrix - matrix.mean(axis=0), mode="r")
    if np.abs(r_factor.diagonal()).min() <= _ROUNDING_TOLERANCE * np.linalg.norm(
        values
    ):
        return None
    return float(
        np.sign(r_factor[-2, -2])
        * r_factor[-2, -1]
        / abs(r_factor[-1, -1])
        * math.sqrt(dof)
    )
