"""Seasonal-trend decomposition of many daily series using loess (STL; Cleveland et al., 1990).

Spark aggregates the rows by day and distributes the series across the cluster. Each one's date range bounds its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols, quote
from tallyloom.operators.series import SeriesSpec, apply_per_series

_INNER_ITERATIONS = 2
# Keep robustness weights positive so that every local fit is defined.
_MIN_WEIGHT = 1e-6


@dataclass(frozen=True)
class SeasonalLoess:
    """STL decomposition with a given seasonal period and smoothing parameters."""

    season_length: int = 7
    season_span: int = 11
    """Seasonal smoothing window, in periods. Smaller values let the seasonal pattern change faster."""
    trend_span: int = 3
    """Window of the local linear trend fit, in periods."""
    robust_turns: int = 0
    """Number of robustness iterations, which downweight outliers so that they end up in the remainder."""

    def __post_init__(self) -> None:
        if min(self.season_length, self.season_span, self.trend_span) < 2:
            raise ValueError(
                f"A season and both spans must be at least 2, unlike in {self}"
            )

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and seasonal components of evenly spaced values covering at least two periods."""
        days = np.arange(len(values))
        trend = np.zeros(len(values))
        weights = np.ones(len(values))
        for _ in range(self.robust_turns + 1):
            for _ in range(_INNER_ITERATIONS):
                seasonal = self._seasonal(values - trend, weights)
                trend = loess(
                    values - seasonal,
                    weights,
                    self.trend_span * self.season_length,
                    days,
                )
            weights = _robust_weights(values - trend - seasonal)
        return trend, seasonal

    def _seasonal(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Smooth each cycle-subseries, extending it one period past both ends, then subtract the low-pass component."""
        period = self.season_length
        cycles = np.empty(len(values) + 2 * period)
        for day in range(period):
            subseries = values[day::period]
            subseries_weights = weights[day::period]
            cycles[day::period] = loess(
                subseries,
                subseries_weights,
                self.season_span,
                np.arange(-1, len(subseries) + 1),
                sloped=False,
            )
        low_pass = cycles
        for width in (period, period, 3):
            low_pass = np.convolve(low_pass, np.full(width, 1 / width), "valid")
        return cycles[period:-period] - loess(
            low_pass, np.ones(len(low_pass)), period, np.arange(len(low_pass))
        )


def decompose(
    daily_df: DataFrame, series: SeriesSpec, model: SeasonalLoess
) -> DataFrame:
    """Decompose each series in the output of ``interpolate_missing_days``.

    Returns ``observed``, ``is_filled``, ``trend``, ``seasonal`` and ``remainder`` for each day.
    """
    time_col = series.time

    def decompose_series(table: pa.Table) -> dict:
        observed = table["value"].to_numpy()
        if len(observed) < 2 * model.season_length:
            raise ValueError(
                f"A series of {len(observed)} days doesn't cover two seasons of {model.season_length}"
            )
        trend, seasonal = model.split(observed)
        input_columns = {
            time_col: table[time_col],
            "observed": observed,
            "is_filled": table["is_filled"],
        }
        return input_columns | {
            "trend": trend,
            "seasonal": seasonal,
            "remainder": observed - trend - seasonal,
        }

    schema = f"{quote(time_col)} date, observed double, is_filled boolean, trend double, seasonal double, remainder double"
    return apply_per_series(daily_df, series, decompose_series, schema)


def compute_component_strengths(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return each series' trend and seasonal strength relative to its remainder, from 0 to 1 (Wang et al., 2006)."""
    remainder = F.col("remainder")
    strengths = [
        F.greatest(
            1 - F.try_divide(F.var_pop(remainder), F.var_pop(remainder + F.col(name))),
            F.lit(0.0),
        )
        for name in ("trend", "seasonal")
    ]
    return (
        df.groupBy(*cols(series.keys))
        .agg(*strengths)
        .toDF(*series.keys, "trend_strength", "season_strength")
    )


def loess(
    values: np.ndarray,
    weights: np.ndarray,
    span: int,
    positions: np.ndarray,
    sloped: bool = True,
) -> np.ndarray:
    """Evaluate a tricube-weighted linear or constant fit of the nearest ``span`` values at each position."""
    span |= 1
    width = min(span, len(values))
    window_indices = (positions - span // 2).clip(0, len(values) - width)[
        :, None
    ] + np.arange(width)
    offsets = window_indices - positions[:, None]
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + 1 + (span - width) / 2
    kernel = (1 - np.abs(offsets / bandwidth) ** 3) ** 3 * weights[window_indices]
    kernel /= kernel.sum(axis=1, keepdims=True)
    if sloped:
        centre = (kernel * offsets).sum(axis=1, keepdims=True)
        kernel *= 1 - centre * (offsets - centre) / (
            kernel * (offsets - centre) ** 2
        ).sum(axis=1, keepdims=True)
    return (kernel * values[window_indices]).sum(axis=1)


def _robust_weights(remainder: np.ndarray) -> np.ndarray:
    """Return Tukey biweights with a cutoff of six times the median absolute remainder."""
    cutoff = 6 * np.median(np.abs(remainder)) or np.inf
    return np.maximum(
        (1 - np.minimum(np.abs(remainder) / cutoff, 1) ** 2) ** 2, _MIN_WEIGHT
    )
