"""Exponential smoothing of many daily series in parallel (Hyndman and Athanasopoulos, 2021).

Spark aggregates the raw rows to one value per series and day, then partitions by series key. Series length is
bounded by the date range, and the recursion within each series is vectorised over the parameter grid.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.choices import require_choice
from tallyloom.functions.columns import col, cols
from tallyloom.operators.partitioning import spread
from tallyloom.operators.series import SeriesSpec

SMOOTHING_PARAMS = ("alpha", "beta", "gamma", "damping")
COMPONENT_TYPES = ("none", "additive", "multiplicative")

# Cap on log growth, so forecasts stay finite when a multiplicative trend diverges.
_MAX_LOG_GROWTH = 50


@dataclass(frozen=True)
class SmoothingMethod:
    """Parameter grid for level (alpha), trend (beta) and seasonal (gamma) smoothing, and for trend damping."""

    alphas: Sequence[float]
    betas: Sequence[float] = (0.0,)
    gammas: Sequence[float] = (0.0,)
    dampings: Sequence[float] = (0.0,)
    season_days: int = 1
    warm_up: int = 1
    """Number of leading observations averaged to initialise the level."""
    steps_ahead: int = 1
    """Parameters are selected by squared forecast error up to this many observations ahead."""
    growing: bool = False
    """Whether the trend is multiplicative: a growth rate instead of an amount per day."""
    scaling: bool = False
    """Whether the seasonality is multiplicative."""

    def suits(self, values: np.ndarray) -> bool:
        """Check that there are two full seasons of values if seasonal, and that all are positive if multiplicative."""
        has_enough_values = self.season_days == 1 or len(values) >= 2 * self.season_days
        return has_enough_values and (
            values.min() > 0 or not (self.growing or self.scaling)
        )


SmoothingMethods = Mapping[str, SmoothingMethod]

SIMPLE_EXPONENTIAL = SmoothingMethod(
    alphas=[percent / 100 for percent in range(1, 101)]
)
_TREND_PARAM_GRID = {
    "alphas": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "betas": (0.01, 0.05, 0.2),
    "dampings": (0.8, 0.98),
}
HOLT = SmoothingMethod(**_TREND_PARAM_GRID, warm_up=7, steps_ahead=7)
HOLT_WINTERS = SmoothingMethod(
    **_TREND_PARAM_GRID,
    gammas=(0.01, 0.05, 0.2),
    season_days=7,
    warm_up=7,
    steps_ahead=7,
)


def candidates(
    trend_types: Sequence[str],
    season_types: Sequence[str],
    season_lengths: Sequence[int],
) -> SmoothingMethods:
    """Build a method per combination, keyed by ``<trend type> <season type> <season length>`` (0 if non-seasonal)."""
    methods = {}
    for trend, season, length in product(trend_types, season_types, season_lengths):
        require_choice("trend type", trend, COMPONENT_TYPES)
        require_choice("season type", season, COMPONENT_TYPES)
        params = (
            {"alphas": _TREND_PARAM_GRID["alphas"]}
            if trend == "none"
            else dict(_TREND_PARAM_GRID)
        )
        if season != "none":
            params |= {"gammas": HOLT_WINTERS.gammas, "season_days": length}
        multiplicative_flags = {
            "growing": trend == "multiplicative",
            "scaling": season == "multiplicative",
        }
        name = f"{trend} {season} {params.get('season_days', 0)}"
        methods[name] = SmoothingMethod(
            **params, **multiplicative_flags, warm_up=7, steps_ahead=7
        )
    return methods


def forecast_holdout(
    daily_df: DataFrame,
    series: SeriesSpec,
    methods: SmoothingMethods,
    n_holdout: int,
    min_values: int,
    days_ahead: int = 0,
) -> DataFrame:
    """Fit each method to each resampled series, holding out and forecasting the last ``n_holdout`` values.

    Returns one row per series, applicable ``method`` and holdout day, with ``actual``, ``forecast`` and the selected
    parameters. ``is_best`` flags each series' method with the lowest squared error (the first on ties). That method is
    refitted on the full series to forecast ``days_ahead`` more days, for which ``actual`` is null. Series with fewer
    than ``min_values`` values are too short to fit and are dropped.
    """
    keys = list(series.keys)
    has_enough_values = F.count("*").over(series.whole) >= max(
        min_values, n_holdout + 1
    )
    df = spread(daily_df, keys).withColumn("_fits", has_enough_values).where("_fits")
    df = df.select(
        *cols(keys),
        F.unix_date(col(series.time)).alias("day"),
        F.col("value").alias("actual"),
    )
    numeric_ddl = ", ".join(
        f"{name} double" for name in ("forecast", *SMOOTHING_PARAMS)
    )
    schema = StructType.fromDDL(
        f"{df.schema.toDDL()}, method string, is_best boolean, {numeric_ddl}"
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def forecast_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        key = table.select(keys)[:1].to_pylist()[0]
        days = table["day"].to_numpy()
        values = table["actual"].to_numpy()
        results = _compare_methods(methods, days, values, n_holdout, days_ahead)
        return pa.Table.from_pylist([key | result for result in results], arrow_schema)

    date_col = F.date_from_unix_date("day").alias(series.time)
    forecast_df = df.groupBy(*keys).applyInArrow(forecast_series, schema)
    return forecast_df.select(
        *cols(keys),
        "method",
        date_col,
        "actual",
        "forecast",
        "is_best",
        *SMOOTHING_PARAMS,
    )


def _compare_methods(
    methods: SmoothingMethods,
    days: np.ndarray,
    values: np.ndarray,
    n_holdout: int,
    days_ahead: int,
) -> Iterator[dict]:
    (train_days, test_days), (train_values, test_values) = np.split(
        days, [-n_holdout]
    ), np.split(values, [-n_holdout])
    fits = {
        name: _fit_and_forecast(method, train_days, train_values, test_days)
        for name, method in methods.items()
        if method.suits(train_values)
    }
    best_name = min(
        fits, key=lambda name: ((fits[name][1] - test_values) ** 2).sum(), default=None
    )
    results = [(name, test_days, test_values, *fit) for name, fit in fits.items()]
    if best_name and days_ahead:
        future_days = days[-1] + 1 + np.arange(days_ahead)
        results.append(
            (
                best_name,
                future_days,
                [None] * days_ahead,
                *_fit_and_forecast(methods[best_name], days, values, future_days),
            )
        )
    for name, forecast_days, actuals, params, forecasts in results:
        metadata = {
            "method": name,
            "is_best": name == best_name,
            **dict(zip(SMOOTHING_PARAMS, params)),
        }
        for day, actual, forecast in zip(forecast_days.tolist(), actuals, forecasts):
            yield metadata | {"day": day, "actual": actual, "forecast": forecast}


def _fit_and_forecast(
    method: SmoothingMethod,
    days: np.ndarray,
    values: np.ndarray,
    forecast_days: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best parameters (the first on ties) and their forecasts. The trend extrapolates over missing days."""
    grid = np.array(
        list(product(method.alphas, method.betas, method.gammas, method.dampings))
    )
    alpha, beta, gamma, damping = grid.T
    apply_season, remove_season = (
        (np.multiply, np.divide) if method.scaling else (np.add, np.subtract)
    )
    phases = days % method.season_days
    initial_season = np.zeros(method.season_days)
    if method.season_days > 1:
        phase_counts = np.maximum(np.bincount(phases, minlength=method.season_days), 1)
        initial_season = (
            np.bincount(phases, values - values.mean(), method.season_days)
            / phase_counts
        )
    if method.scaling:
        initial_season = 1 + initial_season / values.mean()
    # Multiplicative components need a positive level, but an additive trend or season could push it to 0 or below.
    min_level = values.min() / 100 if method.growing or method.scaling else -np.inf
    level = np.full(
        len(grid),
        max(
            remove_season(values, initial_season[phases])[: method.warm_up].mean(),
            min_level,
        ),
    )
    trend, losses = np.zeros((2, len(grid)))
    season = np.tile(initial_season[:, None], len(grid))

    @lru_cache(maxsize=256)
    def sum_damping_factors(*horizons: int) -> np.ndarray:
        """Return the cumulative damped-trend multiplier for each horizon, given in days."""
        return damping * (1 - damping ** np.array(horizons)[:, None]) / (1 - damping)

    def forecast_levels(origin_day: int, target_days: np.ndarray) -> np.ndarray:
        change = sum_damping_factors(*(target_days - origin_day).tolist()) * trend
        return (
            level * np.exp(np.minimum(change, _MAX_LOG_GROWTH))
            if method.growing
            else level + change
        )

    for t, gap in enumerate(np.diff(days).tolist(), start=1):
        window = slice(t, t + method.steps_ahead)
        levels = forecast_levels(days[t - 1], days[window])
        errors = values[window, None] - apply_season(levels, season[phases[window]])
        losses += (errors * errors).sum(axis=0)
        pred_level = np.maximum(levels[0], min_level)
        seasonal_effect = season[phases[t]]
        level = np.maximum(
            pred_level
            + alpha * (remove_season(values[t], seasonal_effect) - pred_level),
            min_level,
        )
        trend = damping**gap * trend + beta * (
            np.log(level / pred_level) if method.growing else level - pred_level
        )
        seasonal_effect += gamma * (
            remove_season(values[t], pred_level) - seasonal_effect
        )
    best_idx = losses.argmin()
    return (
        grid[best_idx],
        apply_season(
            forecast_levels(days[-1], forecast_days),
            season[forecast_days % method.season_days],
        )[:, best_idx],
    )
