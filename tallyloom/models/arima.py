"""Regression with seasonal ARIMA errors, for many weekly series in parallel (Box and Jenkins, 1970).

Spark distributes the series across the cluster; each one's length is bounded by the weeks it spans. Fitting
alternates between selecting the error model by the conditional sum of squares of the regression residuals, and
refitting the regression on data prewhitened by that model. A missing week is imputed with its prediction and
contributes no error.

Every observed week is used in the fit. To keep spikes and stock-outs from dominating it, the error model is fitted
to the output of ``soft_clip_residuals``, which shrinks outliers and leaves other residuals unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.missing import number
from tallyloom.operators.partitioning import spread
from tallyloom.operators.series import SeriesSpec

_N_CANDIDATES = 64
# Search radius per iteration around the best partial autocorrelations so far. Candidates are clipped to the maximum.
_SEARCH_RADII = (1.0, 0.3, 0.1)
_MAX_PARTIAL_AUTOCORRELATION = 0.98
_ROBUST_ITERATIONS = 20


@dataclass(frozen=True)
class SeasonalArima:
    """Seasonal ARIMA specification: the (AR, differencing, MA) orders and preprocessing settings."""

    order: Sequence[int] = (1, 0, 0)
    seasonal_order: Sequence[int] = (0, 0, 0, 52)
    """The seasonal AR, differencing and MA orders, followed by the seasonal period in weeks."""
    logged: bool = True
    """Regress ``asinh(target / unit)`` on the signed ``log1p`` of each regressor.

    Well above ``unit`` this approximates the log of the target plus a constant, but it is also defined at zero and below.
    """
    unit_share: float = 0.1
    """A series' ``unit`` as a fraction of its mean absolute target."""
    ridge: float = 1.0
    """L2 penalty on the coefficients of the standardised regressors."""
    least_spread: float = 0.02
    """Minimum standard deviation for scaling a log-transformed regressor; avoids huge slopes on near-constant ones."""
    usual_median_errors: float = 3.0
    """A series' soft-clipping threshold, ``usual_error``, as a multiple of its median absolute residual."""

    @property
    def terms(self) -> dict[str, int]:
        (ar, _, ma), (seasonal_ar, _, seasonal_ma, _) = self.order, self.seasonal_order
        return {
            "ar": ar,
            "ma": ma,
            "seasonal_ar": seasonal_ar,
            "seasonal_ma": seasonal_ma,
        }

    def factors(self, pacf: np.ndarray) -> dict[str, np.ndarray]:
        """Return the coefficients ``c`` of each factor ``1 - c1 B - c2 B^2 ...``, indexed by lag and candidate.

        They are built from partial autocorrelations, which keeps every candidate stationary and invertible.
        """
        factors = {}
        for name, factor_pacf in zip(
            self.terms, np.split(pacf, np.cumsum(list(self.terms.values())))
        ):
            factors[name] = factor_pacf[:0]
            for lag_pacf in factor_pacf:
                factors[name] = np.vstack(
                    [factors[name] - lag_pacf * factors[name][::-1], lag_pacf]
                )
        return factors

    def predict(
        self, pacf: np.ndarray, values: np.ndarray, observed: np.ndarray
    ) -> np.ndarray:
        """Predict each week from the observed weeks before it. Each column is a candidate or a series."""
        factors = self.factors(pacf)
        ones = np.ones((1, pacf.shape[1]))
        period = self.seasonal_order[3]
        ar, ma = (
            _times(_times(ones, factors[kind], 1), factors[f"seasonal_{kind}"], period)
            for kind in ("ar", "ma")
        )
        for lag in [1] * self.order[1] + [period] * self.seasonal_order[1]:
            ar = _times(ar, ones, lag)
        ar_lags, ma_lags = (
            np.flatnonzero(polynomial.any(axis=1))[1:] for polynomial in (ar, ma)
        )
        ar, ma, padding = ar[ar_lags], ma[ma_lags], max(len(ar), len(ma))
        predicted = np.zeros(
            (len(values) + padding, max(pacf.shape[1], values.shape[1]))
        )
        for week, is_observed in enumerate(observed.tolist()):
            value = values[week] if is_observed else predicted[week]
            predicted[week + ar_lags] -= ar * value
            predicted[week + ma_lags] += ma * (value - predicted[week])
        return predicted[: len(values)]


def forecast_from_drivers(
    weeks: DataFrame,
    series: SeriesSpec,
    target: str,
    drivers: Sequence[str],
    model: SeasonalArima,
    n_holdout: int,
    min_observations: int,
) -> DataFrame:
    """Fit each series without its last ``n_holdout`` observations, and forecast those from their drivers alone.

    Returns one row per series with at least ``min_observations`` finite targets. Columns are ``baseline`` (the mean
    training target), the ``coefficients`` map, ``unit`` and ``usual_error`` (which together determine the forecasts),
    and ``forecasts``, an array of time, ``actual`` and ``forecast`` structs. Drivers that have missing values or are
    constant in the training period are excluded.
    """
    keys, time, drivers = list(series.keys), series.time, list(drivers)

    def forecast_series(table: pa.Table) -> pa.Table:
        table = table.sort_by(time)
        days = table[time].cast(pa.int32()).to_numpy()
        actual = table[target].to_numpy()
        regressors = {name: table[name].to_numpy() for name in drivers}
        fit = _fit_and_forecast(
            model, (days - days[0] + 3) // 7, actual[:-n_holdout], regressors
        )
        forecast_arrays = [
            table[time].combine_chunks()[-n_holdout:],
            actual[-n_holdout:],
            fit.forecasts,
        ]
        results = {
            "baseline": [actual[:-n_holdout].mean()],
            "coefficients": pa.array(
                [list(fit.coefficients.items())], pa.map_(pa.string(), pa.float64())
            ),
            "unit": [fit.unit],
            "usual_error": [fit.usual_error],
            "forecasts": pa.ListArray.from_arrays(
                [0, n_holdout],
                pa.StructArray.from_arrays(
                    forecast_arrays, [time, "actual", "forecast"]
                ),
            ),
        }
        return pa.table({key: table[key][:1] for key in keys} | results)

    df = weeks.select(
        *cols([*keys, time]), *[number(name).alias(name) for name in (target, *drivers)]
    )
    has_enough_rows = F.count("*").over(series.whole) >= max(
        min_observations, n_holdout + 1
    )
    df = (
        spread(df.filter(col(target).isNotNull()), keys)
        .withColumn("_fits", has_enough_rows)
        .filter("_fits")
    )
    schema = (
        f"{df.select(*cols(keys)).schema.toDDL()}, baseline double, coefficients map<string, double>, "
        f"unit double, usual_error double, forecasts array<struct<`{time}`: date, actual: double, forecast: double>>"
    )
    return df.groupBy(*cols(keys)).applyInArrow(forecast_series, schema)


def _times(
    polynomial: np.ndarray, coefficients: np.ndarray, spacing: int
) -> np.ndarray:
    """Multiply a polynomial in the lag operator B by ``1 - c1 B^spacing - c2 B^(2 spacing) ...``."""
    product = np.pad(polynomial, ((0, len(coefficients) * spacing), (0, 0)))
    for power, coefficient in enumerate(coefficients, start=1):
        product[power * spacing :][: len(polynomial)] -= coefficient * polynomial
    return product


def soft_clip_residuals(residuals: np.ndarray, threshold: float) -> np.ndarray:
    """Shrink residuals whose magnitude exceeds ``threshold`` to below twice that value, preserving their order."""
    magnitude = np.maximum(np.abs(residuals), threshold)
    return residuals.clip(-threshold, threshold) * (2 - threshold / magnitude)


class _ArimaFit(NamedTuple):
    forecasts: np.ndarray
    coefficients: dict[str, float]
    unit: float
    usual_error: float


def _fit_and_forecast(
    model: SeasonalArima,
    weeks: np.ndarray,
    y_train: np.ndarray,
    regressors: dict[str, np.ndarray],
) -> _ArimaFit:
    """Fit the model to ``y_train`` and forecast the remaining ``weeks``."""
    train_weeks = weeks[: len(y_train)]
    forecast_weeks = weeks[len(y_train) :]
    unit = (
        float(model.unit_share * np.abs(y_train).mean() or 1) if model.logged else 1.0
    )
    y = np.zeros(weeks[-1] + 1)
    observed = np.zeros(weeks[-1] + 1, bool)
    y[train_weeks], observed[train_weeks] = (
        np.arcsinh(y_train / unit) if model.logged else y_train
    ), True

    regressors = {
        name: np.sign(x) * np.log1p(np.abs(x)) if model.logged else x
        for name, x in regressors.items()
    }
    regressors = {
        name: x for name, x in regressors.items() if np.ptp(x[: len(y_train)]) > 0
    }
    unscaled = np.reshape(list(regressors.values()), (len(regressors), len(weeks))).T
    means = unscaled[: len(y_train)].mean(axis=0)
    stds = np.maximum(
        unscaled[: len(y_train)].std(axis=0), model.least_spread * model.logged
    )
    design = np.ones((len(y), 1 + len(regressors)))
    design[weeks, 1:] = np.nan_to_num((unscaled - means) / stds)
    penalty = np.diag([1e-9] + [model.ridge + 1e-9] * len(regressors))

    def fit_ridge(xy: np.ndarray) -> np.ndarray:
        x = xy[observed, :-1]
        return np.linalg.solve(x.T @ x + penalty, x.T @ xy[observed, -1])

    def clip_residuals(betas: np.ndarray) -> tuple[np.ndarray, float]:
        residuals = y - design @ betas
        threshold = float(
            model.usual_median_errors * np.median(np.abs(residuals[observed])) or 1
        )
        return soft_clip_residuals(residuals, threshold)[:, None], threshold

    def append_clipped_target(betas: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [design, (design @ betas)[:, None] + clip_residuals(betas)[0]]
        )

    betas = fit_ridge(np.column_stack([design, y]))
    for _ in range(_ROBUST_ITERATIONS):
        betas = fit_ridge(append_clipped_target(betas))
    best_pacf = np.zeros((sum(model.terms.values()), 1))
    rng = np.random.default_rng(0)
    for radius in _SEARCH_RADII:
        candidates = np.hstack(
            [
                best_pacf,
                best_pacf
                + rng.uniform(-radius, radius, (len(best_pacf), _N_CANDIDATES)),
            ]
        )
        candidates = candidates.clip(
            -_MAX_PARTIAL_AUTOCORRELATION, _MAX_PARTIAL_AUTOCORRELATION
        )
        errors = clip_residuals(betas)[0]
        augmented = append_clipped_target(betas)
        best_pacf = candidates[
            :,
            [
                ((errors - model.predict(candidates, errors, observed))[observed] ** 2)
                .sum(axis=0)
                .argmin()
            ],
        ]
        betas = fit_ridge(augmented - model.predict(best_pacf, augmented, observed))

    errors, clip_threshold = clip_residuals(betas)
    forecasts = (design @ betas + model.predict(best_pacf, errors, observed)[:, 0])[
        forecast_weeks
    ]
    slopes = betas[1:] / stds
    coefficients = {
        "intercept": betas[0] - slopes @ means,
        **dict(zip(regressors, slopes)),
    }
    for name, factor in model.factors(best_pacf).items():
        coefficients |= {
            f"{name}_{lag}": value for lag, value in enumerate(factor[:, 0], start=1)
        }
    return _ArimaFit(
        unit * np.sinh(forecasts) if model.logged else forecasts,
        coefficients,
        unit,
        clip_threshold,
    )
