"""Tests for smoothing model selection and regression with seasonal ARIMA errors."""

from datetime import timedelta

import numpy as np
import pytest

from tallyloom.models.arima import (
    SeasonalArima,
    forecast_from_drivers,
    soft_clip_residuals,
)
from tallyloom.models.smoothing import COMPONENT_TYPES, candidates, forecast_holdout
from tallyloom.plans.marketing.forecast import market_driver_forecast
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.plans.ratings.series import forecast_model_selection
from tallyloom.project import Config, Project
from tests.support import to_pandas, get_sample_dir, run_reference_sql
from tests.test_series import MONDAY, SCHEMA, SERIES, make_daily_rows


def test_model_selection_detects_components_and_skips_inapplicable_methods(table):
    series = {
        "compounding": [5 * 1.03**i * (2 if i % 7 == 5 else 1) for i in range(120)],
        "monthly": [-1.0 if i % 30 == 4 else 3.0 for i in range(130)],
        "short": [1.0 + i % 2 for i in range(40)],
    }
    df = table(
        [row for key, values in series.items() for row in make_daily_rows(key, values)],
        SCHEMA,
    )
    methods = candidates(COMPONENT_TYPES, COMPONENT_TYPES, [7, 30])
    result = to_pandas(
        forecast_holdout(df, SERIES, methods, 14, 28, days_ahead=30),
        "key",
        "method",
        "day",
    )
    method_counts = result.reset_index().groupby("key")["method"].nunique().to_dict()
    assert (
        method_counts == {"compounding": 15, "monthly": 6, "short": 9}
        and np.isfinite(result["forecast"]).all()
    )
    best = result[result["is_best"]].reset_index("method")
    assert set(best.loc["compounding", "method"]) == {"multiplicative multiplicative 7"}
    future_forecasts = best.loc["monthly"].query("actual != actual")["forecast"]
    np.testing.assert_allclose(
        future_forecasts, [-1 if i % 30 == 4 else 3 for i in range(130, 160)], atol=1e-9
    )

    flat, weekly = (
        result.loc[("compounding", name), "forecast"]
        for name in ("none none 0", "none multiplicative 7")
    )
    assert flat.nunique() == 1 and list(weekly[:7]) == list(weekly[7:])


def test_selected_rating_forecasts_outperform_channel_mean_baseline(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    result = to_pandas(forecast_model_selection(spark, config)).eval(
        "miss = abs(forecast - actual)"
    )
    daily_ratings = to_pandas(
        run_reference_sql(config.data_dir, "channel_days"), "channel", "air_date"
    )["mean_tvr"]
    channels = [
        series for _, series in daily_ratings.groupby("channel") if len(series) >= 28
    ]
    baseline_mae = np.mean(
        [
            (series.iloc[-14:] - series.iloc[:-14].mean()).abs().mean()
            for series in channels
        ]
    )
    assert (
        result["is_best"].sum() == 14 * len(channels)
        and result.query("is_best")["miss"].mean() < 0.8 * baseline_mae
    )

    report = Project(spark, config).report("forecast_selection")
    keys = list(result.columns[:4])
    fits = to_pandas(report["fits"], *keys)
    np.testing.assert_allclose(fits["mae"], result.groupby(keys)["miss"].mean())
    assert list(to_pandas(report["choices"], *keys).index) == list(
        fits["rmse"].groupby("channel").idxmin()
    )
    first_forecast_dates = (
        to_pandas(report["ahead"]).groupby("channel")["air_date"].min()
    )
    assert list(first_forecast_dates) == [
        series.index[-1][1] + timedelta(1) for series in channels
    ]


def test_predictions_satisfy_difference_equation():
    values = np.random.default_rng(0).normal(size=40)
    model = SeasonalArima((1, 1, 1), (0, 1, 0, 4))
    shocks = (
        values
        - model.predict(np.array([[0.5], [0.3]]), values[:, None], np.ones(40, bool))[
            :, 0
        ]
    )
    ar_polynomial = np.convolve(np.convolve([1, -0.5], [1, -1]), [1, 0, 0, 0, -1])
    np.testing.assert_allclose(
        np.convolve(values, ar_polynomial)[:40], np.convolve(shocks, [1, -0.3])[:40]
    )


def test_recovers_known_coefficients_without_holdout_leakage(table):
    rng, errors = np.random.default_rng(1), [0.0] * 5
    for shock in rng.normal(0, 0.2, 600):
        errors.append(0.6 * errors[-1] + 0.5 * errors[-4] - 0.3 * errors[-5] + shock)
    x = rng.normal(size=600)
    y = 10 + 2 * x + errors[5:]
    weeks = [
        (MONDAY + timedelta(7 * i), y[i], x[i], 1.0, None) for i in range(600) if i % 23
    ]
    rows = [("k", *week) for week in weeks] + [("short", *week) for week in weeks[:20]]
    rows += [
        ("tampered", day, 0.0 if day >= weeks[-13][0] else sales, *rest)
        for day, sales, *rest in weeks
    ]
    rows = table(
        rows, "key string, day date, y double, x double, flat double, absent double"
    )
    model = SeasonalArima((1, 0, 0), (1, 0, 0, 4), logged=False)
    result_df = forecast_from_drivers(
        rows, SERIES, "y", ["x", "flat", "absent"], model, 13, 65
    )
    fit, tampered_fit = result_df.orderBy("key").collect()
    assert fit.coefficients == pytest.approx(
        {"intercept": 10, "x": 2, "ar_1": 0.6, "seasonal_ar_1": 0.5}, abs=0.1
    )
    assert [row.forecast for row in fit.forecasts] == [
        row.forecast for row in tampered_fit.forecasts
    ]


def test_fit_includes_outlier_weeks_and_forecasts_are_not_clipped(table):
    rng = np.random.default_rng(2)
    x = np.append(rng.uniform(1, 9, 79), 1e6)
    sales = (
        100
        * (1 + x)
        * np.exp(np.convolve(rng.normal(0, 0.05, 80), 0.7 ** np.arange(80))[:80])
    )
    sales[[10, 20, 30]] = 1e4, 0, -50
    # Swapping two weeks' sales preserves the mean, so the coefficients change only if the fit includes those weeks.
    series = {
        "given": sales,
        "other spike": sales.copy(),
        "other stock-out": sales.copy(),
    }
    series["other spike"][[10, 20]], series["other stock-out"][[20, 30]] = (
        sales[[20, 10]],
        sales[[30, 20]],
    )
    rows = [
        (key, MONDAY + timedelta(7 * i), values[i], x[i])
        for key, values in series.items()
        for i in range(80)
    ]
    rows = table(rows, "key string, day date, y double, x double")
    fit, *swapped_fits = (
        forecast_from_drivers(rows, SERIES, "y", ["x"], SeasonalArima(), 5, 65)
        .orderBy("key")
        .collect()
    )
    coefs = fit.coefficients
    assert coefs["x"] == pytest.approx(1, abs=0.1) and all(
        other.coefficients != coefs for other in swapped_fits
    )

    linear_predictor = coefs["intercept"] + coefs["x"] * np.log1p(x)
    last_residual = soft_clip_residuals(
        np.arcsinh(sales[74] / fit.unit) - linear_predictor[74], fit.usual_error
    )
    expected = fit.unit * np.sinh(
        linear_predictor[75:] + last_residual * coefs["ar_1"] ** np.arange(1, 6)
    )
    np.testing.assert_allclose([week.forecast for week in fit.forecasts], expected)
    assert expected[-1] > 1000 * sales[:75].max()


def test_market_forecasts_outperform_market_mean_baseline(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    result = to_pandas(market_driver_forecast(spark, config), "market", "week_start")
    sales = to_pandas(
        run_reference_sql(config.data_dir, "current_weeks"), "market", "week_start"
    )["pos_qty"].dropna()
    markets = [series for _, series in sales.groupby("market") if len(series) >= 65]
    np.testing.assert_allclose(
        result["actual"], np.concatenate([series.iloc[-13:] for series in markets])
    )
    np.testing.assert_allclose(
        result["baseline"],
        np.repeat([series.iloc[:-13].mean() for series in markets], 13),
    )
    abs_errors = result[["forecast", "baseline"]].sub(result["actual"], axis=0).abs()
    assert (
        np.isfinite(result["forecast"]).all()
        and abs_errors["forecast"].mean() < 0.8 * abs_errors["baseline"].mean()
    )
    stage = MixProject(spark, config).stage("forecast")
    np.testing.assert_allclose(
        to_pandas(stage["errors"], "market")["mae"],
        abs_errors["forecast"].groupby("market").mean(),
    )
    assert (
        to_pandas(stage["coefficients"])
        .query("term == 'price'")["coefficient"]
        .median()
        < -1
    )
