"""Tests for adstock, resampling and exponential smoothing."""

from datetime import date, timedelta
from itertools import accumulate

import numpy as np

from tallyloom.models.smoothing import HOLT, HOLT_WINTERS, forecast_holdout
from tallyloom.operators.series import SeriesSpec, resample, with_adstocks
from tallyloom.plans.ratings.series import holt_winters_forecast
from tallyloom.project import Config, Project
from tests.support import to_pandas, get_sample_dir, run_reference_sql

SERIES = SeriesSpec(["key"], "day")
SCHEMA = "key string, day date, value double"
MONDAY = date(2001, 1, 1)


def make_daily_rows(key: str, values) -> list[tuple]:
    return [(key, MONDAY + timedelta(i), value) for i, value in enumerate(values)]


def test_adstock_matches_recurrence_over_full_history(table):
    inputs = {
        "steady": np.random.default_rng(0).random(6000).tolist(),
        "one burst": [1e6] + [0.0] * 5999,
    }
    half_lives = {"short": 0.7, "usual": 4, "long": 900}
    df = table(
        [row for key, values in inputs.items() for row in make_daily_rows(key, values)][
            ::-1
        ],
        SCHEMA,
    )
    result = to_pandas(
        with_adstocks(
            df, SERIES, {name: ("value", h) for name, h in half_lives.items()}
        ),
        "key",
        "day",
    )
    for key, values in inputs.items():
        for name, half_life in half_lives.items():
            expected = list(
                accumulate(
                    values, lambda acc, value: value + 0.5 ** (1 / half_life) * acc
                )
            )
            np.testing.assert_allclose(
                result.loc[key, name], expected, rtol=1e-10, atol=1e-300
            )


def test_weekly_resampling(table):
    df = table(
        make_daily_rows("k", [1.0, 3.0, None, float("nan"), 5.0, 7.0, 9.0, 10.0]),
        SCHEMA,
    )
    weeks = sorted(resample(df, SERIES, "value", "week").collect())
    assert weeks == [("k", MONDAY, 5, 5.0), ("k", MONDAY + timedelta(7), 1, 10.0)]


def test_smoothing_fits_trend_and_seasonality_across_gaps_without_holdout_leakage(
    table,
):
    values = [10 + 0.1 * i + (3 if i % 7 == 5 else 0) for i in range(120)]
    rows = [row for i, row in enumerate(make_daily_rows("k", values)) if i % 11 != 3]
    tampered = [
        ("tampered", day, value if i < len(rows) - 10 else 0.0)
        for i, (_, day, value) in enumerate(rows)
    ]
    methods = {"holt": HOLT, "holt_winters": HOLT_WINTERS}
    result = to_pandas(
        forecast_holdout(table(rows + tampered, SCHEMA), SERIES, methods, 10, 20),
        "key",
        "method",
        "day",
    )
    mae = (result["forecast"] - result["actual"]).abs()["k"].groupby("method").mean()
    assert mae["holt_winters"] < 0.2 < mae["holt"] < 1.2
    assert result["forecast"]["k"].equals(result["forecast"]["tampered"])


def test_rating_forecasts_beat_channel_mean_baseline(spark, tmp_path):
    config = Config(get_sample_dir("sf0.01"), str(tmp_path))
    forecasts = to_pandas(
        holt_winters_forecast(spark, config), "method", "channel", "air_date"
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
    mae = (forecasts["forecast"] - forecasts["actual"]).abs().groupby("method").mean()
    np.testing.assert_allclose(
        forecasts["actual"]["holt"],
        np.concatenate([series.iloc[-14:] for series in channels]),
    )
    assert mae["holt_winters"] < baseline_mae and mae["holt"] < 1.5 * baseline_mae
    assert Project(spark, config).report("ratings_forecast")["fits"].count() == 2 * len(
        channels
    )
