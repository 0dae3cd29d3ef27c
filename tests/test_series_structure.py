"""Decomposition, level shifts and the unit-root test."""

import math
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.models.decomposition import SeasonalLoess
from tallyloom.models.stationarity import (
    find_segment_boundaries,
    compute_adf_statistic,
    detect_level_shifts,
    run_unit_root_tests,
)
from tallyloom.operators.series import interpolate_missing_days
from tallyloom.plans.ratings.structure import (
    ratings_decomposition,
    ratings_level_shifts,
)
from tallyloom.project import Project
from tests.support import to_pandas, collect_as_map, get_sample_dir, run_reference_sql
from tests.test_series import MONDAY, SCHEMA, SERIES, make_daily_rows

WEEKLY_SEASONALITY = np.array([3.0, -1, -2, 0, 1, -3, 2])


def load_channel_series(data_dir: str) -> dict[str, pd.Series]:
    daily_pdf = (
        to_pandas(run_reference_sql(data_dir, "channel_days"))
        .astype({"air_date": "datetime64[ns]"})
        .set_index("air_date")
    )
    return {
        channel: group["mean_tvr"].sort_index().asfreq("D")
        for channel, group in daily_pdf.groupby("channel")
    }


def reference_adf_statistic(values: np.ndarray) -> float:
    diffs = np.diff(values)
    x = np.array(
        [
            [values[day - 1], 1, *diffs[day - 8 : day - 1]]
            for day in range(8, len(values))
        ]
    )
    betas, (rss,), *_ = np.linalg.lstsq(x, diffs[7:])
    return betas[0] / math.sqrt(rss / (len(x) - 9) * np.linalg.inv(x.T @ x)[0, 0])


def test_decomposition_recovers_known_trend_and_drifting_seasonality():
    days = np.arange(280)
    trend = 5 + np.sin(days / 40)
    seasonal = np.tile(WEEKLY_SEASONALITY, 40) * (1 + days / 280)
    errors = np.subtract(SeasonalLoess().split(trend + seasonal), [trend, seasonal])
    assert np.abs(errors[:, 42:-42]).max() < 0.02
    noisy = (
        trend
        + seasonal
        + np.random.default_rng(0).normal(0, 0.2, 280)
        + 100 * (days == 140)
    )
    plain_error, robust_error = (
        SeasonalLoess(robust_turns=n_iter).split(noisy)[0][140] - trend[140]
        for n_iter in (0, 4)
    )
    assert abs(robust_error) < 0.2 < 5 < plain_error


def test_components_sum_to_observed_values_per_channel(spark, config):
    actual = to_pandas(ratings_decomposition(spark, config), "channel", "air_date")
    series = load_channel_series(config.data_dir)
    for channel, group in actual.groupby("channel"):
        np.testing.assert_allclose(group["observed"], series[channel].interpolate())
        np.testing.assert_allclose(
            group[["trend", "seasonal", "remainder"]].sum(axis=1, skipna=False),
            group["observed"],
        )
        assert list(group["is_filled"]) == list(series.pop(channel).isna())
    too_short = collect_as_map(
        Project(spark, config).report("ratings_decomposition")["too_short"],
        "channel",
        "n_values",
    )
    assert (
        too_short == {channel: ratings.count() for channel, ratings in series.items()}
        and max(too_short.values()) == 27
    )
    np.testing.assert_allclose(actual.loc["flat", "trend"], 0.1)


def test_sample_rating_components_are_smooth_and_scale_with_input():
    sums_of_squares = np.zeros(5)
    for ratings in load_channel_series(get_sample_dir("sf0.01")).values():
        if ratings.count() >= 28:
            values = ratings.interpolate().to_numpy()
            trend, seasonal = SeasonalLoess().split(values)
            np.testing.assert_allclose(
                SeasonalLoess().split(2 * values), [2 * trend, 2 * seasonal]
            )
            seasonal_diagnostics = seasonal[7:] - seasonal[:-7], np.convolve(
                seasonal, np.ones(7) / 7, "valid"
            )
            diagnostics = (
                values[7:] - values[:-7],
                values - trend - seasonal,
                *seasonal_diagnostics,
                np.diff(trend, 2),
            )
            sums_of_squares += [vector @ vector for vector in diagnostics]
    assert (sums_of_squares[1:] / sums_of_squares[0] < [0.5, 0.02, 0.002, 0.002]).all()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=11),
    st.integers(1, 3),
    st.sampled_from([0, 0.5, 1, 3]),
)
def test_changepoints_and_tie_breaking_match_exhaustive_search(
    values, min_length, penalty
):
    values, n = np.array(values, float), len(values)
    segmentations = [
        [0, *changepoints, n]
        for size in range(n)
        for changepoints in combinations(range(1, n), size)
    ]

    def cost(bounds: list[int]) -> float:
        return round(
            sum((b - a) * values[a:b].var() + penalty for a, b in pairwise(bounds)), 9
        )

    feasible = [
        bounds for bounds in segmentations if min(np.diff(bounds)) >= min(min_length, n)
    ]
    assert find_segment_boundaries(values, min_length, penalty) == min(
        feasible, key=cost
    )


def test_detects_injected_level_shifts_and_nonstationary_random_walk(table):
    noise = np.random.default_rng(1).normal(0, 0.1, 210)
    days = np.arange(210)
    series = {
        "shifted": np.tile(WEEKLY_SEASONALITY, 30)
        + noise
        + ((days >= 70) & (days < 140)),
        "noise": noise,
        "walk": noise.cumsum(),
        "weekly": np.tile(WEEKLY_SEASONALITY / 10, 30),
    }
    df = table(
        [
            row
            for key, values in series.items()
            for row in make_daily_rows(key, values.tolist())
        ],
        SCHEMA,
    )
    days = interpolate_missing_days(df, SERIES)
    starts = to_pandas(detect_level_shifts(days, SERIES), "key", "segment_no")[
        "first_date"
    ].map(lambda day: (day - MONDAY).days)
    assert [list(starts[key]) for key in ("shifted", "noise", "weekly")] == [
        [0, 70, 140],
        [0],
        [0],
    ]
    stationarity = collect_as_map(
        run_unit_root_tests(days, SERIES), "key", "is_stationary"
    )
    assert stationarity == {
        "shifted": False,
        "noise": True,
        "walk": False,
        "weekly": None,
    }
    assert (
        compute_adf_statistic(np.arange(40.0), 7)
        is compute_adf_statistic(noise[:17], 7)
        is None
    )


def test_channel_segments_and_adf_statistics_match_reference(spark, data):
    actual = to_pandas(ratings_level_shifts(spark, data), "channel", "segment_no")
    series = load_channel_series(data)
    assert (
        len(actual.loc["flat"]) == 1
        and actual.loc["flat", "adf_statistic"].isna().all()
    )
    for channel, group in actual.drop("flat").groupby("channel"):
        values = series[channel].interpolate()
        adjusted = (
            values
            - values.groupby(values.index.weekday).transform("mean")
            + values.mean()
        )
        bounds = find_segment_boundaries(
            adjusted.to_numpy(), 7, 2 * math.log(len(values)) * adjusted.var(ddof=0)
        )
        segments = [adjusted.iloc[start:stop] for start, stop in pairwise(bounds)]
        assert list(group["last_date"]) == [
            segment.index[-1].date() for segment in segments
        ]
        np.testing.assert_allclose(
            group["mean_level"], [segment.mean() for segment in segments]
        )
        np.testing.assert_allclose(
            group["adf_statistic"], reference_adf_statistic(values.to_numpy())
        )
