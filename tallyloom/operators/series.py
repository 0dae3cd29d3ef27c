"""Operators for DataFrames that hold multiple time series.

A series has at most one row per date, so window partition sizes are bounded by the date range regardless of the
raw row count. All windows share the series partitioning, so chained operators need only one shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import mean, pair_count, pearson
from tallyloom.functions.columns import col, cols, constant, quote, total
from tallyloom.functions.missing import number
from tallyloom.operators.reshape import stack

# After this many half-lives, a value's weight is 2^-1100, which underflows to exactly 0 as a double.
UNDERFLOW_HALF_LIVES = 1100
# Half-lives within this factor of the shortest use the same blocks, so they share one sort.
SHARED_SCAN_RATIO = 8


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify each series and the date column that orders it."""

    keys: Sequence[str]
    time: str

    @cached_property
    def whole(self) -> WindowSpec:
        """Unbounded window over an entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @cached_property
    def ordered(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*cols(self.keys)).orderBy(col(self.time))

    def lag(self, name: str, steps: int) -> Column:
        """Return the value ``steps`` rows earlier, or 0 if it is missing."""
        return F.coalesce(F.lag(col(name), steps).over(self.ordered), F.lit(0.0))

    def trailing_sum(self, name: str, steps: int) -> Column:
        """Return the sum over the current row and up to ``steps - 1`` preceding rows."""
        return F.sum(col(name)).over(
            self.ordered.rowsBetween(1 - steps, Window.currentRow)
        )


def fill_gaps(df: DataFrame, series: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Backward-fill nulls within each series, then forward-fill any trailing nulls."""
    window = series.ordered
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def fill_nulls(name: str) -> Column:
        # An offset function skips nulls in linear time; an unbounded following frame would be quadratic.
        next_non_null = F.expr(f"lead({quote(name)}) IGNORE NULLS").over(window)
        return F.coalesce(
            col(name),
            next_non_null,
            F.last(col(name), ignorenulls=True).over(expanding_window),
        )

    return df.withColumns({name: fill_nulls(name) for name in columns})


def with_adstocks(
    df: DataFrame, series: SeriesSpec, adstocks: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add geometric adstock columns, specified as ``{name: (column, half-life)}``: ``y[t] = x[t] + d * y[t-1]``.

    With ``d = 0.5 ** (1 / half-life)``, the recurrence unrolls into ``d^t`` times the running sum of
    ``x[t] / d^t``. Those weights would overflow in a long series, so they reset in each block of rows, and
    the final values of earlier blocks are carried forward until their weight underflows to 0.
    """
    pending = dict(adstocks)
    while pending:
        min_half_life = min(half_life for _, half_life in pending.values())
        if min_half_life <= 0:
            raise ValueError(f"A half-life must be positive, unlike {min_half_life}")
        batch = [
            name
            for name, (_, half_life) in pending.items()
            if half_life <= SHARED_SCAN_RATIO * min_half_life
        ]
        block_size = math.ceil(UNDERFLOW_HALF_LIVES * min_half_life)
        df = _scan_in_blocks(
            df, series, {name: pending.pop(name) for name in batch}, block_size
        )
    return df


def _scan_in_blocks(
    df: DataFrame,
    series: SeriesSpec,
    adstocks: Mapping[str, tuple[str, float]],
    block_size: int,
) -> DataFrame:
    keys = cols(series.keys)
    time = col(series.time)
    step = F.col("_step")
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    series_window = Window.partitionBy(*keys).orderBy("_block", time)
    row_index = F.row_number().over(series.ordered) - 1
    weight_columns = {
        half_life: f"_weight_{index}"
        for index, (_, half_life) in enumerate(adstocks.values())
    }
    # Starting far below 1 keeps a block's weights within the range of doubles.
    initial_exponent = -UNDERFLOW_HALF_LIVES / 2

    def compute_block_adstock(source_column: str, half_life: float) -> Column:
        weight = F.col(weight_columns[half_life])
        return F.sum(col(source_column) * weight).over(block_window) / weight

    def get_lookback_offsets(half_life: float) -> range:
        return range(math.ceil(UNDERFLOW_HALF_LIVES * half_life / block_size))

    def add_carryover(name: str, half_life: float) -> Column:
        carryover = total(
            F.zeroifnull(F.col(f"_closing_{offset}")[name])
            * 0.5 ** (offset * block_size / half_life)
            for offset in get_lookback_offsets(half_life)
        )
        return col(name) + F.when(
            F.col("_block") > 0, carryover * F.pow(0.5, (step + 1) / half_life)
        ).otherwise(0.0)

    block_end_sql = (
        f"IF(_step = {block_size - 1}, struct({', '.join(map(quote, adstocks))}), NULL)"
    )
    block_end_columns = {
        f"_closing_{offset}": F.expr(
            f"lag({block_end_sql}, {offset + 1}) IGNORE NULLS"
        ).over(series_window)
        for offset in get_lookback_offsets(max(weight_columns))
    }
    return (
        df.withColumns(
            {"_block": F.floor(row_index / block_size), "_step": row_index % block_size}
        )
        .withColumns(
            {
                name: F.pow(2.0, initial_exponent + step / half_life)
                for half_life, name in weight_columns.items()
            }
        )
        .withColumns(
            {
                name: compute_block_adstock(*adstock)
                for name, adstock in adstocks.items()
            }
        )
        .withColumns(block_end_columns)
        .withColumns(
            {
                name: add_carryover(name, half_life)
                for name, (_, half_life) in adstocks.items()
            }
        )
        .drop("_block", "_step", *weight_columns.values(), *block_end_columns)
    )


def resample(
    df: DataFrame, series: SeriesSpec, measure: str, unit: str = "day"
) -> DataFrame:
    """Aggregate each series' finite values by day, week, month, quarter or year into ``n_rows`` and a mean ``value``."""
    date = col(series.time).cast("date")
    period = date if unit == "day" else F.trunc(date, unit)
    values_df = df.select(
        *cols(series.keys), period.alias(series.time), number(measure).alias("value")
    )
    grouped = values_df.dropna(subset=[series.time, "value"]).groupBy(
        *cols([*series.keys, series.time])
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), mean(F.col("value")).alias("value")
    )


def insert_missing_days(daily_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Insert a row for each day missing from a resampled series, with ``n_rows`` 0 and a null ``value``."""
    day = col(series.time)
    gap_end = F.coalesce(F.date_sub(F.lead(day).over(series.ordered), 1), day)
    expanded_df = daily_df.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(day, "_until"))
    )
    is_observed = F.col("_day") == day
    return expanded_df.select(
        *cols(series.keys),
        F.col("_day").alias(series.time),
        F.when(is_observed, F.col("n_rows")).otherwise(0).alias("n_rows"),
        F.when(is_observed, F.col("value")).alias("value"),
    )


def interpolate_missing_days(daily_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Linearly interpolate ``value`` for days missing from a resampled series, flagging them with ``is_filled``."""
    day = col(series.time)
    value = F.col("value")
    step = F.col("_step")
    n_days = F.coalesce(F.datediff(F.lead(day).over(series.ordered), day), F.lit(1))
    gaps_df = daily_df.withColumns(
        {"_days": n_days, "_next": F.lead(value).over(series.ordered)}
    )
    interpolated = value + (F.col("_next") - value) * step / F.col("_days")
    return gaps_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_days") - 1))
    ).select(
        *cols(series.keys),
        F.date_add(day, step).alias(series.time),
        F.when(step > 0, interpolated).otherwise(value).alias("value"),
        (step > 0).alias("is_filled"),
    )


def apply_per_series(
    df: DataFrame,
    series: SeriesSpec,
    func: Callable[[pa.Table], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each series as a time-sorted Arrow table, returning the series keys and the result columns."""
    keys, time = list(series.keys), series.time

    def apply(table: pa.Table) -> pa.Table:
        results = pa.table(func(table.sort_by(time)))
        key_arrays = [pa.repeat(table[key][0], len(results)) for key in keys]
        return pa.table([*key_arrays, *results.columns], [*keys, *results.column_names])

    key_fields = [
        f"{quote(key)} {data_type}" for key, data_type in df.select(*cols(keys)).dtypes
    ]
    return df.groupBy(*cols(keys)).applyInArrow(apply, ", ".join([*key_fields, schema]))


def with_rolling_statistics(df: DataFrame, series: SeriesSpec, steps: int) -> DataFrame:
    """Add the mean and sample standard deviation of ``value`` over the current and ``steps - 1`` preceding rows."""
    rolling_window = series.ordered.rowsBetween(1 - steps, Window.currentRow)
    statistics = {"rolling_mean": F.avg("value"), "rolling_std": F.stddev_samp("value")}
    return df.withColumns(
        {name: statistic.over(rolling_window) for name, statistic in statistics.items()}
    )


def autocorrelation(daily_df: DataFrame, series: SeriesSpec, max_lag: int) -> DataFrame:
    """Compute autocorrelation per daily series and ``lag_days``, pairing values exactly that many days apart."""
    lags = range(1, max_lag + 1)
    window = series.ordered
    lagged_df = insert_missing_days(daily_df, series).withColumns(
        {f"_{k}": F.lag("value", k).over(window) for k in lags}
    )
    value = F.col("value")
    lagged_value = F.col("earlier")
    lag_rows = [{"lag_days": k, "earlier": F.col(f"_{k}")} for k in lags]
    pairs_df = stack(
        lagged_df.filter(value.isNotNull()), [*series.keys, "value"], lag_rows
    )
    aggregates = pair_count(value, lagged_value).alias("n_pairs"), pearson(
        value, lagged_value
    ).alias("autocorrelation")
    return pairs_df.groupBy(*cols(series.keys), "lag_days").agg(*aggregates)


def with_seasonality(df: DataFrame, time_column: str, measure: str) -> DataFrame:
    """Add ``s_index_weekly`` and ``s_index_monthly``: the row's ISO week or month mean divided by the overall mean."""
    seasons = {
        "s_index_weekly": F.weekofyear(col(time_column)),
        "s_index_monthly": F.month(col(time_column)),
    }
    value = number(measure)
    totals = df.filter(value.isNotNull()).groupBy(
        *[season.alias(name) for name, season in seasons.items()]
    )
    totals = totals.agg(
        F.sum(value).alias("amount"), F.count(value).alias("n")
    ).collect()

    def average(rows: Sequence) -> float:
        return sum(row.amount for row in rows) / sum(row.n for row in rows)

    def compute_seasonal_index(name: str) -> Column:
        rows_by_season = [
            [row for row in totals if row[name] == season] for season in range(1, 54)
        ]
        means = constant(
            [average(rows) if rows else None for rows in rows_by_season],
            "array<double>",
        )
        return F.try_divide(
            F.element_at(means, seasons[name]),
            F.lit(average(totals) if totals else 0.0),
        )

    return df.withColumns({name: compute_seasonal_index(name) for name in seasons})
