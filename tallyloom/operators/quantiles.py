"""Exact quantiles for large datasets.

Spark's ``percentile`` collects every distinct value of a group in one task. Two approaches here avoid that:

* ``select_order_statistics`` handles a bounded number of series, such as a table's columns. It refines
  histograms down to the target ranks in a few scans and shuffles only bucket counts.
* ``compute_group_quantiles`` handles any number of groups of any size. It uses a distributed sort of the
  per-group value counts.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.missing import number
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reshape import unpivot_to_indexed_series, stack
from tallyloom.sources.local import collect_bounded, local_table

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}

# Buckets with at most this many rows are split by distinct value, larger ones into equal-width sub-buckets.
RESOLVE_ROWS = 250_000
PARTS = 4096
# These two limits bound the size of the initial histogram, which is collected to the driver.
MAX_INITIAL_BUCKETS = 1_000_000
COLUMNS_PER_SCAN = 50


class _Bucket(NamedTuple):
    """A histogram bucket of one series, spanning ``low`` to ``high``; ``before`` is the rank of its first row."""

    series: int
    magnitude: int
    low: float
    high: float
    size: int
    before: int


RanksBySeries = Mapping[int, Iterable[int]]


def select_order_statistics(
    values: DataFrame, rank_selector: Callable[[Mapping[int, int]], RanksBySeries]
) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """Select values by zero-based rank within each series of a DataFrame of ``series`` and ``value``.

    ``series`` is an integer and ``value`` a finite double or a bigint. ``rank_selector`` maps the row counts
    per series to the target ranks. Returns those counts and the selected values keyed by (series, rank).
    """
    values = values.withColumn("magnitude", _log_bucket_id(F.col("value")))
    histogram = values.groupBy("series", "magnitude").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    buckets_by_series = defaultdict(list)
    for row in sorted(
        collect_bounded(histogram, MAX_INITIAL_BUCKETS, "histogram cells in all series")
    ):
        buckets_by_series[row.series].append(row)
    offsets = {
        series: [0, *accumulate(row[-1] for row in rows)]
        for series, rows in buckets_by_series.items()
    }
    counts = {series: bounds[-1] for series, bounds in offsets.items()}

    bucket_by_rank = {}
    for series, ranks in rank_selector(counts).items():
        for rank in ranks:
            index = bisect_right(offsets[series], rank) - 1
            bucket_by_rank[series, rank] = _Bucket(
                *buckets_by_series[series][index], offsets[series][index]
            )
    while unresolved := {
        key: bucket
        for key, bucket in bucket_by_rank.items()
        if bucket.low < bucket.high
    }:
        bucket_by_rank |= _refine_buckets(values, unresolved)
    return counts, {key: bucket.low for key, bucket in bucket_by_rank.items()}


def _log_bucket_id(value: Column) -> Column:
    """Return an order-preserving log-scale bucket ID without needing the value range; buckets are 2% wide."""
    as_double = value.cast("double")
    return (
        F.when(as_double == 0, 0)
        .otherwise(F.signum(as_double) * F.floor((F.log(F.abs(as_double)) + 750) * 50))
        .cast("int")
    )


def _refine_buckets(
    values: DataFrame, bucket_by_rank: Mapping[tuple[int, int], _Bucket]
) -> dict[tuple[int, int], _Bucket]:
    """Narrow each target rank's bucket to the sub-bucket containing that rank, in a single scan."""
    spark = values.sparkSession
    value_type = dict(values.dtypes)["value"]
    buckets = sorted(set(bucket_by_rank.values()))
    bucket_ids = {bucket: index for index, bucket in enumerate(buckets)}
    buckets_df = local_table(
        spark,
        [
            (index, *bucket[:4], bucket.size <= RESOLVE_ROWS)
            for index, bucket in enumerate(buckets)
        ],
        f"cell_no int, series bigint, magnitude int, low {value_type}, high {value_type}, resolve boolean",
    )
    target_ranks_df = local_table(
        spark,
        [
            (bucket_ids[bucket], rank - bucket.before)
            for (_, rank), bucket in bucket_by_rank.items()
        ],
        "cell_no int, rank bigint",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    sub_bucket_key = F.when(F.col("resolve"), value).otherwise(
        F.floor((value - low) / (high - low) * PARTS)
    )
    sub_buckets_df = (
        values.join(F.broadcast(buckets_df), ["series", "magnitude"])
        .filter(value.between(low, high))
        .groupBy("cell_no", sub_bucket_key.alias("part"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("cell_no").orderBy("part"))
            - F.col("size"),
        )
    )
    contains_rank = F.col("rank").between(
        F.col("before"), F.col("before") + F.col("size") - 1
    )
    refined = {}
    for row in (
        sub_buckets_df.join(F.broadcast(target_ranks_df), "cell_no")
        .filter(contains_rank)
        .collect()
    ):
        bucket = buckets[row.cell_no]
        sub_bucket = bucket._replace(
            low=row.low, high=row.high, size=row.size, before=bucket.before + row.before
        )
        refined[bucket.series, bucket.before + row.rank] = sub_bucket
    if len(refined) != len(bucket_by_rank):
        raise RuntimeError(
            "The table changed between two scans; store it before computing quantiles"
        )
    return refined


def compute_series_quantiles(
    values: DataFrame, fractions: Sequence[Fraction], interpolate: bool = True
) -> dict[int, list[float]]:
    """Compute quantiles per ``series`` of the ``value`` column, which must contain finite doubles.

    A quantile lies at the sorted position ``fraction * (n - 1)``. Positions between two values are linearly
    interpolated, or take the lower value if ``interpolate`` is False.
    """

    def get_bounding_ranks(n: int, fraction: Fraction) -> tuple[int, int]:
        position = fraction * (n - 1)
        return math.floor(position), (
            math.ceil(position) if interpolate else math.floor(position)
        )

    def get_target_ranks(counts: Mapping[int, int]) -> RanksBySeries:
        return {
            series: {rank for f in fractions for rank in get_bounding_ranks(n, f)}
            for series, n in counts.items()
        }

    counts, order_stats = select_order_statistics(values, get_target_ranks)

    def compute_quantile(series: int, fraction: Fraction) -> float:
        lower, upper = (
            order_stats[series, rank]
            for rank in get_bounding_ranks(counts[series], fraction)
        )
        return min(
            upper, lower + (upper - lower) * float(fraction * (counts[series] - 1) % 1)
        )

    return {
        series: [compute_quantile(series, fraction) for fraction in fractions]
        for series in sorted(counts)
    }


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[Fraction],
    interpolate: bool = True,
) -> dict[str, list[float]]:
    """Apply ``compute_series_quantiles`` to each column's finite values, omitting columns that have none."""
    quantiles = {}
    for start in range(0, len(columns), COLUMNS_PER_SCAN):
        batch_columns = columns[start : start + COLUMNS_PER_SCAN]
        batch_quantiles = compute_series_quantiles(
            unpivot_to_indexed_series(df, batch_columns), fractions, interpolate
        )
        quantiles |= {
            batch_columns[series]: values for series, values in batch_quantiles.items()
        }
    return quantiles


def compute_column_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute each column's exact median (mean of the middle two for even counts); None if no value is finite."""
    quantiles = compute_column_quantiles(df, columns, [MEDIAN])
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def equal_frequency_fractions(bins: int) -> list[Fraction]:
    """Return the ``bins - 1`` quantile fractions that separate equal-frequency bins."""
    return [Fraction(k, bins) for k in range(1, bins)]


def compute_cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Count rows per group and non-null value (``n``), below that value (``n_before``) and in total (``n_total``)."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("n"))
    )
    return with_running_totals(counts, by, F.col(value), ["n"])


def quantile_from_cumulative_counts(
    value: str, fraction: Fraction, weight: str = "n", interpolate: bool = True
) -> Column:
    """Build a quantile aggregate over a group's ``compute_cumulative_value_counts`` or running totals of ``weight``.

    Positions between two values are linearly interpolated, or take the lower value if ``interpolate`` is False.
    """
    position = (
        (F.col(f"{weight}_total") - 1) * fraction.numerator / fraction.denominator
    )
    lower = F.max(F.when(F.col(f"{weight}_before") <= F.floor(position), F.col(value)))
    upper = F.max(F.when(F.col(f"{weight}_before") <= F.ceil(position), F.col(value)))
    return lower + (upper - lower) * F.max(position % 1) if interpolate else lower


def compute_group_quantiles(
    df: DataFrame, by: Sequence[str], value: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles: one row per group with a non-null value, one column per entry in ``fractions``."""
    quantiles = [
        quantile_from_cumulative_counts(value, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return compute_cumulative_value_counts(df, by, value).groupBy(*by).agg(*quantiles)


def compute_small_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Like ``compute_group_quantiles``, per group and ``column_name``; only for groups known to be small."""
    arrays_df = df.repartition(*cols(by)).groupBy(*cols(by))
    arrays_df = arrays_df.agg(
        *[F.sort_array(F.collect_list(number(name))).alias(name) for name in columns]
    )

    def build_quantile_expr(fraction: Fraction) -> Column:
        position = (F.size("sorted") - 1) * fraction.numerator / fraction.denominator
        lower, upper = (
            F.get("sorted", rank.cast("int"))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    long_df = stack(
        arrays_df, by, [{"column_name": name, "sorted": col(name)} for name in columns]
    )
    return long_df.withColumns(
        {name: build_quantile_expr(fraction) for name, fraction in fractions.items()}
    ).drop("sorted")
