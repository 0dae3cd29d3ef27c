"""Univariate column profiling."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import mean, sample_std, has_multiple_values
from tallyloom.functions.columns import (
    FLOAT_TYPES,
    col,
    cols,
    columns_of_type,
    alias_columns,
)
from tallyloom.functions.missing import nullify_missing, number
from tallyloom.operators.joins import join_on_keys, with_group_totals
from tallyloom.operators.quantiles import (
    MEDIAN,
    compute_column_quantiles,
    compute_group_quantiles,
    compute_small_group_quantiles,
)
from tallyloom.operators.reshape import (
    ensure_row_per_column,
    unpivot_categorical,
    unpivot_numeric,
    stack,
    unpivot,
)
from tallyloom.sources.local import collect_bounded, local_table
from tallyloom.sources.scratch import checkpoint

PROFILE_QUANTILES = {
    "p10": Fraction(1, 10),
    "p25": Fraction(1, 4),
    "median": MEDIAN,
    "p75": Fraction(3, 4),
    "p90": Fraction(9, 10),
}

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

MAX_COLUMNS = 10_000


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, exact non-missing and distinct counts, and a sample value."""
    float_cols = set(columns_of_type(df, FLOAT_TYPES))
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    cells = [
        (
            {"column_no": i, "number": number(name), "text": null_string}
            if name in float_cols
            else {
                "column_no": i,
                "number": null_double,
                "text": col(name).cast("string"),
            }
        )
        for i, name in enumerate(df.columns)
    ]
    summary = (
        stack(df, [], cells)
        .filter(F.col("number").isNotNull() | F.col("text").isNotNull())
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("*").alias("n_unique"),
            F.coalesce(F.max("text"), F.max("number").cast("string")).alias(
                "sample_value"
            ),
        )
    )
    schema_rows = [(i, *column) for i, column in enumerate(df.dtypes)]
    schema_df = local_table(
        df.sparkSession,
        schema_rows,
        "column_no int, column_name string, data_type string",
    )
    return (
        schema_df.join(summary, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["n_values", "n_unique"])
    )


def approx_distinct_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-missing count and a HyperLogLog distinct count estimate per group and non-grouping column."""

    def build_count_agg(value: Column) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.count(value).alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_unique"),
        )

    aggregates = {
        name: build_count_agg(col(name)) for name in df.columns if name not in by
    }
    return _aggregate_per_column(nullify_missing(df), by, aggregates)


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 5000,
) -> DataFrame:
    """Return approximate percentiles per group and column.

    Each result is an observed value with a rank error of at most about ``n / accuracy``.
    """

    def build_percentile_agg(value: Column) -> Column:
        points = F.percentile_approx(
            value, [percent / 100 for percent in percents], accuracy
        )
        return F.struct(F.count(value).alias("n_values"), points.alias("points"))

    summary = _aggregate_per_column(
        df, by, {name: build_percentile_agg(number(name)) for name in columns}
    )
    points = F.explode(F.map_from_arrays(F.lit(list(percents)), "points")).alias(
        "percent_point", "approx_value"
    )
    return summary.select("*", points).select(
        *by, "column_name", "percent_point", "n_values", "approx_value"
    )


def compute_percentile_curve(
    df: DataFrame, columns: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Return the exact, linearly interpolated quantile per column and ``per_mille``, or null if there are no values."""
    fractions = [Fraction(per_mille, 1000) for per_mille in per_milles]
    curves = compute_column_quantiles(df, columns, fractions)
    null_curve = [None] * len(per_milles)
    rows = [
        (name, *point)
        for name in columns
        for point in zip(per_milles, curves.get(name, null_curve))
    ]
    return local_table(
        df.sparkSession,
        rows,
        "column_name string, per_mille int, percentile_value double",
    )


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    time: str | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Compute counts, moments and exact percentiles per group and column.

    If ``time`` is given, also report the date range of the non-missing values.

    Set ``small_groups`` if every group is known to be small, such as a series with one row per week. Each group is
    then sorted in memory, which avoids a distributed sort.
    """
    keys, value = [*by, "column_name"], F.col("value")
    leading_aggs = {
        "n_values": F.count(value),
        "n_missing": F.count_if(value.isNull()),
        "n_zero": F.count_if(value == 0),
        "missing_share": F.count_if(value.isNull()) / F.count("*"),
        "mean": mean(value),
        "std": sample_std(value),
        "minimum": F.min(value),
    }
    trailing_aggs = {"maximum": F.max(value)}
    if time:
        observed_at = F.when(value.isNotNull(), col(time))
        trailing_aggs |= {
            "min_date": F.min(observed_at),
            "max_date": F.max(observed_at),
        }

    long_df = unpivot_numeric(df, columns, [*by, *([time] if time else [])])
    if small_groups:
        quantiles = compute_small_group_quantiles(df, by, columns, PROFILE_QUANTILES)
    else:
        quantiles = compute_group_quantiles(long_df, keys, "value", PROFILE_QUANTILES)
    profile = join_on_keys(
        long_df.groupBy(*keys).agg(*alias_columns(leading_aggs | trailing_aggs)),
        quantiles,
        keys,
        "left",
        null_safe=True,
    )
    profile = profile.select(*keys, *leading_aggs, *PROFILE_QUANTILES, *trailing_aggs)
    return (
        profile
        if by
        else ensure_row_per_column(
            profile, columns, ["n_values", "n_missing", "n_zero"]
        )
    )


def categorical_profile(
    df: DataFrame,
    columns: Sequence[str],
    time: str | None = None,
    list_modes: bool = True,
) -> DataFrame:
    """Compute each column's null count, cardinality (including null) and '|'-delimited modes.

    If ``time`` is given, also report the date range of the non-null values.

    If all values in a column are unique, each one is a mode; disable ``list_modes`` and use ``find_mode_rows`` instead.
    """
    date_aggs = {"min_date": F.min, "max_date": F.max} if time else {}
    levels = checkpoint(
        unpivot_categorical(df, columns, [time] if time else [])
        .groupBy("column_name", "level_value")
        .agg(
            F.count("*").alias("n"),
            *[agg_fn(col(time)).alias(name) for name, agg_fn in date_aggs.items()],
        )
    )
    not_null = F.col("level_value").isNotNull()
    n = F.col("n")
    n_missing = F.sum(F.when(not_null, 0).otherwise(n))
    profile = levels.groupBy("column_name").agg(
        n_missing.alias("n_missing"),
        (n_missing / F.sum(n)).alias("missing_share"),
        F.count("*").alias("n_categories"),
        *[
            agg_fn(F.when(not_null, F.col(name))).alias(name)
            for name, agg_fn in date_aggs.items()
        ],
    )
    profile = ensure_row_per_column(profile, columns, ["n_missing", "n_categories"])
    if not list_modes:
        return profile
    modes = _filter_most_frequent(levels.filter(not_null), "n").groupBy("column_name")
    mode_lists = modes.agg(
        F.array_join(F.sort_array(F.collect_list("level_value")), "|").alias("modes")
    )
    return profile.join(mode_lists, "column_name", "left").select(
        *profile.columns[:4], "modes", *date_aggs
    )


def find_mode_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null mode of each column, with its count in ``n_rows``."""
    return _filter_most_frequent(checkpoint(_count_levels(df, columns, ())), "n_rows")


def compute_column_modes(long_df: DataFrame, value_col: str) -> dict[str, Any]:
    """Return the non-null mode of ``value_col`` per ``column_name`` of an unpivoted table, or the smallest if tied."""
    counts = (
        long_df.filter(F.col(value_col).isNotNull())
        .groupBy("column_name", value_col)
        .count()
    )
    return dict(
        counts.groupBy("column_name")
        .agg(F.min(F.struct(-F.col("count"), value_col))[value_col])
        .collect()
    )


def compute_level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` per group, column and ``level_value``, excluding null levels from both."""
    return with_row_shares(_count_levels(df, columns, by), [*by, "column_name"])


def with_row_shares(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``row_share``, each level's ``n_rows`` as a fraction of its group total."""
    counts = with_group_totals(levels, keys, {"_rows": F.sum("n_rows")})
    return counts.withColumn("row_share", F.col("n_rows") / F.col("_rows")).drop(
        "_rows"
    )


def top_levels(
    df: DataFrame, columns: Sequence[str], k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent levels per group and column, as in ``compute_level_counts``.

    ``place`` holds the rank, with ties broken by ascending level value.
    """
    return top_levels_from_counts(
        _count_levels(df, columns, by), [*by, "column_name"], k
    )


def top_levels_from_counts(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Compute ``top_levels`` from a pre-aggregated table of ``keys``, ``level_value`` and ``n_rows``."""
    # Spark pushes the row number filter below the window's shuffle, so each task sends only k levels per group.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("n_rows"), "level_value")
    )
    top_k = counts.withColumn("place", rank).filter(F.col("place") <= k)
    totals = counts.groupBy(*keys).agg(F.sum("n_rows").alias("_rows"))
    share = (F.col("n_rows") / F.col("_rows")).alias("row_share")
    return join_on_keys(top_k, totals, keys, "inner", True).select(
        *keys, "place", "level_value", "n_rows", share
    )


def normality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute skewness, excess kurtosis and the Jarque-Bera statistic per group and column."""
    value = F.col("value")
    moments = unpivot_numeric(df, columns, by).groupBy(*by, "column_name")
    moments = moments.agg(
        F.count(value).alias("n_values"),
        F.when(has_multiple_values(value), F.skewness(value)).alias("skewness"),
        F.when(has_multiple_values(value), F.kurtosis(value)).alias("excess_kurtosis"),
    )
    return with_jarque_bera(moments)


def with_jarque_bera(moments: DataFrame) -> DataFrame:
    """Add the Jarque-Bera statistic to a table of ``n_values``, ``skewness`` and ``excess_kurtosis``."""
    jarque_bera = (
        F.col("n_values")
        / 6
        * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    )
    return moments.withColumn("jarque_bera", jarque_bera)


def rank_by_normality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``normality`` statistics, ranked so that ``place`` 1 is the closest to normal."""
    column_stats = ensure_row_per_column(normality(df, columns), columns, ["n_values"])
    return with_rank(
        column_stats, [F.asc_nulls_last("jarque_bera"), F.asc("column_name")]
    )


def with_rank(column_stats: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a one-based rank, ``place``, to a table with one row per profiled column."""
    rows = collect_bounded(
        column_stats.orderBy(*order_by), MAX_COLUMNS, "columns to rank"
    )
    ranked = [(*row, rank) for rank, row in enumerate(rows, start=1)]
    return local_table(
        column_stats.sparkSession, ranked, f"{column_stats.schema.toDDL()}, place int"
    )


def _filter_most_frequent(levels: DataFrame, count_col: str) -> DataFrame:
    max_counts = F.broadcast(
        levels.groupBy("column_name").agg(F.max(count_col).alias(count_col))
    )
    return levels.join(max_counts, ["column_name", count_col])


def _count_levels(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    levels = unpivot_categorical(df, columns, by).filter(
        F.col("level_value").isNotNull()
    )
    return levels.groupBy(*by, "column_name", "level_value").agg(
        F.count("*").alias("n_rows")
    )


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute struct-valued aggregates in wide format, then unpivot to one row per group and column.

    The input is not unpivoted first because sketch aggregates fall back to sorting when a task sees many groups.
    """
    wide_df = df.groupBy(*cols(by)).agg(*alias_columns(aggregates))
    long_df = unpivot(
        wide_df, by, {name: col(name) for name in aggregates}, "column_name", "summary"
    )
    return long_df.select(*cols(by), "column_name", "summary.*")
