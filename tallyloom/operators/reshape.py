"""DataFrame reshaping helpers, mostly for unpivoting so that one narrow aggregation covers all columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.dates import period_label
from tallyloom.functions.missing import is_finite, number
from tallyloom.sources.local import local_table


def stack(
    df: DataFrame, id_columns: Iterable[str], rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Expand each input row into one row per mapping of column names to expressions or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return df.select(*cols(id_columns), F.inline(F.array(*structs)))


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot named expressions into rows, with each key in ``name_column`` and its result in ``value_column``."""
    expressions = [expression.alias(label) for label, expression in values.items()]
    return df.unpivot(cols(id_columns), expressions, name_column, value_column)


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name_column: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into a double ``value`` column, replacing non-finite values with null."""
    if not columns:
        return _empty_with_schema(
            df, id_columns, {name_column: "string", "value": "double"}
        )
    return unpivot(
        df,
        id_columns,
        {column: number(column) for column in columns},
        name_column,
        "value",
    )


def unpivot_to_indexed_series(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with the source column's index in ``columns`` as ``series``."""
    values = F.posexplode(
        F.array(*[column.cast("double") for column in cols(columns)])
    ).alias("series", "value")
    return df.select(*cols(id_columns), values).filter(is_finite(F.col("value")))


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name_column: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into a string ``level_value`` column."""
    if not columns:
        return _empty_with_schema(
            df, id_columns, {name_column: "string", "level_value": "string"}
        )
    return unpivot(
        df,
        id_columns,
        {column: col(column).cast("string") for column in columns},
        name_column,
        "level_value",
    )


def explode_periods(
    df: DataFrame, date_column: str, levels: Sequence[str]
) -> DataFrame:
    """Explode each row by period level, adding ``period_level`` and ``period_label`` and dropping null labels."""
    periods = [
        {"period_level": level, "period_label": period_label(col(date_column), level)}
        for level in levels
    ]
    return stack(df, df.columns, periods).filter(F.col("period_label").isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that holds each row's source key."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def union_overall_and_grouped(
    overall_df: DataFrame, grouped_df: DataFrame, group: str
) -> DataFrame:
    """Union overall results (``scope`` 'overall', group '' if absent) with per-group ones (``scope`` = ``group``)."""
    aligned_overall_df = (
        overall_df
        if group in overall_df.columns
        else overall_df.withColumn(group, F.lit(""))
    )
    aligned_grouped_df = grouped_df.withColumn(group, col(group).cast("string"))
    return union_with_source_label(
        {
            "overall": aligned_overall_df.select(*cols(grouped_df.columns)),
            group: aligned_grouped_df,
        },
        "scope",
    )


def ensure_row_per_column(
    summary_df: DataFrame, columns: Sequence[str], zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Ensure one summary row per ``column_name``, even for empty input; nulls in ``zero_fill_columns`` become 0."""
    names_df = local_table(summary_df.sparkSession, zip(columns), "column_name string")
    return names_df.join(F.broadcast(summary_df), "column_name", "left").fillna(
        0, list(zero_fill_columns)
    )


def _empty_with_schema(
    df: DataFrame, id_columns: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    return df.select(
        *cols(id_columns),
        *[F.lit(None).cast(t).alias(name) for name, t in types.items()]
    ).limit(0)
