"""Cleaning steps for raw input tables; chain them with ``DataFrame.transform``."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.functions.columns import col, cols, require_columns
from tallyloom.functions.text import snake_case

ColumnFunction = Callable[[Column], Column]


def normalize_column_names(
    df: DataFrame, rename: Callable[[str], str] = snake_case
) -> DataFrame:
    """Rename every column, to snake case by default. Raise ``ValueError`` if the new names collide."""
    names = [rename(name) for name in df.columns]
    if duplicate_names := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Several of the columns {df.columns} would be called {duplicate_names}"
        )
    return df.toDF(*names)


def replace_spaces_in_names(df: DataFrame) -> DataFrame:
    """Replace the spaces in column names with underscores."""
    return normalize_column_names(df, lambda name: name.replace(" ", "_"))


def transform_columns(
    df: DataFrame, columns: Iterable[str], function: ColumnFunction
) -> DataFrame:
    """Apply ``function`` to each of ``columns``, replacing the original values."""
    return df.withColumns({name: function(col(name)) for name in columns})


def coalesce_columns(
    df: DataFrame, sources: Sequence[str], name: str | None = None
) -> DataFrame:
    """Coalesce ``sources`` into the column ``name`` (the first source by default) and drop the other sources."""
    name = name or sources[0]
    return df.withColumn(name, F.coalesce(*cols(sources))).drop(
        *[s for s in sources if s != name]
    )


def parse_columns(
    df: DataFrame, parsers: Mapping[str, ColumnFunction]
) -> tuple[DataFrame, DataFrame]:
    """Parse string columns and split the rows into valid and rejected. Parsers must return null on failure.

    Returns the parsed rows, and the unmodified rejected rows with the first failure named in ``failing_column``.
    """
    require_columns(df, parsers)
    parsed = {name: parse(col(name)) for name, parse in parsers.items()}
    failing_column = F.coalesce(
        *[F.when(value.isNull(), name) for name, value in parsed.items()]
    )
    valid_df = df.filter(failing_column.isNull()).withColumns(parsed)
    return valid_df, df.filter(failing_column.isNotNull()).withColumn(
        "failing_column", failing_column
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, keep: str = "first"
) -> DataFrame:
    """Keep the entire 'first' or 'last' row per key, ordered by ``order_by``, which must be unique and non-null.

    Uses an aggregation so that skewed keys are reduced map-side, before the shuffle.
    """
    require_choice("row to keep", keep, ("first", "last"))
    agg_func = F.min_by if keep == "first" else F.max_by
    aggs = [
        agg_func(col(name), col(order_by)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*cols(keys)).agg(*aggs).select(*cols(df.columns))
