"""Helpers for selecting columns by type and referencing them by literal name."""

import json
from collections.abc import Iterable, Mapping
from functools import lru_cache, reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

FLOAT_TYPES = (FloatType, DoubleType)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Cached because columns are immutable and creating one takes several JVM calls.
@lru_cache(maxsize=4096)
def col(name: str) -> Column:
    """Return the column named exactly ``name``. Dots, as in ``tv.national``, are treated as part of the name."""
    return F.col(quote(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Apply ``col`` to each name."""
    return [col(name) for name in names]


def constant(value: Any, data_type: str) -> Column:
    """Build a literal of the given DDL type from a list or dict, using one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or 0 if there are none."""
    return reduce(add, list(terms) or [F.lit(0.0)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns with the given Spark types, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude)


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns."""
    return columns_of_type(df, (StringType, BooleanType), exclude)


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the columns {missing_columns}; it has {df.columns}"
        )
