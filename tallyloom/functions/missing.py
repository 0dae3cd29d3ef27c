"""Helpers for normalizing missing values to null.

Spark distinguishes null, NaN and the infinities, and a single NaN propagates through a sum. These helpers
convert all of them to null, which aggregates ignore.
"""

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    FLOAT_TYPES,
    all_of,
    col,
    columns_of_type,
    text_columns,
)

# Strings that represent a missing value in input files.
MISSING_MARKERS = ("NA",)


def is_finite(value: Column) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


@lru_cache(maxsize=4096)
def number(name: str) -> Column:
    """Cast the named column to double, replacing non-finite values with null."""
    return finite_or_null(col(name).cast("double"))


def all_finite(names: Iterable[str]) -> Column:
    """Return true for rows where every named column is finite."""
    return all_of(is_finite(col(name)) for name in names)


def nullify_missing(
    df: DataFrame, markers: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Replace NaN, infinities and exact matches of ``markers`` with null in all columns except ``exclude``."""
    replacements = {
        name: finite_or_null(col(name))
        for name in columns_of_type(df, FLOAT_TYPES, exclude)
    }
    if literals := [F.lit(marker) for marker in markers]:
        replacements |= {
            name: F.when(~col(name).isin(literals), col(name))
            for name in text_columns(df, exclude)
        }
    return df.withColumns(replacements)
