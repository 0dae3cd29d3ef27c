"""Data quality checks: missing values, duplicate rows and columns, and outliers."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import col, cols, constant, numeric_columns, total
from tallyloom.functions.missing import MISSING_MARKERS, nullify_missing, is_finite
from tallyloom.operators.joins import lookup
from tallyloom.operators.outliers import iqr_bounds, sigma_bounds
from tallyloom.operators.reshape import union_all
from tallyloom.session import run_concurrently
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import checkpoint


def missing_values(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count values that are null, NaN, infinite or in ``markers`` per column; ``place`` 1 has the most missing."""
    non_null_counts = F.array(*map(F.count, cols(df.columns))).alias("present")
    counts = nullify_missing(df, markers).agg(
        F.count("*").alias("_rows"), non_null_counts
    )
    per_column = F.explode(
        F.map_from_arrays(constant(df.columns, "array<string>"), "present")
    )
    missing_counts = counts.select(
        "_rows", per_column.alias("column_name", "n_present")
    )
    missing_counts = missing_counts.withColumn(
        "n_missing", F.col("_rows") - F.col("n_present")
    )
    rank = F.row_number().over(
        Window.partitionBy("_rows").orderBy(F.desc("n_missing"), "column_name")
    )
    share = F.try_divide("n_missing", "_rows")
    return missing_counts.select(
        "column_name", "n_missing", share.alias("missing_share"), rank.alias("place")
    )


def find_duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return the first ID, last ID and ``n_copies`` for each set of rows that differ only in ``id_col``."""
    value_cols = [name for name in df.columns if name != id_col]
    aggs = {
        f"first_{id_col}": F.min(id_col),
        f"last_{id_col}": F.max(id_col),
        "n_copies": F.count("*"),
    }
    counts = (
        nullify_missing(df)
        .groupBy(*cols(value_cols))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return counts.filter(F.col("n_copies") > 1).select(*aggs)


def find_duplicate_columns(
    df: DataFrame,
    markers: Sequence[str] = (),
    checksums: Sequence[int | None] | None = None,
) -> dict[str, str]:
    """Map each duplicate column to the leftmost column with the same type and the same value in every row.

    Per-column checksums identify candidates; a second pass reads only those columns and compares them exactly.
    Pass precomputed ``checksums``, which are independent of row order, to skip the first pass.
    """
    cleaned_df = nullify_missing(df, markers)
    dtypes = dict(df.dtypes)
    checksums = (
        checksums
        or cleaned_df.agg(
            *[F.sum(F.hash(col(name)) % 65521) for name in df.columns]
        ).first()
    )
    signatures = {
        name: (dtypes[name], checksum) for name, checksum in zip(df.columns, checksums)
    }
    candidates = [
        (a, b) for a, b in combinations(df.columns, 2) if signatures[a] == signatures[b]
    ]
    if not candidates:
        return {}
    mismatch_counts = cleaned_df.agg(
        *[F.count_if(~col(a).eqNullSafe(col(b))) for a, b in candidates]
    ).first()
    originals: dict[str, str] = {}
    for (left, right), n_mismatches in zip(candidates, mismatch_counts):
        if n_mismatches == 0:
            originals.setdefault(right, left)
    return originals


def duplicate_columns(
    df: DataFrame, originals: Mapping[str, str] | None = None
) -> DataFrame:
    """Report which earlier column each column duplicates, if any. Pass ``originals`` if already computed."""
    originals = find_duplicate_columns(df) if originals is None else originals
    rows = [(name, originals.get(name), name in originals) for name in df.columns]
    return local_table(
        df.sparkSession,
        rows,
        "column_name string, duplicate_of string, is_duplicate boolean",
    )


def count_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count three-sigma outliers, IQR outliers and infinite values in each numeric column."""
    spark, columns = df.sparkSession, (
        numeric_columns(df) if columns is None else columns
    )
    sigma, iqr = run_concurrently(
        spark, [lambda: sigma_bounds(df, columns), lambda: iqr_bounds(df, columns)]
    )

    def build_counts_expr(name: str):
        value = col(name).cast("double")
        conditions = [is_finite(value)]
        for low, high in (
            bounds.get(name, (-math.inf, math.inf)) for bounds in (sigma, iqr)
        ):
            conditions += [
                is_finite(value) & (value < low),
                is_finite(value) & (value > high),
            ]
        return F.array(
            *map(F.count_if, [*conditions, value == -math.inf, value == math.inf])
        )

    counts_row = df.agg(*map(build_counts_expr, columns)).first() if columns else ()
    return local_table(
        spark,
        [(name, *counts) for name, counts in zip(columns, counts_row)],
        "column_name string, n_finite bigint, below_sigma bigint, above_sigma bigint, below_iqr bigint, "
        "above_iqr bigint, negative_infinite bigint, positive_infinite bigint",
    )


def summarize_data_quality(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    originals: Mapping[str, str] | None = None,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Return a one-row summary of table size, numeric columns, missing cells, duplicate rows and duplicate columns.

    Dates count as numeric. They often arrive as strings, so any column with 'date' in its name is treated as a date.
    Pass ``originals`` (from ``find_duplicate_columns``) and ``gaps`` (see ``compute_row_quality``) if already computed.
    """
    originals = find_duplicate_columns(df, markers) if originals is None else originals
    numeric_cols = set(numeric_columns(df)) | {
        name for name in df.columns if "date" in name.lower()
    }
    row_quality = compute_row_quality(df, markers, gaps=gaps)
    return row_quality.select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(numeric_cols)).alias("numeric_columns"),
        *row_quality.columns[1:],
        F.lit(len(originals)).alias("duplicate_columns"),
    )


def compute_row_quality(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    by: Sequence[str] = (),
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's ``n_rows`` and its shares of missing cells and duplicate rows over the non-grouping columns.

    Only hashes are shuffled for the full dataset; rows with duplicate hashes are then compared exactly. To save a
    pass, provide ``gaps``, a DataFrame with each group's ``n_rows`` and missing cell count (``n_missing``).
    """
    value_cols = [name for name in df.columns if name not in by]
    hashed_df = nullify_missing(df, markers, exclude=by).withColumn(
        "_hash", F.xxhash64(*cols(df.columns))
    )
    duplicate_hashes = checkpoint(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    duplicates = lookup(hashed_df, duplicate_hashes, ["_hash"], "left_semi").groupBy(
        *cols(df.columns)
    )
    duplicates = duplicates.agg((F.count("*") - 1).alias("_repeats")).select(
        *cols(by), "_repeats"
    )
    if gaps is None:
        n_missing = total(value.isNull().cast("int") for value in cols(value_cols))
        gaps = hashed_df.select(
            *cols(by), F.lit(1).alias("n_rows"), n_missing.alias("n_missing")
        )
    n_rows = sum_or_zero(F.col("n_rows"))
    return (
        union_all([gaps, duplicates])
        .groupBy(*cols(by))
        .agg(
            n_rows.alias("n_rows"),
            F.try_divide(F.sum("n_missing"), n_rows * len(value_cols)).alias(
                "missing_share"
            ),
            F.try_divide(sum_or_zero(F.col("_repeats")), n_rows).alias(
                "duplicate_row_share"
            ),
        )
    )
