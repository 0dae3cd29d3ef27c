"""Join diagnostics computed from per-key row counts, without running the join."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import all_of, col, cols, require_columns
from tallyloom.operators.reshape import stack, union_with_source_label


def count_rows_per_key(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] | None = None,
    b_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row counts ``a_rows`` and ``b_rows`` for each key in either table, including null keys.

    ``keys`` defaults to the shared column names; ``b_keys`` gives their names in ``b`` if those differ.
    Keys with mismatched types trigger a warning and are compared as strings.
    """
    keys = list(keys or [name for name in a.columns if name in b.columns])
    b_keys = list(b_keys or keys)
    require_columns(a, keys, "Table A")
    require_columns(b, b_keys, "Table B")
    a, b = a.select(*cols(keys)), b.select(*cols(b_keys)).toDF(*keys)
    for (key, a_type), (_, b_type) in zip(a.dtypes, b.dtypes):
        if a_type != b_type:
            warnings.warn(
                f"The key {key!r} is {a_type} in table A but {b_type} in table B",
                stacklevel=2,
            )
            a, b = (side.withColumn(key, col(key).cast("string")) for side in (a, b))
    combined = a.withColumn("_in_a", F.lit(True)).union(
        b.withColumn("_in_a", F.lit(False))
    )
    in_a = F.col("_in_a")
    return combined.groupBy(*cols(keys)).agg(
        F.count_if(in_a).alias("a_rows"), F.count_if(~in_a).alias("b_rows")
    )


def classify_key_presence(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] | None = None,
    labels: Sequence[str] = ("a_only", "b_only"),
) -> DataFrame:
    """Return ``count_rows_per_key`` for non-null keys, with ``presence`` set to one of ``labels`` or 'both'."""
    presence = (
        F.when(F.col("b_rows") == 0, labels[0])
        .when(F.col("a_rows") == 0, labels[1])
        .otherwise("both")
    )
    return count_rows_per_key(a, b, keys).dropna().withColumn("presence", presence)


def profile_join(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] | None = None,
    b_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Report key overlap, null keys, output row count and whether any keys are dropped, for each join type."""
    counts = count_rows_per_key(a, b, keys, b_keys)
    a_rows, b_rows = F.col("a_rows"), F.col("b_rows")
    not_null = all_of(key.isNotNull() for key in cols(counts.columns[:-2]))
    matched = not_null & (a_rows > 0) & (b_rows > 0)
    key_stats = {
        "a_only": F.count_if(not_null & (b_rows == 0)),
        "b_only": F.count_if(not_null & (a_rows == 0)),
        "in_both": F.count_if(matched),
        "in_either": F.count_if(not_null),
        "a_has_nulls": F.count_if(~not_null & (a_rows > 0)) > 0,
        "b_has_nulls": F.count_if(~not_null & (b_rows > 0)) > 0,
        "many_to_one": F.count_if(not_null & (b_rows > 1)) == 0,
    }
    summary = counts.agg(
        *[value.alias(name) for name, value in key_stats.items()],
        sum_or_zero(F.when(matched, a_rows * b_rows)).alias("pairs"),
        sum_or_zero(F.when(~matched, a_rows)).alias("a_alone"),
        sum_or_zero(F.when(~matched, b_rows)).alias("b_alone"),
    )
    inner_rows, a_unmatched, b_unmatched = cols(["pairs", "a_alone", "b_alone"])
    has_a_only_keys = F.col("a_only") > 0
    has_b_only_keys = F.col("b_only") > 0
    join_stats = [
        {
            "merge_kind": "inner",
            "merged_rows": inner_rows,
            "data_loss": has_a_only_keys | has_b_only_keys,
        },
        {
            "merge_kind": "left",
            "merged_rows": inner_rows + a_unmatched,
            "data_loss": has_b_only_keys,
        },
        {
            "merge_kind": "right",
            "merged_rows": inner_rows + b_unmatched,
            "data_loss": has_a_only_keys,
        },
        {
            "merge_kind": "outer",
            "merged_rows": inner_rows + a_unmatched + b_unmatched,
            "data_loss": False,
        },
    ]
    return stack(summary, key_stats, join_stats).select(
        "merge_kind", *key_stats, "merged_rows", "data_loss"
    )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each table, such as the two inputs and the output of a join."""
    sizes = {
        name: df.agg(
            F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    }
    return union_with_source_label(sizes, "table_name")
