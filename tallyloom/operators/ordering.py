"""Row indexes and running totals, computed without a window that moves a whole group into one task.

Rows are range-partitioned into slices of similar size, so a large group spans many slices. Each slice is processed
independently, then offset by the totals of the preceding slices. Both steps read materialized rows, so they see the
same slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols
from tallyloom.operators.joins import join_on_keys
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize

MIN_SLICE_ROWS = 100_000
_SAMPLES_PER_SLICE = 20


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based row index in the given order. Return the indexed DataFrame and its row count."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sliced.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    offsets, n_rows = [], 0
    for slice_id, first_row_id, size in sorted(slice_stats):
        offsets.append((slice_id, n_rows - first_row_id))
        n_rows += size
    offsets_df = F.broadcast(
        local_table(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    row_index = F.col("_serial") + F.col("_shift")
    return (
        sliced.join(offsets_df, "_slice").select(
            *cols(df.columns), row_index.alias(name)
        ),
        n_rows,
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum ``<column>_before`` and total ``<column>_total`` for ``sum_cols``.

    ``df`` must have one row per group and ``order_by`` value; aggregate ties first. Its rows are shuffled once.
    """
    # Groups only need to be contiguous, and comparing hashes is much faster than comparing keys.
    keyed = materialize(
        df.withColumns({"_group": F.xxhash64(F.lit(0), *cols(by)), "_order": order_by})
    )
    n_rows = keyed.count()
    group_keys = ["_group", *by]
    slice_rows = max(
        MIN_SLICE_ROWS,
        n_rows // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    if n_rows <= slice_rows:
        return _with_window_sums(keyed, group_keys, "_order", sum_cols).drop(
            "_group", "_order"
        )

    boundaries = F.broadcast(_compute_slice_boundaries(keyed, group_keys, slice_rows))
    sliced = with_bucket_index(
        join_on_keys(keyed, boundaries, group_keys, "left", True),
        "_order",
        F.col("_cuts"),
        n_rows // slice_rows,
    )
    slice_sums = sliced.filter(F.col("_cuts").isNotNull()).groupBy(
        *group_keys, "_cuts_below"
    )
    slice_sums = _with_window_sums(
        slice_sums.agg(*[F.sum(name).alias(name) for name in sum_cols]),
        group_keys,
        "_cuts_below",
        sum_cols,
    )
    offsets = F.broadcast(
        slice_sums.select(
            *cols(group_keys), "_cuts_below", F.struct("*").alias("_offsets")
        )
    )

    slice_keys = [*group_keys, "_cuts_below"]
    summed = join_on_keys(
        _with_window_sums(sliced.drop("_cuts"), slice_keys, "_order", sum_cols),
        offsets,
        slice_keys,
        "left",
        True,
    )
    adjusted = {}
    for before_col, total_col in (
        (f"{name}_before", f"{name}_total") for name in sum_cols
    ):
        adjusted[before_col] = F.col(before_col) + F.zeroifnull(
            F.col("_offsets")[before_col]
        )
        adjusted[total_col] = F.coalesce(F.col("_offsets")[total_col], total_col)
    return summed.withColumns(adjusted).drop(
        "_group", "_order", "_cuts_below", "_offsets"
    )


def with_bucket_index(
    df: DataFrame,
    value: str,
    boundaries: Column,
    max_boundaries: int,
    name: str = "_cuts_below",
) -> DataFrame:
    """Add the number of sorted ``boundaries`` below ``value``, using a binary search with one projection per step."""
    df = df.withColumns({"_searched": boundaries, name: F.lit(0)})
    bucket_idx = F.col(name)
    for bit in reversed(range(max_boundaries.bit_length())):
        exceeds_boundary = F.get("_searched", bucket_idx + 2**bit - 1) < F.col(value)
        df = df.withColumn(
            name, bucket_idx + F.when(exceeds_boundary, 2**bit).otherwise(0)
        )
    return df.drop("_searched")


def _compute_slice_boundaries(
    df: DataFrame, group: Sequence[str], slice_rows: int
) -> DataFrame:
    """Sample range boundaries for groups larger than one slice, giving about one per shuffle partition in total."""
    is_sampled = (
        F.pmod(
            F.xxhash64("_group", "_order"),
            F.lit(max(1, slice_rows // _SAMPLES_PER_SLICE)),
        )
        == 0
    )
    sample = F.sort_array(F.collect_list("_order"))
    boundaries = F.filter(sample, lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0).alias(
        "_cuts"
    )
    return (
        df.filter(is_sampled)
        .groupBy(*cols(group))
        .agg(boundaries)
        .filter(F.size("_cuts") > 0)
    )


def _with_window_sums(
    df: DataFrame, by: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*cols(by)).orderBy(order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_frame), F.lit(0))
        for name in sum_cols
    }
    return df.withColumns(
        running_sums
        | {f"{name}_total": F.sum(name).over(full_frame) for name in sum_cols}
    )
