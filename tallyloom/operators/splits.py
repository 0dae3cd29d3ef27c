"""Exact-size samples and train/test splits that are independent of row order and partitioning.

A seeded hash of the row ID defines a random order. Using the hash at the target rank as a threshold reduces
sampling to a filter, so the rows themselves are never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols
from tallyloom.functions.numeric import count_cuts_below
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_running_totals, with_row_index
from tallyloom.operators.quantiles import (
    compute_cumulative_value_counts,
    select_order_statistics,
)
from tallyloom.sources.local import ResultTooLargeError
from tallyloom.sources.scratch import materialize

SPLIT_COLUMN = "data_split"
TRAIN, TEST = "train", "test"

# Above this many strata, thresholds are joined from a table instead of inlined in the query plan.
MAX_THRESHOLDS = 200


def in_split(name: str) -> Column:
    """Return a predicate matching the rows of the named split."""
    return F.col(SPLIT_COLUMN) == name


def random_sort_key(ids: Sequence[str], seed: int) -> Column:
    """Return a deterministic pseudorandom bigint per row. Distinct values of a single bigint ID never collide."""
    return F.xxhash64(F.lit(seed), *cols(ids))


def sample_exact(
    df: DataFrame, ids: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Return a uniform sample of exactly ``share`` of the rows, with the sample size rounded half to even."""
    fraction = _as_fraction(share)
    return df.filter(
        _is_sampled(df, random_sort_key(ids, seed), F.lit(0), fraction, round)
    )


def random_split(
    df: DataFrame,
    ids: Sequence[str],
    test_share: float,
    seed: int,
    stratum: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``data_split``: 'test' for a random ``ceil(n * test_share)`` rows, 'train' for the rest.

    Each value of ``stratum``, including null, contributes that share of its rows, rounded up or down. The rows with
    the lowest hashes are always selected. Hash thresholds are computed on ``sized_by``, which defaults to ``df``.
    """
    fraction = _as_fraction(test_share)
    sort_key = random_sort_key(ids, seed)
    reference_df = df if sized_by is None else sized_by
    stratum_id = F.lit(0) if stratum is None else F.xxhash64(stratum)
    try:
        split_df, is_test = df, _is_sampled(
            reference_df, sort_key, stratum_id, fraction, math.ceil
        )
    except ResultTooLargeError:
        thresholds = _compute_stratum_thresholds(
            reference_df.select(stratum_id.alias("_stratum"), sort_key.alias("hash")),
            fraction,
        )
        split_df, is_test = lookup(
            df.withColumn("_stratum", stratum_id), thresholds, ["_stratum"]
        ), sort_key <= F.col("_last")
    return split_df.withColumn(
        SPLIT_COLUMN, F.when(is_test, TEST).otherwise(TRAIN)
    ).drop("_stratum", "_last")


def sequential_split(
    df: DataFrame, order_by: Sequence[str | Column], test_share: float, folds: int = 1
) -> DataFrame:
    """Add ``data_split`` and ``fold``, labelling the last ``ceil(n * test_share)`` rows by ``order_by`` as 'test'.

    ``fold`` divides the training rows into contiguous, near-equal folds numbered from 0; it is null for test rows.
    """
    indexed_df, n_rows = with_row_index(df, order_by, "_position")
    n_train = n_rows - math.ceil(n_rows * _as_fraction(test_share))
    fold_size, remainder = divmod(n_train, folds)
    fold_ends = [
        fold * fold_size + min(fold, remainder) - 1 for fold in range(1, folds)
    ]
    position = F.col("_position")
    labels = {
        SPLIT_COLUMN: F.when(position < n_train, TRAIN).otherwise(TEST),
        "fold": F.when(position < n_train, count_cuts_below(position, fold_ends)),
    }
    return indexed_df.withColumns(labels).drop("_position")


def _as_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, unlike {share}")
    return Fraction(share).limit_denominator(1_000_000)


def _is_sampled(
    df: DataFrame,
    sort_key: Column,
    stratum_id: Column,
    fraction: Fraction,
    round_func: Callable[[Fraction], int],
) -> Column:
    """Return a predicate for each stratum's first rows by ``sort_key``. Rounding is cumulative across strata."""

    def get_threshold_ranks(counts: Mapping[int, int]) -> dict[int, list[int]]:
        if len(counts) > MAX_THRESHOLDS:
            raise ResultTooLargeError(f"There are more than {MAX_THRESHOLDS} strata")
        strata = sorted(counts)
        cumulative_sizes = [
            round_func(n_rows * fraction)
            for n_rows in accumulate((counts[stratum] for stratum in strata), initial=0)
        ]
        sample_sizes = {
            stratum: end - start
            for stratum, (start, end) in zip(strata, pairwise(cumulative_sizes))
        }
        return {stratum: [size - 1] for stratum, size in sample_sizes.items() if size}

    _, thresholds = select_order_statistics(
        df.select(stratum_id.alias("series"), sort_key.alias("value")),
        get_threshold_ranks,
    )
    if not thresholds:
        return F.lit(False)
    entries = [
        F.lit(n).cast("bigint")
        for (stratum, _), threshold in thresholds.items()
        for n in (stratum, threshold)
    ]
    return F.coalesce(
        sort_key <= F.create_map(*entries)[stratum_id.cast("bigint")], F.lit(False)
    )


def _compute_stratum_thresholds(hashes_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Compute the ``_is_sampled`` hash threshold (``_last``) per ``_stratum``, rounding up, for any number of strata."""

    def sample_size(n_rows: Column) -> Column:
        return F.call_function(
            "div",
            n_rows * fraction.numerator + fraction.denominator - 1,
            F.lit(fraction.denominator),
        )

    ranked_df = materialize(
        compute_cumulative_value_counts(hashes_df, ["_stratum"], "hash")
    )
    n_before = F.col("n_before")
    strata_df = with_running_totals(
        ranked_df.groupBy("_stratum").agg(F.sum("n").alias("n")),
        [],
        F.col("_stratum"),
        ["n"],
    )
    sample_sizes_df = materialize(
        strata_df.select(
            "_stratum",
            (sample_size(n_before + F.col("n")) - sample_size(n_before)).alias("quota"),
        )
    )
    sampled_df = lookup(ranked_df, sample_sizes_df, ["_stratum"]).filter(
        n_before < F.col("quota")
    )
    return materialize(sampled_df.groupBy("_stratum").agg(F.max("hash").alias("_last")))
