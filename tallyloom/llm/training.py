"""Shared training utilities: fold assignment, bounded sampling and an Adam optimiser."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import checkpoint


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` equals ``fold``. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def bounded_sample(
    df: DataFrame, max_rows: int, keys: Sequence[str], balance: Sequence[str] = ()
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows from the whole table by hashing ``keys``.

    The classes defined by the ``balance`` columns get roughly equal quotas. If a class is too small to fill its
    quota, the remainder goes to the other classes.
    """
    with_class = df.withColumn("_class", F.xxhash64(F.lit(0), *balance))
    class_sizes = checkpoint(
        with_class.groupBy("_class").agg(F.count("*").alias("_rows"))
    )
    if balance:
        with_size = lookup(with_class, class_sizes, ["_class"])
    else:
        with_size = with_class.withColumn(
            "_rows", F.lit(sum(n_rows for _, n_rows in class_sizes.collect()))
        )
    approx_rank = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53 * F.col("_rows")
    # Filter out rows that rank too far down to be sampled before the per-task top-k results are merged.
    candidates = with_size.filter(
        approx_rank
        <= _compute_per_class_limit(
            class_sizes, max_rows + 8 * math.isqrt(max_rows) + 50
        )
    )
    return (
        candidates.orderBy(approx_rank, *keys).limit(max_rows).drop("_class", "_rows")
    )


def _compute_per_class_limit(class_sizes: DataFrame, n_rows: int) -> int:
    """Return the per-class row limit needed to reach ``n_rows`` in total, taking smaller classes in full."""
    histogram = class_sizes.groupBy(F.least("_rows", F.lit(n_rows))).count().collect()
    return bisect_left(
        range(n_rows),
        n_rows,
        key=lambda limit: sum(min(size, limit) * n for size, n in histogram),
    )


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
