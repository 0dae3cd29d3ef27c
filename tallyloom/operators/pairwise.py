"""Covariances and correlations across many columns, using pairwise-complete observations.

Let X be the data with missing values set to 0, and M the mask of non-missing values. The products M'M, X'M,
(X * X)'M and X'X give the count and sums for every pair, so each batch needs only four matrix products regardless
of the number of pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols, quote
from tallyloom.functions.missing import number
from tallyloom.functions.numeric import clamp

_SUM_COLUMNS = ["n", "x", "y", "xx", "yy", "xy"]
# A centered sum of squares below this fraction of the raw sum of squares is rounding error from a constant column.
_ROUNDING_TOLERANCE = 1e-12


def pairs_by_matrix_products(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[tuple[int, int]],
    by: Sequence[str],
) -> DataFrame:
    """Compute ``n_pairs``, sample ``covariance`` and ``correlation`` per group and column index pair (``a``, ``b``)."""
    values = df.select(*cols(by), F.array(*map(number, columns)).alias("_row"))
    # Center on the median to avoid catastrophic cancellation when deriving deviations from raw sums.
    medians = df.agg(
        *[F.percentile_approx(number(name), 0.5, 100) for name in columns]
    ).first()
    sum_batches = partial(
        _compute_batch_sums,
        np.array([median or 0.0 for median in medians]),
        *np.array(positions, np.int32).T,
    )
    fields = [
        *(f"{quote(name)} {data_type}" for name, data_type in values.dtypes[:-1]),
        "a int",
        "b int",
    ]
    sums = values.mapInArrow(
        sum_batches, ", ".join([*fields, *(f"{name} double" for name in _SUM_COLUMNS)])
    )

    n, x, y, xx, yy, xy = map(F.sum, _SUM_COLUMNS)
    comoment = xy - F.try_divide(x * y, n)

    def centered_norm(total: Column, sum_squares: Column) -> Column:
        centered_sum_squares = sum_squares - F.try_divide(total * total, n)
        return F.sqrt(
            F.when(
                centered_sum_squares > _ROUNDING_TOLERANCE * sum_squares,
                centered_sum_squares,
            )
        )

    return sums.groupBy(*cols(by), "a", "b").agg(
        n.cast("bigint").alias("n_pairs"),
        F.try_divide(comoment, n - 1).alias("covariance"),
        clamp(
            comoment / (centered_norm(x, xx) * centered_norm(y, yy)), -1.0, 1.0
        ).alias("correlation"),
    )


def _compute_batch_sums(
    origins: np.ndarray, a: np.ndarray, b: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = (
            batch["_row"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
            - origins
        )
        for keys, row_indices in _iter_groups(pa.table(batch).drop_columns("_row")):
            x = np.nan_to_num(values[row_indices])
            mask = np.isfinite(values[row_indices]).astype(float)
            n = mask.T @ mask
            totals = x.T @ mask
            sum_squares = (x * x).T @ mask
            cross_products = x.T @ x
            sums = (
                n[a, b],
                totals[a, b],
                totals[b, a],
                sum_squares[a, b],
                sum_squares[b, a],
                cross_products[a, b],
            )
            key_arrays = {name: pa.repeat(key, len(a)) for name, key in keys.items()}
            yield pa.record_batch(
                key_arrays | {"a": a, "b": b} | dict(zip(_SUM_COLUMNS, sums))
            )


def _iter_groups(
    keys: pa.Table,
) -> Iterator[tuple[dict[str, pa.Scalar], np.ndarray | slice]]:
    """Yield each distinct key combination with its row indices."""
    if not (names := keys.column_names):
        yield {}, slice(None)
        return
    groups = (
        keys.append_column("_no", pa.array(np.arange(len(keys))))
        .group_by(names)
        .aggregate([("_no", "list")])
    )
    for i, row_indices in enumerate(groups["_no_list"]):
        yield {name: groups[name][i] for name in names}, row_indices.values.to_numpy()
