"""Single-pass column means and cross-products, the sufficient statistics for linear models."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols

_CELL_SCHEMA = "part bigint, i bigint, j bigint, n bigint, mean_i double, mean_j double, scatter double"


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centred cross-products) of named columns."""

    names: Sequence[str]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def zeros(cls, names: Sequence[str], n: int) -> "Moments":
        """Return the moments of ``n`` all-zero rows."""
        return cls(
            list(names), n, np.zeros(len(names)), np.zeros((len(names), len(names)))
        )

    def require_rows(self) -> None:
        """Raise a ``ValueError`` if there are no rows to fit a model to."""
        if not self.n:
            raise ValueError(f"No row has finite values in all of {list(self.names)}")

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.names, n, self.mean + delta * (other.n / n), scatter)

    def select(self, names: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, in the given order."""
        indices = np.array([self.names.index(name) for name in names], dtype=int)
        return Moments(
            list(names),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def varying(self) -> list[str]:
        """Names of the non-constant columns."""
        return [
            name
            for name, sum_squares in zip(self.names, np.diag(self.scatter))
            if sum_squares > 0
        ]

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; all entries for a constant column are 0."""
        norms = np.sqrt(np.diag(self.scatter))
        norms[norms == 0] = 1
        return self.scatter / np.outer(norms, norms)

    @property
    def products(self) -> np.ndarray:
        """Uncentred cross-product (Gram) matrix, including a leading intercept column."""
        augmented_mean = np.append(1.0, self.mean)
        return np.pad(self.scatter, (1, 0)) + self.n * np.outer(
            augmented_mean, augmented_mean
        )


def compute_moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Compute moments over rows where all the given columns are finite, or return zeros if there are none."""
    return compute_moments_by_part(df, names, F.lit(0)).get(0) or Moments.zeros(
        names, 0
    )


def compute_moments_by_part(
    df: DataFrame, names: Sequence[str], part: Column
) -> dict[int, Moments]:
    """Compute moments in one pass, grouped by ``part``, a low-cardinality integer key such as a fold ID."""
    values = [
        column.cast("double").alias(f"x{idx}") for idx, column in enumerate(cols(names))
    ]
    partials = df.select(part.cast("bigint").alias("part"), *values).mapInArrow(
        _compute_partial_moments, _CELL_SCHEMA
    )

    # Offset the partition means by their minimum so that the scatter of a constant column is exactly 0.
    window = Window.partitionBy("part", "i", "j")
    n = F.col("n")
    offsets = partials.withColumns(
        {f"gap_{k}": F.col(f"mean_{k}") - F.min(f"mean_{k}").over(window) for k in "ij"}
    )
    shift_i, shift_j = (F.sum(n * F.col(f"gap_{k}")) / F.sum(n) for k in "ij")
    scatter = (
        F.sum(F.col("scatter") + n * F.col("gap_i") * F.col("gap_j"))
        - F.sum(n) * shift_i * shift_j
    )
    cells = (
        offsets.groupBy("part", "i", "j")
        .agg(F.sum(n), F.min("mean_i") + shift_i, scatter)
        .collect()
    )

    moments_by_part: dict[int, Moments] = {}
    for part_id, i, j, n_rows, mean, cross_product in cells:
        if part_id not in moments_by_part:
            moments_by_part[part_id] = Moments.zeros(names, n_rows)
        moments_by_part[part_id].mean[i] = mean
        moments_by_part[part_id].scatter[i, j] = moments_by_part[part_id].scatter[
            j, i
        ] = cross_product
    return moments_by_part


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's all-finite rows into one row per ``part`` and column pair."""
    origins, grams = {}, {}
    for batch in batches:
        part_ids, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        matrix = np.column_stack([np.ones(len(part_ids)), *columns])
        is_valid = np.isfinite(matrix).all(axis=1) & np.isfinite(part_ids)
        for part_id in np.unique(part_ids[is_valid]).astype(np.int64):
            rows = matrix[is_valid & (part_ids == part_id)]
            rows -= origins.setdefault(part_id, np.append(0.0, rows[0, 1:]))
            grams[part_id] = grams.get(part_id, 0.0) + rows.T @ rows
    for part_id, gram in grams.items():
        n, offset = gram[0, 0], gram[0, 1:] / gram[0, 0]
        mean = origins[part_id][1:] + offset
        scatter = gram[1:, 1:] - n * np.outer(offset, offset)
        i, j = np.triu_indices(len(mean))
        cells = {
            "part": np.full(len(i), part_id),
            "i": i,
            "j": j,
            "n": np.full(len(i), round(n)),
        }
        yield pa.record_batch(
            cells | {"mean_i": mean[i], "mean_j": mean[j], "scatter": scatter[i, j]}
        )
