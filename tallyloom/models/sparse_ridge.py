"""Ridge regression with one coefficient per categorical level, for columns of any cardinality.

``pyspark.ml`` estimators hold all coefficients on the driver. Here they stay in a DataFrame and are fitted by conjugate
gradients, with one pass over the data per step: join rows to their levels, sum within each row, and aggregate by level.
If a vector with one value per level is small enough to broadcast, tasks index into it instead of joining.

Two techniques speed up convergence. The intercept and numeric coefficients are solved exactly at every step, and a
block-Jacobi preconditioner solves each categorical column exactly in isolation. Convergence is therefore unaffected by
each column being collinear with the intercept, or by one nearly determining a numeric feature (e.g. product and cost).
"""

import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.features.sparse import SparseOneHot, join_level_values
from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import col, cols, constant, total
from tallyloom.functions.missing import all_finite
from tallyloom.models.collinearity import find_independent_columns
from tallyloom.models.linear import INTERCEPT, LinearModel
from tallyloom.models.moments import Moments, compute_moments
from tallyloom.operators import joins
from tallyloom.session import run_concurrently
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize


@dataclass(eq=False)
class SparseRidge(FittedStep):
    """Ridge model that adds ``yhat``: the sum of the intercept, numeric terms and betas of the row's known levels."""

    intercept: float
    slopes: dict[str, float]
    levels: DataFrame
    """One row per level: ``column_name``, ``level_value``, training ``n_rows`` and ``beta``. Null is encoded as ''."""
    table_bytes: dict[str, int]
    n_rows: int
    n_steps: int
    converged: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical: Sequence[str],
        numeric: Sequence[str],
        target: str,
        penalty: float = 1.0,
        tolerance: float = 1e-5,
        max_steps: int = 200,
    ) -> "SparseRidge":
        """Minimise the squared residuals plus ``penalty`` times the squared level betas. Features are not scaled.

        Uses all rows with a finite target and finite ``numeric`` features. Stops once the loss is guaranteed to be
        within relative ``tolerance`` of the optimum, or warns after ``max_steps``. Constant or collinear numeric
        features get a slope of 0.
        """
        if penalty <= 0 or not categorical:
            raise ValueError(
                "A sparse ridge needs a positive penalty and at least one category"
            )
        valid_df = df.filter(all_finite([*numeric, target]))
        jobs = [
            lambda: SparseOneHot.fit(valid_df, categorical),
            lambda: compute_moments(valid_df, [*numeric, target]),
        ]
        one_hot, moments = run_concurrently(df.sparkSession, jobs)
        moments.require_rows()
        independent_cols = (
            find_independent_columns(moments.select(numeric)) if numeric else []
        )
        solver = _ConjugateGradientSolver(
            valid_df, one_hot, moments.select([*independent_cols, target]), penalty
        )
        n_steps = next(
            (step for step in range(max_steps) if not solver.step(tolerance)), max_steps
        )
        if n_steps == max_steps:
            warnings.warn(
                f"The sparse ridge did not converge in {max_steps} steps", stacklevel=2
            )

        intercept, *slopes = solver.dense_coefficients()
        levels = materialize(
            one_hot.levels.join(
                solver.state.select("position", "beta"), "position"
            ).drop("position")
        )
        slopes = dict.fromkeys(numeric, 0.0) | dict(zip(independent_cols, slopes))
        return cls(
            intercept,
            slopes,
            levels,
            one_hot.table_bytes,
            moments.n,
            n_steps,
            n_steps < max_steps,
        )

    def coefficients(self) -> DataFrame:
        """Return ``feature``, ``level``, ``n_train`` and ``beta``; ``level`` is '' for the intercept and slopes."""
        dense = [
            (name, "", self.n_rows, beta)
            for name, beta in {INTERCEPT: self.intercept, **self.slopes}.items()
        ]
        levels = self.levels.select("column_name", "level_value", "n_rows", "beta")
        schema = "feature string, level string, n_train bigint, beta double"
        return local_table(levels.sparkSession, dense, schema).union(levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df, beta_cols = join_level_values(
            dataset, self.levels, "beta", self.table_bytes
        )
        terms = [
            *(slope * col(name) for name, slope in self.slopes.items()),
            *map(F.zeroifnull, beta_cols.values()),
        ]
        return joined_df.withColumn("yhat", self.intercept + total(terms)).drop(
            *beta_cols.values()
        )


class _ConjugateGradientSolver:
    """Preconditioned conjugate gradient solver for ``(X'X + penalty - U inv(G) U') beta = X' e``.

    X holds the one-hot indicators and Z the intercept and centred numeric features, with ``G = Z'Z`` and ``U = X'Z``.
    ``e`` is the residual from regressing the target on Z. ``state`` has one row per level, holding its row of U, its
    ``beta``, and its entries of the linear system's ``residual`` and the search ``direction``.
    """

    def __init__(
        self, df: DataFrame, one_hot: SparseOneHot, moments: Moments, penalty: float
    ):
        *numeric, target = moments.names
        self._start = LinearModel.least_squares(moments)
        self._penalty = penalty
        self._table_bytes = one_hot.table_bytes
        self._gram = np.pad(moments.scatter[:-1, :-1], (1, 0))
        self._gram[0, 0] = moments.n
        self._u = cols(f"u{i}" for i in range(len(self._gram)))
        error_coefs = np.append(-np.array(list(self._start.betas.values())), 1.0)
        self._loss = error_coefs @ moments.scatter @ error_coefs
        self._least_loss = 1e-12 * moments.products[-1, -1]
        self._last_gain = np.inf
        self._n_levels = one_hot.n_levels

        encoded_df, self._positions = one_hot.positions(df)
        dense = F.array(
            F.lit(1.0), *[col(name) - self._start.means[name] for name in numeric]
        ).alias("dense")
        error = (col(target) - self._start.prediction()).alias("error")
        self._rows = materialize(
            encoded_df.select(*self._positions.values(), dense, error)
        )
        sums = [F.sum(F.col("dense")[i]).alias(f"u{i}") for i in range(len(self._u))]
        sums = self._per_level(
            self._rows,
            F.array(*self._positions.values()),
            *sums,
            F.sum("error").alias("residual"),
        )
        levels = one_hot.levels.select(
            "position", "column_name", (F.col("n_rows") + penalty).alias("diagonal")
        )
        self.state = materialize(levels.join(sums, "position"))
        self.state = self.state.withColumns(
            dict.fromkeys(["beta", "direction"], F.lit(0.0))
        )
        # By the Woodbury identity, inverting each categorical column's block only requires these small inverses.
        corrections = self._sums(
            [a * b / F.col("diagonal") for a in self._u for b in self._u]
        )
        self._cores = np.linalg.inv(
            self._gram - corrections.reshape(-1, *self._gram.shape)
        )

    def step(self, tolerance: float) -> bool:
        """Run one iteration and return True, or return False if the betas have already converged."""
        residual, direction, diagonal = cols(["residual", "direction", "diagonal"])
        sums = self._sums(
            [
                residual * residual,
                *[factor * residual / diagonal for factor in (residual, *self._u)],
            ]
        )
        # Every eigenvalue of the system is at least the penalty, which bounds the optimality gap.
        if sums[:, 0].sum() / self._penalty <= tolerance * max(
            self._loss, self._least_loss
        ):
            return False
        corrections = np.einsum("cij,cj->ci", self._cores, sums[:, 2:])
        rho = float(sums[:, 1].sum() + (corrections * sums[:, 2:]).sum())
        correction_map = constant(
            dict(zip(self._positions, corrections.tolist())),
            "map<string, array<double>>",
        )
        preconditioned = (
            residual + self._times_u(correction_map[F.col("column_name")])
        ) / diagonal
        state = self.state.drop("product").withColumn(
            "direction", preconditioned + rho / self._last_gain * direction
        )
        # Avoid a checkpoint: it would retain the join size estimate, whose digit count multiplies with every step.
        with self._product(state) as product_df:
            self.state = materialize(state.join(product_df, "position"))

        ridge_product = F.col("product") + self._penalty * direction
        curvature, *projection = self._sums(
            [factor * direction for factor in (ridge_product, *self._u)]
        ).sum(axis=0)
        dense_correction = np.linalg.solve(self._gram, projection)
        step_size = float(rho / (curvature - dense_correction @ projection))
        matvec = ridge_product - self._times_u(dense_correction.tolist())
        updates = {
            "beta": F.col("beta") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        self.state, self._loss, self._last_gain = (
            self.state.withColumns(updates),
            self._loss - step_size * rho,
            rho,
        )
        return True

    def dense_coefficients(self) -> list[float]:
        """Return the optimal intercept and slopes given the current level betas."""
        correction = np.linalg.solve(
            self._gram, self._sums([u * F.col("beta") for u in self._u]).sum(axis=0)
        )
        intercept = (
            self._start.intercept
            - correction[0]
            + correction[1:] @ list(self._start.means.values())
        )
        return [
            float(intercept),
            *(list(self._start.betas.values()) - correction[1:]).tolist(),
        ]

    @contextmanager
    def _product(self, state: DataFrame) -> Iterator[DataFrame]:
        """Yield ``X'X`` times the search direction. If the direction can be broadcast, only per-level sums shuffle."""
        if self._n_levels * np.dtype(float).itemsize > joins.MAX_BROADCAST_BYTES:
            yield self._joined_product(state)
            return
        entries = state.select("position", "direction").toArrow()
        vector = np.zeros(self._n_levels)
        vector[entries["position"].to_numpy()] = entries["direction"].to_numpy()
        direction_bc = state.sparkSession.sparkContext.broadcast(vector)

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            level_sums = np.zeros_like(direction_bc.value)
            seen = np.zeros(len(direction_bc.value), bool)
            for batch in batches:
                positions = [column.to_numpy() for column in batch.columns]
                row_sums = sum(direction_bc.value[indices] for indices in positions)
                for indices in positions:
                    np.add.at(level_sums, indices, row_sums)
                    seen[indices] = True
            yield pa.record_batch(
                {"position": np.flatnonzero(seen), "product": level_sums[seen]}
            )

        positions_df = self._rows.select(*self._positions.values())
        partials = positions_df.mapInArrow(
            multiply_partition, "position bigint, product double"
        ).groupBy("position")
        try:
            yield partials.agg(F.sum("product").alias("product"))
        finally:
            direction_bc.destroy()

    def _joined_product(self, state: DataFrame) -> DataFrame:
        lookups = {
            column: (
                state.filter(F.col("column_name") == name).select(
                    "position", "direction"
                ),
                self._table_bytes[name],
            )
            for name, column in self._positions.items()
        }
        joined_df = joins.lookup_columns(
            self._rows.select(*lookups, F.array(*lookups).alias("positions")), lookups
        )
        row_sums = joined_df.select("positions", total(cols(lookups)).alias("move"))
        return self._per_level(
            row_sums, F.col("positions"), F.sum("move").alias("product")
        )

    def _sums(self, exprs: Sequence[Column]) -> np.ndarray:
        """Sum each expression over the levels, returning one row per categorical column."""
        totals = {
            name: sums
            for name, *sums in self.state.groupBy("column_name")
            .agg(*map(F.sum, exprs))
            .collect()
        }
        return np.array([totals[name] for name in self._positions])

    def _times_u(self, vector: Column | Sequence[float]) -> Column:
        return total(u * vector[i] for i, u in enumerate(self._u))

    @staticmethod
    def _per_level(df: DataFrame, positions: Column, *agg_exprs: Column) -> DataFrame:
        return (
            df.withColumn("position", F.explode(positions))
            .groupBy("position")
            .agg(*agg_exprs)
        )
