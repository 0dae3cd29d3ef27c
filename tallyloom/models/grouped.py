"""Distributed computations for hierarchical linear models: ``y = X beta + Z b[group] + noise``.

The rows are aggregated once into a block of cross-products per group. Given the random-effects covariance, each
group's effects can be integrated out using only its own block, so evaluating a likelihood is a map over the blocks
followed by a sum. The blocks stay distributed because their number grows with the number of groups.

The covariance is always passed as a ``factor`` L with ``cov(b) = noise variance * L @ L.T``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col
from tallyloom.functions.missing import all_finite
from tallyloom.models.collinearity import find_independent_columns
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.moments import Moments, compute_moments
from tallyloom.sources.scratch import checkpoint


class WeightedScenario(NamedTuple):
    """One set of shared parameter values and its weight when averaging over scenarios."""

    weight: float
    factor: np.ndarray
    noise_variance: float
    beta: np.ndarray
    beta_covariance: np.ndarray


@dataclass(frozen=True)
class GroupedDesign:
    """Sufficient statistics of a hierarchical model. Both lists of terms start with the intercept."""

    fixed: list[str]
    random: list[str]
    moments: Moments
    """Moments of the fixed-effect features and the target over all rows."""
    blocks: DataFrame
    """One row per group, with ``Z.T @ [Z, X, y]`` as a flattened array."""

    @classmethod
    def summarise(
        cls,
        df: DataFrame,
        group: str,
        fixed: Sequence[str],
        random: Sequence[str],
        target: str,
        prune: bool = True,
    ) -> "GroupedDesign":
        """Aggregate the complete rows. With ``prune``, drop constant and collinear fixed-effect features."""
        valid_df = df.filter(all_finite([*fixed, *random, target]))
        moments = compute_moments(valid_df, [*fixed, target])
        moments.require_rows()
        selected = (
            find_independent_columns(moments.select(fixed)) if prune else list(fixed)
        )
        z, x = (
            [F.lit(1.0), *[col(name).cast("double") for name in names]]
            for names in (random, [*selected, target])
        )
        block = F.array(*[F.sum(left * right) for left in z for right in [*z, *x]])
        blocks_df = checkpoint(valid_df.groupBy(col(group)).agg(block.alias("block")))
        return cls(
            [INTERCEPT, *selected],
            [INTERCEPT, *random],
            moments.select([*selected, target]),
            blocks_df,
        )

    def integrate_groups(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``log det V`` and ``[X, y].T @ inv(V) @ [X, y]`` for every factor in a single Spark job.

        V is the covariance of all rows, including the random effects, divided by the noise variance.
        """
        n_random = len(self.random)
        width = len(self.fixed) + 1

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(factors), 1 + width * width))
            for batch in batches:
                zz, zw = _unpack_cross_products(batch, n_random)
                for i, factor in enumerate(factors):
                    log_det, shrinkage = _compute_shrinkage(zz, factor)
                    sums[i, 0] += log_det.sum()
                    sums[i, 1:] += (
                        zw.reshape(-1, width).T @ (shrinkage @ zw).reshape(-1, width)
                    ).ravel()
            yield pa.record_batch(
                {"cell": np.arange(sums.size), "amount": sums.ravel()}
            )

        partial_sums_df = self.blocks.select("block").mapInArrow(
            aggregate_partition, "cell bigint, amount double"
        )
        totals = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
            .sort_by("cell")
        )
        sums = totals["amount"].to_numpy().reshape(len(factors), -1)
        return sums[:, 0], self.moments.products - sums[:, 1:].reshape(-1, width, width)

    def group_effects(self, scenarios: Sequence[WeightedScenario]) -> DataFrame:
        """Return the posterior mean ``beta`` and its ``std_error`` for each group and random-effect ``term``."""
        terms, (group, group_type) = self.random, self.blocks.dtypes[0]

        def estimate_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                zz, zw = _unpack_cross_products(batch, len(terms))
                first_moment, second_moment = np.zeros((2, len(zz), len(terms)))
                for weight, factor, noise_variance, beta, beta_covariance in scenarios:
                    _, shrinkage = _compute_shrinkage(zz, factor)
                    shrunk_zw = shrinkage @ zw
                    mean = shrunk_zw @ np.append(-beta, 1.0)
                    var_from_beta = (
                        (shrunk_zw[:, :, :-1] @ beta_covariance) * shrunk_zw[:, :, :-1]
                    ).sum(axis=2)
                    first_moment += weight * mean
                    second_moment += weight * (
                        mean**2
                        + var_from_beta
                        + noise_variance * np.einsum("gii->gi", shrinkage)
                    )
                group_keys = batch.column(0).take(
                    np.repeat(np.arange(len(zz)), len(terms))
                )
                std_errors = np.sqrt(np.maximum(second_moment - first_moment**2, 0))
                columns = [
                    group_keys,
                    pa.array(terms * len(zz)),
                    first_moment.ravel(),
                    std_errors.ravel(),
                ]
                yield pa.record_batch(columns, [group, "term", "beta", "std_error"])

        schema = f"`{group}` {group_type}, term string, beta double, std_error double"
        return self.blocks.mapInArrow(estimate_effects, schema)


def _unpack_cross_products(
    batch: pa.RecordBatch, n_random: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's ``Z.T @ Z`` and ``Z.T @ [X, y]``."""
    blocks = (
        batch.column("block").flatten().to_numpy().reshape(batch.num_rows, n_random, -1)
    )
    return blocks[:, :, :n_random], np.ascontiguousarray(blocks[:, :, n_random:])


def _compute_shrinkage(
    zz: np.ndarray, factor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's ``log det V``, and the posterior covariance of its effects divided by the noise variance."""
    precision = np.eye(len(factor)) + factor.T @ zz @ factor
    return np.linalg.slogdet(precision)[1], factor @ np.linalg.inv(precision) @ factor.T
