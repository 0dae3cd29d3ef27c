"""Per-group Bayesian linear regression for any number of groups, with support for non-normal priors.

Spark aggregates each group, regardless of size, into one cross-product (Gram) matrix. Each task then solves hundreds
of groups per vectorised batch. Given the noise standard deviation, expectation propagation (Minka, 2001) approximates
each bound with a moment-matched normal factor; the noise is then integrated out on a grid. There is no sampling, so
results are deterministic and groups are independent of each other.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, quote, total
from tallyloom.functions.missing import all_finite
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.priors import NoisePrior, Prior

_GROUPS_PER_BATCH = 256
_N_SWEEPS = 8
_BISECTION_STEPS = 22
# Integration grid for the log noise standard deviation, in standard errors from its posterior mode.
_GRID = np.linspace(-5, 7, 25)
# Noise floor for groups with a perfect fit, as a fraction of the target's scale.
_MIN_NOISE = 1e-5
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(32)


def fit_per_group(
    df: DataFrame,
    group: str,
    priors: Mapping[str, Prior],
    target: str,
    noise_prior: NoisePrior,
    min_rows: int = 1,
) -> DataFrame:
    """Fit ``target`` for each group with at least ``min_rows`` complete rows, assuming independent normal errors.

    ``priors`` is keyed by feature name; include 'intercept' to fit one. Returns one row per group with ``n_rows``,
    posterior means ``betas`` and standard deviations ``beta_sds`` in ``priors`` order, and the mean ``noise``.
    """
    columns = [*_design_columns(priors), col(target).cast("double")]
    gram = F.array(
        *[
            F.sum(columns[i] * columns[j])
            for i, j in zip(*np.triu_indices(len(columns)))
        ]
    )
    valid_df = df.filter(all_finite([*priors.keys() - {INTERCEPT}, target]))
    gram_df = valid_df.groupBy(col(group)).agg(
        F.count("*").alias("n_rows"), gram.alias("block")
    )
    solver = Posterior(
        *np.array([prior.density() for prior in priors.values()]).T, noise_prior
    )
    schema = f"{quote(group)} {gram_df.dtypes[0][1]}, n_rows long, betas array<double>, beta_sds array<double>"
    return gram_df.filter(F.col("n_rows") >= min_rows).mapInArrow(
        solver.of_blocks, f"{schema}, noise double"
    )


def fitted_value(priors: Mapping[str, Prior]) -> Column:
    """Build the prediction expression for rows already joined to their group's ``betas``."""
    return total(
        F.col("betas")[i] * column for i, column in enumerate(_design_columns(priors))
    )


def _design_columns(priors: Mapping[str, Prior]) -> list[Column]:
    return [
        F.lit(1.0) if term == INTERCEPT else col(term).cast("double") for term in priors
    ]


@dataclass(frozen=True)
class Posterior:
    """Posterior solver holding each term's ``TruncatedNormal`` prior parameters and the noise prior."""

    precision: np.ndarray
    shift: np.ndarray
    low: np.ndarray
    high: np.ndarray
    noise: NoisePrior

    def of_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map rows of (group key, row count, Gram matrix upper triangle) to ``fit_per_group`` output rows."""
        n_cols = len(self.precision) + 1
        i, j = np.triu_indices(n_cols)
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_BATCH):
                chunk = batch.slice(start, _GROUPS_PER_BATCH)
                grams = np.zeros((len(chunk), n_cols, n_cols))
                grams[:, i, j] = grams[:, j, i] = (
                    chunk["block"].flatten().to_numpy().reshape(len(chunk), -1)
                )
                results = [
                    estimates.tolist()
                    for estimates in self.moments(grams, chunk["n_rows"].to_numpy())
                ]
                names = [*chunk.column_names[:2], "betas", "beta_sds", "noise"]
                yield pa.record_batch([*chunk.columns[:2], *results], names)

    def moments(
        self, grams: np.ndarray, n_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute posterior coefficient means and SDs and the mean noise SD from each group's ``[X, y].T @ [X, y]``."""
        target_scale = (
            np.sqrt(grams[:, -1, -1] / n_rows) + _MIN_NOISE * self.noise.scale
        )
        grams = grams.copy()
        grams[:, -1, -1] += n_rows * (_MIN_NOISE * target_scale) ** 2
        lower = np.log(_MIN_NOISE * target_scale)
        upper = np.log(1e3 * np.maximum(target_scale, self.noise.scale))
        for _ in range(_BISECTION_STEPS):
            midpoint = (lower + upper) / 2
            is_increasing = self._given_noise(grams, n_rows, np.exp(midpoint))[2] > 0
            lower = np.where(is_increasing, midpoint, lower)
            upper = np.where(is_increasing, upper, midpoint)

        log_sigmas = upper + _GRID[:, None] / np.sqrt(
            2 * np.maximum(n_rows - len(self.precision), 1)
        )
        means, variances, grads = map(
            np.array,
            zip(*(self._given_noise(grams, n_rows, np.exp(x)) for x in log_sigmas)),
        )
        # Integrating the gradient gives the log density up to a constant, without needing the truncation normalisers.
        log_pdf = np.pad(
            np.cumsum(
                (grads[1:] + grads[:-1]) / 2 * np.diff(log_sigmas, axis=0), axis=0
            ),
            ((1, 0), (0, 0)),
        )
        weights = np.exp(log_pdf - log_pdf.max(axis=0))
        weights /= weights.sum(axis=0)
        mean = np.einsum("kg,kgt->gt", weights, means)
        variance = np.einsum("kg,kgt->gt", weights, variances + (means - mean) ** 2)
        return (
            mean.clip(self.low, self.high),
            np.sqrt(variance.clip(min=0)),
            (weights * np.exp(log_sigmas)).sum(axis=0),
        )

    def _given_noise(
        self, grams: np.ndarray, n_rows: np.ndarray, sigma: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return coefficient means and variances given ``sigma``, and the log-posterior gradient for ``log(sigma)``."""
        scaled = grams / sigma[:, None, None] ** 2
        xx, xy = scaled[:, :-1, :-1], scaled[:, :-1, -1]
        # Add jitter proportional to the data precision so collinear terms stay solvable in a near-perfect fit.
        prior_precision = (self.precision + 1e-14 * np.einsum("gii->gi", xx))[
            :, None
        ] * np.eye(len(self.precision))
        mean, covariance = self._within_bounds(xx + prior_precision, xy + self.shift)
        second_moments = covariance + mean[:, :, None] * mean[:, None]
        expected_rss = (
            scaled[:, -1, -1]
            - 2 * (mean * xy).sum(axis=1)
            + (xx * second_moments).sum(axis=(1, 2))
        )
        return (
            mean,
            np.einsum("gii->gi", covariance),
            expected_rss - n_rows + self.noise.slope(sigma),
        )

    def _within_bounds(
        self, precision: np.ndarray, shift: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the mean and covariance of normals truncated to the prior bounds, by expectation propagation."""
        site_precision, site_shift = np.zeros((2, *shift.shape))
        bounded_terms = np.flatnonzero(np.isfinite(self.low) | np.isfinite(self.high))
        for terms in [bounded_terms] * _N_SWEEPS * bool(len(bounded_terms)) + [[]]:
            covariance = np.linalg.inv(
                precision + site_precision[:, None] * np.eye(shift.shape[1])
            )
            mean = np.einsum("gij,gj->gi", covariance, shift + site_shift)
            for term in terms:
                variance = np.abs(covariance[:, term, term])
                cov_column = covariance[:, term]
                cavity_precision = np.maximum(
                    1 / variance - site_precision[:, term], self.precision[term]
                )
                cavity_shift = mean[:, term] / variance - site_shift[:, term]
                tilted_mean, tilted_variance = truncated_normal_moments(
                    cavity_shift / cavity_precision,
                    cavity_precision**-0.5,
                    self.low[term],
                    self.high[term],
                )
                site_precision[:, term] = 1 / tilted_variance - cavity_precision
                site_shift[:, term] = tilted_mean / tilted_variance - cavity_shift
                slopes = cov_column / variance[:, None]
                mean = mean + slopes * (tilted_mean - mean[:, term])[:, None]
                covariance = covariance + np.einsum(
                    "gi,gj,g->gij", slopes, slopes, tilted_variance - variance
                )
        return mean, covariance


def truncated_normal_moments(
    loc: np.ndarray, scale: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and variance of normals truncated to ``[low, high]``. Stable even far out in the tails."""
    mode = loc.clip(low, high)
    z_mode = (mode - loc) / scale
    # Distance from the mode, in standard deviations, at which the density falls to exp(-20) of its peak.
    radius = 40 / (np.sqrt(z_mode**2 + 40) + np.abs(z_mode))
    start = np.maximum((low - mode) / scale, -radius)
    stop = np.minimum((high - mode) / scale, radius)
    offsets = start[:, None] + (stop - start)[:, None] * (_NODES + 1) / 2
    weights = _NODE_WEIGHTS * np.exp(-offsets * (z_mode[:, None] + offsets / 2))
    mean = np.average(offsets, axis=1, weights=weights)
    return mode + scale * mean, scale**2 * np.average(
        (offsets - mean[:, None]) ** 2, axis=1, weights=weights
    )
