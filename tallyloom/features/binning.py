"""Discretization of numeric features into right-closed bins numbered from 1."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import col, constant
from tallyloom.functions.missing import number
from tallyloom.functions.numeric import count_cuts_below, equal_width_bin
from tallyloom.operators.association import compute_weight_of_evidence
from tallyloom.operators.ordering import with_bucket_index
from tallyloom.operators.quantiles import (
    compute_column_quantiles,
    equal_frequency_fractions,
)
from tallyloom.operators.reshape import unpivot_to_indexed_series, stack


@dataclass(eq=False)
class Binning(FittedStep):
    """Adds ``<column><suffix>``: 1 plus the number of cut points strictly below the value, or null if it is missing."""

    cuts: dict[str, list[float]]
    suffix: str = "_bin"

    @classmethod
    def equal_frequency(
        cls, df: DataFrame, columns: Sequence[str], bins: int = 10
    ) -> "Binning":
        """Fit cut points at exact quantiles. Tied values share a bin, so some bins may be empty."""
        cuts = compute_column_quantiles(
            df, columns, equal_frequency_fractions(bins), interpolate=False
        )
        return cls({name: cuts.get(name, []) for name in columns})

    @classmethod
    def supervised(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        target: str,
        max_bins: int = 8,
        min_share: float = 0.05,
        n_prebins: int = 100,
    ) -> "Binning":
        """Fit the cut points that minimize the within-bin variance of the target.

        Spark sums the target over ``n_prebins`` quantile pre-bins per feature. The driver then finds the optimal
        merge of adjacent pre-bins into bins that each hold at least ``min_share`` of the rows.
        """
        labelled_df = df.withColumn("_target", number(target)).filter(
            F.col("_target").isNotNull()
        )
        prebinning = cls.equal_frequency(labelled_df, columns, n_prebins)
        edges = constant(list(prebinning.cuts.values()), "array<array<double>>")[
            F.col("series")
        ]
        prebinned_df = with_bucket_index(
            unpivot_to_indexed_series(labelled_df, columns, ["_target"]),
            "value",
            edges,
            n_prebins - 1,
            "slice",
        )
        stats = prebinned_df.groupBy("series", "slice").agg(
            F.count("*").alias("n"), F.sum("_target").alias("amount")
        )
        stats = sorted(stats.collect())
        cuts = {}
        for feature_idx, name in enumerate(columns):
            prebins = [row for row in stats if row.series == feature_idx]
            ends = (
                _find_optimal_bin_edges(
                    np.array([(row.n, row.amount) for row in prebins]),
                    max_bins,
                    min_share,
                )
                if prebins
                else []
            )
            cuts[name] = [prebinning.cuts[name][prebins[end - 1].slice] for end in ends]
        return cls(cuts)

    @property
    def outputs(self) -> list[str]:
        """The output column names."""
        return [name + self.suffix for name in self.cuts]

    def bin_of(self, name: str) -> Column:
        """Return the bin number expression for the given column."""
        return count_cuts_below(number(name), self.cuts[name]) + 1

    def summary(self, df: DataFrame, target: str) -> DataFrame:
        """Return the edges (null if unbounded), ``n_rows`` and ``mean_target`` per feature and non-empty bin."""
        target_df = df.withColumn("_target", number(target))
        binned_df = stack(
            target_df,
            ["_target"],
            [{"feature": name, "bin_no": self.bin_of(name)} for name in self.cuts],
        )
        bin_stats = binned_df.dropna().groupBy("feature", "bin_no")
        bin_stats = bin_stats.agg(
            F.count("*").alias("n_rows"), F.avg("_target").alias("mean_target")
        )
        padded_cuts = {name: [None, *cuts, None] for name, cuts in self.cuts.items()}
        edges = constant(padded_cuts, "map<string, array<double>>")[F.col("feature")]
        lower = edges[F.col("bin_no") - 1].alias("lower_edge")
        upper = edges[F.col("bin_no")].alias("upper_edge")
        return bin_stats.select(
            "feature", "bin_no", lower, upper, "n_rows", "mean_target"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Inlining the cut points of several columns, as ``bin_of`` does, generates a method too large for the JVM.
        for (name, cuts), output_col in zip(self.cuts.items(), self.outputs):
            # Bucketizer is left-closed, so split just above each cut. The extra 1.0 ensures the two buckets it needs.
            edges = np.unique([-np.inf, 1.0, np.inf, *np.nextafter(cuts, np.inf)])
            bucket_to_bin = constant(
                (np.searchsorted(cuts, edges[:-1]) + 1).tolist(), "array<int>"
            )
            bucketizer = Bucketizer(
                splits=edges.tolist(), inputCol="_binned_value", outputCol="_bucket_no"
            )
            bucketed_df = bucketizer.transform(
                dataset.withColumn("_binned_value", number(name))
            )
            dataset = bucketed_df.withColumn(
                output_col, bucket_to_bin[bucketed_df["_bucket_no"].cast("int")]
            )
            dataset = dataset.drop("_binned_value", "_bucket_no")
        return dataset


def _find_optimal_bin_edges(
    prebin_stats: np.ndarray, max_bins: int, min_share: float
) -> list[int]:
    """Find the end index of all but the last bin by dynamic programming over pre-bin row counts and target sums."""
    cum_counts, cum_sums = np.vstack([[0.0, 0.0], np.cumsum(prebin_stats, axis=0)]).T
    cum_sums -= cum_counts * cum_sums[-1] / cum_counts[-1]
    sizes = cum_counts - cum_counts[:, None]
    sums = cum_sums - cum_sums[:, None]
    explained_ss = np.where(
        sizes >= max(1.0, min_share * cum_counts[-1]),
        sums**2 / np.maximum(sizes, 1),
        -np.inf,
    )

    best_scores, ends = explained_ss[0], [[] for _ in cum_counts]
    for _ in range(max_bins - 1):
        candidate_scores = best_scores[:, None] + explained_ss
        starts, scores = candidate_scores.argmax(axis=0), candidate_scores.max(axis=0)
        ends = [
            [*ends[s], int(s)] if scores[e] > best_scores[e] else ends[e]
            for e, s in enumerate(starts)
        ]
        best_scores = np.maximum(best_scores, scores)
    return ends[-1]


@dataclass(eq=False)
class EqualWidthBinning(FittedStep):
    """Adds ``<column><suffix>``: the value's bin among ``bins`` equal-width bins over the fitted range, or null."""

    ranges: dict[str, Sequence[float]]
    bins: int
    suffix: str = "_bin"

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], bins: int = 10
    ) -> "EqualWidthBinning":
        """Fit each column's range. At transform time, out-of-range values fall into the first or last bin."""
        bounds = df.agg(
            *[F.array(F.min(value), F.max(value)) for value in map(number, columns)]
        ).first()
        return cls(
            {
                name: (low or 0.0, high or 0.0)
                for name, (low, high) in zip(columns, bounds)
            },
            bins,
        )

    def bin_of(self, name: str) -> Column:
        """Return the bin number expression for the given column."""
        return equal_width_bin(number(name), *self.ranges[name], self.bins) + 1

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name + self.suffix: self.bin_of(name) for name in self.ranges}
        )


@dataclass(eq=False)
class WoeBinning(FittedStep):
    """Adds ``<column>_bin``, with 0 for a missing value, and ``<column>_woe``, that bin's weight of evidence."""

    cuts: dict[str, list[float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
    ) -> "WoeBinning":
        """Fit quantile bins and their weights of evidence on rows labelled 0 or 1. A single-class bin gets weight 0."""
        labelled_df = df.filter(col(label).isin(0, 1))
        binning = Binning.equal_frequency(labelled_df, columns, bins)
        binned_df = labelled_df.withColumns(
            {name: binning.bin_of(name) for name in columns}
        )
        weights = {name: [0.0] * (bins + 1) for name in columns}
        for row in compute_weight_of_evidence(binned_df, columns, label).collect():
            weights[row.feature][int(row.level_value or 0)] = row.woe or 0.0
        return cls(binning.cuts, weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new_cols = {}
        for name, cuts in self.cuts.items():
            bin_no = F.coalesce(count_cuts_below(number(name), cuts) + 1, F.lit(0))
            new_cols |= {
                f"{name}_bin": bin_no,
                f"{name}_woe": constant(self.weights[name], "array<double>")[bin_no],
            }
        return dataset.withColumns(new_cols)
