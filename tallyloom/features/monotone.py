"""Monotonic weight-of-evidence (WoE) binning for scorecards.

Spark computes the class counts per quantile bin. Adjacent bins are then merged until their event rates are monotonic,
which gives the least-squares isotonic fit (Ayer et al., 1955). Rates are exact fractions, so ties are detected exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.features.binning import Binning, WoeBinning
from tallyloom.functions.columns import col
from tallyloom.functions.missing import number
from tallyloom.operators.reshape import stack
from tallyloom.sources.local import local_table

TREND_SIGNS = {"rising": 1, "falling": -1}


class Bin(NamedTuple):
    """A bin's value range and its row counts for class 0 and class 1."""

    min_value: float | None
    max_value: float | None
    n_negative: int
    n_positive: int

    @property
    def rate(self) -> Fraction:
        return Fraction(self.n_positive, self.n_negative + self.n_positive)

    def pooled_with(self, upper_bin: "Bin") -> "Bin":
        n_negative = self.n_negative + upper_bin.n_negative
        n_positive = self.n_positive + upper_bin.n_positive
        return Bin(self.min_value, upper_bin.max_value, n_negative, n_positive)


@dataclass(eq=False)
class MonotoneWoeBinning(WoeBinning):
    """``WoeBinning`` whose event rate (the share of class 1) is strictly monotonic from bin 1 onwards."""

    directions: dict[str, str]
    bins: dict[str, list[Bin]]
    """Each column's bins, indexed by bin number. Bin 0 holds missing values and is exempt from monotonicity."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        bins: int = 10,
        directions: dict[str, str] | None = None,
    ) -> "MonotoneWoeBinning":
        """Split the rows labelled 0 or 1 into ``bins`` quantile bins and merge them until the rates are monotonic.

        A column not listed in ``directions`` uses the direction with the lower squared error, or 'rising' on a tie.
        """
        resolved_directions = dict(directions or {})
        merged_bins = {}
        for name, (missing_bin, *value_bins) in _quantile_bins(
            df.filter(col(label).isin(0, 1)), columns, label, bins
        ).items():
            fits = {
                direction: pool_adjacent_violators(value_bins, sign)
                for direction, sign in TREND_SIGNS.items()
            }
            errors = {
                direction: sum(bin_.n_negative * bin_.rate for bin_ in fit)
                for direction, fit in fits.items()
            }
            require_choice(
                "direction",
                resolved_directions.setdefault(name, min(errors, key=errors.get)),
                TREND_SIGNS,
            )
            merged_bins[name] = [missing_bin, *fits[resolved_directions[name]]]
        cuts = {
            name: [bin_.max_value for bin_ in column_bins[1:-1]]
            for name, column_bins in merged_bins.items()
        }
        # The extra trailing weight covers a column whose values were all missing during fitting.
        weights = {
            name: [woe or 0.0 for woe in (*_weights(column_bins), None)]
            for name, column_bins in merged_bins.items()
        }
        return cls(cuts, weights, resolved_directions, merged_bins)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` and non-empty bin. ``woe`` is null if the bin contains only one class."""
        rows = [
            (name, bin_no, self.directions[name], *bin_, woe)
            for name, column_bins in self.bins.items()
            for bin_no, (bin_, woe) in enumerate(
                zip(column_bins, _weights(column_bins))
            )
            if any(bin_[2:])
        ]
        schema = "feature string, bin_no int, direction string, min_value double, max_value double"
        return local_table(
            spark, rows, f"{schema}, n_negative bigint, n_positive bigint, woe double"
        )


def pool_adjacent_violators(bins: Sequence[Bin], sign: int) -> list[Bin]:
    """Merge adjacent bins until ``sign * rate`` is strictly increasing."""
    merged_bins: list[Bin] = []
    for current in bins:
        while merged_bins and sign * merged_bins[-1].rate >= sign * current.rate:
            current = merged_bins.pop().pooled_with(current)
        merged_bins.append(current)
    return merged_bins


def _quantile_bins(
    labelled_df: DataFrame, columns: Sequence[str], label: str, bins: int
) -> dict[str, list[Bin]]:
    """Return each column's missing-value bin, followed by its non-empty quantile bins."""
    binning = Binning.equal_frequency(labelled_df, columns, bins)
    value = F.col("value")
    projections = [
        {
            "feature": name,
            "bin_no": F.zeroifnull(binning.bin_of(name)),
            "value": number(name),
            "label": col(label),
        }
        for name in columns
    ]
    aggregates = (
        F.min(value),
        F.max(value),
        F.count_if(F.col("label") == 0),
        F.count_if(F.col("label") == 1),
    )
    bins_by_column = {name: {0: Bin(None, None, 0, 0)} for name in columns}
    for name, bin_no, *stats in (
        stack(labelled_df, [], projections)
        .groupBy("feature", "bin_no")
        .agg(*aggregates)
        .collect()
    ):
        bins_by_column[name][bin_no] = Bin(*stats)
    return {
        name: [column_bins[bin_no] for bin_no in sorted(column_bins)]
        for name, column_bins in bins_by_column.items()
    }


def _weights(bins: Sequence[Sequence]) -> list[float | None]:
    _, _, negatives, positives = zip(*bins)
    return [
        (
            math.log(n_negative * sum(positives) / (n_positive * sum(negatives)))
            if n_negative and n_positive
            else None
        )
        for n_negative, n_positive in zip(negatives, positives)
    ]
