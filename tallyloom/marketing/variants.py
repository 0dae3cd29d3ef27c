"""Build transformed variants of media variables and select the one most correlated with sales in each market."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.numeric import logistic_saturation, saturation
from tallyloom.marketing.settings import FeatureSettings, ColumnRoles
from tallyloom.operators.association import compute_target_correlations
from tallyloom.operators.series import SeriesSpec, with_adstocks
from tallyloom.sources.local import local_table

RAW = "raw"
ADSTOCK = "adstock"
LAG = "lag"
STOCKING = "stocking"
S_CURVE = "s_curve"

CEILING_QUANTILE = 0.9
# Treat correlations within this tolerance as tied, so that floating-point error doesn't affect variant selection.
TIE_TOLERANCE = 1e-9


class Variant(NamedTuple):
    """A transformation applied to a variable; the parameter is a half-life or a number of rows."""

    variable: str
    transformation: str
    parameter: float = 0

    @property
    def label(self) -> str:
        return (
            f"{self.transformation}_{self.parameter:g}"
            if self.parameter
            else self.transformation
        )

    @property
    def column(self) -> str:
        return (
            self.variable
            if self.transformation == RAW
            else f"{self.variable}_{self.label}"
        )


def build_timing_variants(
    roles: ColumnRoles, settings: FeatureSettings
) -> list[Variant]:
    """Return the configured adstock and lag variants for every media channel."""
    grids = {ADSTOCK: settings.half_lives, LAG: settings.lags}
    return [
        Variant(name, kind, p)
        for name in roles.media
        for kind, grid in grids.items()
        for p in grid.get(name, ())
    ]


def saturation_ceiling(series: SeriesSpec, name: str) -> Column:
    """Return the saturation curve's ceiling: the series' 90th percentile, rounded to two decimals."""
    return (
        F.rint(F.percentile(col(name), CEILING_QUANTILE).over(series.whole) * 100) / 100
    )


def with_variants(
    panel: DataFrame,
    series: SeriesSpec,
    variants: Sequence[Variant],
    settings: FeatureSettings,
) -> DataFrame:
    """Add a column for each variant. The panel must have no missing values."""
    transforms = {
        LAG: series.lag,
        STOCKING: series.trailing_sum,
        S_CURVE: lambda name, _: saturation(
            col(name), saturation_ceiling(series, name), settings.curve_rate(name)
        ),
    }
    window_variants = [
        variant for variant in variants if variant.transformation not in (RAW, ADSTOCK)
    ]
    columns = {
        v.column: transforms[v.transformation](v.variable, v.parameter)
        for v in window_variants
    }
    adstocks = {
        v.column: (v.variable, v.parameter)
        for v in variants
        if v.transformation == ADSTOCK
    }
    return with_adstocks(panel.withColumns(columns), series, adstocks)


def build_saturation_columns(
    series: SeriesSpec, adstock: Variant, rate: float
) -> dict[str, Column]:
    """Return expressions for a channel's ceiling ``alpha``, its two saturation curves, and its saturated adstock."""
    value = col(adstock.variable)
    ceiling = saturation_ceiling(series, adstock.variable)
    return {
        "alpha": ceiling,
        "s_curve": saturation(value, ceiling, rate),
        "s_logistic": logistic_saturation(value, rate),
        "s_adstock": saturation(
            col(adstock.column), saturation_ceiling(series, adstock.column), rate
        ),
    }


def compute_variant_correlations(
    panel: DataFrame, roles: ColumnRoles, variants: Sequence[Variant]
) -> DataFrame:
    """Compute each variant's correlation ``coefficient`` with the target, per group."""
    all_ints = all(isinstance(variant.parameter, int) for variant in variants)
    schema = f"column_name string, variable string, transformation string, parameter {'int' if all_ints else 'double'}"
    lookup_df = F.broadcast(
        local_table(panel.sparkSession, [(v.column, *v) for v in variants], schema)
    )
    correlations = compute_target_correlations(
        panel, [v.column for v in variants], roles.target, [roles.group]
    )
    coefficient = F.col("correlation").alias("coefficient")
    return correlations.join(lookup_df, "column_name").select(
        col(roles.group), *Variant._fields, coefficient
    )


def with_best_variant_labels(
    panel: DataFrame, roles: ColumnRoles, variants: Sequence[Variant]
) -> DataFrame:
    """Add ``<channel>_chosen`` and ``<channel>_correlation`` for the variant most correlated with each group's sales.

    The raw channel is the first candidate. Ties go to the earliest candidate, and the raw channel is used if no
    correlation is defined. Selection runs within the existing group partitions, without another shuffle.
    """
    candidates_by_channel = _get_candidate_variants(roles, variants)
    target = roles.target
    added_ddl = ", ".join(
        f"`{channel}_chosen` string, `{channel}_correlation` double"
        for channel in candidates_by_channel
    )

    def label_group(table: pa.Table) -> pa.Table:
        sales = table[target].to_numpy()
        columns = dict(zip(table.column_names, table.columns))
        for channel, candidates in candidates_by_channel.items():
            correlations = _correlate_with_target(
                np.array([table[variant.column].to_numpy() for variant in candidates]),
                sales,
            )
            best_idx = int(
                np.argmax(correlations >= np.fmax.reduce(correlations) - TIE_TOLERANCE)
            )
            columns[f"{channel}_chosen"] = pa.repeat(
                candidates[best_idx].label, len(table)
            )
            columns[f"{channel}_correlation"] = pa.array(
                np.full(len(table), correlations[best_idx]), from_pandas=True
            )
        return pa.table(columns)

    return panel.groupBy(col(roles.group)).applyInArrow(
        label_group, f"{panel.schema.toNullable().toDDL()}, {added_ddl}"
    )


def select_best_variants(
    panel: DataFrame, roles: ColumnRoles, variants: Sequence[Variant]
) -> DataFrame:
    """Return one row per group, with the columns that ``with_best_variant_labels`` adds."""
    labelled_df = with_best_variant_labels(panel, roles, variants)
    return labelled_df.select(
        col(roles.group), *cols(labelled_df.columns[len(panel.columns) :])
    ).distinct()


def apply_selected_variants(
    labelled_df: DataFrame, roles: ColumnRoles, variants: Sequence[Variant]
) -> DataFrame:
    """Replace each media column with the variant named in ``<channel>_chosen``; a null label keeps the raw value."""
    replacements = {}
    for channel, candidates in _get_candidate_variants(roles, variants).items():
        label = F.coalesce(col(f"{channel}_chosen"), F.lit(RAW))
        replacements[channel] = F.coalesce(
            *[
                F.when(label == variant.label, col(variant.column))
                for variant in candidates
            ]
        )
    return labelled_df.withColumns(replacements).drop(*[v.column for v in variants])


def _correlate_with_target(values: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each row's Pearson correlation with the target over finite pairs, or NaN if either is constant there."""
    finite_mask = np.isfinite(values + target)
    pairs = np.where(finite_mask, np.broadcast_arrays(values, target), np.nan)
    # Subtract the minimum so that a constant series becomes exactly zero.
    pairs = np.nan_to_num(pairs - np.fmin.reduce(pairs, axis=2, keepdims=True))
    x, y = (
        pairs
        - pairs.sum(axis=2, keepdims=True)
        / finite_mask.sum(axis=1, keepdims=True).clip(min=1)
    ) * finite_mask
    scale = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return np.clip(np.vecdot(x, y) / np.where(scale > 0, scale, np.nan), -1, 1)


def _get_candidate_variants(
    roles: ColumnRoles, variants: Sequence[Variant]
) -> Mapping[str, list[Variant]]:
    return {
        name: [Variant(name, RAW), *[v for v in variants if v.variable == name]]
        for name in roles.media
    }
