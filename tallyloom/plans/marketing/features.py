"""Media features over each market's imputed weekly series. Offsets are row-based, so missing weeks are skipped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.columns import col, cols
from tallyloom.marketing.panel import filled_weeks
from tallyloom.marketing.variants import (
    ADSTOCK,
    LAG,
    S_CURVE,
    STOCKING,
    Variant,
    build_saturation_columns,
    build_timing_variants,
    compute_variant_correlations,
    with_best_variant_labels,
    apply_selected_variants,
    with_variants,
)
from tallyloom.operators.partitioning import spread
from tallyloom.operators.reshape import stack
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source


def panel_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing panel values within each market by backward fill, falling back to forward fill."""
    return MixProject(spark, source).filled_weeks()


def adstock_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return imputed media activity and its adstock at each configured half-life, per market, week and channel."""
    project = MixProject(spark, source)
    return _build_media_features(
        project, {ADSTOCK: _distinct_param_values(project.settings.features.half_lives)}
    )


def lag_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lags and rolling sums of media activity per market, week and channel."""
    project = MixProject(spark, source)
    lags = {
        LAG: _distinct_param_values(project.settings.features.lags),
        STOCKING: project.settings.features.stocking_lags,
    }
    return _build_media_features(project, lags).drop("filled_value")


def s_curve_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute saturation curves per market, week and channel, using a market-specific saturation level."""
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.settings.features
    adstocks = [
        Variant(channel, ADSTOCK, settings.usual_half_life) for channel in roles.media
    ]
    curves = {
        a.variable: build_saturation_columns(
            roles.series, a, settings.curve_rate(a.variable)
        )
        for a in adstocks
    }
    wide_df = with_variants(
        project.filled_weeks(), roles.series, adstocks, settings
    ).withColumns(
        {
            f"{channel}_{name}": expr
            for channel, exprs in curves.items()
            for name, expr in exprs.items()
        }
    )
    row_exprs = [
        {"variable": channel} | {name: col(f"{channel}_{name}") for name in exprs}
        for channel, exprs in curves.items()
    ]
    return stack(wide_df, roles.keys, row_exprs)


def best_transformation(spark: SparkSession, source: Source) -> DataFrame:
    """Select the adstock or lag most correlated with sales per market and channel, and return its weekly values."""
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.settings.features
    variants = build_timing_variants(roles, settings)
    media_df = spread(
        project.weeks().select(*cols([*roles.keys, roles.target, *roles.media])),
        [roles.group],
    )
    wide_df = with_variants(
        filled_weeks(media_df, roles), roles.series, variants, settings
    )
    selected_df = apply_selected_variants(
        with_best_variant_labels(wide_df, roles, variants), roles, variants
    )
    row_exprs = [
        {
            "variable": channel,
            "chosen": col(f"{channel}_chosen"),
            "correlation": col(f"{channel}_correlation"),
            "best_value": col(channel),
        }
        for channel in roles.media
    ]
    return stack(selected_df, roles.keys, row_exprs)


def mix_feature_engineering(
    spark: SparkSession, source: Source, weeks: DataFrame | None = None
) -> DataFrame:
    """Build all adstock, lag and saturation variants of each channel and correlate them with sales per market.

    Writes the imputed panel with all variant columns to the ``features`` stage and the result to ``variant_fit``.
    Pass ``weeks`` to reuse a deduplicated panel that is already materialized.
    """
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.settings.features
    variants = [
        *build_timing_variants(roles, settings),
        *[Variant(channel, S_CURVE) for channel in roles.media],
    ]
    imputed_df = project.filled_weeks() if weeks is None else filled_weeks(weeks, roles)
    wide_df = with_variants(imputed_df, roles.series, variants, settings)
    features_df = project.write_stage("features", {"panel": wide_df})["panel"]
    tables = {
        "correlations.csv": compute_variant_correlations(features_df, roles, variants)
    }
    return project.write_stage("variant_fit", tables)["correlations.csv"]


def _distinct_param_values(
    params_by_channel: Mapping[str, Sequence[float]],
) -> list[float]:
    return sorted({value for values in params_by_channel.values() for value in values})


def _build_media_features(
    project: MixProject, parameters: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return one row per market, week and channel, with ``filled_value`` and one column per transformation."""
    roles = project.roles
    variants = [
        Variant(channel, kind, p)
        for channel in roles.media
        for kind, values in parameters.items()
        for p in values
    ]
    wide_df = with_variants(
        project.filled_weeks(), roles.series, variants, project.settings.features
    )
    row_exprs = [
        {"variable": channel, "filled_value": col(channel)}
        | {
            variant.label: col(variant.column)
            for variant in variants
            if variant.variable == channel
        }
        for channel in roles.media
    ]
    return stack(wide_df, roles.keys, row_exprs)
