"""Fit a sales model to the panel: model matrix, estimation, predictions and report tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import (
    FULL_SPLIT,
    regression_metrics,
    with_full_split,
)
from tallyloom.features.numeric import Scaling
from tallyloom.functions.columns import col, cols
from tallyloom.functions.missing import all_finite
from tallyloom.functions.numeric import guarded_log
from tallyloom.marketing.coefficients import Coefficients, linear_predictor
from tallyloom.marketing.panel import fill_driver_gaps
from tallyloom.marketing.priors import build_shared_prior_table
from tallyloom.marketing.settings import ModelSettings, PriorSettings, ColumnRoles
from tallyloom.models.bayesian import Normal, Priors, fit_bayesian
from tallyloom.models.lasso import fit_lasso
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.mixed import MixedFit, fit_mixed
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    in_split,
    random_sort_key,
    random_split,
    sequential_split,
)
from tallyloom.sources.local import local_table
from tallyloom.sources.reports import Tables
from tallyloom.sources.scratch import materialize

TARGET = "target"

# The central 95% of a normal distribution lies within this many standard deviations of the mean.
Z_SCORE_95 = 1.959964

Estimates = tuple[Coefficients, dict[str, DataFrame], dict[str, Any]]


def build_model_matrix(
    weeks: DataFrame, roles: ColumnRoles, settings: ModelSettings
) -> DataFrame:
    """Build the model matrix: ``data_split``, ``fold``, scaled and log-transformed variables, and ``target``.

    Scaling is fitted on the training rows, and the logarithm of a non-positive value is taken as 0. Units sold
    and revenue are also kept untransformed, for attribution.
    """
    df = weeks.select(*cols([*roles.keys, *roles.drivers, roles.target, roles.revenue]))
    df = split_weeks(
        fill_driver_gaps(df, roles) if settings.fill_drivers else df, roles, settings
    )
    if settings.scale_range:
        scaling = Scaling.min_max(
            df.filter(in_split(TRAIN)), roles.continuous, *settings.scale_range
        )
        df = scaling.transform(df)
    if settings.transformation == "loglog":
        df = df.withColumns(
            {name: guarded_log(1 + col(name)) for name in roles.continuous}
        )
    units = F.zeroifnull(col(roles.target))
    return df.withColumn(
        TARGET, units if settings.transformation == "linear" else guarded_log(1 + units)
    )


def split_weeks(
    weeks: DataFrame, roles: ColumnRoles, settings: ModelSettings
) -> DataFrame:
    """Add ``data_split`` and ``fold``. Missing drivers become 0; with ``fill_drivers``, their rows are dropped."""
    if settings.fill_drivers:
        df = weeks.filter(all_finite(roles.drivers))
    else:
        df = weeks.withColumns(
            {name: F.zeroifnull(col(name)) for name in roles.drivers}
        )
    if settings.split == "random":
        fold = F.pmod(
            random_sort_key(roles.keys, settings.seed + 1), F.lit(settings.folds)
        )
        split_df = random_split(
            materialize(df), roles.keys, settings.test_share, settings.seed
        )
        return split_df.withColumn("fold", F.when(in_split(TRAIN), fold))
    test_share = settings.test_share if settings.split == "sequential" else 0
    return sequential_split(
        df, cols([roles.time, roles.group]), test_share, settings.folds
    )


@dataclass(frozen=True)
class MixModel:
    """A fitted sales model and its model matrix."""

    settings: ModelSettings
    matrix: DataFrame
    coefficients: Coefficients
    details: Mapping[str, DataFrame]
    """Algorithm-specific report tables."""
    notes: Mapping[str, Any]

    @classmethod
    def fit(
        cls,
        weeks: DataFrame,
        roles: ColumnRoles,
        settings: ModelSettings,
        priors: Mapping[str, Normal] | None = None,
    ) -> "MixModel":
        """Fit the configured algorithm to the training rows. Pass ``priors`` unless they come from a preliminary fit.

        With ``fill_drivers``, ``notes["n_unfillable"]`` counts the weeks that were dropped.
        """
        matrix = build_model_matrix(weeks, roles, settings)
        train_df = matrix.filter(in_split(TRAIN) & is_usable_week(roles, settings))
        if settings.algorithm == "lasso":
            coefficients, details, notes = _estimate_lasso(train_df, roles)
        else:
            coefficients, details, notes = _estimate_bayesian(
                train_df, roles, settings, priors
            )
        if settings.fill_drivers:
            notes["n_unfillable"] = weeks.count() - matrix.count()
        return cls(settings, matrix, coefficients, details, notes)

    def predictions(self) -> DataFrame:
        """Return ``data_split`` and the actual and predicted (``y_pred``) units sold for each row of the matrix."""
        roles = self.coefficients.roles
        actual = F.col(TARGET)
        fitted = linear_predictor(roles)
        if self.settings.transformation != "linear":
            actual, fitted = F.expm1(actual), F.expm1(fitted)
        df = self.coefficients.attach(self.matrix)
        return df.select(
            *cols(roles.keys),
            SPLIT_COLUMN,
            actual.alias(roles.target),
            fitted.alias("y_pred"),
        )

    def tables(self) -> Tables:
        """Return coefficients, error metrics, and actual vs. predicted values for the train, test and full splits."""
        roles = self.coefficients.roles
        predictions = self.predictions()
        eval_df = with_full_split(
            predictions.filter(is_usable_week(roles, self.settings))
        )
        return {
            **self.coefficients.to_tables(self.matrix.sparkSession),
            **self.details,
            "metrics": regression_metrics(
                eval_df,
                [SPLIT_COLUMN],
                roles.target,
                "y_pred",
                n_features=len(roles.drivers),
            ),
            **{
                f"predictions_{split}": predictions.filter(in_split(split))
                for split in (TRAIN, TEST)
            },
            f"predictions_{FULL_SPLIT}": predictions,
        }


def fit_mixed_effects(df: DataFrame, roles: ColumnRoles) -> MixedFit:
    """Fit a mixed model of ``target`` with a random intercept and random slopes per group; other effects are fixed."""
    fixed_effects = [name for name in roles.drivers if name not in roles.random_slopes]
    return fit_mixed(df, roles.group, fixed_effects, roles.random_slopes, TARGET)


def is_usable_week(roles: ColumnRoles, settings: ModelSettings) -> Column:
    """Return a predicate that selects the weeks used for training and evaluation."""
    return col(roles.target) > 0 if settings.sold_weeks_only else F.lit(True)


def _estimate_lasso(train_df: DataFrame, roles: ColumnRoles) -> Estimates:
    model, penalty, cv_errors, converged = fit_lasso(
        train_df, roles.drivers, TARGET, F.col("fold")
    )
    penalty_search = local_table(
        train_df.sparkSession, cv_errors, "penalty double, held_out_mse double"
    )
    coefficients = Coefficients(roles, {INTERCEPT: model.intercept, **model.betas})
    notes = {"penalty": penalty, "n_train": model.n_rows, "converged": converged}
    return coefficients, {"penalty_search": penalty_search}, notes


def _estimate_bayesian(
    train_df: DataFrame,
    roles: ColumnRoles,
    settings: ModelSettings,
    priors: Mapping[str, Normal] | None,
) -> Estimates:
    prior_settings = settings.priors
    priors = priors or build_priors(
        _estimate_prior_means(train_df, roles, prior_settings.source), prior_settings
    )
    posterior = fit_bayesian(
        train_df,
        roles.group,
        roles.drivers,
        roles.random_slopes if settings.group_effects else None,
        TARGET,
        Priors(priors, prior_settings.group_scale, prior_settings.noise_scale),
        seed=settings.seed,
    )

    def build_effects_table(distributions: Mapping[str, Normal]) -> DataFrame:
        rows = [(term, *normal) for term, normal in distributions.items()]
        return local_table(
            train_df.sparkSession, rows, "term string, beta double, std_error double"
        )

    group_effects = (
        None if posterior.by_group is None else materialize(posterior.by_group)
    )
    coefficients = Coefficients(
        roles,
        {term: normal.mean for term, normal in posterior.shared.items()},
        group_effects,
    )
    effects = {
        "shared": build_effects_table(posterior.shared).select(
            F.lit("").alias(roles.group), "*"
        )
    }
    if group_effects is not None:
        effects[roles.group] = group_effects.withColumn(
            roles.group, col(roles.group).cast("string")
        )
    mean = F.col("beta")
    margin = Z_SCORE_95 * F.col("std_error")
    next_priors = {
        term: Normal(estimate, priors[term].std)
        for term, estimate in coefficients.averaged().items()
    }
    details = {
        "posterior": union_with_source_label(effects, "effect").withColumns(
            {"ci_low": mean - margin, "ci_high": mean + margin}
        ),
        "priors": build_shared_prior_table(train_df.sparkSession, priors),
        "next_priors": build_shared_prior_table(train_df.sparkSession, next_priors),
    }
    notes = {
        name: getattr(posterior, name)
        for name in ("group_spreads", "noise", "effective_draws", "converged")
    }
    return coefficients, details, notes | {"prior_source": prior_settings.source}


def _estimate_prior_means(
    train_df: DataFrame, roles: ColumnRoles, source: str
) -> Mapping[str, float]:
    if source == "lasso":
        return _estimate_lasso(train_df, roles)[0].shared
    if source == "mixed":
        fit = fit_mixed_effects(train_df, roles)
        return Coefficients(roles, fit.fixed, fit.random).averaged()
    raise ValueError(f"Priors from the source {source!r} must be passed in")


def build_priors(
    means: Mapping[str, float], prior_settings: PriorSettings
) -> dict[str, Normal]:
    """Build normal priors with the configured standard deviations, clipping means to their configured signs."""

    def build_prior(term: str, mean: float) -> Normal:
        if term in prior_settings.positive:
            return Normal(max(mean, 0.0), prior_settings.signed_std)
        if term in prior_settings.negative:
            return Normal(min(mean, 0.0), prior_settings.signed_std)
        return Normal(mean, prior_settings.std)

    return {term: build_prior(term, mean) for term, mean in means.items()}
