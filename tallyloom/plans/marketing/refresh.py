"""Incremental refresh of the Bayesian sales model, with each run's priors centred on the previous posterior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.functions.columns import all_of, col, cols
from tallyloom.marketing.coefficients import (
    Coefficients,
    format_group_term,
    linear_predictor,
)
from tallyloom.marketing.modelling import TARGET
from tallyloom.marketing.panel import fill_driver_gaps, log_transform_drivers
from tallyloom.marketing.priors import (
    extract_intercept_priors,
    extract_shared_priors,
    build_shared_prior_table,
    build_prior_table_from_coefficients,
)
from tallyloom.models.bayesian import Priors, fit_from_priors
from tallyloom.models.linear import INTERCEPT
from tallyloom.operators.reshape import union_all
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.scratch import materialize


def mix_model_from_priors(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the earlier weeks with priors centred on the input coefficients, then refresh the fit on the newer weeks.

    Returns one row per ``run_no`` and ``term``, with the prior used and the posterior ``beta`` and ``beta_sd``.
    Only weeks with positive observed sales and no missing or negative drivers after imputation are used.
    """
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.settings.refresh
    weekly_df = project.weeks().select(
        *cols([*roles.keys, roles.target, *roles.drivers])
    )
    weekly_df = materialize(fill_driver_gaps(weekly_df, roles))
    groups = weekly_df.select(col(roles.group)).distinct()
    initial_priors_df = build_prior_table_from_coefficients(
        project.coefficients(), groups, settings.driver_width, settings.intercept_width
    )
    project.save_priors("refresh_1", initial_priors_df)

    valid_df = weekly_df.filter(
        (col(roles.target) > 0) & all_of(col(name) >= 0 for name in roles.drivers)
    )
    model_df = log_transform_drivers(valid_df, roles).withColumn(
        TARGET, F.log1p(col(roles.target))
    )
    is_newer = col(roles.time) >= F.lit(str(settings.newer_from)).cast("date")
    return union_all(
        [
            run_refresh_stage(project, run_no, model_df.filter(in_period))
            for run_no, in_period in ((1, ~is_newer), (2, is_newer))
        ]
    )


def run_refresh_stage(project: MixProject, run_no: int, df: DataFrame) -> DataFrame:
    """Fit with the saved ``refresh_<run_no>`` priors, write the stage of that name, and save the next run's priors."""
    spark = project.spark
    roles = project.roles
    name = f"refresh_{run_no}"
    priors_df = project.priors(name)
    priors = Priors(
        extract_shared_priors(priors_df, roles),
        noise_scale=project.settings.refresh.noise_scale,
    )
    fit = fit_from_priors(
        df,
        roles.group,
        roles.drivers,
        TARGET,
        priors,
        extract_intercept_priors(priors_df, roles),
    )

    group_effects = materialize(fit.by_group)
    intercepts = group_effects.select(
        format_group_term(F.lit(INTERCEPT), roles.group), "beta", "std_error"
    )
    estimates = (
        build_shared_prior_table(spark, fit.shared)
        .union(intercepts)
        .toDF("term", "beta", "beta_sd")
    )
    posterior = estimates.join(priors_df, "term").select(
        F.lit(run_no).alias("run_no"),
        "term",
        F.col("centre").alias("prior_centre"),
        F.col("width").alias("prior_width"),
        F.lit(fit.n_rows).cast("bigint").alias("n_rows"),
        "beta",
        "beta_sd",
    )
    coefficients = Coefficients(
        roles,
        {term: distribution.mean for term, distribution in fit.shared.items()},
        group_effects,
    )
    prediction_col = F.expm1(linear_predictor(roles)).alias("y_pred")
    predictions = coefficients.attach(df).select(
        *cols([*roles.keys, roles.target]), prediction_col
    )
    tables = {
        **coefficients.to_tables(spark),
        "posterior": posterior,
        "priors": priors_df,
        "predictions": predictions,
        "metrics": regression_metrics(predictions, [], roles.target, "y_pred"),
    }
    saved_posterior = project.write_stage(
        name, tables, {"noise": fit.noise, "noise_scale": priors.noise_scale}
    )["posterior"]
    next_priors_df = saved_posterior.select(
        "term", F.col("beta").alias("centre"), F.col("prior_width").alias("width")
    )
    project.save_priors(f"refresh_{run_no + 1}", next_priors_df)
    return saved_posterior
