"""Per-market Bayesian sales models with sign-constrained priors that encode business expectations."""

from dataclasses import asdict, astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.functions.columns import col, cols
from tallyloom.marketing.coefficients import GLOBAL_INTERCEPT, Coefficients
from tallyloom.marketing.modelling import TARGET
from tallyloom.marketing.panel import fill_driver_gaps, log_transform_drivers
from tallyloom.models.linear import INTERCEPT
from tallyloom.models.priors import NoisePrior, Prior
from tallyloom.models.separate_posteriors import fit_per_group, fitted_value
from tallyloom.operators.partitioning import spread
from tallyloom.operators.reshape import stack
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize


def mix_model_signed_priors(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a log-log sales model per market using the configured priors. Returns one row per market and ``term``.

    Uses only weeks with positive observed sales. Drivers are imputed, then treated as 0 if still missing or
    negative. ``beta`` and ``beta_sd`` are the posterior mean and standard deviation. The ``market_models`` stage
    also contains the priors used, per-market predictions and metrics, and the markets with too few rows to fit.
    """
    project = MixProject(spark, source)
    roles = project.roles
    settings = project.settings.market_models
    priors = _resolve_priors(project)
    weeks = project.weeks().select(*cols([*roles.keys, roles.target, *roles.drivers]))
    weeks = materialize(log_transform_drivers(fill_driver_gaps(weeks, roles), roles))
    has_sales = col(roles.target) > 0
    train_df = weeks.filter(has_sales).withColumn(TARGET, F.log1p(col(roles.target)))
    noise_prior = NoisePrior(**settings.noise)
    models_df = fit_per_group(
        spread(train_df, [roles.group]),
        roles.group,
        priors,
        TARGET,
        noise_prior,
        settings.min_rows,
    )
    models_df = materialize(models_df)
    term_names = [GLOBAL_INTERCEPT if term == INTERCEPT else term for term in priors]

    betas = F.col("betas")
    beta_sds = F.col("beta_sds")
    row_exprs = [
        {"term": name, "beta": betas[i], "beta_sd": beta_sds[i]}
        for i, name in enumerate(term_names)
    ]
    posterior_df = stack(models_df, [roles.group, "n_rows"], row_exprs)
    posterior_df = posterior_df.select(
        col(roles.group), "term", "n_rows", "beta", "beta_sd"
    )
    y_pred = F.expm1(fitted_value(priors)).alias("y_pred")
    predictions = materialize(
        train_df.join(models_df, roles.group).select(
            *cols([*roles.keys, roles.target]), y_pred
        )
    )
    metrics_df = regression_metrics(predictions, [roles.group], roles.target, "y_pred")
    row_counts_df = weeks.groupBy(col(roles.group)).agg(
        F.count_if(has_sales).alias("n_rows")
    )
    prior_rows = [
        (name, *astuple(prior)) for name, prior in zip(term_names, priors.values())
    ]
    tables = {
        "coefficients": posterior_df,
        "priors": local_table(
            spark,
            prior_rows,
            "term string, family string, scale double, sign string, centre double",
        ),
        "predictions": predictions,
        "metrics": metrics_df.join(
            models_df.select(col(roles.group), "noise"), roles.group
        ),
        "too_short": row_counts_df.filter(F.col("n_rows") < settings.min_rows),
    }
    return project.write_stage("market_models", tables, asdict(settings))[
        "coefficients"
    ]


def _resolve_priors(project: MixProject) -> dict[str, Prior]:
    """Return the prior for each term. For families with a ``centre``, it defaults to the supplied coefficient."""
    settings = project.settings.market_models
    if unknown_terms := sorted(
        settings.priors.keys() - {INTERCEPT, *project.roles.drivers}
    ):
        raise ValueError(
            f"There are priors for {unknown_terms}, which are neither 'intercept' nor drivers"
        )
    coefficients = Coefficients.from_tables(
        project.roles, project.catalog.load("raw/shared_coefficients")
    )
    priors = {}
    for term, beta in coefficients.shared.items():
        prior_config = settings.priors.get(term, settings.default_prior)
        prior = Prior(**prior_config)
        priors[term] = (
            replace(prior, centre=beta)
            if prior.is_centred and "centre" not in prior_config
            else prior
        )
    return priors
