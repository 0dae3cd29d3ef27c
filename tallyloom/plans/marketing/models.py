"""Marketing mix models that regress units sold on media and base variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.features.numeric import Scaling
from tallyloom.functions.columns import col, cols, alias_columns
from tallyloom.functions.numeric import guarded_log
from tallyloom.marketing.coefficients import Coefficients
from tallyloom.marketing.modelling import (
    TARGET,
    MixModel,
    fit_mixed_effects,
    build_model_matrix,
    build_priors,
)
from tallyloom.marketing.priors import extract_shared_priors
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import SPLIT_COLUMN
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.local import local_table
from tallyloom.sources.reports import Report
from tallyloom.sources.scratch import materialize


def mix_model_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the log-log model matrix: split by time, scaled using the training set, then log-transformed."""
    project = MixProject(spark, source)
    roles = project.roles
    matrix = build_model_matrix(
        project.weeks(), roles, project.settings.models["loglog"]
    )
    return matrix.select(*cols([*roles.keys, SPLIT_COLUMN, *roles.drivers, TARGET]))


def mix_model_run(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the log-log lasso on the earlier weeks and predict all weeks; save coefficients, metrics and predictions."""
    project = MixProject(spark, source)
    _, report = fit_and_save_model(project, "loglog", project.weeks())
    return report["predictions_full"].withColumn(
        "penalty", F.lit(report.notes.get("penalty")).cast("double")
    )


def semilog_lasso_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a cross-validated semi-log lasso on the scaled features of all weeks and return its coefficients."""
    project = MixProject(spark, source)
    model = MixModel.fit(
        project.weeks(), project.roles, project.settings.models["semilog"]
    )
    metadata_cols = {
        "penalty": F.lit(model.notes["penalty"]),
        "n_rows": F.lit(model.notes["n_train"]).cast("bigint"),
    }
    return model.coefficients.to_tables(spark)["coefficients"].withColumns(
        metadata_cols
    )


def mix_mixed_effects_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit log sales with shared fixed effects and per-market random intercepts and slopes.

    Features are min-max scaled to [0, 1]. The ``mixed_model`` stage also contains the scaled data and the averaged
    coefficients; its notes record whether the fit converged.
    """
    project = MixProject(spark, source)
    roles = project.roles
    model_cols = {name: F.zeroifnull(col(name)) for name in roles.drivers} | {
        TARGET: guarded_log(col(roles.target))
    }
    model_df = materialize(
        project.weeks().select(*cols(roles.keys), *alias_columns(model_cols))
    )
    scaled_df = Scaling.min_max(model_df, roles.drivers).transform(model_df)
    fit = fit_mixed_effects(scaled_df, roles)

    def build_coefficient_table(betas: dict[str, float]) -> DataFrame:
        return local_table(spark, betas.items(), "term string, beta double")

    tables = {
        "fixed_effects": build_coefficient_table(fit.fixed),
        "random_effects": fit.random,
        "model_data": scaled_df,
        "coefficients": lambda: build_coefficient_table(
            Coefficients(roles, fit.fixed, fit.random).averaged()
        ),
    }
    notes = {
        "converged": fit.converged,
        "covariance": fit.covariance,
        "noise_variance": fit.noise_variance,
    }
    report = project.write_stage("mixed_model", tables, notes)
    effects = {
        "fixed": report["fixed_effects"].select(
            F.lit("").alias(roles.group), "term", "beta"
        ),
        "random": report["random_effects"].select(
            col(roles.group).cast("string"), "term", "beta"
        ),
    }
    return union_with_source_label(effects, "effect")


def mix_bayesian_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the hierarchical Bayesian log-log model; return shared and per-market posterior means and 95% intervals.

    Missing drivers are imputed from neighbouring weeks. Depending on the config, priors come from the input
    coefficients, a lasso, a mixed-effects model or a saved prior table. The ``hierarchical`` prior table is saved
    for the next run. The saved coefficient tables match the input schema, so they can feed the attribution plans.
    """
    project = MixProject(spark, source)
    return fit_and_save_model(project, "hierarchical", project.weeks())[1]["posterior"]


def fit_and_save_model(
    project: MixProject, name: str, weekly_df: DataFrame
) -> tuple[MixModel, Report]:
    """Fit the configured model ``name``, write the ``<name>_model`` stage, and save any priors for the next run."""
    settings = project.settings.models[name]
    priors = None
    if settings.priors.source == "earlier":
        priors = build_priors(project.coefficients().averaged(), settings.priors)
    elif settings.priors.source == "sheet":
        priors = extract_shared_priors(
            project.priors(settings.priors.sheet), project.roles
        )
    model = MixModel.fit(weekly_df, project.roles, settings, priors)
    report = project.write_stage(f"{name}_model", model.tables(), model.notes)
    if "next_priors" in report.names:
        project.save_priors(name, report["next_priors"])
    return model, report
