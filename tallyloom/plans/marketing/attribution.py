"""Sales predictions, contributions and ROI computed from the supplied model coefficients."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols
from tallyloom.functions.dates import MONTHLY, OVERALL, PERIOD_LEVELS, QUARTERLY, YEARLY
from tallyloom.marketing import returns
from tallyloom.marketing.attribution import Contributions
from tallyloom.marketing.baselines import (
    INVALID,
    build_baseline_table,
    resolve_baselines,
)
from tallyloom.marketing.coefficients import Coefficients, linear_predictor, split_terms
from tallyloom.marketing.panel import log_transform_drivers
from tallyloom.operators.joins import with_group_aggregates
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.session import run_concurrently
from tallyloom.sources.reports import Report
from tallyloom.sources.scratch import checkpoint, materialize


def split_market_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each per-market term into variable and market, and add the variable's mean coefficient across markets."""
    project = MixProject(spark, source)
    terms_df = split_terms(
        project.catalog.load("raw/market_coefficients"), project.roles.group
    )
    return with_group_aggregates(
        terms_df, ["variable"], {"mean_beta": F.avg("beta"), "n_betas": F.count("beta")}
    )


def predict_from_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Predict weekly units per market, with and without market-specific adjustments to the shared coefficients."""
    project = MixProject(spark, source)
    coefficients = project.coefficients()
    return coefficients.attach(_build_model_inputs(project)).select(
        *cols(project.roles.keys),
        F.exp(linear_predictor(project.roles)).alias("predicted_units"),
        F.exp(coefficients.shared_predictor()).alias("shared_units"),
    )


def baseline_values(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the baseline rules into each variable's action type and baseline level on the model input scale."""
    project = MixProject(spark, source)
    input_df = materialize(
        _build_model_inputs(project).select(*cols(project.roles.drivers))
    )
    rules_df = project.catalog.load("raw/baseline_rules")
    return build_baseline_table(
        spark, resolve_baselines(input_df, rules_df, project.roles.drivers)
    )


def attribution_without_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each market's predicted weekly units into intercept, base variable and media contributions.

    Writes the result by date, quarter and year to the ``contributions`` stage.
    """
    project = MixProject(spark, source)
    report = project.write_stage(
        "contributions", _compute_contributions(project).materialized().tables()
    )
    return report["by_date"].drop("dollars")


def attribution_with_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each market's predicted weekly units into a baseline and incremental contributions.

    Writes the result by date, quarter and year, plus the baselines used, to the ``baseline_contributions`` stage.
    An invalid baseline action emits a warning, and its variable keeps its actual values.
    """
    project = MixProject(spark, source)
    roles = project.roles
    input_df = materialize(
        _build_model_inputs(project).select(
            *cols([*roles.keys, roles.target, roles.revenue, *roles.drivers])
        )
    )
    baselines = resolve_baselines(
        input_df, project.catalog.load("raw/baseline_rules"), roles.drivers
    )
    if invalid_terms := [
        term for term, baseline in baselines.items() if baseline.kind == INVALID
    ]:
        warnings.warn(
            f"The baseline actions of {invalid_terms} are invalid and were not applied",
            stacklevel=2,
        )
    levels = {
        term: baseline.level
        for term, baseline in baselines.items()
        if baseline.level is not None
    }
    contributions = Contributions.over_baseline(
        input_df, project.coefficients(), levels
    ).materialized()
    tables = {
        **contributions.tables(),
        "baselines": build_baseline_table(spark, baselines),
    }
    report = project.write_stage(
        "baseline_contributions", tables, {"invalid_actions": invalid_terms}
    )
    return report["by_date"].drop("kind", "dollars")


def contribution_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each term's units and dollars per market by quarter and year, including its share of the total."""
    return _compute_contributions(MixProject(spark, source)).by_period(
        [QUARTERLY, YEARLY]
    )


def weekly_channel_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly actual, predicted, base and per-channel units, summed across markets."""
    return _compute_contributions(MixProject(spark, source)).timeline()


def spend_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend per raw channel name by month, quarter, year and overall."""
    return returns.aggregate_spend(
        MixProject(spark, source).catalog.load("raw/spend"), PERIOD_LEVELS
    )


def roi_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's ROI from attributed sales and spend by month, quarter and year.

    ``efficiency`` above 1 means that a channel's share of sales exceeds its share of spend.
    """
    project = MixProject(spark, source)
    sales = _compute_contributions(project).impact_sales()
    return returns.compute_roi(
        sales, project.spend(), [MONTHLY, QUARTERLY, YEARLY]
    ).drop("spend_per", "sales_per")


def response_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate each channel's sales in the latest year for spend changes from -90% to +200%."""
    project = MixProject(spark, source)
    time_col = col(project.roles.time)
    coefficients = project.coefficients()
    year_start = (
        project.catalog.load("raw/panel")
        .agg(F.trunc(F.max(time_col), "year"))
        .first()[0]
    )
    contributions = Contributions.of_base_and_media(
        _build_model_inputs(project).filter(time_col >= F.lit(year_start)), coefficients
    )
    return returns.response_curves(
        contributions.impact_sales(), project.spend(), coefficients.shared
    )


def mix_attribution_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales, spend, ROI and efficiency per channel. Also saves contributions and response curves."""
    project = MixProject(spark, source)
    return run_attribution_stage(
        project, "attribution", _build_model_inputs(project), project.coefficients()
    )["roi"]


def run_attribution_stage(
    project: MixProject, stage: str, input_df: DataFrame, coefficients: Coefficients
) -> Report:
    """Compute a model's contributions, overall ROI and response curves, and write them as one stage."""
    contributions, spend = run_concurrently(
        project.spark,
        [
            Contributions.of_base_and_media(input_df, coefficients).materialized,
            lambda: checkpoint(project.spend()),
        ],
    )
    sales = checkpoint(contributions.impact_sales())
    tables = {
        **contributions.tables(),
        "roi": lambda: returns.compute_roi(sales, spend, [OVERALL]).drop(
            *returns.PERIOD_COLUMNS
        ),
        "response_curves": lambda: returns.response_curves(
            sales, spend, coefficients.shared
        ),
    }
    return project.write_stage(stage, tables)


def _build_model_inputs(project: MixProject) -> DataFrame:
    return log_transform_drivers(project.weeks(), project.roles)


def _compute_contributions(project: MixProject) -> Contributions:
    return Contributions.of_base_and_media(
        _build_model_inputs(project), project.coefficients()
    )
