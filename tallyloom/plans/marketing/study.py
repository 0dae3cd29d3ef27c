"""End-to-end marketing mix study, from the input panel and spend data to ROI per media channel."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col
from tallyloom.marketing.modelling import is_usable_week, split_weeks
from tallyloom.marketing.panel import fill_driver_gaps
from tallyloom.marketing.variants import (
    select_best_variants,
    build_timing_variants,
    apply_selected_variants,
    with_variants,
)
from tallyloom.operators.reshape import stack
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN, in_split
from tallyloom.plans.marketing.attribution import run_attribution_stage
from tallyloom.plans.marketing.exploration import mix_data_analysis
from tallyloom.plans.marketing.features import mix_feature_engineering
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.plans.marketing.models import fit_and_save_model
from tallyloom.project import Source
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize


def mix_study_end_to_end(spark: SparkSession, source: Source) -> DataFrame:
    """Explore the panel, select media transformations, fit a model, and attribute sales with that model.

    Every stage is saved under the run name. Returns one row per media channel: the transformation selected most
    often across markets, the coefficient, sales, spend, ROI and efficiency, and the model's test WMAPE.
    Only weeks with observed sales are fitted and evaluated, and test-set sales never leak into selection or fitting.
    """
    project = MixProject(spark, source)
    if project.settings.models["study"].transformation == "linear":
        raise ValueError(
            "Attribution needs a model of log sales: 'loglog' or 'semilog'"
        )
    weeks = materialize(project.weeks())
    report_tasks = [
        partial(plan, spark, project.config, weeks)
        for plan in (mix_data_analysis, mix_feature_engineering)
    ]
    return run_concurrently(
        spark, [*report_tasks, partial(_model_and_attribute, project, weeks)]
    )[-1]


def _model_and_attribute(project: MixProject, weeks: DataFrame) -> DataFrame:
    roles = project.roles
    feature_settings = project.settings.features
    model_settings = project.settings.models["study"]
    variants = build_timing_variants(roles, feature_settings)
    variants_df = materialize(
        with_variants(
            fill_driver_gaps(weeks, roles), roles.series, variants, feature_settings
        )
    )
    train_df = split_weeks(variants_df, roles, model_settings).filter(
        in_split(TRAIN) & is_usable_week(roles, model_settings)
    )
    best_variants = project.write_stage(
        "transformations", {"choices": select_best_variants(train_df, roles, variants)}
    )["choices"]
    transformed_df = apply_selected_variants(
        variants_df.join(best_variants, roles.group, "left"), roles, variants
    )
    model, report = fit_and_save_model(project, "study", transformed_df)
    roi_df = run_attribution_stage(
        project, "study_attribution", model.matrix, model.coefficients
    )["roi"]

    channel_exprs = [
        {
            "channel": channel,
            "beta": model.coefficients.shared[channel],
            "chosen": col(f"{channel}_chosen"),
        }
        for channel in roles.media
    ]
    most_common_variant = F.mode("chosen", deterministic=True).alias(
        "usual_transformation"
    )
    summary = (
        stack(best_variants, [], channel_exprs)
        .groupBy("channel", "beta")
        .agg(most_common_variant)
        .join(roi_df, "channel")
    )
    wmape_by_split = dict(report["metrics"].select(SPLIT_COLUMN, "wmape").collect())
    return summary.withColumn(
        "test_wmape", F.lit(wmape_by_split.get(TEST)).cast("double")
    )
