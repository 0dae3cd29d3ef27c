"""Rolling-origin backtesting of the sales model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import error_metric_exprs
from tallyloom.evaluation.validation import validate
from tallyloom.functions.columns import col, cols, alias_columns
from tallyloom.marketing.modelling import TARGET
from tallyloom.marketing.panel import fill_driver_gaps, log_transform_drivers
from tallyloom.models.fixed_effects import FixedEffects
from tallyloom.operators.splitters import SPLIT_NO, build_rolling_origin_splits
from tallyloom.plans.marketing.inputs import MixProject
from tallyloom.project import Source
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize


def mix_model_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest a log-log model with market fixed effects on the most recent quarters, refitting before each one.

    Uses only weeks with positive sales and assumes drivers are known in advance. ``n_scored`` counts the ``n_test``
    rows whose market was seen in training. ``baseline_wmape`` is the error of predicting from each market's training
    mean alone. The ``backtest`` stage contains all predictions, plus per-split coefficients for checking stability.
    """
    project = MixProject(spark, source)
    roles = project.roles
    units = col(project.roles.target)
    weeks = fill_driver_gaps(
        project.weeks().select(*cols([*roles.keys, *roles.drivers]), units), roles
    )
    input_df = materialize(
        log_transform_drivers(weeks.filter(units > 0), roles).withColumn(
            TARGET, F.log1p(units)
        )
    )
    splits = build_rolling_origin_splits(
        input_df, col(roles.time), **project.settings.backtest
    )
    fit_model = partial(
        FixedEffects.fit, group=roles.group, features=roles.drivers, target=TARGET
    )
    models, scored_df = validate(splits, fit_model)

    prediction_exprs = {"y_pred": F.expm1("yhat"), "baseline": F.expm1("group_mean")}
    predictions = materialize(
        scored_df.select(
            SPLIT_NO, *cols(roles.keys), units, *alias_columns(prediction_exprs)
        )
    )
    model_errors, baseline_errors = (
        error_metric_exprs(units, F.col(name)) for name in prediction_exprs
    )
    metric_exprs = {name: model_errors[name] for name in ("rmse", "mae", "wmape")} | {
        "baseline_wmape": baseline_errors["wmape"]
    }
    non_null_df = predictions.dropna(subset="y_pred")
    metrics_df = non_null_df.groupBy(SPLIT_NO).agg(
        F.count("*").alias("n_scored"), *alias_columns(metric_exprs)
    )
    coefficient_rows = [
        (split_no, *term)
        for split_no, model in enumerate(models, 1)
        for term in model.betas.items()
    ]
    tables = {
        "metrics": splits.sizes()
        .join(metrics_df, SPLIT_NO, "left")
        .fillna(0, "n_scored"),
        "coefficients": local_table(
            spark, coefficient_rows, f"{SPLIT_NO} int, term string, beta double"
        ),
        "predictions": predictions,
    }
    return project.write_stage("backtest", tables, project.settings.backtest)["metrics"]
