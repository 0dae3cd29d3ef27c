"""Compare gradient-boosted trees with the linear price model and explain the trees with SHAP values."""

import json
from collections.abc import Mapping
from functools import partial
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import error_metric_exprs
from tallyloom.features.step import FunctionEstimator
from tallyloom.models.collinearity import eliminate_collinear
from tallyloom.models.linear import LinearModel
from tallyloom.models.moments import Moments, compute_moments
from tallyloom.models.search import cross_validate, grid_points
from tallyloom.models.tree_shap import build_contribution_table, with_contributions
from tallyloom.models.trees import PooledBoosting, compute_feature_importances
from tallyloom.operators.association import HIGH_CORRELATION_THRESHOLD
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import SPLIT_COLUMN, TRAIN, in_split
from tallyloom.plans.pricing.cleaning import PRICE
from tallyloom.plans.pricing.modelling import FEATURES, FEATURES_ARTIFACT, encoded_sales
from tallyloom.plans.pricing.runs import fit_price_features
from tallyloom.project import Project, Source
from tallyloom.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize

BOOSTED_ARTIFACT = "price_boosted"


def price_model_experiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare a linear price model (collinear features removed) with boosted trees on the train and test splits.

    ``baseline_mae`` is the error of always predicting the mean training price. The ``price_experiment`` report
    also contains high correlations, selected features, grid search scores, feature importances and all predictions,
    with the settings as its notes. The boosted model is saved as the ``price_boosted`` artifact.
    """
    project = Project(spark, source)
    settings = project.config.section("tuning_catalog")["price_boosting"]
    sales = materialize(fit_price_features(spark, project.config))
    train_df = sales.filter(in_split(TRAIN))

    moments = compute_moments(train_df, [*FEATURES, PRICE])
    dropped_features = [
        step.dropped for step in eliminate_collinear(moments.select(FEATURES))
    ]
    selected_features = [
        name
        for name in moments.select(FEATURES).varying
        if name not in dropped_features
    ]
    linear_model = LinearModel.least_squares(
        moments.select([*selected_features, PRICE])
    )
    boosted_model, grid_scores = _tune_boosted_model(project, train_df, settings)

    base_cols = ["row_id", SPLIT_COLUMN, PRICE]
    prediction_cols = {"linear": "yhat", "boosted": "prediction"}
    scored_df = materialize(
        boosted_model.transform(linear_model.transform(sales)).select(
            *base_cols, *prediction_cols.values()
        )
    )
    predictions_by_model = {
        name: scored_df.select(*base_cols, F.col(column).alias("yhat"))
        for name, column in prediction_cols.items()
    }
    predictions = union_with_source_label(predictions_by_model, "model_name")
    metric_exprs = error_metric_exprs(F.col(PRICE), F.col("yhat"))
    comparison = predictions.groupBy("model_name", SPLIT_COLUMN).agg(
        *[metric_exprs[name].alias(name) for name in ("n_rows", "rmse", "mae", "r2")],
        F.avg(F.abs(F.col(PRICE) - float(moments.mean[-1]))).alias("baseline_mae"),
    )
    tables = {
        "comparison": comparison,
        "predictions": predictions,
        "strong_correlations": _find_high_correlations(
            spark, moments.select(sorted(FEATURES))
        ),
        "kept_features": linear_model.coefficients(spark).filter(
            F.col("term").isin(selected_features)
        ),
        "grid_scores": grid_scores,
        "importances": compute_feature_importances(
            spark, boosted_model.ensemble, settings["features"]
        ),
    }
    return project.write_report("price_experiment", tables, settings)["comparison"]


def tree_shap_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact per-feature SHAP values for each sales line's boosted price prediction.

    A line's contributions sum to its ``prediction`` minus ``base_value``. ``importance`` and ``place`` rank the
    features by mean absolute contribution. The boosted model in the work directory is reused if it matches the
    current features version. Otherwise a model is fitted with the first grid point and saved.
    """
    project = Project(spark, source)
    artifact = project.artifact(BOOSTED_ARTIFACT)
    if (
        artifact.version()
        and artifact.notes()["features_version"]
        == project.artifact(FEATURES_ARTIFACT).version()
    ):
        sales = materialize(encoded_sales(project))
    else:
        settings = project.config.section("tuning_catalog")["price_boosting"]
        sales = materialize(fit_price_features(spark, project.config))
        params = grid_points(settings["grid"])[0]
        fitted_model = PooledBoosting.fit(
            sales.filter(in_split(TRAIN)), settings["features"], PRICE, **params
        )
        _save_boosted_model(project, fitted_model, params)
    model = artifact.load(PooledBoosting)
    features = list(model.binning.cuts)
    contributions = model.per_cell(sales, partial(with_contributions, model.ensemble))
    return build_contribution_table(
        contributions, features, keep=["row_id", SPLIT_COLUMN]
    )


def _save_boosted_model(
    project: Project, model: PooledBoosting, params: Mapping[str, Any]
) -> None:
    notes = {
        "settings": params,
        "features_version": project.artifact(FEATURES_ARTIFACT).version(),
    }
    project.artifact(BOOSTED_ARTIFACT).save(model, notes)


def _find_high_correlations(spark: SparkSession, moments: Moments) -> DataFrame:
    indexed_pairs = combinations(enumerate(moments.names), 2)
    corr_matrix = moments.correlation
    rows = [
        (a, b, corr_matrix[i, j])
        for (i, a), (j, b) in indexed_pairs
        if abs(corr_matrix[i, j]) > HIGH_CORRELATION_THRESHOLD
    ]
    return local_table(
        spark, rows, "column_a string, column_b string, correlation double"
    )


def _tune_boosted_model(
    project: Project, train_df: DataFrame, settings: Mapping[str, Any]
) -> tuple[PooledBoosting, DataFrame]:
    """Run a grid search, refit the best model on all training rows and save it. Return it with all CV scores."""
    spark = train_df.sparkSession
    param_grid = grid_points(settings["grid"])
    n_parallel_fits = min(
        len(param_grid) * settings["folds"], MAX_CONCURRENT_ACTIONS
    ) + (len(param_grid) == 1)
    estimators = [
        FunctionEstimator(
            PooledBoosting.fit,
            settings["features"],
            PRICE,
            parallel_fits=n_parallel_fits,
            **params,
        )
        for params in param_grid
    ]

    def run_cross_validation() -> list[float]:
        labelled_df = train_df.withColumn("label", F.col(PRICE))
        return cross_validate(
            estimators, labelled_df, ["row_id"], settings["folds"], "rmse", seed=1
        )

    if len(param_grid) == 1:
        # With only one candidate, the final fit can run concurrently with cross-validation.
        cv_errors, model = run_concurrently(
            spark, [run_cross_validation, lambda: estimators[0].fit(train_df)]
        )
    else:
        cv_errors = run_cross_validation()
        model = estimators[cv_errors.index(min(cv_errors))].fit(train_df)
    _save_boosted_model(project, model, param_grid[cv_errors.index(min(cv_errors))])
    return model, local_table(
        spark,
        zip(map(json.dumps, param_grid), cv_errors),
        "settings string, cv_rmse double",
    )
