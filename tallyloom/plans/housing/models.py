"""Linear and tree-based regression models for house value."""

from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.evaluation.diagnostics import error_density
from tallyloom.evaluation.permutation import (
    permutation_importances,
    predict_with_permutations,
)
from tallyloom.evaluation.regression import regression_metrics
from tallyloom.evaluation.reports import regression_tables
from tallyloom.features.step import FunctionTransformer
from tallyloom.functions.missing import all_finite, number
from tallyloom.models.automl import prepare_dataset, search_and_store
from tallyloom.models.collinearity import require_independent
from tallyloom.models.linear import LinearModel, inference_table
from tallyloom.models.moments import compute_moments
from tallyloom.models.search import HalvingStudy, Study
from tallyloom.models.trees import (
    FeatureVectorAssembler,
    compute_feature_importances,
    build_training_set,
)
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN, in_split, random_split
from tallyloom.plans.housing import FEATURES, TARGET_COL
from tallyloom.plans.housing.preparation import (
    SCALED_COLS,
    get_feature_names,
    fit_feature_pipeline,
    housing_train_test_split,
    with_income_band,
)
from tallyloom.project import Project, Source, load
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize

MODEL_TO_STUDY = {"forest": "forest", "boosted": "boosting"}


def ols_coefficient_table(spark: SparkSession, source: Source) -> DataFrame:
    """Fit OLS on house value and return coefficients with standard errors, significance tests, 95% CIs and VIFs."""
    return inference_table(
        spark,
        compute_moments(load(spark, source, "raw/housing"), [*FEATURES, TARGET_COL]),
    )


def linear_shap_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute linear SHAP values, relative to the mean house value, for each block with complete data."""
    blocks = load(spark, source, "raw/housing").filter(
        all_finite([*FEATURES, TARGET_COL])
    )
    moments = compute_moments(blocks, [*FEATURES, TARGET_COL])
    require_independent(moments.select(FEATURES))
    return LinearModel.least_squares(moments).contributions(blocks, ["row_id"])


def regression_model_report(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear model on two thirds of the complete rows and return predictions and residuals for both splits.

    Writes metrics, coefficients, importances, deciles and a histogram to the ``house_value_regression`` report.
    """
    project = Project(spark, source)
    complete_df = project.catalog.table("raw/housing").filter(
        all_finite([*FEATURES, TARGET_COL])
    )
    blocks = random_split(complete_df, ["row_id"], test_share=0.33, seed=42)
    train_df = blocks.filter(in_split(TRAIN))
    model = LinearModel.fit(train_df, FEATURES, TARGET_COL)
    scored_df = model.transform(blocks).select(
        "row_id", SPLIT_COLUMN, F.col(TARGET_COL).alias("actual"), "yhat"
    )
    tables = {
        "coefficients": model.coefficients(spark),
        "importances": model.importances(train_df),
    }
    project.write_report(
        "house_value_regression",
        {**regression_tables(scored_df, "actual", "yhat"), **tables},
    )
    return scored_df.withColumn("residual", F.col("actual") - F.col("yhat"))


def tune_model(spark: SparkSession, source: Source, study: str) -> DataFrame:
    """Run a study from the tuning catalog on all labelled blocks and save its trials and best model."""
    project = Project(spark, source)
    blocks = with_income_band(project.catalog.load("raw/housing"))
    return _run_study(
        project, _load_study(project, study), fit_feature_pipeline(blocks), blocks
    )


def tune_housing_forest(spark: SparkSession, source: Source) -> DataFrame:
    """Tune the random forest's depth, features per split and number of trees. Returns one row per trial."""
    return tune_model(spark, source, "forest")


def tune_housing_boosting(spark: SparkSession, source: Source) -> DataFrame:
    """Tune the boosted trees' depth, learning rate and minimum split gain. Returns one row per trial."""
    return tune_model(spark, source, "boosting")


def tune_housing_by_halving(spark: SparkSession, source: Source) -> DataFrame:
    """Tune a random forest by successive halving on a validation set. Returns one row per trial and rung reached.

    Halving evaluates more configurations than a fixed search with the same tree budget. Saves trials and best model.
    """
    project = Project(spark, source)
    settings = project.config.section("tuning_catalog")["halving"]
    study, blocks = HalvingStudy(**settings["study"]), with_income_band(
        project.catalog.load("raw/housing")
    )
    blocks = random_split(
        blocks.filter(all_finite([TARGET_COL])),
        ["row_id"],
        settings["validation_share"],
        study.seed,
    )
    train_df, validation_df = (blocks.filter(in_split(name)) for name in (TRAIN, TEST))
    return _run_study(
        project, study, fit_feature_pipeline(train_df), train_df, validation_df
    )


def automl_regression_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank linear, tree and forest models by cross-validation and evaluate the top five on the test set."""
    project = Project(spark, source)
    return search_and_store(
        project,
        "house_value",
        prepare_dataset(project.catalog.table("raw/housing"), ["row_id"], TARGET_COL),
    )


def score_housing_model(spark: SparkSession, source: Source) -> DataFrame:
    """Tune a random forest and boosted trees on the training set, save the best of each and score the test set."""
    project = Project(spark, source)
    train_best_models(project)
    return score_blocks(project)


def permutation_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save both models, then compute each raw feature's permutation importance on the test set."""
    project = Project(spark, source)
    train_best_models(project)
    return shuffle_blocks(project)


def train_best_models(project: Project) -> None:
    """Save the train/test split, run each study on the training set and save its best model and feature pipeline."""
    housing_train_test_split(project.spark, project.config)
    train_df = materialize(_load_split(project, TRAIN))
    feature_pipeline = fit_feature_pipeline(train_df)
    studies = [_load_study(project, name) for name in MODEL_TO_STUDY.values()]
    run_concurrently(
        project.spark,
        [
            partial(_run_study, project, study, feature_pipeline, train_df)
            for study in studies
        ],
    )


def shuffle_blocks(project: Project, seed: int = 0) -> DataFrame:
    """Score the labelled rows of the saved test set, permuting one raw feature at a time.

    ``importance`` is the resulting increase in mean squared error. Uses the saved best models without refitting.
    The ``housing_permutation`` report ranks each model's features by importance.
    """
    best_models = _load_best_models(project)
    test_df = _load_split(project, TEST).filter(all_finite([TARGET_COL]))
    features = [*FEATURES, "ocean_proximity"]
    pipelines = {
        name: PipelineModel([FunctionTransformer(with_income_band), *model.stages])
        for name, model in best_models.items()
    }
    predictions = predict_with_permutations(
        test_df, pipelines, "row_id", features, TARGET_COL, F.col("prediction"), seed
    )
    predictions = materialize(predictions)
    report = project.write_report(
        "housing_permutation", {"importances": permutation_importances(predictions)}
    )
    join_keys = ["model_name", "feature"]
    return predictions.join(
        F.broadcast(report["importances"].select(*join_keys, "importance")), join_keys
    )


def score_blocks(project: Project) -> DataFrame:
    """Store ``score/housing/output``, the stored winners' predictions for the stored test blocks. Nothing is fitted.

    The report ``housing_scores`` holds each model's train and test metrics, its importances, and the density of its
    relative test errors in each residual band.
    """
    best_models = _load_best_models(project)
    blocks = materialize(
        union_with_source_label(
            {name: _load_split(project, name) for name in (TRAIN, TEST)}, SPLIT_COLUMN
        )
    )
    output_cols = (
        "row_id",
        SPLIT_COLUMN,
        number(TARGET_COL).alias("actual"),
        F.col("prediction").alias("yhat"),
    )
    predictions = {
        name: model.transform(blocks).select(*output_cols)
        for name, model in best_models.items()
    }
    predictions = materialize(union_with_source_label(predictions, "model_name"))
    test_df = predictions.filter(in_split(TEST)).drop(SPLIT_COLUMN)
    tables = {
        "metrics": regression_metrics(
            predictions, ["model_name", SPLIT_COLUMN], "actual", "yhat"
        ),
        "importances": lambda: union_with_source_label(
            {
                name: _get_feature_importances(model)
                for name, model in best_models.items()
            },
            "model_name",
        ),
        "relative_error_density": lambda: error_density(
            test_df, ["model_name"], "actual", "yhat", relative=True
        ),
    }
    project.write_report("housing_scores", tables)
    return project.catalog.save(test_df, "score/housing/output")


def _load_study(project: Project, name: str) -> Study:
    studies = project.config.section("tuning_catalog")["studies"]
    require_choice("study", name, studies)
    return Study(**studies[name])


def _load_best_models(project: Project) -> dict[str, PipelineModel]:
    artifacts = {
        name: f"tuning/{_load_study(project, study).study_name}"
        for name, study in MODEL_TO_STUDY.items()
    }
    loaders = [
        partial(project.artifact(artifact).load, PipelineModel)
        for artifact in artifacts.values()
    ]
    return dict(zip(artifacts, run_concurrently(project.spark, loaders)))


def _run_study(
    project: Project,
    study: Study,
    preparation: PipelineModel,
    blocks: DataFrame,
    held_out: DataFrame | None = None,
) -> DataFrame:
    """Run a study and save its trials report and best model, including preprocessing, as ``tuning/<name>``."""
    assembler = FeatureVectorAssembler(SCALED_COLS)

    def build_dataset(df: DataFrame) -> tuple[DataFrame, int]:
        prepared_df = preparation.transform(df.filter(all_finite([TARGET_COL])))
        return build_training_set(
            prepared_df,
            assembler.values(),
            TARGET_COL,
            ["row_id"],
            partition_rows=study.partition_rows,
        )

    trials, best_model = study.run(
        *build_dataset(blocks), None if held_out is None else build_dataset(held_out)[0]
    )
    metadata = asdict(study) | {"best_trial": trials.filter("is_best").first().asDict()}
    project.artifact(f"tuning/{study.study_name}").save(
        PipelineModel([*preparation.stages, assembler, best_model]), metadata
    )
    return project.write_report(
        f"tuning/{study.study_name}", {"trials": trials}, metadata
    )["trials"]


def _load_split(project: Project, name: str) -> DataFrame:
    features_df, target_df = (
        project.catalog.load(f"{name}/housing/{part}")
        for part in ("features", "target")
    )
    return features_df.join(target_df, "row_id")


def _get_feature_importances(pipeline: PipelineModel) -> DataFrame:
    *feature_stages, _, model = pipeline.stages
    names_df = get_feature_names(PipelineModel(feature_stages))
    # Safe to collect: there is one name per entry of the importance vector, which is already in driver memory.
    return compute_feature_importances(
        names_df.sparkSession, model, [name for _, name in sorted(names_df.collect())]
    )
