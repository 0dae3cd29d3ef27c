"""Sparse ridge price model with one coefficient per product, customer and seller."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.features.numeric import Imputation, OutlierTreatment
from tallyloom.features.step import FunctionEstimator
from tallyloom.models.sparse_ridge import SparseRidge
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN
from tallyloom.plans.pricing.cleaning import PRICE
from tallyloom.plans.pricing.modelling import stored_split
from tallyloom.plans.pricing.runs import sales_train_test_split
from tallyloom.project import Project, Source

SPARSE_MODEL_ARTIFACT = "price_sparse"


def sparse_price_model(spark: SparkSession, source: Source) -> DataFrame:
    """Split the sales, then train, save and score the sparse model. Return one coefficient per feature and level."""
    config = Project(spark, source).config
    sales_train_test_split(spark, config)
    coefficients = train_sparse_model(spark, config)
    score_sparse_model(spark, config)
    return coefficients


def train_sparse_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a ridge model of unit price on the stored train split and save it as the ``price_sparse`` artifact.

    As in the linear price model, numeric outliers are capped in the train split only, and missing values are
    imputed with the training median.
    """
    project = Project(spark, source)
    settings = project.config.section("tuning_catalog")[SPARSE_MODEL_ARTIFACT]
    train_df = stored_split(
        project, TRAIN, [*settings["categories"], *settings["numeric"]]
    )
    preprocessors = [
        FunctionEstimator(step.fit, settings["numeric"])
        for step in (OutlierTreatment, Imputation)
    ]
    model = Pipeline(
        stages=[
            *preprocessors,
            FunctionEstimator(SparseRidge.fit, target=PRICE, **settings),
        ]
    ).fit(train_df)
    project.artifact(SPARSE_MODEL_ARTIFACT).save(model, settings)
    return model.stages[-1].coefficients()


def score_sparse_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score the stored test split with the saved sparse model and write the predictions to ``score/sales/sparse``.

    Unseen category levels contribute zero. The ``price_sparse`` report contains the train and test metrics.
    """
    project = Project(spark, source)
    artifact = project.artifact(SPARSE_MODEL_ARTIFACT)
    model = artifact.load(PipelineModel)
    settings = artifact.notes()

    def score_split(split: str) -> DataFrame:
        split_df = stored_split(
            project, split, [*settings["categories"], *settings["numeric"]]
        )
        stages = model.stages if split == TRAIN else model.stages[1:]
        return PipelineModel(stages).transform(split_df).select("row_id", PRICE, "yhat")

    test_predictions = project.catalog.save(score_split(TEST), "score/sales/sparse")
    all_predictions = union_with_source_label(
        {TRAIN: score_split(TRAIN), TEST: test_predictions}, SPLIT_COLUMN
    )
    project.write_report(
        SPARSE_MODEL_ARTIFACT,
        {"metrics": regression_metrics(all_predictions, [SPLIT_COLUMN], PRICE, "yhat")},
        settings,
    )
    return test_predictions
