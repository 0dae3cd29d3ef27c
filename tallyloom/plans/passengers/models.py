"""Classification models for passenger survival."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.classification import binary_metrics
from tallyloom.evaluation.reports import classification_tables
from tallyloom.features.encoding import HashedOneHot, indicator
from tallyloom.functions.columns import categorical_columns, col, cols, numeric_columns
from tallyloom.functions.missing import all_finite
from tallyloom.models.automl import PreparedDataset, prepare_dataset, search_and_store
from tallyloom.models.logistic import LogisticModel
from tallyloom.models.search import chance_of_one
from tallyloom.models.tree_shap import (
    aggregate_contributions_by_source,
    with_contributions,
)
from tallyloom.models.trees import (
    FeatureVectorAssembler,
    compute_feature_importances,
    build_training_set,
)
from tallyloom.operators.folds import (
    FOLD,
    fold_sizes,
    transform_out_of_fold,
    with_group_folds,
)
from tallyloom.operators.reshape import union_all
from tallyloom.operators.splits import SPLIT_COLUMN, TRAIN, in_split, random_split
from tallyloom.plans.passengers import LABEL_COL
from tallyloom.project import Project, Source, load
from tallyloom.sources.scratch import materialize

ID_COLS = ["passenger_id"]
NUMERIC_COLS = ["age", "relatives", "fare"]
# Each level becomes a 0/1 indicator column of the same name; women in first class are the reference category.
INDICATOR_LEVELS = {"male": "sex", "second": "travel_class", "third": "travel_class"}
FEATURES = [*NUMERIC_COLS, *INDICATOR_LEVELS]
# Placeholder values for a missing ticket number.
MISSING_GROUP_MARKERS = ("", "-", "NA")


def logit_coefficient_table(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an unregularized logistic regression; return coefficients with standard errors, significance and VIFs."""
    complete_df = _get_complete_cases(load(spark, source, "raw/passengers"))
    return LogisticModel.fit(complete_df, FEATURES, LABEL_COL).inference_table(spark)


def classification_model_report(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a logistic model on two thirds of the complete cases; return every case's probability and predicted class.

    The ``survival_classification`` report contains metrics, confusion matrices, curves, gains and coefficients.
    """
    project = Project(spark, source)
    split_df = random_split(
        _get_complete_cases(project.catalog.table("raw/passengers")),
        ID_COLS,
        test_share=0.33,
        seed=42,
    )
    train_df = split_df.filter(in_split(TRAIN))
    model = LogisticModel.fit(train_df, FEATURES, LABEL_COL)
    scored_df = model.transform(split_df).select(
        *ID_COLS, SPLIT_COLUMN, LABEL_COL, "probability", "predicted"
    )
    tables = {
        "coefficients": model.coefficients(spark),
        "importances": model.importances(train_df),
    }
    project.write_report(
        "survival_classification",
        {**classification_tables(scored_df, LABEL_COL, "probability"), **tables},
    )
    return scored_df


def grouped_cross_validation(
    spark: SparkSession,
    source: Source,
    group: str = "ticket",
    label: str = LABEL_COL,
    n_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Run stratified group k-fold cross-validation of a logistic model and return out-of-fold predictions.

    Relatives have correlated outcomes, so grouping by ticket prevents leakage. A passenger without a ticket forms a
    singleton group, and an incomplete case gets a fold but no ``probability``. The ``survival_grouped_validation``
    report contains fold assignments, fold sizes, and held-out metrics per fold and overall (where ``fold`` is null).
    """
    project = Project(spark, source)
    labelled_df = project.catalog.load("raw/passengers").filter(col(label).isin(0, 1))
    group_key = F.when(~F.trim(col(group)).isin(*MISSING_GROUP_MARKERS), col(group))
    folds_df = with_group_folds(
        labelled_df, ID_COLS, group_key, label, [1] * n_folds, seed
    )
    indicator_cols = {
        level: F.when(_is_complete(), indicator(column, level))
        for level, column in INDICATOR_LEVELS.items()
    }
    folds_df = materialize(folds_df.withColumns(indicator_cols))
    scored_df = transform_out_of_fold(
        folds_df, n_folds, partial(LogisticModel.fit, features=FEATURES, label=label)
    )
    scored_df = materialize(
        scored_df.select(*cols([*ID_COLS, group, label]), FOLD, "probability")
    )
    tables = {
        "folds": scored_df,
        "fold_sizes": fold_sizes(folds_df, label),
        "metrics": lambda: binary_metrics(
            union_all([scored_df, scored_df.drop(FOLD)]), [FOLD], label, "probability"
        ),
    }
    settings = {"group": group, "label": label, "folds": n_folds, "seed": seed}
    return project.write_report("survival_grouped_validation", tables, settings)[
        "folds"
    ]


def class_shapley_importances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact SHAP values per passenger and feature for a gradient-boosted classifier's log odds of survival.

    ``shapley_importance`` is a feature's mean absolute SHAP value, and ``model_importance`` its share of the split
    gains. The ``survival_importances`` report compares the two and records the model settings in its notes.
    """
    project = Project(spark, source)
    settings = project.config.section("tuning_catalog")["survival_boosting"]
    dataset = _prepare_passengers(project.catalog.table("raw/passengers"))
    features_df = dataset.rows.select(*dataset.settings["features"])
    numeric_cols = numeric_columns(features_df)
    categorical_cols = categorical_columns(features_df)
    encoder = HashedOneHot.fit(
        dataset.rows.filter(in_split(TRAIN)), categorical_cols, **settings["encoding"]
    )
    assembled_df, _ = build_training_set(
        encoder.transform(dataset.rows),
        FeatureVectorAssembler(numeric_cols).values(),
        LABEL_COL,
        ID_COLS,
        [SPLIT_COLUMN],
    )
    model = GBTClassifier(**settings["model"]).fit(assembled_df.filter(in_split(TRAIN)))
    source_cols = [*numeric_cols, *encoder.sources]

    margins = vector_to_array(F.col("rawPrediction"))
    prediction_cols = ["base_value", "log_odds"]
    explained_df = with_contributions(model, model.transform(assembled_df)).withColumn(
        "log_odds", margins[1] - margins[0]
    )
    contributions = aggregate_contributions_by_source(
        materialize(explained_df.select(*ID_COLS, *prediction_cols, "contributions")),
        source_cols,
        ID_COLS + prediction_cols,
    )
    shap_importances = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("shapley_importance")
    )
    gain_importances = compute_feature_importances(spark, model, source_cols).select(
        "feature", F.col("importance").alias("model_importance")
    )
    report = project.write_report(
        "survival_importances",
        {"importances": shap_importances.join(gain_importances, "feature")},
        settings,
    )
    joined_df = contributions.join(F.broadcast(report["importances"]), "feature")
    return joined_df.select(
        *ID_COLS,
        "feature",
        "contribution",
        *prediction_cols,
        "shapley_importance",
        "model_importance"
    )


def automl_prep_data(spark: SparkSession, source: Source) -> DataFrame:
    """Prepare labelled passengers for modelling: drop name and ticket, hold out 25%, and impute missing values."""
    return _prepare_passengers(load(spark, source, "raw/passengers")).rows


def automl_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank classifiers from several families by cross-validation on the training set, and test the top five.

    The leaderboard, best model and search settings are saved as ``model_search/survival``.
    """
    project = Project(spark, source)
    return search_and_store(
        project,
        "survival",
        _prepare_passengers(project.catalog.table("raw/passengers")),
    )


def automl_score_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Select and save the best classifier, then reload it to score all passengers, including unlabelled ones."""
    project = Project(spark, source)
    automl_leaderboard(spark, project.config)
    return score_passengers(project)


def score_passengers(project: Project) -> DataFrame:
    """Score all raw passengers with the saved best model, without refitting, and write ``score/passengers/output``."""
    artifact = project.artifact("model_search/survival")
    best_model = artifact.load(PipelineModel)
    prep_settings = artifact.notes()["preparation"]
    passengers = project.catalog.table("raw/passengers")
    is_labelled = F.col(LABEL_COL).isNotNull()
    test_fraction = prep_settings["test_share"]
    seed = prep_settings["seed"]
    scored_df = best_model.transform(
        random_split(
            passengers,
            ID_COLS,
            test_fraction,
            seed,
            sized_by=passengers.filter(is_labelled),
        )
    )
    probability = chance_of_one()
    split = (
        F.when(is_labelled, F.col(SPLIT_COLUMN))
        .otherwise("unlabelled")
        .alias(SPLIT_COLUMN)
    )
    score_cols = probability.alias("probability"), (probability > 0.5).cast(
        "int"
    ).alias("predicted")
    return project.catalog.save(
        scored_df.select(*ID_COLS, split, LABEL_COL, *score_cols),
        "score/passengers/output",
    )


def _is_complete() -> Column:
    return (
        all_finite(NUMERIC_COLS)
        & F.col("sex").isNotNull()
        & F.col("travel_class").isNotNull()
    )


def _get_complete_cases(passengers: DataFrame) -> DataFrame:
    complete_df = passengers.filter(F.col(LABEL_COL).isin(0, 1) & _is_complete())
    return complete_df.withColumns(
        {level: indicator(column, level) for level, column in INDICATOR_LEVELS.items()}
    )


def _prepare_passengers(passengers: DataFrame) -> PreparedDataset:
    return prepare_dataset(
        passengers.drop("full_name", "ticket"), ID_COLS, LABEL_COL, test_share=0.25
    )
