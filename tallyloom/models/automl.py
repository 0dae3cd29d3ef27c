"""Automatic model selection: prepare a labelled table, then rank candidate models by cross-validation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel, classification, regression
from pyspark.sql import DataFrame

from tallyloom.choices import require_choice
from tallyloom.evaluation.scoring import higher_is_better
from tallyloom.features.encoding import HashedOneHot
from tallyloom.features.numeric import Imputation
from tallyloom.functions.columns import categorical_columns, col, cols, numeric_columns
from tallyloom.functions.missing import nullify_missing
from tallyloom.models.search import (
    best_first,
    cross_validate,
    grid_points,
    score_models,
)
from tallyloom.models.trees import FeatureVectorAssembler, build_training_set
from tallyloom.operators.partitioning import TRAINING_ROWS
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN, in_split, random_split
from tallyloom.project import Project
from tallyloom.session import run_concurrently
from tallyloom.sources.local import local_table

MODEL_FAMILIES = {
    "classification": {
        "logistic_regression": classification.LogisticRegression,
        "naive_bayes": classification.NaiveBayes,
        "decision_tree": classification.DecisionTreeClassifier,
        "random_forest": classification.RandomForestClassifier,
        "boosted_trees": classification.GBTClassifier,
    },
    "regression": {
        "linear_regression": regression.LinearRegression,
        "decision_tree": regression.DecisionTreeRegressor,
        "random_forest": regression.RandomForestRegressor,
        "boosted_trees": regression.GBTRegressor,
    },
}


class PreparedDataset(NamedTuple):
    """An imputed dataset with a train/test split, plus its fitted imputer and preparation settings."""

    rows: DataFrame
    ids: Sequence[str]
    label: str
    fills: Imputation
    settings: dict[str, Any]


def prepare_dataset(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str,
    test_share: float = 0.25,
    seed: int = 0,
    drop_incomplete: bool = False,
) -> PreparedDataset:
    """Randomly split the labelled rows and impute missing feature values using the training set only.

    Numeric columns use the median and categorical columns the mode. ``drop_incomplete`` drops incomplete rows instead.
    """
    labelled_df = nullify_missing(df).filter(col(label).isNotNull())
    split_df = random_split(
        labelled_df.dropna() if drop_incomplete else labelled_df,
        id_cols,
        test_share,
        seed,
    )
    numeric = numeric_columns(df, [*id_cols, label])
    categorical = categorical_columns(df, [*id_cols, label])
    imputer = Imputation.fit(split_df.filter(in_split(TRAIN)), numeric, categorical)
    imputed_df = imputer.transform(split_df).select(
        *cols([*id_cols, SPLIT_COLUMN, label, *numeric, *categorical])
    )
    settings = {
        "test_share": test_share,
        "seed": seed,
        "drop_incomplete": drop_incomplete,
    }
    return PreparedDataset(
        imputed_df,
        id_cols,
        label,
        imputer,
        settings | {"label": label, "features": [*numeric, *categorical]},
    )


@dataclass(frozen=True)
class ModelSearch:
    """A cross-validated grid search over model families and their hyperparameters."""

    task: str
    """'classification', with zero-based class indices as labels, or 'regression'."""
    metric: str
    grids: Mapping[str, Mapping[str, Sequence[Any]]]
    """The parameter grid for each model family's ``pyspark.ml`` estimator."""
    folds: int = 3
    places: int = 5
    own_levels: int = 8
    hashed_levels: int = 16
    """Number of hash buckets for levels outside a column's ``own_levels`` most frequent, which are one-hot encoded."""
    seed: int = 0
    partition_rows: int = TRAINING_ROWS

    def candidates(self) -> list[tuple[str, dict[str, Any]]]:
        """Return a (family, parameters) pair for every point in each family's grid."""
        return [
            (family, params)
            for family, grid in self.grids.items()
            for params in grid_points(grid)
        ]

    def run(self, dataset: PreparedDataset) -> tuple[DataFrame, PipelineModel]:
        """Rank the candidates by cross-validation on the training set, then evaluate the best on the test set.

        Returns the leaderboard, and the top-ranked model as a pipeline that scores raw rows.
        """
        imputed_df, id_cols, label, imputer, _ = dataset
        spark = imputed_df.sparkSession
        candidates = self.candidates()
        estimators = [self._estimator(*candidate) for candidate in candidates]
        encoder, assembler = self._fit_encoding(
            imputed_df.filter(in_split(TRAIN)), [*id_cols, SPLIT_COLUMN, label]
        )
        encoded_df = encoder.transform(imputed_df)
        features_df, n_rows = build_training_set(
            encoded_df,
            assembler.values(),
            label,
            id_cols,
            [SPLIT_COLUMN],
            self.partition_rows,
        )
        train_df = features_df.filter(in_split(TRAIN))
        test_df = features_df.filter(in_split(TEST))

        cv_scores = cross_validate(
            estimators, train_df, id_cols, self.folds, self.metric, self.seed
        )
        top_indices = best_first(cv_scores, higher_is_better(self.metric))[
            : self.places
        ]
        n_train, *models = run_concurrently(
            spark,
            [
                train_df.count,
                *[partial(estimators[idx].fit, train_df) for idx in top_indices],
            ],
        )
        test_scores = score_models([(test_df, models)], self.metric)

        leaderboard = []
        for rank, (idx, test_score) in enumerate(
            zip(top_indices, test_scores), start=1
        ):
            family, params = candidates[idx]
            leaderboard.append(
                (
                    rank,
                    family,
                    json.dumps(params),
                    cv_scores[idx],
                    test_score,
                    n_train,
                    n_rows - n_train,
                )
            )
        schema = (
            f"place int, model_family string, settings string, cv_{self.metric} double, "
            f"test_{self.metric} double, n_train bigint, n_test bigint"
        )
        return local_table(spark, leaderboard, schema), PipelineModel(
            [imputer, encoder, assembler, models[0]]
        )

    def _estimator(self, family: str, params: Mapping[str, Any]) -> Estimator:
        require_choice("task", self.task, MODEL_FAMILIES)
        require_choice(f"{self.task} family", family, MODEL_FAMILIES[self.task])
        estimator = MODEL_FAMILIES[self.task][family](**params)
        return estimator.setSeed(self.seed) if estimator.hasParam("seed") else estimator

    def _fit_encoding(
        self, train_df: DataFrame, exclude_cols: Sequence[str]
    ) -> tuple[HashedOneHot, FeatureVectorAssembler]:
        encoder = HashedOneHot.fit(
            train_df,
            categorical_columns(train_df, exclude_cols),
            self.own_levels,
            self.hashed_levels,
        )
        return encoder, FeatureVectorAssembler(numeric_columns(train_df, exclude_cols))


def search_and_store(
    project: Project, name: str, dataset: PreparedDataset
) -> DataFrame:
    """Run the named search from the tuning catalog and return its leaderboard.

    The leaderboard is saved as a report and the best model, with its preprocessing, as an artifact, both named
    ``model_search/<name>``. The metadata of each records all settings of the run.
    """
    searches = project.config.section("tuning_catalog")["searches"]
    require_choice("search", name, searches)
    search = ModelSearch(**searches[name])
    leaderboard, best_model = search.run(dataset)
    settings = asdict(search) | {"preparation": dataset.settings}
    project.artifact(f"model_search/{name}").save(best_model, settings)
    return project.write_report(
        f"model_search/{name}", {"leaderboard": leaderboard}, settings
    )["leaderboard"]
