"""Cross-validation of the house-value model on unseen blocks, neighbourhoods and zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.evaluation.regression import regression_metrics
from tallyloom.evaluation.validation import validate_linear
from tallyloom.functions.missing import all_finite
from tallyloom.functions.text import clean_text
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.operators.splitters import (
    SPLIT_NO,
    group_k_fold,
    k_fold,
    leave_one_group_out,
)
from tallyloom.plans.housing import FEATURES, TARGET_COL
from tallyloom.project import Project, Source
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize


def housing_cross_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-validate the linear model on complete rows using three schemes and return error metrics per split.

    The ``scheme`` 'blocks' is row-level k-fold, and 'squares' is group k-fold by grid cell to limit spatial leakage;
    both are stratified by zone. 'zones' is leave-one-zone-out, with null-zone rows always in the training set.
    The ``house_value_validation`` report also contains the predictions and metrics per scheme.
    """
    project = Project(spark, source)
    settings = project.config.section("tuning_catalog")["house_value_validation"]
    zone = clean_text(F.col("ocean_proximity")).alias("zone")
    blocks = project.catalog.load("raw/housing").filter(
        all_finite([*FEATURES, TARGET_COL])
    )
    blocks = blocks.select("row_id", zone, *FEATURES, TARGET_COL)
    grid_cell = F.struct(
        *[
            F.floor(F.col(axis) / settings["square_km"]).alias(axis)
            for axis in ("east_km", "north_km")
        ]
    )
    splitters = {
        "blocks": partial(
            k_fold,
            blocks,
            ["row_id"],
            settings["folds"],
            F.col("zone"),
            settings["seed"],
        ),
        "squares": partial(
            group_k_fold,
            blocks,
            ["row_id"],
            settings["folds"],
            grid_cell,
            "zone",
            settings["seed"],
        ),
        "zones": partial(leave_one_group_out, blocks, F.col("zone")),
    }

    def cross_validate(scheme: str) -> tuple[DataFrame, DataFrame]:
        splits = splitters[scheme]()
        scored_df = validate_linear(splits, FEATURES, TARGET_COL).predictions
        return splits.sizes(), scored_df.select(SPLIT_NO, "row_id", TARGET_COL, "yhat")

    results = run_concurrently(
        spark, [partial(cross_validate, scheme) for scheme in splitters]
    )
    sizes_df, scored_df = (
        union_with_source_label(dict(zip(splitters, tables)), "scheme")
        for tables in zip(*results)
    )
    predictions = materialize(scored_df)
    split_keys = ["scheme", SPLIT_NO]
    tables = {
        "splits": sizes_df.join(
            regression_metrics(predictions, split_keys, TARGET_COL, "yhat").drop(
                "n_rows"
            ),
            split_keys,
            "left",
        ),
        "schemes": regression_metrics(predictions, ["scheme"], TARGET_COL, "yhat"),
        "predictions": predictions,
    }
    return project.write_report("house_value_validation", tables, settings)["splits"]
