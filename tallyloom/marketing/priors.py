"""Prior tables, which pass priors between model runs as ``term``, ``centre`` (mean) and ``width`` (standard deviation).

Terms are named as in the coefficient tables: ``global_intercept``, a driver, or ``intercept_<group>['<name>']``.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col
from tallyloom.functions.missing import all_finite
from tallyloom.marketing.coefficients import (
    GLOBAL_INTERCEPT,
    Coefficients,
    format_group_term,
    split_terms,
)
from tallyloom.marketing.settings import ColumnRoles
from tallyloom.models.bayesian import Normal
from tallyloom.models.linear import INTERCEPT
from tallyloom.sources.local import local_table


def build_shared_prior_table(
    spark: SparkSession, priors: Mapping[str, Normal]
) -> DataFrame:
    """Build the prior table for the terms shared by all groups."""
    rows = [
        (GLOBAL_INTERCEPT if term == INTERCEPT else term, *prior)
        for term, prior in priors.items()
    ]
    return local_table(spark, rows, "term string, centre double, width double")


def build_prior_table_from_coefficients(
    coefficients: Coefficients,
    groups: DataFrame,
    driver_std: float,
    intercept_std: float,
) -> DataFrame:
    """Build a prior table centred on an earlier run's coefficients (0 if missing), with an intercept per group."""
    roles = coefficients.roles
    stds = dict.fromkeys(roles.drivers, driver_std) | {INTERCEPT: intercept_std}
    shared_priors = build_shared_prior_table(
        groups.sparkSession,
        {term: Normal(b, stds[term]) for term, b in coefficients.shared.items()},
    )
    group_intercepts = groups.join(
        coefficients.adjustments.filter(F.col("term") == INTERCEPT), roles.group, "left"
    )
    term = format_group_term(F.lit(INTERCEPT), roles.group)
    return shared_priors.union(
        group_intercepts.select(term, F.zeroifnull("beta"), F.lit(float(intercept_std)))
    )


def extract_shared_priors(
    priors_df: DataFrame, roles: ColumnRoles
) -> dict[str, Normal]:
    """Extract the intercept and driver priors. Raise ``ValueError`` if any is missing, duplicated or invalid."""
    term_to_name = {GLOBAL_INTERCEPT: INTERCEPT} | {
        name: name for name in roles.drivers
    }
    rows = (
        priors_df.filter(F.col("term").isin(*term_to_name))
        .select("term", "centre", "width")
        .dropna()
        .take(len(term_to_name) + 1)
    )
    valid_priors = {
        term: Normal(mean, std)
        for term, mean, std in rows
        if math.isfinite(mean + std) and std > 0
    }
    if len(rows) != len(term_to_name) or len(valid_priors) != len(term_to_name):
        missing_terms = sorted(set(term_to_name) - set(valid_priors))
        raise ValueError(
            f"A prior sheet needs one centre and one positive width per term; it lacks {missing_terms}"
        )
    return {name: valid_priors[term] for term, name in term_to_name.items()}


def extract_intercept_priors(priors_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return ``centre`` and ``width`` for each group that has a valid intercept prior."""
    valid_df = priors_df.filter(all_finite(["centre", "width"]) & (F.col("width") > 0))
    intercept_priors = split_terms(valid_df, roles.group, ["centre", "width"]).filter(
        F.col("variable") == INTERCEPT
    )
    return intercept_priors.select(col(roles.group), "centre", "width").dropna()
