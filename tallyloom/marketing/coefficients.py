"""Coefficient tables: betas shared by all markets, and per-market adjustments to them."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols, alias_columns, total
from tallyloom.functions.missing import number
from tallyloom.marketing.settings import ColumnRoles
from tallyloom.models.linear import INTERCEPT
from tallyloom.sources.local import local_table

GLOBAL_INTERCEPT = "global_intercept"


def format_group_term(variable: Column, group: str) -> Column:
    """Format a variable's term name for the row's group, in the form that ``split_terms`` parses."""
    return F.concat(variable, F.lit(f"_{group}['"), col(group), F.lit("']")).alias(
        "term"
    )


def split_terms(
    df: DataFrame, group: str, value_cols: Sequence[str] = ("beta",)
) -> DataFrame:
    """Parse each ``term`` of the form ``<variable>_<group>['<name>']``. Other terms get a null group."""
    pattern = rf"(?s)\A(.*?)_{re.escape(group)}\['(.*)'\]\z"
    term = F.col("term")
    variable, group_value = (
        F.when(term.rlike(pattern), F.regexp_extract(term, pattern, index))
        for index in (1, 2)
    )
    numeric_values = {name: number(name) for name in value_cols}
    return df.select(
        term,
        *alias_columns(
            {
                "variable": F.coalesce(variable, term),
                group: group_value,
                **numeric_values,
            }
        ),
    )


@dataclass(frozen=True)
class Coefficients:
    """The betas of a sales model, keyed by variable name or 'intercept'."""

    roles: ColumnRoles
    shared: Mapping[str, float]
    adjustments: DataFrame | None = None
    """A ``beta`` per group and ``term`` that is added to the shared intercept or to a random slope."""

    @classmethod
    def from_tables(
        cls, roles: ColumnRoles, shared_df: DataFrame, group_df: DataFrame | None = None
    ) -> "Coefficients":
        """Load tables of ``term`` and ``beta``. Terms that the model doesn't use are ignored; missing betas are 0."""
        term_to_name = {GLOBAL_INTERCEPT: INTERCEPT} | {
            name: name for name in roles.drivers
        }
        betas_by_term = dict(
            shared_df.filter(F.col("term").isin(*term_to_name))
            .groupBy("term")
            .agg(F.avg(number("beta")))
            .collect()
        )
        betas = {
            name: betas_by_term.get(term) or 0.0 for term, name in term_to_name.items()
        }
        if group_df is None:
            return cls(roles, betas)
        parsed_terms = split_terms(group_df, roles.group).select(
            col(roles.group), F.col("variable").alias("term"), "beta"
        )
        return cls(
            roles,
            betas,
            parsed_terms.dropna().filter(
                F.col("term").isin(INTERCEPT, *roles.random_slopes)
            ),
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Export the coefficients in the table format that ``from_tables`` reads."""
        rows = [
            (GLOBAL_INTERCEPT if term == INTERCEPT else term, value)
            for term, value in self.shared.items()
        ]
        tables = {"coefficients": local_table(spark, rows, "term string, beta double")}
        if self.adjustments is not None:
            term = format_group_term(F.col("term"), self.roles.group)
            tables[f"{self.roles.group}_coefficients"] = self.adjustments.select(
                term, "beta"
            )
        return tables

    def averaged(self) -> dict[str, float]:
        """Return each term's shared beta plus the mean of its adjustments."""
        means = (
            {}
            if self.adjustments is None
            else dict(self.adjustments.groupBy("term").avg("beta").collect())
        )
        return {
            term: self.shared.get(term, 0.0) + means.get(term, 0.0)
            for term in {**self.shared, **means}
        }

    def attach(self, inputs: DataFrame) -> DataFrame:
        """Add a ``beta`` struct column with one field per term, including the adjustments for the row's group."""
        df, group = inputs, self.roles.group
        betas = {term: F.lit(value) for term, value in self.shared.items()}
        if self.adjustments is not None:
            adjustment_cols = {
                term: f"_adjustment_{i}"
                for i, term in enumerate([INTERCEPT, *self.roles.random_slopes])
            }
            pivot_exprs = {
                name: F.sum(F.when(F.col("term") == term, F.col("beta")))
                for term, name in adjustment_cols.items()
            }
            df = inputs.join(
                self.adjustments.groupBy(group).agg(*alias_columns(pivot_exprs)),
                group,
                "left",
            )
            betas |= {
                term: betas[term] + F.zeroifnull(name)
                for term, name in adjustment_cols.items()
            }
        return df.select(
            *cols(inputs.columns), F.struct(*alias_columns(betas)).alias("beta")
        )

    def shared_predictor(self) -> Column:
        """Return the linear predictor without per-group adjustments."""
        return self.shared[INTERCEPT] + total(
            self.shared[name] * col(name) for name in self.roles.drivers
        )


def beta(term: str) -> Column:
    """Return a term's beta from the struct column added by ``Coefficients.attach``."""
    return F.col("beta")[term]


def linear_predictor(roles: ColumnRoles) -> Column:
    """Return the intercept plus each beta times its input. Requires the column added by ``Coefficients.attach``."""
    return beta(INTERCEPT) + total(beta(name) * col(name) for name in roles.drivers)
