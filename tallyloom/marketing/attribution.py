"""Decompose the sales predicted by a multiplicative model into one additive contribution per term.

Contributions are computed row by row, one column per term, and are aggregated in that wide format. Only the
final aggregates are unpivoted to one row per term, so the expanded rows are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col, cols, alias_columns, total
from tallyloom.functions.dates import QUARTERLY, YEARLY
from tallyloom.functions.missing import finite_or_null
from tallyloom.marketing.coefficients import Coefficients, beta, linear_predictor
from tallyloom.marketing.settings import ColumnRoles
from tallyloom.models.linear import INTERCEPT
from tallyloom.operators.reshape import explode_periods, stack
from tallyloom.sources.reports import Tables
from tallyloom.sources.scratch import materialize

BASELINE = "baseline"


@dataclass(frozen=True)
class Contributions:
    """Unit contributions per group, time and term. In every row, the terms sum to ``predicted_units``."""

    roles: ColumnRoles
    base_terms: Sequence[str]
    impact_terms: Sequence[str]
    table: DataFrame
    """The keys, ``actual_units``, ``predicted_units``, ``unit_revenue`` and one column of units per term."""

    @classmethod
    def of_base_and_media(
        cls, inputs: DataFrame, coefficients: Coefficients
    ) -> "Contributions":
        """Attribute incremental sales to the intercept and each base variable in order, and the remainder to media."""
        roles = coefficients.roles
        cumulative_exponents = accumulate(
            (beta(name) * col(name) for name in roles.base), initial=beta(INTERCEPT)
        )
        cumulative_units = [F.exp(exponent) for exponent in cumulative_exponents]
        increments = [after - before for before, after in pairwise(cumulative_units)]
        base_contributions = dict(
            zip([INTERCEPT, *roles.base], [cumulative_units[0], *increments])
        )
        return cls._share_out(
            inputs,
            coefficients,
            base_contributions,
            cumulative_units[-1],
            dict.fromkeys(roles.media, 0.0),
        )

    @classmethod
    def over_baseline(
        cls,
        inputs: DataFrame,
        coefficients: Coefficients,
        baseline_levels: Mapping[str, float],
    ) -> "Contributions":
        """Attribute the sales predicted at ``baseline_levels`` to 'baseline', and the remainder to those inputs."""
        baseline_effects = [
            beta(name) * baseline_levels.get(name, col(name))
            for name in coefficients.roles.drivers
        ]
        baseline = F.exp(beta(INTERCEPT) + total(baseline_effects))
        return cls._share_out(
            inputs, coefficients, {BASELINE: baseline}, baseline, baseline_levels
        )

    @classmethod
    def _share_out(
        cls,
        inputs: DataFrame,
        coefficients: Coefficients,
        base_contributions: Mapping[str, Column],
        base_total: Column,
        baseline_levels: Mapping[str, float],
    ) -> "Contributions":
        """Allocate the uplift by each input's raw impact: the sales lost when only that input is set to its baseline.

        Raw impacts overlap in a multiplicative model, so the excess is removed in proportion to their magnitudes.
        """
        roles = coefficients.roles
        predicted = F.col("predicted_units")
        raw_impacts = {
            name: predicted * (1 - F.exp(beta(name) * (level - col(name))))
            for name, level in baseline_levels.items()
        }
        df = coefficients.attach(inputs).withColumn(
            "predicted_units", F.exp(linear_predictor(roles))
        )
        df = df.select(
            *cols(roles.keys),
            col(roles.target).alias("actual_units"),
            predicted,
            finite_or_null(F.try_divide(col(roles.revenue), col(roles.target))).alias(
                "unit_revenue"
            ),
            (predicted - base_total).alias("_uplift"),
            *alias_columns({**base_contributions, **raw_impacts}),
        )
        adjustment_ratio = F.try_divide(
            F.col("_uplift") - total(cols(raw_impacts)),
            total(F.abs(impact) for impact in cols(raw_impacts)),
        )
        adjusted_impacts = {
            name: col(name) + F.abs(col(name)) * F.col("_excess")
            for name in raw_impacts
        }
        df = df.withColumn("_excess", F.zeroifnull(adjustment_ratio)).withColumns(
            adjusted_impacts
        )
        return cls(
            roles,
            list(base_contributions),
            list(raw_impacts),
            df.drop("_uplift", "_excess"),
        )

    @property
    def terms(self) -> list[str]:
        return [*self.base_terms, *self.impact_terms]

    def materialized(self) -> "Contributions":
        """Return a copy with the table materialized, so that several aggregations can reuse it."""
        return replace(self, table=materialize(self.table))

    def by_date(self) -> DataFrame:
        """Return ``kind``, ``units``, unit share (``pct_units``) and ``dollars`` per group, time and ``term``."""
        kinds = dict.fromkeys(self.base_terms, "base") | dict.fromkeys(
            self.impact_terms, "impact"
        )
        term_rows = [
            {"term": term, "kind": kind, "units": col(term)}
            for term, kind in kinds.items()
        ]
        return stack(
            self.table, [*self.roles.keys, "predicted_units", "unit_revenue"], term_rows
        ).select(
            *cols([*self.roles.keys, "term", "kind", "units"]),
            F.try_divide("units", "predicted_units").alias("pct_units"),
            _units_to_revenue("units").alias("dollars"),
        )

    def by_period(self, period_levels: Sequence[str]) -> DataFrame:
        """Sum units and dollars per group, period and ``term``, with each term's share of the totals."""
        keys = [self.roles.group, "period_level", "period_label"]
        unit_sums = {
            f"units_{i}": F.sum(finite_or_null(col(term)))
            for i, term in enumerate(self.terms)
        }
        dollar_sums = {
            f"dollars_{i}": F.sum(_units_to_revenue(term))
            for i, term in enumerate(self.terms)
        }
        totals = {
            "all_units": total(map(F.zeroifnull, unit_sums)),
            "all_dollars": total(map(F.zeroifnull, dollar_sums)),
        }
        period_sums = (
            explode_periods(self.table, self.roles.time, period_levels)
            .groupBy(*cols(keys))
            .agg(*alias_columns(unit_sums | dollar_sums))
        )
        term_rows = [
            {"term": t, "units": F.col(u), "dollars": F.col(d)}
            for t, u, d in zip(self.terms, unit_sums, dollar_sums)
        ]
        return stack(
            period_sums.withColumns(totals), [*keys, *totals], term_rows
        ).select(
            *cols([*keys, "term", "units"]),
            F.try_divide("units", "all_units").alias("pct_units"),
            "dollars",
            F.try_divide("dollars", "all_dollars").alias("pct_dollars"),
        )

    def timeline(self) -> DataFrame:
        """Sum actual, predicted and base units, and each impact term, across all groups for each date."""
        return self.table.groupBy(col(self.roles.time)).agg(
            F.count("*").alias(f"n_{self.roles.group}s"),
            F.sum("actual_units").alias("actual_units"),
            F.sum("predicted_units").alias("predicted_units"),
            F.sum(total(cols(self.base_terms))).alias("base_units"),
            *[F.sum(col(term)).alias(term) for term in self.impact_terms],
        )

    def impact_sales(self) -> DataFrame:
        """Sum attributed dollar ``sales`` across all groups per ``date`` and impact term (``channel``)."""
        grouped = self.table.groupBy(col(self.roles.time).alias("date"))
        sales_by_date = grouped.agg(
            *[F.sum(_units_to_revenue(term)).alias(term) for term in self.impact_terms]
        )
        return stack(
            sales_by_date,
            ["date"],
            [{"channel": term, "sales": col(term)} for term in self.impact_terms],
        )

    def tables(self) -> Tables:
        """Return report tables of unit and dollar contributions per group by date, quarter and year."""
        return {
            "by_date": self.by_date,
            "by_quarter": lambda: self.by_period([QUARTERLY]),
            "by_year": lambda: self.by_period([YEARLY]),
        }


def _units_to_revenue(units_col: str) -> Column:
    return finite_or_null(col(units_col) * F.col("unit_revenue"))
