"""Single-pass validation of source rows against business rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import finite_or_null
from tallyloom.operators.reshape import stack


def product_matches(
    quantity: Column, unit_amount: Column, total_amount: Column
) -> Column:
    """Check that quantity times unit amount equals the total, both rounded to integers; null if any input is missing."""
    return F.rint(quantity * finite_or_null(unit_amount)) == F.rint(
        finite_or_null(total_amount)
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count violations per rule. Each rule evaluates to true (pass), false (fail) or null (not applicable)."""
    outcomes_df = df.select(
        *[rule.alias(f"rule_{index}") for index, rule in enumerate(rules.values())]
    )
    counts_df = outcomes_df.agg(
        *[
            F.count(rule_column).alias(f"{rule_column}_checked")
            for rule_column in outcomes_df.columns
        ],
        *[
            F.count_if(~F.col(rule_column)).alias(f"{rule_column}_failed")
            for rule_column in outcomes_df.columns
        ],
    )

    def build_result_row(rule_name: str, rule_column: str) -> dict:
        n_checked = F.col(f"{rule_column}_checked")
        n_failed = F.col(f"{rule_column}_failed")
        return {
            "rule_name": rule_name,
            "n_checked": n_checked,
            "n_unexpected": n_failed,
            "unexpected_share": F.try_divide(n_failed, n_checked),
            "success": n_failed == 0,
        }

    return stack(counts_df, [], map(build_result_row, rules, outcomes_df.columns))
