"""Resolve the baseline levels of sales drivers from a manually maintained table of baseline actions."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import mean
from tallyloom.functions.columns import col
from tallyloom.operators.profiling import compute_column_modes
from tallyloom.operators.quantiles import compute_column_medians
from tallyloom.operators.reshape import unpivot_numeric
from tallyloom.session import run_concurrently
from tallyloom.sources.local import local_table

INVALID = "invalid"

_AGGREGATES = {"mean": mean, "max": F.max, "min": F.min}
_ACTION_KEYWORDS = (*_AGGREGATES, "median", "mode", "as is")
_NUMBER_PATTERN = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


class Baseline(NamedTuple):
    """A baseline's action kind and level. If ``level`` is None, the input keeps its actual values."""

    kind: str
    level: float | None = None


def resolve_baselines(
    inputs: DataFrame, rules: DataFrame, terms: Sequence[str]
) -> dict[str, Baseline]:
    """Resolve each term's baseline from its first rule. Statistics are computed over all rows of ``inputs``."""
    first_actions = (
        rules.filter(F.col("term").isin(*terms))
        .groupBy("term")
        .agg(F.min_by("baseline_action", "rule_no"))
    )
    actions = dict(first_actions.collect())
    baselines = {
        term: _parse_action(actions[term]) if term in actions else Baseline("unlisted")
        for term in terms
    }

    def get_terms_by_kind(*kinds: str) -> list[str]:
        return [term for term, baseline in baselines.items() if baseline.kind in kinds]

    def compute_aggregates() -> dict[str, float]:
        agg_exprs = [
            _AGGREGATES[baselines[term].kind](col(term)).alias(term)
            for term in get_terms_by_kind(*_AGGREGATES)
        ]
        return inputs.agg(*agg_exprs).first().asDict() if agg_exprs else {}

    tasks = [
        compute_aggregates,
        lambda: compute_column_medians(inputs, get_terms_by_kind("median")),
        lambda: compute_column_modes(
            unpivot_numeric(inputs, get_terms_by_kind("mode")), "value"
        ),
    ]
    for levels in run_concurrently(inputs.sparkSession, tasks):
        baselines |= {
            term: baselines[term]._replace(level=level)
            for term, level in levels.items()
        }
    return baselines


def build_baseline_table(
    spark: SparkSession, baselines: Mapping[str, Baseline]
) -> DataFrame:
    """Return one row per ``term`` with its ``action_kind`` and ``baseline``."""
    rows = [(term, *baseline) for term, baseline in baselines.items()]
    return local_table(spark, rows, "term string, action_kind string, baseline double")


def _parse_action(action: str | None) -> Baseline:
    text = (action or "").strip(" ").lower()
    if not text:
        return Baseline("blank", 0.0)
    if _NUMBER_PATTERN.fullmatch(text):
        return Baseline("number", float(text))
    return Baseline(text if text in _ACTION_KEYWORDS else INVALID)
