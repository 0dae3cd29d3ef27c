"""Saved exploration views, defined in configuration as value filters and measures aggregated along an axis."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.functions.columns import all_of, col, cols, require_columns
from tallyloom.functions.missing import number

LOGICAL_OPERATORS = {"AND": and_, "OR": or_}
AGGREGATE_FUNCTIONS = {
    "mean": F.avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


@dataclass(frozen=True)
class ViewSpec:
    """A view that filters on ``conditions`` and aggregates ``measures`` by the ``splitter`` and ``axis`` columns."""

    axis: str
    measures: Mapping[str, str]
    """The aggregate function for each measure column; output columns are named ``<statistic>_<column>``."""
    splitter: Sequence[str] = ()
    conditions: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    """The allowed values for each filter column."""
    combiner: str = "AND"

    def __post_init__(self) -> None:
        require_choice("combiner", self.combiner, LOGICAL_OPERATORS)
        for statistic in self.measures.values():
            require_choice("statistic", statistic, AGGREGATE_FUNCTIONS)

    def run(self, df: DataFrame) -> DataFrame:
        """Return ``n_rows`` and the measures for each combination of non-null splitter and axis values."""
        keys = [*self.splitter, self.axis]
        require_columns(df, [*keys, *self.conditions, *self.measures])
        if self.conditions:
            predicates = [
                col(name).isin(*values) for name, values in self.conditions.items()
            ]
            df = df.filter(reduce(LOGICAL_OPERATORS[self.combiner], predicates))
        aggregates = [
            AGGREGATE_FUNCTIONS[stat](number(name)).alias(f"{stat}_{name}")
            for name, stat in self.measures.items()
        ]
        grouped = df.filter(all_of(key.isNotNull() for key in cols(keys))).groupBy(
            *cols(keys)
        )
        return grouped.agg(F.count("*").alias("n_rows"), *aggregates)
