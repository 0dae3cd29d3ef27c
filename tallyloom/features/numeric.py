"""Fitted steps for imputation, scaling, outlier treatment and ratio features."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.choices import require_choice
from tallyloom.features.step import FittedStep
from tallyloom.functions.aggregates import mean, has_multiple_values
from tallyloom.functions.columns import all_of, col
from tallyloom.functions.missing import number
from tallyloom.functions.numeric import clamp
from tallyloom.operators.outliers import iqr_bounds, percentile_bounds, sigma_bounds
from tallyloom.operators.profiling import compute_column_modes
from tallyloom.operators.quantiles import compute_column_medians
from tallyloom.operators.reshape import unpivot_categorical
from tallyloom.session import run_concurrently

OUTLIER_RULES = {
    "sigma": sigma_bounds,
    "percentile": percentile_bounds,
    "iqr": iqr_bounds,
}
OUTLIER_ACTIONS = ("cap", "replace", "drop")


@dataclass(eq=False)
class Imputation(FittedStep):
    """Impute numeric columns with the median and categorical columns with the mode. Numeric columns become doubles."""

    medians: dict[str, float | None]
    modes: dict[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> "Imputation":
        """Compute exact medians and modes, taking the smallest mode on a tie. All-missing columns are not imputed."""
        tasks = [
            lambda: compute_column_medians(df, numeric),
            lambda: compute_column_modes(
                unpivot_categorical(df, categorical), "level_value"
            ),
        ]
        return cls(*run_concurrently(df.sparkSession, tasks))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_exprs = {
            name: F.coalesce(number(name), F.lit(median))
            for name, median in self.medians.items()
        }
        categorical_exprs = {
            name: F.coalesce(col(name), F.lit(mode))
            for name, mode in self.modes.items()
        }
        return dataset.withColumns(numeric_exprs | categorical_exprs)


@dataclass(eq=False)
class Scaling(FittedStep):
    """Scale each column as ``floor + (value - origin) / unit``. Values are not clipped and nulls are preserved."""

    origins: dict[str, float]
    units: dict[str, float]
    floor: float = 0.0

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaler to mean 0 and population standard deviation 1. A constant column maps to 0."""
        moments = [
            F.array(mean(v), F.when(has_multiple_values(v), F.stddev_pop(v)))
            for v in map(number, columns)
        ]
        return cls._from_aggregates(df, columns, moments, 0.0)

    @classmethod
    def min_max(
        cls, df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 1.0
    ) -> "Scaling":
        """Fit a scaler that maps the minimum to ``low`` and the maximum to ``high``. Constant columns map to ``low``."""
        ranges = [
            F.array(F.min(v), (F.max(v) - F.min(v)) / (high - low))
            for v in map(number, columns)
        ]
        return cls._from_aggregates(df, columns, ranges, float(low))

    @classmethod
    def _from_aggregates(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        origin_and_unit: Sequence[Column],
        floor: float,
    ) -> "Scaling":
        stats = dict(zip(columns, df.agg(*origin_and_unit).first()))
        origins = {name: origin or 0.0 for name, (origin, _) in stats.items()}
        return cls(
            origins, {name: unit or 1.0 for name, (_, unit) in stats.items()}, floor
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: self.floor + (number(name) - self.origins[name]) / unit
                for name, unit in self.units.items()
            }
        )

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        return dataset.withColumns(
            {
                name: self.origins[name] + (col(name) - self.floor) * unit
                for name, unit in self.units.items()
            }
        )


@dataclass(eq=False)
class SignedLog(FittedStep):
    """Apply ``sign(x) * ln(1 + |x|)`` to each column to compress long positive and negative tails."""

    columns: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {name: number(name) for name in self.columns}
        return dataset.withColumns(
            {
                name: F.signum(value) * F.log1p(F.abs(value))
                for name, value in values.items()
            }
        )


@dataclass(eq=False)
class OutlierTreatment(FittedStep):
    """Cap, replace or drop values outside the fitted bounds. Nulls and columns without bounds are not treated."""

    bounds: dict[str, Sequence[float] | None]
    action: str = "cap"
    """'cap' clips an outlier to the nearest bound, 'replace' substitutes the mean, and 'drop' removes the row."""
    means: dict[str, float | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice("outlier action", self.action, OUTLIER_ACTIONS)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        method: str = "sigma",
        action: str = "cap",
        **method_kwargs: float
    ) -> "OutlierTreatment":
        """Fit bounds with ``method``: 'sigma' (``sigmas``), 'percentile' (``low``, ``high``) or 'iqr' (``fence``)."""
        require_choice("outlier rule", method, OUTLIER_RULES)
        bounds = OUTLIER_RULES[method](df, columns, **method_kwargs)
        means = (
            df.agg(*[mean(number(name)) for name in columns]).first()
            if action == "replace"
            else ()
        )
        return cls(
            {name: bounds.get(name) for name in columns},
            action,
            dict(zip(columns, means)),
        )

    def capped(self, name: str) -> Column:
        """Return the column with outliers clipped to the nearest bound."""
        return (
            clamp(number(name), *self.bounds[name])
            if self.bounds[name]
            else number(name)
        )

    def replaced(self, name: str) -> Column:
        """Return the column with outliers replaced by the mean. Requires fitting with ``action='replace'``."""
        return F.when(self._is_kept(name), number(name)).otherwise(self.means[name])

    def _is_kept(self, name: str) -> Column:
        return self.capped(name).eqNullSafe(number(name))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.action == "drop":
            dataset = dataset.filter(all_of(map(self._is_kept, self.bounds)))
        transform_column = {
            "cap": self.capped,
            "replace": self.replaced,
            "drop": number,
        }[self.action]
        return dataset.withColumns(
            {name: transform_column(name) for name in self.bounds}
        )


@dataclass(eq=False)
class Ratios(FittedStep):
    """Add ratio columns defined as ``{name: (numerator, denominator)}``. Division by zero returns null."""

    ratios: dict[str, Sequence[str]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.try_divide(number(numerator), number(denominator))
                for name, (numerator, denominator) in self.ratios.items()
            }
        )

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        """Drop the ratio columns."""
        return dataset.drop(*self.ratios)
