"""Categorical feature encoders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.features.step import FittedStep
from tallyloom.functions.aggregates import sum_or_zero
from tallyloom.functions.columns import col, constant
from tallyloom.functions.missing import number
from tallyloom.operators import joins
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.profiling import top_levels
from tallyloom.operators.reshape import unpivot_categorical
from tallyloom.sources.scratch import checkpoint, materialize

# Fits about 50 levels. Kept small because lookups in a map literal are linear scans.
MAX_INLINE_BYTES = 5000


@dataclass(eq=False)
class TargetEncoding(FittedStep):
    """Replace each level with its target mean, smoothed towards the global mean (``prior``).

    For a level with ``n`` rows, the level mean has weight ``1 / (1 + exp(1 - n))`` (Micci-Barreca, 2001). Null is
    treated as a level; unseen and very rare levels get the prior. The encodings are kept in a DataFrame because
    the cardinality of columns such as a customer ID grows with the data.
    """

    prior: float | None
    encodings: DataFrame
    table_bytes: dict[str, int]
    """Estimated size of each column's encodings, used to choose the join strategy."""
    inline: dict[str, list[tuple[str | None, float]]]
    """(level, encoding) pairs for low-cardinality columns, inlined in the query plan to avoid a join."""

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], target: str, min_rows: int = 2
    ) -> "TargetEncoding":
        """Fit encodings for levels with at least ``min_rows`` rows, in one pass over the rows with a finite target."""
        labelled_df = df.withColumn("_target", number(target)).filter(
            F.col("_target").isNotNull()
        )
        level_stats = unpivot_categorical(labelled_df, columns, ["_target"]).groupBy(
            "column_name", "level_value"
        )
        level_stats = checkpoint(
            level_stats.agg(F.count("*").alias("n"), F.sum("_target").alias("amount"))
        )
        n, target_sum = F.col("n"), F.col("amount")
        size_expr = sum_or_zero(
            F.when(n >= min_rows, joins.estimate_row_bytes(level_stats))
        )
        column_stats = (
            level_stats.groupBy("column_name")
            .agg(size_expr, F.sum(target_sum) / F.sum(n))
            .collect()
        )
        prior = min(column_stats)[2] if column_stats else None
        table_bytes = dict.fromkeys(columns, 0) | {
            name: n_bytes for name, n_bytes, _ in column_stats
        }

        weight = 1 / (1 + F.exp(1 - n))
        encoding = weight * (target_sum / n) + (1 - weight) * F.lit(prior)
        encodings = level_stats.filter(n >= min_rows).select(
            "column_name", "level_value", encoding.alias("encoding")
        )
        inline = {
            name: []
            for name, n_bytes in table_bytes.items()
            if n_bytes <= MAX_INLINE_BYTES
        }
        for name, level, value in encodings.filter(
            F.col("column_name").isin(list(inline))
        ).collect():
            inline[name].append((level, value))
        return cls(prior, encodings, table_bytes, inline)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dataset = dataset.withColumns(
            {name: self._look_up_inline(name) for name in self.inline}
        )
        shuffled = False
        # Join the smallest lookup tables first, so their string columns are encoded before a larger join shuffles them.
        for n_bytes, name in sorted(
            (size, name)
            for name, size in self.table_bytes.items()
            if name not in self.inline
        ):
            lookup_df = (
                self.encodings.filter(F.col("column_name") == name)
                .drop("column_name")
                .toDF("_level", "_encoding")
            )
            keyed_df = (materialize(dataset) if shuffled else dataset).withColumn(
                "_level", col(name).cast("string")
            )
            sizes = (
                joins.compute_lookup_sizes(lookup_df)
                if n_bytes > joins.MAX_BROADCAST_BYTES
                else {"table_bytes": n_bytes}
            )
            dataset = (
                joins.lookup(keyed_df, lookup_df, ["_level"], null_safe=True, **sizes)
                .withColumn(name, F.coalesce("_encoding", F.lit(self.prior)))
                .drop("_level", "_encoding")
            )
            shuffled = sizes["table_bytes"] > joins.MAX_BROADCAST_BYTES
        return dataset

    def _look_up_inline(self, name: str) -> Column:
        encoding_by_level = dict(self.inline[name])
        null_encoding = F.when(col(name).isNull(), encoding_by_level.pop(None, None))
        encoding_map = constant(encoding_by_level, "map<string, double>")
        return F.coalesce(
            encoding_map[col(name).cast("string")], null_encoding, F.lit(self.prior)
        )


@dataclass(eq=False)
class OneHot(FittedStep):
    """One-hot encode columns into an ``indicators`` array. Unseen levels are encoded as all zeros.

    The output is an array because levels may differ only by case, while Spark column names are case-insensitive.
    ``names`` maps array positions to feature names.
    """

    columns: list[str]
    levels: DataFrame
    """``column_name``, ``level_value`` and ``position``. Kept in a DataFrame to support any number of levels."""
    n_levels: int
    table_bytes: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Index the distinct non-null levels of each column."""
        sort_keys = ["column_name", "level_value"]
        levels, n_levels = with_row_index(
            unpivot_categorical(df, columns).dropna().distinct(), sort_keys, "position"
        )
        levels = checkpoint(levels)
        return cls(list(columns), levels, n_levels, joins.measure_table_bytes(levels))

    @property
    def names(self) -> DataFrame:
        """The ``feature`` name, formatted as ``<column>_<level>``, for each ``position`` in ``indicators``."""
        return self.levels.select(
            "position", F.concat_ws("_", "column_name", "level_value").alias("feature")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        position_columns = [f"_position_{i}" for i in range(len(self.columns))]
        for name, position_column in zip(self.columns, position_columns):
            lookup_df = (
                self.levels.filter(F.col("column_name") == name)
                .drop("column_name")
                .toDF("_level", position_column)
            )
            keyed_df = dataset.withColumn("_level", col(name).cast("string"))
            dataset = joins.lookup(
                keyed_df, lookup_df, ["_level"], table_bytes=self.table_bytes
            )
        return dataset.withColumn(
            "indicators", _multi_hot_array(self.n_levels, position_columns)
        ).drop("_level", *position_columns)


@dataclass(eq=False)
class HashedOneHot(FittedStep):
    """Encode columns of any cardinality into a fixed-length ``indicators`` array without dropping levels.

    Each column's most frequent levels get dedicated indicators; the rest are hashed into shared buckets.
    """

    own: dict[str, list[str]]
    n_shared: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        own_levels: int = 8,
        hashed_levels: int = 16,
    ) -> "HashedOneHot":
        """Find the most frequent levels. A column with no other levels gets a single hash bucket for unseen ones."""
        return cls.of_leaders(
            top_levels(df, columns, own_levels + 1), columns, own_levels, hashed_levels
        )

    @classmethod
    def of_leaders(
        cls,
        top_df: DataFrame,
        columns: Sequence[str],
        own_levels: int,
        hashed_levels: int,
    ) -> "HashedOneHot":
        """Build the encoder from a ``top_levels`` result with the top ``own_levels + 1`` levels of each column."""
        top_rows = sorted(top_df.collect())
        levels_by_column = {
            name: [row.level_value for row in top_rows if row.column_name == name]
            for name in columns
        }
        n_shared = {
            name: hashed_levels if len(levels) > own_levels else 1
            for name, levels in levels_by_column.items()
        }
        return cls(
            {name: levels[:own_levels] for name, levels in levels_by_column.items()},
            n_shared,
        )

    @property
    def sources(self) -> list[str]:
        """The source column for each position in ``indicators``."""
        return [
            name
            for name, levels in self.own.items()
            for _ in range(len(levels) + self.n_shared[name])
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_arrays = [F.array().cast("array<double>")]
        for name, levels in self.own.items():
            level = col(name).cast("string")
            top_index = constant(
                {value: i for i, value in enumerate(levels)}, "map<string, int>"
            )[level]
            hash_index = F.when(
                level.isNotNull(),
                len(levels) + F.pmod(F.xxhash64(level), F.lit(self.n_shared[name])),
            )
            indicator_arrays.append(
                _one_hot_array(
                    len(levels) + self.n_shared[name], F.coalesce(top_index, hash_index)
                )
            )
        return dataset.withColumn("indicators", F.concat(*indicator_arrays))


def _one_hot_array(length: int, position: Column) -> Column:
    """Return a one-hot array for ``position``, or all zeros if it is null.

    Uses ``slice`` because, unlike higher-order functions, it supports code generation.
    """
    padded = constant([0.0] * length + [1.0] + [0.0] * length, "array<double>")
    return F.slice(
        padded, F.coalesce(length + 1 - position, F.lit(1)).cast("int"), length
    )


def _multi_hot_array(length: int, position_columns: Sequence[str]) -> Column:
    """Return a multi-hot array with 1.0 at each position stored in ``position_columns``."""

    def build_indicators(positions: Column) -> Column:
        zeros = F.array_repeat(F.lit(0.0), length)
        return F.transform(
            zeros,
            lambda zero, i: F.when(F.array_contains(positions, i), 1.0).otherwise(zero),
        )

    # Bind the positions to a lambda variable so they are evaluated once per row instead of once per element.
    return F.transform(
        F.array(F.array(*position_columns).cast("array<bigint>")), build_indicators
    )[0]


def indicator(name: str, level: str) -> Column:
    """Return 1.0 where the column equals ``level``, otherwise 0.0."""
    return col(name).cast("string").eqNullSafe(level).cast("double")
