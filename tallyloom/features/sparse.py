"""Sparse one-hot encoding for columns of any cardinality. Each row stores only the positions of its levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyloom.features.step import FittedStep
from tallyloom.functions.columns import col, cols, alias_columns
from tallyloom.operators.joins import lookup_columns, estimate_row_bytes
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.reshape import unpivot
from tallyloom.sources.scratch import checkpoint, materialize

MAX_VECTOR_SIZE = 2**31 - 1


@dataclass(eq=False)
class SparseOneHot(FittedStep):
    """Add a sparse ``features`` vector of the one-hot encoded columns, followed by the ``numeric`` columns.

    Every fitted level has a dedicated position, and null is treated as the level ''. Unseen levels are encoded as
    all zeros, and null numeric values as 0.
    """

    levels: DataFrame
    """``column_name``, ``level_value``, ``n_rows`` (the level's count in the training data) and ``position``."""
    n_levels: int
    table_bytes: dict[str, int]
    """Estimated size of each column's levels, used to choose the join strategy."""
    numeric: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()
    ) -> "SparseOneHot":
        """Index the levels in one pass, ordered by column name and then by string value."""
        keys = ["column_name", "level_value"]
        grouped = unpivot(
            df, [], {name: _level(name) for name in columns}, *keys
        ).groupBy(*keys)
        levels, n_levels = with_row_index(
            checkpoint(grouped.agg(F.count("*").alias("n_rows"))), keys, "position"
        )
        levels = materialize(levels)
        table_bytes = dict(
            levels.groupBy("column_name")
            .agg(F.sum(estimate_row_bytes(levels)))
            .collect()
        )
        return cls(
            levels,
            n_levels,
            {name: table_bytes.get(name, 0) for name in sorted(columns)},
            list(numeric),
        )

    def positions(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with a position column for each encoded column, and the names of the added columns."""
        return join_level_values(df, self.levels, "position", self.table_bytes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size = self.n_levels + len(self.numeric)
        if size > MAX_VECTOR_SIZE:
            raise ValueError(
                f"Spark's vectors can't hold {size} entries; use the positions themselves"
            )
        indexed_df, position_columns = self.positions(dataset)
        level_indices = F.array_compact(
            F.array(*position_columns.values()).cast("array<int>")
        )
        indices = F.concat(
            level_indices, F.array(*map(F.lit, range(self.n_levels, size)))
        )
        numeric_values = F.array(*map(F.zeroifnull, cols(self.numeric))).cast(
            "array<double>"
        )
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(level_indices)), numeric_values
        )
        return indexed_df.withColumn(
            "features", sparse_vector(size, indices, values)
        ).drop(*position_columns.values())


def join_level_values(
    df: DataFrame, levels: DataFrame, value_column: str, table_bytes: Mapping[str, int]
) -> tuple[DataFrame, dict[str, str]]:
    """Look up ``value_column`` in ``levels`` for each column in ``table_bytes``.

    Returns the joined DataFrame and a mapping from input column names to added column names.
    """
    output_columns = {
        name: f"_{value_column}_{i}" for i, name in enumerate(table_bytes)
    }
    lookup_tables = {
        output_column: (
            levels.filter(F.col("column_name") == name).select(
                "level_value", value_column
            ),
            table_bytes[name],
        )
        for name, output_column in output_columns.items()
    }
    return (
        lookup_columns(
            df.withColumns(
                {
                    output_column: _level(name)
                    for name, output_column in output_columns.items()
                }
            ),
            lookup_tables,
        ),
        output_columns,
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a ``pyspark.ml`` sparse vector from ascending indices and their values, without a Python UDF."""
    # Spark has no built-in function for this, but from_json can parse a vector from VectorUDT's underlying struct.
    udt_struct = F.struct(
        *alias_columns(
            {
                "type": F.lit(0),
                "size": F.lit(size),
                "indices": indices,
                "values": values,
            }
        )
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct.alias("v"))),
        StructType([StructField("v", VectorUDT())]),
    )["v"]


def _level(name: str) -> Column:
    return F.coalesce(col(name).cast("string"), F.lit(""))
