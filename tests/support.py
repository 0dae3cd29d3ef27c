"""Helpers that the tests share."""

import os
import re
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.statements import load_statement


def get_sample_dir(scale: str = "sf0.001") -> str:
    """The folder of sample tables of the given size."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query(folder: str, sql: str, **tables: pa.Table | pd.DataFrame) -> pa.Table:
    """Run DuckDB SQL over the tables of a folder, and over any others that are passed by name."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """What the SQL statement ``name`` gives for the tables of a folder."""
    return query(folder, load_statement(name))


def to_pandas(table: DataFrame | pa.Table, *index: str) -> pd.DataFrame:
    """A result as pandas, sorted by and indexed on the given columns."""
    result = (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()
    return result.set_index(list(index)).sort_index() if index else result


def collect_as_map(df: DataFrame, key: str, value: str) -> Mapping:
    """Two columns of a result as a dictionary."""
    return dict(df.select(key, value).collect())


def track_rows_read(df: DataFrame, key: str) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a count of how many of them are read from now on. The column ``key`` has no nulls."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def counted(keys: pa.Array) -> pa.Array:
        rows_read.add(len(keys))
        return keys.is_valid()

    return df.where(counted.asNondeterministic()(key)), rows_read


def count_shuffled_rows(df: DataFrame) -> int:
    """Compute ``df``, and tell how many rows went through the shuffles of its plan."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return round(
        sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Both tables have the same columns and, in any order, the same rows; doubles may differ by rounding."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    inexact = [
        field.name for field in tables[0].schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in tables[0].column_names if name not in inexact]
    left, right = (
        table.sort_by([(name, "ascending") for name in exact + inexact])
        for table in tables
    )
    for name in exact:
        assert left[name].to_pylist() == right[name].to_pylist(), name
    for name in inexact:
        assert left[name].is_null().equals(right[name].is_null()), f"nulls of {name}"
        values = [table[name].cast(pa.float64()).to_numpy() for table in (left, right)]
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
