"""Read and write CSV and Parquet tables, inferring the format from the file extension."""

import posixpath
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem

Options = Mapping[str, Any]

FORMAT_BY_EXTENSION = {".csv": "csv", ".parquet": "parquet"}

# RFC 4180 quoting. Leading and trailing whitespace is part of the value and is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {"csv": CSV_DIALECT, "parquet": {}}

# CSV files written here may contain newlines in quoted fields. They encode null as an empty field and the empty
# string as "", which Spark distinguishes on read only if nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "csv": CSV_DIALECT | {"multiLine": True, "lineSep": "\n", "nullValue": "\0null\0"},
    "parquet": {},
}


def infer_format(path: str) -> str:
    """Infer the format from a path's extension, ignoring trailing ``column=value`` partition directories."""
    name = next(
        part for part in reversed(path.rstrip("/").split("/")) if "=" not in part
    )
    extension = posixpath.splitext(name)[1].lower()
    if extension not in FORMAT_BY_EXTENSION:
        raise ValueError(
            f"Unknown file extension {extension!r} in {path}; known are {sorted(FORMAT_BY_EXTENSION)}"
        )
    return FORMAT_BY_EXTENSION[extension]


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read a file, directory or glob pattern. Options set to None fall back to Spark's defaults.

    Without ``schema``, CSV column types are inferred in an extra pass.
    """
    file_format = infer_format(path)
    inference_options = (
        {"inferSchema": True} if file_format == "csv" and schema is None else {}
    )
    read_options = {
        **_READ_OPTIONS[file_format],
        **inference_options,
        **(options or {}),
    }
    return spark.read.load(
        path,
        file_format,
        schema,
        **{k: v for k, v in read_options.items() if v is not None},
    )


def write_table(
    df: DataFrame,
    path: str,
    options: Options | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, creating directories as needed and overwriting any existing table."""
    file_format = infer_format(path)
    check_safe_to_overwrite(df.sparkSession, path)
    write_options = {**_WRITE_OPTIONS[file_format], **(options or {})}
    df.write.save(
        path, file_format, "overwrite", list(partition_by) or None, **write_options
    )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    options: Options | None = None,
) -> None:
    """Overwrite the ``column=value`` partitions present in ``df`` in a single job, leaving the others intact."""
    file_format = infer_format(path)
    write_options = {
        **_WRITE_OPTIONS[file_format],
        **(options or {}),
        "partitionOverwriteMode": "dynamic",
    }
    # Rebalance to coalesce small partitions into few files and split skewed ones across tasks.
    df.hint("rebalance", *partition_by).write.save(
        path, file_format, "overwrite", list(partition_by), **write_options
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, since overwrite mode deletes the entire path."""
    if not filesystem.exists(spark, path):
        return
    n_entries, n_spark_entries = (
        filesystem.count_glob_matches(spark, f"{filesystem.escape_glob(path)}/{p}")
        for p in ("*", "{part-,_,.}*")
    )
    if not filesystem.is_directory(spark, path) or n_spark_entries < n_entries:
        raise FileExistsError(
            f"{path} holds something other than an earlier version of the table"
        )
