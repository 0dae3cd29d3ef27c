"""Read a table from multiple input files whose column order or names may differ."""

import warnings
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.columns import col
from tallyloom.sources import filesystem
from tallyloom.sources.formats import CSV_DIALECT, Options, infer_format
from tallyloom.sources.headers import Headers, read_csv_headers, read_parquet_headers

FILE_PATH_COL = "file_path"


def read_input_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None,
    options: Options,
    skip_mismatched: bool = False,
) -> DataFrame:
    """Read all files matching ``pattern``, union them by column name and add a ``file_path`` column.

    Each file must have exactly the columns of ``schema``, or of the first file if no schema is given. A mismatched
    file raises an error, or is skipped with a warning if ``skip_mismatched`` is set. CSV rows with the wrong number
    of fields are dropped, and values that can't be cast to their column's type become null.
    """
    if infer_format(pattern) == "csv":
        return _read_csv_files(
            spark, pattern, schema, {**CSV_DIALECT, **options}, skip_mismatched
        )
    headers = read_parquet_headers(spark, pattern)
    schema = schema or spark.read.parquet(filesystem.escape_glob(min(headers))).schema
    valid_headers = _filter_matching_headers(headers, schema, skip_mismatched)
    df = spark.read.load(
        [filesystem.escape_glob(path) for path in valid_headers],
        "parquet",
        schema,
        **options,
    )
    return df.select(_file_path(), "*")


def _read_csv_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None,
    options: Options,
    skip_mismatched: bool,
) -> DataFrame:
    headers = read_csv_headers(spark, pattern, options)
    if schema is None:
        schema = spark.read.load(
            filesystem.escape_glob(min(headers)), "csv", inferSchema=True, **options
        ).schema
    paths_by_header = defaultdict(list)
    for path, header in _filter_matching_headers(
        headers, schema, skip_mismatched
    ).items():
        paths_by_header[header].append(filesystem.escape_glob(path))

    def read_file_group(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        string_schema = StructType([StructField(name, StringType()) for name in header])
        # Disable column pruning so that the parser detects rows with the wrong number of fields.
        raw_df = spark.read.load(
            paths,
            "csv",
            string_schema,
            mode="DROPMALFORMED",
            columnPruning=False,
            **options,
        )
        return raw_df.select(
            _file_path(),
            *[col(f.name).try_cast(f.dataType).alias(f.name) for f in schema],
        )

    return reduce(
        DataFrame.unionByName,
        [read_file_group(*group) for group in paths_by_header.items()],
    )


def _filter_matching_headers(
    headers: Headers, schema: StructType, skip_mismatched: bool
) -> Headers:
    valid_headers = {}
    for path, header in sorted(headers.items()):
        if sorted(header) == sorted(schema.names):
            valid_headers[path] = header
            continue
        message = f"{path} has the columns {list(header)}, not {schema.names}"
        if not skip_mismatched:
            raise ValueError(message)
        warnings.warn(f"Skipping a file: {message}", stacklevel=2)
    if not valid_headers:
        raise ValueError(f"No file has the columns {schema.names}")
    return valid_headers


def _file_path() -> Column:
    """Return each row's decoded source path. Spark reports a URI, so a plus sign must not be decoded as a space."""
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(uri).alias(FILE_PATH_COL)
