"""Read the column names of many input files without scanning their data.

Executors open the files directly and read only the CSV header line or Parquet footer. Files they can't open, such as
those in a store whose credentials are configured only in Spark, fall back to Spark's slower readers. The collected
result has one entry per file, so it scales with the file listing that Spark already keeps in memory.
"""

import csv
import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.session import run_concurrently
from tallyloom.sources import filesystem
from tallyloom.sources.formats import Options
from tallyloom.sources.local import local_table

Headers = dict[str, tuple[str, ...]]

# Extensions of the text files that Arrow and Spark decode identically.
_TEXT_EXTENSIONS = (".csv", ".gz", ".bz2")
_HEADER_RESULT_SCHEMA = pa.schema({"path": pa.string(), "found": pa.list_(pa.string())})


def read_csv_headers(spark: SparkSession, pattern: str, options: Options) -> Headers:
    """Return the header fields of each CSV file matching ``pattern``, skipping empty files."""
    paths = [unquote(uri) for uri in spark.read.text(pattern).inputFiles()]
    first_lines = _read_file_headers(
        spark,
        [path for path in paths if path.endswith(_TEXT_EXTENSIONS)],
        _read_first_line,
    )
    if fallback_paths := [path for path in paths if path not in first_lines]:
        first_lines |= _scan_first_lines(spark, fallback_paths)
    dialect = {
        "delimiter": options.get("sep", ","),
        "quotechar": options.get("quote", '"'),
    }
    return {
        path: tuple(next(csv.reader(lines, **dialect)))
        for path, lines in first_lines.items()
        if lines
    }


def read_parquet_headers(spark: SparkSession, pattern: str) -> Headers:
    """Return the column names of each Parquet file or directory matching ``pattern``."""
    paths = filesystem.glob(spark, pattern)
    columns_by_path = _read_file_headers(spark, paths, _read_footer_columns)
    fallback_paths = [path for path in paths if path not in columns_by_path]
    dfs = run_concurrently(
        spark,
        [
            partial(spark.read.parquet, filesystem.escape_glob(path))
            for path in fallback_paths
        ],
    )
    columns_by_path |= {path: df.columns for path, df in zip(fallback_paths, dfs)}
    return {path: tuple(names) for path, names in columns_by_path.items()}


def _read_file_headers(
    spark: SparkSession,
    paths: Sequence[str],
    read_header: Callable[[FileSystem, str], list[str]],
) -> dict[str, list[str]]:
    """Apply ``read_header`` to each file on the executors and return the results by path.

    All paths must be on the same file system. Each task stops at the first file it can't open.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, rows = None, []
        for path in [path for batch in batches for path in batch["path"].to_pylist()]:
            uri = quote(path, safe=":/@").replace("s3a://", "s3://", 1)
            try:
                if store is None:
                    store, root = FileSystem.from_uri(
                        urlsplit(uri)._replace(path="/").geturl()
                    )
                rows.append(
                    {
                        "path": path,
                        "found": read_header(
                            store, root.rstrip("/") + unquote(urlsplit(uri).path)
                        ),
                    }
                )
            except (OSError, pa.ArrowException):
                break
        yield pa.RecordBatch.from_pylist(rows, _HEADER_RESULT_SCHEMA)

    paths_df = local_table(spark, zip(paths), "path string")
    return dict(
        paths_df.mapInArrow(
            read_partition, "path string, found array<string>"
        ).collect()
    )


def _read_first_line(store: FileSystem, path: str) -> list[str]:
    with io.TextIOWrapper(
        store.open_input_stream(path), "utf-8-sig", errors="replace"
    ) as stream:
        line = stream.readline()
    return [line.removesuffix("\n")] if line else []


def _read_footer_columns(store: FileSystem, path: str) -> list[str]:
    return pq.read_schema(path, filesystem=store).names


def _scan_first_lines(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Return each file's first line using Spark's text reader, which scans the file's entire first block."""
    first_lines_df = (
        spark.read.text([filesystem.escape_glob(path) for path in paths])
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position"))
    )
    return {unquote(uri): [line] for uri, line in first_lines_df.collect()}
