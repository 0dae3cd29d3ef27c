"""Tests for reading column names from source files. All files, including the corrupt ones, are synthetic."""

import gzip
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources import filesystem
from tallyloom.sources.headers import Headers, read_csv_headers, read_parquet_headers


def key_by_file_name(headers: Headers) -> Headers:
    return {Path(path).name: columns for path, columns in headers.items()}


def test_csv_header_reader_reads_only_first_line(spark, tmp_path):
    # The archive is truncated, so a reader that scanned the data rows would fail.
    compressed = gzip.compress(b"a,b\n" + random.Random(0).randbytes(4 * 1024**2))
    (tmp_path / "broken.csv.gz").write_bytes(compressed[:-1000])
    assert key_by_file_name(read_csv_headers(spark, f"{tmp_path}/*", {})) == {
        "broken.csv.gz": ("a", "b")
    }


def test_csv_header_reader_handles_bom_line_endings_and_special_file_names(
    spark, tmp_path
):
    files = {
        "marked.csv": "\ufeffa;ü\r\n1;2",
        "50% [a+b] #1?.csv": 'a;"ü"\r1;2',
        "bare.csv": "a;ü",
    }
    for name, text in {**files, "empty.csv": "", "_hidden.csv": "x"}.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.deflate").write_bytes(zlib.compress("a;ü\n1;2".encode()))
    headers = key_by_file_name(read_csv_headers(spark, f"{tmp_path}/*", {"sep": ";"}))
    assert headers == dict.fromkeys([*files, "packed.csv.deflate"], ("a", "ü"))


def test_reads_parquet_headers_from_files_and_directories(spark, tmp_path):
    pq.write_table(pa.table({"a": [1], "b": [{"c": 2}]}), tmp_path / "file.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/folder.parquet")
    assert key_by_file_name(read_parquet_headers(spark, f"{tmp_path}/*")) == {
        "file.parquet": ("a", "b"),
        "folder.parquet": ("id",),
    }


def test_reads_headers_from_hadoop_only_filesystem(spark, tmp_path):
    filesystem.configure(
        spark, {"fs.viewfs.mounttable.headers.link./in": tmp_path.as_uri()}
    )
    (tmp_path / "t.csv").write_text("a,b\n1,2")
    pq.write_table(pa.table({"c": [1]}), tmp_path / "t.parquet")
    assert key_by_file_name(
        read_csv_headers(spark, "viewfs://headers/in/*.csv", {})
    ) == {"t.csv": ("a", "b")}
    assert key_by_file_name(
        read_parquet_headers(spark, "viewfs://headers/in/*.parquet")
    ) == {"t.parquet": ("c",)}
