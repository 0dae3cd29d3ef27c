"""List directories and read or write small JSON files on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def configure(spark: SparkSession, settings: dict[str, str]) -> None:
    """Add file system settings, such as credentials, to the session's Hadoop configuration."""
    for name, value in settings.items():
        spark._jsc.hadoopConfiguration().set(name, value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob pattern. ``*`` does not match ``/``."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern without transferring them from the JVM to Python."""
    fs, hadoop_path = _locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document on a single line, creating parent directories as needed.

    Writes to a temporary file in the same directory and renames it, so a crash leaves the previous version intact.
    """
    directory, filename = posixpath.split(path)
    fs, temp_path = _locate(
        spark, posixpath.join(directory, f".{filename}.{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document).encode()))
    finally:
        stream.close()
    _move(spark, temp_path, path)


def _move(spark: SparkSession, draft: Any, path: str) -> None:
    fs, target_path = _locate(spark, path)
    try:
        if fs.rename(draft, target_path):
            return
    except Py4JJavaError:
        if not fs.exists(target_path):
            raise
    # Unlike the local file system, HDFS and object stores need an explicit OVERWRITE to replace an existing file.
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(draft, target_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document. Raise ``FileNotFoundError`` if it doesn't exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(
            f"Nothing is stored at {path}; run the job that writes it first"
        )
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent``. The new directory is deleted when the application exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
