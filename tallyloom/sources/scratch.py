"""Persist intermediate results so that they survive executor failures.

Results are stored under ``spark.checkpoint.dir``, which must be accessible from every node in the cluster.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import filesystem

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    It must be configured except in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            scratch_dir = filesystem.make_temp_dir(spark, tempfile.gettempdir())
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory for results that should be retained."""
    return f"{get_scratch_dir(spark)}/tallyloom/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return (
        filesystem.make_temp_dir(spark, f"{get_scratch_dir(spark)}/tallyloom")
        + "/contents"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and preserving its partitioning. Best for aggregates."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, so that later scans benefit from column pruning."""
    path = new_temp_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of a ``with`` block and unpersist it on exit.

    Data is cached on the executors in columnar format. Lineage is preserved, so lost partitions are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
