"""Partitioning for compute-intensive workloads, where Spark's byte-based task sizing would leave cores idle."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols
from tallyloom.operators.joins import lookup, measure_table_bytes
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import checkpoint

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 2_000_000
# Default rows per partition for a training set. Like a seed, it determines which rows a bootstrap samples.
TRAINING_ROWS = 200_000
# Bytes a task buffers before emitting one compressed block per target partition.
PACKING_BYTES = 64 * 1024**2
# Approximate maximum cells per partition when co-locating whole groups. A group counts as small if it fills at most
# SMALL_GROUP_FRACTION of a partition.
GATHERED_CELLS = 500_000
SMALL_GROUP_FRACTION = 0.25


def spread(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, defaulting to the session's shuffle partition count regardless of table size."""
    return df.repartition(
        n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *cols(keys),
    )


def split_by_group_size(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into small groups, partitioned and sorted by group, and large groups, which are not repartitioned.

    Aggregating the small groups by any superset of ``by`` needs no further shuffle. Null keys form their own group.
    ``df`` is scanned once for the group sizes and once for each non-empty output.
    """
    sizes = checkpoint(df.groupBy(*cols(by)).agg(F.count("*").alias("_rows")))
    n_rows = sizes.agg(F.sum("_rows")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(n_rows * len(df.columns) / GATHERED_CELLS),
    )
    large_keys = sizes.filter(
        F.col("_rows") > SMALL_GROUP_FRACTION * n_rows / n_partitions
    ).drop("_rows")
    n_bytes = measure_table_bytes(large_keys)
    small, large = (
        lookup(df, large_keys, by, how, null_safe=True, table_bytes=n_bytes)
        for how in ("anti", "semi")
    )
    return spread(small, by, n_partitions).sortWithinPartitions(*cols(by)), large


def repartition_compressed(
    df: DataFrame, n_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Assign rows to the same partitions as ``repartition``, but shuffle them as compressed columnar blocks.

    This greatly reduces shuffle size for wide rows with repetitive text. Spark is unaware of the output partitioning.
    """
    assigned = df.withColumn(
        "_partition", F.pmod(F.hash(*cols(keys)), F.lit(n_partitions))
    )
    blocks = assigned.mapInArrow(
        _compress_batches, "partition int, data binary, n_bytes bigint"
    )
    return blocks.repartitionById(n_partitions, "partition").mapInArrow(
        _decompress_batches, df.schema
    )


def repartition_if_underparallelized(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Repartition a materialized table only if it has so few row groups that most cores would be idle."""
    if df.rdd.getNumPartitions() > 2 * df.sparkSession.sparkContext.defaultParallelism:
        return df
    sizes = [
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    target_partitions = _choose_num_partitions(df, sum(sizes))
    return (
        df.repartition(target_partitions, *cols(ids))
        if sizes and target_partitions > 2 * len(sizes)
        else df
    )


def repartition_by_id(
    df: DataFrame, ids: Sequence[str], n_rows: int, partition_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Partition and sort rows deterministically by ``ids``, independent of the storage layout and the cluster."""
    return df.repartition(
        max(1, math.ceil(n_rows / partition_rows)), *cols(ids)
    ).sortWithinPartitions(*cols(ids))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        partition_ids = table["_partition"].to_numpy()
        indices_by_partition = np.split(
            np.argsort(partition_ids, kind="stable"),
            np.cumsum(np.bincount(partition_ids)),
        )
        string_cols = [
            field.name
            for field in table.schema
            if field.type in (pa.string(), pa.large_string())
        ]
        for row_indices in filter(len, indices_by_partition):
            block = table.drop_columns("_partition").take(row_indices)
            sink = pa.BufferOutputStream()
            pq.write_table(
                block,
                sink,
                compression="zstd",
                use_dictionary=string_cols,
                write_statistics=False,
            )
            # With many partitions, much of each block is headers and footer, which Parquet leaves uncompressed.
            n_bytes = sink.tell()
            data = pa.compress(sink.getvalue(), "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "partition": partition_ids[row_indices[:1]],
                    "data": [data],
                    "n_bytes": [n_bytes],
                }
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= PACKING_BYTES:
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield table
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, n_bytes in zip(batch["data"], batch["n_bytes"].to_pylist()):
            reader = pa.BufferReader(pa.decompress(data.as_buffer(), n_bytes, "zstd"))
            yield from pq.ParquetFile(reader).iter_batches(10_000, use_threads=False)


def _choose_num_partitions(df: DataFrame, n_rows: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, n_rows // MIN_PARTITION_ROWS),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )
