"""Register files as external tables, and read and write bucketed tables for shuffle-free joins."""

import hashlib
import threading
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.functions.columns import cols, quote
from tallyloom.operators.partitioning import repartition_compressed
from tallyloom.sources import filesystem
from tallyloom.sources.formats import Options, check_safe_to_overwrite

BUCKETED_NAMESPACE = "bucketed"

_BUCKET_SPEC_FILE = "_buckets.json"
# Concurrent tasks may register the same table.
_registration_lock = threading.Lock()


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``keys`` into ``n_buckets`` files, each sorted by the same keys."""

    keys: Sequence[str]
    n_buckets: int

    def clause(self) -> str:
        """Return the bucketing clause for a ``CREATE TABLE`` statement."""
        keys = ", ".join(map(quote, self.keys))
        return f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None,
    warehouse: str,
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Register the Parquet data at ``path`` as the external table ``namespace.table`` and read it by name.

    A missing namespace is created under ``warehouse``. An existing external table is replaced without deleting its
    files. If its definition is unchanged, it is only refreshed, so that concurrent readers never see it dropped.
    """
    location = filesystem.qualify_path(spark, path)
    identifier = ".".join(map(quote, name.split(".")))
    columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
    bucket_ddl = bucket_spec.clause() if bucket_spec else ""
    description = f"{location} {columns_ddl} {bucket_ddl}"
    with _registration_lock:
        _create_namespace(spark, name, warehouse)
        if spark.catalog.tableExists(name):
            existing_table = spark.catalog.getTable(name)
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and owns its data, so it is not replaced"
                )
            if schema and existing_table.description == description:
                spark.catalog.refreshTable(name)
                return spark.table(name)
            spark.sql(f"DROP TABLE {identifier}")
        location_ddl = f"LOCATION {_sql_string_literal(location)} COMMENT {_sql_string_literal(description)}"
        spark.sql(
            f"CREATE TABLE {identifier} {columns_ddl} USING parquet {bucket_ddl} {location_ddl}"
        )
        return spark.table(name)


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_spec: BucketSpec,
    warehouse: str,
    options: Options | None = None,
    packed_shuffle: bool = False,
) -> None:
    """Write ``df`` as one sorted Parquet file per bucket, overwriting any existing table.

    This shuffles the rows once. Tables with the same bucket spec can then be joined on their keys without a shuffle.
    ``packed_shuffle`` shuffles compressed columnar batches, which helps for wide rows that aren't already bucketed.
    """
    spark, (keys, n_buckets) = df.sparkSession, bucket_spec
    name = _bucketed_table_name(spark, path)
    check_safe_to_overwrite(spark, path)
    with _registration_lock:
        _create_namespace(spark, name, warehouse)
    partitioned_df = (
        repartition_compressed(df, n_buckets, keys)
        if packed_shuffle
        else df.repartition(n_buckets, *cols(keys))
    )
    writer = partitioned_df.write.bucketBy(n_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        name,
        "parquet",
        "overwrite",
        path=filesystem.qualify_path(spark, path),
        **(options or {}),
    )
    filesystem.write_json(
        spark,
        f"{path}/{_BUCKET_SPEC_FILE}",
        {"buckets": bucket_spec, "schema": df.schema.jsonValue()},
    )


def read_bucketed(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Read a table written by ``write_bucketed`` in this or an earlier session.

    The bucket spec is read from the table's own directory, because a wrong bucket count would make joins lose rows.
    """
    metadata = filesystem.read_json(spark, f"{path}/{_BUCKET_SPEC_FILE}")
    schema = StructType.fromJson(metadata["schema"])
    bucket_spec = BucketSpec(*metadata["buckets"])
    return register_table(
        spark, _bucketed_table_name(spark, path), path, schema, warehouse, bucket_spec
    )


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec:
    """Return the bucket spec of a table written by ``write_bucketed``."""
    return BucketSpec(
        *filesystem.read_json(spark, f"{path}/{_BUCKET_SPEC_FILE}")["buckets"]
    )


def _bucketed_table_name(spark: SparkSession, path: str) -> str:
    """Derive a table name from a hash of the path to avoid collisions between projects that share a session."""
    return f"{BUCKETED_NAMESPACE}.at_{hashlib.sha256(filesystem.qualify_path(spark, path).encode()).hexdigest()[:24]}"


def _create_namespace(spark: SparkSession, table_name: str, warehouse: str) -> None:
    namespace, _ = table_name.split(".")
    location = filesystem.qualify_path(spark, f"{warehouse}/{namespace}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION {_sql_string_literal(location)}"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", r"\\").replace("'", r"\'") + "'"
