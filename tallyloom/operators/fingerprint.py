"""A content hash of a table that ignores row order and file layout."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tallyloom.functions.columns import col
from tallyloom.operators.reshape import union_with_source_label
from tallyloom.sources.local import local_table

# Each seed gives every row an independent 64-bit hash.
HASH_SEEDS = (1, 2, 3)


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and a 64-digit hexadecimal ``fingerprint``.

    Tables with the same schema and the same multiset of rows have equal fingerprints. Row hashes are
    summed exactly, so duplicate rows don't cancel out, and only three sums per task are shuffled.
    """
    hash_inputs = [
        expr for field in df.schema for expr in _null_safe_hash_inputs(field)
    ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in HASH_SEEDS
    ]
    schema_string = ",".join(
        f"{field.name}:{field.dataType.simpleString()}" for field in df.schema
    )
    digest = F.sha2(
        F.concat_ws("|", F.lit(schema_string), F.count("*"), *hash_sums), 256
    )
    return df.agg(F.count("*").alias("n_rows"), digest.alias("fingerprint"))


def compare_versions(versions: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Return the ``fingerprint`` of each ``variant`` of a table and whether it matches the ``baseline`` variant."""
    fingerprints = union_with_source_label(
        {name: fingerprint(df) for name, df in versions.items()}, "variant"
    ).collect()
    expected = next(row.fingerprint for row in fingerprints if row.variant == baseline)
    schema = f"variant string, n_rows bigint, fingerprint string, `same_as_{baseline}` boolean"
    return local_table(
        versions[baseline].sparkSession,
        [(*row, row.fingerprint == expected) for row in fingerprints],
        schema,
    )


def _null_safe_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Pair the value with a null flag. Spark's hash skips nulls, so their position would otherwise be lost."""
    value = col(field.name)
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return value.isNull(), F.to_json(value) if is_nested else value
