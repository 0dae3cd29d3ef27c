"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.functions.columns import (
    all_of,
    col,
    cols,
    columns_of_type,
    alias_columns,
    require_columns,
    total,
)
from tallyloom.sources.scratch import checkpoint, materialize

MAX_BROADCAST_BYTES = 64 * 1024**2
HOT_KEYS = 10_000
MAX_HOT_BYTES = 64 * 1024**2

_BYTES_PER_FIELD = 16


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on same-named keys, keeping the key columns of ``left``. With ``null_safe``, null keys match each other."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        col(key).eqNullSafe(col(a)) if null_safe else col(key) == col(a)
        for key, a in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), all_of(conditions), how).drop(
        *aliases.values()
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in a broadcast table, in bytes."""
    json_cols = [
        F.to_json(col(name))
        for name in columns_of_type(df, (ArrayType, MapType, StructType))
    ]
    varlen_cols = cols(columns_of_type(df, (StringType, BinaryType)))
    lengths = [
        F.coalesce(F.octet_length(value), F.lit(0)) for value in varlen_cols + json_cols
    ]
    return total([F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)), *lengths])


def measure_table_bytes(df: DataFrame) -> int:
    """Scan ``df`` and return the sum of ``estimate_row_bytes``."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def compute_lookup_sizes(table: DataFrame) -> dict[str, int]:
    """Return ``lookup`` arguments that broadcast as many hot keys as fit in ``MAX_HOT_BYTES``.

    This helps with wide rows, because only rows with less frequent keys are then shuffled.
    """
    n_bytes, n_entries = table.agg(
        F.zeroifnull(F.sum(estimate_row_bytes(table))), F.count("*")
    ).first()
    # Leave 10% headroom in case the hot keys' entries are larger than average.
    return {
        "table_bytes": n_bytes,
        "n_hot": max(HOT_KEYS, int(0.9 * MAX_HOT_BYTES * n_entries / max(n_bytes, 1))),
    }


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    table_bytes: int | None = None,
    n_hot: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per key. ``how`` must be 'inner' or a left join type.

    The table is broadcast only if it is small; its size is measured unless ``table_bytes`` is given. Otherwise,
    rows with the most frequent (hot) keys are broadcast-joined to just those keys' entries, and only the remaining
    rows are shuffled. No remaining key accounts for more than ``1 / HOT_KEYS`` of the rows. Unlike random salting,
    this keeps partitioning deterministic across task retries. The hot keys and their entries are also measured,
    and fewer are used if they exceed ``MAX_HOT_BYTES``. ``n_hot`` overrides ``HOT_KEYS``.

    Both inputs may be scanned more than once, so pass materialized or checkpointed tables.
    """
    if (
        measure_table_bytes(table) if table_bytes is None else table_bytes
    ) <= MAX_BROADCAST_BYTES:
        return join_on_keys(df, F.broadcast(table), keys, how, null_safe)

    key_counts = df.groupBy(*cols(keys)).agg(F.count("*").alias("_rows"))
    frequency_order = [F.desc("_rows"), *cols(keys)]
    n_hot = n_hot or HOT_KEYS
    top_keys = checkpoint(key_counts.orderBy(*frequency_order).limit(n_hot))
    while n_hot:
        hot_keys = top_keys.orderBy(*frequency_order).limit(n_hot).drop("_rows")
        hot_entries = join_on_keys(
            table, F.broadcast(hot_keys), keys, "left_semi", True
        )
        if all(
            measure_table_bytes(part) <= MAX_HOT_BYTES
            for part in (hot_keys, hot_entries)
        ):
            hot_df, cold_df = (
                join_on_keys(df, F.broadcast(hot_keys), keys, join_type, True)
                for join_type in ("semi", "anti")
            )
            hot_joined = join_on_keys(
                hot_df, F.broadcast(hot_entries), keys, how, null_safe
            )
            return hot_joined.unionByName(
                join_on_keys(cold_df, table.hint("merge"), keys, how, null_safe)
            )
        n_hot //= 10
    return join_on_keys(df, table.hint("merge"), keys, how, null_safe)


def selective_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], table_bytes: int
) -> DataFrame:
    """Run an inner ``lookup`` where few rows match. If the table is large, apply a Bloom filter before the shuffle."""
    if table_bytes > MAX_BROADCAST_BYTES:
        df = materialize(prefilter_with_bloom_filter(df, table, keys))
    return lookup(df, table, keys, "inner", table_bytes=table_bytes)


def prefilter_with_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``table``, plus some false positives, without shuffling ``df``.

    The Bloom filter always fits in a broadcast. Each key sets up to four bits of one 64-bit word, so false positives
    increase as more keys share a word. If the key types differ, so do their hashes, and ``df`` is returned unfiltered.
    """
    if df.select(*cols(keys)).dtypes != table.select(*cols(keys)).dtypes:
        return df
    key_hash = F.xxhash64(*cols(keys))
    n_words = max(1, MAX_BROADCAST_BYTES // (3 * _BYTES_PER_FIELD))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    word_idx = F.pmod(F.shiftright(key_hash, 24), F.lit(n_words))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom = table.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bloom),
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def lookup_columns(
    df: DataFrame, tables: Mapping[str, tuple[DataFrame, int]]
) -> DataFrame:
    """Replace each named column with its lookup value, or null if there is no match.

    ``tables`` maps each column name to a key-value table and its size in bytes.
    """
    shuffled = False
    # Join small tables first, so their keys are already replaced when a larger table triggers a shuffle.
    for name, (table, n_bytes) in sorted(tables.items(), key=lambda entry: entry[1][1]):
        keyed = (materialize(df) if shuffled else df).withColumn("_key", col(name))
        joined = lookup(
            keyed, table.toDF("_key", "_value"), ["_key"], table_bytes=n_bytes
        )
        df = joined.withColumn(name, F.col("_value")).drop("_key", "_value")
        shuffled = n_bytes > MAX_BROADCAST_BYTES
    return df


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to its rows, without moving the whole group into one task as a window would.

    Null keys form their own group. ``df`` is scanned twice.
    """
    summary = df.groupBy(*cols(by)).agg(*alias_columns(aggregates))
    if by:
        return lookup(df, checkpoint(summary), by, null_safe=True)
    values = summary.first()
    return df.withColumns(
        {f.name: F.lit(values[f.name]).cast(f.dataType) for f in summary.schema}
    )


def with_group_totals(
    summary: DataFrame, by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Apply ``with_group_aggregates`` to an already aggregated table, checkpointing it to avoid recomputation."""
    return with_group_aggregates(checkpoint(summary), by, totals)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their counts in ``n_rows``."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def join_many_to_one(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` after validating that the join keys are unique in ``table``, to prevent fan-out."""
    require_columns(df, keys, "The left table")
    require_columns(table, keys, "The right table")
    if examples := find_duplicate_keys(table, keys).take(3):
        raise ValueError(
            f"The merge is not many-to-one; keys repeat on the right, such as {examples}"
        )
    return lookup(df, table, keys, how, **compute_lookup_sizes(table))
