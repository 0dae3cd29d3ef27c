"""Exact deduplication with a two-pass Bloom filter.

Texts are duplicates if they are identical after ASCII lowercasing. The row with the largest ``doc_id`` is kept.

The first pass inserts each text's hash into a counting Bloom filter that is range-partitioned across the cluster.
Each task shuffles one packed array of hashes per range. Counters that reach two become the set bits of a standard
Bloom filter of duplicates, which has a bounded size and is broadcast. In the second pass, rows that miss the filter
are guaranteed unique and skip the shuffle; only the remaining candidates are shuffled and compared by SHA-256. False
positives, or a filter too small for the corpus, increase shuffle volume but never change the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of, cols
from tallyloom.llm.texts import lower_ascii, text_or_empty
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize

# Maximum size of the broadcast filter in 64-bit words: 32 MiB, enough for about 30 million duplicated texts.
FILTER_WORDS = 2**22

# Each counting filter block has four lanes (longs) of sixteen 4-bit counters. A hash increments one counter per lane.
_LANES = range(4)
_COUNTER_LIMIT = 15
_COUNTER_LSB_MASK = 0x1111111111111111
_ROWS_PER_BLOCK = 4
_BLOCKS_PER_RANGE = 2**14


def find_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Null and empty texts are treated as equal. Duplicate rows each count toward ``group_size`` and get the same
    result. Within a group, a non-null id takes precedence over a null id.
    """
    hashed = materialize(docs.select("doc_id", _text_sha256()))
    unique, candidates = split_duplicate_candidates(hashed, filter_words)

    # To avoid skew from large groups, pre-aggregate per salt and join the totals back on the salted key.
    salted = _add_salt(candidates)
    salted_keys = ["text_sha256", "salt"]
    hash_window = Window.partitionBy("text_sha256")
    partial_aggs = salted.groupBy(*salted_keys).agg(
        F.max("doc_id").alias("last_id"), F.count("*").alias("n_rows")
    )
    totals = [
        F.max("last_id").over(hash_window).alias("keep_id"),
        F.sum("n_rows").over(hash_window).alias("group_size"),
    ]
    resolved = salted.join(
        partial_aggs.select(*salted_keys, *totals), salted_keys
    ).drop("salt")

    combined = resolved.unionByName(
        unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)})
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return combined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, even if ``docs`` has duplicate rows or ids.

    ``docs`` is scanned three times, so pass a materialized DataFrame.
    """
    hashed = docs.select(
        "doc_id", _text_sha256(), F.struct(*cols(docs.columns)).alias("row")
    )
    unique, candidates = split_duplicate_candidates(hashed, filter_words)
    deduplicated = _add_salt(candidates)
    for keys in (["text_sha256", "salt"], ["text_sha256"]):
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("doc_id"))
        )
        deduplicated = deduplicated.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    hashed: DataFrame,
    filter_words: int = FILTER_WORDS,
    keys: Sequence[str] = ("text_sha256",),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` are guaranteed unique and those that may be duplicates."""
    if filter_words < 1 or filter_words.bit_count() != 1:
        raise ValueError(f"filter_words must be a power of two, not {filter_words}")
    n_blocks = 1 << (hashed.count() // _ROWS_PER_BLOCK).bit_length()
    key = F.xxhash64(*keys)
    n_words = min(n_blocks, filter_words)
    bloom_filter = F.broadcast(
        materialize(
            _build_duplicate_filter(
                _partition_by_range(hashed, key, n_blocks, n_words), n_blocks, n_words
            )
        )
    )
    bits = _interleave_lanes(_counter_increments(key))
    is_match = (_place(key, n_words) == F.col("word")) & (
        F.col("bits").bitwiseAND(bits) == bits
    )
    return hashed.join(bloom_filter, is_match, "left_anti"), hashed.join(
        bloom_filter, is_match, "left_semi"
    )


def _partition_by_range(
    hashed: DataFrame, key: Column, n_blocks: int, n_words: int
) -> DataFrame:
    """Repartition the ``key`` values by ``range``. Each task shuffles at most two copies of any key."""
    max_ranges = min(
        n_words, 1 << get_shuffle_partitions(hashed.sparkSession).bit_length()
    )
    range_id = _place(key, min(max(1, n_blocks // _BLOCKS_PER_RANGE), max_ranges))
    keyed = hashed.select(
        F.spark_partition_id().alias("task"), range_id.alias("range"), key.alias("key")
    )
    packed = keyed.groupBy("task", "range").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    capped_keys = F.filter("keys", lambda x, i: ~x.eqNullSafe(F.get("keys", i - 2)))
    return (
        packed.withColumn("keys", capped_keys)
        .repartition("range")
        .select("range", F.explode("keys").alias("key"))
    )


def _build_duplicate_filter(keys: DataFrame, n_blocks: int, n_words: int) -> DataFrame:
    """Return the duplicate filter's non-zero words as ``word`` and ``bits``. All blocks of a word are in one range."""
    key = F.col("key")
    duplicate_bits = _interleave_lanes(
        [
            _counters_at_least_two(F.try_sum(counter))
            for counter in _counter_increments(key)
        ]
    )
    # If a counter may have overflowed, treat every key in the block as a possible duplicate.
    bits = F.coalesce(F.when(F.count("*") <= _COUNTER_LIMIT, duplicate_bits), F.lit(-1))
    blocks = keys.groupBy("range", _place(key, n_blocks).alias("block")).agg(
        bits.alias("bits")
    )
    can_match = all_of(
        F.shiftright("bits", lane).bitwiseAND(_COUNTER_LSB_MASK) != 0 for lane in _LANES
    )
    word = F.col("block").bitwiseAND(n_words - 1).alias("word")
    return (
        blocks.filter(can_match)
        .groupBy("range", word)
        .agg(F.bit_or("bits").alias("bits"))
        .drop("range")
    )


def _place(key: Column, n_buckets: int) -> Column:
    """Return the block, word or range index of a key. ``n_buckets`` must be a power of two."""
    return F.shiftrightunsigned(key, 4 * len(_LANES)).bitwiseAND(n_buckets - 1)


def _counter_increments(key: Column) -> list[Column]:
    return [
        _unit_counter(F.shiftrightunsigned(key, 4 * lane).bitwiseAND(15))
        for lane in _LANES
    ]


def _unit_counter(slot: Column) -> Column:
    """Return a lane with counter ``slot`` set to one and all others zero."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (slot * 4).cast("int"))


def _counters_at_least_two(lane: Column) -> Column:
    """Return a lane with a one in each counter whose value is at least two."""
    return _bitwise_or_all(
        [F.shiftrightunsigned(lane, bit) for bit in (1, 2, 3)]
    ).bitwiseAND(_COUNTER_LSB_MASK)


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Interleave four lanes of 0/1 counters into a single word."""
    return _bitwise_or_all(
        [F.shiftleft(lane, position) for position, lane in enumerate(lanes)]
    )


def _bitwise_or_all(words: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)


def _text_sha256() -> Column:
    return F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")


def _add_salt(df: DataFrame) -> DataFrame:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions)))
