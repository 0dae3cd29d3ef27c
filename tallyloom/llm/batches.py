"""Array helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1024**2
CHUNK_ROWS = 512


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[pa.Array]:
    """Non-null texts in order, a few at a time, so that working memory doesn't follow the batch's size."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(ends, ends[start] + max_bytes, "right")),
            start + max_rows,
        )
        yield texts[start:stop]
        start = stop


def iter_byte_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in small slices, with null as the empty text."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    return (
        some.to_pylist() for some in iter_text_chunks(encoded, CHUNK_BYTES, CHUNK_ROWS)
    )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    # The multipliers of the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys starts, followed by the number of rows."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(starts)
