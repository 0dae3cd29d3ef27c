"""Pack examples into training sequences using vector bin packing.

A sequence has limits on tokens, segments and loss tokens, so each piece of an example has a three-dimensional
demand vector. The dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011) fills the open sequence by
picking, among the pieces that fit, the one whose demand has the largest dot product with the remaining capacity,
both normalized by the limits. This favours large pieces and those that use the resource with the most capacity left.

Each task tokenizes its own examples and packs them from a bounded pool of pending pieces, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.texts import text_or_empty
from tallyloom.llm.tokenizer import TextEncoder, read_tokenizer
from tallyloom.operators.ordering import with_running_totals

POOL_PIECES = 1024
EXAMPLE_BYTES = 1024**2

_BYTES_PER_TURN = 32
_OUTPUT_BATCH_SIZE = 256
_NUMERIC_COLUMNS = [
    "doc_id",
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_PIECES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("loss_mask", pa.binary()),
    ]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


class Piece(NamedTuple):
    """The token slice ``[start, stop)`` of an example."""

    doc_id: int | None
    example_id: int
    ids: np.ndarray
    bears_loss: np.ndarray
    start: int
    stop: int

    def demand(self) -> tuple[int, int, int]:
        return (
            self.stop - self.start,
            1,
            np.count_nonzero(self.bears_loss[self.start : self.stop]),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and the remainder. Either may be empty."""
        split_index = min(self.stop, self.start + max_tokens)
        if (
            np.count_nonzero(loss_mask := self.bears_loss[self.start : split_index])
            > max_loss_tokens
        ):
            split_index = self.start + int(np.flatnonzero(loss_mask)[max_loss_tokens])
        return self._replace(stop=split_index), self._replace(start=split_index)


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to an example with loss enabled on every token."""
    return docs.select(
        "doc_id", F.array(F.struct("text", F.lit(True).alias("loss"))).alias("parts")
    )


def build_conversation_examples(
    turns: DataFrame, loss_role: str = "assistant", example_bytes: int = EXAMPLE_BYTES
) -> DataFrame:
    """Group turns into examples by ``conv_id``, ordered by ``turn``, with loss enabled where ``role`` is ``loss_role``.

    A new example starts every ``example_bytes``, so a long conversation is never collected into a single row. Null
    turns sort first, ties on ``turn`` are broken deterministically, duplicate rows are dropped, and a null
    ``conv_id`` is treated as a regular key.
    """
    part = F.struct(
        text_or_empty().alias("text"), F.col("role").eqNullSafe(loss_role).alias("loss")
    )
    sort_key = F.struct("turn", F.xxhash64("role", "text").alias("tie"))
    turn_bytes = F.octet_length("part.text") + _BYTES_PER_TURN
    deduped = turns.select(
        F.col("conv_id").alias("doc_id"), sort_key.alias("place"), part.alias("part")
    ).distinct()
    with_offsets = with_running_totals(
        deduped.withColumn("bytes", turn_bytes), ["doc_id"], F.col("place"), ["bytes"]
    )
    grouped = with_offsets.groupBy(
        "doc_id", F.floor(F.col("bytes_before") / example_bytes)
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
    return grouped.agg(sorted_parts.alias("parts")).select("doc_id", "parts")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    end_id: int,
    max_gap: int | None = None,
    tokenizer_path: str | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack examples. Returns one row per piece; every token belongs to exactly one piece.

    ``examples`` has ``doc_id`` and ``parts``, an array of structs of ``text`` and ``loss``, such as the turns of a
    conversation with loss enabled on the responses. An example is encoded as the token ids of its parts followed by
    ``end_id``, which inherits the last part's loss flag. It is split only if it exceeds the sequence limits or, when
    ``max_gap`` is set, to fill a sequence that would otherwise have more than ``max_gap`` unused tokens.

    Each output row has ``doc_id``, ``example_id``, the piece's ``start``, ``length`` and ``loss_tokens``, the
    example's ``doc_tokens``, the ``sequence_id`` and the ``offset`` within that sequence, ``ids`` as little-endian
    32-bit integers and ``loss_mask`` as one byte per token. Sequence ids are unique but not consecutive.

    Null parts and texts are treated as empty, and a null ``loss`` as false. Each input row is a separate example,
    even if its ``doc_id`` is null or duplicated. Ties between pieces go to the first one in the pool.
    """
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_to_limits(
            _tokenize_examples(batches, TextEncoder(tokenizer_broadcast.value), end_id),
            limits,
        )
        rows = _rows(fill_sequences(pieces, limits, max_gap, pool_pieces))
        while batch_rows := list(islice(rows, _OUTPUT_BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), _PIECES_SCHEMA)

    # This coalesce merges no partitions. It stops Spark from assigning ids to a local relation before partitioning it.
    partitioned = examples.select("doc_id", "parts").coalesce(2**30)
    with_ids = partitioned.withColumn("example_id", F.monotonically_increasing_id())
    return with_ids.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Build one training row per sequence with ``sequence_id``, ``segment_lengths``, ``ids`` and ``loss_mask``.

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").cast("int").alias("used")
    )
    length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(limits.tokens)
    padded_columns = [
        F.rpad(
            F.aggregate(f"pieces.{name}", F.lit(b""), lambda acc, x: F.concat(acc, x)),
            length * len(pad),
            F.lit(pad),
        )
        for name, pad in (("ids", pad_id.to_bytes(4, "little")), ("loss_mask", b"\0"))
    ]
    return sequences.select("sequence_id", "pieces.length", *padded_columns).toDF(
        "sequence_id", "segment_lengths", "ids", "loss_mask"
    )


def fill_sequences(
    pieces: Iterable[Piece],
    limits: SequenceLimits,
    max_gap: int | None = None,
    pool_pieces: int = POOL_PIECES,
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences with the dot-product heuristic. Each piece must fit in an empty sequence."""
    piece_iter = iter(pieces)
    capacity = np.array(astuple(limits))
    pool: dict[int, Piece] = {}
    # Empty pool slots get a sentinel demand above capacity, so they are never selected.
    demands = np.tile(capacity[:, None] + 1.0, pool_pieces)
    free_slots = list(reversed(range(pool_pieces)))
    while True:
        for piece in islice(piece_iter, len(free_slots)):
            pool[slot := free_slots.pop()] = piece
            demands[:, slot] = piece.demand()
        if not pool:
            return
        sequence, remaining = [], capacity.astype(float)
        while (
            remaining[0] and (fits := (demands <= remaining[:, None]).all(axis=0)).any()
        ):
            slot = int(np.argmax(fits * (remaining / capacity**2 @ demands)))
            sequence.append(pool.pop(slot))
            remaining -= demands[:, slot]
            demands[:, slot] = capacity + 1
            free_slots.append(slot)
        if max_gap is not None and remaining[0] > max_gap and remaining.all() and pool:
            slot = next(iter(pool))
            filler, pool[slot] = pool[slot].cut(int(remaining[0]), int(remaining[2]))
            demands[:, slot] = pool[slot].demand()
            sequence.append(filler)
        yield sequence


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        texts, loss_flags = (
            pc.struct_field(batch["parts"].flatten(), name) for name in ("text", "loss")
        )
        parts = zip(encoder.encode(texts), loss_flags.fill_null(False).tolist())
        n_parts = batch["parts"].value_lengths().fill_null(0)
        for doc_id, example_id, n in zip(
            batch["doc_id"].tolist(), batch["example_id"].tolist(), n_parts.tolist()
        ):
            example_parts = list(islice(parts, n))
            ids, flags = zip(
                *example_parts,
                (np.array([end_id], np.uint32), n > 0 and example_parts[-1][1]),
            )
            loss_mask = np.array(flags).repeat([len(part_ids) for part_ids in ids])
            yield Piece(
                doc_id,
                example_id,
                np.concatenate(ids, dtype="<u4"),
                loss_mask,
                0,
                len(loss_mask),
            )


def _split_to_limits(
    examples: Iterator[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while remainder.start < remainder.stop:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def _rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
    for sequence_index, sequence in enumerate(sequences):
        # Like example ids, sequence ids store the partition id above the lower 33 bits.
        sequence_id = (sequence[0].example_id >> 33 << 33) + sequence_index
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            numeric_fields = (
                piece.start,
                length,
                loss_tokens,
                len(piece.ids),
                sequence_id,
                offset,
            )
            binary_fields = (
                values[piece.start : piece.stop].tobytes()
                for values in (piece.ids, piece.bears_loss)
            )
            yield piece.doc_id, piece.example_id, *numeric_fields, *binary_fields
            offset += length
