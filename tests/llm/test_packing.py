"""Test sequence packing: round trips, sequence limits and the bin-packing heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    build_conversation_examples,
    fill_sequences,
    pack_examples,
)
from tallyloom.llm.queries import (
    CONVERSATION_LIMITS,
    pack_documents,
    packed_conversations,
    packed_pieces,
)
from tallyloom.llm.tokenizer import TextEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import to_pandas, query, get_sample_dir

EXAMPLE_SCHEMA = "doc_id long, parts array<struct<text: string, loss: boolean>>"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


def group_contiguous_chunks(chunks, key_col: str, offset_col: str) -> list[list]:
    """Group chunks by key in offset order, asserting that each group is contiguous and starts at 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert (
            chunk[offset_col]
            == sum(previous.length for previous in groups[chunk[key_col]])
            and chunk.length > 0
        )
        groups[chunk[key_col]].append(chunk)
    return list(groups.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text(alphabet=[*"ab's1.   \n\t\x1c\x85\xa0\u2003\u3000éक中😀"])
    )
)
@example(["before <|endoftext|> after <|unused|> ", " ", " again"])
@example(["x" * 200_000 + " " * 200_000])
def test_encoder_matches_tokenizer_ids(encode, encoder, texts):
    actual = encoder.encode(pa.array(["not asked for", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in actual] == [encode(text) for text in texts]


def test_encoder_supports_other_tokenizer_types():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert [
        ids.tolist()
        for ids in TextEncoder(tokenizer_json).encode(pa.array(["Two  Words", None]))
    ] == [expected, []]


def test_sample_is_packed_losslessly_with_little_padding(
    spark, sample_documents, encode
):
    chunks = packed_pieces(spark, get_sample_dir("sf0.01")).collect()
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4")
        for row in sample_documents
    }
    token_counts = {
        group[0].doc_id: sum(chunk.length for chunk in group)
        for group in group_contiguous_chunks(chunks, "doc_id", "start")
    }
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length].tobytes()
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
    lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset")
    ]
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_data_respects_token_segment_and_loss_limits(
    table, encode, max_gap
):
    # Prompts and answers are synthetic.
    randrange = random.Random(0).randrange
    limits = SequenceLimits(tokens=120, segments=4, loss_tokens=50)
    rows = [
        (
            i,
            [
                (generate_text(i, randrange(41)), False),
                (generate_text(i + 300, randrange(31)), True),
            ],
        )
        for i in range(300)
    ]
    rows += [(300, None), (301, []), (302, [None, (None, True), ("unmarked", None)])]
    packed_df = pack_examples(
        table(rows, EXAMPLE_SCHEMA), limits, end_id=1, max_gap=max_gap, pool_pieces=16
    )
    chunks = packed_df.collect()

    sequences = group_contiguous_chunks(chunks, "sequence_id", "offset")
    for sequence in sequences:
        assert (
            len(sequence) <= 4
            and sum(c.length for c in sequence) <= 120
            and sum(c.loss_tokens for c in sequence) <= 50
        )
    examples = {
        group[0].doc_id: group
        for group in group_contiguous_chunks(chunks, "example_id", "start")
    }
    for doc_id, ((prompt, _), (answer, _)) in rows[:300]:
        doc_chunks, mask = examples[doc_id], bytes(len(encode(prompt))) + b"\1" * (
            len(encode(answer)) + 1
        )
        assert np.frombuffer(b"".join(c.ids for c in doc_chunks), "<u4").tolist() == [
            *encode(prompt),
            *encode(answer),
            1,
        ]
        assert b"".join(c.loss_mask for c in doc_chunks) == mask
        assert len(doc_chunks) == 1 or max_gap == 0 or len(mask) > 120 or sum(mask) > 50
    assert [
        sum(c.loss_tokens for c in examples[doc_id]) for doc_id in (300, 301, 302)
    ] == [0, 0, 0]

    assembled = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, limits, pad_id=7).collect()
    }
    for sequence in sequences:
        row, n_tokens = assembled[sequence[0].sequence_id], sum(
            c.length for c in sequence
        )
        padding = 0 if n_tokens.bit_count() == 1 else 120 - n_tokens
        assert row.segment_lengths == [c.length for c in sequence]
        assert row.ids == b"".join(c.ids for c in sequence) + b"\7\0\0\0" * padding
        assert row.loss_mask == b"".join(c.loss_mask for c in sequence) + bytes(padding)


def test_heuristic_pairs_loss_heavy_with_loss_light_examples():
    loss_counts = [1] * 6 + [9] * 6
    chunks = [
        Piece(i, i, np.zeros(10), np.arange(10) < loss_count, 0, 10)
        for i, loss_count in enumerate(loss_counts)
    ]
    sequences = fill_sequences(
        chunks, SequenceLimits(tokens=20, segments=8, loss_tokens=10)
    )
    assert [
        [loss_counts[chunk.doc_id] for chunk in sequence] for sequence in sequences
    ] == [[9, 1]] * 6


def test_edge_case_rows(odd_docs, encode):
    chunks = pack_documents(odd_docs).collect()
    assert all(
        sum(chunk.length for chunk in sequence) <= 2048
        for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset")
    )
    actual = Counter(
        (group[0].doc_id, b"".join(c.ids for c in group))
        for group in group_contiguous_chunks(chunks, "example_id", "start")
    )
    assert actual == Counter(
        (row[0], np.array([*encode(row[1]), 1], "<u4").tobytes())
        for row in EDGE_CASE_DOCUMENTS
    )


def test_empty_table(no_docs):
    assert pack_documents(no_docs).count() == 0


def test_sequences_match_reference_packer():
    rng = np.random.default_rng(0)
    capacity = (128, 8, 64)
    masks = [rng.random(rng.integers(1, 60)) < rng.random() for _ in range(300)]
    pending = {i: (len(mask), 1, int(mask.sum())) for i, mask in enumerate(masks)}
    expected = []
    while pending:
        remaining, sequence = capacity, []
        while candidates := [
            i
            for i, demand in pending.items()
            if all(d <= r for d, r in zip(demand, remaining))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    d / c * r / c for d, r, c in zip(pending[i], remaining, capacity)
                ),
            )
            remaining, sequence = [
                r - d for r, d in zip(remaining, pending.pop(best))
            ], [*sequence, best]
        expected.append(sequence)
    chunks = [
        Piece(i, i, np.zeros(len(mask)), mask, 0, len(mask))
        for i, mask in enumerate(masks)
    ]
    assert [
        [chunk.doc_id for chunk in group]
        for group in fill_sequences(chunks, SequenceLimits(*capacity))
    ] == expected


def test_conversation_loss_covers_assistant_turns_and_is_the_limiting_constraint(
    spark, encode
):
    chunks = to_pandas(packed_conversations(spark, get_sample_dir("sf0.01")))
    expected = {}
    turns = to_pandas(
        query(get_sample_dir("sf0.01"), "FROM conversations ORDER BY turn")
    )
    for conv_id, conv_turns in turns.groupby("conv_id"):
        loss_mask = [
            role == "assistant"
            for role, text in zip(conv_turns["role"], conv_turns["text"])
            for _ in encode(text)
        ]
        loss_mask.append(conv_turns["role"].iloc[-1] == "assistant")
        expected[conv_id] = {"length": len(loss_mask), "loss_tokens": sum(loss_mask)}
    assert (
        chunks.groupby("conv_id")[["length", "loss_tokens"]].sum().to_dict("index")
        == expected
    )
    usage = chunks.groupby("sequence_id")[["length", "loss_tokens"]].sum()
    usage /= [CONVERSATION_LIMITS.tokens, CONVERSATION_LIMITS.loss_tokens]
    assert (
        usage.max(axis=None) <= 1
        and (usage["loss_tokens"] > usage["length"]).mean() > 0.5
    )


def test_edge_case_turns_and_long_conversations(table):
    # Synthetic turns.
    turns = [
        (1, 1, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    turns += [
        (None, 0, "assistant", "c"),
        *[(2, i, "user", f"{i:018}") for i in range(5)],
    ]
    turns_df = table(turns, "conv_id long, turn long, role string, text string")
    examples_df = build_conversation_examples(turns_df, example_bytes=100)
    actual = {(row.doc_id, *map(tuple, row.parts)) for row in examples_df.collect()}
    expected_splits = {
        (2, *((f"{i:018}", False) for i in turn_ids))
        for turn_ids in ((0, 1), (2, 3), (4,))
    }
    assert actual == {
        (1, ("", False), ("a", False), ("b", True)),
        (None, ("c", True)),
        *expected_splits,
    }
