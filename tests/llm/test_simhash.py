"""Test SimHash near-deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyloom.llm.queries import simhash_components
from tallyloom.llm.simhash import (
    choose_num_blocks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    lower_ascii,
    generate_text,
    reference_connected_components,
    words,
)
from tests.support import get_sample_dir


def fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def test_sample_matches_brute_force(spark, sample_documents):
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in sample_documents}
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    )
    assert row_multiset(simhash_components(spark, get_sample_dir("sf0.01"))) == expected


@pytest.mark.parametrize("n_blocks, slice_rows", [(5, 4096), (5, 10), (7, 10)])
def test_blocking_and_slicing_preserve_connected_components(
    table, n_blocks, slice_rows
):
    rng, values = random.Random(1), []
    for _ in range(600):
        base_hash = (
            rng.choice(values[-40:])
            if values and rng.random() < 0.9
            else rng.getrandbits(64)
        )
        values.append(
            base_hash
            ^ sum(2**bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5])))
        )
    fingerprints = dict(enumerate(set(values)))
    nodes_df = table(
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )
    assert reference_connected_components(
        fingerprints,
        row_multiset(find_near_duplicate_edges(nodes_df, 4, slice_rows, n_blocks)),
    ) == reference_components(fingerprints)


def test_block_count_grows_with_corpus_size():
    assert [
        choose_num_blocks(n, max_distance=4) for n in (0, 10**5, 10**8, 10**10, 10**11)
    ] == [5, 5, 6, 7, 8]


def test_keeps_one_document_per_near_duplicate_cluster(table):
    original = generate_text(1, 3000)
    near_duplicates = [
        (doc_id, f"{original} edit{doc_id}", "en", "web") for doc_id in range(10, 60)
    ]
    unique_rows = [
        (doc_id, generate_text(doc_id, 300), "en", "web") for doc_id in range(60, 160)
    ]
    assert set(
        row_multiset(
            drop_near_duplicates(table(near_duplicates + unique_rows, DOCUMENT_SCHEMA))
        )
    ) == {near_duplicates[0], *unique_rows}


def test_edge_case_rows(odd_docs):
    duplicate_of = {2: 1, 3: 1, 6: 5}
    expected = [
        (doc_id, to_signed_int64(fingerprint(text)), duplicate_of.get(doc_id, doc_id))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert row_multiset(find_near_duplicates(odd_docs)) == Counter(expected)
    assert row_multiset(drop_near_duplicates(odd_docs)) == {
        row: n
        for row, n in row_multiset(odd_docs).items()
        if row[0] not in duplicate_of
    }


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
