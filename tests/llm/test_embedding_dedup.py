"""Tests for embedding near-deduplication and its spherical-cap filters against brute-force references."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import embedding_dedup
from tallyloom.llm.bucket_join import compare_within_buckets
from tallyloom.llm.cells import Cells
from tallyloom.llm.centring import CentredFilters
from tallyloom.llm.embedding_dedup import find_near_duplicate_embeddings
from tallyloom.llm.filter_buckets import (
    hashes_to_addresses,
    filter_id,
    assign_shared_buckets,
)
from tallyloom.llm.product_codes import CapFilters, l2_normalize_rows
from tests.llm.corpus import row_multiset, reference_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_decode_returns_exactly_the_filters_meeting_threshold():
    filters = CapFilters(
        dimension=33, n_blocks=3, n_words=7, height=0.3, n_codes=1, seed=5
    )
    coordinates, code_words = filters.code(0)
    directions = np.array([np.concatenate(choice) for choice in product(*code_words)])
    vectors = l2_normalize_rows(np.random.default_rng(0).normal(size=(50, 33)))
    expected = np.argwhere(vectors[:, coordinates.ravel()] @ directions.T >= 0.3)
    assert len(expected) > 200
    np.testing.assert_array_equal(
        np.column_stack(next(filters.decode(vectors))), expected
    )


@pytest.mark.parametrize(
    "dimension, n_vectors, cosine",
    [(64, 10**3, 0.98), (64, 10**9, 0.98), (3, 10**4, 0.9)],
)
def test_pairs_at_threshold_share_filter_at_any_scale(dimension, n_vectors, cosine):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(dimension, n_vectors, cosine, miss_rate=1e-6, seed=0)
    # Axis-aligned vectors are the worst case for a blockwise product code.
    base = np.eye(dimension)[rng.integers(dimension, size=500)]
    rotated = [
        filters.rotate(vectors)
        for vectors in (base, make_vectors_at_cosine(base, cosine, rng))
    ]
    left, right = (
        {entry for code in filters.decode(vectors) for entry in zip(*code)}
        for vectors in rotated
    )
    assert len({row for row, _ in left & right}) == 500


@pytest.mark.parametrize("slice_rows", [4096, 30])
def test_link_counts_and_components_match_brute_force(table, slice_rows):
    rng = np.random.default_rng(2)
    base = l2_normalize_rows(rng.normal(size=(300, 64)))
    borderline = make_vectors_at_cosine(
        base[:200], rng.uniform(0.975, 0.985, (200, 1)), rng
    )
    dense_cluster = make_vectors_at_cosine(
        np.tile(base[200], (300, 1)), rng.uniform(0.98, 0.999, (300, 1)), rng
    )
    vectors = np.vstack(
        [base, 7 * borderline, dense_cluster, np.tile(dense_cluster[0], (100, 1))]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = Counter(
        (row, adjacency[row].sum() - 1, roots[row], roots[row] == row) for row in roots
    )
    embeddings = table(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    assert (
        row_multiset(find_near_duplicate_embeddings(embeddings, slice_rows=slice_rows))
        == expected
    )


@pytest.mark.parametrize("mean_cosine", [0.3, 0.75, 0.9, 0.97])
def test_pairs_at_threshold_share_filter_at_any_distance_from_centre(mean_cosine):
    rng = np.random.default_rng(4)
    filters = CentredFilters.design(64, 10**4, 0.98, miss_rate=1e-6, seed=0)
    base = make_vectors_at_cosine(
        np.tile(np.eye(64)[0], (400, 1)),
        mean_cosine ** rng.uniform(0.1, 1, (400, 1)),
        rng,
    )
    pair = base, make_vectors_at_cosine(base, 0.98, rng)
    left, right = (
        {
            entry
            for code in filters.decode(vectors, base.mean(axis=0))
            for entry in zip(*code)
        }
        for vectors in pair
    )
    assert len({row for row, _ in left & right}) == 400


@pytest.mark.parametrize("dimension", [2, 5, 64])
def test_pairs_at_threshold_share_cell_for_arbitrary_centres(dimension):
    rng = np.random.default_rng(7)
    centres = rng.uniform(0, 1, (12, 1)) * l2_normalize_rows(
        rng.normal(size=(12, dimension))
    )
    cells = Cells({-9: np.vstack([centres, centres[0]])}, link_distance=0.2)
    base = l2_normalize_rows(rng.normal(size=(5000, dimension)))
    spaces = rng.choice([-9, -9, -9, 4], 5000)
    # Vectors in a batch are padded to the length of the longest one.
    pair = [
        np.pad(vectors, ((0, 0), (0, 3)))
        for vectors in (base, make_vectors_at_cosine(base, 0.98, rng))
    ]
    left, right = (
        {(row, cell) for row, cell, _ in zip(*cells.place(spaces, padded, 0 * padded))}
        for padded in pair
    )
    assert len({row for row, _ in left & right}) == 5000 and left != right


def test_only_clustered_spaces_are_partitioned():
    rng = np.random.default_rng(8)
    axes = l2_normalize_rows(rng.normal(size=(2000, 64)))
    samples = {
        n_axes: make_vectors_at_cosine(axes[np.arange(2000) % n_axes], 0.75**0.5, rng)
        for n_axes in (1, 6, 2000)
    }
    cells = Cells.around_clusters(
        samples | {-1: axes[:1], -2: axes[[0] * 20]}, link_distance=0.2
    )
    assert {space: len(centres) for space, centres in cells.centres.items()} == {6: 6}


@pytest.mark.parametrize("sizes", [[19_700], [7000, 5000, 4000, 2000, 1000, 500, 200]])
def test_anisotropic_vectors_require_few_comparisons(table, monkeypatch, sizes):
    rng, comparisons = np.random.default_rng(5), []
    clustered = make_vectors_at_cosine(
        np.repeat(l2_normalize_rows(rng.normal(size=(len(sizes), 64))), sizes, axis=0),
        0.75**0.5,
        rng,
    )
    vectors = np.vstack(
        [
            clustered,
            make_vectors_at_cosine(
                clustered[:300], rng.uniform(0.975, 0.99, (300, 1)), rng
            ),
        ]
    )

    def compare_spy(members, *args):
        bucket_sizes = members.groupBy("bucket").count()
        comparisons.append(
            bucket_sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[
                0
            ]
        )
        return compare_within_buckets(members, *args)

    monkeypatch.setattr(embedding_dedup, "compare_within_buckets", compare_spy)
    result = find_near_duplicate_embeddings(
        table(
            [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
            EMBEDDING_SCHEMA,
        )
    )
    n_links = np.concatenate(
        [(chunk @ vectors.T >= 0.98).sum(axis=1) - 1 for chunk in np.split(vectors, 20)]
    )
    assert (
        row_multiset(result, "vec_id", "n_links")
        == Counter(enumerate(n_links.tolist()))
        and n_links.sum() > 300
    )
    assert comparisons[0] < 0.002 * 20_000**2 / 2


def test_high_dimensional_vectors_match_without_affecting_other_vectors(table):
    rng = np.random.default_rng(6)
    base_vectors = [
        l2_normalize_rows(rng.normal(size=(1, dimension))) for dimension in (64, 20_000)
    ]
    vectors = [
        batch[0]
        for base in base_vectors
        for batch in (base, make_vectors_at_cosine(base, 0.99, rng))
    ] + [np.ones(300_000)]
    result = find_near_duplicate_embeddings(
        table(
            [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)],
            EMBEDDING_SCHEMA,
        )
    )
    assert dict(result.select("vec_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        4: 4,
    }


def test_filters_with_same_min_and_max_node_merge_into_one_bucket(table):
    members = [[1, 2, 9], [1, 3, 9], [1, 9], [3, 4], [4], [5]]
    filter_hits = table(
        [(node, i) for i, nodes in enumerate(members) for node in nodes],
        "node long, filter long",
    )
    buckets = {
        node: set(bucket_ids)
        for node, bucket_ids in assign_shared_buckets(filter_hits).collect()
    }
    assert {node: len(bucket_ids) for node, bucket_ids in buckets.items()} == {
        1: 1,
        2: 1,
        3: 2,
        4: 1,
        9: 1,
    }
    assert (
        buckets[1] == buckets[2] == buckets[9] and buckets[3] == buckets[1] | buckets[4]
    )


def test_buckets_span_shards_and_tasks(table):
    rng = np.random.default_rng(3)
    hashes = rng.integers(2**64, size=2000, dtype=np.uint64)[
        rng.integers(2000, size=1500)
    ]
    hashes[:500] = hashes[0]
    shards, slots = (
        values.tolist() for values in hashes_to_addresses(hashes, n_shards=7).values()
    )
    filter_hits = table(
        zip(range(len(hashes)), shards, slots), "node long, shard int, slot int"
    ).repartition(5, "node")
    result = assign_shared_buckets(
        filter_hits.select("node", filter_id()), passes_at_once=100
    )
    groups = {
        frozenset(nodes)
        for _, nodes in result.groupBy("buckets").agg(F.collect_list("node")).collect()
    }
    expected = {frozenset(np.flatnonzero(hashes == value).tolist()) for value in hashes}
    assert len(set(shards)) == 7 and groups == {
        nodes for nodes in expected if len(nodes) > 1
    }


def test_duplicate_ids_do_not_match_across_labels(table):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.0], 1),
        (2, [0.0, 1.0], 2),
        (3, [0.01, 1.0], 1),
    ]
    assert row_multiset(
        find_near_duplicate_embeddings(table(rows, EMBEDDING_SCHEMA)).filter(
            "vec_id = 2"
        )
    ) == {(2, 0, 2, True): 2}


def test_handles_edge_case_rows(table):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid * 2)]
    rows += [
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    duplicates = [
        (1, [1.0, 1.0], 0),
        (2, [1e200, 1e200], 0),
        (3, [1e-200, 1e-200], 0),
        (3, [1e-200, 1e-200], 0),
    ]
    embeddings = table(rows + duplicates, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["node", "weight", "kept"], F.lit("x"))
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert row_multiset(find_near_duplicate_embeddings(embeddings)) == Counter(expected)


def test_handles_empty_input(table):
    assert find_near_duplicate_embeddings(table([], EMBEDDING_SCHEMA)).count() == 0
