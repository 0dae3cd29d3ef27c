"""Tests for k-means with distance-bound pruning against a naive reference using exact integer arithmetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.clustering import cluster_vectors
from tallyloom.llm.queries import embedding_clusters
from tallyloom.llm.simplex import (
    Simplex,
    distance_bounds,
    squared_distances,
    to_exact_integers,
)
from tests.llm.corpus import row_multiset
from tests.support import get_sample_dir

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLS = [
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid_sha256",
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], n_clusters: int, dimension: int, rounds: int = 5, seed: int = 0
) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1]),
    )
    centroids = [point for _, point in shuffled_rows[:n_clusters]]

    def assign_clusters() -> list[tuple[int, int]]:
        diffs = (
            np.array(centroids, object) - np.array(point, object)
            for _, point in valid_rows
        )
        return [
            min(zip((diff * diff).sum(axis=1), range(n_clusters))) for diff in diffs
        ]

    for _ in range(rounds):
        assignments = assign_clusters()
        for cluster in {cluster for _, cluster in assignments}:
            members = [
                point
                for (_, point), (_, label) in zip(valid_rows, assignments)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments, result = assign_clusters(), Counter()
    for (vec_id, _), (distance, cluster) in zip(valid_rows, assignments):
        metrics = (
            distance,
            sum(d for d, label in assignments if label == cluster),
            sum(d for d, _ in assignments),
        )
        int64_metrics = [metric if metric < 2**63 else None for metric in metrics]
        result[
            vec_id,
            cluster,
            *int64_metrics,
            sha256_hex(",".join(map(str, centroids[cluster]))),
        ] += 1
    return result


def collect_cluster_results(clustering) -> Counter:
    return row_multiset(
        clustering.members.join(clustering.clusters(), "cluster"), *RESULT_COLS
    )


def test_sample_embedding_clusters_match_reference(spark):
    sample = pq.read_table(f"{get_sample_dir('sf0.01')}/embeddings.parquet")
    rows = list(zip(sample["vec_id"].to_pylist(), sample["embedding"].to_pylist()))
    assert row_multiset(
        embedding_clusters(spark, get_sample_dir("sf0.01")), *RESULT_COLS
    ) == reference_kmeans(rows, 40, 64, seed=2)


def test_bounds_prune_most_comparisons_on_clustered_data(table, many_partitions):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 48))[np.minimum(rng.integers(0, 30, 600), 19)]
    rows = list(enumerate((centres + 0.1 * rng.normal(size=centres.shape)).tolist()))
    result = cluster_vectors(
        table(rows, EMBEDDING_SCHEMA).repartition(5), 20, 48, rounds=2
    )
    assert collect_cluster_results(result) == reference_kmeans(rows, 20, 48, rounds=2)
    assert result.members.agg(F.avg("n_compared")).first()[0] < 20 / 3


@pytest.mark.parametrize("n_clusters", [2, 7, 100])
def test_handles_ties_duplicates_invalid_vectors_and_extreme_values(table, n_clusters):
    grid = [[a / 256, b / 256] for a in range(-2, 3) for b in range(-2, 3)]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [0.0] * 20_000,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate([*grid, *grid[:9], *invalid, [3e38, -1e30], [-1e7, 1e7]]),
        (None, [0.5, 0.5]),
        (3, grid[3]),
    ]
    colliding_cols = {
        name: F.lit(name)
        for name in ("apex", "cluster", "distance", "digit", "n_compared")
    }
    result = cluster_vectors(
        table(rows, EMBEDDING_SCHEMA).withColumns(colliding_cols),
        n_clusters,
        2,
        rounds=3,
    )
    assert collect_cluster_results(result) == reference_kmeans(
        rows, n_clusters, 2, rounds=3
    )


def test_handles_identical_vectors_and_empty_input(table):
    rows = [(vec_id, [0.25, 0.0]) for vec_id in range(5)]
    assert collect_cluster_results(
        cluster_vectors(table(rows, EMBEDDING_SCHEMA), 3, 2, rounds=1)
    ) == reference_kmeans(rows, 3, 2)
    empty_result = cluster_vectors(table([], EMBEDDING_SCHEMA), 3, 2)
    assert empty_result.centroids == [] and not collect_cluster_results(empty_result)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.integers(1, 12),
    st.sampled_from([3, 1e3, 1e8, 1e20]),
)
def test_exact_distances_are_within_bounds(seed, rank, n_pivots, scale):
    rng = np.random.default_rng(seed)
    basis = rng.normal(size=(rank, 8)) * 0.1 ** rng.integers(0, 5, (rank, 1))
    points = to_exact_integers(np.floor(scale * rng.normal(size=(30, rank)) @ basis))
    apexes = Simplex.spanned_by(points[:15], n_pivots).apexes(points)
    lower, upper = distance_bounds(apexes, apexes)
    exact = np.column_stack([squared_distances(points, point) for point in points])
    assert (lower <= exact).all() and (exact <= upper).all()
