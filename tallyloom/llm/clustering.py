"""K-means over embeddings in exact integer arithmetic, pruning candidate centroids with an n-simplex projection.

Each vector's projection (apex) is computed once and stored with it. In each iteration a task uses the apexes to bound
the distances to all centroids, computes exact distances only for those it can't prune, and emits one partial sum per
cluster. Vectors are never shuffled, so skewed cluster sizes add no cost.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import is_finite
from tallyloom.llm.simplex import (
    Simplex,
    distance_bounds,
    squared_distances,
    to_exact_integers,
)
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize

_BOUNDS_BATCH_SIZE = 2**18
_MAX_LONG = 2**63 - 1
# Arbitrary-precision sums are serialized as digits in this base.
_DIGIT_BASE = 2**62

_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long, n_compared int"
_CLUSTERS_SCHEMA = "cluster int, n_vectors long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass(frozen=True)
class ClusteringResult:
    """The final centroids and cluster assignments. Values that overflow a long are null."""

    centroids: list[list[int]]
    members: DataFrame
    """One row per vector: ``vec_id``, ``cluster``, the squared ``distance``, and ``n_compared`` exact comparisons."""

    def clusters(self) -> DataFrame:
        """Return one row per cluster with ``n_vectors``, its inertia, the total inertia and its centroid's hash."""
        distance = F.coalesce(
            F.col("distance").cast("decimal(38, 0)"),
            F.lit(_MAX_LONG).cast("decimal(38, 0)") + 1,
        )
        totals = (
            self.members.groupBy("cluster").agg(F.count("*"), F.sum(distance)).collect()
        )
        cluster_stats = {
            cluster: (n_vectors, int(inertia)) for cluster, n_vectors, inertia in totals
        }
        total_inertia = _to_long_or_none(
            sum(inertia for _, inertia in cluster_stats.values())
        )
        rows = []
        for cluster, centroid in enumerate(self.centroids):
            n_vectors, inertia = cluster_stats.get(cluster, (0, 0))
            digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            rows.append(
                (cluster, n_vectors, _to_long_or_none(inertia), total_inertia, digest)
            )
        return local_table(self.members.sparkSession, rows, _CLUSTERS_SCHEMA)


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int,
    dimension: int,
    rounds: int = 5,
    scale: int = 256,
    n_pivots: int = 16,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster the rows whose ``embedding`` has exactly ``dimension`` finite components; other rows are dropped.

    Each component ``x`` is quantized to ``floor(scale * x)``. The initial centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are fewer than ``n_clusters``. Each round assigns every
    vector to its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to its
    mean, rounded down. A final assignment step follows. Duplicate rows each count, and rows with a null id are chosen
    last as initial centroids.
    """
    if min(n_clusters, dimension, n_pivots) < 1:
        raise ValueError("n_clusters, dimension and n_pivots must each be at least 1")
    vectors = embeddings.filter(_is_valid_embedding(dimension)).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    hash_order = F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256).asc_nulls_last()
    sample = (
        vectors.orderBy(hash_order, "embedding")
        .limit(max(n_clusters, 4 * n_pivots))
        .toArrow()
    )
    if not len(sample):
        return ClusteringResult(
            [], local_table(embeddings.sparkSession, [], _ASSIGNMENTS_SCHEMA)
        )
    sample_points = _quantize_embeddings(sample["embedding"].combine_chunks(), scale)
    simplex = Simplex.spanned_by(sample_points, n_pivots)
    centroids = sample_points[:n_clusters]

    apex_udf = F.arrow_udf(
        lambda batch: _project_to_simplex(batch, simplex, scale), "array<double>"
    )
    projected = materialize(vectors.withColumn("apex", apex_udf("embedding")))
    for _ in range(rounds):
        centroids = _update_centroids(
            projected, _Centroids(centroids, simplex.apexes(centroids), scale)
        )
    final = _Centroids(centroids, simplex.apexes(centroids), scale)
    return ClusteringResult(
        centroids.tolist(),
        materialize(
            projected.mapInArrow(partial(_assign_clusters, final), _ASSIGNMENTS_SCHEMA)
        ),
    )


@dataclass(frozen=True)
class _Centroids:
    points: np.ndarray
    apexes: np.ndarray
    scale: int

    def slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield rows and their quantized points in chunks that keep the distance-bound matrices small."""
        chunk_size = max(1, _BOUNDS_BATCH_SIZE // len(self.points))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                rows = batch.slice(start, chunk_size)
                yield rows, _quantize_embeddings(rows["embedding"], self.scale)

    def nearest(
        self, rows: pa.RecordBatch, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, the squared distance to it, and the number of exact comparisons."""
        lower, upper = distance_bounds(
            rows["apex"].flatten().to_numpy().reshape(len(rows), -1), self.apexes
        )
        best = upper.argmin(axis=1)
        distances = squared_distances(points, self.points[best])
        lower[np.arange(len(rows)), best] = np.inf
        n_compared = np.ones(len(rows), np.int32)
        for cluster in np.flatnonzero(
            (lower <= upper.min(axis=1, keepdims=True)).any(axis=0)
        ):
            candidates = np.flatnonzero(lower[:, cluster] <= distances)
            exact = squared_distances(points[candidates], self.points[cluster])
            current = distances[candidates]
            is_better = (exact < current) | (
                (exact == current) & (cluster < best[candidates])
            )
            best[candidates[is_better]], distances[candidates[is_better]] = (
                cluster,
                exact[is_better],
            )
            n_compared[candidates] += 1
        return best, distances, n_compared


def _is_valid_embedding(dimension: int) -> Column:
    return (F.size("embedding") == dimension) & F.forall("embedding", is_finite)


def _quantize_embeddings(embeddings: pa.ListArray, scale: int) -> np.ndarray:
    components = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    return to_exact_integers(np.floor(scale * components))


def _project_to_simplex(
    embeddings: pa.ListArray, simplex: Simplex, scale: int
) -> pa.ListArray:
    offsets = np.arange(len(embeddings) + 1, dtype=np.int32) * len(simplex.pivots)
    return pa.ListArray.from_arrays(
        offsets, simplex.apexes(_quantize_embeddings(embeddings, scale)).ravel()
    )


def _update_centroids(projected: DataFrame, centroids: _Centroids) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = "cluster int, component int, power int, digit long"
    digits = projected.drop("vec_id").mapInArrow(partial(_sums, centroids), schema)
    totals = digits.groupBy("cluster", "component", "power").agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    )
    updated = centroids.points.astype(object)
    sums = np.zeros((len(updated), updated.shape[1] + 1), object)
    for cluster, component, power, digit_sum in totals.collect():
        sums[cluster, component] += int(digit_sum) * _DIGIT_BASE**power
    non_empty = np.flatnonzero(sums[:, -1])
    updated[non_empty] = sums[non_empty, :-1] // sums[non_empty, -1:]
    return to_exact_integers(updated)


def _sums(
    centroids: _Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-cluster point sums as digits, with the point count as an extra component."""
    sums = np.zeros((len(centroids.points), centroids.points.shape[1] + 1), object)
    for rows, points in centroids.slices(batches):
        chunk_sums = np.zeros(sums.shape, points.dtype)
        np.add.at(
            chunk_sums,
            centroids.nearest(rows, points)[0],
            np.insert(points, points.shape[1], 1, axis=1),
        )
        sums += chunk_sums
    signs = np.sign(sums)
    remaining = np.abs(sums)
    power = 0
    while remaining.any():
        clusters, components = np.array(remaining.nonzero(), np.int32)
        digits = (signs * (remaining % _DIGIT_BASE))[clusters, components].astype(
            np.int64
        )
        powers = np.full_like(clusters, power)
        yield pa.record_batch(
            {
                "cluster": clusters,
                "component": components,
                "power": powers,
                "digit": digits,
            }
        )
        remaining = remaining // _DIGIT_BASE
        power = power + 1


def _assign_clusters(
    centroids: _Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, points in centroids.slices(batches):
        clusters, distances, n_compared = centroids.nearest(rows, points)
        long_distances = pa.array(
            np.minimum(distances, _MAX_LONG).astype(np.int64),
            mask=distances > _MAX_LONG,
        )
        columns = [
            rows["vec_id"],
            clusters.astype(np.int32),
            long_distances,
            n_compared,
        ]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance", "n_compared"])


def _to_long_or_none(value: int) -> int | None:
    return value if value <= _MAX_LONG else None
