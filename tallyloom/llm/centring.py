"""Mean-centred spherical-cap filters for anisotropic embeddings.

Real embeddings concentrate in a narrow cone, so nearly all of them pass the same few filters. Subtracting the centroid
spreads their directions out and preserves distances, but widens the angle between a close pair: it is at most
``asin(distance / r)`` if either vector is ``r`` from the centroid. Each vector therefore uses as many codes as its own
``r`` requires, and a pair shares at least the codes of its outer vector. The innermost vectors also use uncentred
filters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.product_codes import CapFilters

_OUTERMOST_RADIUS, _RADIUS_STEP = 0.95, 0.88
# Pseudo-count of zero vectors that shrinks a small space's centroid towards the origin. Any centroid gives the same
# links.
_PRIOR_VECTORS = 64


def compute_space_centroids(vectors: DataFrame) -> DataFrame:
    """Return ``n_vectors`` and the centroid (``centre``) of the normalized vectors for each ``space`` with two or more."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    components = vectors.withColumn("length", norm).select(
        "space", "length", F.posexplode("embedding")
    )
    mean = F.zeroifnull(F.sum(F.try_divide("col", "length"))) / (
        F.count("*") + _PRIOR_VECTORS
    )
    means = components.groupBy("space", "pos").agg(
        mean.alias("mean"), F.count("*").alias("n_vectors")
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    return (
        means.filter(F.col("n_vectors") > 1)
        .groupBy("space", "n_vectors")
        .agg(centroid.alias("centre"))
    )


@dataclass(frozen=True)
class CentredFilters:
    """Cap filters where ``n_codes[i]`` codes suffice for a vector beyond ``radii[i]``. Radii are in descending order."""

    filters: CapFilters
    link_distance: float
    radii: tuple[float, ...]
    n_codes: tuple[int, ...]

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "CentredFilters":
        """Build filters with a false-negative rate of ``miss_rate`` for pairs at ``min_cosine``, for any centroid."""
        filters = CapFilters.design(dimension, n_vectors, min_cosine, miss_rate, seed)
        distance = math.sqrt(2 - 2 * min_cosine)
        radius = _OUTERMOST_RADIUS
        radii = []
        n_codes = []
        while radius > distance and (
            needed := filters.codes_needed(
                math.cos(math.asin(distance / radius)), miss_rate
            )
        ):
            radii.append(radius)
            n_codes.append(max([needed, *n_codes]))
            radius *= _RADIUS_STEP
        return cls(filters, distance, tuple(radii), tuple(n_codes))

    def decode(
        self, vectors: np.ndarray, centroids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and ids of the filters each unit vector passes. Uncentred filters have negative ids."""
        centred = vectors - centroids
        radii = np.linalg.norm(centred, axis=1, keepdims=True)
        ring_indices = (radii < self.radii).sum(axis=1)
        if self.radii:
            can_match_outer = radii[:, 0] >= self.radii[-1] - self.link_distance
            directions = self.filters.rotate(centred / np.where(radii > 0, radii, 1))
            yield from self.filters.decode(
                directions,
                can_match_outer * np.take(self.n_codes, ring_indices, mode="clip"),
            )
        inner_rows = np.flatnonzero(ring_indices == len(self.radii))
        for rows, filter_ids in self.filters.decode(
            self.filters.rotate(vectors[inner_rows])
        ):
            yield inner_rows[rows], -1 - filter_ids
