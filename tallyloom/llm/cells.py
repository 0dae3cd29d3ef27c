"""Voronoi partitioning around dense clusters, for spaces where a single centroid can't spread the vectors out.

A vector is assigned to the cell of its nearest centroid and replicated to every cell whose boundary with that cell is
within half the link distance. If a close pair spans two cells, at least one of its vectors is that near the boundary,
so the pair shares a cell. This holds for any centroids: the sample used to fit them affects only performance.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# After mean-centring, a cluster needs this many sampled vectors with at least this cosine similarity to one of them.
_MIN_MEMBERS, _CLUSTER_COSINE = 8, 0.5
# In low dimensions that happens by chance, so also require this many standard deviations of a random pair's cosine.
_NUM_STD_DEVS = 4
_MAX_CELLS_PER_VECTOR = 1.5


@dataclass(frozen=True)
class Cells:
    """Cell centroids (``centres``) for each space that has clusters. Any other space is a single cell."""

    centres: Mapping[int, np.ndarray]
    link_distance: float

    @classmethod
    def around_clusters(
        cls, samples: Mapping[int, np.ndarray], link_distance: float
    ) -> "Cells":
        """Build one cell per cluster in each space's sample of unit vectors, plus one for the unclustered vectors.

        If overlapping clusters would cause too much replication, only the densest get a cell.
        """
        centroids_by_space = {}
        for space, vectors in samples.items():
            clusters = list(_iter_clusters(vectors))
            while clusters:
                cell_masks = [*clusters, ~np.any(clusters, axis=0)]
                centroids = np.array(
                    [vectors[mask].mean(axis=0) for mask in cell_masks if mask.any()]
                )
                if _assign_cells(
                    vectors, centroids, link_distance
                ).sum() <= _MAX_CELLS_PER_VECTOR * len(vectors):
                    centroids_by_space[space] = centroids
                    break
                clusters = clusters[: len(clusters) // 2]
        return cls(centroids_by_space, link_distance)

    def place(
        self, spaces: np.ndarray, vectors: np.ndarray, space_centroids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Assign unit vectors to cells, returning each assignment's row index, per-space cell id and cell centroid."""
        partitioned_spaces = self.centres.keys() & set(spaces.tolist())
        rows = np.flatnonzero(
            ~np.isin(spaces, np.array(list(partitioned_spaces), np.int64))
        )
        assignments = [(rows, np.zeros_like(rows), space_centroids[rows])]
        for space in partitioned_spaces:
            space_rows = np.flatnonzero(spaces == space)
            centroids = self.centres[space]
            centroids = np.pad(
                centroids, ((0, 0), (0, vectors.shape[1] - centroids.shape[1]))
            )
            rows, cell_ids = np.nonzero(
                _assign_cells(vectors[space_rows], centroids, self.link_distance)
            )
            assignments.append((space_rows[rows], cell_ids, centroids[cell_ids]))
        return map(np.concatenate, zip(*assignments))


def _assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, link_distance: float
) -> np.ndarray:
    """Return a (vector, cell) membership mask. Rounding error can only add replicas, never drop them."""
    sq_norms = (centroids**2).sum(axis=1)
    sq_dists = sq_norms - 2 * vectors @ centroids.T
    centroid_dists = np.sqrt(
        (sq_norms[:, None] + sq_norms - 2 * centroids @ centroids.T).clip(min=0)
    )
    # Squared distances to two centroids differ by 2 * (distance to the boundary) * (distance between the centroids).
    return (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= link_distance * centroid_dists[sq_dists.argmin(axis=1)] + 1e-6
    )


def _iter_clusters(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield cluster masks, densest first, seeding each at the unassigned vector with the most unassigned neighbours."""
    centred = (vectors - vectors.mean(axis=0)).astype(np.float32)
    directions = centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(min=1e-9)
    min_cosine = max(_CLUSTER_COSINE, _NUM_STD_DEVS / math.sqrt(vectors.shape[1]))
    adjacency = directions @ directions.T >= min_cosine
    unassigned = np.ones(len(vectors), bool)
    n_neighbours = adjacency.sum(axis=0)
    while (n_neighbours * unassigned).max() >= _MIN_MEMBERS:
        neighbours = adjacency[(n_neighbours * unassigned).argmax()] & unassigned
        mean_direction = directions[neighbours].mean(axis=0)
        members = neighbours | (
            unassigned
            & (
                directions @ mean_direction
                >= min_cosine * np.linalg.norm(mean_direction)
            )
        )
        yield members
        unassigned = unassigned & ~members
        n_neighbours = n_neighbours - adjacency[members].sum(axis=0)
