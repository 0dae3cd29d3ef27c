"""The n-simplex projection (Connor, Vadicamo and Rabitti, 2017) and exact distances between integer points.

A small set of pivots spans a base simplex. A point's distances to the pivots determine the apex of a simplex over
that base, given as coordinates along the base and a height above it. The distance between two points is bounded below
by the distance between their apexes, and above by the same distance with one apex reflected across the base.
"""

import math
from dataclasses import dataclass

import numpy as np

# An ill-conditioned base would amplify rounding errors. Within this limit, they stay well below the tolerance.
_MAX_CONDITION_NUMBER = 1e3
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Simplex:
    """A base simplex: the ``pivots`` and their projected ``vertices``, omitting the first, which is at the origin."""

    pivots: np.ndarray
    vertices: np.ndarray

    @classmethod
    def spanned_by(cls, points: np.ndarray, n_pivots: int) -> "Simplex":
        """Greedily select up to ``n_pivots`` pivots, each time adding the point farthest from the current base."""
        base = cls(points[:1], np.zeros((0, 0)))
        while len(base.pivots) < n_pivots:
            apexes = base.apexes(points)
            farthest_idx = apexes[:, -1].argmax()
            vertices = np.vstack(
                [np.pad(base.vertices, ((0, 0), (0, 1))), apexes[farthest_idx]]
            )
            if not np.linalg.cond(vertices) <= _MAX_CONDITION_NUMBER:
                break
            base = cls(np.vstack([base.pivots, points[farthest_idx]]), vertices)
        return base

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project each point to its base coordinates followed by its height, using only its distances to the pivots."""
        sq_distances = np.column_stack(
            [squared_distances(points, pivot) for pivot in self.pivots]
        )
        sq_edge_lengths = squared_distances(self.pivots[1:], self.pivots[0])
        dot_products = (
            sq_distances[:, :1] - sq_distances[:, 1:] + sq_edge_lengths
        ).astype(float) / 2
        base_coords = np.linalg.solve(self.vertices, dot_products.T).T
        heights = np.sqrt(
            np.maximum(
                sq_distances[:, 0].astype(float) - (base_coords**2).sum(axis=1), 0
            )
        )
        return np.column_stack([base_coords, heights])


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the original points' pairwise squared distances, allowing for rounding error."""
    sq_norm_sums = (apexes**2).sum(axis=1)[:, None] + (other_apexes**2).sum(axis=1)
    midpoint = sq_norm_sums - 2 * apexes[:, :-1] @ other_apexes[:, :-1].T
    margin = (
        2 * np.outer(apexes[:, -1], other_apexes[:, -1])
        + _ROUNDING_TOLERANCE * sq_norm_sums
    )
    return midpoint - margin, midpoint + margin


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the exact squared distance to ``other`` for each point, as converted by ``to_exact_integers``."""
    diffs = points - to_exact_integers(other)
    return (diffs * diffs).sum(axis=1)


def to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer-valued coordinates to int64, or to Python ints if a squared distance could overflow."""
    if np.abs(values).max(initial=0) < math.isqrt(2**60 // values.shape[-1]):
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)
