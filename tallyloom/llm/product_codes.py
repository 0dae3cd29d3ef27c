"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their dot product is at least ``height``. A code's directions
are all the concatenations of one random codeword per block of coordinates. There can be billions of them, but the
few that a vector passes can be enumerated with one small matrix multiplication per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Vectors are padded to at least this dimension, so that every block supports many distinct codewords.
_MIN_DIMENSION = 32
_MAX_CODEWORDS = 512
# Target about one collision with an unrelated vector per this many filters that a vector passes.
_FILTERS_PER_RANDOM_COLLISION = 64
# Minimum collision rate per code: at the design threshold, and at any angle that the code is used for.
_DESIGN_MEETING_RATE = 0.05
_MIN_MEETING_RATE = 0.012
_TRIAL_PAIRS = 4096
# The collision rate rises slightly with dimension, so simulating in fewer dimensions gives a conservative estimate.
_MAX_TRIAL_DIMENSION = 256


@dataclass(frozen=True)
class CapFilters:
    """``n_codes`` independent product codes, each with ``n_words ** n_blocks`` filters, generated from a seed."""

    dimension: int
    n_blocks: int
    n_words: int
    height: float
    n_codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters that bucket ``n_vectors`` vectors, missing pairs at ``min_cosine`` at most at ``miss_rate``.

        A vector passes about one filter per code. The collision rate at the threshold is estimated on random pairs
        and determines the number of codes. More similar pairs have a lower miss rate.
        """
        n_filters = _FILTERS_PER_RANDOM_COLLISION * max(n_vectors, 1)
        while True:
            n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
            n_words = math.ceil(n_filters ** (1 / n_blocks))
            padded_dim = n_blocks * math.ceil(max(dimension, _MIN_DIMENSION) / n_blocks)
            code = cls(
                padded_dim,
                n_blocks,
                n_words,
                _spherical_cap_threshold(padded_dim, n_words**-n_blocks),
                1,
                seed,
            )
            if n_codes := code.codes_needed(
                min_cosine, miss_rate, _DESIGN_MEETING_RATE
            ):
                return replace(code, n_codes=n_codes)
            n_filters /= 4

    def codes_needed(
        self,
        cosine: float,
        miss_rate: float,
        min_collision_rate: float = _MIN_MEETING_RATE,
    ) -> int | None:
        """Return the number of codes needed for ``miss_rate`` at ``cosine``, or None if the collision rate is too low."""
        dimension = min(
            self.dimension, _MAX_TRIAL_DIMENSION // self.n_blocks * self.n_blocks
        )
        trial = replace(
            self,
            dimension=dimension,
            height=_spherical_cap_threshold(dimension, self.n_words**-self.n_blocks),
        )
        collision_rate = trial._meeting_rate(cosine)
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
            if collision_rate >= min_collision_rate
            else None
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Pad and randomly rotate vectors for ``decode``, spreading each vector evenly across the blocks.

        Alternates random sign flips with Hartley transforms to avoid building a dense rotation matrix.
        """
        rotated = np.pad(vectors, ((0, 0), (0, self.dimension - vectors.shape[1])))
        for signs in np.random.default_rng([self.seed, 0]).choice(
            [-1.0, 1.0], (3, self.dimension)
        ):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return rotated

    def code(self, code_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a code's coordinates and codewords per block, with codewords scaled so directions have unit norm."""
        rng = np.random.default_rng([self.seed, 1, code_index])
        coordinates = rng.permutation(self.dimension).reshape(self.n_blocks, -1)
        codewords = l2_normalize_rows(
            rng.normal(size=(self.n_blocks, self.n_words, coordinates.shape[1]))
        )
        return coordinates, (codewords / math.sqrt(self.n_blocks)).astype(np.float32)

    def decode(
        self, vectors: np.ndarray, n_codes: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each code, yield parallel arrays of row indices and filter ids, one entry per filter a unit vector passes.

        If given, ``n_codes`` overrides the number of codes for each vector.
        """
        n_codes = np.full(len(vectors), self.n_codes) if n_codes is None else n_codes
        active_rows, vectors = np.arange(len(vectors)), vectors.astype(np.float32)
        for code_index in range(n_codes.max(initial=0)):
            if not (is_active := n_codes[active_rows] > code_index).all():
                active_rows, vectors = active_rows[is_active], vectors[is_active]
            scores = [
                vectors[:, block] @ codewords.T
                for block, codewords in zip(*self.code(code_index))
            ]
            max_scores = [score.max(axis=1) for score in scores]
            # Prune a codeword prefix once it cannot reach the threshold even with the best remaining codewords.
            slack = np.sum(max_scores, axis=0) - self.height
            rows = np.flatnonzero(slack >= 0)
            slack = slack[rows]
            filter_ids = np.full(len(rows), code_index, np.int64)
            for score, max_score in zip(scores, max_scores):
                score_gap = max_score[rows, None] - score[rows]
                prefix_idx, codeword_idx = np.nonzero(score_gap <= slack[:, None])
                rows = rows[prefix_idx]
                slack = slack[prefix_idx] - score_gap[prefix_idx, codeword_idx]
                filter_ids = filter_ids[prefix_idx] * self.n_words + codeword_idx
            yield active_rows[rows], filter_ids

    def _meeting_rate(self, cosine: float) -> float:
        """Return a conservative estimate of the per-code collision rate for two vectors at ``cosine``."""
        left, orthogonal = np.random.default_rng([self.seed, 2]).normal(
            size=(2, _TRIAL_PAIRS, self.dimension)
        )
        left = l2_normalize_rows(left)
        orthogonal = l2_normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_matches, right_matches = (
            set(zip(*next(self.decode(vectors)))) for vectors in (left, right)
        )
        n_collisions = len({row for row, _ in left_matches & right_matches})
        return (n_collisions - 2 * math.sqrt(n_collisions)) / _TRIAL_PAIRS


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _spherical_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the dot-product threshold whose spherical cap covers ``area_fraction`` of the unit sphere."""
    thresholds = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - thresholds**2) ** ((dimension - 3) / 2))
    return float(
        thresholds[
            np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])
        ]
    )
