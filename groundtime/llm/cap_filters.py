"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their dot product is at least `cap`. Similar
vectors tend to pass the same filters. A code has millions of directions, but each concatenates one
codeword per coordinate block, so the few that a vector passes can be enumerated block by block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are zero-padded so that each block has enough dimensions for many distinct codewords.
_MIN_DIMENSIONS = 48
_MIN_DIRECTIONS = 1 << 20
_MAX_CODEWORDS = 1024
# Expected filter hits per code for a random vector, and the fraction of them shared with an unrelated vector.
_FILTER_HITS_PER_CODE = 8
_RANDOM_COLLISION_RATE = 1 / 128
_CALIBRATION_PAIRS = 1024


@dataclass(frozen=True)
class CapFilters:
    """Locality-sensitive filters from `codes` independent codes, each with `blocks` lists of `words` random codewords."""

    dimensions: int
    blocks: int
    words: int
    cap: float
    codes: int = 1
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Tune filters so a pair at exactly `cosine` collides with probability `recall` and unrelated pairs rarely do.

        The number of directions scales with `num_vectors`, keeping random collisions per vector bounded.
        """
        dimensions = max(dimensions, _MIN_DIMENSIONS)
        num_directions = max(
            num_vectors * _FILTER_HITS_PER_CODE / _RANDOM_COLLISION_RATE,
            _MIN_DIRECTIONS,
        )
        num_blocks = max(math.ceil(math.log(num_directions, _MAX_CODEWORDS)), 3)
        num_codewords = math.ceil(num_directions ** (1 / num_blocks))
        single_code = cls(
            dimensions,
            num_blocks,
            num_codewords,
            _cap_height(dimensions, _FILTER_HITS_PER_CODE / num_codewords**num_blocks),
            1,
            seed,
        )
        return replace(
            single_code,
            codes=math.ceil(
                math.log(1 - recall) / math.log(1 - single_code._meeting_rate(cosine))
            ),
        )

    def codebooks(self) -> Iterator[np.ndarray]:
        """Yield each code's codewords in the input coordinate space, with shape (blocks, dimensions, words)."""
        rng = np.random.default_rng(self.seed)
        for _ in range(self.codes):
            rotation = np.linalg.qr(
                rng.standard_normal((self.dimensions, self.dimensions))
            )[0]
            bases = np.array_split(rotation, self.blocks, axis=1)
            codewords = [
                basis
                @ normalize_rows(rng.standard_normal((self.words, basis.shape[1]))).T
                for basis in bases
            ]
            yield (np.stack(codewords) / math.sqrt(self.blocks)).astype(np.float32)

    def list_decode(
        self, unit_vectors: np.ndarray, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and direction ids for all filters in the code that each vector passes.

        A partial direction is pruned unless the best codewords of the remaining blocks would bring its
        score up to `cap`, so intermediate candidates never outnumber the final results.
        """
        scores = unit_vectors.astype(np.float32) @ codebook[:, : unit_vectors.shape[1]]
        max_scores = scores.max(axis=2)
        row_indices = np.arange(len(unit_vectors))
        directions = np.zeros(len(row_indices), np.int64)
        score_gap = np.full(len(row_indices), self.cap, np.float32)
        for block, block_scores in enumerate(scores):
            thresholds = score_gap - max_scores[block + 1 :].sum(axis=0)[row_indices]
            candidates, codeword_ids = np.nonzero(
                block_scores[row_indices] >= thresholds[:, None]
            )
            row_indices = row_indices[candidates]
            directions = directions[candidates] * self.words + codeword_ids
            score_gap = score_gap[candidates] - block_scores[row_indices, codeword_ids]
        return row_indices, directions

    def _meeting_rate(self, cosine: float) -> float:
        """Conservatively estimate the per-code collision probability of two vectors at this cosine similarity."""
        rng = np.random.default_rng([self.seed, 1])
        anchors, noise = (
            normalize_rows(rng.standard_normal((_CALIBRATION_PAIRS, self.dimensions)))
            for _ in range(2)
        )
        noise = normalize_rows(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * noise
        codebook = next(self.codebooks())
        anchor_hits, neighbor_hits = (
            set(zip(*self.list_decode(vectors, codebook)))
            for vectors in (anchors, neighbors)
        )
        num_collisions = len({row for row, _ in anchor_hits & neighbor_hits})
        if num_collisions < 10:
            raise ValueError(
                f"A cosine of {cosine} is too low for these filters to find"
            )
        return (num_collisions - math.sqrt(num_collisions)) / _CALIBRATION_PAIRS


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _cap_height(dimensions: int, fraction: float) -> float:
    """Return the dot product threshold that `fraction` of all unit vectors reach against a fixed direction."""
    heights = np.linspace(1, 0, 100_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, 2 * fraction * area[-1])])
