"""Spherical-cap filters whose directions form a random product code.

A vector passes a filter if its inner product with the filter's direction exceeds a threshold (``height``).
The space is randomly rotated and split into coordinate blocks, each with its own random codewords. Every
combination of one codeword per block is a direction. List decoding then finds the filters a vector passes
in time that scales with the number of matches, not the total number of filters. See Becker, Ducas, Gama and
Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

_MAX_CODEWORDS = 256

# Shorter vectors are zero-padded so that every block has enough dimensions for many distinct codewords.
_MIN_DIMENSION = 32

# Filters in a code share codewords, so their misses are correlated. Many codes with few matches each work better.
_PASSES_PER_CODE = 1.5

_TRIAL_PAIRS = 4000
_HEIGHT_TRIALS = 1000

SKETCH_BITS = 256


@dataclass(frozen=True)
class CapFilters:
    """A set of independent product codes. Workers rebuild codewords from the seed, so only these fields are sent."""

    dimension: int
    blocks: int
    words: int
    height: float
    codes: int
    seed: int

    @property
    def size(self) -> int:
        """The number of filters."""
        return self.codes * self.words**self.blocks

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        load: int,
        seed: int,
    ) -> "CapFilters":
        """Build filters that each match about ``load`` of ``n_vectors`` uniform vectors, with enough codes for ``recall``.

        The codes are randomly rotated, so the probability that a pair shares a filter depends only on its angle.
        It is estimated from random pairs at exactly ``min_cosine``; more similar pairs have higher recall.
        """
        n_directions = max(n_vectors * _PASSES_PER_CODE / load, 16)
        n_blocks = max(2, math.ceil(math.log(n_directions, _MAX_CODEWORDS)))
        trial_code = cls(
            max(dimension, _MIN_DIMENSION),
            n_blocks,
            math.ceil(n_directions ** (1 / n_blocks)),
            0.0,
            1,
            seed,
        )

        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, trial_code.dimension)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal

        # Lower the threshold gradually so that decoding never returns far more directions than needed.
        trial_code = replace(
            trial_code,
            height=float(
                np.median(trial_code._scores(anchors, 0).max(axis=2).sum(axis=1))
            ),
        )
        while (
            len(trial_code.passed(anchors[:_HEIGHT_TRIALS])[0])
            < _PASSES_PER_CODE * _HEIGHT_TRIALS
        ):
            trial_code = replace(
                trial_code,
                height=trial_code.height - 0.02 / math.sqrt(trial_code.dimension),
            )

        collisions = np.intersect1d(
            *(
                rows * trial_code.size + filter_ids
                for rows, filter_ids in map(trial_code.passed, (anchors, neighbours))
            )
        )
        miss_rate = 1 - max(len(np.unique(collisions // trial_code.size)), 1) / (
            _TRIAL_PAIRS + 1
        )
        return replace(
            trial_code, codes=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry for each filter a vector passes."""
        rows, filter_ids = zip(
            *(
                self._list_decode(self._scores(unit_vectors, code), code)
                for code in range(self.codes)
            )
        )
        return np.concatenate(rows), np.concatenate(filter_ids)

    def directions(self, code: int) -> np.ndarray:
        """Return a code's codewords by block. Summing one codeword from each block gives a unit-length direction."""
        return _generate_codewords(
            self.dimension, self.blocks, self.words, self.seed, code
        )

    def _scores(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        codewords = self.directions(code).reshape(-1, self.dimension)[
            :, : unit_vectors.shape[1]
        ]
        return (unit_vectors.astype(np.float32, copy=False) @ codewords.T).reshape(
            len(unit_vectors), self.blocks, self.words
        )

    def _list_decode(
        self, scores: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select codewords block by block, pruning candidates whose best possible total is below the threshold."""
        max_scores = scores.max(axis=2)
        max_remaining = np.cumsum(max_scores[:, ::-1], axis=1)[:, ::-1] - max_scores
        rows = np.arange(len(scores))
        filter_ids = np.full(len(scores), code)
        partial_scores = np.zeros(len(scores), np.float32)
        for block in range(self.blocks):
            required_scores = self.height - partial_scores - max_remaining[rows, block]
            candidates, codeword_ids = np.nonzero(
                scores[rows, block] >= required_scores[:, None]
            )
            rows = rows[candidates]
            filter_ids = filter_ids[candidates] * self.words + codeword_ids
            partial_scores = (
                partial_scores[candidates] + scores[rows, block, codeword_ids]
            )
        return rows, filter_ids

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's random-hyperplane sketch of ``SKETCH_BITS`` bits, packed into int64 values."""
        hyperplanes = _random_hyperplanes(self.dimension, self.seed)[
            : unit_vectors.shape[1]
        ]
        return np.packbits(
            unit_vectors.astype(np.float32, copy=False) @ hyperplanes > 0, axis=1
        ).view(np.int64)


def max_sketch_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at ``min_cosine`` exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    cumulative_prob = 0.0
    for bits in range(SKETCH_BITS):
        cumulative_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if cumulative_prob >= 1 - miss_rate:
            return bits
    return SKETCH_BITS


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@lru_cache(maxsize=8)
def _random_hyperplanes(dimension: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal(
        (dimension, SKETCH_BITS), np.float32
    )


@lru_cache(maxsize=128)
def _generate_codewords(
    dimension: int, blocks: int, words: int, seed: int, code: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, dimension, code + 1])
    block_mask = np.arange(dimension) % blocks == np.arange(blocks)[:, None, None]
    codewords = normalize_rows(
        rng.normal(size=(blocks, words, dimension)) * block_mask
    ) / math.sqrt(blocks)
    # Three rounds of random sign flips and a Hartley transform rotate the space without a dense rotation matrix.
    for signs in rng.choice((-1, 1), (3, dimension)):
        spectrum = np.fft.fft(codewords * signs, norm="ortho")
        codewords = spectrum.real - spectrum.imag
    return codewords.astype(np.float32)
