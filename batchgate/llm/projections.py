"""Random-hyperplane sketches and per-pass sort keys for locality-sensitive hashing (LSH).

Each sketch bit records which side of a hyperplane a vector lies on. Two vectors differ in a given bit
with probability angle / pi (Charikar, STOC 2002), which determines the recall of the LSH passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
KEY_BITS = 48
NO_PASS = -1


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, SKETCH_BITS)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")


def compute_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return a sketch of ``SKETCH_WORDS`` 64-bit integers for each row of ``vectors``."""
    return _pack_bits(vectors @ _random_hyperplanes(seed, vectors.shape[1]) > 0)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distance matrix between the ``left`` and ``right`` sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


@dataclass(frozen=True)
class LshPasses:
    """Multi-pass LSH parameters. A pair is guaranteed to be found if its keys share their ``leading_bits``
    in any of ``count`` passes and its sketches are within Hamming distance ``max_distance``.
    """

    count: int
    leading_bits: int
    max_distance: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, num_windows: float, seed: int
    ) -> LshPasses:
        """Configure enough passes to achieve ``recall`` for pairs exactly at the similarity threshold.

        The false negative budget is split 10% to the distance filter and the rest to key matching.
        """
        leading_bits = math.ceil(math.log2(max(num_windows, 2)))
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(SKETCH_BITS + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_BITS, distance) for distance in distances], float
        )
        distance_probs = (
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (SKETCH_BITS - distances)
        )
        match_counts = np.array(
            [math.comb(SKETCH_BITS - distance, leading_bits) for distance in distances],
            float,
        )
        pass_miss_probs = 1 - match_counts / match_counts[0]

        exceeds_max_distance = (
            np.cumsum(distance_probs[::-1])[::-1] <= (1 - recall) / 10
        )
        pass_miss_probs[exceeds_max_distance] = 1
        num_passes = 1
        while distance_probs @ pass_miss_probs**num_passes > 1 - recall:
            num_passes += 1 + num_passes // 64
        return cls(
            num_passes, leading_bits, int(distances[~exceeds_max_distance].max()), seed
        )

    @cached_property
    def _drawn(self) -> np.ndarray:
        """The sketch bit indices sampled for each pass's key, most significant first."""
        bit_indices = np.tile(np.arange(SKETCH_BITS), (self.count, 1))
        return np.random.default_rng(self.seed).permuted(bit_indices, axis=1)[
            :, :KEY_BITS
        ]

    def keys(
        self, sketches: np.ndarray, pass_index: int, num_bits: int = KEY_BITS
    ) -> np.ndarray:
        """Return the first ``num_bits`` bits of each sketch's key for the given pass."""
        bit_indices = self._drawn[pass_index, :num_bits]
        return (sketches[:, bit_indices // 64] >> bit_indices % 64 & 1) @ (
            1 << np.arange(num_bits)[::-1]
        )

    def masks(self, num_bits: int) -> np.ndarray:
        """Return a sketch bitmask for each pass that selects the first ``num_bits`` bits of its key."""
        is_selected = np.zeros((self.count, SKETCH_BITS), bool)
        np.put_along_axis(is_selected, self._drawn[:, :num_bits], True, axis=1)
        return _pack_bits(is_selected)

    def first_agreement(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the first pass in which each pair of ``sketches`` rows shares a key prefix, or ``NO_PASS``."""
        first_pass = np.full(len(left), NO_PASS)
        pending = np.arange(len(left))
        for pass_index in range(self.count):
            if not len(pending):
                break
            prefixes = self.keys(sketches, pass_index, self.leading_bits)
            is_match = prefixes[left[pending]] == prefixes[right[pending]]
            first_pass[pending[is_match]] = pass_index
            pending = pending[~is_match]
        return first_pass
