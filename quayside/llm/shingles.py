"""Word shingling, min-max hash signatures and exact Jaccard clustering within a block."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_PASS = 2048


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection."""

    threshold: float = 0.8
    """Minimum Jaccard similarity (inclusive) between the shingle sets of near-duplicates."""
    shingle_words: int = 5
    band_values: int = 5
    miss_rate: float = 1e-6
    """Probability that a pair at the threshold shares no band; drops quickly at higher similarity."""

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd multipliers and offsets that define the permutations modulo 2**32.

        Each permutation yields both a minimum and a maximum, so only half as many are needed.
        """
        band_miss_rate = max(1 - self.threshold**self.band_values, self.miss_rate)
        count = (
            math.ceil(math.log(self.miss_rate, band_miss_rate) / 2) * self.band_values
        )
        coeffs = _splitmix64_finalise(
            np.arange(1, 2 * count + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        ).astype(np.uint32)
        return coeffs[:count, None] | 1, coeffs[count:, None]

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        sorted_hashes = np.sort(_splitmix64_finalise(hashes).view(np.int64))
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's min-max signature: the per-permutation minima, then the maxima.

        Two sets agree on each value with probability equal to their Jaccard similarity, and the
        minimum and maximum are slightly anti-correlated (Ji et al., "Min-max hash for Jaccard
        similarity", 2013).
        """
        multipliers, offsets = self._permutations
        values = shingles.astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(values), _SHINGLES_PER_PASS):
            permuted = multipliers * values[start : start + _SHINGLES_PER_PASS]
            permuted += offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def sketch(self, data: bytes) -> tuple[int, bytes | None, np.ndarray]:
        """Return a text's shingle count, shingle set digest and LSH bucket for each band."""
        shingles = self.shingles(data)
        if not shingles.size:
            return 0, None, shingles
        values = self.signature(shingles)
        positional_hashes = _splitmix64_finalise(
            np.arange(len(values), dtype=np.uint64) << 32 | values
        )
        buckets = (
            positional_hashes.reshape(-1, self.band_values).sum(axis=1).view(np.int64)
        )
        return len(shingles), xxh3_128_digest(shingles), buckets

    def link(self, sets: Sequence[np.ndarray], cluster_ids: np.ndarray) -> np.ndarray:
        """Merge clusters that contain near-duplicate sets and return the updated ``cluster_ids``.

        Each set must be sorted, and is assigned the lowest ID in its connected component. Pairs are
        skipped if they are in the same cluster or their parity bitmaps differ in too many bits.
        """
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        cluster_ids = cluster_ids.copy()
        sizes = np.array([len(s) for s in sets])
        bitmaps = _build_parity_bitmaps(sets)

        def meets_threshold(total: np.ndarray, distance: np.ndarray) -> np.ndarray:
            return (total - distance) * ratio.denominator >= (
                total + distance
            ) * ratio.numerator

        for i, members in enumerate(sets):
            candidates = i + np.flatnonzero(cluster_ids[i:] != cluster_ids[i])
            min_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[
                meets_threshold(sizes[i] + sizes[candidates], min_distances)
            ].tolist():
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                total = sizes[i] + sizes[j]
                if low != high and meets_threshold(
                    total, len(np.setxor1d(members, sets[j], True))
                ):
                    cluster_ids[cluster_ids == high] = low
        return cluster_ids


def _build_parity_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set by toggling a bit for each member.

    The Hamming distance between two bitmaps is a lower bound on the number of differing members.
    """
    num_bits = 64 * (sum(map(len, sets)) // len(sets) // 16 + 1)
    parities = (
        np.bincount(members % num_bits, minlength=num_bits) & 1 for members in sets
    )
    return np.array([np.packbits(row) for row in parities]).view(np.uint64)
