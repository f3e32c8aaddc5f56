"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) for batches of texts.

An odd sketch flips one bit per MinHash sample. Samples shared by two texts cancel out in the XOR of their
sketches, so its population count estimates how many samples differ. More similar texts have fewer bit
collisions, so a 128-byte sketch estimates high similarities almost as well as the 1,024-byte signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stormcell.llm.arrays import GOLDEN, TokenizedTexts, run_start_mask, hash_integers

N_SAMPLES = 256
SKETCH_BITS = 1024
# Probability that a pair exactly at the similarity threshold shares no band. It drops sharply above the threshold.
FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors an estimate must fall below the threshold to reject a candidate pair.
MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if the Jaccard similarity of their word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and odd sketches a similarity from 50 to 100 percent"
            )

    @property
    def band_samples(self) -> int:
        """The largest number of samples per band that stays within ``FALSE_NEGATIVE_RATE``."""
        threshold = self.percent / 100
        return max(
            n
            for n in range(1, N_SAMPLES + 1)
            if (1 - threshold**n) ** (N_SAMPLES // n) <= FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
        """
        shingle_sets = []
        for words in TokenizedTexts.of(texts).per_text():
            width = min(self.shingle_words, len(words))
            hashes = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
            for offset in range(width):
                hashes = hashes * GOLDEN + words[offset : offset + len(hashes)]
            hashes.sort()
            shingle_sets.append(hashes[run_start_mask(hashes)])
        return shingle_sets

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each row of ``samples``."""
        n_bands = N_SAMPLES // self.band_samples
        bands = samples[:, : n_bands * self.band_samples].reshape(
            len(samples), n_bands, self.band_samples
        )
        return bands.sum(axis=2).view(np.int64)

    def is_plausible(
        self, sketch: np.ndarray, other_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``other_sketches`` whose similarity to ``sketch`` may meet the threshold."""
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / N_SAMPLES)
        return (
            estimate_similarity(sketch, other_sketches)
            >= threshold - MARGIN * std_error
        )

    def is_met(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * union_size


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum under each of ``N_SAMPLES`` permutations, hashed with the permutation index."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    shingles = hash_integers(np.concatenate(shingle_sets)).astype(np.uint32)
    permutation_ids = np.arange(N_SAMPLES)
    min_hashes = np.zeros((N_SAMPLES, len(shingle_sets)), np.uint32)
    for i, multiplier in enumerate(
        hash_integers(permutation_ids).astype(np.uint32) | 1
    ):
        min_hashes[i, non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
    return np.ascontiguousarray(hash_integers(permutation_ids << 32 | min_hashes.T))


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Map each row of ``samples`` to ``SKETCH_BITS`` bins and pack the parity of each bin into 64-bit words."""
    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    is_odd = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(is_odd.astype(bool)).view(np.uint64).reshape(len(samples), -1)


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the XOR of ``sketch`` with each of ``other_sketches``."""
    hamming_distance = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
    symmetric_diff_size = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS))
    )
    return np.maximum(1 - symmetric_diff_size / (2 * N_SAMPLES), 0)
