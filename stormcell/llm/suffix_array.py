"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of a single task.

Suffixes at positions in the cover (7 of every 32) are ranked first. For any two positions, some shift
below 32 moves both into the cover. Two suffixes with the same 32-byte prefix can therefore be ordered by a
single rank comparison, regardless of the length of their common prefix. Splitters partition the suffixes
into buckets, and only one bucket's sort keys are in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stormcell.llm.arrays import run_start_mask, find_runs

PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15
SAMPLES_PER_SPLITTER = 16

_ON_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# Smallest shift that moves two positions into the cover, indexed by the positions modulo PERIOD.
_SHIFTS = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)


def sliding_byte_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` with one ``dtype`` value at every byte offset where a full value fits."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))


class SuffixSorter:
    """Sorts suffixes of ``text``, identified by their start positions, in lexicographic byte order."""

    def __init__(self, text: bytes) -> None:
        padded = text + bytes(PERIOD)
        self._heads = sliding_byte_view(padded, f"S{PERIOD}")
        self._leads = sliding_byte_view(padded, ">u8")
        self._random = np.random.default_rng(0)
        self._ranks = self._cover_ranks(len(text))

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of about ``size`` entries."""
        n_samples = min(len(suffixes), len(suffixes) // size * SAMPLES_PER_SPLITTER)
        sample = self._random.choice(suffixes, n_samples, replace=False)
        splitters = self._sorted(sample)[SAMPLES_PER_SPLITTER::SAMPLES_PER_SPLITTER]
        bucket_ids = self._splitters_before(suffixes, splitters)
        for bucket in range(len(splitters) + 1):
            yield self._sorted(suffixes[bucket_ids == bucket])

    def _cover_ranks(self, length: int) -> np.ndarray:
        """Rank the cover's suffixes by prefix doubling. Ranks are indexed by position and are negative past the end."""
        ranks = length - 1 - np.arange(length + PERIOD, dtype=np.int32)
        tied = np.add.outer(np.arange(0, length, PERIOD), DIFFERENCE_COVER).ravel()
        tied = tied[tied < length]
        slots = np.arange(len(tied))
        keys = self._heads[tied]
        prefix_length = PERIOD
        while len(tied):
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_group_start = run_start_mask(keys[order])
            ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
            is_tied = _tie_mask(is_group_start)
            tied, slots = tied[is_tied], slots[is_tied]
            next_positions = tied + prefix_length
            next_ranks = np.where(
                next_positions < length,
                ranks[np.minimum(next_positions, length)],
                length - 1 - next_positions,
            )
            keys = (ranks[tied].astype(np.int64) << 32) + next_ranks
            prefix_length = 2 * prefix_length
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        return np.sign(self._ranks[left + shift] - self._ranks[right + shift])

    def _splitters_before(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the sorted ``splitters`` less than each suffix. The first eight bytes resolve most comparisons."""
        bounds = self._leads[splitters].astype(np.uint64)
        prefixes = self._leads[suffixes].astype(np.uint64)
        low, high = (
            np.searchsorted(bounds, prefixes, side).astype(np.int32)
            for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            middle = (low[unresolved] + high[unresolved]) // 2
            splitter = splitters[middle]
            suffix = suffixes[unresolved]
            left = self._heads[splitter]
            right = self._heads[suffix]
            is_before = np.where(
                left == right, self._compare_tied(splitter, suffix) < 0, left < right
            )
            low[unresolved[is_before]] = middle[is_before] + 1
            high[unresolved[~is_before]] = middle[~is_before]
        return low

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups at once using the cover ranks."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes, is_group_start, slots = (
            suffixes[order],
            run_start_mask(prefixes[order]),
            np.arange(len(suffixes)),
        )
        while len(slots) and (is_tied := _tie_mask(is_group_start)).any():
            slots = slots[is_tied]
            tied, (group_starts, sizes) = suffixes[slots], find_runs(
                is_group_start[is_tied]
            )
            pivots = np.repeat(
                group_starts + self._random.integers(1 << 30) % sizes, sizes
            )
            keys = 3 * pivots + self._compare_tied(tied, tied[pivots])
            order = np.argsort(keys, kind="stable")
            suffixes[slots], is_group_start = tied[order], run_start_mask(keys[order])
        return suffixes
