"""Compressed counts for integer keys, using a few bytes per key where one row per key would be too large."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from stormcell.llm.arrays import run_start_mask

# Header fields: number of keys, first key, and the byte widths of the largest key delta and the largest count.
HEADER_FORMAT = "<qqBB"
UNMERGED_KEYS = 1 << 19


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Losslessly compress ascending ``keys`` and their ``counts``. Splitting into byte planes improves compression."""
    deltas = _to_byte_planes(np.diff(keys, prepend=keys[:1]))
    counts = _to_byte_planes(counts)
    header = struct.pack(
        HEADER_FORMAT, len(keys), keys[0] if len(keys) else 0, len(deltas), len(counts)
    )
    return header + pa.compress(
        np.concatenate([*deltas, *counts]), "zstd", asbytes=True
    )


def unpack_counts(packed: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_counts` into keys and counts."""
    n_keys, first_key, delta_bytes, count_bytes = struct.unpack_from(
        HEADER_FORMAT, packed
    )
    width = delta_bytes + count_bytes
    planes = np.frombuffer(
        pa.decompress(packed[struct.calcsize(HEADER_FORMAT) :], width * n_keys, "zstd"),
        np.uint8,
    )
    deltas, counts = map(
        _from_byte_planes, np.split(planes.reshape(width, n_keys), [delta_bytes])
    )
    deltas[:1] = first_key
    return np.cumsum(deltas, out=deltas), counts


class CountAccumulator:
    """Sums packed counts by key. Memory scales with the number of distinct keys, not the number of counts added."""

    def __init__(self) -> None:
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        self._n_unmerged = 0

    def add(self, packed: bytes | pa.Buffer) -> None:
        self._parts.append(unpack_counts(packed))
        self._n_unmerged += len(self._parts[-1][0])
        if self._n_unmerged >= max(UNMERGED_KEYS, len(self._parts[0][0])):
            self._parts, self._n_unmerged = [self._merged()], 0

    def packed(self) -> bytes:
        return pack_counts(*self._merged())

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split ``values`` into one row per byte position, least significant first, dropping unused high bytes."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values
