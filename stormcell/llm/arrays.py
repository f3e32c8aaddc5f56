"""NumPy and Arrow helpers for operators that process batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, since operators also allocate arrays for each row.
ROW_BYTES = 512
# SplitMix64 generator constants.
GOLDEN, MIX_A, MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash each integer with SplitMix64, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64) + GOLDEN
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    start_indices = np.flatnonzero(is_run_start)
    return start_indices, np.diff(start_indices, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if len(sorted_array) == 0:
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``max_bytes`` of ``text``, exceeding the limit by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        for start, length in zip(
            *find_runs(run_start_mask((np.cumsum(sizes) - sizes) // max_bytes))
        ):
            yield batch.slice(start, length)


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace with A-Z lowercased."""

    distinct: np.ndarray
    """The 64-bit hash of each distinct word."""
    ids: np.ndarray
    """All words in order, as indices into ``distinct``."""
    offsets: np.ndarray
    """The start offset of each text in ``ids``, followed by the end offset of the last text."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = token_lists.flatten().cast(pa.large_binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        offsets = np.concatenate([[0], np.cumsum(is_word)])[
            token_lists.offsets.to_numpy()
        ]
        return cls(vocab_hashes, encoded.indices.to_numpy(), offsets)

    def per_text(self) -> list[np.ndarray]:
        """Return an array of word hashes for each text."""
        return np.split(self.distinct[self.ids], self.offsets[1:-1])
