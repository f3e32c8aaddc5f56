"""Exchange clustering of words for a class-based bigram model (Brown et al., 1992; Kneser and Ney, 1993).

Each word is reassigned to the class that most increases the corpus likelihood. As in Uszkoreit and Brants
(2008), vocabulary slices are processed in parallel against one snapshot of the class counts, and only a
fraction of the words may move between snapshots. A step that lowers the likelihood is discarded.

The bigram counts stay in a DataFrame, with a slice count that scales with the numbers of words and tokens. A task
holds one slice in memory at a time, plus the snapshot, which takes one byte per word for up to 256 classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormcell.llm.arrays import run_start_mask, find_runs
from stormcell.llm.packed_counts import CountAccumulator, pack_counts, unpack_counts
from stormcell.workspace import materialize

MIN_SLICES = 16
SLICE_WORDS, SLICE_TOKENS = 1 << 12, 1 << 20
MAX_PAIRS_IN_MEMORY = 1 << 20
# Bounds on the rounds per vocabulary pass. The number starts at the minimum and doubles after each discarded step.
FEWEST_TURNS, MOST_TURNS = 2, 16
NEIGHBOUR_DTYPE = np.dtype(
    [("word", "i4"), ("other", "i4"), ("follows", "?"), ("count", "i8")]
)
BLOCK_SCHEMA = "slice bigint, follows boolean, counts binary"


@dataclass(frozen=True)
class WordPartitioner:
    """Partitions words into slices. Word IDs start at 0 and are ordered by descending frequency."""

    n_words: int
    n_slices: int

    @classmethod
    def of(cls, n_words: int, n_tokens: int) -> WordPartitioner:
        return cls(
            n_words,
            math.ceil(max(MIN_SLICES, n_words / SLICE_WORDS, n_tokens / SLICE_TOKENS)),
        )

    def blocks(
        self, bigrams: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate arrays of first and second word IDs into ``BLOCK_SCHEMA`` rows of bigram counts.

        The buffer is flushed whenever it reaches ``MAX_PAIRS_IN_MEMORY`` pairs.
        """
        buffer = []
        for first, second in bigrams:
            buffer.append(first * self.n_words + second)
            if sum(map(len, buffer)) >= MAX_PAIRS_IN_MEMORY:
                yield from self._dealt(np.concatenate(buffer))
                buffer = []
        if sum(map(len, buffer)):
            yield from self._dealt(np.concatenate(buffer))

    def unpacked(
        self, packed: pa.BinaryScalar
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode one direction of a slice into word IDs, neighbour IDs and bigram counts."""
        keys, counts = unpack_counts(packed.as_buffer())
        return *self._split(keys), counts

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = keys // self.n_words
        return words, keys - words * self.n_words

    def _dealt(self, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield self._side(pairs, True)
        yield self._side(
            pairs % self.n_words * self.n_words + pairs // self.n_words, False
        )

    def _side(self, pairs: np.ndarray, follows: bool) -> pa.RecordBatch:
        keys, counts = np.unique(pairs, return_counts=True)
        words = keys // self.n_words
        slices = ((words + words // self.n_slices) % self.n_slices).astype(
            np.min_scalar_type(self.n_slices)
        )
        order = np.argsort(slices, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(slices[order]))
        packed = [
            pack_counts(keys[indices], counts[indices])
            for indices in np.split(order, run_starts[1:])
        ]
        return pa.record_batch(
            {
                "slice": slices[order[run_starts]].astype(np.int64),
                "follows": [follows] * len(packed),
                "counts": packed,
            }
        )


def exchange_classes(
    blocks: DataFrame,
    partitioner: WordPartitioner,
    n_fixed: int,
    n_classes: int,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return each word's class and the class transition counts.

    ``blocks`` holds the bigram counts from ``partitioner.blocks``. Words with IDs below ``n_fixed`` stay in singleton
    classes. The algorithm converges once every word has been visited and the estimated gain of a full pass is below
    ``min_gain`` nats per token.
    """
    slices = _build_neighbour_slices(blocks, partitioner.n_slices)

    def count_transitions(classes: np.ndarray) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_classes**2)
            for batch in batches:
                for first, second, pair_counts in map(
                    partitioner.unpacked, batch["after"]
                ):
                    class_pairs = (
                        classes[first].astype(np.int64) * n_classes + classes[second]
                    )
                    total += np.bincount(class_pairs, pair_counts, n_classes**2)
            yield pa.record_batch({"pair": np.arange(n_classes**2), "count": total})

        totals = (
            slices.select("after")
            .mapInArrow(count_partition, "pair bigint, count double")
            .groupBy("pair")
            .sum("count")
        )
        pairs, pair_counts = (column.to_numpy() for column in totals.toArrow().columns)
        return np.bincount(pairs, pair_counts, n_classes**2).reshape(
            n_classes, n_classes
        )

    def propose_classes(
        classes: np.ndarray, counts: np.ndarray, active_slices: DataFrame
    ) -> np.ndarray:
        def find_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            is_movable = np.ones(len(classes), bool)
            is_movable[:n_fixed] = False
            for batch in batches:
                for sides in zip(batch["before"], batch["after"]):
                    new_classes = _reassign_classes(
                        _unpack_neighbours(partitioner, *sides),
                        classes,
                        counts,
                        is_movable,
                        n_fixed,
                    )
                    words = np.flatnonzero(new_classes != classes)
                    yield pa.record_batch(
                        {
                            "word": words.astype(np.int32),
                            "class": new_classes[words].astype(np.int16),
                        }
                    )

        moves = active_slices.mapInArrow(
            find_moves, "word int, class smallint"
        ).toArrow()
        new_classes = classes.copy()
        new_classes[moves["word"].to_numpy()] = moves["class"].to_numpy()
        return new_classes

    class_ids = np.arange(n_classes, dtype=np.min_scalar_type(n_classes - 1))
    classes = np.concatenate(
        [
            class_ids[:n_fixed],
            np.resize(class_ids[n_fixed:], partitioner.n_words - n_fixed),
        ]
    )
    counts, n_rounds, pending_slices = (
        count_transitions(classes),
        FEWEST_TURNS,
        np.arange(partitioner.n_slices),
    )
    for step in count():
        if partitioner.n_words <= n_classes or n_rounds > MOST_TURNS:
            break
        new_classes = propose_classes(
            classes, counts, slices.filter(f"(slice + {step}) % {n_rounds} = 0")
        )
        new_counts = count_transitions(new_classes)
        gain = (log_likelihood(new_counts) - log_likelihood(counts)) / counts.sum()
        if gain < 0:
            n_rounds *= 2
            continue
        classes, counts, pending_slices = (
            new_classes,
            new_counts,
            pending_slices[(pending_slices + step) % n_rounds != 0],
        )
        if gain * n_rounds < min_gain and len(pending_slices) == 0:
            break
    return classes, counts


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _xlogx_delta(old: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _xlogx(old + added) - _xlogx(old)


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from the class transition ``counts``."""
    return (
        _xlogx(counts).sum() - _xlogx(counts.sum(0)).sum() - _xlogx(counts.sum(1)).sum()
    )


def _build_neighbour_slices(blocks: DataFrame, n_slices: int) -> DataFrame:
    """Materialize one row per slice, with the counts of the neighbours ``before`` and ``after`` each of its words."""

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        before = CountAccumulator()
        after = CountAccumulator()
        for batch in batches:
            for follows, packed in zip(batch["follows"].to_pylist(), batch["counts"]):
                (after if follows else before).add(packed.as_buffer())
        yield pa.record_batch(
            {
                "slice": [key[0].as_py()],
                "before": [before.packed()],
                "after": [after.packed()],
            }
        )

    by_slice = blocks.repartition(n_slices, "slice").groupBy("slice")
    return materialize(
        by_slice.applyInArrow(
            merge_blocks, "slice bigint, before binary, after binary"
        ),
        "neighbours",
    )


def _unpack_neighbours(
    partitioner: WordPartitioner, before: pa.BinaryScalar, after: pa.BinaryScalar
) -> dict[str, np.ndarray]:
    """Decode both directions of a slice into one array per ``NEIGHBOUR_DTYPE`` field."""
    sides = [partitioner.unpacked(before), partitioner.unpacked(after)]
    columns = zip(("word", "other", "count"), zip(*sides))
    follows = np.repeat([False, True], [len(words) for words, _, _ in sides])
    return {
        name: np.concatenate(parts, dtype=NEIGHBOUR_DTYPE[name])
        for name, parts in columns
    } | {"follows": follows}


def _reassign_classes(
    neighbours: Mapping[str, np.ndarray],
    classes: np.ndarray,
    counts: np.ndarray,
    is_movable: np.ndarray,
    n_fixed: int,
) -> np.ndarray:
    """Return a copy of ``classes`` with a slice's movable words independently reassigned to maximize likelihood."""
    word, neighbour, follows, pair_counts = (
        neighbours[name] for name in NEIGHBOUR_DTYPE.names
    )
    run_starts, run_lengths = find_runs(run_start_mask(word))
    words, rows = np.unique(word[run_starts], return_inverse=True)
    # Per word and direction, one bin for each neighbour class and a final bin for self-transitions.
    width = len(counts) + 1
    bins = (np.repeat(2 * rows, run_lengths) + follows) * width
    bins += np.where(neighbour == word, np.int32(width - 1), classes[neighbour])
    by_class = np.bincount(bins, pair_counts, len(words) * 2 * width).reshape(
        -1, 2, width
    )[is_movable[words]]
    words = words[is_movable[words]]
    new_classes = classes.copy()
    gains = _compute_likelihood_gains(
        counts,
        classes[words],
        by_class[:, 0, :-1],
        by_class[:, 1, :-1],
        by_class[:, 1, -1:],
    )
    new_classes[words] = n_fixed + gains[:, n_fixed:].argmax(axis=1)
    return new_classes


def _compute_likelihood_gains(
    counts: np.ndarray,
    current_classes: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood change from adding each word (row) to each class (column).

    Changes are measured after removing the word from its current class.
    """
    is_current = current_classes[:, None] == np.arange(len(counts))

    def compute_outgoing_gains(
        counts: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        cross_class_counts = np.where(is_current, 0, after)
        gains = _xlogx_delta(
            counts.T[current_classes] - before, after[is_current][:, None]
        ) - _xlogx_delta(counts.diagonal(), cross_class_counts)
        for column, added in zip(counts.T, cross_class_counts.T):
            # Most words have the same small counts for a class, so compute logarithms once per distinct count.
            distinct, inverse = np.unique(added, return_inverse=True)
            gains += _xlogx_delta(column, distinct[:, None])[inverse]
        gains[is_current] = _xlogx_delta(
            counts[current_classes] - cross_class_counts, cross_class_counts
        ).sum(1)
        total = after.sum(1, keepdims=True) + self_counts
        return gains - _xlogx_delta(counts.sum(1) - is_current * total, total)

    within_class_counts = before + after + self_counts
    within_class_gains = _xlogx_delta(
        counts.diagonal() - is_current * within_class_counts, within_class_counts
    )
    return (
        within_class_gains
        + compute_outgoing_gains(counts, before, after)
        + compute_outgoing_gains(counts.T, after, before)
    )
