"""A convolutional text classifier over hashed words (Kim, 2014), small enough to train with NumPy.

Max pooling lets a single phrase determine the label of a text of any length. However, gradients flow only to
the argmax positions, so training would find rare predictive words only by chance. A noisy-OR model, which
attributes each positive text to its most likely words, therefore first selects a vocabulary of words that get
dedicated embeddings, and initializes them. Out-of-vocabulary words share a table of hash buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np

from stormcell.llm.arrays import run_start_mask, find_sorted_indices

DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = (DIMENSIONS, 8, 8)
SHARED_BUCKETS = 1 << 14
PADDING_ROW = SHARED_BUCKETS
MIN_EVIDENCE = 0.02
EVIDENCE_ITERATIONS = 20
STRIP_WORDS = 1 << 14
# Use a fixed class ratio in every batch so that scores do not depend on how the texts were sampled.
BATCH_POSITIVES, BATCH_NEGATIVES = 3, 13
LEARNING_RATE = 0.01
OWN_ROW_RATE = 0.1
SHARED_ROW_SCALE = 0.002
FIRST_GAIN, FIRST_OFFSET = 3.0, -3.5

_FILTER_WIDTHS = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
_IS_TAP = (np.arange(max(WIDTHS))[:, None] < _FILTER_WIDTHS)[:, :, None]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class TextCnn:
    """Binary CNN classifier for texts represented as arrays of 64-bit word hashes."""

    own_words: np.ndarray
    """Sorted vocabulary hashes. Their embeddings are stored after the shared buckets and the all-zero padding row."""
    embeddings: np.ndarray
    taps: np.ndarray
    """Convolution kernels, indexed by window position, filter and dimension; zero beyond a filter's width."""
    biases: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, n_steps: int
    ) -> TextCnn:
        """Train with mini-batch SGD. With a single class the model predicts that class; with no data it predicts 0."""
        rng = np.random.default_rng(0)
        model = cls._seeded(*_find_predictive_words(texts, labels), rng)
        if labels.all() or not labels.any():
            model.weights[:], model.offset = 0, 10.0 if labels.any() else -10.0
            return model
        positive_indices = np.flatnonzero(labels)
        negative_indices = np.flatnonzero(~labels)
        for _ in range(n_steps):
            batch = np.concatenate(
                [
                    rng.choice(positive_indices, BATCH_POSITIVES),
                    rng.choice(negative_indices, BATCH_NEGATIVES),
                ]
            )
            model._descend([model.rows_of(texts[i]) for i in batch], labels[batch])
        return model

    @classmethod
    def _seeded(
        cls, words: np.ndarray, word_probs: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialize small random weights, then connect each word's probability to the output via one width-1 filter.

        Words are assigned to these filters round-robin, so evidence from several words adds up despite max pooling.
        """
        embeddings = rng.normal(
            0, SHARED_ROW_SCALE, (PADDING_ROW + 1 + len(words), DIMENSIONS)
        ).astype(np.float32)
        embeddings[PADDING_ROW] = 0
        order = np.argsort(word_probs)
        logit_deltas = np.maximum(
            np.log(word_probs / (1 - word_probs)) - FIRST_OFFSET, 1
        )
        embeddings[PADDING_ROW + 1 + order, np.arange(len(words)) % DIMENSIONS] = (
            logit_deltas[order] / FIRST_GAIN**2
        )
        kernels = (
            rng.normal(0, 0.1, (max(WIDTHS), len(_FILTER_WIDTHS), DIMENSIONS)) * _IS_TAP
        ).astype(np.float32)
        weights = rng.uniform(0, 0.3, len(_FILTER_WIDTHS))
        kernels[0, :DIMENSIONS], weights[:DIMENSIONS] = (
            FIRST_GAIN * np.eye(DIMENSIONS),
            FIRST_GAIN,
        )
        return cls(
            words,
            embeddings,
            kernels,
            np.full(len(_FILTER_WIDTHS), -0.02),
            weights,
            FIRST_OFFSET,
        )

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each word hash."""
        vocab_indices = find_sorted_indices(self.own_words, words)
        return np.where(
            vocab_indices >= 0,
            PADDING_ROW + 1 + vocab_indices,
            (words % SHARED_BUCKETS).astype(np.int64),
        ).astype(np.int32)

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text, given as an array of embedding row indices."""
        padded, starts = _concat_with_padding(texts)
        pooled = np.full((len(_FILTER_WIDTHS), len(texts)), -np.inf, np.float32)
        for chunk_start in range(0, starts[-1], STRIP_WORDS):
            feature_maps = self._responses(
                padded[chunk_start : chunk_start + STRIP_WORDS + max(WIDTHS) - 1]
            )
            low, high = np.searchsorted(
                starts, [chunk_start + 1, chunk_start + feature_maps.shape[1]]
            ) - [1, 0]
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[low:high] - chunk_start, 0), axis=1
            )
            pooled[:, low:high] = np.maximum(pooled[:, low:high], chunk_max)
        return _sigmoid(
            np.maximum(pooled.T + self.biases, 0) @ self.weights + self.offset
        )

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Compute each filter's convolution output at every position with a full window."""
        vectors = self.embeddings.take(rows, axis=0)
        n_positions = len(rows) - max(WIDTHS) + 1
        return sum(
            kernel_slice @ vectors[shift : shift + n_positions].T
            for shift, kernel_slice in enumerate(self.taps)
        )

    def _descend(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Take one SGD step on the cross-entropy loss. Only each filter's argmax window receives a gradient."""
        padded, starts = _concat_with_padding(texts)
        feature_maps = self._responses(padded)
        max_positions = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(starts, starts[1:])
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(_FILTER_WIDTHS)), max_positions] + self.biases, 0
        )
        errors = (
            LEARNING_RATE
            * (_sigmoid(pooled @ self.weights + self.offset) - labels)
            / len(texts)
        )
        conv_grads = (errors[:, None] * self.weights * (pooled > 0))[:, None, :, None]
        windows = padded[max_positions[:, None, :] + np.arange(max(WIDTHS))[:, None]]
        kernel_grads = (conv_grads * self.embeddings[windows]).sum(axis=0) * _IS_TAP
        lr_scale = np.where(windows > PADDING_ROW, OWN_ROW_RATE / LEARNING_RATE, 1)[
            ..., None
        ]
        np.subtract.at(
            self.embeddings,
            windows,
            (lr_scale * conv_grads * self.taps).astype(np.float32),
        )
        self.embeddings[PADDING_ROW] = 0
        self.taps -= kernel_grads
        self.biases -= conv_grads.sum(axis=0).ravel()
        self.weights -= errors @ pooled
        self.offset -= errors.sum()


def _concat_with_padding(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with padding so no window spans two. Also return their start offsets plus the end offset."""
    padding = np.full(max(WIDTHS) - 1, PADDING_ROW, np.int32)
    starts = np.cumsum([0, *(len(rows) + len(padding) for rows in texts)])
    return (
        np.concatenate(
            [*(part for rows in texts for part in (rows, padding)), padding]
        ),
        starts,
    )


def _sorted_unique(words: np.ndarray) -> np.ndarray:
    sorted_words = np.sort(words)
    return sorted_words[run_start_mask(sorted_words)]


def _find_predictive_words(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted predictive words and the probability that each alone makes a text positive.

    Fits a noisy-OR model by expectation maximization, smoothed with one negative pseudo-count per word. Words that
    occur in only one positive text are indistinguishable from noise and are excluded.
    """
    positive_words = np.concatenate(
        [np.empty(0, np.uint64), *map(_sorted_unique, compress(texts, labels))]
    )
    positive_words.sort()
    words = _sorted_unique(positive_words[~run_start_mask(positive_words)])
    doc_freqs = np.zeros(len(words))
    indices_per_positive = [np.empty(0, np.int32)]
    for text, label in zip(texts, labels):
        indices = find_sorted_indices(words, _sorted_unique(text))
        doc_freqs[indices := indices[indices >= 0]] += 1
        if label:
            indices_per_positive.append(indices.astype(np.int32))
    word_indices = np.concatenate(indices_per_positive)
    text_indices = np.repeat(
        np.arange(len(indices_per_positive), dtype=np.int32),
        [len(indices) for indices in indices_per_positive],
    )

    word_probs = np.full(len(words), 1e-3)
    leak_prob = 0.01
    for _ in range(EVIDENCE_ITERATIONS):
        positive_probs = 1 - (1 - leak_prob) * np.exp(
            np.bincount(text_indices, np.log1p(-word_probs)[word_indices])
        )
        word_probs = (
            word_probs
            * np.bincount(word_indices, 1 / positive_probs[text_indices], len(words))
            / (doc_freqs + 1)
        )
    return words[word_probs >= MIN_EVIDENCE], word_probs[word_probs >= MIN_EVIDENCE]
