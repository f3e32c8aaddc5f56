"""A class-based bigram language model: P(word | previous) = P(class | previous class) * P(word | class).

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Tokens are
identified by a 64-bit hash. Every training token is counted, and the counts stay in a table regardless of
vocabulary size. Exchange clustering (see ``word_classes``) assigns a class to every word that occurs at least
``min_count`` times. Rarer words share a single class, in which each still has its own probability, as does the
unknown word. Transitions use Witten-Bell interpolation, and emissions use additive smoothing with a pseudocount
of 0.5.

Edge cases: null text is treated as empty, so it contains only the end token. Each row is counted and scored
independently, even if its ``doc_id`` is null or duplicated. A model trained on no texts has an empty vocabulary
but still returns finite scores.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.llm.arrays import (
    TokenizedTexts,
    split_batches,
    find_sorted_indices,
    word_hash,
)
from stormcell.llm.columns import null_to_empty
from stormcell.llm.word_classes import BLOCK_SCHEMA, WordPartitioner, exchange_classes
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize

END_TOKEN = np.uint64(word_hash(b"\n"))
# Reserved symbol IDs, also used as class IDs. Clustered words follow: lexicon words by frequency, then the rest.
END, RARE, N_FIXED = 0, 1, 2
EMISSION_PRIOR = 0.5
UNIGRAM_PRIOR = 0.1
MAX_KEYS_IN_MEMORY = 1 << 20
NUMBERING_BUCKETS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    n_classes: int = 64
    min_count: int = 20
    """Minimum number of occurrences for a word to be included in exchange clustering."""
    min_gain: float = 0.02
    """Clustering stops when a pass over the words would reduce perplexity by less than this fraction."""
    shipped_words: int = 1 << 19
    """Maximum number of words sent to every task. The rest are joined, and are still counted and clustered."""


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent ``tokens``, sorted. ``counts`` and ``symbols`` end with a default entry for other tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the tokens with their counts and symbols, in text order."""
        words = _append_end_tokens(TokenizedTexts.of(texts))
        indices = find_sorted_indices(self.tokens, words.distinct)
        symbols = np.where(words.distinct == END_TOKEN, END, self.symbols[indices])
        return words, self.counts[indices][words.ids], symbols[words.ids]


@dataclass(frozen=True)
class ClassBigramModel:
    vocabulary: SkewAwareLookup
    """``token`` and ``count`` of every distinct training token."""
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    joined_classes: SkewAwareLookup | None
    """``token`` and ``class`` of clustered words that are not in the lexicon, if any."""
    classes: np.ndarray
    """The class of each symbol."""
    transitions: np.ndarray
    """Transition probabilities from the previous class (row) to the next class (column)."""
    class_weights: np.ndarray
    """Total smoothed word count for each class."""

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> ClassBigramModel:
        """Train a model on the ``text`` column of ``docs``."""
        texts = docs.select(null_to_empty("text").alias("text"))

        def tokenize(batch: pa.Array) -> np.ndarray:
            words = _append_end_tokens(TokenizedTexts.of(batch))
            return words.distinct.view(np.int64)[words.ids]

        vocabulary = SkewAwareLookup(
            _count_keys(texts, tokenize).withColumnRenamed("key", "token"),
            ["token"],
            "vocabulary",
        )
        n_tokens, n_distinct, n_clustered, min_lexicon_count = (
            _compute_vocabulary_stats(vocabulary.table, config)
        )
        lexicon = _build_lexicon(
            vocabulary.table.filter(F.col("count") >= min_lexicon_count).toArrow(),
            config,
        )
        n_symbols = N_FIXED + n_clustered
        n_lexicon_symbols = int(lexicon.symbols.max()) + 1
        symbol_lookup = None
        if n_lexicon_symbols < n_symbols:
            out_of_lexicon = vocabulary.table.filter(
                _is_clustered(config) & (F.col("count") < min_lexicon_count)
            )
            symbol_lookup = SkewAwareLookup(
                _assign_symbols(out_of_lexicon, n_lexicon_symbols), ["token"], "symbols"
            )

        partitioner = WordPartitioner.of(n_symbols, n_tokens)
        bigrams = _count_bigram_blocks(texts, lexicon, symbol_lookup, partitioner)
        classes, counts = exchange_classes(
            bigrams, partitioner, N_FIXED, config.n_classes, config.min_gain
        )
        joined_classes = (
            _build_class_lookup(symbol_lookup.table, classes) if symbol_lookup else None
        )
        class_sizes = np.bincount(classes, minlength=config.n_classes)
        class_sizes[RARE] += max(n_distinct - (n_symbols - 1), 0)
        class_weights = counts.sum(axis=0) + EMISSION_PRIOR * class_sizes
        transitions = _smooth_witten_bell(counts, class_weights / class_weights.sum())
        return cls(
            vocabulary,
            n_tokens,
            n_distinct,
            lexicon,
            joined_classes,
            classes,
            transitions,
            class_weights,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``unigram_score`` for each row.

        ``score`` is the log10 probability of the text. ``unigram_score`` is a baseline: the log10 probability
        under a unigram model with add-0.1 smoothing.
        """
        partial_scores = self._without_unshipped(docs).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores, "scores")
        tokens = partial_scores.select(
            "row_no", F.explode("unshipped.token").alias("token")
        )
        counts = self.vocabulary.join(tokens, ["row_no"])
        corrections = counts.groupBy("row_no").agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(1 + F.col("count") / EMISSION_PRIOR)).alias("gain"),
            F.sum(F.log10(1 + F.col("count") / UNIGRAM_PRIOR)).alias("unigram_gain"),
        )
        if self.joined_classes:
            partial_scores = partial_scores.join(
                self._class_gains(partial_scores), "row_no", "left"
            )
            partial_scores = partial_scores.withColumn(
                "score", F.expr("score + coalesce(class_gain, 0)")
            )
        return (
            partial_scores.drop("unshipped")
            .join(corrections, "row_no", "left")
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_known + coalesce(n_found, 0) AS n_known",
                "score + coalesce(gain, 0) AS score",
                "unigram_score + coalesce(unigram_gain, 0) AS unigram_score",
            )
            .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )

    def _class_gains(self, partial_scores: DataFrame) -> DataFrame:
        """Compute the score correction per ``row_no`` for clustered words that are not in the lexicon.

        These words are reassigned from ``RARE`` to their actual classes, from left to right.
        """
        weights = self.class_weights
        probs = np.divide(
            self.transitions,
            weights,
            out=np.ones_like(self.transitions),
            where=weights > 0,
        )
        log_probs = F.from_json(
            F.lit(json.dumps(np.log10(probs).tolist())), "array<array<double>>"
        )

        def score_transitions(class_id: Column) -> Column:
            return (
                log_probs[F.col("before")][class_id]
                + log_probs[class_id][F.col("after")]
            )

        words = self.joined_classes.join(
            partial_scores.select("row_no", F.inline("unshipped")), ["row_no"]
        )
        window = "OVER (PARTITION BY row_no ORDER BY place)"
        prev_class = F.expr(
            f"if(lag(place) {window} = place - 1, lag(class) {window}, before)"
        )
        gain = score_transitions(F.col("class")) - score_transitions(F.lit(RARE))
        return (
            words.withColumn("before", prev_class)
            .groupBy("row_no")
            .agg(F.sum(gain).alias("class_gain"))
        )

    def _without_unshipped(self, docs: DataFrame) -> DataFrame:
        """Score texts treating out-of-lexicon tokens as unknown, and list those tokens with their adjacent classes."""
        lexicon = self.lexicon
        classes = self.classes
        transitions = self.transitions
        class_weights = self.class_weights
        log_total = math.log10(self.n_tokens + UNIGRAM_PRIOR * (self.n_distinct + 1))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words, counts, symbols = lexicon.read(batch["text"])
                class_ids = classes[symbols]
                starts = words.offsets[:-1]
                n_tokens = np.diff(words.offsets)
                probs = (
                    transitions[np.roll(class_ids, 1), class_ids]
                    * (counts + EMISSION_PRIOR)
                    / class_weights[class_ids]
                )
                n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
                indices = np.flatnonzero(counts == 0)
                context = np.array(
                    [
                        indices,
                        class_ids[indices - 1],
                        class_ids[(indices + 1) % len(class_ids)],
                    ],
                    np.int32,
                )
                tokens = words.distinct.view(np.int64)[words.ids[indices]]
                out_of_lexicon = pa.StructArray.from_arrays(
                    [tokens, *context], ["token", "place", "before", "after"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": n_tokens,
                        "n_known": n_known,
                        "score": np.add.reduceat(np.log10(probs), starts),
                        "unigram_score": np.add.reduceat(
                            np.log10(counts + UNIGRAM_PRIOR) - log_total, starts
                        ),
                        "unshipped": pa.ListArray.from_arrays(
                            np.cumsum([0, *(n_tokens - n_known)]), out_of_lexicon
                        ),
                    }
                )

        score_fields = (
            "n_tokens bigint, n_known bigint, score double, unigram_score double"
        )
        texts = docs.select(
            F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        out_of_lexicon_field = (
            "unshipped array<struct<token bigint, place int, before int, after int>>"
        )
        return texts.mapInArrow(
            score_batches, f"doc_id bigint, {score_fields}, {out_of_lexicon_field}"
        )


def _append_end_tokens(words: TokenizedTexts) -> TokenizedTexts:
    """Append the end token to each text. It also serves as the context for the next text's first word."""
    ids = np.insert(words.ids, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        np.append(words.distinct, END_TOKEN),
        ids,
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each ``key``. Each task pre-aggregates about ``MAX_KEYS_IN_MEMORY`` keys at a time."""

    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["key", "count"],
        )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(extract_keys(batch["text"]))
            if sum(map(len, buffer)) >= MAX_KEYS_IN_MEMORY:
                yield count_buffered_keys(buffer)
                buffer = []
        if buffer:
            yield count_buffered_keys(buffer)

    return (
        texts.mapInArrow(count_partition_keys, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_bigram_blocks(
    texts: DataFrame,
    lexicon: _Lexicon,
    symbol_lookup: SkewAwareLookup | None,
    partitioner: WordPartitioner,
) -> DataFrame:
    """Count all symbol bigrams for exchange clustering. ``symbol_lookup`` holds any symbols not in the lexicon."""
    is_lexicon_complete = symbol_lookup is None

    def extract_resolved_bigrams(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        _, counts, symbols = lexicon.read(batch["text"])
        resolved = (
            slice(None)
            if is_lexicon_complete
            else (counts > 0) & np.roll(counts > 0, 1)
        )
        return np.roll(symbols, 1)[resolved], symbols[resolved]

    def extract_unresolved_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, counts, symbols = lexicon.read(batch["text"])
            tokens = words.distinct.view(np.int64)[words.ids]
            indices = np.flatnonzero((counts == 0) | np.roll(counts == 0, 1))
            yield pa.record_batch(
                [
                    indices,
                    tokens[indices - 1],
                    symbols[indices - 1],
                    tokens[indices],
                    symbols[indices],
                ],
                ["place", "first_token", "first", "second_token", "second"],
            )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partitioner.blocks(
            (batch["first"].to_numpy(), batch["second"].to_numpy()) for batch in batches
        )

    blocks = texts.mapInArrow(
        lambda batches: partitioner.blocks(
            map(extract_resolved_bigrams, split_batches(batches))
        ),
        BLOCK_SCHEMA,
    )
    if is_lexicon_complete:
        return blocks
    schema = "place bigint, first_token bigint, first bigint, second_token bigint, second bigint"
    bigrams = texts.mapInArrow(extract_unresolved_bigrams, schema)
    for side in ("first", "second"):
        bigrams = materialize(
            bigrams.withColumnRenamed(f"{side}_token", "token"), "bigrams"
        )
        bigrams = symbol_lookup.join(bigrams, ["place"], "left")
        bigrams = bigrams.withColumn(side, F.coalesce("symbol", side)).drop(
            "token", "symbol"
        )
    return blocks.unionByName(
        bigrams.select("first", "second").mapInArrow(count_bigrams, BLOCK_SCHEMA)
    )


def _is_clustered(config: TrainingConfig) -> Column:
    return (F.col("count") >= config.min_count) & (
        F.col("token") != int(END_TOKEN.view(np.int64))
    )


def _assign_symbols(words: DataFrame, first_symbol: int) -> DataFrame:
    """Assign each ``token`` a consecutive ``symbol`` ID, starting at ``first_symbol``.

    Only the bucket counts are shuffled to a single partition.
    """
    words = words.selectExpr("token", f"pmod(token, {NUMBERING_BUCKETS}) AS bucket")
    bucket_counts = words.groupBy("bucket").count()
    offsets = bucket_counts.selectExpr(
        "bucket", f"{first_symbol} + sum(count) OVER (ORDER BY bucket) - count AS start"
    )
    symbol_expr = (
        "start + row_number() OVER (PARTITION BY bucket ORDER BY token) - 1 AS symbol"
    )
    return words.join(F.broadcast(offsets), "bucket").selectExpr("token", symbol_expr)


def _build_class_lookup(symbols: DataFrame, classes: np.ndarray) -> SkewAwareLookup:
    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            class_ids = classes[batch["symbol"].to_numpy()].astype(np.int32)
            yield pa.record_batch({"token": batch["token"], "class": class_ids})

    return SkewAwareLookup(
        symbols.mapInArrow(assign_classes, "token bigint, class int"),
        ["token"],
        "classes",
    )


def _compute_vocabulary_stats(
    vocabulary: DataFrame, config: TrainingConfig
) -> tuple[int, int, int, int]:
    """Return the total, distinct and clustered token counts, and the frequency cutoff implied by ``shipped_words``.

    All four are derived from the count-of-counts table, which is small: N tokens have fewer than sqrt(2N)
    distinct counts.
    """
    histogram = vocabulary.groupBy("count").agg(
        F.count("*").alias("n_words"),
        F.count_if(_is_clustered(config)).alias("n_clustered"),
    )
    cumulative = histogram.selectExpr(
        "*", "sum(n_words) OVER (ORDER BY count DESC) AS n_reaching"
    )
    cutoff_expr = f"max(if(n_reaching > {config.shipped_words}, count + 1, NULL))"
    agg_exprs = (
        "sum(count * n_words)",
        "sum(n_words)",
        "sum(n_clustered)",
        cutoff_expr,
    )
    return cumulative.selectExpr(
        *(f"coalesce({expr}, 0)" for expr in agg_exprs)
    ).first()


def _build_lexicon(frequent_words: pa.Table, config: TrainingConfig) -> _Lexicon:
    tokens = frequent_words["token"].to_numpy().view(np.uint64)
    tokens, counts = (
        np.sort(tokens),
        frequent_words["count"].to_numpy()[np.argsort(tokens)],
    )
    ranked = np.argsort(-counts, kind="stable")
    ranked = ranked[
        (counts[ranked] >= config.min_count) & (tokens[ranked] != END_TOKEN)
    ]
    symbols = np.full(len(tokens) + 1, RARE)
    symbols[ranked] = N_FIXED + np.arange(len(ranked))
    return _Lexicon(tokens, np.append(counts, 0), symbols)


def _smooth_witten_bell(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    """Convert each row of ``counts`` to probabilities using Witten-Bell interpolation.

    Rows with more distinct successors give more weight to ``backoff_probs``.
    """
    n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    return (counts + n_successors * backoff_probs) / (
        counts.sum(axis=1, keepdims=True) + n_successors
    )
