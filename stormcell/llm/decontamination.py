"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing keeps the minimum k-gram hash in each sliding window. A window shared by a document and a
benchmark item has the same minimum on both sides, so joining on these fingerprints has no false negatives.
Each match is then expanded into its candidate windows. Candidates are compared word by word, so a hash
collision costs time but never causes a false positive. Overlapping matches are merged into spans.

Words are runs of digits, a-z and non-ASCII characters, after lower-casing A-Z. An item shorter than the
window size is treated as a single window of its own length.

Edge cases: a null text has no words. Each document row is evaluated on its own text, even if its ``doc_id``
is null or duplicated. Duplicate items count once. An item with a null ``item_id`` still matches words but
is omitted from ``item_ids``. With an empty benchmark, no document is contaminated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.llm.columns import (
    ascii_lower,
    doc_key,
    indices,
    let,
    null_to_empty,
    packed,
    unpacked,
)
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Short items need denser winnowing. They share these guarantee thresholds, each used only if an item needs it.
SHORT_GUARANTEES = (6, 3, 1)


@dataclass(frozen=True)
class Winnowing:
    """A winnowing scheme under which texts with ``guarantee`` consecutive words in common share a fingerprint."""

    guarantee: int

    @property
    def gram_words(self) -> int:
        return self.guarantee // 2 + 1

    @property
    def window_grams(self) -> int:
        return self.guarantee - self.gram_words + 1

    def grams(self, words: Column) -> Column:
        """Return the hash of the k-gram at each position."""
        starts = indices(F.size(words) - (self.gram_words - 1))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start + 1, self.gram_words))
        )


def _words() -> Column:
    return F.array_remove(
        F.split(ascii_lower(null_to_empty("text")), SEPARATOR_PATTERN), ""
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with the items (``item_id``, ``text``) of ``benchmark``.

    Output columns: ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a matching window; ``spans``,
    the maximal runs of matched words as zero-based, half-open ranges; ``item_ids``, as sorted strings; and
    ``contaminated``, which is true if ``n_hit`` is positive and at least ``threshold_percent`` percent of ``n_words``.
    """
    seeds, overlaps = _find_overlaps(docs, benchmark, window_words, threshold_percent)
    doc_stats = seeds.select("doc_key", "n_words").join(overlaps, "doc_key", "left")
    return (
        docs.select(doc_key().alias("doc_key"))
        .join(doc_stats, "doc_key")
        .selectExpr(
            "doc_key.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(contaminated, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`compute_benchmark_overlap` flags as contaminated, keeping all columns."""
    _, overlaps = _find_overlaps(docs, benchmark, window_words, threshold_percent)
    contaminated_lookup = SkewAwareLookup(
        overlaps.filter("contaminated").select("doc_key"), ["doc_key"], "contaminated"
    )
    return unpacked(
        contaminated_lookup.join(packed(docs, doc_key=doc_key()), how="left_anti")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return seed matches for all documents, and overlap statistics for those with a verified match."""
    texts = docs.select(doc_key().alias("doc_key"), "text")
    window_lookup = _build_window_lookup(benchmark, window_words)
    seeds = _find_seed_matches(texts, window_lookup.table, window_words)
    overlaps = _merged(window_lookup.join(_extended(texts, seeds), ["doc_key"]))
    is_contaminated = 100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    return seeds, overlaps.withColumn("contaminated", is_contaminated).drop("n_words")


def _build_window_lookup(benchmark: DataFrame, window_words: int) -> SkewAwareLookup:
    """Build a lookup of each item's distinct windows, keyed by ``phrase`` and its ``length`` in words."""

    def build_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        starts = indices(F.when(length > 0, F.size(words) - length + 1))
        return F.transform(starts, lambda start: _window_struct(words, start, length))

    item_windows = benchmark.select(
        F.col("item_id").cast("string"), F.inline(let(_words(), build_windows))
    )
    return SkewAwareLookup(
        item_windows.drop("start").distinct(),
        ["phrase", "length"],
        "windows",
        "64 + octet_length(phrase)",
    )


def _window_struct(words: Column, start: Column, length: Column) -> Column:
    phrase = F.array_join(F.slice(words, start + 1, length), " ")
    return F.struct(
        start.alias("start"), length.alias("length"), phrase.alias("phrase")
    )


def _find_seed_matches(
    texts: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return each text's ``n_words`` and the positions (``places``) where a fingerprint matches a benchmark window's."""
    guarantees = [
        window_words,
        *(threshold for threshold in SHORT_GUARANTEES if threshold < window_words),
    ]
    window_guarantee = F.coalesce(
        *(F.when(F.col("length") >= guarantee, guarantee) for guarantee in guarantees)
    )
    windows = windows.withColumn("guarantee", window_guarantee)
    required_guarantees = {
        window_words,
        *windows.agg(F.collect_set("guarantee")).first()[0],
    }
    schemes = [Winnowing(guarantee) for guarantee in sorted(required_guarantees)]

    def compute_first_fingerprint(scheme: Winnowing) -> Column:
        fingerprint = F.array_min(
            F.slice(let(F.split("phrase", " "), scheme.grams), 1, scheme.window_grams)
        )
        return F.when(F.col("guarantee") == scheme.guarantee, fingerprint)

    index_entries = windows.select(
        "guarantee",
        "length",
        F.coalesce(*map(compute_first_fingerprint, schemes)).alias("fingerprint"),
    )
    index = SkewAwareLookup(
        index_entries.distinct(), ["guarantee", "fingerprint"], "index"
    )
    # Keep each text's first row even without a match, since it carries the word count.
    matches = index.join(_winnow_fingerprints(texts, schemes), ["doc_key"], "left")
    matches = matches.filter("length IS NOT NULL OR coalesce(start, 0) = 0")
    seed = F.when(F.col("length").isNotNull(), F.struct("start", "reach", "length"))
    return materialize(
        matches.groupBy("doc_key", "n_words").agg(F.collect_set(seed).alias("places")),
        "seeds",
    )


def _winnow_fingerprints(texts: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    """Return each selected ``fingerprint`` with the ``start`` of the first window in which it is the minimum hash.

    Ties go to the rightmost hash, so a fingerprint stays selected for at most ``reach`` windows. A text shorter
    than a k-gram yields one row with a null ``start`` and ``fingerprint``.
    """

    def hash_kgrams(words: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    F.size(words).cast("bigint").alias("n_words"),
                    F.lit(scheme.guarantee).alias("guarantee"),
                    F.lit(scheme.window_grams).alias("reach"),
                    scheme.grams(words).alias("grams"),
                )
                for scheme in schemes
            )
        )

    max_window_grams = max(scheme.window_grams for scheme in schemes)
    window_hashes = ", ".join(
        f"if({offset} < reach, get(grams, start + {offset}), NULL)"
        for offset in range(max_window_grams)
    )
    new_min_entered = "fingerprint = get(grams, start + reach - 1)"
    old_min_exited = "get(grams, start - 1) < fingerprint"
    return (
        texts.select("doc_key", F.inline_outer(let(_words(), hash_kgrams)))
        .selectExpr("*", "posexplode_outer(grams) AS (start, gram)")
        .selectExpr("*", f"least(gram, {window_hashes}) AS fingerprint")
        .filter(
            f"coalesce(start, 0) = 0 OR start + reach <= size(grams) AND ({new_min_entered} OR {old_min_exited})"
        )
        .drop("gram", "grams")
    )


def _extended(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Expand seed matches into one row per candidate window. Only texts with a seed match are tokenized again."""

    def build_windows(words: Column) -> Column:
        def expand_seed(seed: Column) -> Column:
            return F.transform(
                indices(seed["reach"]),
                lambda offset: _window_struct(
                    words, seed["start"] + offset, seed["length"]
                ),
            )

        return F.flatten(F.transform("places", expand_seed))

    candidate_lookup = SkewAwareLookup(
        seeds.filter("size(places) > 0"),
        ["doc_key"],
        "suspects",
        "96 + 40 * size(places)",
    )
    return candidate_lookup.join(texts).select(
        "doc_key", "n_words", F.inline(let(_words(), build_windows))
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Aggregate matching windows into each text's matched word count, merged spans and item ids."""

    def summarize_matches(positions: Column) -> Column:
        span_starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        span_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        spans = F.zip_with(
            span_starts,
            span_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )
        return F.struct(
            F.size(positions).cast("bigint").alias("n_hit"), spans.alias("spans")
        )

    doc_matches = matches.groupBy("doc_key", "n_words").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    window_positions = F.transform(
        "windows",
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    matched_positions = F.sort_array(F.array_distinct(F.flatten(window_positions)))
    return doc_matches.select(
        "doc_key",
        "n_words",
        "item_ids",
        F.inline(F.array(let(matched_positions, summarize_matches))),
    )
