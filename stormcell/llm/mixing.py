"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sampling hash, ``draw``. If a source's target is 1.4 times its size, all of
its documents are included once, and those whose hash is below a threshold are included again. The threshold
comes from a histogram of word counts by hash prefix; only the bucket where the budget runs out is refined
using the next bits. Thresholds increase with the budget, so smaller mixtures are subsets of larger ones.

Edge cases: null text has size 0, and a null source is treated as a separate source. A source with no words or
no weight contributes nothing. Rows with the same ``doc_id`` (including null) and text have the same hash, so
they are sampled the same number of times. An empty table produces an empty mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.columns import WORD_PATTERN, null_to_empty, packed, unpacked
from stormcell.operators.joins import SkewAwareLookup
from stormcell.operators.running import with_running_aggregates, with_range_buckets
from stormcell.workspace import materialize, materialize_with_metrics

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


def _sampling_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - SAMPLING_HASH_BITS)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (word count) and ``draw`` (sampling hash) for each row.

    The result is materialized so that words are only counted once.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    return materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _sampling_hash().alias("draw")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .selectExpr("0 AS corpus", "source IS NULL AS unnamed", "source")
    )
    order_by = ["unnamed", "source"]
    ranked = with_running_aggregates(
        with_range_buckets(sources, order_by),
        ["corpus"],
        order_by,
        "slice_no",
        rank=("sum", "1"),
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        weights[F.coalesce("rank", F.lit(0)) % len(weight_cycle)].alias("weight"),
    )


class DataMixture:
    """A sampling plan that sets the number of copies of each document for one or more nested budgets.

    ``sizes`` comes from :func:`compute_document_sizes`, and ``weights`` has ``source`` and ``weight`` columns.
    Each budget is a multiple of the corpus word count. Each source is capped at ``max_repeats`` times its size,
    and any shortfall is redistributed to the other sources by weight. A source's sampled word count differs from
    its target by at most half the size of the document at the threshold (including its duplicate rows).
    """

    def __init__(
        self,
        sizes: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float],
        max_repeats: float,
    ) -> None:
        self._sizes = sizes.select(
            "doc_id", _source_key().alias("source_key"), "size", "draw"
        )
        targets = _compute_targets(
            self._sizes, weights, sorted(set(budgets)), max_repeats
        )
        plan = targets.join(
            _compute_sampling_thresholds(self._sizes, targets),
            ["source_key", "budget"],
            "left",
        )
        self._plan = _build_source_lookup(plan, ["source_key"], "mix-plan")

    def allocation(self) -> DataFrame:
        """Return the source size, source target, ``copies`` and sampled words (``taken``) per row and budget."""
        return self._with_copies(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "source_key.source",
            "budget",
        )

    def documents(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample ``docs`` for one of the planned budgets, returning one row per copy with a 1-based ``copy_no``."""
        with_copies = self._with_copies(
            packed(docs, source_key=_source_key(), draw=_sampling_hash())
        )
        sampled = with_copies.filter(
            (F.col("budget") == budget) & (F.col("copies") > 0)
        )
        exploded = sampled.select(
            "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
        )
        return unpacked(exploded, copy_no=F.col("copy_no"))

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        below_threshold = F.col("draw") < F.coalesce("threshold", F.lit(0))
        return self._plan.join(rows, ["draw"]).withColumn(
            "copies", F.col("passes") + below_threshold.cast("int")
        )


def _build_source_lookup(
    df: DataFrame, join_keys: Sequence[str], label: str
) -> SkewAwareLookup:
    return SkewAwareLookup(
        df,
        join_keys,
        label,
        row_bytes="96 + coalesce(octet_length(source_key.source), 0)",
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute the ``target`` word count and the number of full ``passes`` for each source and budget."""
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * float(max_repeats),
            }
        ),
        "sources",
        n_words="coalesce(sum(source_size), 0)",
    )
    budget_levels = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.lit(_solve_words_per_weight(sources, budget * metrics["n_words"])).alias(
                "level"
            ),
        )
        for budget in budgets
    ]
    target = F.least("cap", F.col("level") * F.col("weight"))
    passes = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    ).cast("int")
    return sources.select("*", F.inline(F.array(*budget_levels))).select(
        "source_key",
        "budget",
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
    )


def _solve_words_per_weight(sources: DataFrame, n_words: float) -> float:
    """Solve for the words per unit of weight at which the capped source allocations sum to ``n_words``."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (n_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (n_words - capped_words) / uncapped_weight


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` per source and budget that samples the words still needed after the full passes."""
    join_keys = ["source_key", "prefix"]
    remainder_expr = "target - passes * source_size AS wanted"
    remainders = targets.selectExpr(
        "source_key", "budget", "0L AS prefix", remainder_expr
    )
    boundaries = _build_source_lookup(
        remainders.filter("wanted > 0"), join_keys, "mix-boundaries"
    )
    window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    for shift in range(SAMPLING_HASH_BITS, 0, -BUCKET_BITS):
        bucket_columns = {
            "prefix": F.shiftright("draw", shift),
            "bucket": F.shiftright("draw", shift - BUCKET_BITS),
        }
        histogram = (
            boundaries.join(sizes.withColumns(bucket_columns), ["draw"])
            .groupBy("source_key", "budget", "wanted", "bucket")
            .agg(
                F.sum("size").alias("n_words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
        )
        preceding_words = F.sum("n_words").over(window) - F.col("n_words")
        boundary_buckets = histogram.withColumn(
            "wanted", F.col("wanted") - preceding_words
        ).filter("wanted >= 0 AND wanted < n_words")
        boundaries = _build_source_lookup(
            boundary_buckets.withColumnRenamed("bucket", "prefix"),
            join_keys,
            "mix-boundaries",
        )
        if boundaries.table.filter("least < greatest").isEmpty():
            break
    return boundaries.table.selectExpr(
        "source_key", "budget", "least + if(2 * wanted >= n_words, 1, 0) AS threshold"
    )
