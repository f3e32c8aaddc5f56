"""Toxicity filtering with a CNN text classifier and per-language thresholds.

The classifier (see ``text_cnn``) is trained on a bounded sample of labelled texts and scores full texts, using
only their words as features. Thresholds are calibrated on all labelled rows.

Edge cases: null text is scored as an empty string. Null labels are ignored, and conflicting labels resolve to 1.
Rows with a null ``doc_id`` are unlabelled, and rows that share a ``doc_id`` are scored independently. A null
language is treated as a separate language, and languages without labels use the default threshold. If there are
no toxic training examples, all scores are close to 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.arrays import TokenizedTexts, split_batches
from stormcell.llm.columns import doc_key, null_to_empty, packed, unpacked
from stormcell.llm.text_cnn import TextCnn
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize

PUNCTUATION_PATTERN = r"[[^ a-z]&&[\p{P}\p{S}\p{Z}]]"
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 40 << 20
TRAINING_STEPS = 800
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
# L1 penalty for deviating from the default threshold, in misclassifications per unit of distance.
THRESHOLD_REGULARIZATION = 10


def _normalized_text() -> Column:
    return F.regexp_replace(
        F.lower(null_to_empty("text")), PUNCTUATION_PATTERN, " "
    ).alias("text")


def _language_key() -> Column:
    return F.struct(F.col("lang").cast("string").alias("lang"))


def _join_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join ``rows`` to the deduplicated labels on ``doc_key.doc_id``, adding ``is_toxic``."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) = 1 AS is_toxic"))
    )
    return rows.withColumn("doc_id", F.col("doc_key.doc_id")).join(doc_labels, "doc_id")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    n_steps: int = TRAINING_STEPS,
) -> TextCnn:
    """Train a classifier on a sample of the distinct texts in ``docs``, using ``labels`` (``doc_id``, ``toxic``).

    Texts are sampled by hash and never truncated. The sample is capped at ``sample_rows`` texts and
    ``sample_bytes`` bytes, with both limits split evenly between the two classes.
    """
    texts = docs.select(doc_key().alias("doc_key"), "text")
    labelled = _join_labels(
        texts.select("doc_key", F.octet_length(null_to_empty("text")).alias("n_bytes")),
        labels,
    )
    deduplicated = labelled.groupBy("is_toxic", "doc_key.text_hash", "n_bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize(deduplicated, "labelled")
    by_label = deduplicated.filter("is_toxic"), deduplicated.filter("NOT is_toxic")
    toxic, clean = (df.orderBy("text_hash").limit(sample_rows // 2) for df in by_label)
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("is_toxic").orderBy("text_hash")
    )
    sampled_keys = (
        toxic.union(clean)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(f"bytes_so_far <= {sample_bytes // 2}")
    )
    sampled_keys = F.broadcast(
        sampled_keys.select(
            F.struct("doc_id", "text_hash").alias("doc_key"), "is_toxic"
        )
    )

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = pa.array(
                [
                    hashes.tobytes()
                    for hashes in TokenizedTexts.of(batch["text"]).per_text()
                ]
            )
            yield batch.drop_columns("text").append_column("words", words)

    sample = texts.join(sampled_keys, "doc_key").select(
        "doc_key.text_hash", "is_toxic", _normalized_text()
    )
    sample = sample.mapInArrow(
        hash_words, "text_hash bigint, is_toxic boolean, words binary"
    ).distinct()
    rows = sorted(sample.toLocalIterator())
    words = [np.frombuffer(row.words, np.uint64) for row in rows]
    return TextCnn.fit(words, np.array([row.is_toxic for row in rows], bool), n_steps)


def classify_toxicity(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` for each row of ``docs``.

    Thresholds are calibrated per language on the rows that have a label in ``labels``.
    """
    return _score_and_flag(docs, model, labels).select(
        "doc_key.doc_id", "language.lang", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`classify_toxicity` rejects, preserving all columns."""
    join_keys = ["doc_key", "language"]
    rejected = SkewAwareLookup(
        _score_and_flag(docs, model, labels)
        .filter("rejected")
        .select(*join_keys)
        .distinct(),
        join_keys,
        "rejected",
        "96",
    )
    return unpacked(
        rejected.join(
            packed(docs, doc_key=doc_key(), language=_language_key()), how="left_anti"
        )
    )


def _score_and_flag(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            row_indices = np.split(
                model.rows_of(words.distinct)[words.ids], words.offsets[1:-1]
            )
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.scores(row_indices))
            )

    texts = docs.select(
        doc_key().alias("doc_key"),
        _language_key().alias("language"),
        _normalized_text(),
    )
    schema = texts.drop("text").withColumn("score", F.lit(None).cast("double")).schema
    scores = materialize(texts.mapInArrow(score_batches, schema), "scores")
    thresholds = SkewAwareLookup(
        calibrate_thresholds(_join_labels(scores, labels)), ["language"], "thresholds"
    )
    with_thresholds = thresholds.join(scores, ["doc_key"], "left").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def calibrate_thresholds(examples: DataFrame) -> DataFrame:
    """Use a ``score`` histogram to find the ``threshold`` with the lowest regularized error per ``language``."""
    histogram = examples.groupBy(
        "language", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(
        F.count_if("is_toxic").alias("n_toxic"),
        F.count_if(~F.col("is_toxic")).alias("n_clean"),
    )
    candidates = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", (F.col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(F.expr("sum(if(step < cut, n_toxic, n_clean)) AS n_errors"))
    )
    cost = F.col("n_errors") + THRESHOLD_REGULARIZATION * F.abs(
        F.col("threshold") - DEFAULT_THRESHOLD
    )
    return candidates.groupBy("language").agg(
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold")
    )
