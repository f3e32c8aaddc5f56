"""Five-stage pipeline that builds a training mix from raw documents, materializing the output of each stage.

Every stage takes a session, the previous stage's output and the input table directory, and returns rows with
the ``documents`` schema. The last stage adds ``copy_no``, since the mix upsamples some documents.
See each stage's operator for how null, empty and duplicate values are handled. Extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.llm import decontamination, jobs, near_duplicates, pii, toxicity
from stormcell.sources.tables import read_table
from stormcell.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic documents using per-language thresholds."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_classifier(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs.select(*COLUMNS), model, labels)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of texts that share 80% of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from benchmark items."""
    return decontamination.drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (names, addresses, numbers and secrets) with surrogate values."""
    return pii.replace_entities(
        docs.select(*COLUMNS), jobs.get_surrogate_key(spark)
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, emitting zero, one or two copies of each."""
    docs = docs.select(*COLUMNS)
    return jobs.build_standard_mix(docs).documents(docs, jobs.MIX_BUDGET)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
