"""Jobs that apply the corpus operators, with their production parameters, to the tables in ``data_dir``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, with ``quality`` and ``toxic`` (0 or 1), for a subset of documents
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from the corpus
- ``pages``: ``page_id``, ``url``, ``html``
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm import (
    decontamination,
    html_extraction,
    mixing,
    near_duplicates,
    pii,
    repeats,
    toxicity,
    url_filter,
)
from stormcell.llm.columns import assign_fold
from stormcell.llm.fingerprints import compare_versions
from stormcell.llm.labelled_pages import generate_labelled_pages
from stormcell.llm.language_model import ClassBigramModel
from stormcell.llm.minhash import SimilarityConfig
from stormcell.sources.tables import read_table, repartition_if_skewed

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
# Static URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# A page's URL path ends with the id of its document.
DOC_ID_PATH_PATTERN = r"/(\d+)(?:\.html|/)?$"
SURROGATE_KEY_SETTING = "spark.stormcell.surrogates.secret"
INSECURE_DEFAULT_KEY = "not secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_skewed(read_table(spark, data_dir, "documents"), "doc_id")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates, or an insecure default that is only suitable for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so surrogates are made with a public key",
            stacklevel=2,
        )
    return key or INSECURE_DEFAULT_KEY


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return assign_fold("doc_id", n_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a classifier trained on the built-in labelled pages."""
    pages = repartition_if_skewed(read_table(spark, data_dir, "pages"), "page_id")
    classifier = html_extraction.fit_block_classifier(generate_labelled_pages())
    return html_extraction.extract_main_text(pages, classifier).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to rules mined from labelled documents' URLs.

    A page is labelled ``block`` for rule mining if its document is toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_filter.extract_path(F.col("url")), DOC_ID_PATH_PATTERN, 1
    ).try_cast("bigint")
    should_block = F.expr("toxic = 1 OR quality = 0")
    verdict = F.when(should_block, url_filter.BLOCK).when(
        ~should_block, url_filter.ALLOW
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", verdict.alias("verdict")
    )
    mined_rules = url_filter.mine_rules(
        pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    )
    static_rules = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(verdict, host, path)"
    )
    return url_filter.classify_urls(pages, static_rules, mined_rules).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of two folds and holding out the third for evaluation.

    ``predicted`` uses the default threshold for all languages, while ``rejected`` uses per-language thresholds.
    """
    is_held_out = _is_in_fold(1, 3)
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.classify_toxicity(
        docs, toxicity.fit_classifier(docs, labels), labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class bigram model and its unigram baseline.

    The model is trained on nine of ten folds.
    """
    is_held_out = _is_in_fold(0, 10)
    docs = read_documents(spark, data_dir)
    model = ClassBigramModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, and report the kinds of entities replaced."""
    pseudonymized = pii.replace_entities(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        "n_chars",
        F.size("kinds").cast("bigint").alias("n_replaced"),
        "kinds",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document deduplication results after removing 50-byte substrings that occur in earlier documents."""
    return repeats.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, which can be stored and compared with that of a later version."""
    return compare_versions(read_documents(spark, data_dir), "text", {}).select(
        "doc_id", "fingerprint"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def build_standard_mix(docs: DataFrame) -> mixing.DataMixture:
    """Build a mixture 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two repeats."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.DataMixture(
        sizes,
        mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS),
        [MIX_BUDGET],
        MIX_MAX_REPEATS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, along with its source's size and target."""
    return (
        build_standard_mix(read_documents(spark, data_dir)).allocation().drop("budget")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-word benchmark windows, and flag documents with at least 5% overlap."""
    overlap = decontamination.compute_benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
