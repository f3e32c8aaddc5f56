"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stormcell.llm import __main__ as command_line
from stormcell.llm import jobs, plain_sql
from stormcell.workspace import materialize
from tests.llm.corpus import documents, edge_case_documents, random_text, tokenize
from tests.support import assert_rows, collect_rows, read_table_rows


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = [
        (page.page_id, page.url, extract_article_text(page.html))
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert_rows(
        jobs.page_texts(spark, sample_dir), [(*page, len(page[2])) for page in pages]
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    scores_by_id = {
        row.doc_id: row for row in collect_rows(jobs.toxicity_scores(spark, sample_dir))
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in scores_by_id.items()
    )
    labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if scores_by_id[label.doc_id].held_out
    ]
    assert (
        np.mean(
            [scores_by_id[label.doc_id].predicted for label in labels if label.toxic]
        )
        >= 0.75
    )
    assert (
        np.mean(
            [
                scores_by_id[label.doc_id].predicted
                for label in labels
                if not label.toxic
            ]
        )
        <= 0.02
    )


def test_class_bigram_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    words_by_id = {
        row.doc_id: tokenize(row.text)
        for row in read_table_rows(sample_dir, "documents")
    }
    scores = collect_rows(jobs.language_model_scores(spark, sample_dir))
    n_train_tokens = sum(
        len(words) + 1
        for doc_id, words in words_by_id.items()
        if assign_fold(doc_id, 10)
    )
    assert_rows(
        [(row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in scores],
        [
            (doc_id, assign_fold(doc_id, 10) == 0, len(words) + 1, n_train_tokens)
            for doc_id, words in words_by_id.items()
        ],
    )
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.8


def test_contamination_cli_matches_reference_sql(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        [
            "benchmark_contamination",
            f"--data={sample_dir}",
            f"--result={tmp_path}/result",
        ]
    )
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.execute(plain_sql.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_url_labels_are_derived_from_document_labels(spark, tmp_path):
    hosts = "spam.example.org", "good.example.org", "spam.example.com"
    pages = [
        {"page_id": -n, "url": f"http://{hosts[n % 3]}/de/{n}.html?v=1"}
        for n in range(90)
    ]
    labels = [{"doc_id": n, "quality": int(n % 3 == 1), "toxic": 0} for n in range(60)]
    for name, rows in (("pages", pages), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    verdict_counts_df = (
        jobs.url_verdicts(spark, str(tmp_path))
        .groupBy("host", "rule", "verdict")
        .count()
    )
    assert_rows(
        verdict_counts_df,
        zip(hosts, (None, None, "com/"), ("block", "allow", "allow"), (30, 30, 30)),
    )


@pytest.fixture
def side_tables(tmp_path, spark):
    """Write labelled documents, where the made-up word "grumple" is toxic, and a single-item benchmark."""
    tables = {
        "documents": [
            {"doc_id": 100 + n, "text": random_text(n, 40) + " grumple" * (n % 5 == 0)}
            for n in range(200)
        ],
        "labels": [{"doc_id": 100 + n, "toxic": int(n % 5 == 0)} for n in range(200)],
        "benchmark": [{"item_id": 1, "text": random_text("item", 20)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    spark.conf.set(jobs.SURROGATE_KEY_SETTING, "made up for the test")
    yield str(tmp_path)
    spark.conf.unset(jobs.SURROGATE_KEY_SETTING)


def run_stages(spark, rows, side_tables):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, side_tables), name)
        assert docs_df.columns == [
            *corpus_pipeline.COLUMNS,
            *["copy_no"] * (name == "mixing"),
        ]
        yield Counter((row.doc_id, row.text) for row in collect_rows(docs_df))


def test_each_stage_removes_or_rewrites_only_targeted_rows(spark, side_tables):
    toxic = (1, random_text("t", 90) + " grumple")
    contaminated = (2, f"{random_text('c', 50)} {random_text('item', 20)}")
    original = (3, random_text("o", 200))
    near_duplicate = (4, random_text("o", 201))
    with_pii = (5, "write to made.up@example.com")
    rows = [
        toxic,
        contaminated,
        original,
        near_duplicate,
        with_pii,
        *edge_case_documents(),
    ]
    non_toxic, deduplicated, decontaminated, anonymized, mixed = run_stages(
        spark, rows, side_tables
    )
    assert Counter(rows) - non_toxic == Counter([toxic])
    assert non_toxic - deduplicated == Counter(
        [near_duplicate, (8999, random_text("twice", 40)), (None, random_text("p", 30))]
    )
    assert deduplicated - decontaminated == Counter([contaminated])
    assert (
        decontaminated - anonymized == Counter([with_pii])
        and decontaminated.total() == anonymized.total()
    )
    assert mixed.keys() == anonymized.keys() and set(mixed.values()) <= {1, 2}


def test_stages_handle_empty_input(spark, side_tables):
    assert not any(run_stages(spark, [], side_tables))
