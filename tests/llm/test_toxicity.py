import numpy as np

from stormcell.llm import text_cnn
from stormcell.llm.text_cnn import PADDING_ROW, TextCnn
from stormcell.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
)
from stormcell.workspace import create_small_df
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_scores_match_reference_convolution_across_chunks(monkeypatch):
    monkeypatch.setattr(text_cnn, "STRIP_WORDS", 7)
    rng = np.random.default_rng(0)
    model = TextCnn._seeded(np.empty(0, np.uint64), np.empty(0), rng)
    model.embeddings[:PADDING_ROW] *= 10
    texts = [rng.integers(0, PADDING_ROW, length) for length in (0, 5, 1, 40, 0, 3, 12)]
    for token_ids, score in zip(texts, model.scores(texts), strict=True):
        vectors = model.embeddings[[*token_ids, *[PADDING_ROW] * 4]]
        conv_outputs = [
            np.einsum("pd,pfd->f", vectors[start : start + 3], model.taps)
            for start in range(len(token_ids) + 2)
        ]
        logit = (
            np.maximum(np.max(conv_outputs, axis=0) + model.biases, 0) @ model.weights
            + model.offset
        )
        assert np.isclose(score, 1 / (1 + np.exp(-logit)), atol=1e-5)


def test_cnn_learns_labels_determined_only_by_word_order(monkeypatch):
    monkeypatch.setattr(text_cnn, "OWN_ROW_RATE", 0.3)
    texts = [
        np.array([100 + n, *((1, 2) if n % 2 else (2, 1)), 900 + n], np.uint64)
        for n in range(240)
    ]
    labels = np.arange(240) % 2 == 1
    model = TextCnn.fit(texts[:200], labels[:200], n_steps=800)
    assert (
        (model.scores([model.rows_of(words) for words in texts[200:]]) >= 0.7)
        == labels[200:]
    ).all()


def test_classifies_full_text_and_preserves_edge_case_rows(spark):
    # "grumple" is a made-up insult.
    rows = [
        (n, random_text(n, 40) + " Grumple!" * (n % 5 == 0), "en") for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (201, None),
        (None, 1),
        (5000, 1),
    ]
    rows += [
        (400, random_text("long", 60_000) + ",grumple", "unlabelled"),
        (None, "GRUMPLE"),
        *edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    labels = create_small_df(spark, labels, LABELS_SCHEMA)
    model = fit_classifier(docs_df, labels, sample_rows=200, n_steps=200)
    predictions = collect_rows(classify_toxicity(docs_df, model, labels))
    assert all(0 <= row.score <= 1 for row in predictions)
    expected = [(row[0], "grumple" in (row[1] or "").lower()) for row in rows]
    assert_rows([(row.doc_id, row.rejected) for row in predictions], expected)
    non_toxic_df = drop_toxic(docs_df, model, labels)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows(
        non_toxic_df.select("doc_id", "score"),
        [(doc_id, "extra") for doc_id, is_toxic in expected if not is_toxic],
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"plain": (0.1, 0.9), "faint": (0.1, 0.405), None: (0.805, 0.95)}
    rows = [
        ({"lang": lang}, score, bool(n))
        for lang, pair in scores.items()
        for n, score in enumerate(pair)
    ] * 10
    examples_df = create_small_df(
        spark, rows, "language struct<lang: string>, score double, is_toxic boolean"
    )
    thresholds_df = calibrate_thresholds(examples_df).select(
        "language.lang", "threshold"
    )
    assert_rows(thresholds_df, [("plain", 0.7), ("faint", 0.4), (None, 0.81)])


def test_empty_input(spark):
    docs_df = documents(spark, [])
    labels_df = create_small_df(spark, [], LABELS_SCHEMA)
    model = fit_classifier(docs_df, labels_df)
    assert (
        model.scores([np.arange(5)]) < 0.01
        and classify_toxicity(docs_df, model, labels_df).isEmpty()
    )
