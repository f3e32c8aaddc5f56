import math
import random
from collections import Counter

import numpy as np
import pytest

from stormcell.llm import packed_counts
from stormcell.llm.arrays import word_hash
from stormcell.llm.language_model import END, RARE, ClassBigramModel, TrainingConfig
from stormcell.llm.word_classes import (
    NEIGHBOUR_DTYPE,
    WordPartitioner,
    _reassign_classes,
    log_likelihood,
)
from tests.llm.corpus import documents, edge_case_documents, tokenize
from tests.support import assert_rows, collect_rows

WORD_CLASSES = [
    [f"{kind}{n}" for n in range(12)] for kind in ("article", "noun", "verb")
]


def random_sentences(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(20) for words in WORD_CLASSES)


def make_class_lookup(model):
    class_by_hash = dict(
        zip(
            model.lexicon.tokens.tolist(), model.classes[model.lexicon.symbols].tolist()
        )
    )
    if model.joined_classes:
        class_by_hash |= {
            token % 2**64: class_id
            for token, class_id in model.joined_classes.table.collect()
        }
    return lambda token: (
        END if token == "\n" else class_by_hash.get(word_hash(token.encode()), RARE)
    )


def brute_force(train_rows, rows, get_class):
    """Compute reference scores from raw counts, using only the model's class assignments."""
    train_tokens = [
        token for _, text in train_rows for token in (*tokenize(text), "\n")
    ]
    token_counts = Counter(train_tokens)
    classes = [get_class(token) for token in train_tokens]
    bigram_counts = Counter(zip([END, *classes], classes))
    class_counts = Counter(classes)
    successor_counts = Counter(first for first, _ in bigram_counts)
    n_members = Counter([RARE, *map(get_class, token_counts)])
    for doc_id, text in rows:
        tokens, prev_class, score = [*tokenize(text), "\n"], END, 0.0
        for token in tokens:
            class_id = get_class(token)
            smoothed_count = class_counts[class_id] + n_members[class_id] / 2
            prior = smoothed_count / (len(train_tokens) + (len(token_counts) + 1) / 2)
            n_successors = max(successor_counts[prev_class], 1)
            transition = (
                bigram_counts[prev_class, class_id] + n_successors * prior
            ) / (class_counts[prev_class] + n_successors)
            prev_class = class_id
            score = score + math.log10(
                transition * (token_counts[token] + 0.5) / smoothed_count
            )
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 0.1)
                / (len(train_tokens) + 0.1 * (len(token_counts) + 1))
            )
            for token in tokens
        )
        n_known = sum(token in token_counts for token in tokens)
        yield doc_id, len(tokens), n_known, score, unigram_score, 10 ** (
            -score / len(tokens)
        )


@pytest.mark.parametrize("word", range(2, 12))
def test_reassigns_word_to_maximum_likelihood_class(word):
    rng = np.random.default_rng(word)
    bigrams = rng.integers(0, 9, (12, 12)) ** 2
    classes = np.array([0, 1, *rng.integers(2, 6, 10)])

    def count_class_bigrams(target):
        membership = np.eye(6)[np.where(np.arange(12) == word, target, classes)]
        return membership.T @ bigrams @ membership

    sides = ((True, bigrams[word]), (False, bigrams[:, word]))
    neighbours = np.array(
        [(word, other, side, row[other]) for side, row in sides for other in range(12)],
        NEIGHBOUR_DTYPE,
    )
    new_classes = _reassign_classes(
        neighbours, classes, count_class_bigrams(classes[word]), np.ones(12, bool), 2
    )
    assert new_classes[word] == max(
        range(2, 6), key=lambda target: log_likelihood(count_class_bigrams(target))
    )


def test_learns_word_classes_and_matches_brute_force_scores(spark, any_join):
    train_rows = [(n, random_sentences(n)) for n in range(150)] + edge_case_documents()
    fluent_text = random_sentences("held out")
    rows = [
        *train_rows,
        (700, fluent_text),
        (701, " ".join(reversed(fluent_text.split()))),
        (702, "never seen NOUN3"),
    ]
    config = TrainingConfig(n_classes=8, min_gain=1e-4, shipped_words=300)
    model = ClassBigramModel.fit(documents(spark, train_rows), config)
    get_class = make_class_lookup(model)
    scores = collect_rows(model.score(documents(spark, rows)))

    assert_rows(scores, brute_force(train_rows, rows, get_class))
    assert len(model.lexicon.tokens) <= 300 < model.n_distinct and np.allclose(
        model.transitions.sum(axis=1), 1
    )
    assigned_classes = [{get_class(word) for word in words} for words in WORD_CLASSES]
    assert len(set.union(*assigned_classes)) == sum(map(len, assigned_classes))
    perplexity = {row.doc_id: row.perplexity for row in scores}
    assert perplexity[700] < 15 and perplexity[701] > 1000


def test_clusters_all_words_meeting_min_count(spark):
    nouns, verbs = ([f"{kind}{n}" for n in range(2500)] for kind in ("noun", "verb"))
    train_rows = [
        (n, f"the {noun} will {verb} " * 20)
        for n, (noun, verb) in enumerate(zip(nouns, verbs))
    ]
    train_rows.append((-1, "seldom " * 19))
    fluent_rows = [
        (n, f"the {noun} will {verb}")
        for n, (noun, verb) in enumerate(zip(nouns, verbs))
    ]
    swapped_rows = [
        (-1 - n, f"the {verb} will {noun}")
        for n, (noun, verb) in enumerate(zip(nouns, verbs))
    ]
    model = ClassBigramModel.fit(documents(spark, train_rows))
    scores = collect_rows(model.score(documents(spark, fluent_rows + swapped_rows)))

    scores_by_id = {row.doc_id: row.score for row in scores}
    assert all(scores_by_id[n] > scores_by_id[-1 - n] + 1 for n, _ in fluent_rows)
    get_class = make_class_lookup(model)
    assert get_class("seldom") == RARE and RARE not in map(get_class, nouns + verbs)
    assert_rows(scores, brute_force(train_rows, fluent_rows + swapped_rows, get_class))


@pytest.mark.parametrize("shipped_words", [0, 15])
def test_clusters_words_outside_lexicon(spark, any_join, shipped_words):
    train_rows = [(n, f"{random_sentences(n)} once{n}") for n in range(150)]
    rows = [*train_rows, (700, "noun1 noun1 unseen verb2 once3 article4"), (701, None)]
    model = ClassBigramModel.fit(
        documents(spark, train_rows),
        TrainingConfig(n_classes=8, shipped_words=shipped_words),
    )
    get_class = make_class_lookup(model)

    assigned_classes = [{get_class(word) for word in words} for words in WORD_CLASSES]
    assert RARE not in set.union(*assigned_classes) and len(
        set.union(*assigned_classes)
    ) == sum(map(len, assigned_classes))
    assert len(model.lexicon.tokens) <= shipped_words
    assert_rows(
        model.score(documents(spark, rows)), brute_force(train_rows, rows, get_class)
    )


def test_partition_count_scales_with_vocabulary_size_and_token_count():
    assert (
        WordPartitioner.of(100, 10**7).n_slices
        < WordPartitioner.of(400_000, 10**7).n_slices
        < WordPartitioner.of(400_000, 10**9).n_slices
    )


def test_accumulator_sums_packed_counts(monkeypatch):
    monkeypatch.setattr(packed_counts, "UNMERGED_KEYS", 10)
    rng = np.random.default_rng(0)
    accumulator = packed_counts.CountAccumulator()
    expected = Counter()
    for size in range(30):
        keys = np.unique(rng.integers(0, 50, size) ** 11)
        counts = rng.integers(1, 2 << size, len(keys))
        accumulator.add(packed_counts.pack_counts(keys, counts))
        expected.update(dict(zip(keys, counts)))
    assert list(zip(*packed_counts.unpack_counts(accumulator.packed()))) == sorted(
        expected.items()
    )


def test_empty_training_set(spark):
    model = ClassBigramModel.fit(documents(spark, []))
    (row,) = collect_rows(model.score(documents(spark, [(1, "a b")])))
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).isEmpty()
