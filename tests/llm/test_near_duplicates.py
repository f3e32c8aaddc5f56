import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stormcell.llm import jobs
from stormcell.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    compute_minhash_samples,
    compute_odd_sketches,
)
from stormcell.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    sample_documents,
    tokenize,
)
from tests.support import assert_rows


def brute_force(rows, config):
    def make_shingles(words):
        width = min(config.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    shingle_sets = [
        {" ".join(shingle) for shingle in make_shingles(tokenize(row[1]))}
        for row in rows
    ]
    groups = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 100 * min_size >= config.percent * max_size:
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_shared >= config.percent * (min_size + max_size - n_shared):
                groups[groups == groups[b]] = groups[a]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[member][0] for member in np.flatnonzero(groups == group)]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield row[0], len(shingles), min_id, row[0] == min_id


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_odd_sketches_estimate_high_similarities():
    config = SimilarityConfig(1, 85)
    texts = [
        " ".join(map(str, range(start, start + 1000))) for start in range(0, 2000, 50)
    ]
    sketches = compute_odd_sketches(
        compute_minhash_samples(config.shingle_sets(pa.array(texts)))
    )
    errors = estimate_similarity(sketches[:-1], sketches[1:]) - 950 / 1050
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03
    assert config.is_plausible(sketches[0], sketches[[0, 1, 10, 30]]).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_grouping_handles_large_clusters_transitive_matches_threshold_and_edge_cases(
    spark, any_join
):
    base_text = random_text("crowd", 150)
    tokens = [f"n{n}" for n in range(400)]
    rows = [(500 - n, apply_random_edits(base_text, n, n % 8)) for n in range(160)]
    rows += [
        (1000 + n * 7 % 20, " ".join(tokens[5 * n : 5 * n + 100])) for n in range(20)
    ]
    rows += [(1, " ".join(tokens[300:322])), (2, " ".join(tokens[300:319]))]
    rows += [(3, " ".join(tokens[350:371])), (4, " ".join(tokens[350:368]))]
    rows += [
        (5, "Two words"),
        (6, "two\tWORDS "),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        *edge_case_documents(),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(3, 85), block_vertices=16
    )
    assert_rows(groups_df, brute_force(rows, SimilarityConfig(3, 85)))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = sample_documents(sample_dir)
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows)),
        brute_force(rows, SimilarityConfig(5, 80)),
    )
    assert_rows(
        jobs.near_duplicate_documents(spark, sample_dir),
        brute_force(rows, SimilarityConfig(3, 85)),
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = random_text(1, 200)
    rows = [(3, text), (2, apply_random_edits(text, 1, 1)), (None, text)]
    rows += [(4, "same"), (4, "same"), (5, None), (6, None), (6, "other")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*rows[n], "extra") for n in (1, 3, 5, 6, 7)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_low_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=20)
