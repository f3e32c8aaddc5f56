from collections import defaultdict

import numpy as np
import pytest

from stormcell.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from stormcell.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    sample_documents,
    tokenize,
)
from tests.support import assert_rows, read_table_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = tokenize(text, WORD_PATTERN)
        matched_ids = set()
        match_mask = np.zeros(len(words), bool)
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    match_mask[start : start + length] = True
                    matched_ids |= item_ids
        boundaries, n_matched = np.flatnonzero(
            np.diff(match_mask, prepend=False, append=False)
        ).tolist(), int(match_mask.sum())
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(words), n_matched, spans, sorted(
            map(str, matched_ids - {None})
        ), 0 < n_matched and 20 * n_matched >= len(words)


def test_overlap_handles_short_repetitive_and_edge_case_items(spark, any_join):
    item_words = random_text("item", 40).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:30])),
        (2, None),
        (3, "?!"),
        (4, "Lone"),
    ]
    items += [
        (None, random_text("unnamed", 13)),
        (5, "la " * 15),
        (6, "É ö"),
        (7, random_text("tiny", 300, 2)),
    ]
    items += [(100 + n, random_text(f"short{n}", n, 3)) for n in range(3, 13)]
    rows = [
        (
            n,
            f"{random_text(n, n % 4)} {', '.join(item_words[n : n + 11 + n % 4]).upper()}",
        )
        for n in range(30)
    ]
    rows += [(40 + n, random_text(f"few{n}", 400, 2 + n % 2)) for n in range(20)]
    rows += [
        (70 + n, f"{' '.join(item_words[:13])} {random_text(n, 247 + n)}")
        for n in range(2)
    ]
    rows += [
        (80, "x " + "la " * 60),
        (81, "lone"),
        (82, "é ö É-ö"),
        (83, random_text("unnamed", 13)),
        *edge_case_documents(),
    ]
    rows += [
        (200 + n, "x " * (n % 3) + random_text(f"short{n}", n, 3)) for n in range(3, 13)
    ]
    assert_rows(
        compute_benchmark_overlap(
            documents(spark, rows), create_small_df(spark, items, ITEMS_SCHEMA)
        ),
        brute_force(rows, items),
    )


def test_drops_contaminated_sample_documents(spark, sample_dir):
    rows = sample_documents(sample_dir)
    items = [
        (row.item_id, row.text) for row in read_table_rows(sample_dir, "benchmark")
    ]
    docs_df = documents(spark, rows)
    expected = list(brute_force(rows, items))
    clean_df = drop_contaminated(docs_df, create_small_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns and any(row[-1] for row in expected)
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[-1]])


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_overlap_handles_empty_inputs(spark, rows, items):
    assert_rows(
        compute_benchmark_overlap(
            documents(spark, rows), create_small_df(spark, items, ITEMS_SCHEMA)
        ),
        brute_force(rows, items),
    )
