from collections import Counter

import pytest

from stormcell.llm.mixing import (
    DataMixture,
    assign_cyclic_weights,
    compute_document_sizes,
)
from stormcell.workspace import create_small_df
from tests.llm.corpus import documents, edge_case_documents, tokenize
from tests.support import assert_rows, collect_rows, group_by


def allocate_word_targets(sizes, weights, n_words):
    """Allocate words by weight, capping each source at twice its size and iteratively redistributing the excess."""
    capped = {}
    while uncapped_weights := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        words_per_weight = (n_words - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: words_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


def test_mixtures_meet_targets_and_nest_across_budgets(spark, any_join):
    sources = ["hot", "hot", "hot", "Z", "é", "a"]
    rows = [(n, "x " * (n % 37), None, sources[n % 6]) for n in range(8000)]
    rows += [
        (8500, "tiny source", None, "b"),
        (8501, None, None, ""),
        *edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    weights = dict(zip(["", "Z", "a", "b", "hot", "é", None], (3, 1, 2) * 3))
    doc_sizes_df = compute_document_sizes(docs_df)
    mixture = DataMixture(
        doc_sizes_df,
        assign_cyclic_weights(doc_sizes_df, (3, 1, 2)),
        [0.2, 1.5, 5],
        max_repeats=2,
    )
    by_budget = group_by(collect_rows(mixture.allocation()), lambda row: row.budget)

    for budget, allocations in by_budget.items():
        assert_rows(
            [(row.doc_id, row.size) for row in allocations],
            [(row[0], len(tokenize(row[1]))) for row in rows],
        )
        by_source = group_by(allocations, lambda row: row.source)
        sizes = {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
        for source, target in allocate_word_targets(
            sizes, weights, budget * sum(sizes.values())
        ).items():
            source_rows = by_source[source]
            assert {row.source_size for row in source_rows} == {
                sizes[source]
            } and source_rows[0].target == pytest.approx(target)
            assert (
                abs(sum(row.taken for row in source_rows) - target)
                <= max(row.size for row in source_rows) / 2
            )
            assert all(
                row.copies <= 2 and row.taken == row.copies * row.size
                for row in source_rows
            )

    small_mix, large_mix = (
        Counter(row.doc_id for row in by_budget[size] for _ in range(row.copies))
        for size in (0.2, 1.5)
    )
    mixed_df = mixture.documents(docs_df.coalesce(1), 1.5)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert (
        small_mix
        <= large_mix
        == Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "a b", None, "s"), (2, "c", None, "t")], [(1, 2), (2, 0)])],
)
def test_empty_input_and_missing_source_weight(spark, rows, expected):
    weights_df = create_small_df(
        spark, [("s", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mixture = DataMixture(
        compute_document_sizes(documents(spark, rows)), weights_df, [1], max_repeats=1
    )
    assert_rows(mixture.allocation().select("doc_id", "taken"), expected)
