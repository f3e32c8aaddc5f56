import xxhash

from stormcell.llm.fingerprints import (
    CELLS_PER_HASH,
    N_HASHES,
    compare_fingerprints,
    compare_versions,
)
from stormcell.workspace import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, collect_rows, physical_plan

PAIRS_SCHEMA = "doc_id bigint, old string, new string"


def hash_paragraphs(text):
    paragraphs = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprint_decoding_recovers_added_and_removed_paragraphs(spark):
    pairs = [
        (n, make_paragraphs(range(n)), make_paragraphs(range(n // 3, 2 * n)))
        for n in range(0, 120, 3)
    ]
    pairs += [
        (None, None, None),
        (None, "", " \n\r\n"),
        (7, "a\nb\na", " b \r\n\na"),
        (7, None, "é"),
        (7, None, "é"),
    ]
    pairs += [(200, make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_003)))]
    pairs += [
        (201, make_paragraphs(range(20_000)), make_paragraphs(range(20_000, 40_000)))
    ]
    diff_df = compare_versions(
        with_clashing_columns(spark, pairs, PAIRS_SCHEMA), "old", {"change": "new"}
    )
    assert "Python" not in physical_plan(diff_df)
    rows = collect_rows(diff_df)
    assert_rows([(row.doc_id, row.old, row.new) for row in rows], pairs)
    for row in rows:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert (row.change["removed"], row.change["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.change["fingerprint"]) == (old == new) and len(
            row.fingerprint
        ) < 6000
    initial_size = N_HASHES * CELLS_PER_HASH
    n_cells = {row.doc_id: row.change["n_cells"] for row in rows}
    assert n_cells[200] == initial_size < n_cells[117] < n_cells[201]

    fingerprints_df = create_small_df(
        spark,
        [(n, row.fingerprint, row.change["fingerprint"]) for n, row in enumerate(rows)],
        PAIRS_SCHEMA,
    )
    assert_rows(
        compare_fingerprints(fingerprints_df, "old", "new").select(
            "doc_id", "removed", "added"
        ),
        [
            (
                (n, row.change["removed"], row.change["added"])
                if row.change["n_cells"] == initial_size
                else (n, None, None)
            )
            for n, row in enumerate(rows)
        ],
    )


def test_empty_input(spark):
    assert compare_versions(
        create_small_df(spark, [], PAIRS_SCHEMA), "old", {}
    ).isEmpty()
