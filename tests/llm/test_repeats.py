import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from stormcell.llm import jobs
from stormcell.llm.repeats import remove_repeated_passages
from stormcell.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    sample_documents,
)
from tests.support import assert_rows


def brute_force(rows, min_bytes):
    def iter_windows(content):
        return (
            content[start : start + min_bytes]
            for start in range(len(content) - min_bytes + 1)
        )

    seen = set()
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        contents = [(row[1] or "").encode() for row in doc_rows]
        for content in contents:
            is_removed = np.zeros(len(content), bool)
            for start, window in enumerate(iter_windows(content)):
                if window in seen:
                    is_removed[start : start + min_bytes] = True
            boundaries = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            retained_bytes = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
            spans = [
                {"start": start, "end": end}
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            yield doc_id, len(content), spans, retained_bytes, retained_bytes.decode(
                errors="replace"
            )
        seen.update(window for content in contents for window in iter_windows(content))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(40))
def test_concatenated_buckets_equal_suffix_array(seed):
    rng = random.Random(seed)
    fragments = [
        bytes(rng.choices(b"\0\0a\xff", k=rng.choice((1, 3, 90)))) for _ in range(3)
    ]
    text = b"".join(rng.choice(fragments) * rng.choice((1, 5)) for _ in range(seed))
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), size=64))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_bucket_size_is_bounded_for_single_repeated_character():
    buckets = list(SuffixSorter(b"a" * 20_000).buckets(np.arange(20_000), size=1000))
    assert np.concatenate(buckets).tolist() == list(range(19_999, -1, -1))
    assert max(map(len, buckets)) < 2500


@pytest.mark.parametrize(("min_bytes", "crowd"), [(50, 4), (9, 256)])
def test_handles_edge_cases_and_high_frequency_passages(spark, min_bytes, crowd):
    shared = random_text("shared", 60)
    unique = random_text("unique", 2000)
    rows = [
        (n, f"{random_text(n, n % 9, 3)} {shared[n % 7 :]} {random_text(-n, n % 5, 2)}")
        for n in range(120)
    ]
    rows += [
        (200, unique),
        (201, unique[100:149]),
        (202, unique[4070:4120]),
        (203, unique[:30] + unique[-30:]),
    ]
    rows += [
        (204, random_text("inner", 40) * 2),
        (205, "é" * 40 + "à"),
        (206, "x" + "é" * 40 + "è"),
    ]
    rows += [
        (207, "a" * 49),
        (208, "a" * 60),
        *edge_case_documents(),
        *[(None, shared), (50, unique[:90])] * 9,
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), min_bytes, part_bytes=30_000, crowd=crowd
    )
    assert_rows(result_df, brute_force(rows, min_bytes))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            spans,
        )
        for doc_id, n_bytes, spans, retained_bytes, _ in brute_force(
            sample_documents(sample_dir), 50
        )
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert_rows(remove_repeated_passages(documents(spark, rows)), brute_force(rows, 50))
