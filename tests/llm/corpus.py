"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa

from stormcell.workspace import create_small_df
from tests.support import read_table_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "doc_key",
    "count",
    "size",
    "score",
    "part",
    "vertex",
    "names",
    "threshold",
    "_salt",
    "a.b",
)
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(ASCII_LOWERCASE_MAP))


def edge_case_documents(first_id=9000):
    """Return ``(doc_id, text)`` rows with null, empty, blank and very long text, null and duplicate IDs, and duplicate rows."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Ünï çödé 😀 \u00a0 İ ΟΔΟΣ.\x00 x",
        random_text("long", 60_000),
        "a" * 70_000,
    ]
    duplicate_row = (first_id - 1, random_text("twice", 40))
    duplicate_id = first_id - 2
    id_edge_cases = [
        (duplicate_id, random_text("p", 30)),
        (duplicate_id, random_text("q", 30)),
        (None, random_text("p", 30)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
        (-5, random_text("negative", 30)),
    ]


def sample_documents(sample_dir):
    return [
        (row.doc_id, row.text, row.lang, row.source)
        for row in read_table_rows(sample_dir, "documents")
    ]


def with_clashing_columns(spark, rows, schema, n_partitions=3):
    """Create a repartitioned DataFrame from ``rows`` with ``CLASHING_COLUMNS`` appended."""
    table = create_small_df(spark, rows, schema).toArrow()
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)


def documents(spark, rows):
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    return with_clashing_columns(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
