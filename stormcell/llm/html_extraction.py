"""Extract the main text of web pages by classifying each text block with a decision tree (see ``html_blocks``).

Each page is parsed once, within its own partition, so extraction needs no shuffle.

Edge cases: null or empty HTML, or a page without content, yields an empty text. Pages are processed
independently, so null or duplicate ids and duplicate rows have no effect. Other columns pass through unless
an output column overwrites them.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.columns import null_to_empty, packed, unpacked
from stormcell.llm.decision_tree import DecisionTree
from stormcell.llm.html_blocks import FEATURES, ParsedPage

MAX_DEPTH = 10
MIN_LEAF_BLOCKS = 8
PAGES_PER_BATCH = 256


def fit_block_classifier(
    labelled_pages: Iterable[tuple[str | None, str | None]],
) -> DecisionTree:
    """Train on a small set of ``(html, main_text)`` pairs. A block is labelled content if it is a line of ``main_text``."""
    feature_rows, labels = [], []
    for html, main_text in labelled_pages:
        page, content_lines = ParsedPage(html or ""), set((main_text or "").split("\n"))
        feature_rows += page.features()
        labels += [text in content_lines for text in page.texts]
    return DecisionTree.fit(
        _to_feature_matrix(feature_rows),
        np.array(labels, bool),
        MAX_DEPTH,
        MIN_LEAF_BLOCKS,
    )


def extract_main_text(pages: DataFrame, classifier: DecisionTree) -> DataFrame:
    """Return ``pages`` with ``text``, the content blocks of ``html`` joined by newlines, and its length ``n_chars``."""

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        texts = []
        for offset in range(0, len(html), PAGES_PER_BATCH):
            parsed_pages = [
                ParsedPage(page_html)
                for page_html in html.slice(offset, PAGES_PER_BATCH).to_pylist()
            ]
            is_content = classifier.predict(
                _to_feature_matrix(
                    [row for page in parsed_pages for row in page.features()]
                )
            )
            page_masks = np.split(
                is_content, np.cumsum([len(page.texts) for page in parsed_pages])
            )
            texts += [
                "\n".join(compress(page.texts, mask))
                for page, mask in zip(parsed_pages, page_masks)
            ]
        return pa.array(texts, pa.string())

    extracted = packed(
        pages, text=main_text_udf(F.make_valid_utf8(null_to_empty("html")))
    )
    return unpacked(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def _to_feature_matrix(rows: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(FEATURES))
