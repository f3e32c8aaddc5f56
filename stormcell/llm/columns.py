"""Shared column expressions, and helpers that prevent name collisions between input and temporary columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is reused or referenced in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that train/holdout splits are reproducible in any tool."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % n_folds


def doc_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def packed(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpacked(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Undo :func:`packed`. Each of ``new_cols`` replaces the column of the same name, or is appended."""
    columns = {name: F.col("row")[name] for name in rows.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in new_cols else name: value
        for name, value in columns.items()
    } | new_cols
    return rows.select(*(value.alias(name) for name, value in columns.items()))
