"""Hive-style delimited text: one row per line, with fields separated by U+0001."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import literal, quoted

SEPARATOR = "\x01"
NULL_MARKER = r"\N"
BACKSLASH = "\\"
# Escape sequences for line and field delimiters. Backslashes are escaped by doubling.
ESCAPES = {"\n": r"\n", "\r": r"\r", SEPARATOR: r"\001"}


def _escape_sql(expr: str) -> str:
    expr = f"replace(string({expr}), {literal(BACKSLASH)}, {literal(2 * BACKSLASH)})"
    for character, escape_sequence in ESCAPES.items():
        expr = f"replace({expr}, {literal(character)}, {literal(escape_sequence)})"
    return f"coalesce({expr}, {literal(NULL_MARKER)})"


def _unescape_sql(field: str) -> str:
    """Build SQL to unescape ``field``. Split on doubled backslashes first, so each remaining one starts an escape."""
    segment_sql = "piece"
    for character, escape_sequence in ESCAPES.items():
        segment_sql = (
            f"replace({segment_sql}, {literal(escape_sequence)}, {literal(character)})"
        )
    segments_sql = (
        f"transform(split({field}, {literal(4 * BACKSLASH)}), piece -> {segment_sql})"
    )
    return f"""
        CASE WHEN NOT contains({field}, {literal(BACKSLASH)}) THEN {field}
             WHEN {field} != {literal(NULL_MARKER)} THEN array_join({segments_sql}, {literal(BACKSLASH)}) END"""


def write_delimited(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as delimited text, without a header or quoting."""
    fields = ", ".join(_escape_sql(quoted(column)) for column in df.columns)
    lines = df.selectExpr(f"concat_ws({literal(SEPARATOR)}, {fields})")
    lines.write.mode("overwrite").text(path)


def read_delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of an export into the ``line_text`` column."""
    return spark.read.text(path, lineSep="\n").toDF("line_text")


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Parse an export into unescaped string columns."""
    return (
        read_delimited_lines(spark, path)
        .selectExpr(f"split(line_text, {literal(SEPARATOR)}) AS fields")
        .selectExpr(
            *(
                f"{_unescape_sql(f'fields[{i}]')} AS {quoted(c)}"
                for i, c in enumerate(columns)
            )
        )
    )
