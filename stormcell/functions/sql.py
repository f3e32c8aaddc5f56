"""Helpers for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals for ``IN`` and ``array``."""
    return ", ".join(map(literal, values))


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name=expression`` pairs, for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name=expression``."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_expensive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection, which
    would parse a document several times. Spark cannot push these filters below a generator.
    """
    fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
