"""Arithmetic on nullable counters."""

from __future__ import annotations


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def sum_where_not_null(value: str, other: str) -> str:
    """Sum ``value`` over the rows where ``other`` is not null."""
    return f"sum(if(({other}) IS NOT NULL, {value}, NULL))"


def ratio_of_sums(numerator: str, denominator: str) -> str:
    """Compute ``sum(numerator) / sum(denominator)`` over rows where both are non-null; null on division by zero."""
    return f"try_divide({sum_where_not_null(numerator, denominator)}, {sum_where_not_null(denominator, numerator)})"


def floor_to_multiple(value: str, step: int) -> str:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return f"(({value}) - pmod({value}, {step}))"
