"""Strict parsing of numbers and lists from strings; a plain cast would also accept whitespace and words."""

from __future__ import annotations

import re

from stormcell.functions.sql import literal

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
IDENTIFIER_PATTERN = r"[0-9]{1,18}"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    return f"({text} RLIKE " + literal(rf"^(?:{pattern})\z") + ")"


def parse_int32(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 32-bit integer; null if invalid."""
    return (
        f"CASE WHEN {matches(text, INTEGER_PATTERN)} THEN try_cast({text} AS int) END"
    )


def identifier(text: str) -> str:
    """Parse 1 to 18 ASCII digits as a bigint ID; null if invalid."""
    return f"CASE WHEN {matches(text, IDENTIFIER_PATTERN)} THEN try_cast({text} AS bigint) END"


def extract_int_after(text: str, anchor: str) -> str:
    """Extract the first digit sequence after the first ``anchor`` as an int; null if missing or on 32-bit overflow."""
    pattern = literal(re.escape(anchor) + "[^0-9]*+([0-9]+)")
    return f"try_cast(nullif(regexp_extract({text}, {pattern}, 1), '') AS int)"


def tokens(text: str) -> str:
    """Split a space-separated list into tokens.

    Tokens are positional, so empty ones are preserved unless they are trailing.
    A null or empty string yields a single empty token.
    """
    return f"""
        CASE WHEN {text} IS NULL OR {text} = '' THEN array('')
             WHEN rtrim({text}) = '' THEN cast(array() AS array<string>)
             ELSE split(rtrim({text}), ' ') END"""
