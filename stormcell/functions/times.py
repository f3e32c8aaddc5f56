"""Helpers for local datetime strings and UTC timestamps.

A begin time is a local ``yyyy-MM-dd HH:mm:ss`` string with no time zone. For arithmetic it is converted to
*local seconds*, counted from 1970-01-01 00:00:00 local time, so time zone rules never shift it.
"""

from __future__ import annotations

from stormcell.functions.sql import literal
from stormcell.functions.text import matches

PERIOD_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
ZONE_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def date_prefix(begintime: str) -> str:
    """Return the first ten characters of a begin time, without validation."""
    return f"left({begintime}, 10)"


def day_filter(*days: str) -> str:
    """Build a predicate matching ``begintime`` values that start with any of ``days``; supports Parquet pushdown."""
    return (
        "("
        + " OR ".join(f"startswith(begintime, {literal(day)})" for day in days)
        + ")"
    )


def local_day(begintime: str) -> str:
    """Extract the date from a begin time."""
    return f"try_cast({date_prefix(begintime)} AS date)"


def truncate_to_hour(begintime: str) -> str:
    """Truncate a begin time to the start of the hour."""
    return f"concat(left({begintime}, 13), ':00:00')"


def hour_of_day(begintime: str) -> str:
    """Extract the hour (0 to 23) from a begin time."""
    return f"try_cast(substr({begintime}, 12, 2) AS int)"


def is_valid_local_datetime(begintime: str) -> str:
    """Check that the string is exactly a valid calendar date followed by a time before 24:00:00."""
    return f"({matches(begintime, f'{DATE_PATTERN} {TIME_PATTERN}')} AND {local_day(begintime)} IS NOT NULL)"


def to_local_seconds(begintime: str) -> str:
    """Convert a valid begin time to local seconds."""
    return (
        f"(unix_date({local_day(begintime)}) * {DAY_SECONDS}L"
        f" + {hour_of_day(begintime)} * {HOUR_SECONDS}"
        f" + try_cast(substr({begintime}, 15, 2) AS int) * 60"
        f" + try_cast(substr({begintime}, 18, 2) AS int))"
    )


def format_local_seconds(seconds: str) -> str:
    """Format local seconds as a begin time string."""
    return f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({seconds}) * INTERVAL '1' SECOND)"


def epoch_day(seconds: str) -> str:
    """Convert seconds since 1970-01-01 to days since that date, rounding down."""
    return f"floor(({seconds}) / {DAY_SECONDS})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({epoch_day(f'unix_seconds({timestamp})')}))"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with a zone offset and optional fractional seconds; null if invalid."""
    pattern = rf"{DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]+)?{ZONE_OFFSET_PATTERN}"
    return f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS timestamp) END"


def feed_instant(text: str) -> str:
    """Parse 13-digit epoch milliseconds or an ISO 8601 UTC string as a timestamp; null if invalid."""
    return f"""
        CASE WHEN {matches(text, "[0-9]{13}")} THEN timestamp_millis(try_cast({text} AS bigint))
             WHEN {matches(text, f"{DATE_PATTERN}T{TIME_PATTERN}Z")} THEN try_cast({text} AS timestamp) END"""


def day_partition_name(begintime: str) -> str:
    """Return a begin time's date prefix as a partition name, hex-encoded if it does not match the date pattern."""
    day = date_prefix(begintime)
    return f"if({matches(day, DATE_PATTERN)}, {day}, concat('x', hex({day})))"
