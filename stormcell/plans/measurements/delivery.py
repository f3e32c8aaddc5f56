"""Audit file delivery for duplicates, delays and missing periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.numbers import floor_to_multiple
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    PERIOD_SECONDS,
    to_local_seconds,
    format_local_seconds,
    date_prefix,
    is_valid_local_datetime,
    day_filter,
    parse_iso_timestamp,
)
from stormcell.operators.joins import with_group_aggregates
from stormcell.operators.running import exact_median
from stormcell.plans.measurements.documents import parse_files
from stormcell.workspace import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the files whose content already arrived under another path, each with the original's path.

    Files are compared by SHA-256 digest and length to avoid shuffling their content.
    """
    digests = materialize(
        files.filter("xml_text != ''").selectExpr(
            "file_path",
            "arrived_at",
            "unhex(sha2(xml_text, 256)) AS digest",
            "bigint(octet_length(xml_text)) AS n_bytes",
        ),
        "file-digests",
    )
    files_with_original = with_group_aggregates(
        digests,
        ["digest", "n_bytes"],
        ["file_path"],
        original=("min", "struct(arrived_at, file_path)"),
    )
    return files_with_original.filter("file_path != original.file_path").selectExpr(
        "file_path",
        "original.file_path AS original_path",
        f"(unix_micros(arrived_at) - unix_micros(original.arrived_at)) DIV {MICROS_PER_SECOND} AS seconds_later",
        "n_bytes",
    )


def delivery_delays(
    files: DataFrame, late_threshold_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Summarize the arrival delay of valid files per sender and day, in seconds after the end of their period."""
    key_cols = ["sender", "load_day"]
    period_end = (
        f"unix_seconds({parse_iso_timestamp('header_time')}) + {PERIOD_SECONDS}"
    )
    delays = materialize(
        parse_files(files, with_objects=False)
        .filter("status = 'ok'")
        .groupBy(
            "sender",
            *aliased_columns(
                load_day=date_prefix("header_time"),
                delay=f"unix_seconds(arrived_at) - ({period_end})",
            ),
        )
        .agg(*aliased_columns(n_files="count(1)"))
        .filter("delay IS NOT NULL"),
        "delays",
    )
    totals = delays.groupBy(*key_cols).agg(
        *aliased_columns(
            n_files="sum(n_files)",
            n_early="sum(if(delay < 0, n_files, 0))",
            n_late=f"sum(if(delay > {late_threshold_seconds}, n_files, 0))",
            max_delay="max(delay)",
        )
    )
    return totals.join(
        exact_median(delays, key_cols, "delay", "n_files"), key_cols
    ).selectExpr(
        *key_cols, "n_files", "n_early", "n_late", "median AS median_delay", "max_delay"
    )


def find_missing_periods(files: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return the ranges of half-hour periods on ``days`` for which a sender delivered no valid file with objects.

    Only gaps between two delivered periods are reported. The window processes at most 48 rows per sender
    and day, regardless of the number of files.
    """
    slots = (
        parse_files(files)
        .filter(
            f"status = 'ok' AND {day_filter(*days)} AND {is_valid_local_datetime('begintime')}"
        )
        .filter("exists(groups, info -> array_size(info.measValue) > 0)")
        .select(
            "sender",
            *aliased_columns(
                slot=floor_to_multiple(to_local_seconds("begintime"), PERIOD_SECONDS)
            ),
        )
        .distinct()
    )
    return (
        with_columns(
            slots, next_slot="lead(slot) OVER (PARTITION BY sender ORDER BY slot)"
        )
        .filter(f"next_slot > slot + {PERIOD_SECONDS}")
        .select(
            "sender",
            *aliased_columns(
                gap_start=format_local_seconds(f"slot + {PERIOD_SECONDS}"),
                gap_end=format_local_seconds("next_slot"),
                n_missing=f"int((next_slot - slot) DIV {PERIOD_SECONDS} - 1)",
            ),
        )
    )
