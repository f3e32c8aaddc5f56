"""Load reports: a log of all input files and a quarantine of rejected files and objects."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from stormcell.functions.times import day_filter
from stormcell.plans.measurements.objects import FAULT_COLUMNS, IS_FIRST_OF_FILE


def build_file_log(decoded: DataFrame) -> DataFrame:
    """Return each file's status and begin time."""
    return decoded.filter(IS_FIRST_OF_FILE).selectExpr(
        "file_path",
        "status",
        "if(status IN ('ok', 'bad_group_id'), begintime, NULL) AS begintime",
    )


def extract_faults(decoded: DataFrame) -> DataFrame:
    """Return one row per invalid file (with its raw XML) and per invalid object (with its name and bad token)."""
    return decoded.filter("reason IS NOT NULL").select(*FAULT_COLUMNS, "xml_text")


def is_fatal(days: Collection[str]) -> str:
    """Return a SQL predicate matching the errors that fail a strict load of ``days``.

    A file with an unparseable begin time could belong to any day. A bad group ID is fatal
    only if the file would have been loaded.
    """
    return f"(reason IS NOT NULL AND (reason != 'bad_group_id' OR {day_filter(*days)}))"
