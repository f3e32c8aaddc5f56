"""Deduplicate the masters to one row per measurement, keeping the latest finite value of each counter.

Each counter is a separate ``max`` aggregate. Compaction therefore needs one shuffle with a map-side
combine, the duplicates of a hot key never all land in one task, and a report that uses two counters reads
and shuffles only those two. The combine is sort-based because the maxima are structs. Counting a relation's
distinct files adds a second shuffle when that column is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions.numbers import is_finite
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import date_prefix, is_valid_local_datetime, local_day
from stormcell.operators.joins import repartition_by_range_id
from stormcell.plans.masters.counters import counter_columns
from stormcell.plans.measurements.keys import (
    CELL_KEY,
    TARGET_COLUMNS,
    order_by_selectivity,
)
from stormcell.sinks.parquet import write_dataset, write_report
from stormcell.workspace import run_concurrently


def estimate_row_bytes(master: DataFrame) -> int:
    """Estimate the in-memory size of one row during a sort, in bytes."""
    return 128 + 8 * len(master.columns)


def _latest_value_aggregates(master: DataFrame, precedence: str) -> dict[str, str]:
    return {
        counter: f"max(if({is_finite(counter)}, struct({precedence}, {counter}), NULL)).{counter}"
        for counter in counter_columns(master)
    }


def compact_cells(master: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one row per cell and valid begin time.

    Each counter takes its latest finite value; ties go to the greatest value. ``dealt_by`` lists the columns
    that the rows are already partitioned by, which must be derived from the key.
    """
    aggregates = _latest_value_aggregates(master, "loaded_at") | {
        "loaded_at": "max(loaded_at)"
    }
    valid = master.filter(is_valid_local_datetime("begintime"))
    return (
        valid.groupBy(*order_by_selectivity(CELL_KEY), *dealt_by)
        .agg(*aliased_columns(**aggregates))
        .selectExpr(*CELL_KEY, *aggregates)
    )


def compact_cells_by_time(master: DataFrame) -> DataFrame:
    """Like :func:`compact_cells`, but range-partitioned by time so each task writes only a few adjacent days.

    Unless a key is skewed, a single shuffle of the raw rows covers both deduplication and partitioning.
    """
    valid = master.filter(is_valid_local_datetime("begintime"))
    by_day = repartition_by_range_id(
        valid,
        CELL_KEY,
        f"unix_date({local_day('begintime')})",
        estimate_row_bytes(master),
    )
    return (
        compact_cells(master).repartitionByRange(*CELL_KEY)
        if by_day is None
        else compact_cells(by_day, ["_task"])
    )


def compact_relations(master: DataFrame) -> DataFrame:
    """Deduplicate to one row per relation and valid begin time, across source files.

    Each counter takes its latest finite value; ties go to the greatest file name, then to
    the greatest value.
    """
    aggregates = _latest_value_aggregates(master, "loaded_at, source_file") | {
        "n_files": "count(DISTINCT source_file)",
        "loaded_at": "max(loaded_at)",
    }
    valid = master.filter(is_valid_local_datetime("begintime"))
    key_columns = (*CELL_KEY, *TARGET_COLUMNS)
    return (
        valid.groupBy(*order_by_selectivity(key_columns))
        .agg(*aliased_columns(**aggregates))
        .selectExpr(*key_columns, *aggregates)
    )


def find_invalid_begin_times(master: DataFrame) -> DataFrame:
    """Return the rows that compaction drops for an invalid begin time, with a ``reason`` column."""
    return with_columns(
        master.filter(f"NOT {is_valid_local_datetime('begintime')}"),
        reason="'bad_begintime'",
    )


def write_compacted(
    master: DataFrame, compacted: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``compacted`` partitioned by day, and quarantine the rows of ``master`` with invalid begin times."""
    by_day = with_columns(compacted, load_day=date_prefix("begintime"))
    stored, _ = run_concurrently(
        master.sparkSession,
        lambda: write_dataset(by_day, f"{output_dir}/master", "load_day"),
        lambda: write_report(
            find_invalid_begin_times(master), f"{output_dir}/quarantine"
        ),
    )
    return stored.drop("load_day")
