"""Anomaly detection and gap filling for per-cell traffic time series.

A cell has one row per begin time, so its series normally fits in a single window partition. This is
checked first, and series that might be too large are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import (
    PERIOD_SECONDS,
    to_local_seconds,
    format_local_seconds,
    hour_of_day,
)
from stormcell.operators.joins import crowded_keys
from stormcell.operators.running import exact_median, with_previous_row
from stormcell.operators.spans import explode_range
from stormcell.plans.masters.counters import DOWNLINK_MB, SETUP_ATTEMPTS
from stormcell.plans.measurements.keys import (
    CELL_COLUMNS,
    CELL_KEY,
    order_by_selectivity,
)
from stormcell.workspace import materialize

# Nearly three years of half-hour periods.
MAX_WINDOW_ROWS = 50_000

_SERIES_KEY = order_by_selectivity(CELL_COLUMNS)
_BASELINE_KEY = [*_SERIES_KEY, "hour"]


def _fits_in_window(periods: DataFrame, max_rows: int) -> bool:
    return periods.selectExpr("count(DISTINCT begintime)").first()[0] <= max_rows


def _with_window_median(rows: DataFrame, value: str) -> DataFrame:
    baseline_window = f"OVER (PARTITION BY {', '.join(_BASELINE_KEY)})"
    return with_columns(
        rows,
        median=f"median({value}) {baseline_window}",
        n_rows=f"count(1) {baseline_window}",
    )


def _with_distributed_median(rows: DataFrame, value: str) -> DataFrame:
    value_counts = materialize(
        rows.groupBy(*_BASELINE_KEY, *aliased_columns(value=value)).count(),
        "value-counts",
    )
    group_sizes = value_counts.groupBy(*_BASELINE_KEY).agg(
        *aliased_columns(n_rows="sum(count)")
    )
    medians = materialize(
        exact_median(value_counts, _BASELINE_KEY, "value", "count").join(
            group_sizes, _BASELINE_KEY
        ),
        "medians",
    )
    return rows.drop("median", "n_rows").join(medians, _BASELINE_KEY)


def detect_traffic_anomalies(
    periods: DataFrame,
    threshold: float = 8,
    min_rows: int = 8,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return periods whose setup attempts deviate sharply from the cell's median for that hour of day.

    Deviations are scaled by the median absolute deviation (floored at 1), which is robust to outliers.
    """

    def find_outliers(
        rows: DataFrame, with_median: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        with_baseline = with_columns(
            with_median(rows, "attempts"), usual="median"
        ).filter(f"n_rows >= {min_rows}")
        return (
            with_columns(
                with_median(with_baseline, "abs(attempts - usual)"),
                spread="greatest(median, 1)",
            )
            .selectExpr(
                *CELL_KEY,
                "attempts",
                "usual",
                "spread",
                "(attempts - usual) / spread AS score",
            )
            .filter(f"abs(score) > {threshold}")
        )

    measured_periods = periods.filter(f"{SETUP_ATTEMPTS} IS NOT NULL").select(
        *CELL_KEY,
        *aliased_columns(attempts=SETUP_ATTEMPTS, hour=hour_of_day("begintime")),
    )
    if _fits_in_window(periods, max_window_rows):
        return find_outliers(measured_periods, _with_window_median)
    materialized = materialize(measured_periods, "attempts")
    if (
        skewed_keys := crowded_keys(materialized, _BASELINE_KEY, max_window_rows)
    ) is None:
        return find_outliers(materialized, _with_window_median)
    return find_outliers(
        materialized.join(skewed_keys, _BASELINE_KEY, "left_anti"), _with_window_median
    ).unionByName(
        find_outliers(
            materialized.join(skewed_keys, _BASELINE_KEY, "left_semi"),
            _with_distributed_median,
        )
    )


def fill_gaps(
    periods: DataFrame, max_gap: int = 4, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Resample downlink volume to half-hour slots, from each cell's first measured slot to its last.

    Gaps of up to ``max_gap`` slots are linearly interpolated; longer ones are marked ``missing``. Each
    measured slot generates the rows for the gap before it, which avoids a join to a calendar table.
    """
    measured_slots = (
        periods.filter(f"{DOWNLINK_MB} IS NOT NULL")
        .groupBy(
            *CELL_COLUMNS,
            *aliased_columns(
                slot_no=f"floor({to_local_seconds('begintime')} / {PERIOD_SECONDS})"
            ),
        )
        .agg(*aliased_columns(value=f"avg({DOWNLINK_MB})"))
    )
    if _fits_in_window(periods, max_window_rows):
        with_previous = with_previous_row(
            measured_slots, _SERIES_KEY, ["slot_no"], ["value"], bucket=None
        )
    else:
        bucket = f"floor(slot_no / {max_window_rows})"
        with_previous = with_previous_row(
            materialize(measured_slots, "slots"),
            _SERIES_KEY,
            ["slot_no"],
            ["value"],
            bucket,
        )
    with_step_count = with_columns(
        with_previous, n_steps="coalesce(slot_no - previous.slot_no, 1)"
    )
    is_short_gap = f"n_steps <= {max_gap + 1}"
    return explode_range(with_step_count, "1L", "n_steps", "step", shuffle=True).select(
        *CELL_COLUMNS,
        *aliased_columns(
            slot=format_local_seconds(f"(slot_no - n_steps + step) * {PERIOD_SECONDS}"),
            downlink_mb=f"""CASE WHEN step = n_steps THEN value
                                 WHEN {is_short_gap} THEN previous.value + (value - previous.value) * step / n_steps END""",
            origin=f"CASE WHEN step = n_steps THEN 'measured' WHEN {is_short_gap} THEN 'filled' ELSE 'missing' END",
        ),
    )
