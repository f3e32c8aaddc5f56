"""Forecast each cell's half-hourly downlink volume for a target day.

The model is a table with one row per cell and half-hour slot: the median over that slot and its two
adjacent slots on all earlier days of the same day type (weekday or weekend). The median is robust to
spikes and outages, and including the adjacent slots triples the sample size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import (
    DAY_SECONDS,
    PERIOD_SECONDS,
    to_local_seconds,
    format_local_seconds,
    local_day,
)
from stormcell.operators.joins import crowded_keys
from stormcell.operators.running import exact_median
from stormcell.plans.masters.counters import DOWNLINK_MB
from stormcell.plans.measurements.keys import CELL_COLUMNS, CELL_KEY
from stormcell.workspace import materialize

SLOTS_PER_DAY = DAY_SECONDS // PERIOD_SECONDS
SATURDAY = 5
MAX_GROUP_ROWS = 100_000

ERROR_METRICS = {
    "n_compared": "count(actual_mb)",
    "forecast_mae": "avg(abs(forecast_mb - actual_mb))",
    "baseline_mae": "avg(abs(baseline_mb - actual_mb))",
}


def train(
    periods: DataFrame, day: date, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Train on the periods before ``day`` and return ``forecast_mb`` and ``baseline_mb`` per cell and slot.

    A slot with no history for the target day type falls back to the mean for the other day type, then to
    the baseline, which is the mean of the cell's entire history. Skewed cells with more than
    ``max_group_rows`` values use a distributed exact median, which gives the same result.
    """
    history = periods.filter(
        f"begintime < '{day}' AND {DOWNLINK_MB} IS NOT NULL"
    ).select(
        *CELL_COLUMNS,
        *aliased_columns(
            volume=DOWNLINK_MB,
            own_slot=f"pmod({to_local_seconds('begintime')}, {DAY_SECONDS}) DIV {PERIOD_SECONDS}",
            is_alike=f"(weekday({local_day('begintime')}) >= {SATURDAY}) = {day.weekday() >= SATURDAY}",
        ),
    )
    history = materialize(history, "history")
    slot_key = [*CELL_COLUMNS, "slot"]
    slots_sql = f"transform(array(-1, 0, 1), shift -> int(pmod(own_slot + shift, {SLOTS_PER_DAY})))"
    samples = history.selectExpr("*", f"explode({slots_sql}) AS slot")
    skewed_keys = crowded_keys(history, CELL_COLUMNS, max_group_rows)
    unskewed_samples = (
        samples
        if skewed_keys is None
        else samples.join(skewed_keys, list(CELL_COLUMNS), "left_anti")
    )
    slot_stats = unskewed_samples.groupBy(*slot_key).agg(
        *aliased_columns(
            mean="avg(volume)", median="median(volume) FILTER (WHERE is_alike)"
        )
    )
    if skewed_keys is not None:
        skewed_samples = samples.join(skewed_keys, list(CELL_COLUMNS))
        medians = exact_median(
            skewed_samples.filter("is_alike").groupBy(*slot_key, "volume").count(),
            slot_key,
            "volume",
            "count",
        )
        slot_stats = slot_stats.unionByName(
            skewed_samples.groupBy(*slot_key)
            .agg(*aliased_columns(mean="avg(volume)"))
            .join(medians, slot_key, "left")
        )
    return (
        history.groupBy(*CELL_COLUMNS)
        .agg(*aliased_columns(baseline_mb="avg(volume)"))
        .selectExpr("*", f"explode(sequence(0, {SLOTS_PER_DAY - 1})) AS slot")
        .join(slot_stats, slot_key, "left")
        .selectExpr(
            *CELL_COLUMNS,
            "slot",
            "greatest(coalesce(median, mean, baseline_mb), 0) AS forecast_mb",
            "baseline_mb",
        )
    )


def predict(model: DataFrame, periods: DataFrame, day: date) -> DataFrame:
    """Return the forecasts for ``day``, left-joined to the actual volumes."""
    begintime = format_local_seconds(
        f"{to_local_seconds(literal(f'{day} 00:00:00'))} + slot * {PERIOD_SECONDS}"
    )
    actuals = periods.filter(f"startswith(begintime, '{day}')").selectExpr(
        *CELL_KEY, f"{DOWNLINK_MB} AS actual_mb"
    )
    return (
        with_columns(model, begintime=begintime)
        .drop("slot")
        .join(actuals, list(CELL_KEY), "left")
    )
