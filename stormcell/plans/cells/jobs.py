"""Job entry points that run the cell reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.plans.cells import faults, inventory, kpis, series
from stormcell.plans.inputs import cell_periods
from stormcell.sinks.parquet import write_dataset
from stormcell.sources.tables import read_table
from stormcell.workspace import new_scratch_path


def cell_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each cell's daily traffic, setup success rate, drop rate and availability."""
    base_dir = output_dir or new_scratch_path(spark, "daily-kpis")
    return write_dataset(
        kpis.daily_kpis(cell_periods(spark, data_dir)), f"{base_dir}/kpis", "local_day"
    )


def network_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cell counters by hour at site, controller and network level."""
    return kpis.hourly_rollup(cell_periods(spark, data_dir))


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's daily busy hour and the congestion during that hour."""
    return kpis.busy_hours(cell_periods(spark, data_dir))


def worst_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each controller's five worst cells per day by drop rate."""
    return kpis.rank_worst_cells(cell_periods(spark, data_dir))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of load, power and noise per controller, for alarm thresholds."""
    return kpis.counter_quantiles(cell_periods(spark, data_dir))


def cell_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outages per cell, distinguishing single-cell faults from site failures."""
    return faults.find_outages(cell_periods(spark, data_dir))


def sleeping_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that report as available but carry no traffic for hours."""
    return faults.find_sleeping_cells(cell_periods(spark, data_dir))


def cell_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag periods in which a cell's traffic deviates sharply from its baseline for that hour of day."""
    return series.detect_traffic_anomalies(cell_periods(spark, data_dir))


def cell_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each cell's downlink volume to regular intervals, interpolating short gaps."""
    return series.fill_gaps(cell_periods(spark, data_dir))


def site_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that are missing from the inventory or listed with invalid coordinates or the wrong controller."""
    return inventory.inventory_findings(
        cell_periods(spark, data_dir), read_table(spark, data_dir, "cell_sites")
    )
