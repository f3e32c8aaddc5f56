"""Read the stored tables and prepare them as job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.plans.masters.compaction import compact_cells, compact_relations
from stormcell.plans.masters.merges import (
    current_cells,
    current_relations,
    open_day_partitioned_table,
)
from stormcell.plans.measurements.lookups import Lookups
from stormcell.sources.record_schema import RecordSchema, read_stored_schema
from stormcell.sources.tables import (
    read_measurement_files,
    read_table,
    repartition_if_skewed,
)
from stormcell.workspace import run_concurrently

# Default days of a load: the current day and the previous day.
LOAD_DAYS = ("2015-07-21", "2015-07-20")
# Subdirectories of the input directory from which reports read the output of the two upserts.
CURRENT_CELLS = "hspa_current"
CURRENT_RELATIONS = "umtscell_current"


def read_stored_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the group and counter lookups from their tables of raw lines."""
    return Lookups.from_lines(
        read_table(spark, data_dir, "pm_group_lines"),
        read_table(spark, data_dir, "pm_counter_lines"),
    )


def load_inputs(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, Lookups, RecordSchema]:
    """Read the measurement files, lookups and schema needed to load ``table_name``."""
    files, lookups, schema = run_concurrently(
        spark,
        lambda: read_measurement_files(spark, data_dir),
        lambda: read_stored_lookups(spark, data_dir),
        lambda: read_stored_schema(spark, data_dir, table_name),
    )
    return files, lookups, schema


def compacted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and compact the appended loads of the cell master."""
    return compact_cells(
        _repartition_by_cell(read_table(spark, data_dir, "hspa_master"))
    )


def compacted_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and compact the appended loads of the neighbour-relation master."""
    return compact_relations(
        _repartition_by_cell(read_table(spark, data_dir, "umtscell_master"))
    )


def cell_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell and period from the ``CURRENT_CELLS`` master, falling back to the compacted loads."""
    table = open_day_partitioned_table(spark, f"{data_dir}/{CURRENT_CELLS}/master")
    return (
        current_cells(table.read())
        if table.exists()
        else compacted_cells(spark, data_dir)
    )


def relation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`cell_periods`, for neighbour relations. Their upserted master still has a row per source file."""
    table = open_day_partitioned_table(spark, f"{data_dir}/{CURRENT_RELATIONS}/master")
    return (
        current_relations(table.read())
        if table.exists()
        else compacted_relations(spark, data_dir)
    )


def _repartition_by_cell(master: DataFrame) -> DataFrame:
    return repartition_if_skewed(master, "rnc_id", "cell_id", max_tasks=2)
