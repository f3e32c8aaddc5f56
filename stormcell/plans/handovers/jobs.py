"""Job entry points that run the handover reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.times import day_filter
from stormcell.plans.cells.faults import IS_DOWN
from stormcell.plans.handovers import network, rehoming, relations
from stormcell.plans.inputs import cell_periods, relation_periods
from stormcell.sinks.parquet import write_dataset
from stormcell.sources.tables import read_table
from stormcell.workspace import new_scratch_path

OUTAGE_DAY = "2015-07-20"


def _relation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.relation_totals(relation_periods(spark, data_dir))


def handover_relation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute handover volume and success rate for each neighbour relation."""
    return relations.relation_kpis(_relation_totals(spark, data_dir))


def one_way_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the neighbour plan for active relations with an invalid target or no reverse relation."""
    return relations.neighbour_findings(_relation_totals(spark, data_dir))


def rnc_handover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate handover traffic within and between controllers."""
    return relations.controller_matrix(_relation_totals(spark, data_dir))


def cell_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's daily handovers with its session setups."""
    return relations.cell_mobility(
        cell_periods(spark, data_dir), relation_periods(spark, data_dir)
    )


def approx_active_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of the active relations and use them to estimate the distinct count."""
    sketches = relations.daily_relation_sketches(
        read_table(spark, data_dir, "umtscell_master")
    )
    base_dir = output_dir or new_scratch_path(spark, "relation-sketches")
    return relations.estimate_active_relations(
        write_dataset(sketches, f"{base_dir}/sketches")
    )


def handover_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells that are connected by heavy handover traffic."""
    return network.find_clusters(
        network.build_handover_graph(_relation_totals(spark, data_dir))
    )


def handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by their PageRank in the handover graph."""
    return network.compute_cell_pagerank(
        network.build_handover_graph(_relation_totals(spark, data_dir))
    )


def outage_hops(spark: SparkSession, data_dir: str, day: str = OUTAGE_DAY) -> DataFrame:
    """Count the handover hops from each cell to the nearest cell that was down on ``day``."""
    down_periods = cell_periods(spark, data_dir).filter(
        f"{day_filter(day)} AND {IS_DOWN}"
    )
    return network.hops_to_failure(
        network.build_handover_graph(_relation_totals(spark, data_dir)), down_periods
    )


def rnc_rehoming_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose moving sites between controllers to reduce inter-controller handovers while balancing load."""
    inventory = read_table(spark, data_dir, "cell_sites")
    return rehoming.build_rehoming_plan(
        cell_periods(spark, data_dir), _relation_totals(spark, data_dir), inventory
    )
