"""Handover graph analysis: connected components, PageRank and hop distance to failed cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns
from stormcell.operators.graph.blockwise import find_nearest_sources, page_rank
from stormcell.operators.graph.components import connected_components
from stormcell.operators.graph.numbering import (
    NODES_PER_BLOCK,
    Graph,
    build_indexed_graph,
)
from stormcell.operators.joins import SkewAwareLookup
from stormcell.plans.handovers.relations import SOURCE_COLUMNS
from stormcell.plans.measurements.keys import TARGET_COLUMNS


def build_handover_graph(
    relations: DataFrame, cells_per_block: int = NODES_PER_BLOCK
) -> Graph:
    """Build a graph with one edge per row of relation totals and one node per source or target cell."""
    return build_indexed_graph(
        relations.drop("n_periods"), SOURCE_COLUMNS, TARGET_COLUMNS, cells_per_block
    )


def find_clusters(graph: Graph, min_successes: float = 100) -> DataFrame:
    """Assign cells to connected components over edges with at least ``min_successes``, labelled by minimum cell key."""
    strong_edges = graph.edges.filter(f"successes >= {min_successes}")
    members = connected_components(graph.nodes, strong_edges)
    cluster_summary = members.groupBy("component").agg(
        *aliased_columns(
            cluster_rnc="min_by(rnc_id, vertex)",
            cluster_cell="min_by(cell_id, vertex)",
            n_cells="count(1)",
            n_controllers="count(DISTINCT rnc_id)",
        )
    )
    return (
        SkewAwareLookup(cluster_summary, ["component"], "clusters")
        .join(members, ["vertex"])
        .drop("component", "vertex")
    )


def compute_cell_pagerank(graph: Graph) -> DataFrame:
    """Compute each cell's PageRank, weighted by successful handovers and normalized to a mean of 1."""
    weighted_edges = graph.edges.filter("src != dst AND successes > 0").selectExpr(
        "src", "dst", "successes AS weight"
    )
    return graph.nodes.join(
        page_rank(graph.nodes, weighted_edges), "vertex"
    ).selectExpr(*SOURCE_COLUMNS, "rank AS importance")


def hops_to_failure(graph: Graph, failed_cells: DataFrame) -> DataFrame:
    """Return each cell's nearest failed cell and the hop count to it, following edges with handover attempts."""
    failed_nodes = graph.nodes.join(
        failed_cells.select(*SOURCE_COLUMNS).distinct(), list(SOURCE_COLUMNS)
    )
    reversed_edges = graph.edges.filter("attempts > 0").selectExpr(
        "dst AS src", "src AS dst"
    )
    origin_lookup = SkewAwareLookup(
        failed_nodes.toDF("failed_rnc", "failed_cell", "origin"),
        ["origin"],
        "failed-cells",
    )
    nearest_failures = origin_lookup.join(
        find_nearest_sources(
            origin_lookup.table.selectExpr("origin AS vertex"), reversed_edges
        ),
        ["vertex"],
    )
    return graph.nodes.join(nearest_failures, "vertex", "left").select(
        *SOURCE_COLUMNS, "hops", "failed_rnc", "failed_cell"
    )
