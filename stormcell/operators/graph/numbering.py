"""Assign vertex IDs to the nodes of a graph, and partition it into blocks that each fit in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize, materialize_with_metrics

NODES_PER_BLOCK = 100_000
MIN_BLOCKS = 3

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def vertex_block_id(vertex_col: str) -> str:
    """Return a SQL expression for the block that a vertex ID belongs to."""
    return f"shiftright({vertex_col}, {_ROW_BITS})"


@dataclass(frozen=True)
class Graph:
    """``nodes`` has the key columns and ``vertex``; ``edges`` has ``src``, ``dst`` and attributes.

    Vertex IDs are assigned in key order, so the smallest ID corresponds to the smallest key.
    """

    nodes: DataFrame
    edges: DataFrame


def build_indexed_graph(
    edges: DataFrame,
    src_cols: Sequence[str],
    dst_cols: Sequence[str],
    nodes_per_block: int = NODES_PER_BLOCK,
) -> Graph:
    """Build a graph from ``edges``, whose endpoints are identified by ``src_cols`` and ``dst_cols``.

    Blocks are key ranges of at most about ``nodes_per_block`` nodes. When neighbours have similar keys,
    as the cells of one controller do, most edges stay within a block.
    """
    edges = materialize(edges, "edges")
    node_keys, metrics = materialize_with_metrics(
        edges.select(*src_cols).union(edges.select(*dst_cols)).distinct(),
        "node-keys",
        n_nodes="count(1)",
    )
    nodes = materialize(
        node_keys.repartitionByRange(
            max(MIN_BLOCKS, math.ceil(metrics["n_nodes"] / nodes_per_block)), *src_cols
        )
        .sortWithinPartitions(*src_cols)
        .selectExpr("*", "monotonically_increasing_id() AS vertex"),
        "nodes",
    )
    for join_keys, salt_cols, id_col in (
        (src_cols, dst_cols, "src"),
        (dst_cols, src_cols, "dst"),
    ):
        edges = SkewAwareLookup(
            nodes.toDF(*join_keys, id_col), join_keys, "numbers"
        ).join(edges, salt_cols)
    return Graph(nodes, edges.drop(*src_cols, *dst_cols))
