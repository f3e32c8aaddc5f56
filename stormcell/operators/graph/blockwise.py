"""Block-partitioned PageRank and nearest-source search.

Running one Spark job per hop would take a hundred jobs or more. Instead, each task solves its block
to convergence, and only cross-block messages are shuffled between iterations. Messages are aggregated
per target on the map side, so nodes with a high in-degree stay cheap. Intra-block edges are
partitioned once and cached on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.operators.graph.numbering import vertex_block_id
from stormcell.operators.joins import with_group_aggregates
from stormcell.workspace import cached, materialize_with_metrics, get_shuffle_partitions

EDGES_PER_BLOCK = 5_000_000
# Number of recent PageRank iterations used for Anderson acceleration.
ACCELERATION_HISTORY_SIZE = 8

_WITHIN_BLOCK = f"{vertex_block_id('src')} = {vertex_block_id('dst')}"


@dataclass(frozen=True)
class _PartitionedEdges:
    """Edges split into ``inner`` (held in memory by each block's task) and ``border`` (traversed with a join)."""

    inner: DataFrame
    border: DataFrame

    def settled(
        self,
        rows: DataFrame,
        solve_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``solve_block`` to each block's ``rows`` and inner edges. ``rows`` must have a ``vertex`` column."""
        blocks = with_columns(rows, block=vertex_block_id("vertex")).groupBy("block")
        return blocks.cogroup(self.inner.groupBy("block")).applyInArrow(
            solve_block, schema
        )

    def leaving(self, state: DataFrame) -> DataFrame:
        """Join each border edge to the ``state`` row of its source vertex."""
        return self.border.withColumnRenamed("src", "vertex").join(state, "vertex")


@contextmanager
def _partition_edges(
    edges: DataFrame, edges_per_block: int
) -> Iterator[_PartitionedEdges]:
    """Split off the border edges: all cross-block edges, plus enough others to keep the densest block within its limit."""
    edges, metrics = materialize_with_metrics(
        edges, "block-edges", n_within=f"count_if({_WITHIN_BLOCK})"
    )
    stride = 1
    if metrics["n_within"] > edges_per_block:
        block_sizes = (
            edges.filter(_WITHIN_BLOCK)
            .groupBy(*aliased_columns(block=vertex_block_id("src")))
            .count()
        )
        stride = block_sizes.selectExpr(
            f"ceil(max(count) / {edges_per_block})"
        ).first()[0]
    is_inner = f"{_WITHIN_BLOCK} AND pmod(xxhash64(src, dst), {stride}) = 0"
    inner_edges = with_columns(edges.filter(is_inner), block=vertex_block_id("src"))
    with cached(
        inner_edges.repartition(
            get_shuffle_partitions(edges.sparkSession), "block"
        ).sortWithinPartitions("block")
    ) as inner_edges:
        yield _PartitionedEdges(inner_edges, edges.filter(f"NOT ({is_inner})"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute PageRank (``vertex``, ``rank``), normalized to a mean of 1. Each edge ``weight`` must be positive.

    A node's total is 1 plus its incoming contributions, and it propagates the fraction ``damping`` of that.
    Redistributing the mass of dangling nodes uniformly would scale all totals by the same factor, so a single
    final normalization replaces that step.

    Each iteration solves the blocks using an estimate of the totals across their borders. The next estimate is
    the combination of recent results that minimizes the residual (Anderson acceleration). Iteration stops when
    every total is within the relative ``tolerance`` of its estimate.
    """

    def solve_block(rows: pa.Table, inner_edges: pa.Table) -> pa.Table:
        state = rows.filter(rows["guess"].is_valid()).sort_by("vertex")
        id_columns = rows["vertex"], inner_edges["src"], inner_edges["dst"]
        receivers, src, dst = (
            np.searchsorted(state["vertex"].to_numpy(), ids.to_numpy())
            for ids in id_columns
        )
        delta = np.bincount(receivers, rows["inflow"].to_numpy())
        share = inner_edges["share"].to_numpy()
        total = delta.copy()
        while delta.max() > tolerance / 1000:
            delta = np.bincount(dst, delta[src] * share, len(state))
            total += delta
        return state.drop_columns(["inflow", "block"]).append_column(
            "total", pa.array(total)
        )

    normalized_edges = with_group_aggregates(
        edges, ["src"], ["dst"], outgoing=("sum", "weight")
    ).selectExpr("src", "dst", f"{damping}D * weight / outgoing AS share")
    schema = "vertex bigint, guess double, totals array<double>, errors array<double>, total double"
    empty_array, gram_matrix = "CAST(array() AS array<double>)", np.empty((0, 0))
    rows = with_columns(
        nodes.select("vertex"),
        guess="1D",
        inflow="1D",
        totals=empty_array,
        errors=empty_array,
    )
    with _partition_edges(normalized_edges, edges_per_block) as blocks:
        while True:
            state, metrics = materialize_with_metrics(
                blocks.settled(rows, solve_block, schema).selectExpr(
                    "vertex",
                    f"slice(array_prepend(totals, total), 1, {ACCELERATION_HISTORY_SIZE}) AS totals",
                    f"slice(array_prepend(errors, total - guess), 1, {ACCELERATION_HISTORY_SIZE}) AS errors",
                ),
                "block-state",
                n_unsettled=f"count_if(abs(errors[0]) > {tolerance} * totals[0])",
                mean_total="coalesce(avg(totals[0]), 1)",
                **{
                    f"product{lag}": f"sum(errors[0] * get(errors, {lag}))"
                    for lag in range(ACCELERATION_HISTORY_SIZE)
                },
            )
            if not metrics["n_unsettled"]:
                return state.selectExpr(
                    "vertex", f"totals[0] / {metrics['mean_total']!r}D AS rank"
                )
            gram_matrix = np.pad(gram_matrix, (1, 0))[
                :ACCELERATION_HISTORY_SIZE, :ACCELERATION_HISTORY_SIZE
            ]
            gram_matrix[0] = gram_matrix[:, 0] = [
                metrics[f"product{lag}"] for lag in range(len(gram_matrix))
            ]
            estimate_expr = " + ".join(
                f"{weight!r}D * totals[{lag}]"
                for lag, weight in enumerate(_solve_min_norm_weights(gram_matrix))
            )
            estimates = with_columns(state, guess=estimate_expr, inflow="1D")
            messages = (
                blocks.leaving(estimates)
                .groupBy(*aliased_columns(vertex="dst"))
                .agg(*aliased_columns(inflow="sum(guess * share)"))
            )
            rows = estimates.unionByName(messages, allowMissingColumns=True)


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with the given Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def find_nearest_sources(
    sources: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """For each ``vertex`` reachable from ``sources``, find the nearest source (``origin``) and its distance in ``hops``.

    Ties go to the smallest source ID. The frontier consists of the vertices that have just improved. It is
    expanded within each block by a task, and across blocks by a join with a ``min`` aggregate.
    """

    def solve_block(rows: pa.Table, inner_edges: pa.Table) -> pa.Table:
        id_columns = [
            ids.to_numpy()
            for ids in (
                rows["vertex"],
                *inner_edges.sort_by("src").select(["src", "dst"]).columns,
            )
        ]
        vertices = np.unique(np.concatenate(id_columns))
        reached, src, dst = (np.searchsorted(vertices, ids) for ids in id_columns)
        edge_offsets = np.searchsorted(src, np.arange(len(vertices) + 1))
        # Pack each candidate into one integer that sorts by hops, then by origin.
        origins, origin_idx = np.unique(rows["origin"].to_numpy(), return_inverse=True)
        candidates = rows["hops"].to_numpy().astype(np.int64) << 32 | origin_idx
        is_known = ~rows["is_new"].to_numpy()
        best = np.full(len(vertices), unreached := np.iinfo(np.int64).max)
        best[reached[is_known]] = candidates[is_known]
        previous_best = best.copy()
        while len(frontier := np.unique(reached[candidates < best[reached]])):
            np.minimum.at(best, reached, candidates)
            degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
            out_edge_idx = np.repeat(
                edge_offsets[frontier + 1] - np.cumsum(degrees), degrees
            ) + np.arange(degrees.sum())
            reached = dst[out_edge_idx]
            candidates = np.repeat(best[frontier] + (1 << 32), degrees)
        vertices, is_new, best = (
            values[best < unreached]
            for values in (vertices, best < previous_best, best)
        )
        hops = (best >> 32).astype(np.int32)
        origin = origins[best.astype(np.int32)]
        return pa.table(
            {"vertex": vertices, "hops": hops, "origin": origin, "is_new": is_new}
        )

    rows = sources.selectExpr(
        "vertex", "0 AS hops", "vertex AS origin", "true AS is_new"
    )
    with _partition_edges(edges.select("src", "dst"), edges_per_block) as blocks:
        while True:
            solved = blocks.settled(
                rows,
                solve_block,
                "vertex bigint, hops int, origin bigint, is_new boolean",
            )
            state, metrics = materialize_with_metrics(
                solved, "block-state", n_new="count_if(is_new)"
            )
            if not metrics["n_new"]:
                return state.drop("is_new")
            candidates = (
                blocks.leaving(state.filter("is_new"))
                .groupBy("dst")
                .agg(*aliased_columns(best="min(struct(hops, origin))"))
            )
            candidates = candidates.selectExpr(
                "dst", "best.hops + 1", "best.origin", "true"
            )
            rows = with_columns(state, is_new="false").union(candidates)
