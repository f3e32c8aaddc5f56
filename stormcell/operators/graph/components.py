"""Connected components, in a number of iterations logarithmic in the component size.

Links are rewired until each component is a star centred on its smallest vertex, using the alternating
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Between steps, each task also collapses the links in its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stormcell.functions.sql import aliased_columns
from stormcell.operators.joins import with_group_aggregates
from stormcell.workspace import materialize

MAX_LINKS_IN_MEMORY = 2_000_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_in_memory: int = MAX_LINKS_IN_MEMORY
) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest ``vertex`` reachable from each over the undirected ``edges``."""
    links = edges.where("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    while True:
        links = materialize(
            _collapse_locally(links.distinct(), links_in_memory), "links"
        )
        if _is_star_forest(links):
            break
        links = _small_star(materialize(_large_star(links), "links"))
    return nodes.join(
        links.withColumnRenamed("high", "vertex"), "vertex", "left"
    ).selectExpr(*nodes.columns, "coalesce(low, vertex) AS component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    symmetric_links = links.selectExpr(
        "stack(2, high, low, low, high) AS (vertex, neighbour)"
    )
    return (
        with_group_aggregates(
            symmetric_links, ["vertex"], ["neighbour"], lowest=("min", "neighbour")
        )
        .where("neighbour > vertex")
        .selectExpr("neighbour AS high", "least(lowest, vertex) AS low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    return with_group_aggregates(
        links, ["high"], ["low"], lowest=("min", "low")
    ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (vertex, is_high)"
    )
    violation_flags = endpoints.groupBy("vertex").agg(
        *aliased_columns(tangled="bool_or(is_high) AND count(1) > 1")
    )
    return violation_flags.where("tangled").isEmpty()


def _collapse_locally(links: DataFrame, links_in_memory: int) -> DataFrame:
    """Collapse each partition's links into stars with the same connectivity, in chunks of ``links_in_memory``."""

    def build_stars(chunk: pd.DataFrame) -> pd.DataFrame:
        vertices, endpoints = np.unique(chunk.to_numpy().ravel(), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(vertices))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        is_leaf = vertices != vertices[root]
        return pd.DataFrame({"high": vertices[is_leaf], "low": vertices[root[is_leaf]]})

    def collapse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), links_in_memory):
                buffer.append(batch.iloc[start : start + links_in_memory])
                if sum(map(len, buffer)) >= links_in_memory:
                    yield build_stars(pd.concat(buffer))
                    buffer = []
        if buffer:
            yield build_stars(pd.concat(buffer))

    return links.mapInPandas(collapse_partition, "high bigint, low bigint")
