"""Dissolve overlapping polygons into the boundaries of their union.

The boundary of a union consists of the edge segments that are covered by a polygon on exactly one side.
This can be determined independently for each edge:

1. a box join pairs short arcs of edges with nearby polygons;
2. each pair yields *events*, the points of an edge at which that polygon starts or stops covering its
   left or right side;
3. a running sum per edge turns the events into boundary segments;
4. polygons that touch are grouped by connected components, and each component's segments are linked within
   grid tiles, leaving only a few long paths to be stitched into rings.

Heavily overlapping polygons are first dissolved in small batches, and the results are then dissolved again,
which avoids an all-pairs comparison.

Coordinates are integer multiples of 1e-7 degrees (1 cm), so orientation tests are exact, and shared edges
and vertices, which are common in alert feeds, need no tolerance. Only intersection points are rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions import geometry
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.operators import edge_tracing
from stormcell.operators.box_join import (
    OVERLAP_DEPTH_RATIO,
    Grid,
    box_join,
    compute_sampling_strides,
)
from stormcell.operators.edge_tracing import EDGE_FIELDS, EVENT_FIELDS, UNITS_PER_DEGREE
from stormcell.operators.graph.components import connected_components
from stormcell.workspace import materialize, estimate_partitions

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(edge_tracing)

ARC_EDGES = 128
SHAPES_PER_BLOCK = 512
# A tile is about 0.4 degrees wide.
TILE_BITS = 22
# Estimated memory per edge in the box join, including replicas, and per event during aggregation and sorting.
JOINED_EDGE_BYTES, EVENT_BYTES = 640, 256

_GRID = Grid(
    left=[("arc_west", "arc_east"), ("arc_south", "arc_north")],
    right=[("west", "east"), ("south", "north")],
    finest=UNITS_PER_DEGREE // 16,
)


def dissolve(
    shapes: DataFrame, keys: Sequence[str], pile_ratio: int = OVERLAP_DEPTH_RATIO
) -> tuple[DataFrame, DataFrame]:
    """Dissolve the polygons (a unique numeric ``shape`` ID and ``rings``) that share ``keys``.

    Returns the mapping from ``shape`` to ``component``, and the ``rings`` of each component with non-zero
    area: clockwise outer rings first, then counterclockwise holes. Only a component's final boundary,
    which is a single value in the result, is ever aggregated in one task.
    """
    polygons = _to_fixed_point(shapes)
    members = polygons.selectExpr("shape", "shape AS component")
    for n_batches in compute_sampling_strides(
        polygons.filter("size(edges) > 0"), [_GRID], keys, pile_ratio
    ):
        batches = with_columns(
            polygons, batch=f"pmod(xxhash64(shape, {n_batches}), {n_batches})"
        )
        component_mapping, boundaries = _dissolve_once(batches, [*keys, "batch"])
        members = _remap_components(members, component_mapping)
        polygons = _to_fixed_point(
            boundaries.selectExpr(*keys, "component AS shape", "rings")
        )
    component_mapping, boundaries = _dissolve_once(polygons, keys)
    return _remap_components(members, component_mapping), boundaries.drop(*keys)


def _to_fixed_point(shapes: DataFrame) -> DataFrame:
    """Materialize each shape's ``edges`` and bounding box in fixed-point coordinates."""
    point = f"transform(p, degrees -> bigint(rint(degrees * {UNITS_PER_DEGREE})))"
    edges = geometry.edges(f"transform(rings, ring -> transform(ring, p -> {point}))")
    with_edges = with_columns(
        shapes, edges=f"filter({edges}, e -> e.x1 != e.x2 OR e.y1 != e.y2)"
    ).drop("rings")
    return materialize(
        with_columns(with_edges, **_bounding_box("edges", "")), "polygons"
    )


def _remap_components(members: DataFrame, component_mapping: DataFrame) -> DataFrame:
    return members.join(
        component_mapping.toDF("component", "merged"), "component", "left"
    ).selectExpr("shape", "coalesce(merged, component) AS component")


def _dissolve_once(
    polygons: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    non_empty = polygons.filter("size(edges) > 0")
    arcs = f"transform(sequence(1, greatest(size(edges), 1), {ARC_EDGES}), at -> slice(edges, at, {ARC_EDGES}))"
    events = _compute_coverage_events(
        non_empty.selectExpr(*keys, "shape", f"explode({arcs}) AS arc"), non_empty, keys
    )
    n_tasks = estimate_partitions(polygons.sparkSession, events.count() * EVENT_BYTES)
    adjacency = events.selectExpr("shape AS src", "other AS dst")
    members = connected_components(
        non_empty.selectExpr("shape AS vertex"), adjacency
    ).toDF("shape", "component")
    chain_rings = F.arrow_udf(edge_tracing.chain_rings, "array<array<array<double>>>")
    link_pieces = F.arrow_udf(edge_tracing.link_pieces, "array<array<array<bigint>>>")
    boundaries = (
        _select_boundary_segments(_pieces(events, keys, n_tasks), keys)
        .join(members, "shape")
        .groupBy(
            "component",
            *keys,
            F.shiftright("x1", TILE_BITS),
            F.shiftright("y1", TILE_BITS),
        )
        .agg(*aliased_columns(pieces=f"collect_list(array({', '.join(EDGE_FIELDS)}))"))
        .select("component", *keys, link_pieces("pieces").alias("paths"))
        .groupBy("component", *keys)
        .agg(*aliased_columns(paths="flatten(collect_list(paths))"))
    )
    return members, boundaries.select(
        "component", *keys, chain_rings("paths").alias("rings")
    )


def _bounding_box(edges: str, prefix: str) -> dict[str, str]:
    xs = f"concat({edges}.x1, {edges}.x2)"
    ys = f"concat({edges}.y1, {edges}.y2)"
    return {
        f"{prefix}west": f"array_min({xs})",
        f"{prefix}south": f"array_min({ys})",
        f"{prefix}east": f"array_max({xs})",
        f"{prefix}north": f"array_max({ys})",
    }


def _compute_coverage_events(
    arcs: DataFrame, polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the points on each edge of ``shape`` where polygon ``other`` starts (+1) or stops (-1) covering a side."""
    arc_boxes = with_columns(arcs, **_bounding_box("arc", "arc_"))
    (n_edges,) = polygons.selectExpr("coalesce(sum(size(edges)), 0)").first()
    n_tasks = estimate_partitions(polygons.sparkSession, n_edges * JOINED_EDGE_BYTES)
    other_polygons = polygons.withColumnRenamed("shape", "other")
    pairs = box_join(
        arc_boxes, other_polygons, [_GRID], keys, SHAPES_PER_BLOCK, n_tasks=n_tasks
    )
    fields = ", ".join(f"{name}: bigint" for name in EVENT_FIELDS)
    find_events = F.arrow_udf(edge_tracing.find_events, f"array<struct<{fields}>>")
    events = pairs.select(
        *keys, "shape", "other", F.inline_outer(find_events("shape", "arc", "edges"))
    )
    return materialize(events.filter("x IS NOT NULL"), "edge-events")


def _pieces(events: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Split edges at their events into segments from ``x, y`` to ``next_x, next_y``, flagging the covered sides."""
    edge_window = f"OVER (PARTITION BY {', '.join((*EDGE_FIELDS, *keys))} ORDER BY abs(x - x1) + abs(y - y1))"
    by_edge = events.repartition(n_tasks, *EDGE_FIELDS, *keys)
    coverage_deltas = by_edge.groupBy(*EDGE_FIELDS, *keys, "x", "y").agg(
        *aliased_columns(
            left_step="sum(left_step)", right_step="sum(right_step)", shape="min(shape)"
        )
    )
    return with_columns(
        coverage_deltas,
        next_x=f"coalesce(lead(x) {edge_window}, x2)",
        next_y=f"coalesce(lead(y) {edge_window}, y2)",
        on_left=f"sum(left_step) {edge_window} > 0",
        on_right=f"sum(right_step) {edge_window} > 0",
    ).filter("x != next_x OR y != next_y")


def _select_boundary_segments(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the deduplicated segments with exactly one covered side, oriented so that side is on the right."""
    oriented_columns = {
        "x1": "if(on_right, x, next_x)",
        "y1": "if(on_right, y, next_y)",
        "x2": "if(on_right, next_x, x)",
        "y2": "if(on_right, next_y, y)",
        "slope": "try_divide(y2 - y1, x2 - x1)",
    }
    return (
        pieces.filter("on_left != on_right")
        .groupBy(*keys, *aliased_columns(**oriented_columns))
        .agg(*aliased_columns(shape="min(shape)"))
    )
