"""Task-local steps of a polygon dissolve, on edges ``(x1, y1, x2, y2)`` in integer coordinates."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa

UNITS_PER_DEGREE = 10_000_000
EDGE_PAIRS_PER_BATCH = 500_000

EDGE_FIELDS = ("x1", "y1", "x2", "y2")
EVENT_FIELDS = (*EDGE_FIELDS, "x", "y", "left_step", "right_step")

Point = tuple[int, int]


def find_events(shapes: pa.Array, arcs: pa.Array, polygons: pa.Array) -> pa.Array:
    """For each pair of a shape's arc and a polygon, find where the polygon starts or stops covering a side of an edge.

    Events that cannot affect the outline are dropped. A pair with only redundant events keeps one, with zero steps,
    as a marker that the two intersect.
    """
    (edges, arc_sizes), (polygon_edges, polygon_sizes) = _flatten_edges(
        arcs
    ), _flatten_edges(polygons)
    edge_to_row = np.repeat(np.arange(len(arcs)), arc_sizes)
    pair_counts = polygon_sizes[edge_to_row]
    polygon_offsets = (np.cumsum(polygon_sizes) - polygon_sizes)[edge_to_row]
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // EDGE_PAIRS_PER_BATCH)) + 1
    )
    changes = []
    for batch in np.split(np.arange(len(edges)), batch_bounds):
        edge_idx = np.repeat(batch, pair_counts[batch])
        polygon_edge_idx = (
            polygon_offsets[edge_idx]
            + np.arange(len(edge_idx))
            - np.searchsorted(edge_idx, edge_idx)
        )
        changes.append(
            _compute_coverage_changes(
                *_find_crossings(
                    edge_idx, edges[edge_idx], polygon_edges[polygon_edge_idx]
                )
            )
        )
    changes = np.concatenate(changes, axis=1)
    is_redundant = _is_redundant_event(
        np.column_stack([shapes.to_numpy()[edge_to_row], edges.reshape(-1, 4)]),
        *changes,
    )
    pair_idx = edge_to_row[changes[0]]
    is_marker = (np.diff(pair_idx, prepend=-1) > 0) & ~np.isin(
        pair_idx, pair_idx[~is_redundant]
    )
    changes[-2:, is_redundant] = 0
    edge_idx, *columns = changes[:, ~is_redundant | is_marker]
    events = pa.StructArray.from_arrays(
        [*edges[edge_idx].reshape(-1, 4).T, *columns], EVENT_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(edge_to_row[edge_idx], np.arange(len(arcs) + 1)), events
    )


def link_pieces(tiles: pa.Array) -> pa.Array:
    """Link the directed segments that start in each tile into non-branching paths."""
    return pa.array(
        [_link(pieces) for pieces in tiles.to_pylist()],
        pa.list_(pa.list_(pa.list_(pa.int64()))),
    )


def chain_rings(outlines: pa.Array) -> pa.Array:
    """Assemble each list of directed paths into closed rings, with coordinates in degrees."""
    rings = [
        _sort_rings_by_area(_assemble_rings(paths)) for paths in outlines.to_pylist()
    ]
    return pa.array(rings, pa.list_(pa.list_(pa.list_(pa.float64()))))


def _flatten_edges(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all edges in a column as pairs of points, along with the edge count per row."""
    edges = np.column_stack([field.to_numpy() for field in column.flatten().flatten()])
    return edges.reshape(-1, 2, 2), column.value_lengths().to_numpy().astype(np.int64)


def _cross_product(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]


def _find_crossings(
    edge_idx: np.ndarray, edges: np.ndarray, polygon_edges: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find where polygon edges cross two lines offset infinitesimally to the left and right of each edge.

    Crossings before the edge are clamped to its start, and those after it are dropped. Returns each crossing's
    edge index, distance from the start and coordinates, and a flag per line for whether it is crossed.
    """
    start, end, p, q = (
        edges[:, 0],
        edges[:, 1],
        polygon_edges[:, 0],
        polygon_edges[:, 1],
    )
    side_p, side_q = np.sign(_cross_product(end - start, p - start)), np.sign(
        _cross_product(end - start, q - start)
    )
    intersects = side_p * side_q <= 0
    edge_idx, start, end, p, q, side_p, side_q = (
        array[intersects] for array in (edge_idx, start, end, p, q, side_p, side_q)
    )

    orientation = np.sign(side_q - side_p)
    direction = np.sign(end - start)
    past_start, past_end = (
        np.where(
            orientation == 0,
            ((p - point) * direction).sum(axis=1),
            _cross_product(p - point, q - p) * orientation,
        )
        for point in (start, end)
    )
    is_interior = (past_start > 0) & (past_end < 0)
    # Use Python ints: the product can overflow 64 bits, and both edges must round their crossing to the same point.
    from_start = past_start[is_interior, None].astype(object)
    to_end = -past_end[is_interior, None].astype(object)
    offset = np.zeros_like(start)
    offset[is_interior] = (
        2 * (end - start)[is_interior] * from_start + from_start + to_end
    ) // (2 * (from_start + to_end))
    crosses = np.column_stack(
        [(side_p > 0) != (side_q > 0), (side_p < 0) != (side_q < 0)]
    )
    return tuple(
        array[past_end < 0]
        for array in (edge_idx, abs(offset).sum(axis=1), start + offset, crosses)
    )


def _compute_coverage_changes(
    edge_idx: np.ndarray, distance: np.ndarray, points: np.ndarray, crosses: np.ndarray
) -> np.ndarray:
    """Return rows of edge index, x, y and the changes in left and right coverage, which toggles at each crossing."""
    positions, first_idx, position_idx = np.unique(
        edge_idx << 33 | distance, return_index=True, return_inverse=True
    )
    toggles = np.zeros((len(positions), 2), np.int64)
    np.add.at(toggles, position_idx, crosses)
    edge_idx = edge_idx[first_idx]
    prior_toggles = np.cumsum(toggles, axis=0) - toggles
    prior_toggles -= prior_toggles[np.searchsorted(edge_idx, edge_idx)]
    steps = (prior_toggles + toggles) % 2 - prior_toggles % 2
    return np.column_stack([edge_idx, points[first_idx], steps])[
        (distance[first_idx] > 0) | steps.any(axis=1)
    ].T


def _is_redundant_event(
    edges: np.ndarray,
    edge_idx: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    left_step: np.ndarray,
    right_step: np.ndarray,
) -> np.ndarray:
    """Flag events on edges that one polygon fully covers on both sides, except the event recording that coverage.

    No other polygon can uncover such an edge. ``edges`` holds each edge's shape and endpoints, once per paired polygon.
    """
    unique_idx, inverse, n_events = np.unique(
        edge_idx, return_inverse=True, return_counts=True
    )
    order = np.lexsort(edges[unique_idx].T)
    sorted_edges = edges[unique_idx[order]]
    edge_id = np.zeros(len(unique_idx), np.int64)
    edge_id[order[1:]] = np.cumsum((sorted_edges[1:] != sorted_edges[:-1]).any(axis=1))
    at_start = (x == edges[edge_idx, 1]) & (y == edges[edge_idx, 2])
    covering_events = np.flatnonzero(
        at_start & (n_events[inverse] == 1) & (left_step == 1) & (right_step == 1)
    )
    covered_edge_ids, first_idx = np.unique(
        edge_id[inverse[covering_events]], return_index=True
    )
    is_redundant = np.isin(edge_id[inverse], covered_edge_ids)
    is_redundant[covering_events[first_idx]] = False
    return is_redundant


def _bearing(origin: Point, target: Point) -> float:
    return math.atan2(target[1] - origin[1], target[0] - origin[0])


def _drop_collinear_points(cycle: list[Point]) -> list[Point]:
    """Return a closed ring without collinear points, starting at its lexicographically smallest point."""
    corners = [
        (x, y)
        for (x0, y0), (x, y), (x1, y1) in zip(
            cycle[-1:] + cycle, cycle, cycle[1:] + cycle[:1]
        )
        if (x - x0) * (y1 - y) != (y - y0) * (x1 - x)
    ]
    start_idx = corners.index(min(corners)) if corners else 0
    return corners[start_idx:] + corners[: start_idx + 1]


def _link(pieces: list[list[int]]) -> list[list[Point]]:
    """Link directed segments into paths. A path stops at a dead end or a branch point."""
    successors = defaultdict(list)
    for x1, y1, x2, y2 in sorted(pieces):
        successors[x1, y1].append((x2, y2))
    pass_through = {
        point
        for targets in successors.values()
        for point in targets
        if len(successors.get(point, ())) == 1
    }
    paths = []
    for start in sorted(successors, key=pass_through.__contains__):
        while successors[start]:
            path = [start, successors[start].pop()]
            while path[-1] in pass_through and successors[path[-1]]:
                path.append(successors[path[-1]].pop())
            paths.append(path)
    return paths


def _assemble_rings(paths: list[list[list[int]]]) -> list[list[Point]]:
    """Assemble directed paths into closed rings, raising ``ValueError`` if one cannot be closed.

    At a branch point, taking the sharpest right turn keeps the walk on the same face.
    A walk that revisits a point closes a ring there, so no ring touches itself.
    """
    paths_by_start = defaultdict(list)
    for path in sorted(paths):
        paths_by_start[tuple(path[0])].append(list(map(tuple, path)))

    rings = []
    for current in list(paths_by_start):
        walk, walk_index = [], {}
        while outgoing := paths_by_start[current]:
            back_bearing = _bearing(current, walk[-1][-2]) if walk else 0
            walk_index[current] = len(walk)
            walk.append(
                min(
                    outgoing,
                    key=lambda path: (_bearing(current, path[1]) - back_bearing)
                    % math.tau,
                )
            )
            outgoing.remove(walk[-1])
            if (current := walk[-1][-1]) in walk_index:
                ring_paths = walk[walk_index[current] :]
                rings.append(
                    _drop_collinear_points(
                        [point for path in ring_paths for point in path[1:]]
                    )
                )
                for _ in ring_paths:
                    del walk_index[walk.pop()[0]]
        if walk:
            raise ValueError(f"an outline does not close at {current}")
    return rings


def _sort_rings_by_area(rings: list[list[Point]]) -> list[list[tuple[float, float]]]:
    areas = [
        sum((q[0] - p[0]) * (q[1] + p[1]) for p, q in pairwise(ring)) for ring in rings
    ]
    by_area = sorted(zip(areas, rings, strict=True), reverse=True)
    return [
        [(x / UNITS_PER_DEGREE, y / UNITS_PER_DEGREE) for x, y in ring]
        for area, ring in by_area
        if area
    ]
