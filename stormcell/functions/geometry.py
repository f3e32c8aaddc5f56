"""Planar geometry for polygons with coordinates in degrees.

*Rings* are ``array<array<array<double>>>``: closed rings of ``[lon, lat]`` points. *Edges* represent the
same polygon as a flat array of ``(x1, y1, x2, y2)``. Point-in-polygon tests apply the even-odd rule
across all rings, so holes are excluded and winding order does not matter.
"""

from __future__ import annotations

from stormcell.functions.sql import let

KM_PER_DEGREE = 111.32


def bounding_box(rings: str) -> dict[str, str]:
    """Return the bounding box as expressions keyed by ``west``, ``south``, ``east`` and ``north``."""
    lons = f"transform(flatten({rings}), point -> point[0])"
    lats = f"transform(flatten({rings}), point -> point[1])"
    return {
        "west": f"array_min({lons})",
        "south": f"array_min({lats})",
        "east": f"array_max({lons})",
        "north": f"array_max({lats})",
    }


def edges(rings: str) -> str:
    """Convert closed rings to a flat array of edges."""
    return f"""flatten(transform({rings}, ring -> zip_with(
        slice(ring, 1, size(ring) - 1),
        slice(ring, 2, size(ring) - 1),
        (p, q) -> struct(p[0] AS x1, p[1] AS y1, q[0] AS x2, q[1] AS y2))))"""


def signed_area(polygon_edges: str, base_lat: str) -> str:
    """Compute the signed area in square degrees with the shoelace formula; clockwise is positive.

    Heights are measured from a nearby ``base_lat`` to preserve precision for small polygons.
    """
    height = f"(edge.y1 - {base_lat} + (edge.y2 - {base_lat})) / 2"
    return f"aggregate({polygon_edges}, 0D, (area, edge) -> area + (edge.x2 - edge.x1) * {height})"


def km2_per_square_degree(lat: str) -> str:
    """Return the area in square kilometres of one square degree at the given latitude."""
    return f"({KM_PER_DEGREE}D * {KM_PER_DEGREE}D * cos(radians({lat})))"


def crossing_longitudes(polygon_edges: str, lat: str) -> str:
    """Return the unsorted longitudes where the edges cross latitude ``lat``. The count is always even."""
    return f"""transform(
        filter({polygon_edges}, edge -> (edge.y1 > {lat}) != (edge.y2 > {lat})),
        edge -> edge.x1 + ({lat} - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1))"""


def covers_point(polygon_edges: str, lon: str, lat: str) -> str:
    """Check whether the point is inside the polygon, using ray casting."""
    return f"(size(filter({crossing_longitudes(polygon_edges, lat)}, crossing -> crossing > {lon})) % 2 = 1)"


def covered_intervals(polygon_edges: str, lat: str) -> str:
    """Return the ``(from_lon, to_lon)`` intervals inside the polygon at latitude ``lat``."""
    return let(
        "lons",
        f"sort_array({crossing_longitudes(polygon_edges, lat)})",
        """transform(
            filter(lons, (entering, i) -> i % 2 = 0),
            (entering, i) -> struct(entering AS from_lon, lons[2 * i + 1] AS to_lon))""",
    )


def edges_overlapping_bbox(
    polygon_edges: str, west: str, south: str, east: str, north: str
) -> str:
    """Return the edges whose bounding box intersects the given one."""
    return f"""filter({polygon_edges}, near ->
        greatest(near.x1, near.x2) >= {west} AND least(near.x1, near.x2) <= {east}
        AND greatest(near.y1, near.y2) >= {south} AND least(near.y1, near.y2) <= {north})"""


def _side(edge: str, x: str, y: str) -> str:
    """Return the point's orientation relative to the edge: 1 if left, -1 if right, 0 if collinear."""
    return (
        f"signum(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def boundaries_intersect(edges_a: str, edges_b: str) -> str:
    """Check whether any edge of one polygon crosses or touches an edge of the other."""
    bbox = (
        "least(a.x1, a.x2)",
        "least(a.y1, a.y2)",
        "greatest(a.x1, a.x2)",
        "greatest(a.y1, a.y2)",
    )
    return let(
        "others",
        edges_b,
        f"""exists({edges_a}, a -> exists({edges_overlapping_bbox("others", *bbox)}, b ->
            {_side("a", "b.x1", "b.y1")} * {_side("a", "b.x2", "b.y2")} <= 0
            AND {_side("b", "a.x1", "a.y1")} * {_side("b", "a.x2", "a.y2")} <= 0))""",
    )


def covers_any_point(polygon_edges: str, points: str) -> str:
    """Check whether any of the ``[lon, lat]`` points is inside the polygon."""
    return (
        f"exists({points}, held -> {covers_point(polygon_edges, 'held[0]', 'held[1]')})"
    )
