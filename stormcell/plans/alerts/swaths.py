"""Hail swaths: each day's overlapping zones dissolved into one geometry, for mapping and claim verification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions import geometry
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import utc_day
from stormcell.operators.dissolve import dissolve
from stormcell.plans.alerts.revisions import REVISION_AGGREGATES
from stormcell.plans.alerts.zones import BBOX_COLUMNS, POLYGON_KEY
from stormcell.workspace import materialize


def build_daily_swaths(zones: DataFrame) -> DataFrame:
    """Return one row per group of overlapping or touching zones that became active on the same UTC day.

    ``rings`` is the exact boundary of their union, in the same format as a zone: clockwise outer rings
    first, then counterclockwise holes. ``swath_id`` is the group's minimum zone key, formatted as
    ``alert-revision-polygon``. Zero-area zones produce no swath. Shape IDs are content hashes, so the
    result does not depend on how the zones are partitioned.
    """
    dated_zones = with_columns(zones, utc_day=utc_day("active_from"))
    shapes = with_columns(
        dated_zones.select("utc_day", "rings").distinct(),
        shape="xxhash64(utc_day, string(rings))",
    )
    shapes = materialize(shapes, "shapes")
    members, outlines = dissolve(shapes, ["utc_day"])
    swath_attributes = (
        dated_zones.join(shapes, ["utc_day", "rings"])
        .join(members, "shape")
        .groupBy("component", "utc_day")
        .agg(
            *aliased_columns(
                swath_id=f"array_join(min(array({', '.join(POLYGON_KEY)})), '-')",
                n_alerts="count(DISTINCT alert_id)",
                n_zones="count(1)",
                severity=REVISION_AGGREGATES["severity"],
                active_from="min(active_from)",
                active_until="max(active_until)",
            )
        )
    )
    outlines_with_bbox = with_columns(
        materialize(outlines, "outlines").filter("size(rings) > 0"),
        **geometry.bounding_box("rings"),
    )
    ring_area = geometry.signed_area(geometry.edges("array(outline)"), "south")
    swath_geometries = with_columns(
        outlines_with_bbox, areas=f"transform(rings, outline -> {ring_area})"
    ).select(
        "component",
        *aliased_columns(
            area_km2=f"aggregate(areas, 0D, (a, b) -> a + b) * {geometry.km2_per_square_degree('(south + north) / 2')}",
            n_holes="size(filter(areas, area -> area < 0))",
        ),
        *BBOX_COLUMNS,
        "rings",
    )
    return swath_attributes.join(swath_geometries, "component").drop("component")
