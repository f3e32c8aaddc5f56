"""Validate and profile alert polygons, and join them to their active time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions import geometry
from stormcell.functions.json import parse_json_strict
from stormcell.functions.sql import (
    aliased_columns,
    with_columns,
    with_expensive_columns,
)
from stormcell.plans.alerts.feed import FEED_ORDER
from stormcell.plans.alerts.revisions import (
    HAS_REVISION_KEY,
    REVISION_AGGREGATES,
    REVISION_KEY,
    get_effective_revisions,
)
from stormcell.workspace import materialize

POLYGON_KEY = (*REVISION_KEY, "polygon_number")
BBOX_COLUMNS = ("west", "south", "east", "north")
ZONE_COLUMNS = (
    *POLYGON_KEY,
    "client_id",
    "severity",
    "active_from",
    "active_until",
    "rings",
)

_IS_POLYGON = "polygon_number IS NOT NULL AND rings IS NOT NULL"


def with_validated_geometry(polygons: DataFrame) -> DataFrame:
    """Parse and validate the JSON in ``rings``, keeping the raw text as ``rings_text``.

    Adds ``status`` and, for ``valid`` rows, the parsed ``rings`` and their bounding box. Any winding
    order is accepted, as are self-intersections, since the even-odd rule handles both.
    """
    parsed = with_expensive_columns(
        polygons.withColumnRenamed("rings", "rings_text"),
        _read=parse_json_strict("rings_text", "array<array<array<double>>>"),
    )
    with_status = with_expensive_columns(
        with_columns(parsed, rings="if(_read.fits, _read.value, NULL)"),
        status="""
            CASE WHEN flatten(rings) IS NULL OR size(rings) = 0
                      OR exists(flatten(rings), p -> p IS NULL OR size(p) != 2 OR size(array_compact(p)) != 2)
                     THEN 'bad_shape'
                 WHEN exists(rings, ring -> size(ring) < 4) THEN 'too_short'
                 WHEN exists(rings, ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
                 WHEN exists(flatten(rings), p -> abs(p[0]) > 180 OR abs(p[1]) > 90) THEN 'out_of_range'
                 ELSE 'valid' END""",
    )
    validated = with_columns(
        with_status, rings="if(status = 'valid', rings, NULL)"
    ).drop("_read")
    return with_expensive_columns(validated, **geometry.bounding_box("rings"))


def _deduplicate_polygons(features: DataFrame) -> DataFrame:
    """Deduplicate across recipients and polls to one row per polygon key, keeping the latest non-null rings."""
    latest_rings = (
        f"max_by(rings, if(rings IS NOT NULL, struct({', '.join(FEED_ORDER)}), NULL))"
    )
    return (
        features.filter(HAS_REVISION_KEY)
        .groupBy(*POLYGON_KEY)
        .agg(*aliased_columns(rings=latest_rings, **REVISION_AGGREGATES))
    )


def profile_polygons(features: DataFrame) -> DataFrame:
    """Return each polygon's status, with its bounding box and area if valid, or its ``rings_text`` if not."""
    area = geometry.signed_area(geometry.edges("rings"), "south")
    return with_validated_geometry(
        _deduplicate_polygons(features.filter(_IS_POLYGON))
    ).selectExpr(
        *POLYGON_KEY,
        "status",
        "array_size(flatten(rings)) AS n_points",
        *BBOX_COLUMNS,
        f"abs({area}) * {geometry.km2_per_square_degree('(south + north) / 2')} AS area_km2",
        "if(status != 'valid', rings_text, NULL) AS rings_text",
    )


def build_zones(features: DataFrame) -> DataFrame:
    """Return the valid polygons of effective revisions, with their active time ranges and bounding boxes."""
    polygons = materialize(_deduplicate_polygons(features), "polygons")
    effective_revisions = get_effective_revisions(polygons).filter(
        "active_until IS NOT NULL"
    )
    valid_polygons = with_validated_geometry(
        polygons.filter(_IS_POLYGON).select(*POLYGON_KEY, "rings")
    ).filter("status = 'valid'")
    return valid_polygons.join(
        effective_revisions.withColumnRenamed("starts_at", "active_from"),
        list(REVISION_KEY),
    ).selectExpr(*ZONE_COLUMNS, *BBOX_COLUMNS)
