"""Find alerts that overlap in space and time, and group them into storm systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions import geometry
from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import HOUR_SECONDS, MICROS_PER_SECOND
from stormcell.operators.box_join import (
    OVERLAP_DEPTH_RATIO,
    Grid,
    box_join,
    compute_sampling_strides,
)
from stormcell.operators.graph.components import connected_components
from stormcell.operators.joins import with_group_aggregates
from stormcell.plans.alerts.sites import GRID_DEGREES
from stormcell.plans.alerts.zones import BBOX_COLUMNS, POLYGON_KEY
from stormcell.workspace import materialize

GRID_MICROS = 2 * HOUR_SECONDS * MICROS_PER_SECOND
# Polygon intersection tests are expensive, so limit each task to roughly this many zones per join side.
ZONES_PER_BLOCK = 512

_SPATIAL_BOUNDS = [
    [(f"west_{side}", f"east_{side}"), (f"south_{side}", f"north_{side}")]
    for side in "ab"
]
_TIME_BOUNDS = [
    [(f"unix_micros(active_from_{side})", f"unix_micros(active_until_{side}) - 1")]
    for side in "ab"
]
_GRIDS = (Grid(*_SPATIAL_BOUNDS, GRID_DEGREES), Grid(*_TIME_BOUNDS, GRID_MICROS))


def _prepare_join_side(zones: DataFrame, label: str, side: str) -> DataFrame:
    outlines = zones.select(
        *aliased_columns(
            label=label,
            edges=geometry.edges("rings"),
            ring_starts="transform(rings, ring -> ring[0])",
        ),
        *BBOX_COLUMNS,
        "active_from",
        "active_until",
    )
    return outlines.toDF(*(f"{column}_{side}" for column in outlines.columns))


def _find_intersecting_zones(
    a: DataFrame, b: DataFrame, label: str, block_rows: int, condition: str = "true"
) -> DataFrame:
    """Return the pairs of zones that differ in ``label`` and intersect in both space and time.

    Outlines are shuffled with their bounding boxes, so each candidate pair is tested in the task that finds it. If the
    boundaries do not intersect, each ring is entirely inside or outside the other polygon, so testing one point suffices.
    """
    containment_checks = [
        geometry.covers_any_point(f"edges_{outer}", f"ring_starts_{inner}")
        for outer, inner in ("ab", "ba")
    ]
    boundary_check = geometry.boundaries_intersect(
        geometry.edges_overlapping_bbox(
            "edges_a", *(f"{bound}_b" for bound in BBOX_COLUMNS)
        ),
        geometry.edges_overlapping_bbox(
            "edges_b", *(f"{bound}_a" for bound in BBOX_COLUMNS)
        ),
    )
    sides = _prepare_join_side(a, label, "a"), _prepare_join_side(b, label, "b")
    candidates = box_join(
        *sides, _GRIDS, block_rows=block_rows, labels=("label_a", "label_b")
    )
    return candidates.filter(condition).filter(
        " OR ".join((*containment_checks, boundary_check))
    )


def alert_overlaps(zones: DataFrame, block_rows: int = ZONES_PER_BLOCK) -> DataFrame:
    """Return the pairs of alerts whose zones intersect in space and time."""
    return (
        _find_intersecting_zones(
            zones, zones, "alert_id", block_rows, "label_a < label_b"
        )
        .groupBy(*aliased_columns(alert_a="label_a", alert_b="label_b"))
        .agg(
            *aliased_columns(
                n_zone_pairs="count(1)",
                first_met="min(greatest(active_from_a, active_from_b))",
            )
        )
    )


def storm_systems(
    zones: DataFrame,
    block_rows: int = ZONES_PER_BLOCK,
    pile_ratio: int = OVERLAP_DEPTH_RATIO,
) -> DataFrame:
    """Assign each alert to a storm system: a connected component of overlaps, identified by its minimum alert ID.

    A dense cluster of alerts has far more overlaps than are needed to connect it. When one exists, zones are
    first joined to a sample of the others, and those already in the same system are not compared again.
    """
    alerts = zones.groupBy("alert_id").agg(
        *aliased_columns(
            active_from="min(active_from)", active_until="max(active_until)"
        )
    )

    def merge_systems(intersections: DataFrame, members: DataFrame) -> DataFrame:
        edges = intersections.selectExpr("label_a AS src", "label_b AS dst")
        components = connected_components(
            members.withColumnRenamed("system_id", "vertex"), edges
        )
        return components.drop("vertex").withColumnRenamed("component", "system_id")

    members, labelled_zones = (
        with_columns(df, system_id="alert_id") for df in (alerts, zones)
    )
    for stride in compute_sampling_strides(
        _prepare_join_side(zones, "alert_id", "b"), _GRIDS, ratio=pile_ratio
    ):
        sample = labelled_zones.filter(
            f"pmod(xxhash64({', '.join(POLYGON_KEY)}), {stride}) = 0"
        )
        members = materialize(
            merge_systems(
                _find_intersecting_zones(
                    labelled_zones, sample, "system_id", block_rows
                ),
                members,
            ),
            "systems",
        )
        labelled_zones = materialize(
            zones.join(members.select("alert_id", "system_id"), "alert_id"),
            "system-zones",
        )
    return with_group_aggregates(
        merge_systems(
            _find_intersecting_zones(
                labelled_zones,
                labelled_zones,
                "system_id",
                block_rows,
                "label_a < label_b",
            ),
            members,
        ),
        ["system_id"],
        ["alert_id"],
        n_alerts=("sum", "1"),
        system_from=("min", "active_from"),
        system_until=("max", "active_until"),
    ).select("alert_id", "system_id", "n_alerts", "system_from", "system_until")
