"""Join alerts to the radio network to find affected sites and measure the impact on their cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormcell.functions import geometry
from stormcell.functions.numbers import is_finite
from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    PERIOD_SECONDS,
    to_local_seconds,
)
from stormcell.operators.box_join import Grid, box_join
from stormcell.operators.running import with_running_aggregates
from stormcell.plans.alerts.features import SEVERITIES, severity_name, severity_rank
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements.keys import CELL_COLUMNS
from stormcell.workspace import materialize

# Finest grid resolution for point-in-polygon joins, about 7 km.
GRID_DEGREES = 1 / 16
PERIOD_MICROS = PERIOD_SECONDS * MICROS_PER_SECOND

_HAS_POSITION = f"{is_finite('lon')} AND {is_finite('lat')}"


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, extra_grids: Sequence[Grid] = ()
) -> DataFrame:
    """Join each point (``lon``, ``lat``) to the polygons (``rings`` and bounding box) that cover it.

    ``extra_grids`` adds dimensions, such as time, in which the two must also overlap.
    """
    spatial_grid = Grid(
        [("lon", "lon"), ("lat", "lat")],
        [("west", "east"), ("south", "north")],
        GRID_DEGREES,
    )
    outlines = with_columns(polygons, edges=geometry.edges("rings")).drop("rings")
    valid_points = points.filter("abs(lon) <= 180 AND abs(lat) <= 90")
    candidates = box_join(valid_points, outlines, [spatial_grid, *extra_grids])
    return candidates.filter(geometry.covers_point("edges", "lon", "lat")).drop("edges")


def with_site_and_start(periods: DataFrame, sites: DataFrame) -> DataFrame:
    """Add site coordinates and ``period_start`` in UTC microseconds, excluding sites with no position or UTC offset."""
    valid_sites = sites.filter(f"{_HAS_POSITION} AND utc_offset_min IS NOT NULL")
    return with_columns(
        periods.join(
            valid_sites.select("nodeb_id", "lon", "lat", "utc_offset_min"), "nodeb_id"
        ),
        period_start=f"({to_local_seconds('begintime')} - utc_offset_min * 60L) * {MICROS_PER_SECOND}",
    ).drop("utc_offset_min")


def _covered_sites(sites: DataFrame, zones: DataFrame) -> DataFrame:
    return join_points_to_polygons(sites.select("nodeb_id", "lon", "lat"), zones)


def sites_under_alert(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the duration, time range and maximum severity for each site and alert that covered it.

    Zones of one revision share the same interval, and revisions of one alert never overlap, so the
    duration is a sum over revisions.
    """
    revisions = (
        _covered_sites(sites, zones)
        .groupBy("nodeb_id", "alert_id", "active_from", "active_until", "severity")
        .agg(*aliased_columns(n_zones="count(1)"))
    )
    return revisions.groupBy("nodeb_id", "alert_id").agg(
        *aliased_columns(
            n_zones="sum(n_zones)",
            first_from="min(active_from)",
            last_until="max(active_until)",
            warned_seconds=f"sum(unix_micros(active_until) - unix_micros(active_from)) / {MICROS_PER_SECOND}",
            severity=severity_name(f"max({severity_rank('severity')})"),
        )
    )


def with_exposure(periods: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``exposure``: the maximum severity at the site during the period, ``UNRATED`` or ``NONE``.

    To avoid a range join, periods and zones are unioned into one timeline per site. A running maximum
    per severity gives each period the latest end time of any zone that started before the period ended.
    """
    levels = (*reversed(SEVERITIES), "UNRATED")
    zone_starts = materialize(
        _covered_sites(sites, zones)
        .groupBy(
            "nodeb_id",
            *aliased_columns(
                moment="unix_micros(active_from)", level="coalesce(severity, 'UNRATED')"
            ),
        )
        .agg(*aliased_columns(until="max(unix_micros(active_until))")),
        "site-alerts",
    )
    period_ends = with_columns(
        with_site_and_start(periods, sites), moment=f"period_start + {PERIOD_MICROS}"
    )
    timeline = with_running_aggregates(
        period_ends.unionByName(zone_starts, allowMissingColumns=True),
        ["nodeb_id"],
        ["moment", "level NULLS FIRST"],
        f"moment DIV {DAY_SECONDS * MICROS_PER_SECOND}",
        **{
            f"{level}_until": ("max", f"if(level = {literal(level)}, until, NULL)")
            for level in levels
        },
    )
    severity_cases = " ".join(
        f"WHEN {level}_until > period_start THEN {literal(level)}" for level in levels
    )
    return timeline.filter("level IS NULL").selectExpr(
        *periods.columns, f"CASE {severity_cases} ELSE 'NONE' END AS exposure"
    )


def cell_impact(periods: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the drop rate and unavailability per controller and exposure, including periods with no alert."""
    period_counters = periods.select(
        "begintime", *CELL_COLUMNS, c.DROPS, c.NORMAL_RELEASES, c.SECONDS_UNAVAILABLE
    )
    return (
        with_exposure(period_counters, sites, zones)
        .groupBy("rnc_id", "exposure")
        .agg(
            *aliased_columns(
                n_periods="count(1)",
                n_cells="count(DISTINCT nodeb_id, cell_id)",
                drop_rate=c.DROP_RATE,
                mean_unavailable=f"avg({c.SECONDS_UNAVAILABLE})",
            )
        )
    )
