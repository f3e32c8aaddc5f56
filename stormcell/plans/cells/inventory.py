"""Reconcile the site inventory with network measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions.sql import literal, aliased_columns

# Maps each finding to its SQL predicate. The storm jobs cannot locate a site that is unlisted or lacks coordinates.
FINDING_CONDITIONS = {
    "unlisted": "is_listed IS NULL",
    "never_measured": "listed_rnc IS NOT NULL AND measured_rnc IS NULL",
    "planned_but_live": "is_listed AND listed_rnc IS NULL AND measured_rnc IS NOT NULL",
    "other_controller": "listed_rnc != measured_rnc",
    "no_position": "is_listed AND NOT coalesce(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0), false)",
    "no_offset": "is_listed AND utc_offset_min IS NULL",
}


def inventory_findings(periods: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per site and finding, with the controller and time of the site's latest measurement."""
    measured_sites = (
        periods.groupBy("nodeb_id")
        .agg(*aliased_columns(latest="max(struct(begintime, rnc_id))"))
        .selectExpr(
            "nodeb_id",
            "latest.rnc_id AS measured_rnc",
            "latest.begintime AS last_period",
        )
    )
    listed_sites = sites.selectExpr(
        "nodeb_id",
        "rnc_id AS listed_rnc",
        "lon",
        "lat",
        "utc_offset_min",
        "true AS is_listed",
    )
    finding_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in FINDING_CONDITIONS.items()
    )
    return measured_sites.join(listed_sites, "nodeb_id", "full").selectExpr(
        "nodeb_id",
        f"explode(array_compact(array({finding_exprs}))) AS finding",
        "listed_rnc",
        "measured_rnc",
        "last_period",
    )
