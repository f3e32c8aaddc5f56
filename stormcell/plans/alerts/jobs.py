"""Entry points for the alert jobs that run on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import literal
from stormcell.plans.alerts import (
    feed,
    load,
    maps,
    overlaps,
    revisions,
    sites,
    swaths,
    zones,
)
from stormcell.plans.alerts.current import CurrentAlerts
from stormcell.plans.alerts.features import write_typed_features, parse_typed_features
from stormcell.plans.inputs import cell_periods
from stormcell.sinks.delimited import (
    read_delimited,
    read_delimited_lines,
    write_delimited,
)
from stormcell.sinks.parquet import write_dataset, write_report
from stormcell.sources.tables import read_alert_lines, read_table
from stormcell.workspace import materialize, new_scratch_path

# Default glob for the feed files to load. The path segments are day, hour, minute and file name.
FEED_PATTERN = "/feeds/alerts/15-07-*/*/*/*"
# Lines that arrived before this cutoff form the initial load of current alerts; the rest are upserted.
FIRST_BATCH_END = "2015-07-18T00:00:00Z"


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_typed_features(read_alert_lines(spark, data_dir))


def _materialize_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(zones.build_zones(_read_features(spark, data_dir)), "zones")


def _write_audit(
    audit: DataFrame, key: tuple[str, ...], text: str, output_dir: str
) -> DataFrame:
    """Write the audit dataset and quarantine invalid rows, identified by a non-null ``text`` column."""
    stored = write_dataset(audit, f"{output_dir}/audit")
    invalid_rows = stored.filter(f"{text} IS NOT NULL").selectExpr(
        *key, "status AS reason", text
    )
    write_report(invalid_rows, f"{output_dir}/quarantine")
    return stored.drop(text)


def alert_load_polygons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = FEED_PATTERN,
) -> DataFrame:
    """Flatten the feed files that match ``pattern`` into one text row per feature."""
    target_dir = output_dir or new_scratch_path(spark, "alert-load")
    load.load_polygons(
        read_alert_lines(spark, data_dir, pattern),
        pattern,
        f"{target_dir}/polygons",
        f"{target_dir}/raw",
    )
    return read_delimited(spark, f"{target_dir}/polygons", feed.POLYGON_COLUMNS)


def alert_layer_view(
    spark: SparkSession, data_dir: str, pattern: str = FEED_PATTERN
) -> DataFrame:
    """Register SQL views over the matching feed lines, and return the layer view."""
    load.replace_raw_table(read_alert_lines(spark, data_dir, pattern), pattern)
    load.replace_views(spark)
    return spark.table(load.LAYER_VIEW)


def alert_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = FEED_PATTERN,
    names: Sequence[str] = load.CatalogNames(),
) -> DataFrame:
    """Publish the raw table and both views to the catalog, and summarize them from a new session."""
    target_dir = output_dir or new_scratch_path(spark, "alert-catalog")
    names = load.CatalogNames(*names)
    load.replace_raw_table(
        read_alert_lines(spark, data_dir, pattern),
        pattern,
        f"{target_dir}/raw",
        names.raw,
    )
    load.replace_views(spark, names)
    return load.describe_published_objects(spark, names)


def alert_export_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = FEED_PATTERN,
) -> DataFrame:
    """Overwrite the warehouse export with the features as delimited text, and return the exported lines."""
    lines = read_alert_lines(spark, data_dir, pattern)
    polygons = feed.explode_features(feed.parse_lines(lines)).selectExpr(
        *feed.POLYGON_COLUMNS
    )
    target_dir = output_dir or new_scratch_path(spark, "alert-export")
    write_delimited(polygons, f"{target_dir}/polygons")
    return read_delimited_lines(spark, f"{target_dir}/polygons")


def alert_line_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = FEED_PATTERN,
) -> DataFrame:
    """Audit every feed line, and quarantine those without layers."""
    audit = feed.audit_lines(read_alert_lines(spark, data_dir), pattern)
    return _write_audit(
        audit,
        ("file_path", "line_no"),
        "json_text",
        output_dir or new_scratch_path(spark, "line-audit"),
    )


def alert_attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: feed attributes that the polygon table drops, and those the feed no longer sends."""
    return feed.attribute_coverage(read_alert_lines(spark, data_dir))


def alert_typed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the whole feed as typed features, and count conversion failures."""
    return write_typed_features(
        read_alert_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "features"),
    )


def alert_current_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_batch_end: str = FIRST_BATCH_END,
) -> DataFrame:
    """Build the table of each alert's latest revision from the first batch, then upsert the remaining lines."""
    lines = read_alert_lines(spark, data_dir)
    current_alerts = CurrentAlerts(
        spark, output_dir or new_scratch_path(spark, "current-alerts")
    )
    current_alerts.merge(
        lines.filter(f"arrived_at < timestamp({literal(first_batch_end)})"), "early"
    )
    current_alerts.merge(
        lines.filter(f"arrived_at >= timestamp({literal(first_batch_end)})"), "late"
    )
    return current_alerts.read()


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each alert's revision history."""
    return revisions.revision_history(_read_features(spark, data_dir))


def alert_client_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts applied to each client per day, and for how long."""
    return revisions.summarize_client_days(
        revisions.get_effective_revisions(_read_features(spark, data_dir))
    )


def alert_polygon_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and measure every polygon, and quarantine the invalid ones."""
    shapes = zones.profile_polygons(_read_features(spark, data_dir))
    return _write_audit(
        shapes,
        zones.POLYGON_KEY,
        "rings_text",
        output_dir or new_scratch_path(spark, "shapes"),
    )


def alert_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each alert's zones: its polygons and their active intervals."""
    target_dir = output_dir or new_scratch_path(spark, "alert-zones")
    return write_dataset(
        zones.build_zones(_read_features(spark, data_dir)).drop(*zones.BBOX_COLUMNS),
        f"{target_dir}/zones",
    )


def alert_grid_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and alert days for each square of a regular grid."""
    return maps.grid_exposure(zones.build_zones(_read_features(spark, data_dir)))


def approx_warned_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ground area under alert each day."""
    return maps.estimate_warned_area(_materialize_zones(spark, data_dir))


def alert_daily_swaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each day's overlapping alert polygons into swath outlines, with holes."""
    return swaths.build_daily_swaths(_materialize_zones(spark, data_dir))


def alert_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of alerts that overlap in both space and time."""
    return overlaps.alert_overlaps(_materialize_zones(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively overlapping alerts into storm systems, across clients."""
    return overlaps.storm_systems(_materialize_zones(spark, data_dir))


def sites_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the radio sites inside alert polygons, and their time under alert."""
    return sites.sites_under_alert(
        read_table(spark, data_dir, "cell_sites"), _materialize_zones(spark, data_dir)
    )


def storm_cell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell performance at each alert severity against periods with no alert."""
    inventory = read_table(spark, data_dir, "cell_sites")
    return sites.cell_impact(
        cell_periods(spark, data_dir), inventory, _materialize_zones(spark, data_dir)
    )
