"""Hail alert coverage: exposure per grid square, and the area under alert per day.

Both use scanlines of constant latitude. The intervals that a zone covers on a scanline come from a single
pass over its edges, which avoids point-in-polygon tests and pairwise zone comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.functions import geometry
from stormcell.functions.sql import (
    let,
    aliased_columns,
    with_columns,
    with_expensive_columns,
)
from stormcell.functions.times import utc_day
from stormcell.operators.joins import SkewAwareLookup
from stormcell.operators.spans import max_preceding_end, explode_range
from stormcell.plans.alerts.features import severity_name, severity_rank
from stormcell.plans.alerts.zones import BBOX_COLUMNS
from stormcell.workspace import (
    materialize,
    materialize_with_metrics,
    estimate_partitions,
)

# Height, in degrees of latitude, of the strips used to measure area. Each is one degree of longitude wide.
STRIP_DEGREES = 1 / 32
# The smallest gap between double-precision latitudes near a pole.
MIN_SPACING_DEGREES = 2.0**-46
# A zone is considered thin if it fills less than this fraction of its bounding box.
THIN_ZONE_FRACTION = 0.01
SCANLINES_PER_BATCH = 8
# Estimated in-memory size of a small numeric row and of a ring vertex during sorting or hashing.
ROW_BYTES, POINT_BYTES = 128, 48


def _explode_lon_intervals(rows: DataFrame, lat: str) -> DataFrame:
    """Return one row per interval (``from_lon``, ``to_lon``) enclosed by ``edges`` at latitude ``lat``."""
    intervals = rows.selectExpr(
        "*", f"inline_outer({geometry.covered_intervals('edges', lat)})"
    )
    return intervals.filter("from_lon IS NOT NULL").drop("edges")


def grid_exposure(zones: DataFrame, degrees: float = 0.02) -> DataFrame:
    """Return the alert count, alert days and maximum severity for each grid square whose centre is in a zone."""
    outlines = zones.select(
        "alert_id",
        "south",
        "north",
        *aliased_columns(
            day=utc_day("active_from"),
            rank=severity_rank("severity"),
            edges=geometry.edges("rings"),
        ),
    )

    def get_index_bounds(low: str, high: str) -> tuple[str, str]:
        """Return SQL for the first and last grid index centred in a range. Border ties go to the east or north zone."""
        return (
            f"int(ceil({low} / {degrees}D - 0.5D))",
            f"int(ceil({high} / {degrees}D - 0.5D)) - 1",
        )

    grid_rows = explode_range(
        outlines, *get_index_bounds("south", "north"), "grid_y", chunk=16, shuffle=True
    )
    intervals = _explode_lon_intervals(grid_rows, f"((grid_y + 0.5D) * {degrees}D)")
    return (
        explode_range(intervals, *get_index_bounds("from_lon", "to_lon"), "grid_x")
        .groupBy("grid_x", "grid_y")
        .agg(
            *aliased_columns(
                n_alerts="count(DISTINCT alert_id)",
                n_days="count(DISTINCT day)",
                severity=severity_name("max(rank)"),
            )
        )
    )


def _max_scanline_spacing(tolerance: str) -> str:
    """Return SQL for the largest power-of-two scanline spacing that keeps a zone's area error within ``tolerance``.

    With spacing ``h``, the midpoint rule error is at most ``h / 2`` times the width of a near-horizontal
    edge. Along a steep edge the rule is exact except at the endpoints. The exponent is found by binary search.
    """
    error = """aggregate(edges, 0D, (total, edge) ->
        total + abs(edge.x2 - edge.x1) * h / 2 * h / greatest(h, 2 * abs(edge.y2 - edge.y1)))"""
    search_step = let(
        "h", "too_wide / pow(2, halvings)", f"if({error} > {tolerance}, h, too_wide)"
    )
    upper_bound = f"aggregate(array(32, 16, 8, 4, 2, 1), {2 * STRIP_DEGREES}D, (too_wide, halvings) -> {search_step})"
    return f"greatest({upper_bound} / 2, {MIN_SPACING_DEGREES}D)"


def estimate_warned_area(
    zones: DataFrame, max_error: float = 0.01, tolerance_km2: float = 0.4
) -> DataFrame:
    """Return the number of zones starting on each UTC day and the estimated area of their union.

    The covered length is exact on each scanline, and is integrated by the midpoint rule. Within each zone's
    latitude range, the spacing adapts to keep its relative area error within ``max_error``, however thin it is.
    A day's thin zones, which may have zero area, also share an absolute error budget of ``tolerance_km2``.

    A zone's few edges within a strip are shuffled once per scanline batch; the many intervals derived from
    them stay in the same task. Each step's rows are counted in advance to choose its number of
    partitions. ``zones`` is read several times, so it should be materialized.
    """
    daily_zones = with_columns(zones, utc_day=utc_day("active_from"))
    spark = zones.sparkSession
    strip_key = ["utc_day", "strip_x", "strip_y"]
    strips, metrics = materialize_with_metrics(
        _split_into_strips(daily_zones, max_error, tolerance_km2),
        "strips",
        n_cuts="coalesce(sum(last_cut - first_cut + 1), 0)",
    )
    n_cut_partitions = estimate_partitions(spark, metrics["n_cuts"] * ROW_BYTES)
    batches = SkewAwareLookup(
        _build_scanline_batches(strips, strip_key, n_cut_partitions),
        strip_key,
        "bundles",
        str(64 + 32 * SCANLINES_PER_BATCH),
    )
    n_span_partitions = estimate_partitions(
        spark,
        _count_outline_scanline_pairs(
            strips, batches.table, strip_key, n_cut_partitions
        )
        * ROW_BYTES,
    )
    scanlines = (
        batches.join(strips, BBOX_COLUMNS, n_tasks=n_span_partitions)
        .filter(
            "south <= array_max(parallels.lat) AND north >= array_min(parallels.lat)"
        )
        .select(*strip_key, "bundle", "parallels", "edges")
        .repartition(n_span_partitions, *strip_key, "bundle")
        .selectExpr(*strip_key, "bundle", "edges", "inline(parallels)")
    )
    spans = with_columns(
        _explode_lon_intervals(scanlines, "lat"),
        span_start="greatest(from_lon, strip_x)",
        span_end="least(to_lon, strip_x + 1)",
    ).filter("span_start < span_end")
    incremental_width = f"greatest(span_end - greatest(span_start, {max_preceding_end(['lat', 'bundle', *strip_key])}), 0)"
    km2 = f"width * height * {geometry.km2_per_square_degree('lat')}"
    areas = (
        with_columns(spans, width=incremental_width)
        .groupBy("utc_day")
        .agg(*aliased_columns(area_km2=f"sum({km2})"))
    )
    counts = daily_zones.groupBy("utc_day").agg(*aliased_columns(n_zones="count(1)"))
    return counts.join(areas, "utc_day", "left").fillna({"area_km2": 0.0})


def _split_into_strips(
    daily_zones: DataFrame, max_error: float, tolerance_km2: float
) -> DataFrame:
    """Return one row per distinct outline and strip that its bounding box overlaps, with the relevant ``edges``.

    Each row requires cuts at the multiples ``first_cut`` through ``last_cut`` of its ``spacing``.
    """
    (n_bytes,) = daily_zones.selectExpr(
        f"coalesce(sum({ROW_BYTES} + {POINT_BYTES}L * size(flatten(rings))), 0)"
    ).first()
    outlines = daily_zones.select(
        "utc_day",
        "rings",
        *BBOX_COLUMNS,
        *aliased_columns(digest="xxhash64(utc_day, rings)"),
    )
    outlines = (
        outlines.repartition(
            estimate_partitions(daily_zones.sparkSession, n_bytes), "digest"
        )
        .distinct()
        .drop("digest")
    )
    area = f"abs({geometry.signed_area(geometry.edges('rings'), 'south')})"
    outlines = materialize(with_columns(outlines, area=area), "outlines")
    is_thin = f"area < {THIN_ZONE_FRACTION}D * (east - west) * (north - south)"
    thin_counts = SkewAwareLookup(
        outlines.groupBy("utc_day").agg(
            *aliased_columns(n_slim=f"count_if({is_thin})")
        ),
        ["utc_day"],
        "slim-zones",
    )
    outlines = with_columns(
        thin_counts.join(outlines, BBOX_COLUMNS), edges=geometry.edges("rings")
    ).drop("rings")
    thin_tolerance = (
        f"if({is_thin}, {tolerance_km2 / geometry.KM_PER_DEGREE**2}D / n_slim, 0)"
    )
    outlines = with_expensive_columns(
        outlines,
        spacing=_max_scanline_spacing(
            f"greatest({max_error}D * area, {thin_tolerance})"
        ),
    )
    first_y = f"floor(south / {STRIP_DEGREES}D)"
    last_y = f"floor(north / {STRIP_DEGREES}D)"
    band_bbox = (
        "-180",
        f"strip_y * {STRIP_DEGREES}D",
        "180",
        f"(strip_y + 1) * {STRIP_DEGREES}D",
    )
    bands = with_columns(
        explode_range(outlines, first_y, last_y, "strip_y"),
        edges=geometry.edges_overlapping_bbox("edges", *band_bbox),
    )
    return with_columns(
        explode_range(bands, "floor(west)", "floor(east)", "strip_x").drop(
            "area", "n_slim"
        ),
        first_cut=f"floor(greatest(south, strip_y * {STRIP_DEGREES}D) / spacing)",
        last_cut=f"ceil(least(north, (strip_y + 1) * {STRIP_DEGREES}D) / spacing)",
    )


def _count_outline_scanline_pairs(
    strips: DataFrame, batches: DataFrame, strip_key: list[str], n_partitions: int
) -> int:
    """Count the (outline, scanline) pairs that share a strip."""
    counts = strips.selectExpr(*strip_key, "1 AS n_outlines", "0 AS n_parallels").union(
        batches.selectExpr(*strip_key, "0", "size(parallels)")
    )
    per_strip = (
        counts.repartition(n_partitions, *strip_key)
        .groupBy(*strip_key)
        .agg(*aliased_columns(n="sum(n_outlines) * sum(n_parallels)"))
    )
    return per_strip.selectExpr("coalesce(sum(n), 0)").first()[0]


def _build_scanline_batches(
    strips: DataFrame, strip_key: list[str], n_partitions: int
) -> DataFrame:
    """Split each strip at its zones' cuts, and batch the midpoint scanlines into ``parallels`` (``lat``, ``height``)."""
    cut_ranges = (
        strips.select(*strip_key, "spacing", "first_cut", "last_cut")
        .repartition(n_partitions, *strip_key)
        .distinct()
    )
    cuts = (
        explode_range(cut_ranges, "first_cut", "last_cut", "step")
        .select(*strip_key, *aliased_columns(cut="step * spacing"))
        .distinct()
    )
    window = f"OVER (PARTITION BY {', '.join(strip_key)} ORDER BY cut)"
    batch_id = f"(row_number() {window} - 1) DIV {SCANLINES_PER_BATCH}"
    bands = with_columns(cuts, height=f"lead(cut) {window} - cut", bundle=batch_id)
    scanlines = "collect_list(struct(cut + height / 2 AS lat, height))"
    return (
        bands.filter("height > 0")
        .groupBy(*strip_key, "bundle")
        .agg(*aliased_columns(parallels=scanlines))
    )
