import json
import re

import numpy as np
import pytest

from stormcell.plans.alerts import jobs
from stormcell.plans.masters.plain_sql import COMPACTED_CELLS_SQL
from tests.brute_force import alerts as expected
from tests.support import assert_rows, collect_rows, group_by, query_duckdb


def normalize_json_column(df, column="rings"):
    rows = collect_rows(df)
    for row in rows:
        setattr(row, column, expected.normalize_json(getattr(row, column)))
    return rows


@pytest.mark.parametrize(
    "name",
    [
        "alert_attribute_coverage",
        "alert_revisions",
        "alert_client_daily",
        "alert_zones",
        "alert_grid_exposure",
        "alert_overlaps",
        "storm_systems",
        "sites_under_alert",
    ],
)
def test_job_matches_brute_force(spark, data_dir, name):
    assert_rows(getattr(jobs, name)(spark, data_dir), getattr(expected, name)(data_dir))


def test_load_replaces_raw_table_views_and_output(spark, data_dir, tmp_path):
    jobs.alert_load_polygons(
        spark, data_dir, str(tmp_path), pattern="/feeds/alerts/15-0[67]-*/*/*/*"
    )
    polygons_df = jobs.alert_load_polygons(spark, data_dir, str(tmp_path))
    assert_rows(
        normalize_json_column(polygons_df), expected.alert_load_polygons(data_dir)
    )
    assert_rows(
        normalize_json_column(spark.sql("SELECT * FROM alert_polygons")),
        expected.alert_load_polygons(data_dir),
    )
    assert_rows(
        spark.table("alert_raw"),
        [
            (line.file_path, line.line_no, line.json_text)
            for line in expected.lines(data_dir)
            if line.in_load
        ],
    )


def test_publish_replaces_catalog_objects_across_sessions(spark, data_dir, tmp_path):
    names = ("default.feed", "feed_layers", "default.select")
    for month, subdir in (
        ("15-06", "first"),
        ("14-01", "first"),
        ("15-07", "second 100%"),
    ):
        published_df = jobs.alert_catalog_publish(
            spark,
            data_dir,
            f"{tmp_path}/{subdir}",
            f"/feeds/alerts/{month}-*/*/*/*",
            names,
        )
        assert_rows(published_df, expected.published_objects(data_dir, month))
    assert_rows(
        normalize_json_column(spark.newSession().table("`select`")),
        expected.alert_load_polygons(data_dir),
    )


def test_publish_does_not_overwrite_unrelated_table(spark, odd_dir):
    spark.range(3).write.saveAsTable("unrelated")
    with pytest.raises(ValueError, match="in use"):
        jobs.alert_catalog_publish(
            spark, odd_dir, names=("unrelated", "its_layers", "its_polygons")
        )
    assert spark.table("unrelated").count() == 3


def test_layer_view(spark, data_dir):
    assert_rows(
        normalize_json_column(jobs.alert_layer_view(spark, data_dir), "features"),
        expected.alert_layer_view(data_dir),
    )


def test_text_export_round_trips_features(spark, data_dir):
    escapes = {"\\\\": "\\", "\\n": "\n", "\\r": "\r", "\\001": "\x01"}

    def unescape(field):
        return (
            None
            if field == "\\N"
            else re.sub(r"\\(001|.)", lambda match: escapes[match[0]], field)
        )

    rows = (
        map(unescape, row.line_text.split("\x01"))
        for row in collect_rows(jobs.alert_export_text(spark, data_dir))
    )
    assert_rows(
        [(expected.normalize_json(rings), *rest) for rings, *rest in rows],
        expected.alert_load_polygons(data_dir),
    )


def test_line_audit_quarantines_lines_without_layers(spark, data_dir, tmp_path):
    assert_rows(
        jobs.alert_line_audit(spark, data_dir, str(tmp_path)),
        expected.alert_line_audit(data_dir),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("reason"),
        [
            (line.file_path, line.line_no, line.json_text)
            for line in expected.lines(data_dir)
            if line.layers is None
        ],
    )


def test_typed_features_count_conversion_failures(spark, data_dir, tmp_path):
    features = expected.alert_typed_features(data_dir)
    assert_rows(
        normalize_json_column(
            jobs.alert_typed_features(spark, data_dir, str(tmp_path))
        ),
        features,
    )
    failure_counts = json.loads((tmp_path / "unconverted.json").read_text())
    for column, attribute in {
        "alert_id": "ALERT_ID",
        "starts_at": "START_DATE_TIME",
        "severity": "SEVERITY",
    }.items():
        raw_values = [
            feature[3 + expected.ATTRIBUTE_NAMES.index(attribute)]
            for line in expected.lines(data_dir)
            for feature in line.features
        ]
        assert failure_counts[column] == sum(
            getattr(feature, column) is None for feature in features
        ) - raw_values.count(None)


def test_current_alerts_quarantine_features_without_ids(spark, data_dir, tmp_path):
    current_df = jobs.alert_current_upsert(spark, data_dir, str(tmp_path))
    assert_rows(
        normalize_json_column(current_df), expected.alert_current_upsert(data_dir)
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(
        None in (f.alert_id, f.sequence_number, f.polygon_number, f.recipient_id)
        for f in expected.alert_typed_features(data_dir)
    )


def test_current_alerts_upsert_is_idempotent_and_independent_of_split_time(
    spark, odd_dir, tmp_path
):
    for split_time in ("2015-07-16T09:00:00Z", "2015-07-01T00:00:00Z"):
        current_df = jobs.alert_current_upsert(
            spark, odd_dir, str(tmp_path), split_time
        )
        assert_rows(
            normalize_json_column(current_df), expected.alert_current_upsert(odd_dir)
        )


def test_polygon_shapes_quarantine_invalid_polygons(spark, data_dir, tmp_path):
    shapes = list(expected.alert_polygon_shapes(data_dir))
    assert_rows(jobs.alert_polygon_shapes(spark, data_dir, str(tmp_path)), shapes)
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .filter("rings_text IS NOT NULL")
        .drop("rings_text")
    )
    assert_rows(quarantined_df, [shape[:4] for shape in shapes if shape[3] != "valid"])


def test_storm_cell_impact(spark, data_dir):
    periods = query_duckdb(data_dir, COMPACTED_CELLS_SQL)
    assert_rows(
        jobs.storm_cell_impact(spark, data_dir),
        expected.storm_cell_impact(data_dir, periods),
    )


def zones_by_day(data_dir):
    return group_by(
        expected.alert_zones(data_dir), lambda zone: zone.active_from.date()
    )


def test_approx_warned_area_is_within_tolerance(spark, data_dir):
    daily_zones = zones_by_day(data_dir)
    rows = collect_rows(jobs.approx_warned_area(spark, data_dir))
    assert_rows(
        [(row.utc_day, row.n_zones) for row in rows],
        [(day, len(zones)) for day, zones in daily_zones.items()],
    )
    for row in rows:
        assert row.area_km2 == pytest.approx(
            expected.union_km2(z.rings for z in daily_zones[row.utc_day]),
            rel=0.01,
            abs=0.5,
        )


def test_swaths_equal_union_of_daily_zones_without_overlap(spark, data_dir):
    swaths = group_by(
        collect_rows(jobs.alert_daily_swaths(spark, data_dir)),
        lambda swath: swath.utc_day,
    )
    rng = np.random.default_rng(1)
    for day, zones in zones_by_day(data_dir).items():
        vertices = np.array(
            [point for zone in zones for ring in zone.rings for point in ring]
        )
        x, y = (rng.choice(vertices, 4000) + rng.normal(0, 0.02, (4000, 2))).T
        in_any_zone = np.any(
            [expected.contains_point(zone.rings, x, y) for zone in zones], axis=0
        )
        assert (
            sum(
                expected.contains_point(swath.rings, x, y).astype(int)
                for swath in swaths[day]
            )
            == in_any_zone
        ).all()
        expected_area = expected.union_km2(zone.rings for zone in zones)
        assert sum(swath.area_km2 for swath in swaths[day]) == pytest.approx(
            expected_area, rel=0.01
        )
        assert all(
            expected.shape_status(swath.rings) == "valid" for swath in swaths[day]
        )
