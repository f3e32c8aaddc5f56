"""Tests that results are unchanged when low thresholds force the code paths for large or skewed groups."""

import random

from stormcell.plans.alerts import jobs as alert_jobs
from stormcell.plans.alerts import overlaps, zones
from stormcell.plans.alerts.features import parse_typed_features
from stormcell.plans.cells import plain_sql, series
from stormcell.plans.inputs import cell_periods
from stormcell.plans.measurements import jobs as measurement_jobs
from stormcell.plans.measurements import lookups
from stormcell.sources.tables import read_table
from stormcell.workspace import materialize
from tests import odd_tables
from tests.brute_force import alerts, measurements
from tests.odd_tables import random_ring, feature, feed_line, rectangle_ring
from tests.support import assert_matches_sql, assert_rows, physical_plan, utc

START = utc("2015-07-20 10:00:00")


def write_alert_feed(tables_dir, features):
    lines = [
        ("/feed", line_no, START, feed_line(item))
        for line_no, item in enumerate(features)
    ]
    return odd_tables.write(tables_dir, alert_lines=lines)


def test_gap_fill_on_series_exceeding_max_window_rows(spark, odd_dir):
    periods_df = cell_periods(spark, odd_dir)
    assert_matches_sql(
        series.fill_gaps(periods_df, max_window_rows=5),
        odd_dir,
        plain_sql.FILLED_GAPS_SQL,
    )


def test_anomaly_medians_on_groups_exceeding_max_window_rows(spark, sample_dir):
    anomalies_df = series.detect_traffic_anomalies(
        cell_periods(spark, sample_dir), max_window_rows=13
    )
    assert_matches_sql(anomalies_df, sample_dir, plain_sql.TRAFFIC_ANOMALIES_SQL)


def test_lookups_too_large_to_broadcast(spark, odd_dir, monkeypatch, as_if_large):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_LINES", 3)
    values_df = measurement_jobs.pm_counter_values(spark, odd_dir)
    assert "Broadcast" not in physical_plan(values_df)
    assert_rows(values_df, measurements.pm_counter_values(odd_dir))


def test_overlaps_and_storm_systems_with_spatial_skew(spark, tmp_path):
    rng = random.Random(8)
    centres = [
        (0.5, 0.5) if alert_id % 2 else (rng.uniform(0, 2), rng.uniform(0, 2))
        for alert_id in range(90)
    ]
    features = [
        feature(alert_id, 1, 1, [random_ring(rng, *centre, 0.12)], START)
        for alert_id, centre in enumerate(centres)
    ]
    tables_dir = write_alert_feed(tmp_path, features)
    zones_df = materialize(
        zones.build_zones(
            parse_typed_features(read_table(spark, tables_dir, "alert_lines"))
        ),
        "zones",
    )
    assert_rows(
        overlaps.alert_overlaps(zones_df, block_rows=8),
        alerts.alert_overlaps(tables_dir),
    )
    assert_rows(
        overlaps.storm_systems(zones_df, block_rows=8, pile_ratio=4),
        alerts.storm_systems(tables_dir),
    )


def test_alert_revisions_spanning_many_tasks(spark, tmp_path):
    rng = random.Random(9)
    revisions = [
        feature(
            1,
            30_000 * i,
            1,
            [rectangle_ring(0, 0, 1)],
            START.replace(minute=rng.randrange(60)),
            SEVERITY=severity,
        )
        for i, severity in enumerate(rng.choices(["MINOR", "SEVERE", None], k=40))
    ]
    tables_dir = write_alert_feed(tmp_path, revisions)
    assert_rows(
        alert_jobs.alert_revisions(spark, tables_dir),
        alerts.alert_revisions(tables_dir),
    )
