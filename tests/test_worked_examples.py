"""Tests for jobs on small inputs with hand-computed results."""

import math
import random
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from stormcell.operators import edge_tracing
from stormcell.operators.dissolve import dissolve
from stormcell.plans.alerts.current import CurrentAlerts
from stormcell.plans.alerts.maps import estimate_warned_area
from stormcell.plans.alerts.swaths import build_daily_swaths
from stormcell.plans.handovers.rehoming import build_rehoming_plan
from stormcell.plans.models import forecast
from stormcell.sources.tables import TABLE_SCHEMAS
from stormcell.streaming.alerts import ClientEpisodes
from stormcell.streaming.silences import SilentSenders
from stormcell.workspace import create_small_df
from tests.brute_force.alerts import union_km2
from tests.odd_tables import feature, feed_line, rectangle_ring
from tests.support import assert_rows, collect_rows, utc

ZONES_SCHEMA = """alert_id bigint, sequence_number bigint, polygon_number bigint, severity string, active_from timestamp,
    active_until timestamp, rings array<array<array<double>>>, west double, south double, east double, north double"""
PERIODS_SCHEMA = (
    "begintime string, rnc_id bigint, nodeb_id bigint, cell_id bigint, c41005 double"
)
JULY_START = utc("2015-07-01 00:00")


@pytest.fixture(autouse=True)
def in_few_tasks(with_settings):
    with with_settings({"spark.sql.shuffle.partitions": "2"}):
        yield


def make_zone(alert_id, polygon_number, ring, offset_hours=0, severity="MINOR"):
    (lons, lats), start = zip(*ring), JULY_START + timedelta(hours=offset_hours)
    bbox = min(lons), min(lats), max(lons), max(lats)
    return (
        alert_id,
        1,
        polygon_number,
        severity,
        start,
        start + timedelta(hours=1),
        [ring],
        *bbox,
    )


def to_km2(square_degrees, lat):
    return square_degrees * 111.32**2 * math.cos(math.radians(lat))


def test_thin_zone_areas_are_estimated_within_tolerance(spark):
    horizontal_ring = rectangle_ring(0, 30.001, 10, 2e-5)
    slanted_ring = [[0, 30], [0, 30.00002], [10, 30.05002], [10, 30.05], [0, 30]]
    degenerate_ring = [[0, 30], [0, 30.1], [0.1, 30.1], [0, 30.1], [0, 30]]
    rows = [
        make_zone(1, 1, horizontal_ring),
        make_zone(2, 1, slanted_ring, 24),
        make_zone(3, 1, degenerate_ring, 48),
        make_zone(4, 1, horizontal_ring, 72),
    ]
    rows.append(make_zone(5, 1, rectangle_ring(5, 30.00101, 10, 2e-5), 72))
    areas = {
        row.utc_day.day: row.area_km2
        for row in collect_rows(
            estimate_warned_area(create_small_df(spark, rows, ZONES_SCHEMA))
        )
    }
    assert areas == pytest.approx(
        {1: to_km2(2e-4, 30), 2: to_km2(2e-4, 30), 3: 0, 4: to_km2(3.5e-4, 30)},
        rel=0.01,
    )


def test_swath_spanning_tiles_preserves_hole(spark):
    sides = (
        rectangle_ring(0, 0, 3, 1),
        rectangle_ring(0, 2, 3, 1),
        rectangle_ring(0, 0, 1, 3),
        rectangle_ring(2, 0, 1, 3),
    )
    rows = [
        make_zone(7, 2, sides[0]),
        make_zone(7, 10, sides[1], 2),
        make_zone(12, 1, sides[2], 5, "SEVERE"),
    ]
    rows += [make_zone(13, 1, sides[3], 1), make_zone(14, 1, sides[3], 1)]
    rows += [
        make_zone(20, 1, rectangle_ring(9, 0, 1), 3),
        make_zone(21, 1, sides[0], 24),
    ]
    hour = timedelta(hours=1)
    first_day = date(2015, 7, 1)
    second_day = date(2015, 7, 2)
    polygon_with_hole = [rectangle_ring(0, 0, 3), rectangle_ring(1, 1, 1)[::-1]]
    assert_rows(
        build_daily_swaths(create_small_df(spark, rows, ZONES_SCHEMA)),
        [
            (
                first_day,
                "7-1-2",
                4,
                5,
                "SEVERE",
                JULY_START,
                JULY_START + 6 * hour,
                to_km2(8, 1.5),
                1,
                0.0,
                0.0,
                3.0,
                3.0,
                polygon_with_hole,
            ),
            (
                first_day,
                "20-1-1",
                1,
                1,
                "MINOR",
                *rows[5][4:6],
                to_km2(1, 0.5),
                0,
                9.0,
                0.0,
                10.0,
                1.0,
                rows[5][6],
            ),
            (
                second_day,
                "21-1-1",
                1,
                1,
                "MINOR",
                *rows[6][4:6],
                to_km2(3, 0.5),
                0,
                0.0,
                0.0,
                3.0,
                1.0,
                rows[6][6],
            ),
        ],
    )


def test_batched_dissolve_matches_unbatched_for_overlapping_triangles(spark):
    rng = random.Random(3)
    centres = [(rng.uniform(0, 0.02), rng.uniform(0, 0.02)) for _ in range(12)]
    triangles = [
        [[[x - 0.1, y], [x + 0.03, y + 0.1], [x + 0.1, y - 0.07], [x - 0.1, y]]]
        for x, y in centres
    ]
    shapes_df = create_small_df(
        spark,
        list(enumerate(triangles)),
        "shape bigint, rings array<array<array<double>>>",
    )
    (batched,), (unbatched,) = (
        collect_rows(dissolve(shapes_df, [], overlap_ratio)[1])
        for overlap_ratio in (4, 1000)
    )
    assert len(batched.rings) == len(unbatched.rings) == 1
    assert all(
        math.dist(a, b) < 5e-7
        for a, b in zip(batched.rings[0], unbatched.rings[0], strict=True)
    )
    assert union_km2([batched.rings]) == pytest.approx(union_km2(triangles), rel=1e-4)


def test_unclosed_ring_raises():
    with pytest.raises(ValueError, match="does not close"):
        edge_tracing._assemble_rings(edge_tracing._link([[0, 0, 0, 1], [0, 1, 1, 1]]))


def test_rehoming_iterates_until_convergence(spark):
    """Site 0 is fixed; a chain of sites with decreasing handover counts moves to its controller, one site per iteration."""
    rnc_by_site = {0: 1, **dict.fromkeys(range(1, 8), 2)}
    traffic_by_site = dict.fromkeys(rnc_by_site, 1.0) | {0: 1000.0, 7: 1000.0}
    periods = [
        ("2015-07-01 00:00:00", rnc, site, site, traffic_by_site[site])
        for site, rnc in rnc_by_site.items()
    ]
    relations = [
        (rnc_by_site[a], a, rnc_by_site[b], b, 100.0 - a) for a, b in pairwise(range(7))
    ]
    inventory = [
        (site, None, 0.0, 0.0, rnc if site else None)
        for site, rnc in rnc_by_site.items()
    ]
    rehoming_df = build_rehoming_plan(
        create_small_df(spark, periods, PERIODS_SCHEMA),
        create_small_df(
            spark,
            relations,
            "rnc_id long, cell_id long, dest_rnc long, dest_cellid long, attempts double",
        ),
        create_small_df(
            spark,
            inventory,
            "nodeb_id long, site_name string, lon double, lat double, rnc_id long",
        ),
    )
    expected = [
        (site, 1 if site < 7 else 2, 100.0 * (site < 2), 0.0) for site in rnc_by_site
    ]
    assert_rows(
        rehoming_df.select(
            "nodeb_id",
            "proposed_rnc",
            "border_handovers_before",
            "border_handovers_after",
        ),
        expected,
    )


@pytest.mark.parametrize("max_group_rows", [1000, 10])
def test_forecast_preserves_daily_profile_for_cell_with_only_old_history(
    spark, max_group_rows
):
    scale_by_day = {"2014-01-06": 1, "2014-01-07": 2, "2014-01-08": 9, "2014-01-11": 50}
    hours = 10, 14, 20
    rows = [
        (f"{day} {hour}:00:00", 1, 1, 1, float(hour * scale))
        for day, scale in scale_by_day.items()
        for hour in hours
    ]
    model_df = forecast.train(
        create_small_df(spark, rows, PERIODS_SCHEMA), date(2015, 8, 20), max_group_rows
    )
    daily_profile = {
        2 * hour + offset: 2.0 * hour for hour in hours for offset in (-1, 0, 1)
    }
    assert_rows(
        model_df.select("slot", "forecast_mb"),
        [(slot, daily_profile.get(slot, 44 * 62 / 12)) for slot in range(48)],
    )


def notices(spark, *alerts):
    """Build a DataFrame of feed lines from (alert ID, revision, issue time) tuples. Each alert starts when issued."""
    features = [
        feature(
            alert_id,
            revision,
            1,
            [rectangle_ring(0, 0, 1)],
            issued_at,
            ISSUE_DATE_TIME=int(issued_at.timestamp() * 1000),
        )
        for alert_id, revision, issued_at in alerts
    ]
    rows = [("/f", n, JULY_START, feed_line(item)) for n, item in enumerate(features)]
    return create_small_df(spark, rows, TABLE_SCHEMAS["alert_lines"])


def changed_partitions(table, apply_update):
    files_before = set(table.read().inputFiles())
    apply_update()
    return {
        Path(file_path).parent.name.partition("=")[2]
        for file_path in files_before ^ set(table.read().inputFiles())
    }


def test_revision_rewrites_only_its_old_and_new_day_partitions(spark, tmp_path):
    current_alerts = CurrentAlerts(spark, str(tmp_path))
    current_alerts.merge(
        notices(spark, *((day, 1, JULY_START + timedelta(day)) for day in range(10))),
        "history",
    )
    batch_df = notices(spark, (2, 2, JULY_START + timedelta(9)))
    assert changed_partitions(
        current_alerts.table, lambda: current_alerts.merge(batch_df, "late")
    ) == {"2015-07-03", "2015-07-10"}
    assert_rows(
        current_alerts.read().select("alert_id", "sequence_number"),
        [(day, 1 + (day == 2)) for day in range(10)],
    )


def test_late_notice_merges_episodes_across_midnight_without_rewriting_other_partitions(
    spark, tmp_path
):
    evening, midnight, morning = (
        utc(f"2015-07-0{time}") for time in ("4 23:20", "5 00:00", "5 00:40")
    )
    noons = [JULY_START + timedelta(day, hours=12) for day in range(8)]
    job = ClientEpisodes(spark, str(tmp_path))
    job.process(
        notices(
            spark,
            *(
                (n, 1, issued_at)
                for n, issued_at in enumerate([evening, morning, *noons])
            ),
        ),
        0,
    )
    late_df = notices(spark, (0, 2, midnight))
    assert changed_partitions(job.episodes, lambda: job.process(late_df, 1)) == {
        "2015-07-04",
        "2015-07-05",
    }
    assert_rows(
        job.result(),
        [(1, evening, morning, 3, 2), *((1, noon, noon, 1, 1) for noon in noons)],
    )


def test_late_file_splits_arrival_gap_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    def make_arrivals(*days):
        return create_small_df(
            spark,
            [("s", JULY_START + timedelta(day)) for day in days],
            "sender string, arrived_at timestamp",
        )

    job = SilentSenders(spark, str(tmp_path))
    job.process(make_arrivals(0, 1, 2, 6), 0)
    assert changed_partitions(job.spans, lambda: job.process(make_arrivals(4), 1)) == {
        "2015-07-05",
        "2015-07-07",
        "last",
    }
    gaps = pairwise((0, 1, 2, 4, 6))
    assert_rows(
        job.result(),
        [
            (
                "s",
                JULY_START + timedelta(a),
                JULY_START + timedelta(b),
                86400.0 * (b - a),
            )
            for a, b in gaps
        ],
    )
