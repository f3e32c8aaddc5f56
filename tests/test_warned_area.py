"""Tests for warned area estimation when the data is too large for the session's shuffle partition count."""

import re

import pytest

from stormcell import workspace
from stormcell.operators import joins
from stormcell.plans.alerts.maps import estimate_warned_area
from tests.odd_tables import rectangle_ring
from tests.support import physical_plan
from tests.test_worked_examples import ZONES_SCHEMA, to_km2, make_zone


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_partition_count_scales_with_warned_area(
    spark, monkeypatch, with_settings, broadcast_bytes
):
    monkeypatch.setattr(workspace, "WORKING_BYTES", 8192, raising=False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    partition_counts = []
    for n_zones in (6, 18):
        rows = [
            make_zone(i, 1, rectangle_ring(2.25 + i, 30, 0.5, 1))
            for i in range(n_zones)
        ]
        with with_settings({"spark.sql.shuffle.partitions": "2"}):
            area_df = estimate_warned_area(
                workspace.create_small_df(spark, rows, ZONES_SCHEMA)
            )
            partition_counts.append(
                int(
                    re.search(
                        r"hashpartitioning\(.*bundle#\w+, (\d+)\)",
                        physical_plan(area_df),
                    )[1]
                )
            )
            assert area_df.first().area_km2 == pytest.approx(
                to_km2(n_zones / 2, 30.5), rel=0.001
            )
    assert partition_counts[1] == 3 * partition_counts[0]
