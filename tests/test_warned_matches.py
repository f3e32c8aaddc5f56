"""Tests that cell degradations are joined to warnings with few scans of the input."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from stormcell.operators import box_join
from stormcell.streaming.warned_cells import _find_new_matches
from stormcell.workspace import materialize, create_small_df
from tests.support import assert_rows, physical_plan, utc
from tests.test_plans import count_plan_nodes

NOON = "2015-07-21 12:00:00"
DEGRADATIONS_SCHEMA = (
    "begintime string, rnc_id int, nodeb_id int, cell_id int, period_start bigint"
)
WARNINGS_SCHEMA = "nodeb_id bigint, alert_id bigint, starts_at timestamp, ends_at timestamp, severity string"


@pytest.mark.parametrize(("n_sites", "n_searches"), [(50, 0), (1, 1)])
def test_blocked_join_is_used_only_for_skewed_sites(
    spark, monkeypatch, n_sites, n_searches
):
    def make_degradations(site_cells):
        rows = [
            (NOON, 1, site, cell, int(utc(NOON).timestamp()) * 10**6)
            for site, cell in site_cells
        ]
        return materialize(
            create_small_df(spark, rows, DEGRADATIONS_SCHEMA), "troubles"
        )

    def make_warnings(alert_id, *site_intervals):
        rows = [
            (site, alert_id, *(utc(NOON) + timedelta(hours=h) for h in hours), None)
            for site, *hours in site_intervals
        ]
        return materialize(create_small_df(spark, rows, WARNINGS_SCHEMA), "warnings")

    blocked_join_spy = Mock(wraps=box_join.blocked_join)
    monkeypatch.setattr(box_join, "blocked_join", blocked_join_spy)
    site_cells = [(cell % n_sites, cell) for cell in range(5000)]
    matches_df = _find_new_matches(
        make_degradations([*site_cells, (None, 0)]),
        make_degradations([(0, -1), (0, -1), (None, -1)]),
        make_warnings(7, (0, 0, 1), (0, 0.5, 1), (None, 0, 1)),
        make_warnings(8, (0, -500, 500), (0, -1, 0)),
    )
    assert blocked_join_spy.call_count == n_searches
    assert (
        n_searches or count_plan_nodes(physical_plan(matches_df), "Scan parquet") == 4
    )
    expected_pairs = [
        (cell, alert_id)
        for site, cell in site_cells
        if site == 0
        for alert_id in (7, 8)
    ] + [(-1, 7)] * 2
    assert_rows(
        matches_df,
        [(NOON, 1, 0, cell, alert_id, None) for cell, alert_id in expected_pairs],
    )


def test_empty_batches_produce_no_matches(spark):
    degradations_df = create_small_df(spark, [], DEGRADATIONS_SCHEMA)
    warnings_df = create_small_df(spark, [], WARNINGS_SCHEMA)
    assert _find_new_matches(
        degradations_df, degradations_df, warnings_df, warnings_df
    ).isEmpty()
