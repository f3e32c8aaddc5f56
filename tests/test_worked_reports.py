"""Tests for tie-breaking and boundary conditions in the master, cell and handover reports, with hand-computed results."""

import math
from datetime import date, datetime, timedelta

from stormcell.plans.cells import faults, kpis, series
from stormcell.plans.handovers import relations
from stormcell.plans.masters.compaction import compact_cells, compact_relations
from stormcell.workspace import create_small_df
from tests.support import assert_rows, utc

DAY = date(2015, 7, 1)
EARLY = utc("2015-07-02 01:00")
LATE = utc("2015-07-03 01:00")
KEY_SCHEMA = "begintime string, rnc_id bigint, nodeb_id bigint, cell_id bigint"
COUNTERS = [f"c{41001 + n}" for n in range(16)]
TOTALS_SCHEMA = "rnc_id long, cell_id long, dest_rnc long, dest_cellid long, attempts double, successes double"


def timestamp_at(hours):
    return str(datetime(2015, 7, 1) + timedelta(hours=hours))


def make_periods(spark, counter_cols, rows):
    """Build a DataFrame of site 1 periods from rows of (hours since the start of ``DAY``, cell ID, ``counter_cols`` values...)."""
    padded_rows = [
        (
            timestamp_at(hours),
            1,
            1,
            cell,
            *map(dict(zip(counter_cols, values)).get, COUNTERS),
        )
        for hours, cell, *values in rows
    ]
    return create_small_df(
        spark, padded_rows, f"{KEY_SCHEMA}, {' double, '.join(COUNTERS)} double"
    )


def test_cell_compaction_keeps_latest_finite_value_per_counter_and_breaks_ties_by_max(
    spark,
):
    loads = [
        (9.0, 1.0, None, EARLY),
        (2.0, math.nan, None, LATE),
        (3.0, None, math.inf, LATE),
    ]
    rows = [(timestamp_at(0), 1, 1, 1, *load) for load in loads] + [
        ("2015-07-01 24:00:00", 1, 1, 1, *loads[0])
    ]
    master_df = create_small_df(
        spark,
        rows,
        f"{KEY_SCHEMA}, c1 double, c2 double, c3 double, loaded_at timestamp",
    )
    assert_rows(
        compact_cells(master_df), [(timestamp_at(0), 1, 1, 1, 3.0, 1.0, None, LATE)]
    )


def test_relation_compaction_breaks_ties_by_max_source_file_then_max_value(spark):
    loads = [("z", 7.0, EARLY), ("B", 9.0, LATE), ("a", 1.0, LATE), ("a", 2.0, LATE)]
    schema = f"{KEY_SCHEMA}, dest_rnc bigint, dest_cellid bigint, source_file string, c1 double, loaded_at timestamp"
    master_df = create_small_df(
        spark, [(timestamp_at(0), 1, 1, 1, 2, 2, *load) for load in loads], schema
    )
    assert_rows(
        compact_relations(master_df), [(timestamp_at(0), 1, 1, 1, 2, 2, 2.0, 3, LATE)]
    )


def test_daily_ratio_excludes_periods_missing_a_required_counter(spark):
    counter_cols = "c41001", "c41002", "c41003", "c41004", "c41005", "c41008", "c41010"
    rows = [
        (0, 1, 10, 8, 1, 3, 5, 2, 900),
        (23.5, 1, 90, None, None, 50, None, 7, 0),
        (24, 1, 0, 0, 0, 0),
    ]
    assert_rows(
        kpis.daily_kpis(make_periods(spark, counter_cols, rows)),
        [
            (DAY, 1, 1, 1, 2, 5.0, 7.0, 0.8, 0.25, 0.75),
            (date(2015, 7, 2), 1, 1, 1, 1, *[None] * 5),
        ],
    )


def test_busy_hour_breaks_ties_by_earliest_start_and_never_spans_gap_or_midnight(spark):
    rows = [
        (8, 1, 4, None),
        (8.5, 1, 6, 2),
        (9, 1, 4, 5),
        (12, 1, 36),
        (23.5, 1, 50),
        (24, 1, 50),
    ]
    assert_rows(
        kpis.busy_hours(make_periods(spark, ("c41005", "c41012"), rows)),
        [(DAY, 1, 1, 1, timestamp_at(8), 10.0, 2.0, 0.1)],
    )


def test_worst_cell_ranking_requires_100_releases_and_uses_six_day_lookback(spark):
    rows = [(0, cell, 10, 90) for cell in range(1, 7)] + [
        (0, 7, 99, 0),
        (6 * 24, 1, 10, 90),
        (7 * 24, 2, 10, 90),
    ]
    expected = [(DAY, cell, cell, 1) for cell in range(1, 6)] + [
        (date(2015, 7, 7), 1, 1, 2),
        (date(2015, 7, 8), 1, 2, 1),
    ]
    worst_cells_df = kpis.rank_worst_cells(
        make_periods(spark, ("c41003", "c41004"), rows)
    )
    assert_rows(
        worst_cells_df.select("local_day", "place", "cell_id", "days_listed"), expected
    )


def test_outages_span_midnight_end_at_gaps_and_do_not_overlap_when_adjacent(spark):
    rows = [
        (23.5, 1, 1800),
        (24, 1, 1800),
        (25, 1, 1800),
        (25.5, 1, 1799),
        (24.5, 2, 1800),
        (24, 3, 2000),
    ]
    assert_rows(
        faults.find_outages(make_periods(spark, ["c41010"], rows)).drop(
            "rnc_id", "nodeb_id"
        ),
        [
            (1, timestamp_at(23.5), timestamp_at(24.5), 2, 2),
            (1, timestamp_at(25), timestamp_at(25.5), 1, 1),
            (2, timestamp_at(24.5), timestamp_at(25), 1, 1),
            (3, timestamp_at(24), timestamp_at(24.5), 1, 2),
        ],
    )


def test_sleeping_cell_requires_at_least_six_idle_periods(spark):
    rows = [(n / 2, 1, 0, 0) for n in range(6)] + [(3, 1, 14, 0)]
    rows += [(n / 2, 2, 0, 0) for n in range(5)] + [
        (2.5, 2, 0, None),
        (2.5, 3, 4, 0),
        (3, 3, 100, 0),
    ]
    sleeping_cells_df = faults.find_sleeping_cells(
        make_periods(spark, ("c41001", "c41010"), rows)
    )
    assert_rows(
        sleeping_cells_df, [(1, 1, 1, timestamp_at(0), timestamp_at(2.5), 6, 4.0, 2.0)]
    )


def test_interpolates_gaps_of_at_most_four_slots(spark):
    rows = [(0, 1, 5), (0.25, 1, 15), (2.5, 1, 20), (5.5, 1, 1), (6, 1, None)]
    expected = [
        (timestamp_at(0), 10.0, "measured"),
        (timestamp_at(2.5), 20.0, "measured"),
        (timestamp_at(5.5), 1.0, "measured"),
    ]
    expected += [(timestamp_at(n / 2), 10.0 + 2 * n, "filled") for n in range(1, 5)]
    expected += [(timestamp_at(n / 2), None, "missing") for n in range(6, 11)]
    assert_rows(
        series.fill_gaps(make_periods(spark, ["c41005"], rows)).select(
            "slot", "downlink_mb", "origin"
        ),
        expected,
    )


def test_idle_relation_counts_as_reverse_relation_but_is_not_flagged(spark):
    rows = [
        (1, 1, 1, 1, 2, 2),
        (1, 1, 2, 1, 6, 3),
        (2, 1, 1, 1, 0, 0),
        (1, 2, 1, 1, 4, 1),
        (1, 2, 3, 9, 4, 4),
    ]
    totals_df = create_small_df(spark, rows, TOTALS_SCHEMA)
    expected_findings = [
        (1, 1, 1, 1, "self", 2.0),
        (1, 2, 1, 1, "no_return", 4.0),
        (1, 2, 3, 9, "unknown_target", 4.0),
    ]
    assert_rows(relations.neighbour_findings(totals_df), expected_findings)
    assert_rows(
        relations.controller_matrix(totals_df),
        [
            (1, 1, 2, 6.0, 0.5, 6.0, 0.375),
            (1, 2, 1, 6.0, 0.5, 0.0, 0.375),
            (1, 3, 1, 4.0, 1.0, 0.0, 0.25),
            (2, 1, 1, 0.0, None, 6.0, None),
        ],
    )
