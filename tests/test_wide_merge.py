"""Tests for merging cell objects into wide rows, with and without key skew."""

import pytest

from stormcell.operators import joins
from stormcell.plans.inputs import LOAD_DAYS, load_inputs
from stormcell.plans.measurements.load import stage_objects
from stormcell.plans.measurements.wide import build_wide_rows
from tests.brute_force import measurements
from tests.support import assert_rows, physical_plan


@pytest.mark.parametrize("is_crowded", [False, True])
def test_file_paths_are_compared_per_counter_only_with_key_skew(
    spark, odd_dir, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(joins, "MAX_UNCOMBINED_ROWS", 0)
    files_df, lookups, schema = load_inputs(spark, odd_dir, "HSPA")
    wide_df = build_wide_rows(
        stage_objects(files_df, lookups, "HSPA", schema, LOAD_DAYS)[0], "HSPA", schema
    )
    assert ("SortAggregate" in physical_plan(wide_df)) == is_crowded
    assert_rows(wide_df, measurements.pm_load_hspa(odd_dir))
