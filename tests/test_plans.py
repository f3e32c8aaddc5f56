"""Tests for the physical plans of the core jobs on large inputs."""

import re

import pytest

from stormcell.functions.times import day_filter
from stormcell.plans.alerts import jobs, load
from stormcell.plans.cells import kpis
from stormcell.plans.inputs import LOAD_DAYS, load_inputs
from stormcell.plans.masters.compaction import compact_cells, compact_relations
from stormcell.plans.measurements.load import decode_days, stage_objects
from stormcell.plans.measurements.wide import build_wide_rows
from stormcell.sources.tables import read_table
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_files_are_parsed_once_and_decoded_without_shuffle_or_python_udfs(
    spark, odd_dir
):
    _, lookups, schema = load_inputs(spark, odd_dir, "HSPA")
    decoded_df = decode_days(
        read_table(spark, odd_dir, "pm_files"), lookups, "HSPA", schema, LOAD_DAYS
    )
    plan = physical_plan(decoded_df.filter("status = 'ok' AND reason IS NULL"))
    assert plan.count("from_xml(") == 1
    assert (
        count_plan_nodes(plan, "Exchange") == 0
        and count_plan_nodes(plan, "BroadcastHashJoin") == 2
    )
    assert "Python" not in plan


def test_daily_merge_shuffles_once_after_partial_aggregation(spark, odd_dir):
    files_df, lookups, schema = load_inputs(spark, odd_dir, "UMTSCELL")
    decoded_df, _ = stage_objects(files_df, lookups, "UMTSCELL", schema, LOAD_DAYS)
    plan = physical_plan(
        build_wide_rows(decoded_df, "UMTSCELL", schema).filter(day_filter(LOAD_DAYS[0]))
    )
    assert (
        count_plan_nodes(plan, "Exchange") == 1
        and count_plan_nodes(plan, "HashAggregate") == 2
    )
    assert f"StringStartsWith(begintime,{LOAD_DAYS[0]})" in plan
    assert not {"xml_text", "object_name"} & scanned_columns(plan)


@pytest.mark.parametrize("reducers", [None, 5])
def test_cell_merge_shuffles_once_with_default_or_explicit_reducer_count(
    spark, odd_dir, reducers
):
    files_df, lookups, schema = load_inputs(spark, odd_dir, "HSPA")
    decoded_df, _ = stage_objects(files_df, lookups, "HSPA", schema, LOAD_DAYS)
    plan = physical_plan(
        build_wide_rows(decoded_df, "HSPA", schema, reducers=reducers).filter(
            day_filter(LOAD_DAYS[0])
        )
    )
    assert count_plan_nodes(plan, "Exchange") == 1 and f", {reducers or 8}), " in plan
    assert f"StringStartsWith(begintime,{LOAD_DAYS[0]})" in plan


@pytest.mark.parametrize(
    ("master", "compact"),
    [("hspa_master", compact_cells), ("umtscell_master", compact_relations)],
)
def test_counter_compaction_shuffles_once_after_partial_aggregation(
    spark, odd_dir, master, compact
):
    plan = physical_plan(compact(read_table(spark, odd_dir, master)).drop("n_files"))
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_max(" in plan


def test_feed_is_pruned_and_flattened_without_shuffle_or_python_udfs(spark, odd_dir):
    load.replace_raw_table(read_table(spark, odd_dir, "alert_lines"), jobs.FEED_PATTERN)
    load.replace_views(spark)
    plan = physical_plan(spark.table(load.POLYGON_VIEW))
    assert count_plan_nodes(plan, "Exchange") == 0 and "Python" not in plan
    assert (
        scanned_columns(plan) == {"file_path", "json_text"}
        and "StringStartsWith(file_path,/feeds/alerts/15-07-)" in plan
    )
    assert not [
        line
        for line in plan.splitlines()
        if line.startswith("Condition") and "from_json" in line
    ]


def test_report_prunes_unused_counters_and_applies_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(
        kpis.rank_worst_cells(compact_cells(read_table(spark, odd_dir, "hspa_master")))
    )
    assert scanned_columns(plan) == {
        "begintime",
        "rnc_id",
        "nodeb_id",
        "cell_id",
        "c41003",
        "c41004",
        "loaded_at",
    }
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2
