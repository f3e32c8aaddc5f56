"""Tests comparing the daily close with a reference SQL report over master tables merged in plain Python."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormcell import workspace
from stormcell.operators import joins
from stormcell.plans.cells.plain_sql import CELL_DAYS_SQL
from stormcell.plans.masters import jobs, plain_sql
from stormcell.plans.masters.daily_close import DailyClose, build_daily_cell_report
from stormcell.sinks import parquet
from stormcell.sources.tables import read_table
from tests import odd_tables
from tests.brute_force import measurements
from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_rows,
    physical_plan,
    query_duckdb,
    read_table_rows,
    utc,
)
from tests.test_plans import count_plan_nodes

AFTER_ALL_LOADS = utc("2999-01-01")


def expected_close_report(data_dir, merged_dir):
    cells = measurements.pm_load_hspa(data_dir)
    relations = measurements.pm_load_umtscell(data_dir)
    existing_rows = (
        tuple(vars(row).values())
        for row in query_duckdb(data_dir, plain_sql.COMPACTED_CELLS_SQL)
    )
    merged = {row[:4]: row[4:-1] for row in existing_rows}
    for row in cells:
        merged[row[:4]] = [
            old if new is None else new
            for old, new in zip(merged.get(row[:4], row[4:]), row[4:])
        ]
    upserted_keys = {row[:7] for row in relations}
    existing_rows = (
        tuple(vars(row).values())
        for row in read_table_rows(data_dir, "umtscell_master")
    )
    unchanged_rows = [row for row in existing_rows if row[:7] not in upserted_keys]
    masters = {
        "hspa_master": [
            (*key, *values, AFTER_ALL_LOADS) for key, values in merged.items()
        ],
        "umtscell_master": unchanged_rows
        + [(*row, AFTER_ALL_LOADS) for row in relations],
    }
    merged_dir.mkdir()
    for name in TABLES:
        schema = pq.read_schema(Path(data_dir, f"{name}.parquet"))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in masters.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), merged_dir / f"{name}.parquet"
        )
    refreshed_days = {row[0][:10] for row in (*cells, *relations)}
    return [
        (*vars(row).values(), str(row.local_day) in refreshed_days)
        for row in query_duckdb(merged_dir, CELL_DAYS_SQL)
    ]


def test_report_matches_full_rebuild_from_merged_masters(spark, data_dir, tmp_path):
    assert_rows(
        jobs.network_daily_close(spark, data_dir),
        expected_close_report(data_dir, tmp_path / "merged"),
    )


def test_rerun_completes_interrupted_close_and_rewrites_only_affected_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_close(**options):
        output_dirs = {
            name: f"{tmp_path}/{name}"
            for name in ("output_dir", "cells_dir", "relations_dir")
        }
        return jobs.network_daily_close(spark, odd_dir, **output_dirs, **options)

    def interrupt_refresh(self, days):
        raise InterruptedError

    baseline_df = run_close(days=("2014-01-02", "2014-01-01"))
    assert_matches_sql(
        baseline_df.filter("NOT refreshed").drop("refreshed"), odd_dir, CELL_DAYS_SQL
    )
    initial_partitions = set(tmp_path.glob("*/*/data/*/*_day=*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyClose, "refresh", interrupt_refresh)
        run_close()

    assert_rows(
        run_close(reducers=3), expected_close_report(odd_dir, tmp_path / "merged")
    )
    rewritten_partitions = set(tmp_path.glob("*/*/data/*/*_day=*")) - initial_partitions
    assert {partition.name[-10:] for partition in rewritten_partitions} == {
        "2015-07-20",
        "2015-07-21",
    }


def test_bootstrap_shuffles_each_master_once_and_report_shuffles_relations_by_cell(
    spark, odd_dir, monkeypatch, as_if_large
):
    original_gathered, plans = parquet.gathered, []

    def gathered_spy(df, *partition_columns, **options):
        output_df = original_gathered(df, *partition_columns, **options)
        if "load_day" in partition_columns:
            plans.append(physical_plan(output_df))
        return output_df

    monkeypatch.setattr(parquet, "gathered", gathered_spy)
    jobs.network_daily_close(spark, odd_dir, days=("2014-01-02", "2014-01-01"))
    assert [count_plan_nodes(plan, "Exchange") for plan in plans] == [1, 1]
    report_df = build_daily_cell_report(
        read_table(spark, odd_dir, "hspa_master"),
        read_table(spark, odd_dir, "umtscell_master"),
    )
    assert physical_plan(report_df).count("hashpartitioning(rnc_id") == 1


@pytest.mark.parametrize(
    "limit", [(joins, "MAX_UNCOMBINED_ROWS", 0), (workspace, "WORKING_BYTES", 16384)]
)
def test_report_is_unchanged_for_skewed_and_large_masters(
    spark, odd_dir, tmp_path, monkeypatch, with_settings, limit
):
    monkeypatch.setattr(*limit)
    with with_settings({"spark.sql.shuffle.partitions": "2"}):
        assert_rows(
            jobs.network_daily_close(spark, odd_dir),
            expected_close_report(odd_dir, tmp_path / "merged"),
        )


def test_daily_close_and_retention_handle_empty_tables(spark, tmp_path):
    empty_tables_dir = odd_tables.write(
        tmp_path / "tables", pm_files=[], hspa_master=[], umtscell_master=[]
    )
    assert jobs.network_daily_close(spark, empty_tables_dir).isEmpty()
    assert jobs.umtscell_master_retention(spark, empty_tables_dir).isEmpty()
