import json

import pytest

from stormcell.plans.masters import jobs, plain_sql, upkeep
from stormcell.sources.record_schema import RecordSchema, SchemaError
from tests import odd_tables
from tests.brute_force import measurements
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.hspa_master_compact, plain_sql.COMPACTED_CELLS_SQL),
        (jobs.umtscell_master_compact, plain_sql.COMPACTED_RELATIONS_SQL),
        (jobs.umtscell_master_retention, plain_sql.RELATION_TIERS_SQL),
        (jobs.hspa_master_migrate, plain_sql.MIGRATED_CELLS_SQL),
        (jobs.master_rekey, plain_sql.KEY_USAGE_SQL),
        (jobs.master_counter_profile, plain_sql.COUNTER_PROFILE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def stored_and_loaded_cells(data_dir):
    stored = [
        tuple(vars(row).values())[:-1]
        for row in query_duckdb(data_dir, plain_sql.COMPACTED_CELLS_SQL)
    ]
    return (
        {row[:4]: row[4:] for row in rows}
        for rows in (stored, measurements.pm_load_hspa(data_dir))
    )


def test_cell_upsert(spark, data_dir):
    stored, loaded = stored_and_loaded_cells(data_dir)
    expected = []
    for key in {*stored, *loaded}:
        pairs = zip(stored.get(key, [None] * 16), loaded.get(key, [None] * 16))
        values = tuple(old if new is None else new for old, new in pairs)
        expected.append(
            (
                *key,
                *values,
                (
                    "inserted"
                    if key not in stored
                    else "unchanged" if values == stored[key] else "updated"
                ),
            )
        )
    assert_rows(jobs.hspa_master_upsert(spark, data_dir), expected)


def test_cell_changes(spark, data_dir):
    stored, loaded = stored_and_loaded_cells(data_dir)
    expected = [
        (
            *key,
            counter,
            old,
            new,
            "filled" if old is None else "absent" if new is None else "corrected",
        )
        for key in stored.keys() & loaded.keys()
        for counter, old, new in zip(odd_tables.CELL_COUNTERS, stored[key], loaded[key])
        if old != new
    ]
    assert_rows(jobs.hspa_master_changes(spark, data_dir), expected)


def test_relation_upsert(spark, data_dir):
    stored = [
        tuple(vars(row).values())[:-1]
        for row in read_table_rows(data_dir, "umtscell_master")
    ]
    loaded = measurements.pm_load_umtscell(data_dir)
    stored_keys, loaded_keys = ({row[:7] for row in rows} for rows in (stored, loaded))
    expected = [(*row, "kept") for row in stored if row[:7] not in loaded_keys]
    expected += [
        (*row, "replaced" if row[:7] in stored_keys else "inserted") for row in loaded
    ]
    assert_rows(jobs.umtscell_master_upsert(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "second_actions"),
    [
        (jobs.hspa_master_upsert, {"unchanged"}),
        (jobs.umtscell_master_upsert, {"kept", "replaced"}),
    ],
)
def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, odd_dir, tmp_path, job, second_actions
):
    first_run_rows = collect_rows(
        job(spark, odd_dir, str(tmp_path)).drop("merge_action")
    )
    partitions_before = set(tmp_path.glob("master/data/*/load_day=*"))
    second_run_df = job(spark, odd_dir, str(tmp_path))
    assert_rows(second_run_df.drop("merge_action"), first_run_rows)
    assert {row.merge_action for row in collect_rows(second_run_df)} == second_actions
    rewritten = set(tmp_path.glob("master/data/*/load_day=*")) - partitions_before
    assert {partition.name for partition in rewritten} == {
        "load_day=2015-07-20",
        "load_day=2015-07-21",
    }


def test_compaction_quarantines_invalid_begin_times_and_partitions_by_day(
    spark, odd_dir, tmp_path
):
    jobs.umtscell_master_compact(spark, odd_dir, str(tmp_path))
    invalid_rows = query_duckdb(
        odd_dir,
        f"SELECT * FROM umtscell_master WHERE NOT ({plain_sql.VALID_BEGINTIME})",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("reason"), invalid_rows
    )
    assert {partition.name for partition in tmp_path.glob("master/load_day=*")} == {
        "load_day=2015-07-20",
        "load_day=2015-07-21",
    }


def test_rekey_preserves_records_and_matches_incoming_keys(spark, odd_dir, tmp_path):
    key_usage = collect_rows(jobs.master_rekey(spark, odd_dir, str(tmp_path)))
    output_df = spark.read.parquet(f"{tmp_path}/UMTSCELL").drop(
        "table_name", "record_key"
    )
    assert_rows(output_df, read_table_rows(odd_dir, "umtscell_master"))
    incoming_keys = {
        (obj.table, obj.record_key) for obj in measurements.objects(odd_dir)
    }
    assert {
        row.table_name
        for row in key_usage
        if (row.table_name, row.record_key) in incoming_keys
    } == {"HSPA", "UMTSCELL"}


def test_migration_is_idempotent_and_rejects_new_field_without_default(
    spark, odd_dir, tmp_path
):
    target_schema = json.loads(odd_tables.SCHEMAS["HSPA_NEXT"])
    migrated_df = jobs.hspa_master_migrate(spark, odd_dir)
    rerun_df = upkeep.migrate(
        migrated_df,
        "HSPA",
        RecordSchema.parse(json.dumps(target_schema)),
        f"{tmp_path}/again",
    )
    assert_rows(rerun_df, collect_rows(migrated_df))

    target_schema["fields"].append({"name": "C7", "type": ["null", "double"]})
    with pytest.raises(SchemaError, match="C7 has no default"):
        upkeep.migrate(
            migrated_df,
            "HSPA",
            RecordSchema.parse(json.dumps(target_schema)),
            f"{tmp_path}/refused",
        )
    assert not (tmp_path / "refused").exists()
