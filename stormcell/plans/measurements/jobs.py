"""Entry points for the measurement jobs that run on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import aliased_columns
from stormcell.functions.times import date_prefix
from stormcell.plans.inputs import LOAD_DAYS, load_inputs, read_stored_lookups
from stormcell.plans.measurements import audits, delivery, lookups, objects
from stormcell.plans.measurements.backfill import backfill, control_totals
from stormcell.plans.measurements.keys import CELL_TABLE, RELATION_TABLE
from stormcell.plans.measurements.load import DayOutcome, LoadSettings, run_load
from stormcell.plans.measurements.strict import load_by_sender
from stormcell.plans.measurements.wide import non_null_count_sql
from stormcell.sinks.parquet import read_dataset, write_dataset, write_report
from stormcell.sources.record_schema import RecordSchema, read_stored_schema
from stormcell.sources.tables import read_measurement_files, read_table
from stormcell.workspace import new_scratch_path, create_small_df


def _read_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.tables_by_group(read_table(spark, data_dir, "pm_group_lines"))


def _read_schemas(spark: SparkSession, data_dir: str) -> dict[str, RecordSchema]:
    return {
        table: read_stored_schema(spark, data_dir, table)
        for table in (CELL_TABLE, RELATION_TABLE)
    }


def _build_load_settings(
    table: str, days: Sequence[str], base_dir: str, run_id: str | None = None
) -> LoadSettings:
    output_dirs = f"{base_dir}/current", f"{base_dir}/previous"
    return LoadSettings(
        table, *days, *output_dirs, report_dir=f"{base_dir}/report", run_id=run_id
    )


def _read_loaded_days(
    spark: SparkSession, outcomes: Sequence[DayOutcome], schema: RecordSchema
) -> DataFrame:
    paths = [outcome.path for outcome in outcomes if outcome.outcome != "empty"]
    return (
        spark.read.schema(schema.struct).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema.struct)
    )


def _run_daily_load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    days: Sequence[str],
) -> DataFrame:
    files, lookup_tables, schema = load_inputs(spark, data_dir, table)
    settings = _build_load_settings(
        table, days, output_dir or new_scratch_path(spark, "daily-load")
    )
    return _read_loaded_days(
        spark, run_load(files, lookup_tables, schema, settings), schema
    )


def pm_load_hspa(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Load two days of files into one wide row per cell and period, writing one dataset per day."""
    return _run_daily_load(spark, data_dir, CELL_TABLE, output_dir, days)


def pm_load_umtscell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Load two days of files into one wide row per neighbour relation, period and file."""
    return _run_daily_load(spark, data_dir, RELATION_TABLE, output_dir, days)


def _interrupt(outcome: DayOutcome) -> None:
    raise InterruptedError(f"stopped after {outcome.load_day}")


def pm_load_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Test recovery by interrupting the relation load after its first day, restarting it and aggregating the result."""
    files, lookup_tables, schema = load_inputs(spark, data_dir, RELATION_TABLE)
    base_dir = output_dir or new_scratch_path(spark, "restarted-load")
    settings = _build_load_settings(
        RELATION_TABLE, days, base_dir, run_id=f"{RELATION_TABLE}-{days[0]}"
    )
    with suppress(InterruptedError):
        run_load(files, lookup_tables, schema, settings, on_outcome=_interrupt)
    return (
        _read_loaded_days(
            spark, run_load(files, lookup_tables, schema, settings), schema
        )
        .groupBy(*aliased_columns(load_day=date_prefix("begintime")), "rnc_id")
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                n_files="count(DISTINCT source_file)",
                n_values=f"sum({non_null_count_sql(schema)})",
                soft_attempts="sum(c52001)",
            )
        )
    )


def pm_load_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Run an all-or-nothing load of each sender's cell measurements and return the outcome per sender."""
    files, lookup_tables, schema = load_inputs(spark, data_dir, CELL_TABLE)
    base_dir = output_dir or new_scratch_path(spark, "strict-load")
    return load_by_sender(
        files, lookup_tables, CELL_TABLE, schema, days, base_dir
    ).drop("first_fault")


def pm_backfill_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both wide tables for every day in the landing directory and return control totals."""
    files = read_measurement_files(spark, data_dir)
    schemas = _read_schemas(spark, data_dir)
    lookup_tables = read_stored_lookups(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "backfill")
    return control_totals(backfill(files, lookup_tables, schemas, base_dir), schemas)


def pm_group_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the group lookup and write the rejected lines with their line numbers."""
    lines = read_table(spark, data_dir, "pm_group_lines")
    base_dir = output_dir or new_scratch_path(spark, "group-lookup")
    write_dataset(lookups.rejected_group_lines(lines), f"{base_dir}/rejected")
    return lookups.group_lookup(lines)


def pm_allow_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the counter allow-list and write the rejected lines with their line numbers."""
    lines = read_table(spark, data_dir, "pm_counter_lines")
    base_dir = output_dir or new_scratch_path(spark, "allow-list")
    write_dataset(lookups.rejected_counter_lines(lines), f"{base_dir}/rejected")
    return lookups.allow_list(lines)


def pm_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Validate every file and quarantine the invalid ones with their XML text."""
    audit_df = audits.file_audit(read_measurement_files(spark, data_dir), *days)
    base_dir = output_dir or new_scratch_path(spark, "file-audit")
    stored_df = write_dataset(audit_df, f"{base_dir}/audit")
    invalid_df = stored_df.filter("status != 'ok'").selectExpr(
        "file_path", "status AS reason", "xml_text"
    )
    write_report(invalid_df, f"{base_dir}/quarantine")
    return stored_df.drop("xml_text")


def pm_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each measured object's table, ids and composite key."""
    return objects.object_keys(
        read_measurement_files(spark, data_dir), _read_group_lookup(spark, data_dir)
    )


def _value_rows(objects_df: DataFrame) -> DataFrame:
    return objects.explode_counter_values(objects_df).select(
        *objects.OBJECT_POSITION_COLUMNS,
        "list_pos",
        "table_name",
        "record_key",
        "counter",
        "counter_value",
    )


def pm_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List one typed value per accepted object and allowed counter."""
    objects_df = objects.list_objects(
        read_measurement_files(spark, data_dir), read_stored_lookups(spark, data_dir)
    )
    return _value_rows(objects_df)


def pm_object_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the objects that cannot be loaded, with the rejection reason and the offending text."""
    objects_df = objects.list_objects(
        read_measurement_files(spark, data_dir), read_stored_lookups(spark, data_dir)
    )
    base_dir = output_dir or new_scratch_path(spark, "object-quarantine")
    invalid_df = objects_df.filter("reason IS NOT NULL").select(*objects.FAULT_COLUMNS)
    write_report(invalid_df, f"{base_dir}/quarantine")
    return read_dataset(spark, f"{base_dir}/quarantine", invalid_df.schema)


def pm_group_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups missing from the lookup, and length mismatches between value lists and counter lists."""
    return audits.group_inventory(
        read_measurement_files(spark, data_dir), _read_group_lookup(spark, data_dir)
    )


def pm_value_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the number of delivered values with the numbers accepted and dropped at each load step."""
    return audits.reconcile_value_counts(
        read_measurement_files(spark, data_dir), read_stored_lookups(spark, data_dir)
    )


def pm_counter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new, unreported and unloadable counters by comparing the files, allow-list and schemas."""
    return audits.counter_coverage(
        read_measurement_files(spark, data_dir),
        _read_group_lookup(spark, data_dir),
        lookups.allow_list(read_table(spark, data_dir, "pm_counter_lines")),
        _read_schemas(spark, data_dir),
    )


def pm_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counters whose stored value depends on the order of files and objects."""
    objects_df = objects.list_objects(
        read_measurement_files(spark, data_dir), read_stored_lookups(spark, data_dir)
    )
    values = _value_rows(audits.find_conflict_candidates(objects_df))
    return audits.find_merge_conflicts(values.filter("counter_value IS NOT NULL"))


def pm_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a sender changes the counter list of a group."""
    return audits.detect_layout_changes(read_measurement_files(spark, data_dir))


def pm_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that were delivered more than once."""
    return delivery.find_duplicate_files(read_table(spark, data_dir, "pm_files"))


def pm_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each sender's files arrive."""
    return delivery.delivery_delays(read_measurement_files(spark, data_dir))


def pm_missing_periods(
    spark: SparkSession, data_dir: str, days: Sequence[str] = LOAD_DAYS
) -> DataFrame:
    """List the missing half-hour periods to request again from each sender."""
    return delivery.find_missing_periods(read_measurement_files(spark, data_dir), days)
