"""Job entry points for the master tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.times import day_filter
from stormcell.plans.inputs import (
    CURRENT_CELLS,
    CURRENT_RELATIONS,
    LOAD_DAYS,
    cell_periods,
    compacted_cells,
    compacted_relations,
    load_inputs,
)
from stormcell.plans.masters import merges, upkeep
from stormcell.plans.masters.compaction import write_compacted
from stormcell.plans.masters.daily_close import DailyClose
from stormcell.plans.masters.retention import RelationHistory
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.keys import CELL_TABLE, RELATION_TABLE
from stormcell.plans.measurements.load import stage_objects
from stormcell.plans.measurements.wide import build_wide_rows
from stormcell.sinks.parquet import append_report, write_dataset
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.record_schema import read_stored_schema
from stormcell.sources.tables import read_table
from stormcell.workspace import new_scratch_path, run_concurrently


def hspa_master_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cell master, deduplicated to one row per cell and period."""
    output_root = output_dir or new_scratch_path(spark, "compacted-cells")
    return write_compacted(
        read_table(spark, data_dir, "hspa_master"),
        compacted_cells(spark, data_dir),
        output_root,
    )


def umtscell_master_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the relation master, deduplicated to one row per relation and period."""
    output_root = output_dir or new_scratch_path(spark, "compacted-relations")
    master = read_table(spark, data_dir, "umtscell_master")
    return write_compacted(master, compacted_relations(spark, data_dir), output_root)


def _prepare_table_and_batch(
    spark: SparkSession,
    start: Callable[[VersionedTable], None],
    data_dir: str,
    table_name: str,
    output_dir: str | None,
    days: Sequence[str],
) -> tuple[VersionedTable, DataFrame, list[str]]:
    """Return the master table (initialized by ``start`` if missing), the batch to merge, and the batch's days."""
    output_root = output_dir or new_scratch_path(spark, "master")
    table = merges.open_day_partitioned_table(spark, f"{output_root}/master")

    def initialize_table() -> None:
        if not table.exists():
            start(table)

    def load_batch() -> tuple[DataFrame, list[str]]:
        files, lookups, schema = load_inputs(spark, data_dir, table_name)
        decoded, metrics = stage_objects(files, lookups, table_name, schema, days)
        batch, _ = run_concurrently(
            spark,
            lambda: build_wide_rows(decoded, table_name, schema),
            lambda: append_report(
                quarantine.extract_faults(decoded), f"{output_root}/quarantine"
            ),
        )
        return batch, metrics["filled_days"]

    return table, *run_concurrently(spark, load_batch, initialize_table)[0]


def hspa_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Upsert a two-day load into the cell master, inserting new periods and updating existing ones."""
    initialize = partial(
        merges.start_cells, loads=read_table(spark, data_dir, "hspa_master")
    )
    return merges.upsert_cells(
        *_prepare_table_and_batch(
            spark, initialize, data_dir, CELL_TABLE, output_dir, days
        )
    )


def umtscell_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
) -> DataFrame:
    """Upsert a two-day load into the relation master, replacing existing records with the same key."""
    initialize = partial(
        VersionedTable.replace, rows=read_table(spark, data_dir, "umtscell_master")
    )
    return merges.upsert_relations(
        *_prepare_table_and_batch(
            spark, initialize, data_dir, RELATION_TABLE, output_dir, days
        )
    )


def network_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = LOAD_DAYS,
    reducers: int | None = None,
    cells_dir: str | None = None,
    relations_dir: str | None = None,
) -> DataFrame:
    """Merge a two-day load into both masters, and refresh the affected days in the daily cell report.

    The report is written to ``output_dir``, as are the masters unless given their own directories. Missing tables
    are initialized first: the masters from the appended loads, and the report from the masters.
    """
    output_root = output_dir or new_scratch_path(spark, "daily-close")
    daily_close = DailyClose(
        spark,
        cells_dir or f"{output_root}/{CURRENT_CELLS}",
        relations_dir or f"{output_root}/{CURRENT_RELATIONS}",
        output_root,
    )

    def initialize_cells() -> None:
        if not daily_close.cells.exists():
            merges.start_cells(
                daily_close.cells, read_table(spark, data_dir, "hspa_master")
            )

    def initialize_relations() -> None:
        if not daily_close.relations.exists():
            daily_close.relations.replace(
                read_table(spark, data_dir, "umtscell_master")
            )

    (files, lookups, cell_schema), relation_schema, *_ = run_concurrently(
        spark,
        lambda: load_inputs(spark, data_dir, CELL_TABLE),
        lambda: read_stored_schema(spark, data_dir, RELATION_TABLE),
        initialize_cells,
        initialize_relations,
    )
    if not daily_close.report.exists():
        daily_close.refresh()
    affected_days = daily_close.merge(
        files,
        lookups,
        {CELL_TABLE: cell_schema, RELATION_TABLE: relation_schema},
        days,
        reducers,
    )
    if affected_days:
        daily_close.refresh(affected_days)
    return daily_close.read(affected_days)


def umtscell_master_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = min(LOAD_DAYS),
) -> DataFrame:
    """Roll up the relation master's days before ``cutoff`` into an archive of daily totals.

    The cutoff should be the oldest day that loads still update. The master and archive are returned together.
    """
    history = RelationHistory(
        spark, output_dir or new_scratch_path(spark, "relation-history")
    )
    history.start_from(read_table(spark, data_dir, "umtscell_master"))
    history.archive_before(cutoff)
    return history.read()


def hspa_master_changes(
    spark: SparkSession, data_dir: str, days: Sequence[str] = LOAD_DAYS
) -> DataFrame:
    """Preview a merge by listing every counter that differs between a two-day load and the cell master."""
    files, lookups, schema = load_inputs(spark, data_dir, CELL_TABLE)
    decoded, _ = stage_objects(files, lookups, CELL_TABLE, schema, days)
    stored = cell_periods(spark, data_dir).filter(day_filter(*days))
    return merges.diff_cell_counters(
        stored, build_wide_rows(decoded, CELL_TABLE, schema)
    )


def hspa_master_migrate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_name: str = "HSPA_NEXT",
) -> DataFrame:
    """Migrate the cell master to another external schema."""
    schema = read_stored_schema(spark, data_dir, schema_name)
    output_root = output_dir or new_scratch_path(spark, "migrated")
    return upkeep.migrate(
        read_table(spark, data_dir, "hspa_master"),
        CELL_TABLE,
        schema,
        f"{output_root}/master",
    )


def master_rekey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records of both masters with their composite keys, and count the rows per key."""
    output_root = output_dir or new_scratch_path(spark, "rekeyed")

    def rekey_and_count(master_name: str, table_name: str) -> DataFrame:
        keyed = upkeep.with_record_key(
            read_table(spark, data_dir, master_name), table_name
        )
        return upkeep.key_usage(write_dataset(keyed, f"{output_root}/{table_name}"))

    cells, relations = run_concurrently(
        spark,
        lambda: rekey_and_count("hspa_master", CELL_TABLE),
        lambda: rekey_and_count("umtscell_master", RELATION_TABLE),
    )
    return cells.unionByName(relations)


def master_counter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every counter of both masters per day."""
    cells = upkeep.profile_counters(
        read_table(spark, data_dir, "hspa_master"), CELL_TABLE
    )
    relations = upkeep.profile_counters(
        read_table(spark, data_dir, "umtscell_master"), RELATION_TABLE
    )
    return cells.unionByName(relations)
