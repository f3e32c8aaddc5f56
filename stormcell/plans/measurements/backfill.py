"""Backfill the wide tables for every day covered by a set of files, regardless of arrival time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import day_partition_name, date_prefix
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.documents import parse_files
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import decode
from stormcell.plans.measurements.wide import non_null_count_sql, build_wide_rows
from stormcell.sinks.parquet import append_report, write_dataset
from stormcell.sources.record_schema import RecordSchema
from stormcell.workspace import materialize, run_concurrently, scratch_space


def backfill(
    files: DataFrame,
    lookups: Lookups,
    schemas: Mapping[str, RecordSchema],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Parse the files once, write ``<output_dir>/<table>/load_day=...`` and return the stored tables.

    Each day partition with rows in ``files`` is fully overwritten, so pass all of that day's files. Other
    partitions are left unchanged.
    """

    def write_table(decoded: DataFrame, table: str) -> DataFrame:
        wide_df = with_columns(
            build_wide_rows(decoded, table, schemas[table]),
            load_day=day_partition_name("begintime"),
        )
        return write_dataset(
            wide_df, f"{output_dir}/{table}", "load_day", mode="overwrite"
        ).drop("load_day")

    with scratch_space(files.sparkSession):
        decoded = materialize(
            decode(
                parse_files(files.select("file_path", "xml_text")), lookups, schemas
            ),
            "objects",
        )
        *stored_tables, _ = run_concurrently(
            files.sparkSession,
            *(partial(write_table, decoded, table) for table in schemas),
            lambda: append_report(
                quarantine.extract_faults(decoded), f"{output_dir}/quarantine"
            ),
        )
    return dict(zip(schemas, stored_tables, strict=True))


def control_totals(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, RecordSchema]
) -> DataFrame:
    """Compute control totals per table and day, for reconciling two builds of the same day."""
    partial_totals = (
        with_columns(df, n_values=non_null_count_sql(schemas[table]))
        .groupBy(
            *aliased_columns(
                table_name=literal(table), load_day=date_prefix("begintime")
            ),
            "begintime",
            "rnc_id",
        )
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                n_key_only="count_if(n_values = 0)",
                n_values="sum(n_values)",
            )
        )
        for table, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, partial_totals)
        .groupBy("table_name", "load_day")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_periods="count(DISTINCT begintime)",
                n_controllers="count(DISTINCT rnc_id)",
                n_key_only="sum(n_key_only)",
                n_values="sum(n_values)",
            )
        )
    )
