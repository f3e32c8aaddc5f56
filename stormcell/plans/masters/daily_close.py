"""Daily close: merge the landed files into both masters, and refresh the daily cell report from them.

Each of the three tables is updated atomically, and only for the days present in the load. Merging a load is
idempotent, so a close that was interrupted between steps can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.times import date_prefix, day_filter
from stormcell.operators.joins import estimate_partition_count, salt_histogram
from stormcell.plans.cells.kpis import daily_kpis
from stormcell.plans.handovers.relations import daily_handovers
from stormcell.plans.masters import merges
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.documents import parse_files
from stormcell.plans.measurements.keys import (
    CELL_COLUMNS,
    CELL_KEY,
    CELL_TABLE,
    RELATION_TABLE,
)
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import IS_ACCEPTED, decode
from stormcell.plans.measurements.wide import REPORT_BYTES, build_wide_rows
from stormcell.sinks.parquet import append_report
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.record_schema import RecordSchema
from stormcell.workspace import (
    materialize_with_metrics,
    run_concurrently,
    scratch_space,
)


def build_daily_cell_report(cells: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the KPIs and outgoing handovers for each day and cell present in either stored master.

    Both sides are aggregated to one row per day and cell before the join.
    """
    kpis = daily_kpis(merges.current_cells(cells))
    handovers = daily_handovers(merges.current_relations(relations))
    joined = kpis.join(handovers, ["local_day", *CELL_COLUMNS], "full")
    return joined.fillna(0, ["n_periods", "handover_attempts", "handover_successes"])


class DailyClose:
    """Maintains both masters, in the directory layout used by the upsert jobs, and the report derived from them."""

    def __init__(
        self, spark: SparkSession, cells_dir: str, relations_dir: str, report_dir: str
    ) -> None:
        self.spark = spark
        self.cells = merges.open_day_partitioned_table(spark, f"{cells_dir}/master")
        self.relations = merges.open_day_partitioned_table(
            spark, f"{relations_dir}/master"
        )
        self.report = VersionedTable(
            spark, f"{report_dir}/report", report_day="local_day"
        )
        self.quarantine_dir = f"{report_dir}/quarantine"

    def merge(
        self,
        files: DataFrame,
        lookups: Lookups,
        schemas: Mapping[str, RecordSchema],
        days: Collection[str],
        reducers: int | None = None,
    ) -> list[str]:
        """Parse the ``files`` for ``days`` once, merge them into both masters, and return the days that had rows.

        ``reducers`` sets the number of tasks that merge objects into wide rows. By default, the cell merge is sized
        from a key histogram collected while the objects are materialized, which avoids an extra pass.
        """
        day_metrics = {
            table: f"collect_set(if({IS_ACCEPTED} AND table_name = '{table}', {date_prefix('begintime')}, NULL))"
            for table in (CELL_TABLE, RELATION_TABLE)
        }
        upserts = {
            CELL_TABLE: partial(merges.upsert_cells, self.cells),
            RELATION_TABLE: partial(merges.upsert_relations, self.relations),
        }
        with scratch_space(self.spark):
            decoded = decode(
                parse_files(files.select("file_path", "xml_text")),
                lookups,
                schemas,
                day_filter(*days),
            )
            cell_key_histogram = salt_histogram(
                CELL_KEY, f"{IS_ACCEPTED} AND table_name = '{CELL_TABLE}'"
            )
            decoded, metrics = materialize_with_metrics(
                decoded, "objects", **day_metrics, cell_keys=cell_key_histogram
            )
            n_cell_partitions = estimate_partition_count(
                self.spark, metrics["cell_keys"], REPORT_BYTES
            )
            n_partitions = {
                CELL_TABLE: reducers or n_cell_partitions,
                RELATION_TABLE: reducers,
            }

            def merge_table(table: str) -> None:
                upserts[table](
                    build_wide_rows(
                        decoded, table, schemas[table], reducers=n_partitions[table]
                    ),
                    metrics[table],
                )

            run_concurrently(
                self.spark,
                lambda: append_report(
                    quarantine.extract_faults(decoded), self.quarantine_dir
                ),
                *(partial(merge_table, table) for table in upserts if metrics[table]),
            )
        return sorted({*metrics[CELL_TABLE], *metrics[RELATION_TABLE]})

    def refresh(self, days: Collection[str] | None = None) -> None:
        """Rebuild the report from the stored masters, limited to ``days`` if given."""
        self.report.replace(
            build_daily_cell_report(self.cells.read(days), self.relations.read(days)),
            days,
        )

    def read(self, refreshed_days: Collection[str]) -> DataFrame:
        """Read the full report, with a ``refreshed`` flag marking the rows for the given days."""
        return self.report.read().withColumn(
            "refreshed", F.col("local_day").cast("string").isin(list(refreshed_days))
        )
