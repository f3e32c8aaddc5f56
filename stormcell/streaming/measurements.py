"""Streaming measurement loads that accept files up to one day late."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import string_literals, aliased_columns, with_columns
from stormcell.functions.times import (
    day_partition_name,
    date_prefix,
    hour_of_day,
    truncate_to_hour,
    utc_day,
)
from stormcell.plans.inputs import read_stored_lookups
from stormcell.plans.masters import counters as c
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.documents import parse_files
from stormcell.plans.measurements.keys import CELL_TABLE, RELATION_TABLE
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import IS_ACCEPTED, decode
from stormcell.plans.measurements.wide import (
    list_reports,
    merge_reports,
    build_wide_rows,
)
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.record_schema import RecordSchema, read_stored_schema
from stormcell.streaming.base import DailyAppendTable, StreamJob
from stormcell.workspace import materialize_with_metrics, run_concurrently

# The processing day rolls over at midnight in the network's home time zone (UTC-5).
_PROCESSING_DAY = utc_day("timestamp_seconds(unix_seconds(arrived_at) - 5 * 3600)")
_IS_ON_TIME = f"{date_prefix('begintime')} IN (string({_PROCESSING_DAY}), string(date_sub({_PROCESSING_DAY}, 1)))"


def _hour_partition(time_expr: str) -> str:
    return f"coalesce({hour_of_day(time_expr)}, -1)"


def _day_hour_partition(time_expr: str) -> str:
    return f"concat({date_prefix(time_expr)}, '/', {_hour_partition(time_expr)})"


class MeasurementStream(StreamJob):
    """Decodes each incoming file once, routing errors to ``quarantine`` and out-of-window files to ``untimely``.

    The ``untimely`` output has the landing table's schema, so it can be used directly as backfill input.
    """

    feeds = ("pm_files",)
    table_name: str

    def __init__(
        self, spark: SparkSession, job_dir: str, lookups: Lookups, schema: RecordSchema
    ) -> None:
        super().__init__(spark, job_dir)
        self.lookups = lookups
        self.schema = schema

    @classmethod
    def from_tables(cls, spark: SparkSession, job_dir: str, data_dir: str) -> Self:
        return cls(
            spark,
            job_dir,
            read_stored_lookups(spark, data_dir),
            read_stored_schema(spark, data_dir, cls.table_name),
        )

    @abstractmethod
    def store(
        self,
        decoded: DataFrame,
        days: Collection[str],
        hours: Collection[str],
        batch_id: int,
    ) -> None:
        """Write decoded objects from on-time files to the job's tables. ``hours`` use the format ``yyyy-MM-dd/H``."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = with_columns(parse_files(batch), is_timely=_IS_ON_TIME)
        schemas = {self.table_name: self.schema}
        is_out_of_window = "status = 'ok' AND NOT is_timely"
        decoded, metrics = materialize_with_metrics(
            decode(
                parsed,
                self.lookups,
                schemas,
                wanted="is_timely",
                keep_text="status != 'ok' OR NOT is_timely",
            ),
            "objects",
            days=f"collect_set(if({IS_ACCEPTED}, {date_prefix('begintime')}, NULL))",
            hours=f"collect_set(if({IS_ACCEPTED}, {_day_hour_partition('begintime')}, NULL))",
            quarantine="count(reason)",
            untimely=f"count_if({is_out_of_window})",
        )
        rejected_outputs = {
            "quarantine": quarantine.extract_faults(decoded),
            "untimely": decoded.filter(is_out_of_window).select(*batch.columns),
        }
        run_concurrently(
            batch.sparkSession,
            lambda: self.store(decoded, metrics["days"], metrics["hours"], batch_id),
            *(
                partial(self.set_aside, df, name, batch_id)
                for name, df in rejected_outputs.items()
                if metrics[name]
            ),
        )


class RelationAppend(MeasurementStream):
    """Appends neighbour-relation rows. The key includes the source file, so batches never update earlier rows."""

    table_name = RELATION_TABLE

    @property
    def rows(self) -> DailyAppendTable:
        return DailyAppendTable(
            self.spark,
            f"{self.folder}/relations",
            "load_day",
            day_partition_name("begintime"),
        )

    def store(
        self,
        decoded: DataFrame,
        days: Collection[str],
        hours: Collection[str],
        batch_id: int,
    ) -> None:
        self.rows.append(
            build_wide_rows(decoded, self.table_name, self.schema), batch_id, len(days)
        )

    def result(self) -> DataFrame:
        return self.rows.read(self.schema.struct)


class CellStream(MeasurementStream):
    """Base class for jobs that maintain a table derived from the wide cell rows.

    Value precedence depends on file path rather than arrival order, so the source reports are also stored.
    Each batch merges its reports with earlier ones for the same hours and overwrites only those hours.
    The result matches a single batch load of all the files.
    """

    table_name = CELL_TABLE

    @abstractmethod
    def publish(self, cells: DataFrame, hours: Collection[str]) -> None:
        """Overwrite ``hours`` in the output table. ``cells`` must contain all wide rows for those hours."""

    def store(
        self,
        decoded: DataFrame,
        days: Collection[str],
        hours: Collection[str],
        batch_id: int,
    ) -> None:
        if not hours:
            return
        report_log = DailyAppendTable(
            self.spark,
            f"{self.folder}/reports",
            "load_day",
            day_partition_name("begintime"),
        )
        new_reports = with_columns(
            list_reports(decoded, self.table_name),
            load_hour=_day_hour_partition("begintime"),
        )
        existing_reports = report_log.read(
            new_reports.schema, days, before=batch_id
        ).filter(f"load_hour IN ({string_literals(hours)})")
        run_concurrently(
            decoded.sparkSession,
            lambda: self.publish(
                merge_reports(
                    new_reports.unionByName(existing_reports),
                    self.table_name,
                    self.schema,
                ),
                hours,
            ),
            lambda: report_log.append(new_reports, batch_id, len(days)),
        )


class CellUpsert(CellStream):
    """Upserts into the wide cell table, which is partitioned by day and hour to avoid rewriting whole days."""

    @property
    def cells(self) -> VersionedTable:
        partition_exprs = {
            "load_day": day_partition_name("begintime"),
            "hour": _hour_partition("begintime"),
        }
        return VersionedTable(self.spark, f"{self.folder}/cells", **partition_exprs)

    def publish(self, cells: DataFrame, hours: Collection[str]) -> None:
        self.cells.replace(cells, hours)

    def result(self) -> DataFrame:
        return self.cells.read(schema_if_new=self.schema.struct)


class HourlyTraffic(CellStream):
    """Maintains hourly totals per controller.

    Totals are recomputed from the merged rows, so values superseded by a resent file are not counted.
    """

    SUMS = {
        "attempts": c.SETUP_ATTEMPTS,
        "drops": c.DROPS,
        "downlink_mb": c.DOWNLINK_MB,
    }
    SCHEMA = "rnc_id int, local_hour string, n_cell_periods bigint, attempts double, drops double, downlink_mb double"

    @property
    def totals(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/totals",
            load_day=day_partition_name("local_hour"),
        )

    def publish(self, cells: DataFrame, hours: Collection[str]) -> None:
        sum_exprs = {name: f"sum({counter})" for name, counter in self.SUMS.items()}
        by_hour = cells.groupBy(
            "rnc_id", *aliased_columns(local_hour=truncate_to_hour("begintime"))
        )
        updated_totals = by_hour.agg(
            *aliased_columns(n_cell_periods="count(1)", **sum_exprs)
        )
        days = {hour.partition("/")[0] for hour in hours}
        unchanged_totals = self.totals.read(days, self.SCHEMA).filter(
            f"{_day_hour_partition('local_hour')} NOT IN ({string_literals(hours)})"
        )
        self.totals.replace(
            updated_totals.unionByName(unchanged_totals).hint("rebalance"), days
        )

    def result(self) -> DataFrame:
        return self.totals.read(schema_if_new=self.SCHEMA)
