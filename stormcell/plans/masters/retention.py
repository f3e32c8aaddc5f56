"""Limit the size of the relation master table by archiving closed days as daily totals."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import literal, aliased_columns, with_columns
from stormcell.functions.times import date_prefix
from stormcell.plans.masters.compaction import (
    compact_relations,
    find_invalid_begin_times,
)
from stormcell.plans.masters.counters import counter_columns
from stormcell.plans.masters.merges import current_relations, open_day_partitioned_table
from stormcell.plans.measurements.keys import CELL_KEY, TARGET_COLUMNS
from stormcell.sinks.parquet import append_report
from stormcell.workspace import run_concurrently

logger = logging.getLogger(__name__)

ARCHIVE_KEY = (*CELL_KEY, *TARGET_COLUMNS)


def daily_totals(periods: DataFrame) -> DataFrame:
    """Aggregate to one row per relation and day, with a midnight ``begintime``, ``n_periods`` and counter sums."""
    return _sum_by_key(
        with_columns(
            periods,
            begintime=f"concat({date_prefix('begintime')}, ' 00:00:00')",
            n_periods="1L",
        )
    )


def _sum_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ARCHIVE_KEY).agg(
        *aliased_columns(
            **{c: f"sum({c})" for c in ("n_periods", *counter_columns(rows))}
        )
    )


class RelationHistory:
    """Manage the half-hourly ``master`` and daily ``archive`` tables in one directory, both partitioned by day.

    A day is written to the archive before it is dropped from the master. Its totals are tagged with ``move_no``, the
    number of times that day was previously dropped from the master. Retrying an interrupted move therefore overwrites
    that move's totals, while late rows for an already archived day are added to the existing totals.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.master = open_day_partitioned_table(spark, f"{base_dir}/master")
        self.archive = open_day_partitioned_table(spark, f"{base_dir}/archive")
        self.quarantine_dir = f"{base_dir}/invalid_rows"

    def start_from(self, loads: DataFrame) -> None:
        """If the master does not exist, initialize it from the appended ``loads`` and quarantine invalid rows."""
        if not self.master.exists():
            append_report(find_invalid_begin_times(loads), self.quarantine_dir)
            self.master.replace(compact_relations(loads).drop("n_files"))

    def archive_before(self, cutoff: str) -> list[str]:
        """Move the days before ``cutoff`` to the archive and return them. No other partition is read or written.

        Storage is reclaimed where :meth:`VersionedTable.drop` allows; leftover directories are reported in a warning.
        """
        cutoff = date.fromisoformat(cutoff).isoformat()
        closed_days = [day for day in self.master.parts() if day < cutoff]
        if closed_days:
            self._store_totals(closed_days)
            self.master.drop(closed_days)
            logger.info("archived %s", ", ".join(closed_days))
        if stale_dirs := self.master.superseded_folders(self.archive.parts()):
            logger.warning(
                "%d folders of archived days are no longer read, such as %s",
                len(stale_dirs),
                stale_dirs[0],
            )
        return closed_days

    def read(self) -> DataFrame:
        """Union the master's ``detail`` rows with the ``archive`` totals, ignoring totals from incomplete moves."""
        detail = current_relations(self.master.read())
        detail_tier = detail.selectExpr(
            "'detail' AS tier",
            *ARCHIVE_KEY,
            "1L AS n_periods",
            *counter_columns(detail),
        )
        if not self.archive.exists():
            return detail_tier
        totals = _sum_by_key(
            self.archive.read().filter(f"move_no < {self._next_move_no()}")
        )
        return detail_tier.unionByName(
            with_columns(totals, tier="'archive'"), allowMissingColumns=True
        )

    def _store_totals(self, days: list[str]) -> None:
        detail = self.master.read(days)
        move_no = self._next_move_no()
        totals = with_columns(daily_totals(current_relations(detail)), move_no=move_no)
        existing_totals = self.archive.read(days, totals.schema).filter(
            f"move_no < {move_no}"
        )
        run_concurrently(
            detail.sparkSession,
            lambda: self.archive.replace(
                existing_totals.unionByName(totals, allowMissingColumns=True), days
            ),
            lambda: self._quarantine(
                find_invalid_begin_times(detail.drop("merge_action"))
            ),
        )

    def _quarantine(self, rows: DataFrame) -> None:
        if not rows.isEmpty():
            append_report(rows, self.quarantine_dir)

    def _next_move_no(self) -> str:
        """Return SQL for the number of completed archive moves for a row's day."""
        map_entries = ", ".join(
            f"{literal(day)}, {count}"
            for day, count in self.master.times_dropped().items()
        )
        return (
            f"coalesce(try_element_at(map({map_entries}), {date_prefix('begintime')}), 0)"
            if map_entries
            else "0"
        )
