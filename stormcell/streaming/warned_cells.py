"""Join the measurement and alert streams to find cells with degraded service during a hail alert."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.sql import (
    literal,
    string_literals,
    aliased_columns,
    with_columns,
)
from stormcell.functions.times import is_valid_local_datetime, utc_day
from stormcell.operators.box_join import Grid, box_join
from stormcell.plans.alerts.features import parse_typed_features
from stormcell.plans.alerts.overlaps import GRID_MICROS
from stormcell.plans.alerts.revisions import REVISION_AGGREGATES
from stormcell.plans.alerts.sites import (
    PERIOD_MICROS,
    join_points_to_polygons,
    with_site_and_start,
)
from stormcell.plans.alerts.zones import with_validated_geometry
from stormcell.plans.inputs import read_stored_lookups
from stormcell.plans.masters.counters import DROPS, SECONDS_UNAVAILABLE
from stormcell.plans.masters.merges import open_day_partitioned_table
from stormcell.plans.measurements.keys import CELL_KEY, CELL_TABLE
from stormcell.plans.measurements.lookups import Lookups
from stormcell.plans.measurements.objects import explode_counter_values, list_objects
from stormcell.sources.tables import read_table
from stormcell.streaming.base import DailyAppendTable, StreamJob
from stormcell.workspace import materialize, materialize_with_metrics, run_concurrently

DEGRADATION_COUNTERS = (DROPS.upper(), SECONDS_UNAVAILABLE.upper())

_MATCH_KEY = (*CELL_KEY, "alert_id")
_PERIOD_DAY = utc_day("timestamp_micros(period_start)")
_MAX_SEVERITY_AGG = {"severity": REVISION_AGGREGATES["severity"]}


class WarnedCells(StreamJob):
    """Maintains one row per degraded cell period and alert covering the cell's site during that period.

    Either feed can arrive late, so both sides of the join are stored: degraded periods (``troubles``) are
    partitioned by start day, and per-site alert intervals (``warnings``) by end day. Each batch is joined
    only with the partitions of the other side that could overlap it. Matches are never retracted.
    """

    feeds = ("pm_files", "alert_lines")
    SCHEMA = "begintime string, rnc_id int, nodeb_id int, cell_id int, alert_id bigint, severity string"

    def __init__(
        self, spark: SparkSession, job_dir: str, lookups: Lookups, sites: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        self.lookups = lookups
        self.sites = sites
        self.troubles = DailyAppendTable(
            spark, f"{job_dir}/troubles", "start_day", _PERIOD_DAY
        )
        self.warnings = DailyAppendTable(
            spark, f"{job_dir}/warnings", "end_day", utc_day("ends_at")
        )
        self.matches = open_day_partitioned_table(spark, f"{job_dir}/matches")

    @classmethod
    def from_tables(cls, spark: SparkSession, job_dir: str, data_dir: str) -> Self:
        return cls(
            spark,
            job_dir,
            read_stored_lookups(spark, data_dir),
            read_table(spark, data_dir, "cell_sites"),
        )

    def combine(self, *sources: DataFrame) -> DataFrame:
        """Union the measurement and alert streams so that a single writer processes both."""
        files, lines = sources
        return files.unionByName(lines, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.filter("xml_text IS NOT NULL").select("file_path", "xml_text")
        lines = batch.filter("json_text IS NOT NULL").select(
            "file_path", "line_no", "json_text"
        )
        earliest_period_day = utc_day(
            f"timestamp_micros(unix_micros(starts_at) - {PERIOD_MICROS})"
        )
        (degraded_periods, period_metrics), (warnings, warning_metrics) = (
            run_concurrently(
                batch.sparkSession,
                lambda: materialize_with_metrics(
                    self._troubles(files),
                    "troubles",
                    first=f"string(min({_PERIOD_DAY}))",
                ),
                lambda: materialize_with_metrics(
                    self._warnings(lines),
                    "warnings",
                    first=f"string(min({earliest_period_day}))",
                    last=f"string(max({utc_day('ends_at')}))",
                ),
            )
        )
        warning_days = [
            day
            for day in self.warnings.days()
            if period_metrics["first"] and period_metrics["first"] <= day
        ]
        first_day = warning_metrics["first"]
        last_day = warning_metrics["last"]
        period_days = [
            day
            for day in self.troubles.days()
            if first_day and first_day <= day <= last_day
        ]
        existing_warnings = self.warnings.read(
            warnings.schema, warning_days, before=batch_id
        )
        existing_periods = self.troubles.read(
            degraded_periods.schema, period_days, before=batch_id
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._add_matches(
                _find_new_matches(
                    degraded_periods, existing_periods, warnings, existing_warnings
                )
            ),
            lambda: self.troubles.append(degraded_periods, batch_id),
            lambda: self.warnings.append(warnings, batch_id),
        )

    def result(self) -> DataFrame:
        return self.matches.read(schema_if_new=self.SCHEMA)

    def _troubles(self, files: DataFrame) -> DataFrame:
        degraded_periods = (
            explode_counter_values(list_objects(files, self.lookups))
            .filter(
                f"table_name = {literal(CELL_TABLE)} AND {is_valid_local_datetime('begintime')}"
            )
            .filter(
                f"counter IN ({string_literals(DEGRADATION_COUNTERS)}) AND counter_value > 0"
            )
            .select(*CELL_KEY)
            .distinct()
        )
        return with_site_and_start(degraded_periods, self.sites).select(
            *CELL_KEY, "period_start"
        )

    def _warnings(self, lines: DataFrame) -> DataFrame:
        alert_interval_key = ("alert_id", "starts_at", "ends_at")
        polygons = (
            parse_typed_features(lines)
            .filter(
                "alert_id IS NOT NULL AND starts_at < ends_at AND rings IS NOT NULL"
            )
            .groupBy(*alert_interval_key, "rings")
            .agg(*aliased_columns(**_MAX_SEVERITY_AGG))
        )
        valid_polygons = materialize(
            with_validated_geometry(polygons)
            .filter("status = 'valid'")
            .drop("rings_text"),
            "polygons",
        )
        covered_sites = join_points_to_polygons(
            self.sites.select("nodeb_id", "lon", "lat"), valid_polygons
        )
        return covered_sites.groupBy("nodeb_id", *alert_interval_key).agg(
            *aliased_columns(**_MAX_SEVERITY_AGG)
        )

    def _add_matches(self, new_matches: DataFrame) -> None:
        new_matches, metrics = materialize_with_metrics(
            new_matches.groupBy(*_MATCH_KEY).agg(*aliased_columns(**_MAX_SEVERITY_AGG)),
            "matches",
            days=f"collect_set({self.matches.part_of})",
        )
        if metrics["days"]:
            combined_matches = new_matches.unionByName(
                self.matches.read(metrics["days"], self.SCHEMA)
            )
            self.matches.replace(
                combined_matches.groupBy(*_MATCH_KEY).agg(
                    *aliased_columns(**_MAX_SEVERITY_AGG)
                ),
                metrics["days"],
            )


def _find_new_matches(
    new_periods: DataFrame,
    existing_periods: DataFrame,
    new_warnings: DataFrame,
    existing_warnings: DataFrame,
) -> DataFrame:
    """Match new degraded periods to all warnings, and existing periods to new warnings, in a single join."""
    periods = with_columns(new_periods, is_new="true").unionByName(
        with_columns(existing_periods, is_new="false")
    )
    replicated_warnings = with_columns(
        new_warnings, is_new="explode(array(true, false))"
    )
    warnings = replicated_warnings.unionByName(
        with_columns(existing_warnings, is_new="true")
    )
    time_grid = Grid(
        [("period_start", f"period_start + {PERIOD_MICROS - 1}")],
        [("unix_micros(starts_at)", "unix_micros(ends_at) - 1")],
        GRID_MICROS,
    )
    matches = box_join(periods, warnings, [time_grid], keys=["nodeb_id", "is_new"])
    return with_columns(matches, nodeb_id="int(nodeb_id)").select(
        *_MATCH_KEY, "severity"
    )
