"""Daily load that writes one dataset each for the current and previous day's files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.times import date_prefix, day_filter
from stormcell.plans.measurements import quarantine
from stormcell.plans.measurements.documents import Dialect, may_begin_on, parse_files
from stormcell.plans.measurements.lookups import (
    Lookups,
    rejected_counter_lines,
    rejected_group_lines,
)
from stormcell.plans.measurements.objects import IS_ACCEPTED, IS_FIRST_OF_FILE, decode
from stormcell.plans.measurements.wide import require_key_fields, build_wide_rows
from stormcell.sinks.parquet import append_report, read_completion_marker, draft_dataset
from stormcell.sources.files import read_numbered_lines, read_whole_files
from stormcell.sources.filesystem import Location
from stormcell.sources.record_schema import RecordSchema, read_schema_file
from stormcell.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    run_concurrently,
    scratch_space,
)

logger = logging.getLogger(__name__)


class DayOutcome(NamedTuple):
    """Load result for one day. ``kept`` means an earlier attempt of the same run wrote the dataset."""

    day_role: Literal["current", "previous"]
    load_day: str
    n_rows: int
    outcome: Literal["written", "empty", "refused", "kept"]
    path: str


class LoadFailed(RuntimeError):
    """Raised when a load is incomplete. ``outcomes`` holds the per-day results so far."""

    def __init__(self, message: str, outcomes: Sequence[DayOutcome] = ()) -> None:
        super().__init__(message)
        self.outcomes = list(outcomes)


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for one run of the daily load.

    ``report_dir`` receives the file log, quarantined records and rejected lookup lines. With ``strict``, any
    validation error fails the load before data is written. A ``run_id`` makes the run restartable: datasets with
    the same ID are treated as complete, and any other existing dataset is refused. ``reducers`` sets the number
    of tasks that merge and write each day, which Spark otherwise chooses by data size. Setting it shuffles
    objects without map-side aggregation, so leave it unset if keys may be heavily skewed.

    ``skip_other_days`` is intended for directories with a long history. Files that mention neither day are
    not parsed, so they are neither logged nor validated. The output rows are unaffected.
    """

    table: str
    current_day: str
    previous_day: str
    current_output: str
    previous_output: str
    report_dir: str | None = None
    strict: bool = False
    run_id: str | None = None
    reducers: int | None = None
    skip_other_days: bool = False
    dialect: Dialect = Dialect()

    def __post_init__(self) -> None:
        required = (
            "table",
            "current_day",
            "previous_day",
            "current_output",
            "previous_output",
        )
        _require_parameters(**{name: getattr(self, name) for name in required})
        for day in (self.current_day, self.previous_day):
            if date.fromisoformat(day).isoformat() != day:
                raise ValueError(f"a day is written yyyy-MM-dd, not {day}")
        if self.current_output == self.previous_output:
            raise ValueError("each day needs an output of its own")

    @property
    def targets(self) -> list[tuple[str, str, str]]:
        """The role, day and output path of each dataset, in write order."""
        return [
            ("current", self.current_day, self.current_output),
            ("previous", self.previous_day, self.previous_output),
        ]

    def record(self, day: str) -> dict[str, str | None]:
        """Return the run metadata stored with a day's dataset."""
        return {"table": self.table, "load_day": day, "run_id": self.run_id}


def _require_parameters(**parameters: str | None) -> None:
    if missing := [name for name, value in parameters.items() if not value]:
        raise ValueError(f"missing parameters: {', '.join(missing)}")


def decode_days(
    files: DataFrame,
    lookups: Lookups,
    table: str,
    schema: RecordSchema,
    days: Collection[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Decode one table's objects from the files whose begin time falls on one of ``days``."""
    return decode(
        parse_files(files, dialect=dialect), lookups, {table: schema}, day_filter(*days)
    )


def stage_objects(
    files: DataFrame,
    lookups: Lookups,
    table: str,
    schema: RecordSchema,
    days: Collection[str],
    dialect: Dialect = Dialect(),
) -> tuple[DataFrame, dict[str, Any]]:
    """Parse ``files`` once, materialize the decoded objects for ``days``, and return them with metrics.

    The ``filled_days`` metric lists the days with at least one accepted object.
    """
    decoded, metrics = materialize_with_metrics(
        decode_days(
            files.select("file_path", "xml_text"), lookups, table, schema, days, dialect
        ),
        "objects",
        n_files=f"count_if({IS_FIRST_OF_FILE})",
        first_begintime="min(if(status = 'ok', begintime, NULL))",
        last_begintime="max(if(status = 'ok', begintime, NULL))",
        n_faults="count(reason)",
        first_fatal=f"min(if({quarantine.is_fatal(days)}, concat(file_path, ': ', reason), NULL))",
        filled_days=f"collect_set(if({IS_ACCEPTED}, {date_prefix('begintime')}, NULL))",
    )
    logger.info("files read for %s: %s", table, metrics)
    return decoded, metrics


def _log_outcome(outcome: DayOutcome) -> None:
    logger.info("%s", outcome)


def run_load(
    files: DataFrame,
    lookups: Lookups,
    schema: RecordSchema,
    settings: LoadSettings,
    on_outcome: Callable[[DayOutcome], None] = _log_outcome,
) -> list[DayOutcome]:
    """Load ``files`` (``file_path``, ``xml_text``), calling ``on_outcome`` as each day finishes.

    The files are parsed once into a scratch table, from which the reports and both datasets are written.
    Raises :class:`LoadFailed` on invalid input in strict mode, or at the end if a day was refused
    because its output already exists.
    """
    spark = files.sparkSession
    require_key_fields(schema, settings.table)
    completed = _find_completed_outputs(spark, settings)
    if len(completed) == len(settings.targets):
        return list(completed.values())

    with scratch_space(spark):
        days = {day for role, day, _ in settings.targets if role not in completed}
        input_files = (
            files.filter(may_begin_on(days)) if settings.skip_other_days else files
        )
        decoded, metrics = stage_objects(
            input_files, lookups, settings.table, schema, days, settings.dialect
        )
        report_writers = (
            [] if completed else _report_writers(decoded, lookups, settings)
        )
        if settings.strict and metrics["first_fatal"]:
            run_concurrently(spark, *report_writers)
            raise LoadFailed(f"faulty input, such as {metrics['first_fatal']}")
        rows = build_wide_rows(
            decoded, settings.table, schema, reducers=settings.reducers
        )
        outcomes = _write_and_publish_days(
            rows,
            metrics["filled_days"],
            settings,
            completed,
            report_writers,
            on_outcome,
        )
    if refused_paths := [
        outcome.path for outcome in outcomes if outcome.outcome == "refused"
    ]:
        raise LoadFailed(
            f"dataset already exists: {', '.join(refused_paths)}", outcomes
        )
    return outcomes


def load_folder(
    spark: SparkSession,
    settings: LoadSettings,
    *,
    input_dir: str,
    schema_file: str,
    group_lookup_file: str,
    allow_list_file: str,
    input_partitions: int | None = None,
) -> list[DayOutcome]:
    """Run the load from a directory of XML files, an ``.avsc`` schema and the two lookup files.

    ``input_partitions`` is the minimum number of partitions to pack small files into.
    """
    _require_parameters(
        input_dir=input_dir,
        schema_file=schema_file,
        group_lookup_file=group_lookup_file,
        allow_list_file=allow_list_file,
    )
    schema = read_schema_file(spark, schema_file)
    group_lines = read_numbered_lines(spark, group_lookup_file)
    counter_lines = read_numbered_lines(spark, allow_list_file)
    if settings.strict:
        for path, rejected in (
            (group_lookup_file, rejected_group_lines(group_lines)),
            (allow_list_file, rejected_counter_lines(counter_lines)),
        ):
            if line := rejected.first():
                raise LoadFailed(f"line {line.line_no} of {path} is not valid")
    with scratch_space(spark):
        files, lookups = run_concurrently(
            spark,
            lambda: read_whole_files(spark, input_dir, "xml_text", input_partitions),
            lambda: Lookups.from_lines(group_lines, counter_lines),
        )
        return run_load(files, lookups, schema, settings)


def _find_completed_outputs(
    spark: SparkSession, settings: LoadSettings
) -> dict[str, DayOutcome]:
    """Return the outputs completed by an earlier attempt with the same ``run_id``, keyed by role."""
    completed = {}
    for role, day, path in settings.targets if settings.run_id else ():
        marker = read_completion_marker(spark, path) or {}
        if settings.record(day).items() <= marker.items():
            completed[role] = DayOutcome(role, day, marker["n_rows"], "kept", path)
    return completed


def _report_writers(
    decoded: DataFrame, lookups: Lookups, settings: LoadSettings
) -> list[Callable[[], None]]:
    """Return callables that write the file log, quarantined records and rejected lookup lines."""
    report_dir = settings.report_dir or new_scratch_path(
        decoded.sparkSession, "load-report"
    )
    logger.info("the load of %s is reported in %s", settings.table, report_dir)
    reports = {
        "files": quarantine.build_file_log(decoded),
        "quarantine": quarantine.extract_faults(decoded),
        "rejected_lines": lookups.rejected,
    }
    return [
        partial(append_report, rows, f"{report_dir}/{name}")
        for name, rows in reports.items()
    ]


def _write_and_publish_days(
    rows: DataFrame,
    days_with_data: Collection[str],
    settings: LoadSettings,
    completed: Mapping[str, DayOutcome],
    report_writers: Sequence[Callable[[], None]],
    on_outcome: Callable[[DayOutcome], None],
) -> list[DayOutcome]:
    """Write the reports and stage each missing dataset concurrently, then publish one day at a time.

    A published dataset therefore guarantees that the reports are complete, so a restart can skip them.
    """
    spark = rows.sparkSession
    with ExitStack() as stack:
        drafts, actions = {}, {}
        for role, day, path in settings.targets:
            if role in completed or day not in days_with_data:
                continue
            day_rows = rows.filter(day_filter(day))
            if Location(spark, path).exists():
                actions[role] = day_rows.count
            else:
                drafts[role] = stack.enter_context(draft_dataset(spark, path))
                actions[role] = partial(
                    drafts[role].write, day_rows, settings.record(day)
                )
        row_counts = dict(
            zip(actions, run_concurrently(spark, *actions.values(), *report_writers))
        )

        outcomes = []
        for role, day, path in settings.targets:
            if role in drafts:
                drafts[role].publish()
            status = (
                "written"
                if role in drafts
                else "refused" if role in row_counts else "empty"
            )
            outcomes.append(
                completed.get(role)
                or DayOutcome(role, day, row_counts.get(role, 0), status, path)
            )
            on_outcome(outcomes[-1])
    return outcomes
