"""Command-line interface for schedulers: ``python -m stormcell <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormcell.plans.alerts import jobs as alert_jobs
from stormcell.plans.alerts.load import load_polygons, read_feed
from stormcell.plans.cells import jobs as cell_jobs
from stormcell.plans.handovers import jobs as handover_jobs
from stormcell.plans.masters import jobs as master_jobs
from stormcell.plans.measurements import jobs as measurement_jobs
from stormcell.plans.measurements.documents import Dialect
from stormcell.plans.measurements.load import (
    DayOutcome,
    LoadFailed,
    LoadSettings,
    load_folder,
)
from stormcell.plans.models import jobs as model_jobs
from stormcell.session import build_session
from stormcell.sinks.parquet import write_partitioned
from stormcell.sinks.versioned import VersionedTable
from stormcell.sources.filesystem import Location
from stormcell.sources.record_schema import SchemaError
from stormcell.sources.tables import TABLE_SCHEMAS
from stormcell.streaming import jobs as stream_jobs
from stormcell.streaming.alerts import ClientEpisodes, FeatureStore
from stormcell.streaming.base import StreamJob, read_inbox
from stormcell.streaming.ingest import RAW_FEEDS, ingest
from stormcell.streaming.measurements import CellUpsert, HourlyTraffic, RelationAppend
from stormcell.streaming.silences import SilentSenders
from stormcell.streaming.warned_cells import WarnedCells
from stormcell.workspace import scratch_space

logger = logging.getLogger(__name__)

JOB_MODULES = (
    measurement_jobs,
    master_jobs,
    cell_jobs,
    handover_jobs,
    alert_jobs,
    model_jobs,
    stream_jobs,
)
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "cells": CellUpsert,
    "relations": RelationAppend,
    "hourly-traffic": HourlyTraffic,
    "silent-senders": SilentSenders,
    "alert-features": FeatureStore,
    "client-episodes": ClientEpisodes,
    "warned-cells": WarnedCells,
}
_JOB_OPTIONS = (
    "days",
    "day",
    "pattern",
    "names",
    "cutoff",
    "reducers",
    "cells_dir",
    "relations_dir",
)
_INTERVAL_HELP = "an interval such as '5 minutes'; without it the command stops once it has caught up"


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on the stored tables, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 for a failed load and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stormcell").setLevel(logging.INFO)
    return options.command(options, parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stormcell", description="Spark jobs for network counters and hail alerts."
    )
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load-measurements", help="load two days of XML files into Parquet datasets"
    )
    load_parser.set_defaults(command=_load_measurements)
    for name, help_text in {
        "table": "the table to load, as the group lookup names it",
        "input": "the folder of XML files, or a glob",
        "schema": "the table's Avro schema file",
        "current-day": "yyyy-MM-dd",
        "previous-day": "yyyy-MM-dd",
        "current-output": "the dataset to create for the current day",
        "previous-output": "the dataset to create for the previous day",
        "group-lookup": "the file of 'group id,table' lines",
        "allow-list": "the file of 'table|counter,integer' lines",
    }.items():
        load_parser.add_argument(f"--{name}", required=True, help=help_text)
    load_parser.add_argument(
        "--report-dir",
        help="where the file log, the quarantine and rejected lookup lines go",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on any fault instead of quarantining it",
    )
    load_parser.add_argument(
        "--run-id", help="lets a restart with the same id keep the datasets it finished"
    )
    load_parser.add_argument(
        "--input-partitions",
        type=int,
        help="the least number of tasks that parse files",
    )
    load_parser.add_argument(
        "--reducers",
        type=int,
        help="the number of tasks that merge a day and write its files",
    )
    load_parser.add_argument(
        "--skip-other-days",
        action="store_true",
        help="leave files of other days unparsed and unchecked",
    )
    load_parser.add_argument(
        "--line-feed-separates",
        action="store_true",
        help="read a line feed in a list as a space",
    )
    load_parser.add_argument(
        "--controller-from-name",
        action="store_true",
        help="seek 'RNC' in file names, not in folders",
    )

    alerts_parser = subparsers.add_parser(
        "load-alerts", help="flatten alert feed files into delimited text"
    )
    alerts_parser.set_defaults(command=_load_alerts)
    alerts_parser.add_argument("--root", required=True, help="the folder of the feed")
    alerts_parser.add_argument(
        "--pattern", required=True, help="a glob below it, such as '15-07-*/*/*/*'"
    )
    alerts_parser.add_argument(
        "--output", required=True, help="the folder to overwrite"
    )
    alerts_parser.add_argument(
        "--raw-dir",
        help="keep the raw lines here, and publish them and their views in the catalog",
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="append newly landed files to an input table"
    )
    ingest_parser.set_defaults(command=_ingest)
    ingest_parser.add_argument("table", choices=RAW_FEEDS)
    ingest_parser.add_argument(
        "--input", required=True, help="the folder below which the files land"
    )
    ingest_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    ingest_parser.add_argument("--every", help=_INTERVAL_HELP)

    run_parser = subparsers.add_parser("run", help="run a job over the stored tables")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name that 'list' prints"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the tables that the job keeps"
    )
    run_parser.add_argument(
        "--result",
        help="a new dataset for the job's result; <output>/result unless given",
    )
    run_parser.add_argument(
        "--days",
        nargs=2,
        metavar=("CURRENT", "PREVIOUS"),
        help="for jobs that load two days",
    )
    run_parser.add_argument("--day", help="for jobs that look at one day")
    run_parser.add_argument("--pattern", help="for jobs that pick feed files")
    run_parser.add_argument(
        "--names",
        nargs=3,
        metavar=("RAW", "LAYERS", "POLYGONS"),
        help="for publishing in the catalog",
    )
    run_parser.add_argument(
        "--cutoff", help="for retention: the oldest day that keeps its half-hourly rows"
    )
    run_parser.add_argument(
        "--reducers",
        type=int,
        help="for the daily close: the number of tasks that merge objects",
    )
    run_parser.add_argument(
        "--cells-dir", help="for the daily close: the folder of the cell master"
    )
    run_parser.add_argument(
        "--relations-dir", help="for the daily close: the folder of the relation master"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume a stream job that follows the input tables"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    stream_parser.add_argument(
        "--output", required=True, help="keeps the job's progress and tables"
    )
    stream_parser.add_argument("--every", help=_INTERVAL_HELP)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that a merged table no longer reads"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    superseded_parser.add_argument(
        "--table", required=True, help="the folder that holds the table's 'manifests'"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _create_session(app_suffix: str) -> SparkSession:
    return build_session(f"stormcell {app_suffix}")


def _print_outcomes(outcomes: Sequence[DayOutcome]) -> None:
    for outcome in outcomes:
        print(json.dumps(outcome._asdict()))


def _load_measurements(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> int:
    options.dialect = Dialect(options.line_feed_separates, options.controller_from_name)
    try:
        settings = LoadSettings(
            **{
                name: getattr(options, name)
                for name in inspect.signature(LoadSettings).parameters
            }
        )
    except ValueError as error:
        parser.error(str(error))
    try:
        outcomes = load_folder(
            _create_session(f"load {options.table}"),
            settings,
            input_dir=options.input,
            schema_file=options.schema,
            group_lookup_file=options.group_lookup,
            allow_list_file=options.allow_list,
            input_partitions=options.input_partitions,
        )
    except SchemaError as error:
        parser.error(str(error))
    except LoadFailed as failure:
        _print_outcomes(failure.outcomes)
        logger.error("%s", failure)
        return 1
    _print_outcomes(outcomes)
    return 0


def _load_alerts(options: argparse.Namespace, parser: argparse.ArgumentParser) -> int:
    pattern = "/" + options.pattern.lstrip("/")
    lines = read_feed(_create_session("load alerts"), options.root, pattern)
    if lines.isEmpty():
        logger.error(
            "no feed lines match %s below %s; the output is left as it is",
            pattern,
            options.root,
        )
        return 1
    load_polygons(lines, pattern, options.output, options.raw_dir)
    return 0


def _ingest(options: argparse.Namespace, parser: argparse.ArgumentParser) -> int:
    spark = _create_session(f"ingest {options.table}")
    ingest(
        spark, options.table, options.input, options.data, options.every
    ).awaitTermination()
    return 0


def _run_job(options: argparse.Namespace, parser: argparse.ArgumentParser) -> int:
    job = get_all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name) for name in _JOB_OPTIONS if getattr(options, name)
    }
    if unsupported_options := [
        f"--{name}" for name in job_kwargs if name not in job_params
    ]:
        parser.error(f"{options.job} takes no {', '.join(unsupported_options)}")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = options.output
    spark = _create_session(options.job)
    result_path = options.result or f"{options.output}/result"
    if Location(spark, result_path).exists():
        parser.error(f"{result_path} exists; name a new place with --result")
    with scratch_space(spark):
        write_partitioned(job(spark, options.data, **job_kwargs), result_path)
    return 0


def _run_stream(options: argparse.Namespace, parser: argparse.ArgumentParser) -> int:
    spark = _create_session(f"stream {options.job}")
    job = STREAM_JOBS[options.job].from_tables(spark, options.output, options.data)
    sources = [
        read_inbox(spark, f"{options.data}/{feed}.parquet", TABLE_SCHEMAS[feed])
        for feed in job.feeds
    ]
    job.start(*sources, every=options.every).awaitTermination()
    return 0


def _list_superseded(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> int:
    table = VersionedTable.stored_at(_create_session("superseded"), options.table)
    if not table.exists():
        parser.error(f"no merged table is stored in {options.table}")
    for folder in table.superseded_folders():
        print(folder)
    return 0


def _list_jobs(options: argparse.Namespace, parser: argparse.ArgumentParser) -> int:
    for name, job in get_all_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    return 0
