"""Entry points that run each streaming job on stored tables using :func:`~stormcell.streaming.replay.replay`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.sources.tables import (
    read_alert_lines,
    read_measurement_files,
    read_table,
)
from stormcell.streaming.alerts import ClientEpisodes, FeatureStore
from stormcell.streaming.measurements import (
    CellUpsert,
    HourlyTraffic,
    MeasurementStream,
    RelationAppend,
)
from stormcell.streaming.replay import replay
from stormcell.streaming.silences import SilentSenders
from stormcell.streaming.warned_cells import WarnedCells
from stormcell.workspace import new_scratch_path


def _replay_files(
    stream: type[MeasurementStream],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    job = stream.from_tables(
        spark, output_dir or new_scratch_path(spark, "stream"), data_dir
    )
    return replay(job, read_measurement_files(spark, data_dir))


def stream_hspa_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming measurements into the wide cell table."""
    return _replay_files(CellUpsert, spark, data_dir, output_dir)


def stream_umtscell_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the neighbour-relation rows of each incoming file exactly once."""
    return _replay_files(RelationAppend, spark, data_dir, output_dir)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly totals per controller, with resent measurements replacing earlier ones."""
    return _replay_files(HourlyTraffic, spark, data_dir, output_dir)


def stream_silent_senders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than 75 minutes in each sender's file arrivals."""
    arrivals = read_table(spark, data_dir, "pm_files").select("sender", "arrived_at")
    return replay(
        SilentSenders(spark, output_dir or new_scratch_path(spark, "stream")), arrivals
    )


def stream_alert_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally flatten the alert feed and deduplicate its features."""
    return replay(
        FeatureStore(spark, output_dir or new_scratch_path(spark, "stream")),
        read_alert_lines(spark, data_dir),
    )


def stream_client_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each client's incoming notices into episodes using a one-hour inactivity gap."""
    return replay(
        ClientEpisodes(spark, output_dir or new_scratch_path(spark, "stream")),
        read_alert_lines(spark, data_dir),
    )


def stream_warned_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag cells that drop calls or are unavailable while under a hail alert."""
    job = WarnedCells.from_tables(
        spark, output_dir or new_scratch_path(spark, "stream"), data_dir
    )
    return replay(
        job, read_measurement_files(spark, data_dir), read_alert_lines(spark, data_dir)
    )
